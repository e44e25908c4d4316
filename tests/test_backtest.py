"""A replayed budget equals a plain simulation, request by request."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest

from spendgate.operators.backtest import backtest_budgets
from spendgate.schemas import BUDGET_CONFIGS, PRICES, USAGE
from spendgate.sources.tables import read_table
from tests.test_groups_and_spellings import table

REASONS = ("daily_limit", "weekly_limit", "monthly_limit")


def simulate(log, prices, configs, limits):
    rates = {row["endpoint_name"]: (row["input_rate"], row["output_rate"]) for row in prices}
    own = {row["entity_id"] for row in configs if row["entity_type"] == "user" and row["is_custom"]}
    users = defaultdict(list)
    for row in log:
        if row["requester"] and row["requester"] not in own:
            rate = rates.get(row["endpoint_name"], (0, 0))
            cost = ((row["input_tokens"] or 0) * rate[0] + (row["output_tokens"] or 0) * rate[1]) * Decimal("0.07")
            users[row["requester"]].append((row["event_time"].astimezone(timezone.utc), cost))
    found = {}
    for user, requests in users.items():
        accepted = defaultdict(Decimal)
        for at, together in groupby(sorted(requests), lambda r: r[0]):
            day, costs = at.date(), [cost for _, cost in together]
            firsts = (day, day - timedelta(days=day.weekday()), day - timedelta(days=30))
            spent = [sum(c for d, c in accepted.items() if first <= d) for first in firsts]
            broken = [r for r, limit, s in zip(REASONS, limits, spent) if limit is not None and (limit == 0 or limit < s)]
            if broken:
                row = found.setdefault((user, day), [at, broken[0], 0, Decimal(0)])
                row[2] += len(costs)
                row[3] += sum(costs)
            else:
                accepted[day] += sum(costs)
    return sorted((user, day, at, reason, n, Decimal(cost).quantize(Decimal("0.01"), ROUND_HALF_UP))
                  for (user, day), (at, reason, n, cost) in found.items())


def replay(*args):
    return sorted((*row[:2], row[2].astimezone(timezone.utc), *row[3:]) for row in backtest_budgets(*args).collect())


@pytest.mark.parametrize("limits", [("6.00", "25.00", "75.00"), (None, "3", None), ("0", None, None), ("1", "4", "9"),
                                    (None, None, None)])
def test_equals_a_plain_simulation(spark, sf0001, limits):
    tables = [read_table(spark, sf0001, name) for name in ("request_log", "endpoint_prices", "budget_configs")]
    limits = [Decimal(x) if x else None for x in limits]
    want = simulate(*[t.collect() for t in tables], limits)
    assert replay(*tables, *limits) == want
    assert bool(want) == any(x is not None for x in limits)


def test_one_requester_with_half_of_the_rows_and_equal_times(spark):
    # Made-up requests; a thousand tokens cost 7 cents.
    rng, start = random.Random(4), datetime(2026, 10, 1, tzinfo=timezone.utc)
    rows = [{"requester": "heavy" if i % 2 else f"user {i % 9}", "endpoint_name": rng.choice(["m", "m", "free"]),
             "event_time": start + timedelta(minutes=30 * rng.randrange(48 * 45)),
             "input_tokens": rng.choice([0, 1000, 5000, None]), "output_tokens": 0} for i in range(3000)]
    usage = table(spark, USAGE, rows).repartition(7)
    prices = table(spark, PRICES, [{"endpoint_name": "m", "input_rate": Decimal("0.001"), "output_rate": Decimal(0)}])
    configs = table(spark, BUDGET_CONFIGS, [{"entity_type": "user", "entity_id": "user 2", "is_custom": True},
                                            {"entity_type": "group", "entity_id": "user 4", "is_custom": True}])
    limits = [Decimal("1.05"), Decimal("4"), Decimal("9.03")]
    want = simulate(usage.collect(), prices.collect(), configs.collect(), limits)
    assert replay(usage, prices, configs, *limits) == want
    assert {row[3] for row in want} == set(REASONS) and "user 2" not in {row[0] for row in want}
