"""Estimates from stored summaries against exact answers from the log."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from spendgate.functions.periods import utc_date
from spendgate.operators import summaries
from spendgate.plans import jobs
from spendgate.schemas import USAGE
from spendgate.sources.tables import read_table
from tests.test_groups_and_spellings import table


def test_active_users_of_any_span_are_within_five_percent(spark, sf001):
    log = read_table(spark, sf001, "request_log")
    users = defaultdict(set)
    for day, user in log.select(utc_date("event_time"), "requester").distinct().collect():
        users[day].update({user} - {None, ""})
    days = [min(users) + timedelta(i) for i in range((max(users) - min(users)).days + 1)]
    want = {(day, n): len(set().union(*[users[day - timedelta(i)] for i in range(n)])) for day in days for n in (7, 30)}
    found = {(row[0], row[1]): row[2] for row in jobs.active_users_any_window(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[key] - exact) <= 0.05 * exact for key, exact in want.items())


def test_days_without_requests_still_look_back(spark):
    # Made-up requests on two days, the later one by nobody.
    at = lambda day: datetime(2026, 11, day, tzinfo=timezone.utc)
    log = table(spark, USAGE, [{"requester": "a", "event_time": at(1)}, {"requester": "b", "event_time": at(1)},
                               {"requester": "", "event_time": at(5)}, {"requester": None, "event_time": at(5)}])
    found = summaries.active_users_any_window(summaries.daily_active_summaries(log), [1, 3]).collect()
    assert {(row[0].day, row[1]): row[2] for row in found} == {
        **{(day, 1): 2.0 * (day == 1) for day in range(1, 6)}, **{(day, 3): 2.0 * (day <= 3) for day in range(1, 6)}}
    assert summaries.active_users_any_window(summaries.daily_active_summaries(log.limit(0))).collect() == []


def test_request_size_quantiles_have_small_rank_errors(spark, sf001):
    log = read_table(spark, sf001, "request_log").where("total_tokens is not null")
    month = F.trunc(utc_date("event_time"), "month")
    stored = summaries.request_size_summaries(log)
    for keys, found in ((("endpoint_name", "usage_month"), jobs.request_size_quantiles(spark, sf001)),
                        (("endpoint_name",), summaries.request_size_quantiles(stored, "endpoint_name")),
                        ((), summaries.request_size_quantiles(stored))):
        sizes = defaultdict(list)
        for endpoint, when, tokens in log.select("endpoint_name", month, "total_tokens").collect():
            sizes[(endpoint, when)[:len(keys)]].append(tokens)
        found = {tuple(row[key] for key in keys): row for row in found.collect()}
        assert found.keys() == sizes.keys()
        for key, values in sizes.items():
            assert found[key]["requests"] == len(values)
            for q, estimate in ((0.5, found[key]["p50_tokens"]), (0.95, found[key]["p95_tokens"])):
                assert sum(v < estimate for v in values) <= (q + 0.02) * len(values)
                assert sum(v <= estimate for v in values) >= (q - 0.02) * len(values)
                assert min(values) <= estimate <= max(values)


def test_adjustments_are_posted_once(spark, sf0001, tmp_path):
    from spendgate.plans import ingest

    usage, loads, prices = (read_table(spark, sf0001, name) for name in ("request_log", "request_loads", "endpoint_prices"))
    clocks = [row[0].astimezone(timezone.utc) for row in loads.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for clock in [clocks[0], clocks[1], clocks[1], *clocks[2:4]]:
        ingest.post_adjustments(str(tmp_path / "posted"), usage, loads, prices, clock)
    found = ingest.posted_adjustments(spark, str(tmp_path / "posted")).collect()
    whole = jobs.late_usage_adjustments(spark, sf0001).where(F.col("loaded_at") <= F.lit(clocks[3])).collect()
    assert sorted(found, key=str) == sorted(whole, key=str) and found
