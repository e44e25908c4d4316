"""The replay of user-sync and evaluation cycles equals a plain-Python simulation of the service."""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from spendgate.plans import jobs

UTC = timezone.utc
START, END = datetime(2026, 11, 26, 12, tzinfo=UTC), datetime(2026, 12, 1, tzinfo=UTC)
LIMITS = ("daily_dollar_limit", "weekly_dollar_limit", "monthly_dollar_limit")
REASONS = ("daily_limit", "weekly_limit", "monthly_limit")


def rows(data, name):
    return pq.read_table(f"{data}/{name}.parquet").to_pylist()


def midnight(d):
    return datetime(d.year, d.month, d.day, tzinfo=UTC)


def period_end(reason, t):
    d = t.date()
    if reason == "daily_limit":
        return midnight(d + timedelta(days=1))
    if reason == "weekly_limit":
        return midnight(d - timedelta(days=d.weekday()) + timedelta(days=7))
    return midnight(datetime(d.year + (d.month == 12), d.month % 12 + 1, 1))


def costs_at(log, prices, t):
    """Per requester: 1d, 7d and 30d dollars, each group rounded to cents before summing."""
    d = t.date()
    starts = (midnight(d), midnight(d - timedelta(days=d.weekday())), midnight(d - timedelta(days=30)))
    groups = {}
    for r in log:
        et = r["event_time"]
        if not (starts[2] <= et <= t):
            continue
        g = groups.setdefault((r["requester"], r["endpoint_name"]), [[0, 0, False, False] for _ in range(3)])
        for w in range(3):
            if et >= starts[w]:
                for k, col in ((0, "input_tokens"), (1, "output_tokens")):
                    if r[col] is not None:
                        g[w][k] += r[col]
                        g[w][k + 2] = True
            else:  # the ELSE 0 of the shorter windows
                g[w][2] = g[w][3] = True
    out = {}
    for (who, ep), g in groups.items():
        total = out.setdefault(who, [Decimal(0)] * 3)
        for w in range(3):
            i, o, has_i, has_o = g[w]
            if ep in prices and has_i and has_o:
                rin, rout = prices[ep]
                cents = ((i * rin + o * rout) * Decimal("0.07")).quantize(Decimal("0.01"), ROUND_HALF_UP)
                total[w] += cents
    return out


def test_replay_matches_simulation(spark):
    from tests.conftest import data_root

    data = f"{data_root()}/sf0.001"
    log = rows(data, "request_log")
    prices = {p["endpoint_name"]: (p["input_rate"], p["output_rate"]) for p in rows(data, "endpoint_prices")}
    configs = {(c["entity_type"], c["entity_id"]): c for c in rows(data, "budget_configs")}
    default = max(rows(data, "default_budgets"), key=lambda d: d["id"], default=None)
    warns = {(w["user_id"], w["reason"]): dict(w) for w in rows(data, "budget_warnings")}

    t = START
    while t <= END:
        # user sync
        since = midnight(t.date() - timedelta(days=30))
        seen = {r["requester"] for r in log if r["requester"] and since <= r["event_time"] <= t}
        if default and any(default[x] is not None for x in LIMITS):
            for who in seen:
                configs.setdefault(("user", who), {**{x: default[x] for x in LIMITS}, "is_custom": False})
        # evaluation
        active_users = {u for (u, _), w in warns.items() if w["is_active"]}
        expiring = [k for k, w in warns.items() if w["is_active"] and w["expires_at"] <= t]
        for who, spend in costs_at(log, prices, t).items():
            if who is None:
                continue
            budget = configs.get(("user", who)) or default
            if budget is None or who in active_users:
                continue
            for reason, lim_col, s in zip(REASONS, LIMITS, spend):
                lim = budget[lim_col]
                if lim is not None and (lim == 0 or lim < s):
                    w = warns.setdefault((who, reason), {"resolved_at": None})
                    w.update(dollar_usage=s, dollar_limit=lim, enforced_at=t,
                             expires_at=period_end(reason, t), is_active=True)
                    break
        for k in expiring:
            warns[k].update(is_active=False, resolved_at=t)
        t += timedelta(hours=6)

    def key(w):
        ts = [w[c].astimezone(UTC).replace(tzinfo=None) if w[c] is not None else None
              for c in ("enforced_at", "expires_at", "resolved_at")]
        return (w["dollar_usage"], w["dollar_limit"], *ts, w["is_active"])

    want = {k: key(w) for k, w in warns.items()}
    got = {(r.user_id, r.reason): (r.dollar_usage, r.dollar_limit, r.enforced_at, r.expires_at,
                                   r.resolved_at, r.is_active)
           for r in jobs.cycle_replay(spark, data).collect()}
    assert got == want
