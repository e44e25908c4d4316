"""Group spend and split identities on small built rows."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from spendgate.operators.cost import monthly_group_spend
from spendgate.operators.identity import split_identities
from spendgate.schemas import BUDGET_CONFIGS, DEFAULT_BUDGETS, PRICES, USAGE

NOV, DEC = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (11, 12))


def table(spark, schema, rows):
    """Rows given as dictionaries; columns that they leave out are NULL."""
    names = schema.fieldNames()
    loose = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows],
                                  type(schema)([type(f)(f.name, f.dataType, True) for f in schema]))
    return loose


def test_group_spend_counts_members_fully_in_each_group(spark):
    # Made-up users; a thousand tokens cost 7 cents.
    call = lambda who, when, endpoint="m", n=1000: {
        "requester": who, "event_time": when, "endpoint_name": endpoint, "input_tokens": n, "output_tokens": 0,
        "total_tokens": n}
    usage = table(spark, USAGE, [call("a", NOV), call("a", NOV), call("a", DEC), call("b", NOV), call(None, NOV),
                                 call("b", NOV, "free"), call("c", NOV, n=None)])
    prices = table(spark, PRICES, [{"endpoint_name": "m", "input_rate": Decimal("0.001"), "output_rate": Decimal(0)}])
    directory = spark.createDataFrame([("a", ["x", "y", "x", None]), ("b", ["x"]), ("c", None)],
                                      "email string, groups array<string>")
    found = {(r.usage_month.month, r.group_name): (str(r.dollar_cost), r.total_tokens, r.request_count, r.users)
             for r in monthly_group_spend(usage, prices, directory).collect()}
    assert found == {(11, "x"): ("0.21", 4000, 4, 2), (11, "y"): ("0.14", 2000, 2, 1), (12, "x"): ("0.07", 1000, 1, 1),
                     (12, "y"): ("0.07", 1000, 1, 1), (11, None): ("0.07", 1000, 2, 1)}


def test_spellings_that_hide_a_broken_budget(spark):
    # Made-up users: one name composed, decomposed and padded; another whose own spend breaks the limit already.
    costs = spark.createDataFrame(
        [("é@x", 3), ("e\u0301@x", 3), (" É@X ", 3), ("b@x", 9), ("B@x", 1), ("c@x", 1), ("C@x", 1), (None, 5)],
        "requester string, n int").select("requester", *[
            F.col("n").cast("decimal(18,2)").alias(f"dollar_cost_{w}") for w in ("1d", "7d", "30d")])
    directory = spark.createDataFrame([("é@x",), ("b@x",), ("c@x",), ("C@x",), ("d@x",)], "email string")
    defaults = table(spark, DEFAULT_BUDGETS, [{"id": 1, "weekly_dollar_limit": Decimal(8), "updated_at": NOV}])
    found = {r.email: (r.other_spellings, int(r.own_cost_7d), int(r.combined_cost_7d), r.hidden_reason)
             for r in split_identities(directory, costs, spark.createDataFrame([], BUDGET_CONFIGS), defaults).collect()}
    assert found == {"é@x": ([" É@X ", "e\u0301@x"], 3, 9, "weekly_limit"), "b@x": (["B@x"], 9, 10, None)}
