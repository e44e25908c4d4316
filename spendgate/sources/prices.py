"""The price list: billing units per input and output token per endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.functions.money import unit_price_col


def price_table(prices: DataFrame) -> DataFrame:
    """Validated price list with the dollar value of a billing unit.

    The plan fails when an endpoint name occurs twice (its usage would be
    charged twice by the join) or a rate is NULL or negative.  Names are
    kept exactly; case, spaces and Unicode form distinguish endpoints.
    The check is part of the plan, so it costs no separate pass.
    """
    grouped = prices.groupBy("endpoint_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("input_rate").alias("input_rate"),
        F.first("output_rate").alias("output_rate"),
    )
    bad_rate = (F.col("input_rate").isNull() | F.col("output_rate").isNull()
                | (F.col("input_rate") < 0) | (F.col("output_rate") < 0))
    name = F.coalesce("endpoint_name", F.lit("NULL"))
    valid = (F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("price list repeats endpoint "), name)))
             .when(bad_rate, F.raise_error(F.concat(F.lit("NULL or negative rate for endpoint "), name)))
             .otherwise(F.lit(True)).cast("boolean"))
    # A filter runs whichever columns are read afterwards.
    return grouped.where(valid).select(
        "endpoint_name",
        "input_rate",
        "output_rate",
        unit_price_col().alias("unit_price"),
    )
