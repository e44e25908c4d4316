"""The request log and the older fallback log.

Every usage report and cost job starts from :func:`usage_scan`, whose time
bounds are literals so that Parquet row groups outside them are skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.functions.periods import utc
from spendgate.schemas import USAGE

USAGE_COLUMNS = [f.name for f in USAGE.fields]


def usage_scan(usage: DataFrame, since: datetime | str, as_of: datetime | str) -> DataFrame:
    """Rows with ``since <= event_time <= as_of``; nothing else is filtered.

    NULL or empty requesters, unpriced endpoints, NULL token counts and
    repeated rows all stay.  Rows with NULL ``event_time`` fall outside.
    """
    lo, hi = utc(since), utc(as_of)
    rows = usage.where((F.col("event_time") >= F.lit(lo)) & (F.col("event_time") <= F.lit(hi)))
    if "event_date" in usage.columns:
        # The ingested table is partitioned by the UTC date of event_time; Spark does not
        # derive that bound from event_time, so state it for partition pruning.
        rows = rows.where(F.col("event_date").between(F.lit(lo.date()), F.lit(hi.date())))
    return rows


def _plus_or_null(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), a + b)


def adapt_fallback_usage(fallback: DataFrame) -> DataFrame:
    """Fallback rows in the request-log shape, counts as recorded.

    The fallback log has no endpoint, so these rows count tokens and
    requests but are never priced.  Missing counts stay NULL.
    """
    return fallback.select(
        F.col("requester"),
        F.lit(None).cast("string").alias("requester_type"),
        F.lit(None).cast("string").alias("endpoint_name"),
        F.col("request_time").alias("event_time"),
        F.col("input_token_count").alias("input_tokens"),
        F.col("output_token_count").alias("output_tokens"),
        _plus_or_null(F.col("input_token_count"), F.col("output_token_count")).alias("total_tokens"),
        F.lit(None).cast("string").alias("destination_model"),
    )


def estimated_count(count: Column, chars: Column) -> Column:
    """A stored token count, else ``floor((characters + 1) / 4)``, else NULL."""
    return F.coalesce(count, F.floor((chars + F.lit(1)) / F.lit(4)).cast("bigint"))


def estimate_from_text(df: DataFrame, text_col: str, count_col: str) -> DataFrame:
    """Fill missing ``count_col`` values from the text: ``floor((characters + 1) / 4)``.

    Adds ``<count_col>_estimated``, true exactly where the text was used.
    """
    chars = F.length(F.col(text_col)).cast("bigint")
    return df.withColumns({
        f"{count_col}_estimated": F.col(count_col).isNull() & F.col(text_col).isNotNull(),
        count_col: estimated_count(F.col(count_col).cast("bigint"), chars),
    })


def estimate_tokens(fallback: DataFrame) -> DataFrame:
    """Fill missing fallback token counts from character counts, flagging fills."""
    return fallback.select(
        "requester",
        "request_time",
        estimated_count(F.col("input_token_count"), F.col("input_character_count")).alias("input_tokens"),
        (F.col("input_token_count").isNull() & F.col("input_character_count").isNotNull()).alias("input_estimated"),
        estimated_count(F.col("output_token_count"), F.col("output_character_count")).alias("output_tokens"),
        (F.col("output_token_count").isNull() & F.col("output_character_count").isNotNull()).alias("output_estimated"),
    )


def fallback_as_usage(fallback: DataFrame) -> DataFrame:
    """Fallback rows in the request-log shape with estimated token counts.

    ``tokens_estimated`` marks rows where either count came from characters.
    """
    est = estimate_tokens(fallback)
    return est.select(
        F.col("requester"),
        F.lit(None).cast("string").alias("requester_type"),
        F.lit(None).cast("string").alias("endpoint_name"),
        F.col("request_time").alias("event_time"),
        F.col("input_tokens"),
        F.col("output_tokens"),
        _plus_or_null(F.col("input_tokens"), F.col("output_tokens")).alias("total_tokens"),
        F.lit(None).cast("string").alias("destination_model"),
        (F.col("input_estimated") | F.col("output_estimated")).alias("tokens_estimated"),
    )


def quarantined_rows(request_loads: DataFrame, fallback_loads: DataFrame) -> DataFrame:
    """Delivered rows that ingestion sets aside because they have no event time.

    ``source`` names the log; the other columns are as delivered, with what a
    log does not have left NULL.  Together with the ingested rows these are
    all rows delivered, per log and load.
    """
    requests = request_loads.where("event_time is null").withColumn("source", F.lit("request_log"))
    fallback = fallback_loads.where("request_time is null").withColumn("source", F.lit("fallback_log")) \
        .withColumnsRenamed({"input_token_count": "input_tokens", "output_token_count": "output_tokens"})
    return requests.unionByName(fallback, allowMissingColumns=True).select(
        "source", "load_id", "loaded_at", "requester", "requester_type", "endpoint_name", "input_tokens",
        "output_tokens", "total_tokens", "destination_model", "input_character_count", "output_character_count")
