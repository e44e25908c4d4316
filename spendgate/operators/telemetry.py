"""Client telemetry: flatten OTEL points and attribute them to users via sessions.

A session's owner is the user of its latest registration (greatest
``(registered_at, registration_id)``); its creation time is the first
registration.  A point belongs to the owner of its ``session.id`` attribute.
Totals respect temporality: delta points add up, cumulative points take the
latest point per series and start time, and gauges take their latest point.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from spendgate.functions.periods import windows
from spendgate.schemas import POINT_KINDS

SESSION_KEY = "session.id"
"""Point attribute naming the client session that produced the point."""

_HAS_SUM = ("histogram", "exponential_histogram", "summary")
_HAS_TEMPORALITY = ("sum", "histogram", "exponential_histogram")


def point_field(field: str, kinds=POINT_KINDS) -> Column:
    """``field`` of the point struct named by ``metric_type`` (NULL for other kinds)."""
    out = None
    for k in kinds:
        hit = F.col("metric_type") == k
        out = F.when(hit, F.col(f"{k}.{field}")) if out is None else out.when(hit, F.col(f"{k}.{field}"))
    return out


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch nanoseconds to a timestamp, dividing by 1000 rounding down.

    Nanosecond epochs exceed a double's exact range, so the division is decimal.
    """
    micros = F.floor(ns.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")
    return F.timestamp_micros(micros)


def otel_points(metrics: DataFrame) -> DataFrame:
    """One flat row per data point, read from the struct named by ``metric_type``."""
    return metrics.select(
        "name", "metric_type", "unit",
        ns_to_timestamp(point_field("start_time_unix_nano")).alias("start_time"),
        ns_to_timestamp(point_field("time_unix_nano")).alias("time"),
        point_field("attributes").alias("attributes"),
        point_field("value", ("gauge", "sum")).alias("value"),
        point_field("count", _HAS_SUM).alias("count"),
        point_field("sum", _HAS_SUM).alias("sum_value"),
        point_field("aggregation_temporality", _HAS_TEMPORALITY).alias("temporality"),
        point_field("is_monotonic", ("sum",)).alias("is_monotonic"),
    )


def _comparable(value: Column, kind: DataType) -> Column:
    """``value`` with every map inside it as entries sorted by key, since maps cannot be compared."""
    if isinstance(kind, MapType):
        return F.array_sort(F.map_entries(value))
    if isinstance(kind, ArrayType):
        plain = not isinstance(kind.elementType, (MapType, ArrayType, StructType))
        return value if plain else F.transform(value, lambda x: _comparable(x, kind.elementType))
    if isinstance(kind, StructType):
        fields = F.struct(*[_comparable(value[f.name], f.dataType).alias(f.name) for f in kind])
        return F.when(value.isNotNull(), fields)
    return value


IDENTITY = "identity"
"""A hash of a whole row of the telemetry table.

It only has to tell apart points of one session, name, time and quantity, so 64 bits are plenty.
"""


def identified_points(metrics: DataFrame) -> DataFrame:
    """The telemetry table with its ``IDENTITY``, computed unless the table was stored with it."""
    if IDENTITY in metrics.columns:
        return metrics
    whole = F.struct(*[_comparable(F.col(f.name), f.dataType).alias(f.name) for f in metrics.schema])
    # As text, a value keeps its place even between nulls, which hashes skip.
    return metrics.withColumn(IDENTITY, F.xxhash64(F.to_json(whole)))


def distinct_points(metrics: DataFrame, **wanted: Column) -> DataFrame:
    """``name``, ``metric_type``, ``session_id`` and the ``wanted`` columns of every distinct point.

    Rows that are equal in every column of the table, resource and scope
    included, were exported twice and collapse to one.
    """
    session = F.try_element_at(point_field("attributes"), F.lit(SESSION_KEY))
    return identified_points(metrics).select(
        IDENTITY, "name", "metric_type", session.alias("session_id"),
        *[column.alias(name) for name, column in wanted.items()]).dropDuplicates()


def series_points(metrics: DataFrame) -> DataFrame:
    """Distinct points as parts of their series, with the quantities that add up.

    ``series`` stands for the full attributes of the session's point; ``kind`` says how
    the series adds up: ``gauge`` (latest point), ``cumulative`` (latest per start)
    or ``delta``.  ``qty`` is the value of gauges and sums, else the sum.
    """
    attributes = F.to_json(F.struct(F.array_sort(F.map_entries(point_field("attributes")))))
    cumulative = F.coalesce(F.upper(point_field("aggregation_temporality", _HAS_TEMPORALITY))
                            .contains("CUMULATIVE"), F.lit(False))
    return distinct_points(
        metrics, series=F.xxhash64(attributes),
        start_ns=point_field("start_time_unix_nano"), time_ns=point_field("time_unix_nano"),
        count=point_field("count", _HAS_SUM), qty=F.coalesce(point_field("value", ("gauge", "sum")), point_field("sum", _HAS_SUM)),
        kind=F.when(F.col("metric_type") == "gauge", F.lit("gauge")).when(cumulative, F.lit("cumulative"))
        .otherwise(F.lit("delta")))


def session_owners(registrations: DataFrame) -> DataFrame:
    """Per exact session id: the last registering user and the first registration time."""
    return registrations.groupBy("session_id").agg(
        F.max_by("user_email", F.struct("registered_at", "registration_id")).alias("user_email"),
        F.min("registered_at").alias("created_at"),
    )


def merge_sessions(mappings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Upsert registrations into the session mapping.

    A mapped session keeps its stored ``created_at`` and takes the latest
    registering user; new sessions are inserted; unregistered mapped
    sessions stay.  Merging the same registrations again changes nothing.
    """
    owners = session_owners(registrations).select(
        "session_id", F.col("user_email").alias("_n_user"), F.col("created_at").alias("_n_created"))
    j = mappings.withColumn("_old", F.lit(True)).join(owners, "session_id", "full_outer")
    has_old = F.col("_old").isNotNull()
    return j.select(
        "session_id",
        F.coalesce(F.col("_n_user"), F.col("user_email")).alias("user_email"),
        F.when(has_old, F.col("created_at")).otherwise(F.col("_n_created")).alias("created_at"),
    )


def session_owner_conflicts(registrations: DataFrame) -> DataFrame:
    """Sessions registered by two or more distinct users, with first and last owner."""
    order = F.struct("registered_at", "registration_id")
    per = registrations.groupBy("session_id").agg(
        F.countDistinct("user_email").alias("owners"),
        F.count(F.lit(1)).alias("registrations"),
        F.min_by("user_email", order).alias("first_owner"),
        F.max_by("user_email", order).alias("last_owner"),
    )
    return per.where(F.col("owners") >= 2)


def series_partials(points: DataFrame) -> DataFrame:
    """One row per session series (and start time, for cumulative series) with both partial totals.

    A group carries the running sum (what delta points contribute) and its
    latest point (what cumulative series and gauges contribute); one
    aggregation serves all three kinds, so the points are read once.  Of points
    with equal times, a hash of the whole row decides, whatever their order.
    """
    # One number for both, which keeps the aggregation on hashes.
    order = (F.coalesce("time_ns", F.lit(0)).cast("decimal(19,0)") * F.lit(10 ** 18).cast("decimal(19,0)")
             + F.pmod(IDENTITY, F.lit(10 ** 18)).cast("decimal(18,0)"))
    keys = ["session_id", "name", "metric_type", "series", "kind"]
    return (points.withColumn("start_part", F.when(F.col("kind") == "cumulative", F.col("start_ns")))
            .withColumn("order", order).groupBy(*keys, "start_part").agg(
                F.sum("qty").alias("sum_qty"), F.sum("count").alias("sum_count"),
                F.count(F.lit(1)).alias("points"),
                F.max_by("qty", "order").alias("latest_qty"), F.max_by("count", "order").alias("latest_count")))


def attribute_partials(partials: DataFrame, owners: DataFrame) -> DataFrame:
    """Per (user, metric, type) totals from session-level series partials.

    ``partials`` has per session series ``kind``, ``sum_qty``, ``sum_count``,
    ``points``, ``latest_qty`` and ``latest_count`` (from :func:`series_partials`
    over stored or streamed points); ``owners`` has one row per ``session_id``.
    Owners join the small per-series rows, never the raw points, so a session
    holding a large share of all points costs one row here.
    """
    latest_kind = F.col("kind").isin("gauge", "cumulative")
    j = partials.join(owners.select("session_id", "user_email"), "session_id", "left")
    return j.groupBy("user_email", "name", "metric_type").agg(
        F.sum(F.when(latest_kind, F.col("latest_qty")).otherwise(F.col("sum_qty"))).cast("double").alias("total"),
        F.sum(F.when(latest_kind, F.col("latest_count")).otherwise(F.col("sum_count"))).cast("bigint").alias("count"),
        F.sum("points").cast("bigint").alias("points"),
    )


def attribute_metrics(metrics: DataFrame, registrations: DataFrame) -> DataFrame:
    """Metric totals per (user, metric name, type); unknown sessions stay under a NULL user."""
    return attribute_partials(series_partials(series_points(metrics)), session_owners(registrations))


def unmapped_otel_points(metrics: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per metric name: all points, points without a session, points of unregistered sessions."""
    sid = F.try_element_at(point_field("attributes"), F.lit(SESSION_KEY))
    # One row per name and session enters the join, however many points it stands for.
    per_session = metrics.groupBy("name", sid.alias("session_id")).agg(F.count(F.lit(1)).alias("n"))
    known = registrations.select("session_id").distinct().withColumn("_known", F.lit(True))
    j = per_session.join(known, "session_id", "left")
    no_session = F.col("session_id").isNull()
    counted = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("bigint")
    return j.groupBy("name").agg(
        F.sum("n").cast("bigint").alias("points"),
        counted(no_session).alias("missing_key"),
        counted(~no_session & F.col("_known").isNull()).alias("unregistered"),
    )


def _bucket_estimate(q: float) -> Column:
    """Interpolated estimate of the ``ceil(q x N)``-th observation from merged buckets.

    ``buckets`` is ``array<struct<pos, c>>`` sorted by position; bucket ``i``
    spans ``bounds[i-1]`` to ``bounds[i]``, the first starting at ``lo`` and
    the last ending at ``hi``.
    """
    return F.expr(f"""
      CASE WHEN observations > 0 THEN (
        aggregate(
          buckets,
          named_struct('cum', CAST(0 AS BIGINT), 'est', CAST(NULL AS DOUBLE)),
          (acc, b) -> named_struct(
            'cum', acc.cum + b.c,
            'est', CASE
              WHEN acc.est IS NULL AND b.c > 0 AND acc.cum + b.c >= CAST(ceil({q} * observations) AS BIGINT)
              THEN (
                coalesce(IF(b.pos = 0, lo, try_element_at(explicit_bounds, b.pos)),
                         IF(b.pos >= size(explicit_bounds), hi, try_element_at(explicit_bounds, b.pos + 1)))
                + (coalesce(IF(b.pos >= size(explicit_bounds), hi, try_element_at(explicit_bounds, b.pos + 1)),
                            IF(b.pos = 0, lo, try_element_at(explicit_bounds, b.pos)))
                   - coalesce(IF(b.pos = 0, lo, try_element_at(explicit_bounds, b.pos)),
                              IF(b.pos >= size(explicit_bounds), hi, try_element_at(explicit_bounds, b.pos + 1))))
                  * (CAST(ceil({q} * observations) AS BIGINT) - acc.cum) / b.c)
              ELSE acc.est END)
        ).est)
      END""")


def otel_histogram_quantiles(metrics: DataFrame, registrations: DataFrame) -> DataFrame:
    """Median and 95th percentile per (user, histogram name, bucket bounds).

    Bucket counts of all points are added position by position (one row per
    group and bucket in the shuffle, never whole groups), then each quantile
    is interpolated inside the bucket that holds its rank.
    """
    pts = distinct_points(metrics.where(F.col("metric_type") == "histogram"), **{
        field: F.col(f"histogram.{field}") for field in ("count", "min", "max", "bucket_counts", "explicit_bounds")})
    keys = ["user_email", "name", "explicit_bounds"]
    # One row per point and bucket; a point's count rides on its first row only.
    exploded = pts.select("session_id", "name", "explicit_bounds",
                          F.posexplode_outer("bucket_counts").alias("pos", "c"), "count", "min", "max")
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    per_session = exploded.groupBy("session_id", "name", "explicit_bounds", "pos").agg(
        F.sum("c").alias("c"), F.sum(F.when(first_row, F.col("count"))).alias("n"),
        F.min("min").alias("lo"), F.max("max").alias("hi"))
    owned = per_session.join(session_owners(registrations).select("session_id", "user_email"),
                             "session_id", "left")
    per_bucket = owned.groupBy(*keys, "pos").agg(
        F.sum("c").alias("c"), F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    # A group's array has one entry per bucket: bounded by the histogram's layout.
    merged = per_bucket.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("observations"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(),
                                           F.struct(F.col("pos").cast("int").alias("pos"),
                                                    F.col("c").cast("bigint").alias("c")))))
        .alias("buckets"))
    return merged.select(*keys, "observations",
                         _bucket_estimate(0.5).cast("double").alias("p50"),
                         _bucket_estimate(0.95).cast("double").alias("p95"))


def otel_cost(metrics: DataFrame, registrations: DataFrame, as_of: datetime | str,
              metric: str = "cli.cost.usage") -> DataFrame:
    """Telemetry-reported cost per session owner over the 30-day window."""
    w = windows(as_of)
    lo = int(w.trailing_30d.timestamp()) * 1_000_000_000
    hi = int(w.as_of.timestamp() * 1_000_000) * 1_000
    pts = distinct_points(metrics.where((F.col("name") == metric) & (F.col("metric_type") == "sum")),
                          time_ns=F.col("sum.time_unix_nano"), value=F.col("sum.value"))
    per_session = pts.where((F.col("time_ns") >= lo) & (F.col("time_ns") <= hi)) \
        .groupBy("session_id").agg(F.sum("value").alias("v"))
    owned = per_session.join(session_owners(registrations), "session_id")
    return owned.groupBy("user_email").agg(F.sum("v").alias("otel_cost"))


def otel_cost_reconciliation(metrics: DataFrame, registrations: DataFrame, costs: DataFrame,
                             as_of: datetime | str, metric: str = "cli.cost.usage") -> DataFrame:
    """Telemetry cost beside gateway cost (30 days) per user; a missing side is NULL."""
    gateway = costs.where(F.col("requester").isNotNull()).select(
        F.col("requester").alias("user_email"), F.col("dollar_cost_30d").alias("gateway_cost"))
    j = otel_cost(metrics, registrations, as_of, metric).join(gateway, "user_email", "full_outer")
    return j.select("user_email", "otel_cost", "gateway_cost",
                    (F.col("otel_cost") - F.col("gateway_cost").cast("double")).alias("difference"))


def ownership_periods(registrations: DataFrame) -> DataFrame:
    """Per session, who owned it from when (``since_ns``) until when (``until_ns``, exclusive), in epoch nanoseconds.

    Registrations by the user who already owns the session start no new period.
    """
    by_time = Window.partitionBy("session_id").orderBy("registered_at", "registration_id")
    periods = Window.partitionBy("session_id").orderBy("since_ns")
    # Of registrations at one time, the last one counts.
    at_once = registrations.groupBy("session_id", "registered_at").agg(
        F.max("registration_id").alias("registration_id"), F.max_by("user_email", "registration_id").alias("user_email"))
    changes = (at_once.withColumn("before", F.lag("user_email").over(by_time))
               .where(F.col("before").isNull() | (F.col("before") != F.col("user_email")))
               .select("session_id", "user_email", (F.unix_micros("registered_at") * 1000).alias("since_ns")))
    return changes.withColumn("until_ns", F.lead("since_ns").over(periods))


def owner_at_time_metrics(metrics: DataFrame, registrations: DataFrame) -> DataFrame:
    """Metric totals per (user, metric name, type), under the user who owned the session when a point was made.

    Cumulative points count by their increase.  Increases within one period of
    ownership add up to its last point minus the last point before it, so a series
    is one row per period before it is put in order.  Of a gauge, each user has the
    latest point.  Points before the first registration stay under a NULL user.
    """
    periods = ownership_periods(registrations)
    points = series_points(metrics).withColumn("qty", F.coalesce("qty", F.lit(0.0)))
    points = points.withColumn("count", F.when(~F.col("metric_type").isin("gauge", "sum"), F.coalesce("count", F.lit(0))))
    owned = points.join(periods, (points["session_id"] == periods["session_id"]) & (F.col("time_ns") >= F.col("since_ns"))
                        & (F.col("until_ns").isNull() | (F.col("time_ns") < F.col("until_ns"))), "left").drop(periods["session_id"])
    series = ["session_id", "name", "metric_type", "series", "kind"]
    # The start only parts cumulative series.
    start = F.when(F.col("kind") == "cumulative", F.col("start_ns")).alias("start_part")
    parts = owned.groupBy(*series, start, "user_email", "since_ns").agg(
        F.sum("qty").alias("sum_qty"), F.sum("count").alias("sum_count"), F.count(F.lit(1)).alias("points"),
        F.max(F.struct("time_ns", "qty", "count")).alias("last"))
    before = Window.partitionBy(*series, "start_part").orderBy(F.col("since_ns").asc_nulls_first())
    of_user = Window.partitionBy(*series, "user_email").orderBy(F.col("last").desc())
    parts = parts.withColumns({"previous": F.lag("last").over(before), "latest": F.row_number().over(of_user) == 1})

    def part(quantity: str) -> Column:
        increase = F.col(f"last.{quantity}") - F.coalesce(F.col(f"previous.{quantity}"), F.lit(0))
        return (F.when(F.col("kind") == "cumulative", increase)
                .when(F.col("kind") == "delta", F.col(f"sum_{quantity}")).when(F.col("latest"), F.col(f"last.{quantity}")))

    return parts.groupBy("user_email", "name", "metric_type").agg(
        F.sum(part("qty")).cast("double").alias("total"), F.sum(part("count")).alias("count"),
        F.sum("points").alias("points"))
