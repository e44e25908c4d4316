"""Declared schemas of every table the service reads or writes.

Tables are always read with these schemas, never inferred, so a file with a
missing column reads as NULLs instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
"""Stored dollar amounts: limits, snapshots, warning amounts."""

COST = DecimalType(18, 2)
"""Computed dollar totals, wide enough for sums over many groups."""

RATE = DecimalType(12, 9)
"""Billing units per token."""


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


USAGE = _fields(
    ("requester", StringType()),
    ("requester_type", StringType()),
    ("endpoint_name", StringType()),
    ("event_time", TimestampType()),
    ("input_tokens", LongType()),
    ("output_tokens", LongType()),
    ("total_tokens", LongType()),
    ("destination_model", StringType()),
)

FALLBACK = _fields(
    ("requester", StringType()),
    ("request_time", TimestampType()),
    ("input_token_count", LongType()),
    ("output_token_count", LongType()),
    ("input_character_count", LongType()),
    ("output_character_count", LongType()),
)

PRICES = _fields(
    ("endpoint_name", StringType()),
    ("input_rate", RATE),
    ("output_rate", RATE),
)

DEFAULT_BUDGETS = _fields(
    ("id", LongType()),
    ("daily_dollar_limit", MONEY),
    ("weekly_dollar_limit", MONEY),
    ("monthly_dollar_limit", MONEY),
    ("updated_at", TimestampType()),
    ("updated_by", StringType()),
)

BUDGET_CONFIGS = _fields(
    ("id", LongType()),
    ("entity_type", StringType()),
    ("entity_id", StringType()),
    ("daily_dollar_limit", MONEY),
    ("weekly_dollar_limit", MONEY),
    ("monthly_dollar_limit", MONEY),
    ("is_custom", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("created_by", StringType()),
)

BUDGET_CHANGES = _fields(
    ("change_id", LongType()),
    ("action", StringType()),
    ("entity_type", StringType()),
    ("entity_id", StringType()),
    ("daily_dollar_limit", MONEY),
    ("weekly_dollar_limit", MONEY),
    ("monthly_dollar_limit", MONEY),
    ("is_custom", BooleanType()),
    ("changed_at", TimestampType()),
    ("changed_by", StringType()),
)

WARNINGS = _fields(
    ("id", LongType()),
    ("user_id", StringType()),
    ("reason", StringType()),
    ("dollar_usage", MONEY),
    ("dollar_limit", MONEY),
    ("enforced_at", TimestampType()),
    ("expires_at", TimestampType()),
    ("resolved_at", TimestampType()),
    ("is_active", BooleanType()),
)

SNAPSHOTS = _fields(
    ("id", LongType()),
    ("user_id", StringType()),
    ("dollar_cost_1d", MONEY),
    ("dollar_cost_7d", MONEY),
    ("dollar_cost_30d", MONEY),
    ("total_tokens_1d", LongType()),
    ("total_tokens_7d", LongType()),
    ("total_tokens_30d", LongType()),
    ("request_count_1d", LongType()),
    ("request_count_7d", LongType()),
    ("request_count_30d", LongType()),
    ("updated_at", TimestampType()),
)

AUDIT_LOG = _fields(
    ("id", LongType()),
    ("action", StringType()),
    ("user_id", StringType()),
    ("details", StringType()),
    ("created_at", TimestampType()),
)

SESSION_REGISTRATIONS = _fields(
    ("registration_id", LongType()),
    ("session_id", StringType()),
    ("user_email", StringType()),
    ("registered_at", TimestampType()),
)

SESSION_MAPPINGS = _fields(
    ("session_id", StringType()),
    ("user_email", StringType()),
    ("created_at", TimestampType()),
)

USER_DIRECTORY = _fields(
    ("email", StringType()),
    ("display_name", StringType()),
    ("groups", ArrayType(StringType())),
)

# --- OpenTelemetry metrics: one row per data point, one struct per kind ---

ATTRS = MapType(StringType(), StringType(), True)

_EXEMPLARS = ArrayType(
    _fields(
        ("time_unix_nano", LongType()),
        ("value", DoubleType()),
        ("span_id", StringType()),
        ("trace_id", StringType()),
        ("filtered_attributes", ATTRS),
    )
)

_BUCKETS = _fields(("offset", IntegerType()), ("bucket_counts", ArrayType(LongType())))

OTEL_METRICS = _fields(
    ("name", StringType()),
    ("description", StringType()),
    ("unit", StringType()),
    ("metric_type", StringType()),
    (
        "gauge",
        _fields(
            ("start_time_unix_nano", LongType()),
            ("time_unix_nano", LongType()),
            ("value", DoubleType()),
            ("exemplars", _EXEMPLARS),
            ("attributes", ATTRS),
            ("flags", IntegerType()),
        ),
    ),
    (
        "sum",
        _fields(
            ("start_time_unix_nano", LongType()),
            ("time_unix_nano", LongType()),
            ("value", DoubleType()),
            ("exemplars", _EXEMPLARS),
            ("attributes", ATTRS),
            ("flags", IntegerType()),
            ("aggregation_temporality", StringType()),
            ("is_monotonic", BooleanType()),
        ),
    ),
    (
        "histogram",
        _fields(
            ("start_time_unix_nano", LongType()),
            ("time_unix_nano", LongType()),
            ("count", LongType()),
            ("sum", DoubleType()),
            ("bucket_counts", ArrayType(LongType())),
            ("explicit_bounds", ArrayType(DoubleType())),
            ("exemplars", _EXEMPLARS),
            ("attributes", ATTRS),
            ("flags", IntegerType()),
            ("min", DoubleType()),
            ("max", DoubleType()),
            ("aggregation_temporality", StringType()),
        ),
    ),
    (
        "exponential_histogram",
        _fields(
            ("start_time_unix_nano", LongType()),
            ("time_unix_nano", LongType()),
            ("count", LongType()),
            ("sum", DoubleType()),
            ("scale", IntegerType()),
            ("zero_count", LongType()),
            ("positive_bucket", _BUCKETS),
            ("negative_bucket", _BUCKETS),
            ("exemplars", _EXEMPLARS),
            ("attributes", ATTRS),
            ("flags", IntegerType()),
            ("min", DoubleType()),
            ("max", DoubleType()),
            ("zero_threshold", DoubleType()),
            ("aggregation_temporality", StringType()),
        ),
    ),
    (
        "summary",
        _fields(
            ("start_time_unix_nano", LongType()),
            ("time_unix_nano", LongType()),
            ("count", LongType()),
            ("sum", DoubleType()),
            (
                "quantile_values",
                ArrayType(_fields(("quantile", DoubleType()), ("value", DoubleType()))),
            ),
            ("attributes", ATTRS),
            ("flags", IntegerType()),
        ),
    ),
    ("metadata", ATTRS),
    ("resource", _fields(("attributes", ATTRS), ("dropped_attributes_count", IntegerType()))),
    (
        "instrumentation_scope",
        _fields(
            ("name", StringType()),
            ("version", StringType()),
            ("attributes", ATTRS),
            ("dropped_attributes_count", IntegerType()),
        ),
    ),
    ("resource_schema_url", StringType()),
    ("metric_schema_url", StringType()),
)

POINT_KINDS = ("gauge", "sum", "histogram", "exponential_histogram", "summary")

# --- Derived shapes ---

VERDICTS = _fields(
    ("user_email", StringType()),
    ("allowed", BooleanType()),
    ("reason", StringType()),
    ("usage", MONEY),
    ("limit", MONEY),
    ("period", StringType()),
)
"""The allow/deny table read by the per-request budget check."""

INGESTED_USAGE = StructType(USAGE.fields + [StructField("event_date", DateType(), True)])

_DELIVERY = [StructField("load_id", LongType(), False), StructField("loaded_at", TimestampType(), False)]

TABLES: dict[str, StructType] = {
    "request_log": USAGE,
    "request_loads": StructType(_DELIVERY + USAGE.fields),
    "fallback_loads": StructType(_DELIVERY + FALLBACK.fields),
    "fallback_log": FALLBACK,
    "endpoint_prices": PRICES,
    "default_budgets": DEFAULT_BUDGETS,
    "budget_configs": BUDGET_CONFIGS,
    "budget_changes": BUDGET_CHANGES,
    "budget_warnings": WARNINGS,
    "usage_snapshots": SNAPSHOTS,
    "audit_log": AUDIT_LOG,
    "session_registrations": SESSION_REGISTRATIONS,
    "session_mappings": SESSION_MAPPINGS,
    "otel_metrics": OTEL_METRICS,
    "user_directory": USER_DIRECTORY,
    "budget_verdicts": VERDICTS,
}

STATE_TABLES = (
    "budget_configs",
    "default_budgets",
    "budget_warnings",
    "usage_snapshots",
    "audit_log",
    "session_mappings",
)
"""The six live state tables of the service."""
