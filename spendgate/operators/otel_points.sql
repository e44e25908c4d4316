-- Every telemetry row flattened from the struct its metric_type names.
SELECT name, metric_type, unit,
  make_timestamp(CAST((CASE metric_type WHEN 'gauge' THEN gauge.start_time_unix_nano WHEN 'sum' THEN sum.start_time_unix_nano
      WHEN 'histogram' THEN histogram.start_time_unix_nano WHEN 'exponential_histogram' THEN exponential_histogram.start_time_unix_nano
      WHEN 'summary' THEN summary.start_time_unix_nano END // 1000) AS BIGINT)) AS start_time,
  make_timestamp(CAST((CASE metric_type WHEN 'gauge' THEN gauge.time_unix_nano WHEN 'sum' THEN sum.time_unix_nano
      WHEN 'histogram' THEN histogram.time_unix_nano WHEN 'exponential_histogram' THEN exponential_histogram.time_unix_nano
      WHEN 'summary' THEN summary.time_unix_nano END // 1000) AS BIGINT)) AS time,
  CASE metric_type WHEN 'gauge' THEN gauge.attributes WHEN 'sum' THEN sum.attributes
      WHEN 'histogram' THEN histogram.attributes WHEN 'exponential_histogram' THEN exponential_histogram.attributes
      WHEN 'summary' THEN summary.attributes END AS attributes,
  CASE metric_type WHEN 'gauge' THEN gauge.value WHEN 'sum' THEN sum.value END AS value,
  CASE metric_type WHEN 'histogram' THEN histogram.count WHEN 'exponential_histogram' THEN exponential_histogram.count
      WHEN 'summary' THEN summary.count END AS count,
  CASE metric_type WHEN 'histogram' THEN histogram.sum WHEN 'exponential_histogram' THEN exponential_histogram.sum
      WHEN 'summary' THEN summary.sum END AS sum_value,
  CASE metric_type WHEN 'sum' THEN sum.aggregation_temporality WHEN 'histogram' THEN histogram.aggregation_temporality
      WHEN 'exponential_histogram' THEN exponential_histogram.aggregation_temporality END AS temporality,
  CASE metric_type WHEN 'sum' THEN sum.is_monotonic END AS is_monotonic
FROM otel_metrics
