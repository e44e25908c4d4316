-- Telemetry totals per (session owner, metric, type); identical points once; temporality respected.
WITH owners AS (
  SELECT session_id, arg_max(user_email, (registered_at, registration_id)) AS user_email
  FROM session_registrations GROUP BY session_id
), pts AS (
  SELECT name, metric_type,
    CASE metric_type WHEN 'gauge' THEN gauge.start_time_unix_nano WHEN 'sum' THEN sum.start_time_unix_nano
      WHEN 'histogram' THEN histogram.start_time_unix_nano WHEN 'exponential_histogram' THEN exponential_histogram.start_time_unix_nano
      WHEN 'summary' THEN summary.start_time_unix_nano END AS st,
    CASE metric_type WHEN 'gauge' THEN gauge.time_unix_nano WHEN 'sum' THEN sum.time_unix_nano
      WHEN 'histogram' THEN histogram.time_unix_nano WHEN 'exponential_histogram' THEN exponential_histogram.time_unix_nano
      WHEN 'summary' THEN summary.time_unix_nano END AS t,
    CASE metric_type WHEN 'gauge' THEN gauge.attributes WHEN 'sum' THEN sum.attributes
      WHEN 'histogram' THEN histogram.attributes WHEN 'exponential_histogram' THEN exponential_histogram.attributes
      WHEN 'summary' THEN summary.attributes END AS attrs,
    CASE metric_type WHEN 'gauge' THEN gauge.value WHEN 'sum' THEN sum.value
      WHEN 'histogram' THEN histogram.sum WHEN 'exponential_histogram' THEN exponential_histogram.sum
      WHEN 'summary' THEN summary.sum END AS qty,
    CASE metric_type WHEN 'histogram' THEN histogram.count WHEN 'exponential_histogram' THEN exponential_histogram.count
      WHEN 'summary' THEN summary.count END AS cnt,
    CASE metric_type WHEN 'sum' THEN sum.aggregation_temporality WHEN 'histogram' THEN histogram.aggregation_temporality
      WHEN 'exponential_histogram' THEN exponential_histogram.aggregation_temporality END AS temporality,
    histogram.bucket_counts AS buckets
  FROM (SELECT DISTINCT * FROM otel_metrics)
), typed AS (
  SELECT p.*, o.user_email,
         CASE WHEN metric_type = 'gauge' THEN 'gauge'
              WHEN upper(coalesce(temporality, '')) LIKE '%CUMULATIVE%' THEN 'cumulative' ELSE 'delta' END AS kind
  FROM pts p LEFT JOIN owners o ON o.session_id = p.attrs['session.id']
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY name, metric_type, attrs, CASE WHEN kind = 'cumulative' THEN st END
      ORDER BY t DESC) AS newest
  FROM typed
)
SELECT user_email, name, metric_type,
       CAST(SUM(qty) FILTER (WHERE kind = 'delta' OR newest = 1) AS DOUBLE) AS total,
       CAST(SUM(cnt) FILTER (WHERE kind = 'delta' OR newest = 1) AS BIGINT) AS count,
       CAST(COUNT(*) AS BIGINT) AS points
FROM ranked
GROUP BY user_email, name, metric_type
