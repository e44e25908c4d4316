-- Telemetry per owner of the session at the time of each point, point by point.
WITH p AS (
  SELECT name, metric_type, CASE metric_type WHEN 'gauge' THEN gauge.attributes WHEN 'sum' THEN sum.attributes WHEN 'histogram' THEN histogram.attributes WHEN 'exponential_histogram' THEN exponential_histogram.attributes WHEN 'summary' THEN summary.attributes END AS attributes,
         CASE metric_type WHEN 'gauge' THEN gauge.start_time_unix_nano WHEN 'sum' THEN sum.start_time_unix_nano WHEN 'histogram' THEN histogram.start_time_unix_nano WHEN 'exponential_histogram' THEN exponential_histogram.start_time_unix_nano WHEN 'summary' THEN summary.start_time_unix_nano END AS start_ns, CASE metric_type WHEN 'gauge' THEN gauge.time_unix_nano WHEN 'sum' THEN sum.time_unix_nano WHEN 'histogram' THEN histogram.time_unix_nano WHEN 'exponential_histogram' THEN exponential_histogram.time_unix_nano WHEN 'summary' THEN summary.time_unix_nano END AS ns,
         COALESCE(CASE metric_type WHEN 'gauge' THEN gauge.value WHEN 'sum' THEN sum.value END, CASE metric_type WHEN 'histogram' THEN histogram.sum WHEN 'exponential_histogram' THEN exponential_histogram.sum WHEN 'summary' THEN summary.sum END, 0) AS q, COALESCE(CASE metric_type WHEN 'histogram' THEN histogram.count WHEN 'exponential_histogram' THEN exponential_histogram.count WHEN 'summary' THEN summary.count END, 0) AS n,
         COALESCE(upper(CASE metric_type WHEN 'sum' THEN sum.aggregation_temporality WHEN 'histogram' THEN histogram.aggregation_temporality WHEN 'exponential_histogram' THEN exponential_histogram.aggregation_temporality END) LIKE '%CUMULATIVE%', FALSE) AND metric_type <> 'gauge' AS cumulative
  FROM (SELECT DISTINCT * FROM otel_metrics)
), o AS (
  SELECT *, (SELECT arg_max(r.user_email, (r.registered_at, r.registration_id)) FROM session_registrations r
             WHERE r.session_id = p.attributes['session.id'] AND epoch_us(r.registered_at) * 1000 <= p.ns) AS user_email
  FROM p
), s AS (
  SELECT *, q - COALESCE(LAG(q) OVER w, 0) AS dq, n - COALESCE(LAG(n) OVER w, 0) AS dn,
         ROW_NUMBER() OVER (PARTITION BY name, metric_type, attributes, user_email ORDER BY ns DESC NULLS LAST, q DESC) AS latest
  FROM o WINDOW w AS (PARTITION BY name, metric_type, attributes, cumulative, start_ns ORDER BY ns NULLS FIRST, q, n)
)
SELECT user_email, name, metric_type,
       CAST(SUM(CASE WHEN cumulative THEN dq WHEN metric_type <> 'gauge' OR latest = 1 THEN q ELSE 0 END) AS DOUBLE) AS total,
       CASE WHEN metric_type NOT IN ('gauge', 'sum') THEN CAST(SUM(CASE WHEN cumulative THEN dn ELSE n END) AS BIGINT) END AS count,
       COUNT(*) AS points
FROM s GROUP BY user_email, name, metric_type
