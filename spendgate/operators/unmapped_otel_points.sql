-- Telemetry points per metric, without a session attribute, and of never-registered sessions.
WITH p AS (
  SELECT name,
         CASE metric_type WHEN 'gauge' THEN gauge.attributes WHEN 'sum' THEN sum.attributes
              WHEN 'histogram' THEN histogram.attributes WHEN 'exponential_histogram' THEN exponential_histogram.attributes
              WHEN 'summary' THEN summary.attributes END AS attrs
  FROM otel_metrics
), s AS (SELECT name, attrs['session.id'] AS sid FROM p)
SELECT name, CAST(COUNT(*) AS BIGINT) AS points,
       CAST(COUNT(*) FILTER (WHERE sid IS NULL) AS BIGINT) AS missing_key,
       CAST(COUNT(*) FILTER (WHERE sid IS NOT NULL AND sid NOT IN (SELECT session_id FROM session_registrations)) AS BIGINT) AS unregistered
FROM s GROUP BY name
