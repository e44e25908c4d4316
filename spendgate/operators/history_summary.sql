-- Per requester: active days of the 30 days before 2026-11-26 12:00 UTC (newest first), total and floor average.
WITH days AS (
  SELECT requester, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
         CAST(SUM(input_tokens) AS BIGINT) AS input_tokens, CAST(SUM(output_tokens) AS BIGINT) AS output_tokens,
         CAST(SUM(total_tokens) AS BIGINT) AS total_tokens, CAST(COUNT(*) AS BIGINT) AS request_count
  FROM request_log
  WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
    AND requester IS NOT NULL
  GROUP BY ALL
)
SELECT requester,
       list({'usage_date': usage_date, 'input_tokens': input_tokens, 'output_tokens': output_tokens,
             'total_tokens': total_tokens, 'request_count': request_count} ORDER BY usage_date DESC) AS days,
       CAST(COUNT(*) AS BIGINT) AS active_days,
       CAST(SUM(COALESCE(total_tokens, 0)) AS BIGINT) AS total_tokens_30d,
       CAST(SUM(COALESCE(total_tokens, 0)) // COUNT(*) AS BIGINT) AS daily_average
FROM days GROUP BY requester
