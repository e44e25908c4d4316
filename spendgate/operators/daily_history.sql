-- Per requester and UTC date over the 30 days before 2026-11-26 (from 2026-10-27 00:00 to 12:00 UTC).
SELECT requester, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
       CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens,
       CAST(COUNT(*) AS BIGINT) AS request_count
FROM request_log
WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
  AND requester IS NOT NULL
GROUP BY ALL
ORDER BY requester, usage_date DESC
