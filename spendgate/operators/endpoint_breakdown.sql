-- Tokens and requests per endpoint in November 2026 up to 2026-11-26 12:00 UTC.
SELECT endpoint_name, CAST(SUM(total_tokens) AS BIGINT) AS total_tokens, CAST(COUNT(*) AS BIGINT) AS request_count
FROM request_log
WHERE event_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
GROUP BY endpoint_name
ORDER BY total_tokens DESC NULLS LAST, endpoint_name
