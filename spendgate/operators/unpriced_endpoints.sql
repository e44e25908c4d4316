-- Endpoints of the 30-day window (2026-10-27 00:00 to 2026-11-26 12:00 UTC) with no exactly equal price.
SELECT endpoint_name, CAST(COUNT(*) AS BIGINT) AS request_count,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens,
       CAST(COUNT(DISTINCT requester) AS BIGINT) AS requesters
FROM request_log
WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
  AND endpoint_name NOT IN (SELECT endpoint_name FROM endpoint_prices)
GROUP BY endpoint_name
