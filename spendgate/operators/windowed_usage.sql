-- Tokens and requests per (requester, endpoint) at 2026-11-26 12:00 UTC.
-- Windows start at 00:00 UTC of 2026-11-26 (1d), Monday 2026-11-23 (7d) and 2026-10-27 (30d).
SELECT requester, endpoint_name,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN input_tokens ELSE 0 END) AS BIGINT) AS input_tokens_1d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN output_tokens ELSE 0 END) AS BIGINT) AS output_tokens_1d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN total_tokens ELSE 0 END) AS BIGINT) AS total_tokens_1d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN 1 ELSE 0 END) AS BIGINT) AS request_count_1d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN input_tokens ELSE 0 END) AS BIGINT) AS input_tokens_7d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN output_tokens ELSE 0 END) AS BIGINT) AS output_tokens_7d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN total_tokens ELSE 0 END) AS BIGINT) AS total_tokens_7d,
       CAST(SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN 1 ELSE 0 END) AS BIGINT) AS request_count_7d,
       CAST(SUM(input_tokens) AS BIGINT) AS input_tokens_30d,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens_30d,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens_30d,
       CAST(COUNT(*) AS BIGINT) AS request_count_30d
FROM request_log
WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
GROUP BY requester, endpoint_name
