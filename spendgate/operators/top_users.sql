-- Ten heaviest requesters by total tokens in November 2026 up to 2026-11-26 12:00 UTC.
WITH per AS (
  SELECT requester, CAST(SUM(total_tokens) AS BIGINT) AS total_tokens, CAST(COUNT(*) AS BIGINT) AS request_count
  FROM request_log
  WHERE event_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
    AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
  GROUP BY requester
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_tokens DESC NULLS LAST, request_count DESC, requester ASC NULLS LAST) AS BIGINT) AS rank,
       requester, total_tokens, request_count
FROM per
ORDER BY rank
LIMIT 10
