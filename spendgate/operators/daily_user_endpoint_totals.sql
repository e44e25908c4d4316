-- Daily totals per (requester, endpoint, UTC date) over the whole log.
SELECT requester, endpoint_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
       CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens,
       CAST(SUM(total_tokens) AS BIGINT) AS total_tokens,
       CAST(COUNT(*) AS BIGINT) AS request_count
FROM request_log
GROUP BY ALL
