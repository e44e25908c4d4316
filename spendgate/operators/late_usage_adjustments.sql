-- Per delivery: each requester's bill of an earlier month with the delivery, minus the bill before it.
WITH d AS (SELECT DISTINCT loaded_at FROM request_loads),
r AS (
  SELECT NULL AS loaded_at, requester, endpoint_name, event_time, input_tokens, output_tokens FROM request_log
  UNION ALL
  SELECT loaded_at, requester, endpoint_name, event_time, input_tokens, output_tokens FROM request_loads
  WHERE event_time IS NOT NULL
), m AS (SELECT *, CAST(date_trunc('month', event_time) AS DATE) AS usage_month FROM r),
g AS (
  SELECT d.loaded_at, requester, usage_month, endpoint_name,
         SUM(input_tokens) AS i, SUM(output_tokens) AS o,
         SUM(input_tokens) FILTER (m.loaded_at IS DISTINCT FROM d.loaded_at) AS i0,
         SUM(output_tokens) FILTER (m.loaded_at IS DISTINCT FROM d.loaded_at) AS o0,
         COUNT(*) FILTER (m.loaded_at = d.loaded_at) AS n
  FROM d JOIN m ON m.loaded_at IS NULL OR m.loaded_at <= d.loaded_at
  WHERE usage_month < CAST(date_trunc('month', d.loaded_at) AS DATE)
  GROUP BY ALL
)
SELECT loaded_at, requester, usage_month, CAST(SUM(n) AS BIGINT) AS late_requests,
       CAST(SUM(CAST(COALESCE(ROUND((CAST(i AS DECIMAL(20,0)) * p.input_rate + CAST(o AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2))) - SUM(CAST(COALESCE(ROUND((CAST(i0 AS DECIMAL(20,0)) * p.input_rate + CAST(o0 AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS adjustment
FROM g LEFT JOIN endpoint_prices p ON g.endpoint_name = p.endpoint_name
GROUP BY loaded_at, requester, usage_month HAVING SUM(n) > 0
