-- Runs of requests without a gap of over 30 minutes, request by request.
WITH r AS (
  SELECT *, LAG(event_time) OVER (PARTITION BY requester ORDER BY event_time) AS before
  FROM request_log WHERE requester <> ''
), s AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY requester ORDER BY event_time) AS session
  FROM r
), g AS (
  SELECT requester, session, endpoint_name, MIN(event_time) AS first, MAX(event_time) AS last, COUNT(*) AS n,
         SUM(input_tokens) AS i, SUM(output_tokens) AS o, SUM(total_tokens) AS t
  FROM s GROUP BY ALL
)
SELECT requester, MIN(first) AS session_start, MAX(last) AS session_end, CAST(SUM(n) AS BIGINT) AS request_count,
       CAST(SUM(t) AS BIGINT) AS total_tokens, CAST(SUM(CAST(COALESCE(ROUND((CAST(i AS DECIMAL(20,0)) * p.input_rate + CAST(o AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS dollar_cost
FROM g LEFT JOIN endpoint_prices p ON g.endpoint_name = p.endpoint_name GROUP BY requester, session
