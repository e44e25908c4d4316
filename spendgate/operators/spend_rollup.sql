-- Spend by month, endpoint and requester type with every subtotal, from costs rounded per requester.
WITH g AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS usage_month, endpoint_name, requester_type, requester,
         SUM(input_tokens) AS i, SUM(output_tokens) AS o, SUM(total_tokens) AS t, COUNT(*) AS n
  FROM request_log GROUP BY ALL
), c AS (
  SELECT g.*, CAST(COALESCE(ROUND((CAST(i AS DECIMAL(20,0)) * p.input_rate + CAST(o AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2)) AS cost
  FROM g LEFT JOIN endpoint_prices p ON g.endpoint_name = p.endpoint_name
)
SELECT usage_month, endpoint_name, requester_type, GROUPING(usage_month) = 1 AS all_months,
       GROUPING(endpoint_name) = 1 AS all_endpoints, GROUPING(requester_type) = 1 AS all_types,
       CAST(SUM(cost) AS DECIMAL(18,2)) AS dollar_cost, CAST(SUM(t) AS BIGINT) AS total_tokens,
       CAST(SUM(n) AS BIGINT) AS request_count, COUNT(DISTINCT requester) AS users
FROM c GROUP BY CUBE (usage_month, endpoint_name, requester_type)
