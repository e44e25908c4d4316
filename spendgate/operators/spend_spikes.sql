-- Days with over three times the mean cost of the 14 days before, at least 5 dollars.
WITH g AS (
  SELECT requester, endpoint_name, CAST(event_time AS DATE) AS d, SUM(input_tokens) AS i, SUM(output_tokens) AS o
  FROM request_log WHERE requester <> '' GROUP BY ALL
), c AS (
  SELECT requester, d, SUM(CAST(COALESCE(ROUND((CAST(i AS DECIMAL(20,0)) * p.input_rate + CAST(o AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2))) AS cost
  FROM g LEFT JOIN endpoint_prices p ON g.endpoint_name = p.endpoint_name GROUP BY ALL
), b AS (
  SELECT requester, d, cost, COALESCE((SELECT SUM(e.cost) FROM c e WHERE e.requester = c.requester
                                       AND e.d BETWEEN c.d - 14 AND c.d - 1), 0) AS past
  FROM c
)
SELECT requester, d AS usage_date, CAST(cost AS DECIMAL(18,2)) AS dollar_cost,
       -- Half a cent and the whole part of the quotient round half up exactly.
       CAST((CAST(past * 100 AS HUGEINT) + 7) // 14 / 100.0 AS DECIMAL(18,2)) AS baseline_cost
FROM b
WHERE cost >= 5 AND cost * 14 > past * 3 AND d >= (SELECT CAST(MIN(event_time) AS DATE) + 14 FROM request_log)
