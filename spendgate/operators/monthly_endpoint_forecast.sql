-- Spend per endpoint in November 2026 up to the 26th at noon, 25.5 of 30 days, and projected to its end.
WITH g AS (
  SELECT requester, endpoint_name, SUM(input_tokens) AS i, SUM(output_tokens) AS o
  FROM request_log
  WHERE event_time BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-26 12:00:00+00'
  GROUP BY ALL
), c AS (
  SELECT g.endpoint_name, SUM(CAST(COALESCE(ROUND((CAST(i AS DECIMAL(20,0)) * p.input_rate + CAST(o AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2))) AS cost
  FROM g LEFT JOIN endpoint_prices p ON g.endpoint_name = p.endpoint_name GROUP BY ALL
)
SELECT endpoint_name, CAST(cost AS DECIMAL(18,2)) AS month_to_date_cost,
       -- Half a cent and the whole part of the quotient round half up exactly.
       CAST((CAST(cost * 100 AS HUGEINT) * 600 + 255) // 510 / 100.0 AS DECIMAL(18,2)) AS projected_cost
FROM c
