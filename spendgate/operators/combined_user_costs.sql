-- Per-requester spend over the request log plus the fallback log (unpriced, no endpoint)
-- at 2026-11-26 12:00 UTC.
WITH priced AS (
WITH g AS (
    SELECT requester, endpoint_name,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN input_tokens ELSE 0 END) AS i1,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN output_tokens ELSE 0 END) AS o1,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN total_tokens ELSE 0 END) AS t1,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-26 00:00:00+00' THEN 1 ELSE 0 END) AS n1,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN input_tokens ELSE 0 END) AS i7,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN output_tokens ELSE 0 END) AS o7,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN total_tokens ELSE 0 END) AS t7,
           SUM(CASE WHEN event_time >= TIMESTAMPTZ '2026-11-23 00:00:00+00' THEN 1 ELSE 0 END) AS n7,
           SUM(input_tokens) AS i30, SUM(output_tokens) AS o30, SUM(total_tokens) AS t30, COUNT(*) AS n30
    FROM (
      SELECT requester, endpoint_name, event_time, input_tokens, output_tokens, total_tokens FROM request_log
      UNION ALL
      SELECT requester, NULL, request_time, input_token_count, output_token_count, input_token_count + output_token_count FROM fallback_log
    ) AS log
    WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00'
      AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
    GROUP BY requester, endpoint_name
  )
  SELECT g.requester, g.endpoint_name,
         CAST(COALESCE(ROUND((CAST(i1 AS DECIMAL(20,0)) * p.input_rate + CAST(o1 AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2)) AS dollar_cost_1d,
         CAST(COALESCE(ROUND((CAST(i7 AS DECIMAL(20,0)) * p.input_rate + CAST(o7 AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2)) AS dollar_cost_7d,
         CAST(COALESCE(ROUND((CAST(i30 AS DECIMAL(20,0)) * p.input_rate + CAST(o30 AS DECIMAL(20,0)) * p.output_rate) * 0.07, 2), 0) AS DECIMAL(18,2)) AS dollar_cost_30d,
         CAST(t1 AS BIGINT) AS total_tokens_1d, CAST(t7 AS BIGINT) AS total_tokens_7d, CAST(t30 AS BIGINT) AS total_tokens_30d,
         CAST(n1 AS BIGINT) AS request_count_1d, CAST(n7 AS BIGINT) AS request_count_7d, CAST(n30 AS BIGINT) AS request_count_30d
  FROM g LEFT JOIN endpoint_prices p ON g.endpoint_name = p.endpoint_name
)
SELECT requester,
       CAST(SUM(dollar_cost_1d) AS DECIMAL(18,2)) AS dollar_cost_1d,
       CAST(SUM(dollar_cost_7d) AS DECIMAL(18,2)) AS dollar_cost_7d,
       CAST(SUM(dollar_cost_30d) AS DECIMAL(18,2)) AS dollar_cost_30d,
       CAST(SUM(total_tokens_1d) AS BIGINT) AS total_tokens_1d,
       CAST(SUM(total_tokens_7d) AS BIGINT) AS total_tokens_7d,
       CAST(SUM(total_tokens_30d) AS BIGINT) AS total_tokens_30d,
       CAST(SUM(request_count_1d) AS BIGINT) AS request_count_1d,
       CAST(SUM(request_count_7d) AS BIGINT) AS request_count_7d,
       CAST(SUM(request_count_30d) AS BIGINT) AS request_count_30d
FROM priced GROUP BY requester
