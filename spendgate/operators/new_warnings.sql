-- New warnings at 2026-11-26 12:00 UTC for costed users over budget with no active warning.
WITH costs AS (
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
    FROM request_log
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
),
d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1),
b AS (
  SELECT k.requester AS user_id, k.dollar_cost_1d AS s1, k.dollar_cost_7d AS s7, k.dollar_cost_30d AS s30,
         CASE WHEN c.entity_id IS NOT NULL THEN c.daily_dollar_limit ELSE d.daily_dollar_limit END AS dl,
         CASE WHEN c.entity_id IS NOT NULL THEN c.weekly_dollar_limit ELSE d.weekly_dollar_limit END AS wl,
         CASE WHEN c.entity_id IS NOT NULL THEN c.monthly_dollar_limit ELSE d.monthly_dollar_limit END AS ml
  FROM costs k
  LEFT JOIN budget_configs c ON c.entity_type = 'user' AND c.entity_id = k.requester
  LEFT JOIN d ON TRUE
  WHERE k.requester IS NOT NULL AND (c.entity_id IS NOT NULL OR d.id IS NOT NULL)
),
v AS (
  SELECT user_id,
         CASE WHEN dl IS NOT NULL AND (dl = 0 OR dl < s1) THEN 'daily_limit'
              WHEN wl IS NOT NULL AND (wl = 0 OR wl < s7) THEN 'weekly_limit'
              WHEN ml IS NOT NULL AND (ml = 0 OR ml < s30) THEN 'monthly_limit' END AS reason,
         CASE WHEN dl IS NOT NULL AND (dl = 0 OR dl < s1) THEN s1
              WHEN wl IS NOT NULL AND (wl = 0 OR wl < s7) THEN s7 ELSE s30 END AS usage,
         CASE WHEN dl IS NOT NULL AND (dl = 0 OR dl < s1) THEN dl
              WHEN wl IS NOT NULL AND (wl = 0 OR wl < s7) THEN wl ELSE ml END AS lim
  FROM b
)
SELECT user_id, reason, CAST(usage AS DECIMAL(10,2)) AS dollar_usage, CAST(lim AS DECIMAL(10,2)) AS dollar_limit,
       TIMESTAMPTZ '2026-11-26 12:00:00+00' AS enforced_at,
       CASE reason WHEN 'daily_limit' THEN TIMESTAMPTZ '2026-11-27 00:00:00+00'
                   WHEN 'weekly_limit' THEN TIMESTAMPTZ '2026-11-30 00:00:00+00'
                   ELSE TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS expires_at
FROM v
WHERE reason IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM budget_warnings WHERE is_active)
