-- Percent of budget used and status band per user and period.
WITH status AS (
WITH d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1)
SELECT u.email,
       CASE WHEN c.entity_id IS NOT NULL THEN c.daily_dollar_limit ELSE d.daily_dollar_limit END AS daily_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.weekly_dollar_limit ELSE d.weekly_dollar_limit END AS weekly_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.monthly_dollar_limit ELSE d.monthly_dollar_limit END AS monthly_limit,
       s.dollar_cost_1d AS cost_1d, s.dollar_cost_7d AS cost_7d, s.dollar_cost_30d AS cost_30d
FROM user_directory u
LEFT JOIN budget_configs c ON c.entity_type = 'user' AND c.entity_id = u.email
LEFT JOIN d ON TRUE
LEFT JOIN usage_snapshots s ON s.user_id = u.email
WHERE c.entity_id IS NOT NULL OR d.id IS NOT NULL
),
p AS (
  SELECT email, 'daily' AS period, cost_1d AS usage, daily_limit AS lim FROM status
  UNION ALL SELECT email, 'weekly', cost_7d, weekly_limit FROM status
  UNION ALL SELECT email, 'monthly', cost_30d, monthly_limit FROM status
)
SELECT email, period, usage, lim AS "limit",
       CASE WHEN usage IS NULL OR lim IS NULL OR lim = 0 THEN NULL
            ELSE CAST(usage * 100 AS DOUBLE) / CAST(lim AS DOUBLE) END AS percent_used,
       CASE WHEN lim = 0 AND usage IS NOT NULL THEN 100.0
            WHEN usage IS NULL OR lim IS NULL THEN NULL
            ELSE LEAST(CAST(usage * 100 AS DOUBLE) / CAST(lim AS DOUBLE), 100.0) END AS percent_capped,
       CASE WHEN lim IS NULL THEN 'No Limit'
            WHEN usage IS NULL THEN 'On Track'
            WHEN lim = 0 THEN 'Over Budget'
            WHEN (lim > 0 AND usage >= lim) OR (lim < 0 AND usage <= lim) THEN 'Over Budget'
            WHEN (lim > 0 AND usage * 4 >= lim * 3) OR (lim < 0 AND usage * 4 <= lim * 3) THEN 'Warning'
            ELSE 'On Track' END AS status
FROM p
