-- Resolved limits beside stored spend, per directory user with a budget.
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
