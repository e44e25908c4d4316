-- Each directory user's budget: their own user row as a whole, else the greatest-id default.
WITH d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1)
SELECT u.email,
       CASE WHEN c.entity_id IS NOT NULL THEN 'user' ELSE 'default' END AS source,
       CASE WHEN c.entity_id IS NOT NULL THEN c.daily_dollar_limit ELSE d.daily_dollar_limit END AS daily_dollar_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.weekly_dollar_limit ELSE d.weekly_dollar_limit END AS weekly_dollar_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.monthly_dollar_limit ELSE d.monthly_dollar_limit END AS monthly_dollar_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.is_custom ELSE FALSE END AS is_custom
FROM user_directory u
LEFT JOIN budget_configs c ON c.entity_type = 'user' AND c.entity_id = u.email
LEFT JOIN d ON TRUE
WHERE c.entity_id IS NOT NULL OR d.id IS NOT NULL
