-- Non-custom configs take the greatest-id default's limits at 2026-11-26 12:00 UTC.
WITH d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1)
SELECT c.id, c.entity_type, c.entity_id,
       CASE WHEN NOT c.is_custom AND d.id IS NOT NULL THEN d.daily_dollar_limit ELSE c.daily_dollar_limit END AS daily_dollar_limit,
       CASE WHEN NOT c.is_custom AND d.id IS NOT NULL THEN d.weekly_dollar_limit ELSE c.weekly_dollar_limit END AS weekly_dollar_limit,
       CASE WHEN NOT c.is_custom AND d.id IS NOT NULL THEN d.monthly_dollar_limit ELSE c.monthly_dollar_limit END AS monthly_dollar_limit,
       c.is_custom, c.created_at,
       CASE WHEN NOT c.is_custom AND d.id IS NOT NULL THEN TIMESTAMPTZ '2026-11-26 12:00:00+00' ELSE c.updated_at END AS updated_at,
       c.created_by
FROM budget_configs c LEFT JOIN d ON TRUE
