-- Broken limits per snapshot user with a budget, daily first.
WITH d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1),
b AS (
  SELECT s.user_id,
         CASE WHEN c.entity_id IS NOT NULL THEN c.daily_dollar_limit ELSE d.daily_dollar_limit END AS dl,
         CASE WHEN c.entity_id IS NOT NULL THEN c.weekly_dollar_limit ELSE d.weekly_dollar_limit END AS wl,
         CASE WHEN c.entity_id IS NOT NULL THEN c.monthly_dollar_limit ELSE d.monthly_dollar_limit END AS ml,
         COALESCE(s.dollar_cost_1d, 0) AS s1, COALESCE(s.dollar_cost_7d, 0) AS s7, COALESCE(s.dollar_cost_30d, 0) AS s30
  FROM usage_snapshots s
  LEFT JOIN budget_configs c ON c.entity_type = 'user' AND c.entity_id = s.user_id
  LEFT JOIN d ON TRUE
  WHERE c.entity_id IS NOT NULL OR d.id IS NOT NULL
), v AS (
  SELECT user_id,
         list_filter([
           {'reason': 'daily_limit', 'usage': CAST(s1 AS DECIMAL(10,2)), 'limit': dl},
           {'reason': 'weekly_limit', 'usage': CAST(s7 AS DECIMAL(10,2)), 'limit': wl},
           {'reason': 'monthly_limit', 'usage': CAST(s30 AS DECIMAL(10,2)), 'limit': ml}],
           lambda x: x['limit'] IS NOT NULL AND (x['limit'] = 0 OR x['limit'] < x['usage'])) AS violations
  FROM b
)
SELECT user_id, violations, len(violations) > 0 AS exceeded FROM v
