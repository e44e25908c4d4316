-- Budget-check verdict for every directory user from stored snapshots.
WITH d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1),
b AS (
  SELECT u.email,
         (c.entity_id IS NOT NULL OR d.id IS NOT NULL) AS has_budget,
         CASE WHEN c.entity_id IS NOT NULL THEN c.daily_dollar_limit ELSE d.daily_dollar_limit END AS dl,
         CASE WHEN c.entity_id IS NOT NULL THEN c.weekly_dollar_limit ELSE d.weekly_dollar_limit END AS wl,
         CASE WHEN c.entity_id IS NOT NULL THEN c.monthly_dollar_limit ELSE d.monthly_dollar_limit END AS ml,
         s.user_id IS NOT NULL AS has_snapshot,
         COALESCE(s.dollar_cost_1d, 0) AS s1, COALESCE(s.dollar_cost_7d, 0) AS s7, COALESCE(s.dollar_cost_30d, 0) AS s30
  FROM user_directory u
  LEFT JOIN budget_configs c ON c.entity_type = 'user' AND c.entity_id = u.email
  LEFT JOIN d ON TRUE
  LEFT JOIN usage_snapshots s ON s.user_id = u.email
),
v AS (
  SELECT *,
         dl IS NOT NULL AND (dl = 0 OR dl < s1) AS bd,
         wl IS NOT NULL AND (wl = 0 OR wl < s7) AS bw,
         ml IS NOT NULL AND (ml = 0 OR ml < s30) AS bm
  FROM b
)
SELECT email AS user_email,
       NOT (has_budget AND has_snapshot AND (bd OR bw OR bm)) AS allowed,
       CASE WHEN NOT (has_budget AND has_snapshot) THEN NULL
            WHEN bd THEN 'daily_limit' WHEN bw THEN 'weekly_limit' WHEN bm THEN 'monthly_limit' END AS reason,
       CAST(CASE WHEN NOT (has_budget AND has_snapshot) THEN NULL
            WHEN bd THEN s1 WHEN bw THEN s7 WHEN bm THEN s30
            WHEN ml IS NOT NULL THEN s30 WHEN wl IS NOT NULL THEN s7 WHEN dl IS NOT NULL THEN s1 ELSE s30 END AS DECIMAL(10,2)) AS usage,
       CAST(CASE WHEN NOT (has_budget AND has_snapshot) THEN NULL
            WHEN bd THEN dl WHEN bw THEN wl WHEN bm THEN ml
            WHEN ml IS NOT NULL THEN ml WHEN wl IS NOT NULL THEN wl WHEN dl IS NOT NULL THEN dl ELSE 0 END AS DECIMAL(10,2)) AS "limit",
       CASE WHEN NOT (has_budget AND has_snapshot) THEN NULL
            WHEN bd THEN 'daily' WHEN bw THEN 'weekly' WHEN bm THEN 'monthly'
            WHEN ml IS NOT NULL THEN 'monthly' WHEN wl IS NOT NULL THEN 'weekly' WHEN dl IS NOT NULL THEN 'daily' ELSE 'monthly' END AS period
FROM v
