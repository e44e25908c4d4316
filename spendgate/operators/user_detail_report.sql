-- Admin detail per directory user at 2026-11-26 12:00 UTC: budget, snapshot and 30-day tokens.
WITH d AS (SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1),
days AS (
  SELECT requester, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, SUM(total_tokens) AS t
  FROM request_log
  WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00'
    AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
    AND requester IS NOT NULL
  GROUP BY ALL
),
h AS (SELECT requester, SUM(COALESCE(t, 0)) AS total, COUNT(*) AS n FROM days GROUP BY requester)
SELECT u.email,
       CASE WHEN c.entity_id IS NOT NULL THEN 'user' WHEN d.id IS NOT NULL THEN 'default' END AS budget_source,
       CASE WHEN c.entity_id IS NOT NULL THEN c.daily_dollar_limit ELSE d.daily_dollar_limit END AS daily_dollar_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.weekly_dollar_limit ELSE d.weekly_dollar_limit END AS weekly_dollar_limit,
       CASE WHEN c.entity_id IS NOT NULL THEN c.monthly_dollar_limit ELSE d.monthly_dollar_limit END AS monthly_dollar_limit,
       s.dollar_cost_1d AS snapshot_cost_1d, s.dollar_cost_7d AS snapshot_cost_7d, s.dollar_cost_30d AS snapshot_cost_30d,
       s.updated_at AS snapshot_updated_at,
       CAST(COALESCE(h.total, 0) AS BIGINT) AS total_tokens_30d,
       CAST(COALESCE(h.total // h.n, 0) AS BIGINT) AS daily_average
FROM user_directory u
LEFT JOIN budget_configs c ON c.entity_type = 'user' AND c.entity_id = u.email
LEFT JOIN d ON TRUE
LEFT JOIN usage_snapshots s ON s.user_id = u.email
LEFT JOIN h ON h.requester = u.email
