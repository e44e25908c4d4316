-- The budget of each user at every moment at which it can change, then only where it does.
WITH e AS (
  SELECT * FROM audit_log
  WHERE action IN ('save_budget', 'delete_budget', 'auto_assign_budget') AND user_id IS NOT NULL
), t AS (
  SELECT user_id, created_at AS moment FROM e
  UNION
  SELECT u.user_id, d.updated_at FROM (SELECT user_id, MIN(created_at) AS first FROM e GROUP BY ALL) u
  JOIN default_budgets d ON d.updated_at > u.first
), b AS (
  SELECT t.user_id, t.moment,
         (SELECT arg_max(e, (e.created_at, e.id)) FROM e WHERE e.user_id = t.user_id AND e.created_at <= t.moment) AS entry,
         (SELECT arg_max(d, d.id) FROM default_budgets d WHERE d.updated_at <= t.moment) AS version
  FROM t
), s AS (
  SELECT user_id, moment, CASE WHEN entry.action = 'save_budget' THEN
           {'source': 'user', 'd': CAST(entry.details->>'daily' AS DECIMAL(10,2)),
            'w': CAST(entry.details->>'weekly' AS DECIMAL(10,2)), 'm': CAST(entry.details->>'monthly' AS DECIMAL(10,2))}
         ELSE {'source': CASE WHEN version IS NOT NULL THEN 'default' END, 'd': version.daily_dollar_limit,
               'w': version.weekly_dollar_limit, 'm': version.monthly_dollar_limit} END AS s
  FROM b
), c AS (
  SELECT *, LAG(s) OVER w AS before, ROW_NUMBER() OVER w AS n FROM s WINDOW w AS (PARTITION BY user_id ORDER BY moment)
)
SELECT user_id, moment AS valid_from, LEAD(moment) OVER (PARTITION BY user_id ORDER BY moment) AS valid_to,
       s.source AS source, s.d AS daily_dollar_limit, s.w AS weekly_dollar_limit, s.m AS monthly_dollar_limit
FROM c WHERE n = 1 OR s IS DISTINCT FROM before
