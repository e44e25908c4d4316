-- Audit entries per (user, action) with first and last time; rows without a user are skipped.
SELECT user_id, action, CAST(COUNT(*) AS BIGINT) AS entries, MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM audit_log WHERE user_id IS NOT NULL GROUP BY user_id, action
