-- Warnings after resolving every monthly-limit row by hand at 2026-11-26 12:00 UTC.
SELECT id, user_id, reason, dollar_usage, dollar_limit, enforced_at, expires_at,
       CASE WHEN reason = 'monthly_limit' THEN TIMESTAMPTZ '2026-11-26 12:00:00+00' ELSE resolved_at END AS resolved_at,
       CASE WHEN reason = 'monthly_limit' THEN FALSE ELSE is_active END AS is_active
FROM budget_warnings
