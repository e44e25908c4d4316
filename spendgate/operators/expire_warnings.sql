-- Warnings after expiring every active row with expires_at <= 2026-11-26 12:00 UTC.
SELECT id, user_id, reason, dollar_usage, dollar_limit, enforced_at, expires_at,
       CASE WHEN is_active AND expires_at <= TIMESTAMPTZ '2026-11-26 12:00:00+00' THEN TIMESTAMPTZ '2026-11-26 12:00:00+00' ELSE resolved_at END AS resolved_at,
       CASE WHEN is_active AND expires_at <= TIMESTAMPTZ '2026-11-26 12:00:00+00' THEN FALSE ELSE is_active END AS is_active
FROM budget_warnings
