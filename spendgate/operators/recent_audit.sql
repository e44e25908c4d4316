-- The 100 newest audit entries, newest first.
SELECT id, action, user_id, details, created_at FROM audit_log ORDER BY created_at DESC, id DESC LIMIT 100
