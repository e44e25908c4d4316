-- Session owner (latest registration) and first registration time per session.
SELECT session_id, arg_max(user_email, (registered_at, registration_id)) AS user_email, MIN(registered_at) AS created_at
FROM session_registrations GROUP BY session_id
