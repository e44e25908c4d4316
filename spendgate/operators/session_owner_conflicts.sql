-- Sessions registered by at least two distinct users.
SELECT session_id, CAST(COUNT(DISTINCT user_email) AS BIGINT) AS owners, CAST(COUNT(*) AS BIGINT) AS registrations,
       arg_min(user_email, (registered_at, registration_id)) AS first_owner,
       arg_max(user_email, (registered_at, registration_id)) AS last_owner
FROM session_registrations GROUP BY session_id HAVING COUNT(DISTINCT user_email) >= 2
