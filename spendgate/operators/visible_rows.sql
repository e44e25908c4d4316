-- The 30-day history report (at 2026-11-26 12:00 UTC) as seen by tarn.ovelle@acme.example.
WITH h AS (
  SELECT requester, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS usage_date,
         CAST(SUM(input_tokens) AS BIGINT) AS input_tokens, CAST(SUM(output_tokens) AS BIGINT) AS output_tokens,
         CAST(SUM(total_tokens) AS BIGINT) AS total_tokens, CAST(COUNT(*) AS BIGINT) AS request_count
  FROM request_log
  WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
    AND requester IS NOT NULL
  GROUP BY ALL
), admin AS (
  SELECT COALESCE(bool_or(COALESCE(list_has_any(groups, ['admins', 'finops-admins']), FALSE)), FALSE) AS yes
  FROM user_directory WHERE email = 'tarn.ovelle@acme.example'
)
SELECT h.* FROM h, admin WHERE admin.yes OR h.requester = 'tarn.ovelle@acme.example'
ORDER BY requester, usage_date DESC
