-- Distinct named requesters of the 30-day window at 2026-11-26 12:00 UTC.
SELECT DISTINCT requester
FROM request_log
WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
  AND requester IS NOT NULL AND requester <> ''
ORDER BY requester
