-- Request log rows from 2026-10-27 00:00 to 2026-11-26 12:00 UTC inclusive.
SELECT * FROM request_log
WHERE event_time >= TIMESTAMPTZ '2026-10-27 00:00:00+00' AND event_time <= TIMESTAMPTZ '2026-11-26 12:00:00+00'
