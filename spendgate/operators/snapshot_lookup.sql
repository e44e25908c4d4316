-- Stored snapshots of directory users.
SELECT s.* FROM usage_snapshots s WHERE s.user_id IN (SELECT email FROM user_directory)
