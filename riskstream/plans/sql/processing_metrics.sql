-- Saved messages (each log entry once) and their truncated mean handling time.
WITH saved AS (
  SELECT DISTINCT log_id, elapsed_ms FROM processing_log WHERE outcome = 'saved'),
a AS (SELECT count(*) AS n, coalesce(sum(elapsed_ms), 0) AS total FROM saved)
SELECT CAST(n AS BIGINT) AS messages_processed,
       CAST(CASE WHEN n = 0 THEN 0 ELSE total // n END AS BIGINT) AS processing_time_ms,
       (CASE WHEN n = 0 THEN 0 ELSE total // n END) > 100 AS warning
FROM a
