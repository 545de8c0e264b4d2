-- Top ten users by flagged alerts since 2026-03-19 12:00:00.
WITH c AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS fraud_count
  FROM alert_store
  WHERE fraud_flag = 1 AND event_time >= TIMESTAMP '2026-03-19 12:00:00'
  GROUP BY user_id)
SELECT user_id, fraud_count,
       CAST(row_number() OVER (ORDER BY fraud_count DESC, user_id) AS INTEGER) AS rank
FROM c
ORDER BY fraud_count DESC, user_id
LIMIT 10
