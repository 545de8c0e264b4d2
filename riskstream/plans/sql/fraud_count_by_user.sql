-- Flagged alerts per user since 2026-03-19 12:00:00, most first.
SELECT user_id, CAST(count(*) AS BIGINT) AS fraud_count
FROM alert_store
WHERE fraud_flag = 1 AND event_time >= TIMESTAMP '2026-03-19 12:00:00'
GROUP BY user_id
ORDER BY fraud_count DESC, user_id
