-- Latest 50 flagged stored alerts by event time, ties by id.
SELECT id, transaction_id, user_id, transaction_amount, event_time, fraud_flag, fraud_score, location,
       CAST(row_number() OVER (ORDER BY event_time DESC, id) AS INTEGER) AS rank
FROM alert_store
WHERE fraud_flag = 1
ORDER BY event_time DESC, id
LIMIT 50
