-- Latest 100 stored alerts by event time, ties by id, whatever their flag.
SELECT id, transaction_id, user_id, transaction_amount, event_time, fraud_flag, fraud_score, location,
       CAST(row_number() OVER (ORDER BY event_time DESC, id) AS INTEGER) AS rank
FROM alert_store
ORDER BY event_time DESC, id
LIMIT 100
