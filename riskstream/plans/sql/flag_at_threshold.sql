-- Stored payments whose flag disagrees with fraud_score > 0.6.
SELECT id, transaction_id, event_time, fraud_score, fraud_flag, expected_flag
FROM (SELECT *, CAST(CASE WHEN fraud_score > 0.6 THEN 1 ELSE 0 END AS INTEGER) AS expected_flag FROM txn_store)
WHERE fraud_flag IS DISTINCT FROM expected_flag
