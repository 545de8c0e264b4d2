-- Alerts with no payment row, a different amount, or no flag.
SELECT a.id, a.transaction_id,
       t.transaction_id IS NULL AS no_payment,
       (t.transaction_id IS NOT NULL AND t.transaction_amount IS DISTINCT FROM a.transaction_amount) AS amount_differs,
       (a.fraud_flag IS DISTINCT FROM 1) AS unflagged
FROM alert_store a LEFT JOIN txn_store t ON a.transaction_id = t.transaction_id
WHERE t.transaction_id IS NULL
   OR t.transaction_amount IS DISTINCT FROM a.transaction_amount
   OR a.fraud_flag IS DISTINCT FROM 1
