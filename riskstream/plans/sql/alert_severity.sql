-- Flagged alerts graded high above a 0.9 score, else medium.
SELECT id, transaction_id, user_id, fraud_score,
       CASE WHEN fraud_score > 0.9 THEN 'high' ELSE 'medium' END AS severity
FROM alert_store
WHERE fraud_flag = 1
