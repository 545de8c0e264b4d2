-- Payments after 2026-03-19 12:00:00 and flagged alerts of all time capped at 50.
SELECT CAST((SELECT count(*) FROM txn_store WHERE event_time > TIMESTAMP '2026-03-19 12:00:00') AS BIGINT)
         AS total_transactions_24h,
       CAST(least(50, (SELECT count(*) FROM alert_store WHERE fraud_flag = 1)) AS BIGINT) AS recent_alert_count
