-- Dashboard figures for the 24 hours before 2026-03-20 12:00:00 (no upper bound).
WITH w AS (
  SELECT count(*) FILTER (WHERE event_time > TIMESTAMP '2026-03-19 12:00:00') AS total_transactions,
         count(*) FILTER (WHERE event_time >= TIMESTAMP '2026-03-19 12:00:00' AND fraud_flag = 1) AS fraud_detected,
         avg(fraud_score) FILTER (WHERE event_time >= TIMESTAMP '2026-03-19 12:00:00') AS mean_score
  FROM txn_store)
SELECT CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(fraud_detected AS BIGINT) AS fraud_detected,
       CASE WHEN total_transactions = 0 THEN 0e0
            ELSE floor((100e0 * fraud_detected / total_transactions) * 100e0 + 0.5e0) / 100e0 END AS fraud_rate,
       coalesce(floor(mean_score * 1000e0 + 0.5e0) / 1000e0, 0e0) AS average_fraud_score,
       CAST(24 AS INTEGER) AS time_range_hours
FROM w
