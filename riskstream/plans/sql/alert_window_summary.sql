-- Alerts in the 24 hours before 2026-03-20 12:00:00: all, flagged, mean flagged score.
SELECT CAST(count(*) FILTER (WHERE event_time > TIMESTAMP '2026-03-19 12:00:00') AS BIGINT) AS alert_count,
       CAST(count(*) FILTER (WHERE event_time >= TIMESTAMP '2026-03-19 12:00:00' AND fraud_flag = 1) AS BIGINT)
         AS flagged_alert_count,
       avg(fraud_score) FILTER (WHERE event_time >= TIMESTAMP '2026-03-19 12:00:00' AND fraud_flag = 1)
         AS average_alert_score
FROM alert_store
