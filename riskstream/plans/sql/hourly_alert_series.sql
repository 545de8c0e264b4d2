-- Stored alerts and flagged alerts per clock hour since 2026-03-19 12:00:00.
SELECT date_trunc('hour', event_time) AS hour,
       CAST(count(*) AS BIGINT) AS total_alerts,
       CAST(count(*) FILTER (WHERE fraud_flag = 1) AS BIGINT) AS flagged_alerts
FROM alert_store
WHERE event_time >= TIMESTAMP '2026-03-19 12:00:00'
GROUP BY 1
ORDER BY 1
