-- Location shares over the latest 50 flagged alerts, top five labels.
WITH taken AS (
  SELECT location FROM alert_store WHERE fraud_flag = 1 ORDER BY event_time DESC, id LIMIT 50),
labelled AS (
  SELECT CASE WHEN location IS NULL OR location = '' THEN 'Unknown' ELSE location END AS name FROM taken),
counts AS (
  SELECT name, CAST(count(*) AS BIGINT) AS value FROM labelled GROUP BY name)
SELECT name, value,
       floor((100e0 * value / (SELECT count(*) FROM taken)) * 10e0 + 0.5e0) / 10e0 AS percentage,
       CAST(row_number() OVER (ORDER BY value DESC, name) AS INTEGER) AS rank
FROM counts
ORDER BY value DESC, name
LIMIT 5
