"""Reference SQL (DuckDB, tables registered as views) for the message jobs.

Each constant states what the job of the same name returns, written
independently of the Spark code: JSON fields are typed with json_type, so a
field of the wrong JSON type reads as null, and event times follow the same
accepted shapes.
"""

# Raw payment records decoded: one row per (topic_partition, msg_offset).
_DECODED_RAW = r"""
rec AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) msg_offset, topic_partition, arrival_ts, value
  FROM txn_messages),
j AS (SELECT *, try_cast(value AS JSON) AS js FROM rec),
o AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_json FROM j),
dec AS (
  SELECT msg_offset, topic_partition, arrival_ts, is_json,
    CASE WHEN is_json AND json_type(js, '$.Transaction_ID') = 'VARCHAR' THEN json_extract_string(js, '$.Transaction_ID') END AS Transaction_ID,
    CASE WHEN is_json AND json_type(js, '$.User_ID') = 'VARCHAR' THEN json_extract_string(js, '$.User_ID') END AS User_ID,
    CASE WHEN is_json AND json_type(js, '$.Transaction_Amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Transaction_Amount') AS DOUBLE) END AS Transaction_Amount,
    CASE WHEN is_json AND json_type(js, '$.Transaction_Type') = 'VARCHAR' THEN json_extract_string(js, '$.Transaction_Type') END AS Transaction_Type,
    CASE WHEN is_json AND json_type(js, '$.Timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.Timestamp') END AS Timestamp,
    CASE WHEN is_json AND json_type(js, '$.Account_Balance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Account_Balance') AS DOUBLE) END AS Account_Balance,
    CASE WHEN is_json AND json_type(js, '$.Device_Type') = 'VARCHAR' THEN json_extract_string(js, '$.Device_Type') END AS Device_Type,
    CASE WHEN is_json AND json_type(js, '$.Location') = 'VARCHAR' THEN json_extract_string(js, '$.Location') END AS Location,
    CASE WHEN is_json AND json_type(js, '$.Merchant_Category') = 'VARCHAR' THEN json_extract_string(js, '$.Merchant_Category') END AS Merchant_Category,
    CASE WHEN is_json AND json_type(js, '$.Card_Type') = 'VARCHAR' THEN json_extract_string(js, '$.Card_Type') END AS Card_Type,
    CASE WHEN is_json AND json_type(js, '$.Card_Age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.Card_Age') AS INTEGER) END AS Card_Age,
    CASE WHEN is_json AND json_type(js, '$.Transaction_Distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Transaction_Distance') AS DOUBLE) END AS Transaction_Distance,
    CASE WHEN is_json AND json_type(js, '$.Authentication_Method') = 'VARCHAR' THEN json_extract_string(js, '$.Authentication_Method') END AS Authentication_Method,
    CASE WHEN is_json AND json_type(js, '$.Risk_Score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Risk_Score') AS DOUBLE) END AS Risk_Score,
    CASE WHEN is_json AND json_type(js, '$.Is_Weekend') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.Is_Weekend') AS INTEGER) END AS Is_Weekend
  FROM o),
tm AS (SELECT *, regexp_replace(Timestamp, '^\s+|\s+$', '', 'g') AS ts_trim FROM dec),
decoded AS (
  SELECT * EXCLUDE (ts_trim),
    CASE WHEN regexp_full_match(ts_trim, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?')
         THEN try_cast(ts_trim AS TIMESTAMPTZ) END AS event_time
  FROM tm)
"""

_RAW_COLUMNS = """Transaction_ID, User_ID, Transaction_Amount, Transaction_Type, Timestamp, Account_Balance,
       Device_Type, Location, Merchant_Category, Card_Type, Card_Age, Transaction_Distance,
       Authentication_Method, Risk_Score, Is_Weekend"""

DECODE_TRANSACTION_MESSAGES_SQL = "WITH " + _DECODED_RAW + f"""
SELECT msg_offset, topic_partition, arrival_ts, {_RAW_COLUMNS}, event_time FROM decoded
"""

QUARANTINE_BAD_MESSAGES_SQL = "WITH " + _DECODED_RAW + """
SELECT msg_offset, topic_partition,
       CASE WHEN NOT is_json THEN 'not_json' ELSE 'missing_feature' END AS reason
FROM decoded
WHERE NOT is_json OR Transaction_Amount IS NULL OR Account_Balance IS NULL OR Transaction_Distance IS NULL
   OR Risk_Score IS NULL OR Card_Age IS NULL OR Is_Weekend IS NULL
"""

TRANSACTION_ID_COLLISIONS_SQL = "WITH " + _DECODED_RAW + """,
ids AS (SELECT * FROM decoded WHERE Transaction_ID IS NOT NULL),
contents AS (SELECT DISTINCT Transaction_ID, User_ID, Transaction_Amount, Timestamp FROM ids),
v AS (SELECT Transaction_ID, count(*) AS variants FROM contents GROUP BY 1),
r AS (SELECT Transaction_ID, count(*) AS records FROM ids GROUP BY 1)
SELECT r.Transaction_ID AS transaction_id, CAST(records AS BIGINT) AS records, CAST(variants AS BIGINT) AS variants
FROM r JOIN v USING (Transaction_ID)
WHERE variants >= 2
"""

_FRAME = """
x AS (SELECT *, CAST(floor(epoch(event_time)) AS BIGINT) AS sec,
             to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AS batch_start
      FROM decoded WHERE is_json)
SELECT a.msg_offset, a.topic_partition, a.User_ID AS user_id, a.event_time,
       coalesce(avg(b.Transaction_Amount), 0e0) AS avg_amount_10m,
       CAST(count(*) FILTER (WHERE b.Risk_Score >= 0.75) AS INTEGER) AS risky_count_10m{extra_select}
FROM x a JOIN x b
  ON a.User_ID IS NOT DISTINCT FROM b.User_ID{extra_join}
 AND ((a.sec IS NULL AND b.sec IS NULL) OR b.sec BETWEEN a.sec - 600 AND a.sec)
GROUP BY a.msg_offset, a.topic_partition, a.User_ID, a.event_time{extra_group}
"""

ROLLING_FEATURES_HISTORY_SQL = "WITH " + _DECODED_RAW + "," + _FRAME.format(
    extra_select="", extra_join="", extra_group=""
)

ROLLING_FEATURES_BATCH_SCOPE_SQL = "WITH " + _DECODED_RAW + "," + _FRAME.format(
    extra_select=", a.batch_start",
    extra_join=" AND a.batch_start = b.batch_start",
    extra_group=", a.batch_start",
)

LATE_ROWS_BEHIND_WATERMARK_SQL = "WITH " + _DECODED_RAW + """,
w AS (
  SELECT msg_offset, topic_partition, User_ID AS user_id, event_time,
         max(event_time) OVER (ORDER BY arrival_ts, topic_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM decoded WHERE event_time IS NOT NULL)
SELECT * FROM w WHERE event_time < watermark
"""

# Scored records parsed: one row per (topic, topic_partition, msg_offset).
_PARSED_SCORED = r"""
rec AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset) msg_offset, topic, topic_partition, arrival_ts, value
  FROM scored_messages),
j AS (SELECT *, try_cast(value AS JSON) AS js FROM rec),
o AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_json FROM j),
f AS (
  SELECT topic, topic_partition, msg_offset, arrival_ts, is_json,
    CASE WHEN json_type(js, '$.Transaction_ID') = 'VARCHAR' THEN json_extract_string(js, '$.Transaction_ID') END AS tid,
    CASE WHEN json_type(js, '$.User_ID') = 'VARCHAR' THEN json_extract_string(js, '$.User_ID') END AS uid,
    CASE WHEN json_type(js, '$.Transaction_Amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Transaction_Amount') AS DOUBLE) END AS amt,
    CASE WHEN json_type(js, '$.Transaction_Type') = 'VARCHAR' THEN json_extract_string(js, '$.Transaction_Type') END AS ttype,
    CASE WHEN json_type(js, '$.event_time') = 'VARCHAR' THEN json_extract_string(js, '$.event_time') END AS raw_time,
    CASE WHEN json_type(js, '$.fraud_flag') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.fraud_flag') AS INTEGER) END AS flag,
    CASE WHEN json_type(js, '$.fraud_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.fraud_score') AS DOUBLE) END AS score,
    CASE WHEN json_type(js, '$.Avg_Transaction_Amount_10m') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Avg_Transaction_Amount_10m') AS DOUBLE) END AS avg10,
    CASE WHEN json_type(js, '$.Failed_Transaction_Count_10m') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.Failed_Transaction_Count_10m') AS INTEGER) END AS cnt10,
    CASE WHEN json_type(js, '$.Account_Balance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Account_Balance') AS DOUBLE) END AS bal,
    CASE WHEN json_type(js, '$.Device_Type') = 'VARCHAR' THEN json_extract_string(js, '$.Device_Type') END AS dev,
    CASE WHEN json_type(js, '$.Location') = 'VARCHAR' THEN json_extract_string(js, '$.Location') END AS loc,
    CASE WHEN json_type(js, '$.Merchant_Category') = 'VARCHAR' THEN json_extract_string(js, '$.Merchant_Category') END AS merch,
    CASE WHEN json_type(js, '$.Risk_Score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.Risk_Score') AS DOUBLE) END AS risk
  FROM o),
t AS (SELECT *, regexp_replace(raw_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tt FROM f),
w AS (
  SELECT *,
    CASE WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?|T\d{2}:\d{2}:\d{2}\.\d{3}(?:Z|[+-]\d{2}:\d{2}))')
         THEN try_cast(CASE WHEN regexp_matches(tt, '\.\d{3}(?:Z|[+-]\d{2}:\d{2})$') THEN substr(tt, 1, 23)
                            ELSE regexp_replace(tt, '(\.\d{6})\d+$', '\1') END AS TIMESTAMP) END AS parsed_time
  FROM t),
parsed AS (
  SELECT *,
    CASE WHEN NOT is_json THEN 'not_json'
         WHEN tid IS NULL OR uid IS NULL OR amt IS NULL OR raw_time IS NULL OR flag IS NULL OR score IS NULL THEN 'missing_field'
    END AS reject_reason,
    coalesce(parsed_time, TIMESTAMP '2026-03-29 00:00:00') AS event_time
  FROM w)
"""

NORMALIZE_EVENT_TIMES_SQL = "WITH " + _PARSED_SCORED + """
SELECT topic, topic_partition, msg_offset, raw_time AS raw_event_time, event_time, parsed_time IS NULL AS used_fallback
FROM parsed WHERE raw_time IS NOT NULL
"""

PARSE_SCORED_MESSAGES_SQL = "WITH " + _PARSED_SCORED + """
SELECT topic, topic_partition, msg_offset, arrival_ts, reject_reason,
  CASE WHEN reject_reason IS NULL THEN tid END AS transaction_id,
  CASE WHEN reject_reason IS NULL THEN uid END AS user_id,
  CASE WHEN reject_reason IS NULL THEN amt END AS transaction_amount,
  CASE WHEN reject_reason IS NULL THEN coalesce(ttype, 'UNKNOWN') END AS transaction_type,
  CASE WHEN reject_reason IS NULL THEN event_time END AS event_time,
  CASE WHEN reject_reason IS NULL THEN flag END AS fraud_flag,
  CASE WHEN reject_reason IS NULL THEN score END AS fraud_score,
  CASE WHEN reject_reason IS NULL THEN avg10 END AS avg_transaction_amount_10m,
  CASE WHEN reject_reason IS NULL THEN cnt10 END AS failed_transaction_count_10m,
  CASE WHEN reject_reason IS NULL THEN bal END AS account_balance,
  CASE WHEN reject_reason IS NULL THEN dev END AS device_type,
  CASE WHEN reject_reason IS NULL THEN coalesce(loc, 'UNKNOWN') END AS location,
  CASE WHEN reject_reason IS NULL THEN merch END AS merchant_category,
  CASE WHEN reject_reason IS NULL THEN risk END AS risk_score
FROM parsed
"""

MICRO_BATCH_STATS_SQL = "WITH " + _PARSED_SCORED + """
SELECT to_timestamp(floor(epoch(arrival_ts) / 5) * 5) AS batch_start,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE flag = 1) AS BIGINT) AS flagged,
       CAST(count(*) - count(*) FILTER (WHERE flag = 1) AS BIGINT) AS legitimate
FROM parsed WHERE reject_reason IS NULL AND topic = 'all_transactions'
GROUP BY 1
"""

SINK_CONSISTENCY_AUDIT_SQL = "WITH " + _PARSED_SCORED + """,
v AS (SELECT * FROM parsed WHERE reject_reason IS NULL),
per_id AS (
  SELECT tid,
         bool_or(topic = 'all_transactions' AND flag = 1) AS flagged_payment,
         bool_or(topic = 'all_transactions') AS has_payment,
         bool_or(topic = 'fraud_alerts') AS has_alert
  FROM v GROUP BY tid)
SELECT tid AS transaction_id,
       CASE WHEN flagged_payment AND NOT has_alert THEN 'alert_missing' ELSE 'payment_missing' END AS problem
FROM per_id
WHERE (flagged_payment AND NOT has_alert) OR (has_alert AND NOT has_payment)
"""

DUPLICATE_DELIVERY_SUMMARY_SQL = "WITH " + _PARSED_SCORED + """,
rows_per_topic AS (SELECT topic, count(*) AS n FROM scored_messages GROUP BY topic),
recs AS (SELECT topic, count(*) AS records FROM parsed GROUP BY topic),
ids AS (SELECT topic, tid, count(*) AS c FROM parsed WHERE tid IS NOT NULL GROUP BY topic, tid),
idc AS (SELECT topic, count(*) AS transaction_ids, count(*) FILTER (WHERE c >= 2) AS repeated_ids FROM ids GROUP BY topic)
SELECT r.topic, CAST(r.n AS BIGINT) AS rows, CAST(recs.records AS BIGINT) AS records,
       CAST(r.n - recs.records AS BIGINT) AS redelivered,
       CAST(coalesce(idc.transaction_ids, 0) AS BIGINT) AS transaction_ids,
       CAST(coalesce(idc.repeated_ids, 0) AS BIGINT) AS repeated_ids
FROM rows_per_topic r JOIN recs USING (topic) LEFT JOIN idc USING (topic)
"""

REFERENCE_SQL = {
}
