"""Reference SQL (DuckDB, tables registered as views) for the training jobs."""

CATEGORY_INDEXES_SQL = """
WITH long AS (
  SELECT 'Transaction_Type' AS column_name, Transaction_Type AS category FROM training_rows
  UNION ALL SELECT 'Device_Type', Device_Type FROM training_rows
  UNION ALL SELECT 'Location', Location FROM training_rows
  UNION ALL SELECT 'Merchant_Category', Merchant_Category FROM training_rows
  UNION ALL SELECT 'Card_Type', Card_Type FROM training_rows
  UNION ALL SELECT 'Authentication_Method', Authentication_Method FROM training_rows),
counts AS (SELECT column_name, category, count(*) AS frequency FROM long WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT column_name, category, CAST(frequency AS BIGINT) AS frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS INTEGER) AS category_index
FROM counts
UNION ALL
SELECT column_name, NULL, CAST(0 AS BIGINT), CAST(count(*) AS INTEGER) FROM counts GROUP BY column_name
"""

_ONE_HOT = """
  (SELECT list_transform(range(k.n), lambda i: CASE WHEN i = ix.category_index THEN 1e0 ELSE 0e0 END)
   FROM (SELECT count(*) AS n FROM ci WHERE column_name = '{c}' AND category IS NOT NULL) k
   LEFT JOIN (SELECT category_index FROM ci WHERE column_name = '{c}' AND category = r.{c}) ix ON true)"""

_CATEGORICALS = (
    "Transaction_Type", "Device_Type", "Location", "Merchant_Category", "Card_Type", "Authentication_Method",
)

FEATURE_VECTORS_SQL = (
    "WITH ci AS (" + CATEGORY_INDEXES_SQL + """),
t AS (SELECT *, row_number() OVER () AS rid,
             CASE WHEN regexp_full_match(Timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  THEN CAST(floor(epoch(try_cast(Timestamp AS TIMESTAMP))) AS BIGINT) END AS sec
      FROM training_rows),
f AS (
  SELECT a.rid, coalesce(avg(b.Transaction_Amount), 0e0) AS avg_amount_10m,
         CAST(count(*) FILTER (WHERE b.Risk_Score >= 0.75) AS DOUBLE) AS risky_count_10m
  FROM t a JOIN t b ON a.User_ID IS NOT DISTINCT FROM b.User_ID
   AND ((a.sec IS NULL AND b.sec IS NULL) OR b.sec BETWEEN a.sec - 600 AND a.sec)
  GROUP BY a.rid),
r AS (SELECT t.*, f.avg_amount_10m, f.risky_count_10m FROM t JOIN f USING (rid)
      WHERE Transaction_Amount IS NOT NULL AND Account_Balance IS NOT NULL AND Transaction_Distance IS NOT NULL
        AND Risk_Score IS NOT NULL AND Card_Age IS NOT NULL AND Is_Weekend IS NOT NULL)
SELECT Transaction_ID, Fraud_Label,
  list_concat([Transaction_Amount, Account_Balance, avg_amount_10m, risky_count_10m, Transaction_Distance,
               Risk_Score, CAST(Card_Age AS DOUBLE), CAST(Is_Weekend AS DOUBLE)],"""
    + ",".join(_ONE_HOT.format(c=c) for c in _CATEGORICALS)
    + """) AS features
FROM r
"""
)

REFERENCE_SQL = {
    "category_indexes": CATEGORY_INDEXES_SQL,
    "feature_vectors": FEATURE_VECTORS_SQL,
}
