"""Wire and table schemas of payments, scored payments and alerts."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen fields of a raw payment message, in producer order.
RAW_PAYMENT = T.StructType(
    [
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("User_ID", T.StringType()),
        T.StructField("Transaction_Amount", T.DoubleType()),
        T.StructField("Transaction_Type", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Account_Balance", T.DoubleType()),
        T.StructField("Device_Type", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Merchant_Category", T.StringType()),
        T.StructField("Card_Type", T.StringType()),
        T.StructField("Card_Age", T.IntegerType()),
        T.StructField("Transaction_Distance", T.DoubleType()),
        T.StructField("Authentication_Method", T.StringType()),
        T.StructField("Risk_Score", T.DoubleType()),
        T.StructField("Is_Weekend", T.IntegerType()),
    ]
)

RAW_FIELD_NAMES = tuple(f.name for f in RAW_PAYMENT.fields)

# Fields of a scored payment message, in wire order, with the stored
# column each one maps to.
SCORED_FIELDS = (
    ("Transaction_ID", "transaction_id", T.StringType()),
    ("User_ID", "user_id", T.StringType()),
    ("Transaction_Amount", "transaction_amount", T.DoubleType()),
    ("Transaction_Type", "transaction_type", T.StringType()),
    ("event_time", "event_time", T.StringType()),
    ("fraud_flag", "fraud_flag", T.IntegerType()),
    ("fraud_score", "fraud_score", T.DoubleType()),
    ("Avg_Transaction_Amount_10m", "avg_transaction_amount_10m", T.DoubleType()),
    ("Failed_Transaction_Count_10m", "failed_transaction_count_10m", T.IntegerType()),
    ("Account_Balance", "account_balance", T.DoubleType()),
    ("Device_Type", "device_type", T.StringType()),
    ("Location", "location", T.StringType()),
    ("Merchant_Category", "merchant_category", T.StringType()),
    ("Risk_Score", "risk_score", T.DoubleType()),
)

SCORED_MESSAGE = T.StructType([T.StructField(w, t) for w, _, t in SCORED_FIELDS])

# Fields a scored message must carry to be stored.
SCORED_REQUIRED = ("Transaction_ID", "User_ID", "Transaction_Amount", "event_time", "fraud_flag", "fraud_score")

# Stored payments table, in column order.
TXN_STORE_COLUMNS = (
    "id",
    "transaction_id",
    "user_id",
    "transaction_amount",
    "transaction_type",
    "event_time",
    "fraud_flag",
    "fraud_score",
    "avg_transaction_amount_10m",
    "failed_transaction_count_10m",
    "account_balance",
    "device_type",
    "location",
    "merchant_category",
    "risk_score",
    "created_at",
)

# Stored alerts table, in column order.
ALERT_STORE_COLUMNS = (
    "id",
    "transaction_id",
    "user_id",
    "transaction_type",
    "transaction_amount",
    "event_time",
    "fraud_flag",
    "fraud_score",
    "location",
    "created_at",
)

_STORED_TYPES = {stored: kind for _, stored, kind in SCORED_FIELDS} | {
    "id": T.LongType(),
    "event_time": T.TimestampNTZType(),
    "created_at": T.TimestampNTZType(),
}
STORED_PAYMENT = T.StructType([T.StructField(name, _STORED_TYPES[name]) for name in TXN_STORE_COLUMNS])
STORED_ALERT = T.StructType([T.StructField(name, _STORED_TYPES[name]) for name in ALERT_STORE_COLUMNS])

PROCESSING_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
