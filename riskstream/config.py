"""Parameters shared by the scoring, training and report jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Length of the rolling feature frame, in whole seconds.
FRAME_SECONDS = 600

# Micro-batch trigger interval of the scoring jobs, in seconds.
BATCH_SECONDS = 5

# Categorical payment fields, in the order the model encodes them.
CATEGORICAL_COLUMNS = (
    "Transaction_Type",
    "Device_Type",
    "Location",
    "Merchant_Category",
    "Card_Type",
    "Authentication_Method",
)

# Numeric model inputs, in assembly order, for the three feature sets.
# "full" is the training job's set, "base" the second training script's set.
NUMERIC_FEATURES = {
    "full": (
        "Transaction_Amount",
        "Account_Balance",
        "avg_amount_10m",
        "risky_count_10m",
        "Transaction_Distance",
        "Risk_Score",
        "Card_Age",
        "Is_Weekend",
    ),
    "saved": (
        "Transaction_Amount",
        "Account_Balance",
        "Transaction_Distance",
        "Risk_Score",
        "Card_Age",
        "Is_Weekend",
    ),
    "base": (
        "Transaction_Amount",
        "Account_Balance",
        "Transaction_Distance",
        "Card_Age",
        "Is_Weekend",
    ),
}

# Raw fields a record needs before it can be scored (the numeric inputs
# that are read from the message itself).
SCORING_REQUIRED = (
    "Transaction_Amount",
    "Account_Balance",
    "Transaction_Distance",
    "Risk_Score",
    "Card_Age",
    "Is_Weekend",
)

LABEL_COLUMN = "Fraud_Label"
TRAIN_SHARE = 0.8
SPLIT_SEED = 42
MAX_ITER = 50

# Default report clock for the stored-table reports and for the live jobs.
REPORT_AS_OF = "2026-03-20 12:00:00"
LIVE_AS_OF = "2026-03-28 12:00:00"
# Event time the consumer stores when a message's time text is unusable.
FALLBACK_EVENT_TIME = "2026-03-29 00:00:00"


@dataclass(frozen=True)
class ScoringConfig:
    """How a scoring job computes features, flags and routes payments.

    risk_threshold: Risk_Score at or above which a row counts as risky.
    flag_threshold: fraud_score strictly above which a payment is flagged.
    two_topic: send all rows to the payments sink and flagged rows to the
        alert sink; otherwise every row goes to the alert sink only.
    late_rows: 'keep' scores every payment; 'drop' sets those aside whose event
        time is more than late_seconds behind the latest one that came before.
    """

    risk_threshold: float = 0.75
    flag_threshold: float = 0.6
    two_topic: bool = True
    frame_seconds: int = FRAME_SECONDS
    trigger_seconds: int = BATCH_SECONDS
    late_rows: str = "keep"
    late_seconds: int = 600


# The live job: two sinks, risky at 0.75, flagged above 0.6.
TWO_TOPIC = ScoringConfig()
# The older job: one alert sink gets everything, risky at 0.7, flagged above 0.8.
SINGLE_TOPIC = ScoringConfig(risk_threshold=0.7, flag_threshold=0.8, two_topic=False)
