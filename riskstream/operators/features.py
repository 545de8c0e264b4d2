"""Per-user ten-minute rolling features.

For a row at whole event second s, the frame holds the rows of the same
user (and the same micro-batch, when scoped to one) whose second lies in
[s - frame, s]: both ends included, same-second peers and the row itself
too. Rows without an event time share one frame per user.

  avg_amount_10m  mean of the non-null amounts in the frame, 0.0 if none
  risky_count_10m rows in the frame with risk >= threshold (null is not risky)

The work is planned for skewed users -- one user may own a third of all
rows -- without a window over raw rows partitioned by user alone:

1. Pre-aggregate rows to one row per (scope, user, second): partial sums
   are combined inside each task before the shuffle.
2. Run the range window over those per-second rows, split into time
   buckets of `bucket_seconds`. A bucket also receives the per-second rows
   of the preceding `frame` seconds as context, so every frame is complete
   inside one bucket and a heavy user spreads over many tasks.
3. Join the features back to the rows on (scope, user, second), a key that
   spreads a heavy user's rows over all of its seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.config import FRAME_SECONDS

DAY_SECONDS = 86_400


def _per_second_features(
    per_sec: DataFrame, keys: list[str], frame: int, bucket_seconds: int
) -> DataFrame:
    """Frame sums for every (keys, second) from per-second partial sums.

    A per-second row goes to its home bucket and, as context, to every later
    bucket that starts within `frame` seconds after it. Rows without a
    second keep a null bucket: they form one peer group, which is exactly
    their shared frame.
    """
    sec = F.col("_sec")
    first = F.floor(sec / F.lit(bucket_seconds))
    last = F.floor((sec + F.lit(frame)) / F.lit(bucket_seconds))
    buckets = F.when(sec.isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(first, last))
    spread = per_sec.select("*", F.explode(buckets).alias("_bucket"), first.alias("_home"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_sec").rangeBetween(-frame, 0)
    return (
        spread.select(
            *keys,
            "_sec",
            "_bucket",
            "_home",
            F.sum("s_amt").over(w).alias("f_amt"),
            F.sum("n_amt").over(w).alias("f_n"),
            F.sum("n_risky").over(w).alias("f_risky"),
        )
        .filter(F.col("_bucket").eqNullSafe(F.col("_home")))
        .drop("_bucket", "_home")
    )


def rolling_features(
    rows: DataFrame,
    user: str,
    event_second: Column,
    amount: str,
    risk: str,
    risk_threshold: float = 0.75,
    frame: int = FRAME_SECONDS,
    scope: Sequence[str] = (),
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Add avg_amount_10m (double) and risky_count_10m (int) to every row.

    user: grouping column, compared exactly (null users form one group).
    event_second: whole epoch second of the event (null shares one frame).
    scope: extra grouping columns, such as a micro-batch start, that cut
        frames; empty for features over the whole history.
    """
    keys = [*scope, user]
    base = rows.withColumn("_sec", event_second)
    per_sec = base.groupBy(*keys, "_sec").agg(
        F.sum(amount).alias("s_amt"),
        F.count(amount).alias("n_amt"),
        F.count_if(F.col(risk) >= F.lit(risk_threshold)).alias("n_risky"),
    )
    feats = _per_second_features(per_sec, keys, frame, bucket_seconds)
    renamed = feats.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        F.col("_sec").alias("_k_sec"),
        "f_amt",
        "f_n",
        "f_risky",
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{i}")) for i, k in enumerate(keys)]
    cond.append(F.col("_sec").eqNullSafe(F.col("_k_sec")))
    joined = base.join(renamed, cond, "left")
    avg = F.when(F.col("f_n") > 0, F.col("f_amt") / F.col("f_n")).otherwise(F.lit(0.0))
    return joined.select(
        *rows.columns,
        avg.alias("avg_amount_10m"),
        F.coalesce(F.col("f_risky"), F.lit(0)).cast("int").alias("risky_count_10m"),
    )


def rolling_features_known(
    rows: DataFrame,
    known: str,
    user: str,
    event_second: Column,
    amount: str,
    risk: str,
    risk_threshold: float = 0.75,
    frame: int = FRAME_SECONDS,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """rolling_features as they were known when a row came: its frame holds only
    rows whose `known` (such as the micro-batch) is not after its own.

    So a frame is bounded in two orders at once. Within a user's time bucket,
    the values of `known` are numbered, and the numbers up to a row's own are
    put together from blocks of 1, 2, 4, ... numbers. Each row adds its values
    to the blocks that hold its number and asks the blocks that make up its
    past, each over its frame of seconds. That is a few rows per row (twice the
    logarithm of a bucket's different `known`), never a row per pair.
    """
    keys = [user, "_sec", known]
    base = rows.withColumn("_sec", event_second)
    cells = base.groupBy(*keys).agg(
        F.sum(amount).alias("s_amt"), F.count(amount).alias("n_amt"), F.count_if(F.col(risk) >= F.lit(risk_threshold)).alias("n_risky")
    )
    sec = F.col("_sec")
    first, last = F.floor(sec / F.lit(bucket_seconds)), F.floor((sec + F.lit(frame)) / F.lit(bucket_seconds))
    buckets = F.when(sec.isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(first, last))
    cells = cells.select("*", F.explode(buckets).alias("_bucket"), first.alias("_home"))
    cells = cells.withColumn("_n", F.dense_rank().over(Window.partitionBy(user, "_bucket").orderBy(known)) - 1)
    cells = cells.withColumn("_most", F.max("_n").over(Window.partitionBy(user, "_bucket")) + 1)

    # Number n lies in block n >> size; the numbers 0 to n are the blocks
    # (n + 1 >> size) - 1 of every size whose bit is set in n + 1.
    sizes = F.sequence(F.lit(0), F.length(F.bin(F.col("_most").cast("long"))) - 1)
    shifted = lambda number, size: F.call_function("shiftright", number, size)
    odd = lambda number, size: shifted(number, size).bitwiseAND(F.lit(1)) == 1
    adds = F.transform(F.filter(sizes, lambda z: ~odd(F.col("_n"), z)), lambda z: F.struct(z.alias("size"), shifted(F.col("_n"), z).alias("block"), F.lit(False).alias("asks")))
    past = F.col("_n") + 1
    asks = F.transform(F.filter(sizes, lambda z: odd(past, z)), lambda z: F.struct(z.alias("size"), (shifted(past, z) - 1).alias("block"), F.lit(True).alias("asks")))
    home = F.col("_bucket").eqNullSafe(F.col("_home"))
    parts = cells.select("*", F.inline(F.when(home, F.concat(adds, asks)).otherwise(adds)))
    window = Window.partitionBy(user, "_bucket", "size", "block").orderBy("_sec").rangeBetween(-frame, 0)
    sums = [F.sum(F.when(~F.col("asks"), F.col(name))).over(window).alias(f"f_{name}") for name in ("s_amt", "n_amt", "n_risky")]
    asked = parts.select(*keys, "asks", *sums).where("asks").groupBy(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)))
    features = asked.agg(*(F.sum(f"f_{name}").alias(f"f_{name}") for name in ("s_amt", "n_amt", "n_risky")))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    average = F.when(F.col("f_n_amt") > 0, F.col("f_s_amt") / F.col("f_n_amt")).otherwise(F.lit(0.0))
    return base.join(features, same, "left").select(
        *rows.columns, average.alias("avg_amount_10m"), F.coalesce("f_n_risky", F.lit(0)).cast("int").alias("risky_count_10m")
    )


def fill_feature_nulls(df: DataFrame) -> DataFrame:
    """Null rolling mean -> 0.0 and null rolling count -> 0."""
    return df.fillna({"avg_amount_10m": 0.0, "risky_count_10m": 0})


# The same features as one Spark SQL statement over a view with columns
# (row_key, user_id, sec, amount, risk): per-second partial sums, a named
# range window over day buckets with a 600-second overlap, and a join back.
ROLLING_FEATURES_SQL = """
WITH per_sec AS (
  SELECT user_id, sec, sum(amount) AS s_amt, count(amount) AS n_amt,
         count_if(risk >= {risk}) AS n_risky
  FROM {view} GROUP BY user_id, sec),
spread AS (
  SELECT *, explode(CASE WHEN sec IS NULL THEN array(CAST(NULL AS BIGINT))
                         ELSE sequence(floor(sec / {bucket}), floor((sec + {frame}) / {bucket})) END) AS bucket,
         floor(sec / {bucket}) AS home
  FROM per_sec),
framed AS (
  SELECT user_id, sec, bucket, home,
         sum(s_amt) OVER w AS f_amt, sum(n_amt) OVER w AS f_n, sum(n_risky) OVER w AS f_risky
  FROM spread
  WINDOW w AS (PARTITION BY user_id, bucket ORDER BY sec RANGE BETWEEN {frame} PRECEDING AND CURRENT ROW)),
feats AS (SELECT * FROM framed WHERE bucket <=> home)
SELECT r.row_key,
       CASE WHEN f.f_n > 0 THEN f.f_amt / f.f_n ELSE 0.0D END AS avg_amount_10m,
       CAST(coalesce(f.f_risky, 0) AS INT) AS risky_count_10m
FROM {view} r LEFT JOIN feats f ON r.user_id <=> f.user_id AND r.sec <=> f.sec
"""


def rolling_features_sql(
    spark, view: str, risk_threshold: float = 0.75, frame: int = FRAME_SECONDS, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """rolling_features written as SQL over a registered view with columns
    row_key, user_id, sec, amount and risk; returns row_key and the features."""
    return spark.sql(
        ROLLING_FEATURES_SQL.format(view=view, risk=float(risk_threshold), frame=int(frame), bucket=int(bucket_seconds))
    )
