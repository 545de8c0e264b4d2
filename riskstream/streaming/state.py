"""Stateful streaming operators: cross-batch rolling features and bounded
de-duplication of transaction ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskstream.config import FRAME_SECONDS
from riskstream.functions.timeparse import wall_clock_as_utc

FEATURE_OUTPUT = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("avg_amount_10m", T.DoubleType()),
        T.StructField("risky_count_10m", T.IntegerType()),
    ]
)

# Users are dealt into this many groups. A group's state holds the rows of the
# last two frames of each of its users, so that one call handles many users.
USER_GROUPS = 128

# One entry per row: its user, second, amount (NaN when null) and whether it is
# risky; and its user's clock (the newest second of a row that was not dated after
# its arrival, or the arrival of one that was) and end, the watermark in
# milliseconds after which the user is forgotten.
FEATURE_STATE = T.StructType(
    [
        T.StructField("user", T.ArrayType(T.StringType())),
        T.StructField("sec", T.ArrayType(T.LongType())),
        T.StructField("amount", T.ArrayType(T.DoubleType())),
        T.StructField("risky", T.ArrayType(T.LongType())),
        T.StructField("clock", T.ArrayType(T.LongType())),
        T.StructField("end", T.ArrayType(T.LongType())),
    ]
)
ENTRY_TYPES = ("object", "int64", "float64", "int64", "int64", "int64")


def _frame_sums(who: np.ndarray, sec: np.ndarray, amount: np.ndarray, risky: np.ndarray, frame: int) -> list[np.ndarray]:
    """For every entry the sum and number of the amounts and the number of risky
    entries of its user with a second in [sec - frame, sec]. Entries are ordered
    by user, numbered from 0, and second."""
    # Users follow each other on one time line, further apart than a frame.
    place = who * (sec.max() - sec.min() + frame + 1) + (sec - sec.min())
    start = np.searchsorted(place, place - frame, side="left")
    stop = np.searchsorted(place, place, side="right")
    present = ~np.isnan(amount)
    counts = [np.concatenate([[0], np.cumsum(flags)]) for flags in (present, risky)]
    # Amounts are summed up user by user, so none is rounded by another user's.
    upto = pd.Series(np.where(present, amount, 0.0)).groupby(who).cumsum().to_numpy()
    total = upto[stop - 1] - np.where(start > np.searchsorted(who, who), upto[start - 1], 0.0)
    return [total, *(count[stop] - count[start] for count in counts)]


def _remember(state: GroupState, entries: list[np.ndarray], evict: bool) -> None:
    """Make the entries the group's state, to be looked at again when the first
    of its users can be forgotten."""
    if len(entries[0]):
        state.update(tuple(column.tolist() for column in entries))
        if evict:
            state.setTimeoutTimestamp(max(int(entries[-1].min()), state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()


def _update_features(frame: int, risk_threshold: float, evict: bool = False):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else [[]] * len(ENTRY_TYPES)
        old = [np.array(column, dtype=kind) for column, kind in zip(stored, ENTRY_TYPES)]
        watermark = state.getCurrentWatermarkMs() if evict else 0
        pdf = None if state.hasTimedOut else pd.concat(list(batches), ignore_index=True)
        if evict:
            # Rows whose event time is behind the watermark are late: drop them.
            # Users without a row for a whole frame behind it have nothing that
            # can enter a future frame.
            keep = old[-1] >= watermark
            if pdf is not None:
                pdf = pdf[pdf["sec"].notna() & (pdf["sec"] >= watermark / 1000.0)].reset_index(drop=True)
                keep |= pd.Series(old[0]).isin(pdf["User_ID"]).to_numpy()
            old = [column[keep] for column in old]
        if pdf is None or pdf.empty:
            _remember(state, old, evict)
            return
        users = pdf["User_ID"].astype(object).where(pdf["User_ID"].notna(), None).to_numpy()
        amounts = pdf["Transaction_Amount"].to_numpy("float64")
        risks = (pdf["Risk_Score"].to_numpy("float64") >= risk_threshold).astype("int64")
        timed = pdf["sec"].notna().to_numpy()
        total, present, risky = sums = np.zeros(len(pdf)), np.zeros(len(pdf), "int64"), np.zeros(len(pdf), "int64")
        if timed.any():
            new = (users, pdf["sec"].to_numpy(), amounts, risks, pdf["clock_sec"].to_numpy(), np.zeros(len(pdf)))
            entries = [np.concatenate([a, b[timed].astype(a.dtype)]) for a, b in zip(old, new)]
            row = np.concatenate([np.full(len(old[0]), -1), np.flatnonzero(timed)])
            who = pd.factorize(entries[0], use_na_sentinel=False)[0]
            order = np.lexsort((entries[1], who))
            who, row = who[order], row[order]
            user, sec, amount, risk, clock, end = (column[order] for column in entries)
            for out, found in zip(sums, _frame_sums(who, sec, amount, risk, frame)):
                out[row[row >= 0]] = found[row >= 0]
            first = np.flatnonzero(np.diff(who, prepend=-1))
            clock = np.maximum.reduceat(clock, first)[who]
            came = np.maximum.reduceat(row, first)[who] >= 0
            end = np.where(came, np.maximum((clock + frame) * 1000, watermark + 1), end)
            keep = sec >= clock - 2 * frame
            old = [column[keep] for column in (user, sec, amount, risk, clock, end)]
        if not timed.all():
            # A user's rows without an event time share one frame: those of this batch.
            who = pd.factorize(users[~timed], use_na_sentinel=False)[0]
            for out, values in zip(sums, (np.nan_to_num(amounts), ~np.isnan(amounts), risks)):
                out[~timed] = np.bincount(who, weights=values[~timed])[who]
        _remember(state, old, evict)
        yield pd.DataFrame(
            {
                "msg_offset": pdf["msg_offset"],
                "topic_partition": pdf["topic_partition"],
                "user_id": pdf["User_ID"],
                "event_time": pdf["event_time"],
                "avg_amount_10m": np.where(present > 0, total / np.maximum(present, 1), 0.0),
                "risky_count_10m": risky.astype(np.int32),
            }
        )

    return update


def rolling_features_stateful(
    decoded_stream: DataFrame,
    risk_threshold: float = 0.75,
    frame: int = FRAME_SECONDS,
    late: str = "keep",
    delay: str = "10 minutes",
) -> DataFrame:
    """Ten-minute features that see rows of earlier micro-batches.

    For each User_ID only the entries of the last two frames stay in state, so
    it stays bounded however long a user is active. Users are handled by the
    group, since a call for each of them would cost more than its work.
    They end at the newest event seen, where a row dated after its arrival
    counts as of its arrival: a payment with a future date neither clears the
    user's history nor makes later payments late. A row's frame is
    its state plus this batch's rows within [s - frame, s]. When rows arrive
    in event order this equals the history features; a row that arrives
    after newer rows evicted its frame sees only what remains. Rows without
    an event time are averaged with the other untimed rows of their batch.

    late="keep" scores every row and keeps a user's state for as long as the
    query runs. late="drop" declares an event-time watermark `delay` behind
    the newest event (dated as above): rows behind it (and rows without an event time) are
    dropped before scoring, and a user's state is removed once the watermark
    has passed its newest event by a whole frame, so state stays bounded by
    the users active in the last frame.
    """
    clock = F.when(F.col("event_time").isNotNull(), F.least("event_time", "arrival_ts"))
    rows = decoded_stream.filter(F.col("is_json")).select(
        "msg_offset",
        "topic_partition",
        "User_ID",
        "event_time",
        F.unix_seconds("event_time").alias("sec"),
        clock.alias("clock"),
        F.unix_seconds(clock).alias("clock_sec"),
        "Transaction_Amount",
        "Risk_Score",
        F.pmod(F.xxhash64("User_ID"), F.lit(USER_GROUPS)).alias("user_group"),
    )
    if late not in ("keep", "drop"):
        raise ValueError("late must be 'keep' or 'drop'")
    evict = late == "drop"
    if evict:
        rows = rows.withWatermark("clock", delay)
    return rows.groupBy("user_group").applyInPandasWithState(
        _update_features(frame, risk_threshold, evict),
        FEATURE_OUTPUT,
        FEATURE_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout if evict else GroupStateTimeout.NoTimeout,
    )


def dedup_within_watermark(parsed_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Drop repeated transaction ids of valid scored records within a watermark.

    The watermark runs on the record's event time (read as UTC), or on its
    arrival time when the event time is the fallback, so a run of unusable
    time texts cannot push the watermark past the real stream. State for an
    id is dropped once the watermark passes it, which bounds the state; an
    id that reappears later is kept again (this is the bounded, cheaper
    form of all-time uniqueness).
    """
    valid = parsed_stream.filter(F.col("reject_reason").isNull())
    event_ts = F.when(F.col("used_fallback"), F.col("arrival_ts")).otherwise(wall_clock_as_utc(F.col("event_time")))
    return (
        valid.withColumn("event_ts", event_ts)
        .withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["transaction_id"])
        .select(
            "topic",
            "topic_partition",
            "msg_offset",
            "arrival_ts",
            "transaction_id",
            "user_id",
            "transaction_amount",
            "event_time",
            "fraud_flag",
            "fraud_score",
        )
    )


def start_to_folder(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    state_partitions: int | None = None,
    available_now: bool = False,
    trigger_seconds: int = 5,
):
    """Append a stateful stream's rows to a Parquet folder, checkpointed.

    The file sink records each committed batch in its log, so a restart
    neither loses nor repeats rows. `state_partitions` fixes the state
    partition count at the first start.
    """
    from riskstream.streaming.sources import shuffle_partitions

    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    with shuffle_partitions(stream.sparkSession, state_partitions):
        return writer.start()
