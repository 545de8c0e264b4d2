"""Features as they were known on arrival, and both ways to treat late rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskstream.operators.features import rolling_features_known
from riskstream.streaming.scoring import set_late_aside

T0 = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("bucket_seconds", [700, 3600])
def test_features_known_on_arrival_equal_brute_force(spark, bucket_seconds):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        sec = None if rng.random() < 0.03 else rng.randrange(-500, 9000) if i % 2 else rng.randrange(3000, 3400)
        batch = rng.randrange(40) if rng.random() < 0.3 else (sec or 0) // 300
        user = rng.choice(["hot", "hot", "hot", "b", None])
        rows.append((i, user, sec, batch, rng.choice([None, 1.0, 2.5, 10.0]), rng.choice([None, 0.2, 0.75, 0.9])))
    found = rolling_features_known(
        spark.createDataFrame(rows, "i int, u string, s long, b int, a double, r double").repartition(5),
        "b", "u", F.col("s"), "a", "r", bucket_seconds=bucket_seconds,
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        frame = [
            (a, r) for _, u, s, b, a, r in rows
            if u == row.u and b <= row.b and (s is None) == (row.s is None) and (s is None or row.s - 600 <= s <= row.s)
        ]
        amounts = [a for a, _ in frame if a is not None]
        assert row.avg_amount_10m == pytest.approx(sum(amounts) / len(amounts) if amounts else 0.0)
        assert row.risky_count_10m == sum(r is not None and r >= 0.75 for _, r in frame)


def test_late_payments_are_set_aside_across_batches_and_replays(spark, scratch_dir):
    schema = "topic_partition int, msg_offset long, User_ID string, event_time timestamp, arrival_ts timestamp"

    def batch(*seconds):  # each payment arrives a second after the one before
        rows = [(0, i, "u", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(days=1, seconds=i)) for i, s in enumerate(seconds)]
        return spark.createDataFrame(rows, schema)

    def late(batch_id, *seconds):
        return {r.msg_offset for r in set_late_aside(spark, batch(*seconds), f"{scratch_dir}/latest", batch_id, 600).collect()}

    assert late(0, 1000, 5000, 4400, 4399) == {3}
    assert late(1, 4399, 9000, 5000) == {0, 2}
    assert late(1, 4399, 9000, 5000) == {0, 2}  # the batch comes again
    assert late(2, 8400, 8399) == {1}
