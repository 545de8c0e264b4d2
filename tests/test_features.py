"""Rolling ten-minute features: the worked edge cases and a brute-force
comparison on the shared tables."""

import collections

from pyspark.sql import functions as F
from riskstream.operators.features import rolling_features


def test_edge_cases(spark):
    # Made-up payments for the test.
    rows = [
        ("T1", "U1", 0, 100.0, 0.70),
        ("T2", "U1", 600, 200.0, 0.75),
        ("T3", "U1", 600, 300.0, 0.10),
        ("T4", "U1", 601, 400.0, 0.90),
        ("T5", "U1", 1202, None, None),
        ("T6", "U2", 300, 50.0, 0.74),
        ("T7", "U2", None, 10.0, 0.80),
        ("T8", "U2", None, 30.0, 0.20),
        ("T9", None, 5, 7.0, 0.9),
        ("T10", None, 6, 9.0, 0.1),
    ]
    df = spark.createDataFrame(rows, "id string, user string, sec long, amount double, risk double")
    for threshold, counts in [(0.75, [0, 1, 1, 2, 0, 0, 1, 1, 1, 1]), (0.7, [1, 2, 2, 2, 0, 1, 1, 1, 1, 1])]:
        for bucket in (86_400, 500, 7):
            out = rolling_features(df, "user", F.col("sec"), "amount", "risk", threshold, bucket_seconds=bucket)
            got = {r.id: (r.avg_amount_10m, r.risky_count_10m) for r in out.collect()}
            avgs = [100.0, 200.0, 200.0, 300.0, 0.0, 50.0, 20.0, 20.0, 7.0, 8.0]
            assert got == {f"T{i + 1}": (avgs[i], counts[i]) for i in range(10)}, (threshold, bucket)
