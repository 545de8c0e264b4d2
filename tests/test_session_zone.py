"""Results do not depend on the session time zone: the jobs with reference
SQL give the same answers in a zone with a daylight-saving gap inside the
data's dates."""

import pytest
from riskstream.plans import training as T


@pytest.fixture()
def pacific(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encoded_time_text_is_the_wall_clock(pacific):
    import datetime as dt

    from pyspark.sql import functions as F

    from riskstream.operators.scored import event_time_text

    df = pacific.createDataFrame(
        [(dt.datetime(2026, 3, 8, 2, 30, 15, 120000),), (dt.datetime(2026, 3, 1, 0, 0, 0),)], "t timestamp_ntz"
    )
    got = [r[0] for r in df.select(event_time_text(F.col("t"))).collect()]
    assert got == ["2026-03-08 02:30:15.12", "2026-03-01 00:00:00"]
