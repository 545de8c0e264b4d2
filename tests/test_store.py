"""The dated store: appends, look-ups by id, merges, and jobs stopped half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskstream.schemas import STORED_ALERT
from riskstream.sources.store import StoreTable

DAY = dt.datetime(2026, 3, 1)


def alerts(spark, ids, day=0):
    rows = [(i, f"T{i}", "u", "POS", 1.5, DAY + dt.timedelta(days=day + i % 2), 1, 0.9, None, DAY) for i in ids]
    return spark.createDataFrame(rows, STORED_ALERT)


def ids(rows):
    return sorted(row.id for row in rows.select("id").collect())


@pytest.fixture()
def store(spark, scratch_dir):
    return StoreTable("alerts", f"{scratch_dir}/store", alerts(spark, range(40)), ids_per_bucket=4)


def test_appends_and_merges_keep_every_row_once(spark, store):
    assert ids(store.current(spark)) == list(range(40))
    for batch in range(12):
        store.append(spark, alerts(spark, [100 + 2 * batch, 101 + 2 * batch]), batch, "a")
        store.append(spark, alerts(spark, [100 + 2 * batch, 101 + 2 * batch]), batch, "a")  # comes again
    expected = [*range(40), *range(100, 124)]
    assert ids(store.current(spark)) == expected
    assert min(store.files(spark).values()) >= 13
    reader = store.current(spark)
    store.merge(spark)
    assert ids(reader) == ids(store.current(spark)) == expected
    assert store.files(spark) == {"2026-03-01": 1, "2026-03-02": 1}
    state = store.state(spark)
    store.merge(spark)
    assert store.state(spark) == state
    store.append(spark, alerts(spark, [122, 123]), 11, "a")
    assert ids(store.current(spark)) == expected


def test_large_dates_are_merged_into_several_files(spark, store):
    for batch in range(4):
        store.append(spark, alerts(spark, range(100 + 10 * batch, 110 + 10 * batch)), batch, "a")
    store.merge(spark, rows_per_file=20)
    assert ids(store.current(spark)) == [*range(40), *range(100, 140)]
    assert all(1 <= n <= 1 + 40 // 20 for n in store.files(spark).values())


def test_ids_are_looked_up_in_their_buckets_only(spark, store):
    for batch in range(3):
        store.append(spark, alerts(spark, [200 + batch]), batch, "a")
        if batch < 2:
            store.merge(spark)
    wanted = spark.createDataFrame([("T7",), ("T7",), ("T200",), ("T201",), ("T202",), ("new",), (None,)], "transaction_id string")
    assert sorted(map(tuple, store.stored_ids(spark, wanted).collect())) == [("T200", 200), ("T201", 201), ("T202", 202), ("T7", 7)]
    one = store.stored_ids(spark, wanted.where("transaction_id = 'T7'"))
    first = store.state(spark)["indexes"][0]
    bucket = spark.sql(f"select pmod(xxhash64('T7'), {first['buckets']})").first()[0]
    plan = one._jdf.queryExecution().toString()
    assert first["buckets"] == 11 and f"bucket#" in plan and f"= {bucket})" in plan.split("PartitionFilters", 1)[1]


def test_reports_read_only_the_dates_they_need(spark, store):
    store.append(spark, alerts(spark, range(300, 304), day=5), 0, "a")
    recent = store.current(spark, since="2026-03-06 10:00:00")
    assert ids(recent) == list(range(300, 304))
    assert all("event_date=2026-03-0" in f and f.split("event_date=")[1][:10] >= "2026-03-06" for f in recent.inputFiles())


def test_a_stop_before_the_end_changes_nothing(spark, store, monkeypatch):
    store.append(spark, alerts(spark, [500]), 0, "a")
    state = store.state(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("riskstream.sources.versions.Versions.update", stop)
        for change in (lambda: store.append(spark, alerts(spark, [501]), 1, "a"), lambda: store.merge(spark)):
            with pytest.raises(RuntimeError):
                change()
    assert store.state(spark) == state and ids(store.current(spark)) == [*range(40), 500]
    store.append(spark, alerts(spark, [501]), 1, "a")
    store.merge(spark)
    assert ids(store.current(spark)) == [*range(40), 500, 501]


def test_an_append_during_a_merge_is_kept(spark, store, monkeypatch):
    store.append(spark, alerts(spark, [500]), 0, "a")
    index = StoreTable._index

    def meanwhile(self, *args):
        self.append(spark, alerts(spark, [501]), 1, "a")
        return index(self, *args)

    monkeypatch.setattr(StoreTable, "_index", meanwhile)
    store.merge(spark)
    assert ids(store.current(spark)) == [*range(40), 500, 501]
    found = store.stored_ids(spark, store.current(spark).select("transaction_id"))
    assert found.count() == found.select(F.countDistinct("stored_id")).first()[0] == 42


def test_empty_store_and_rows_without_a_date(spark, scratch_dir):
    store = StoreTable("alerts", f"{scratch_dir}/new")
    assert store.current(spark).count() == 0 and store.stored_ids(spark, alerts(spark, [1])).count() == 0
    store.append(spark, alerts(spark, [1]).withColumn("event_time", F.lit(None).cast("timestamp_ntz")), 0, "a")
    store.append(spark, alerts(spark, [3]).withColumn("event_time", F.lit(None).cast("timestamp_ntz")), 1, "a")
    store.merge(spark)
    assert ids(store.current(spark)) == [1, 3] and len(store.files(spark)) == 1
