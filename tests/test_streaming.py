"""Streaming jobs on small message files built here: scoring and routing,
storing each id once, live snapshots, restarts and replays."""

import datetime as dt
import json
import os
import random

import pytest

from riskstream.config import NUMERIC_FEATURES, SINGLE_TOPIC, TWO_TOPIC, ScoringConfig
from riskstream.operators import model as ML
from riskstream.operators import reports as R
from riskstream.operators import scored as S
from riskstream.sources.versions import Versions
from riskstream.streaming import live as L
from riskstream.streaming import scoring
from riskstream.streaming import state as ST
from riskstream.streaming.ingest import StoreTable, ingest_batch, start_ingest
from riskstream.streaming.scoring import start_scoring
from riskstream.streaming.service import score_and_store
from riskstream.streaming.sources import RAW_LOG_SCHEMA, SCORED_LOG_SCHEMA, Endpoint, read_stream

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
CATS = {
    "Transaction_Type": ["POS", "Online"],
    "Device_Type": ["Mobile", "Laptop"],
    "Location": ["Tokyo", "Lisbon"],
    "Merchant_Category": ["Travel", "Food"],
    "Card_Type": ["Visa", "Amex"],
    "Authentication_Method": ["PIN", "OTP"],
}


def _after_t0(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _after_march_20(seconds):
    return dt.datetime(2026, 3, 20) + dt.timedelta(seconds=seconds)


def _payment(i, user, secs, risk, amount=10.0):
    # Made-up payment for the test.
    d = {
        "Transaction_ID": f"TXN_{i}",
        "User_ID": user,
        "Transaction_Amount": amount,
        "Timestamp": (T0 + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S"),
        "Account_Balance": 1000.0,
        "Card_Age": 10,
        "Transaction_Distance": 5.0,
        "Risk_Score": risk,
        "Is_Weekend": 0,
    }
    for c, vals in CATS.items():
        d[c] = vals[i % 2]
    return d


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        risk = rng.random()
        p = _payment(i, f"U{i % 7}", i * 30, round(risk, 4), round(rng.uniform(1, 500), 2))
        p["Fraud_Label"] = int(risk + rng.random() * 0.3 > 0.9)
        p["avg_amount_10m"] = p["Transaction_Amount"]
        p["risky_count_10m"] = int(risk >= 0.75)
        rows.append(p)
    df = spark.createDataFrame(rows)
    model = ML.fit(df, NUMERIC_FEATURES["full"])
    path = str(tmp_path_factory.mktemp("model"))
    ML.save_model(model, path)
    return path


def _write_chunk(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _raw_rows(start, n):
    rows = []
    for i in range(start, start + n):
        p = _payment(i, f"U{i % 3}", i * 60, (i % 10) / 10)
        rows.append((i, i % 3, T0 + dt.timedelta(seconds=i * 60 + 1), json.dumps(p)))
    return rows


def test_scoring_two_topic_restart(spark, tmp_path, model_path):
    src = str(tmp_path / "src")
    rows1 = _raw_rows(0, 30) + [(30, 0, T0, "PING"), (31, 1, T0, json.dumps({"Transaction_ID": "X"}))]
    rows1 += rows1[:5]  # delivered twice
    _write_chunk(spark, src, "c0000", rows1, RAW_LOG_SCHEMA)
    payments, alerts = str(tmp_path / "payments"), str(tmp_path / "alerts")
    quarantine, ckpt = str(tmp_path / "quarantine"), str(tmp_path / "ckpt")

    def run():
        q = start_scoring(
            spark,
            Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1}),
            model_path,
            Endpoint("files", alerts),
            ckpt,
            payments=Endpoint("files", payments),
            quarantine_path=quarantine,
            config=TWO_TOPIC,
            available_now=True,
        )
        q.awaitTermination()

    run()
    _write_chunk(spark, src, "c0001", _raw_rows(32, 20), RAW_LOG_SCHEMA)
    run()  # restart on the same checkpoint picks up only the new file
    run()  # and a run with nothing new changes nothing
    out = S.from_messages(spark.read.parquet(payments)).collect()
    keys = [(r.topic_partition, r.msg_offset) for r in out]
    assert len(keys) == len(set(keys)) == 50
    assert all((r.fraud_flag == 1) == (r.fraud_score > 0.6) and 0 <= r.fraud_score <= 1 for r in out)
    flagged = {(r.topic_partition, r.msg_offset) for r in out if r.fraud_flag == 1}
    alert_rows = S.from_messages(spark.read.parquet(alerts)).collect() if os.path.exists(alerts) else []
    assert {(r.topic_partition, r.msg_offset) for r in alert_rows} == flagged
    bad = {(r.msg_offset, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {(30, "not_json"), (31, "missing_feature")}

    # Both consumers read exactly what the scoring job wrote.
    stored = {}
    for topic, folder, table in ((S.PAYMENTS_TOPIC, payments, "payments"), (S.ALERTS_TOPIC, alerts, "alerts")):
        store = StoreTable(table, str(tmp_path / f"stored_{table}"))
        rejects = str(tmp_path / f"rejected_{table}")
        if os.path.exists(folder):
            start_ingest(
                spark, Endpoint("files", f"{folder}/*"), topic, store, str(tmp_path / f"ck_{table}"),
                created_at="2026-03-29 01:00:00", fallback="2026-03-29 00:00:00", reject_log=rejects, available_now=True,
            ).awaitTermination()
            assert spark.read.schema("reject_reason string").parquet(rejects).count() == 0
            stored[table] = {r.transaction_id: r for r in store.current(spark).collect()}
    assert set(stored["payments"]) == {r.transaction_id for r in out}
    assert set(stored.get("alerts", {})) == {r.transaction_id for r in out if r.fraud_flag == 1}
    for r in out:
        row = stored["payments"][r.transaction_id]
        assert row.event_time == _after_t0(60 * int(r.transaction_id[4:]))
        assert (row.fraud_score, row.fraud_flag, row.avg_transaction_amount_10m) == (r.fraud_score, r.fraud_flag, r.avg_amount_10m)
        assert row.location in CATS["Location"] and row.account_balance == 1000.0


def test_service_stopped_between_its_sinks_loses_and_repeats_nothing(spark, tmp_path, model_path, monkeypatch):
    src, folder = str(tmp_path / "src"), str(tmp_path / "service")
    _write_chunk(spark, src, "c0000", _raw_rows(0, 30), RAW_LOG_SCHEMA)
    everything_flagged = ScoringConfig(flag_threshold=-1.0)

    def run():
        source = Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1})
        return score_and_store(
            spark, source, model_path, folder, "2026-03-29 01:00:00", "2026-03-29 00:00:00", "2026-03-01 12:00:00", everything_flagged
        )

    written, write = [], scoring.write_messages

    def stop_at_second_sink(log, sink, batch_id):
        written.append(sink.name)
        if len(written) == 2:
            raise RuntimeError("stopped")
        write(log, sink, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(scoring, "write_messages", stop_at_second_sink)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert os.path.exists(written[0]) and not os.path.exists(f"{folder}/commits")  # no consumer reads the half batch
    for n in (30, 50, 50):
        payments, alerts = run()
        ids = sorted(r.transaction_id for r in payments.current(spark).collect())
        assert ids == sorted(r.transaction_id for r in alerts.current(spark).collect())
        assert ids == sorted(f"TXN_{i}" for i in range(n))
        assert L.latest(spark, f"{folder}/kpis").first().total_transactions == n
        if n == 30:
            _write_chunk(spark, src, "c0001", _raw_rows(30, 20), RAW_LOG_SCHEMA)


def test_scoring_single_topic_sends_everything_to_alerts(spark, tmp_path, model_path):
    src = str(tmp_path / "src")
    _write_chunk(spark, src, "c0000", _raw_rows(0, 25), RAW_LOG_SCHEMA)
    alerts = str(tmp_path / "alerts")
    q = start_scoring(
        spark,
        Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1}),
        model_path,
        Endpoint("files", alerts),
        str(tmp_path / "ckpt"),
        config=SINGLE_TOPIC,
        available_now=True,
    )
    q.awaitTermination()
    out = S.from_messages(spark.read.parquet(alerts)).collect()
    assert len(out) == 25
    assert all((r.fraud_flag == 1) == (r.fraud_score > 0.8) for r in out)


def _scored_msg(tid, amount, flag=1, score=0.9, when="2026-03-20 10:00:00", **extra):
    # Made-up scored message for the test.
    d = {
        "Transaction_ID": tid,
        "User_ID": "U1",
        "Transaction_Amount": amount,
        "event_time": when,
        "fraud_flag": flag,
        "fraud_score": score,
    }
    d.update(extra)
    return json.dumps(d)


def test_ingest_first_arrival_wins_and_replay_is_idempotent(spark, tmp_path):
    existing = spark.createDataFrame(
        [(1, "OLD", "U0", "POS", 5.0, dt.datetime(2026, 3, 1), 1, 0.9, "Tokyo", dt.datetime(2026, 3, 1))],
        "id long, transaction_id string, user_id string, transaction_type string, transaction_amount double, "
        "event_time timestamp_ntz, fraud_flag int, fraud_score double, location string, created_at timestamp_ntz",
    )
    store = StoreTable("alerts", str(tmp_path / "alerts"), existing)
    t = _after_t0
    b0 = [
        (5, "fraud_alerts", 0, t(5), _scored_msg("A", 1.0)),
        (3, "fraud_alerts", 1, t(3), _scored_msg("A", 2.0)),  # earlier arrival of A wins
        (6, "fraud_alerts", 0, t(6), _scored_msg("OLD", 7.0)),  # already stored
        (7, "fraud_alerts", 0, t(7), "not json"),
        (8, "fraud_alerts", 0, t(8), _scored_msg("B", 3.0, flag=0, score=0.1)),  # unflagged alerts are stored
        (9, "all_transactions", 0, t(9), _scored_msg("C", 3.0)),  # other topic
    ]
    b1 = [(10, "fraud_alerts", 0, t(10), _scored_msg("A", 9.0)), (11, "fraud_alerts", 0, t(11), _scored_msg("D", 4.0))]
    log, rej = str(tmp_path / "log"), str(tmp_path / "rejected")
    args = dict(topic="fraud_alerts", store=store, created_at="2026-03-29 01:00:00", fallback="2026-03-29 00:00:00",
                reject_log=rej, processing_log=log)
    ingest_batch(spark, spark.createDataFrame(b0, SCORED_LOG_SCHEMA), 0, **args)
    ingest_batch(spark, spark.createDataFrame(b1, SCORED_LOG_SCHEMA), 1, **args)
    before = sorted(map(tuple, store.current(spark).collect()))
    ingest_batch(spark, spark.createDataFrame(b1, SCORED_LOG_SCHEMA), 1, **args)  # replay of batch 1
    after = sorted(map(tuple, store.current(spark).collect()))
    assert before == after
    rows = {r.transaction_id: r for r in store.current(spark).collect()}
    assert set(rows) == {"OLD", "A", "B", "D"}
    assert rows["A"].transaction_amount == 2.0 and rows["OLD"].transaction_amount == 5.0
    assert rows["B"].fraud_flag == 0 and rows["A"].location == "UNKNOWN"
    ids = [r.id for r in rows.values()]
    assert len(set(ids)) == len(ids)
    assert {r.reject_reason for r in spark.read.parquet(rej).collect()} == {"not_json"}
    outcomes = sorted(r.outcome for r in spark.read.parquet(log).filter("batch_id = 0").collect())
    assert outcomes == ["duplicate", "duplicate", "rejected", "saved", "saved"]


def test_live_kpis_stream_matches_batch(spark, tmp_path):
    existing = spark.createDataFrame(
        [(1, "OLD", "U0", 5.0, "POS", dt.datetime(2026, 3, 28, 1), 1, 0.9, None, None, None, None, "Tokyo", None,
          None, dt.datetime(2026, 3, 28, 1))],
        "id long, transaction_id string, user_id string, transaction_amount double, transaction_type string, "
        "event_time timestamp_ntz, fraud_flag int, fraud_score double, avg_transaction_amount_10m double, "
        "failed_transaction_count_10m int, account_balance double, device_type string, location string, "
        "merchant_category string, risk_score double, created_at timestamp_ntz",
    )
    src = str(tmp_path / "src")
    t = _after_t0
    for i in range(3):
        rows = [
            (i * 10 + j, "all_transactions", 0, t(i * 10 + j),
             _scored_msg(f"T{i}{j}", 1.0 + j, flag=j % 2, score=0.3 + 0.1 * j, when=f"2026-03-28 0{j}:30:00"))
            for j in range(4)
        ]
        _write_chunk(spark, src, f"c{i:04d}", rows, SCORED_LOG_SCHEMA)
    store = StoreTable("payments", str(tmp_path / "store"), existing)
    snap = str(tmp_path / "kpis")
    q = start_ingest(
        spark,
        Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1}),
        "all_transactions",
        store,
        str(tmp_path / "ckpt"),
        created_at="2026-03-29 01:00:00",
        fallback="2026-03-29 00:00:00",
        on_stored=L.kpis_refresher(store, snap, "2026-03-28 12:00:00"),
        available_now=True,
    )
    q.awaitTermination()
    live = tuple(L.latest(spark, snap).first())
    batch = tuple(R.kpis(store.current(spark), "2026-03-28 12:00:00").first())
    assert live == batch and live[0] == 13
    assert Versions(spark, f"{snap}/versions").read()[0] == 3  # one after each batch


def test_alert_feed_push_and_shares(spark):
    feed = spark.createDataFrame(
        [(i + 1, i, f"A{i}", "U", 1, 0.9, ["Tokyo", "Lisbon", None][i % 3]) for i in range(50)],
        "pos int, id long, transaction_id string, user_id string, fraud_flag int, fraud_score double, location string",
    )
    new = spark.createDataFrame(
        [(100 + i, f"N{i}", "U", 0, 0.1, "Osaka", T0 + dt.timedelta(seconds=i), 0, i) for i in range(5)],
        "id long, transaction_id string, user_id string, fraud_flag int, fraud_score double, location string, "
        "arrival_ts timestamp, topic_partition int, msg_offset long",
    )
    pushed = L.push_to_feed(feed, new, keep=20).orderBy("pos").collect()
    assert [r.transaction_id for r in pushed[:5]] == ["N4", "N3", "N2", "N1", "N0"]
    assert [r.transaction_id for r in pushed[5:]] == [f"A{i}" for i in range(15)]
    shares = {r.name: (r.value, r.percentage) for r in R.location_share(spark.createDataFrame(pushed)).collect()}
    assert shares == {"Osaka": (5, 25.0), "Tokyo": (5, 25.0), "Lisbon": (5, 25.0), "Unknown": (5, 25.0)}


def test_processing_stats_restart_keeps_figures(spark, tmp_path):
    src, snap, ckpt = str(tmp_path / "src"), str(tmp_path / "snap"), str(tmp_path / "ckpt")
    t = _after_march_20
    schema = "log_id long, topic string, msg_offset long, outcome string, elapsed_ms long, recorded_at timestamp"
    c0 = [(1, "all_transactions", 1, "saved", 100, t(1)), (1, "all_transactions", 1, "saved", 100, t(1)),
          (2, "fraud_alerts", 1, "saved", 250, t(2)), (3, "all_transactions", 2, "rejected", 999, t(3))]
    c1 = [(2, "fraud_alerts", 1, "saved", 250, t(9)),  # written anew by a replayed batch
          (4, "all_transactions", 3, "saved", 0, t(4)), (5, "all_transactions", 4, "duplicate", 7, t(5))]
    ep = Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1})
    _write_chunk(spark, src, "c0000", c0, schema)
    L.start_processing_stats(spark, ep, snap, ckpt, available_now=True).awaitTermination()
    assert tuple(L.latest(spark, snap).first()) == (2, 175, True)
    _write_chunk(spark, src, "c0001", c1, schema)
    L.start_processing_stats(spark, ep, snap, ckpt, available_now=True).awaitTermination()
    assert tuple(L.latest(spark, snap).first()) == (3, 116, True)


@pytest.mark.parametrize("late", ["keep", "drop"])
def test_stateful_features_late_rows(spark, tmp_path, late):
    from riskstream.operators import messages as M

    def row(off, user, secs, amount):
        # Made-up payment for the test.
        p = _payment(off, user, secs, 0.9, amount)
        return (off, 0, T0 + dt.timedelta(seconds=secs), json.dumps(p))

    src = str(tmp_path / "src")
    _write_chunk(spark, src, "c0000", [row(1, "A", 0, 10.0), row(2, "A", 100, 20.0)], RAW_LOG_SCHEMA)
    _write_chunk(spark, src, "c0001", [row(3, "B", 5000, 30.0)], RAW_LOG_SCHEMA)
    _write_chunk(spark, src, "c0002", [row(4, "A", 150, 40.0), row(5, "B", 5100, 50.0)], RAW_LOG_SCHEMA)
    stream = read_stream(spark, Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1}), RAW_LOG_SCHEMA)
    out = str(tmp_path / "out")
    q = ST.start_to_folder(
        ST.rolling_features_stateful(M.decode_records(stream, dedup=False), late=late),
        out, str(tmp_path / "ckpt"), state_partitions=2, available_now=True,
    )
    q.awaitTermination()
    got = {r.msg_offset: (r.avg_amount_10m, r.risky_count_10m) for r in spark.read.parquet(out).collect()}
    assert got[1] == (10.0, 1) and got[2] == (15.0, 2) and got[3] == (30.0, 1) and got[5] == (40.0, 2)
    if late == "keep":
        assert got[4] == (70.0 / 3, 3)  # sees both earlier rows of A
    else:
        assert 4 not in got  # behind the watermark set by B's rows


@pytest.mark.parametrize("late", ["keep", "drop"])
def test_future_dated_payment_keeps_history(spark, tmp_path, late):
    from riskstream.operators import messages as M

    def row(off, arrival, secs, amount):
        # Made-up payment for the test.
        return (off, 0, T0 + dt.timedelta(seconds=arrival), json.dumps(_payment(off, "A", secs, 0.9, amount)))

    src = str(tmp_path / "src")
    chunks = [[row(1, 0, 0, 10.0)], [row(2, 60, 40_000_000, 500.0)], [row(3, 120, 120, 20.0)], [row(4, 180, 180, 30.0)]]
    for k, rows in enumerate(chunks):
        _write_chunk(spark, src, f"c{k:04d}", rows, RAW_LOG_SCHEMA)
    stream = read_stream(spark, Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1}), RAW_LOG_SCHEMA)
    out = str(tmp_path / "out")
    ST.start_to_folder(
        ST.rolling_features_stateful(M.decode_records(stream, dedup=False), late=late),
        out, str(tmp_path / "ckpt"), state_partitions=2, available_now=True,
    ).awaitTermination()
    got = {r.msg_offset: (r.avg_amount_10m, r.risky_count_10m) for r in spark.read.parquet(out).collect()}
    assert got == {1: (10.0, 1), 2: (500.0, 1), 3: (15.0, 2), 4: (20.0, 3)}


def test_state_partitions_leave_session_setting_alone(spark, tmp_path):
    from riskstream.operators import messages as M

    src = str(tmp_path / "src")
    _write_chunk(spark, src, "c0000", _raw_rows(0, 10), RAW_LOG_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = read_stream(spark, Endpoint("files", os.path.join(src, "*"), {"maxFilesPerTrigger": 1}), RAW_LOG_SCHEMA)
    q = ST.start_to_folder(
        ST.rolling_features_stateful(M.decode_records(stream, dedup=False)),
        str(tmp_path / "out"), str(tmp_path / "ckpt"), state_partitions=3, available_now=True,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    q.awaitTermination()
    ops = q.lastProgress["stateOperators"]
    assert ops and all(op["numShufflePartitions"] == 3 for op in ops)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
