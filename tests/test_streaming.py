"""Ride-topic streaming jobs against reference SQL, brute-force rules and restarts."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck, rows_from_duck
from ridelake.streaming import jobs, rides, sent_once
from ridelake.streaming.sql import query_sql
from ridelake.workspace import Workspace
from ridelake.streaming.topic import TOPIC_SCHEMA, read_topic_batch, read_topic_stream, run_to_end

WITH_SQL = {
    "ride_consume": "ride_consume", "ride_resume": "ride_consume", "ride_stream_to_lake": "ride_stream_to_lake",
    "ride_branch": "ride_branch", "ride_payment_enrich": "ride_payment_enrich",
    "vendor_ride_count": "vendor_ride_count", "vendor_ride_tumbling": "vendor_ride_tumbling",
    "vendor_ride_sliding": "vendor_ride_sliding", "vendor_ride_sessions": "vendor_ride_sessions",
    "latest_ride_by_vendor": "latest_ride_by_vendor", "ride_stream_join": "ride_stream_join",
    "ride_time_select": "ride_time_select",
}


def test_rejects_complete_the_topic(spark, sf01):
    from ridelake.sources.tables import read_table
    messages = read_table(spark, sf01, "ride_messages")
    from ridelake.streaming.topic import normalize
    topic = normalize(messages)
    valid, rejected = rides.valid_rides(topic).count(), rides.rejected_rides(topic)
    assert valid + rejected.count() == messages.count()
    assert rejected.where("reason IS NULL").count() == 0


def _dedup_brute_force(path: str) -> set:
    m = pd.read_parquet(f"{path}/ride_messages.parquet")
    m = m.sort_values(["timestamp", "partition", "offset"], kind="stable")
    last: dict = {}
    kept = set()
    for r in m.itertuples():
        ident = (bytes(r.key) if r.key is not None else None, bytes(r.value) if r.value is not None else None)
        t = r.timestamp
        if ident in last and t - last[ident] <= pd.Timedelta(hours=1):
            continue
        last[ident] = t
        kept.add((r.partition, r.offset))
    return kept


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_dedup_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.partition, r.offset) for r in sent_once.ride_dedup(spark, path).collect()}
    assert got == _dedup_brute_force(path)


def test_publish_sends_parsable_messages(spark, sf01):
    out = jobs.ride_publish(spark, sf01)
    raw = pd.read_parquet(f"{sf01}/yellow_trips.parquet")
    ok = raw[["VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount"]].notna().all(axis=1)
    assert out.count() == int(ok.sum())
    sample = out.limit(50).collect()
    for r in sample:
        key, value = json.loads(bytes(r.key).decode()), json.loads(bytes(r.value).decode())
        assert set(value) == {"vendorId", "passenger_count", "trip_distance", "payment_type", "total_amount"}
        assert key == {"vendorId": value["vendorId"]} and isinstance(value["payment_type"], int)
        assert r.topic == "rides.yellow.json"


def test_schema_migration_fills_defaults(spark, sf01):
    out = jobs.ride_schema_migrate(spark, sf01)
    r = out.first()
    v = json.loads(bytes(r.value).decode())
    assert v["currency"] == "USD" and v["schema_version"] == 2 and "vendorId" in v
    assert r.topic == jobs.MIGRATED_TOPIC


def _write_topic(spark, folder: str, rows: list[tuple]) -> None:
    """Append one file to a file-backed topic; files become visible in write order."""
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _msg(offset: int, minute: int, vendor: int = 1, amount: float = 10.0, partition: int = 0):
    # Made-up ride messages for the test.
    value = json.dumps({"vendorId": vendor, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1,
                        "total_amount": amount}).encode()
    key = json.dumps({"vendorId": vendor}).encode()
    return (key, value, "rides.test", partition, offset, dt.datetime(2020, 3, 1) + dt.timedelta(minutes=minute), 0)


def test_resume_after_stop_reads_each_message_once(spark, tmp_path):
    topic = str(tmp_path / "topic")
    for part in range(3):
        _write_topic(spark, topic, [_msg(part * 10 + i, part * 10 + i, amount=39.99 + i) for i in range(5)])
    from ridelake.workspace import Workspace, work_root
    ws = Workspace(spark, str(tmp_path / "ws"), "default")
    jobs.consume(spark, topic, ws, group="g", once=True, max_per_trigger=1)
    first = spark.read.parquet(ws.path("sink", "g", "valid")).count()
    assert first in (5, 10), "stopped after its first committed batch, before the topic's end"
    valid_path, reject_path = jobs.consume(spark, topic, ws, group="g", max_per_trigger=1)
    got = spark.read.parquet(valid_path)
    assert got.count() == 15 and got.select("partition", "offset").distinct().count() == 15
    # A made-up valid ride and a made-up invalid one (vendorId sent as text).
    _write_topic(spark, topic, [_msg(100, 50), (b"{}", b'{"vendorId": "1"}', "rides.test", 0, 101,
                                                 dt.datetime(2020, 3, 1, 0, 51), 0)])
    jobs.consume(spark, topic, ws, group="g", max_per_trigger=1)
    assert spark.read.parquet(valid_path).count() == 16
    rejected = spark.read.parquet(reject_path).collect()
    assert [(r.offset, r.reason.startswith("vendorId")) for r in rejected] == [(101, True)]


def test_tumbling_window_drops_state_of_late_messages(spark, tmp_path):
    topic = str(tmp_path / "topic")

    def at(offset: int, hour: int, minute: int):
        key, value, *_ = _msg(offset, 0)
        return (key, value, "rides.test", 0, offset, dt.datetime(2020, 3, 1, hour, minute), 0)

    # Two on-time rides at 00:00, then rides at 03:00 and 03:01 with late 00:00 rides between them.
    for rows in ([at(0, 0, 0), at(1, 0, 0)], [at(2, 3, 0)], [at(3, 0, 0)], [at(4, 3, 1)], [at(5, 0, 0)]):
        _write_topic(spark, topic, rows)
    stream = rides.valid_rides(read_topic_stream(spark, topic, max_per_trigger=1))
    out = str(tmp_path / "changes")
    jobs.changelog(rides.windowed_counts(stream, "1 minute", expire_after="1 hour"), out, str(tmp_path / "ck"))
    got = {(r.window_start.hour, r.window_start.minute): r.ride_count
           for r in jobs.current(spark, out, ["vendorId", "window_start"], ["ride_count"]).collect()}
    assert 2 <= got[(0, 0)] <= 4 and got[(3, 0)] == 1 and got[(3, 1)] == 1


def test_exact_sessions_on_bucket_edges(spark):
    # Made-up message times: a gap of 4:59 stays in the session; exactly 5:00 starts a new one.
    base = dt.datetime(2020, 3, 1, 0, 0, 0)
    times = [base, base + dt.timedelta(minutes=4, seconds=59), base + dt.timedelta(minutes=9, seconds=59),
             base + dt.timedelta(minutes=30)]
    df = spark.createDataFrame([(1, t) for t in times], "vendorId int, timestamp timestamp")
    got = sorted((r.session_start, r.session_end, r.rides) for r in rides.sessions(df, 300).collect())
    five = dt.timedelta(minutes=5)
    assert got == [(times[0], times[1] + five, 2), (times[2], times[2] + five, 1), (times[3], times[3] + five, 1)]


def test_live_sessions_close_with_the_watermark(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Made-up ride messages: two close together, one after a long gap, then a late-closing far message.
    for offset, minute in ((0, 0), (1, 3), (2, 20), (3, 59)):
        _write_topic(spark, topic, [_msg(offset, minute)])
    stream = rides.valid_rides(read_topic_stream(spark, topic, max_per_trigger=1))
    out = str(tmp_path / "sessions")
    jobs.land(rides.stream_sessions(stream, "5 minutes", "10 minutes"), out, str(tmp_path / "ck"))
    got = sorted((r.session_start.minute, r.session_end.minute, r.rides) for r in spark.read.parquet(out).collect())
    assert got == [(0, 8, 2), (20, 25, 1)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reject_reasons_cover_every_invalid_message(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = jobs.ride_reject_reasons(spark, path).collect()
    con = duck(path)
    total = con.execute("SELECT count(*) FROM ride_messages").fetchall()[0][0]
    valid = rows_from_duck(con, query_sql("ride_consume"))
    assert sum(r.messages for r in rows) == total - len(valid)
    assert all(r.reason for r in rows)
    assert len({(r.message_date, r.reason) for r in rows}) == len(rows)


def test_malformed_values_are_rejected(spark):
    # Made-up and deliberately corrupted message values.
    good = b'{"vendorId":1,"passenger_count":1,"trip_distance":2.0,"payment_type":1,"total_amount":10.5}'
    bad = [good + b" x", good + good, good + b"," + good, good + b"]", good[:-1], b"[1]", b"", None, b"\xff" + good,
           good.replace(b"10.5", b'"Infinity"'), good.replace(b"10.5", b'"NaN"'), good.replace(b"10.5", b"null")]
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate([good, b" " + good + b"\n", *bad])]
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    assert {r.offset for r in rides.valid_rides(topic).collect()} == {0, 1}
    rejected = rides.rejected_rides(topic).collect()
    assert len(rejected) == len(bad) and all(r.reason for r in rejected)


def test_dedup_keeps_late_messages_without_a_near_copy(spark, tmp_path):
    topic = str(tmp_path / "topic")
    batches = [[_msg(0, 300, 1)], [_msg(1, 10, 2), _msg(2, 10, 1)], [_msg(3, 310, 1), _msg(4, 20, 3)], [_msg(5, 361, 1)]]
    for rows in batches:
        _write_topic(spark, topic, rows)
    sent_once.keep_sent_once(spark, topic, str(tmp_path / "out"), max_per_trigger=1)
    assert {r.offset for r in sent_once.kept_messages(spark, str(tmp_path / "out")).collect()} == {0, 1, 2, 4, 5}


@pytest.mark.parametrize("kind", ["event", "ingestion", "processing"])
def test_every_message_has_a_time_of_each_kind(spark, sf01, kind):
    topic = read_topic_batch(spark, f"{sf01}/ride_messages.parquet")
    assert rides.with_time(topic, kind).where("event_time is null").count() == topic.where("timestamp is null").count() * (kind == "event")


def test_any_order_and_restarts_give_the_same_rides(spark, tmp_path):
    draw = random.Random(4)
    # Made-up copies of a few messages over two days, at times that link over hours and over midnight.
    rows = [_msg(i, 10 * draw.randrange(288), draw.choice([1, 1, 1, 2, 3])) for i in range(60)]
    _write_topic(spark, str(tmp_path / "whole"), rows)
    wanted = set()
    last: dict = {}
    for r in sorted(read_topic_batch(spark, str(tmp_path / "whole")).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        identity = bytes(r.key), bytes(r.value)
        if identity not in last or r.timestamp - last[identity] > dt.timedelta(hours=1):
            last[identity] = r.timestamp
            wanted.add(r.offset)
    draw.shuffle(rows)
    topic, root = str(tmp_path / "topic"), str(tmp_path / "out")
    for i in range(0, 60, 15):
        _write_topic(spark, topic, rows[i:i + 15])
        sent_once.keep_sent_once(spark, topic, root, max_per_trigger=1)
    kept = sent_once.kept_messages(spark, root)
    assert {r.offset for r in kept.collect()} == wanted and kept.count() == len(wanted)
    assert sum(r.rides for r in sent_once.hourly_revenue(spark, root).collect()) == rides.valid_rides(kept).count()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_hourly_revenue_adds_up_kept_rides(spark, request, folder):
    path = request.getfixturevalue(folder)
    kept = _dedup_brute_force(path)
    wanted: dict = {}
    for r in rides.valid_rides(read_topic_batch(spark, f"{path}/ride_messages.parquet")).collect():
        if (r.partition, r.offset) in kept:
            n, total = wanted.get((r.vendorId, r.timestamp.replace(minute=0, second=0, microsecond=0)), (0, 0.0))
            wanted[r.vendorId, r.timestamp.replace(minute=0, second=0, microsecond=0)] = n + 1, total + r.total_amount
    found = {(r.vendorId, r.hour_start): (r.rides, pytest.approx(r.revenue)) for r in sent_once.ride_hourly_revenue(spark, path).collect()}
    assert found == wanted


def test_a_group_started_at_latest_sees_later_messages_only(spark, tmp_path):
    topic, ws = str(tmp_path / "topic"), Workspace.for_run(spark, "latest")
    _write_topic(spark, topic, [_msg(0, 1), _msg(1, 2)])
    jobs.consume(spark, topic, ws, group="new", starting="latest")
    _write_topic(spark, topic, [_msg(2, 3), _msg(0, 1, partition=1)])
    jobs.consume(spark, topic, ws, group="new", starting="latest")
    _write_topic(spark, topic, [_msg(3, 1)])
    valid, _ = jobs.consume(spark, topic, ws, group="new", starting="latest")
    assert sorted((r.partition, r.offset) for r in spark.read.parquet(valid).collect()) == [(0, 2), (0, 3), (1, 0)]
