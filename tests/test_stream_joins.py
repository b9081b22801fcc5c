"""Stream-stream joins of rides to re-sent copies: inner and outer forms over several micro-batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import rows_from_spark
from ridelake.streaming import jobs
from ridelake.streaming.topic import TOPIC_SCHEMA
from ridelake.workspace import Workspace

START = dt.datetime(2020, 1, 1, 12)
# Made-up rides: (ride number, seconds after the start), in order of arrival; the second batch holds late ones.
BATCHES = [[(1, 0), (2, 10), (1, 60), (3, 4000)], [(2, 600), (3, 3990), (4, 3000), (5, 4000)], [(5, 4061), (1, 9000), (6, 9000)]]


def _write(spark, folder):
    offset, sent = 0, []
    for batch in BATCHES:
        rows = []
        for ride, seconds in batch:
            value = json.dumps({"vendorId": 1, "passenger_count": 1, "trip_distance": 1.0, "payment_type": 1, "total_amount": float(ride)})
            rows.append((b'{"vendorId": 1}', value.encode(), "rides", 0, offset, START + dt.timedelta(seconds=seconds), 0))
            sent.append((ride, seconds, offset))
            offset += 1
        spark.createDataFrame([(*map(lambda v: bytearray(v) if isinstance(v, bytes) else v, r),) for r in rows], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return sent


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_every_ride_comes_out_once(spark, tmp_path, how):
    topic = str(tmp_path / "topic")
    sent = _write(spark, topic)
    pairs = [(a[2], b[2]) for a in sent for b in sent if a[0] == b[0] and a[2] != b[2] and 0 <= b[1] - a[1] <= 60]
    if how != "inner":
        pairs += [(a[2], None) for a in sent if a[2] not in {p[0] for p in pairs}]
    if how == "full":
        pairs += [(None, b[2]) for b in sent if b[2] not in {p[1] for p in pairs}]
    got = jobs.join_resends(spark, topic, Workspace.for_run(spark, "joins"), how, max_per_trigger=1)
    key = lambda p: tuple((v is None, v or 0) for v in p)
    assert sorted(rows_from_spark(got.select("offset", "resend_offset")), key=key) == sorted(pairs, key=key)
    assert got.where(F.col("timestamp") > "2900-01-01").isEmpty()
