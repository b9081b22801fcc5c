"""Ride messages: decode and validate, branch, count, window, deduplicate, join and republish.

A ride message has key ``{"vendorId": n}`` and a UTF-8 JSON value with ``vendorId``,
``passenger_count``, ``trip_distance``, ``payment_type`` and ``total_amount``. A message is
valid when its value is one JSON object in valid UTF-8, with nothing after it, holding all five
fields non-null, the three codes as JSON integers (a quoted number is invalid) and the two
amounts as finite JSON numbers. Invalid messages go to a reject output with the reason.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.expressions import PAYMENT_TYPES
from ridelake.session import ship_package
from ridelake.streaming.topic import END_PARTITION

RIDE_SCHEMA = T.StructType([
    T.StructField("vendorId", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("total_amount", T.DoubleType()),
])
RIDE_FIELDS = [f.name for f in RIDE_SCHEMA.fields]
INTEGER_FIELDS = ("vendorId", "passenger_count", "payment_type")
NUMBER_FIELDS = ("trip_distance", "total_amount")

RIDE_COLUMNS = ["partition", "offset", "timestamp", *RIDE_FIELDS]

HIGH_AMOUNT_TOPIC = "rides.high_amount"
LOW_AMOUNT_TOPIC = "rides.low_amount"
HIGH_AMOUNT = 40.0


def _text(value: Column) -> Column:
    """A message's value as text, or null where it isn't UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _reason(ride: Column, value: Column) -> Column:
    """Why a message is invalid, or null when it is valid."""
    text = _text(value)
    # JSON functions stop after the first value, so a field behind it shows whether it stands alone.
    alone = F.get_json_object(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "$.end").eqNullSafe("1")
    reason = (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty value"))
              .when(text.isNull(), F.lit("not UTF-8"))
              .when(F.json_object_keys(text).isNull() | ~alone, F.lit("not a JSON object")))
    for name in INTEGER_FIELDS:
        reason = reason.when(ride[name].isNull(), F.lit(f"{name} missing, null or not an integer"))
    for name in NUMBER_FIELDS:
        finite = F.abs(ride[name]) < F.lit(float("inf"))  # NaN sorts above infinity
        reason = reason.when(~F.coalesce(finite, F.lit(False)), F.lit(f"{name} missing, null or not a number"))
    return reason


def decode(messages: DataFrame) -> DataFrame:
    """Messages with their decoded ``ride`` struct and a ``reason`` (null when valid)."""
    decoded = messages.withColumn("ride", F.from_json(_text(F.col("value")), RIDE_SCHEMA))
    return decoded.withColumn("reason", _reason(F.col("ride"), F.col("value")))


def valid_rides(messages: DataFrame) -> DataFrame:
    """One row per valid message: partition, offset, message time and the five ride fields."""
    return (decode(messages).where(F.col("reason").isNull())
            .select("partition", "offset", "timestamp", *[F.col(f"ride.{f}").alias(f) for f in RIDE_FIELDS]))


def rejected_rides(messages: DataFrame) -> DataFrame:
    """One row per invalid message: partition, offset, the raw value and the reason."""
    return decode(messages).where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def branch_by_amount(messages: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    """Valid messages, unchanged, with the topic they go to: high amounts (>= threshold) or low."""
    decoded = decode(messages).where(F.col("reason").isNull())
    target = (F.when(F.col("ride.total_amount") >= F.lit(threshold), F.lit(HIGH_AMOUNT_TOPIC))
              .otherwise(F.lit(LOW_AMOUNT_TOPIC)))
    return decoded.select("partition", "offset", target.alias("target_topic"), "key", "value")


def payment_types(spark: SparkSession) -> DataFrame:
    """The small, fixed table of payment type codes and names."""
    return spark.createDataFrame(sorted(PAYMENT_TYPES.items()), "payment_type int, payment_type_description string")


def enrich_payment(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Left-join the ride stream to the (replicated) payment table; unknown codes keep a null name."""
    joined = rides.join(F.broadcast(payments), "payment_type", "left")
    return joined.select("partition", "offset", "vendorId", "payment_type", "payment_type_description",
                         "total_amount")


def vendor_counts(rides: DataFrame) -> DataFrame:
    """Running count of rides per vendor (re-keyed by vendorId: a shuffle on the vendor)."""
    return rides.groupBy("vendorId").agg(F.count(F.lit(1)).alias("ride_count"))


def windowed_counts(rides: DataFrame, size: str, slide: str | None = None,
                    expire_after: str | None = None) -> DataFrame:
    """Rides per vendor in tumbling (or sliding) windows of message time.

    ``expire_after`` sets the watermark: window state is dropped once message time has
    moved that far past the window, and later messages for it are ignored.
    """
    if expire_after:
        rides = rides.withWatermark("timestamp", expire_after)
    window = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return (rides.groupBy(window.alias("w"), "vendorId").agg(F.count(F.lit(1)).alias("ride_count"))
            .select("vendorId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ride_count"))


def stream_sessions(rides: DataFrame, gap: str, expire_after: str) -> DataFrame:
    """Per-vendor activity sessions on a live stream (append mode, closed by the watermark)."""
    return (rides.withWatermark("timestamp", expire_after)
            .groupBy(F.session_window("timestamp", gap).alias("s"), "vendorId")
            .agg(F.count(F.lit(1)).alias("rides"))
            .select("vendorId", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "rides"))


def sessions(rides: DataFrame, gap_seconds: int) -> DataFrame:
    """Exact per-vendor sessions over a whole topic, without gathering a vendor in one task.

    Message times are cut into buckets one gap wide. Two messages in one bucket are
    less than a gap apart, so only a bucket's first message can start a session, and it
    does exactly when the previous non-empty bucket is not the adjacent one or its last
    message is a gap or more earlier. Buckets are aggregated map-side first; the ordered
    window then runs over one row per bucket, not one row per message.
    """
    gap_us = gap_seconds * 1_000_000
    us = F.unix_micros(F.col("timestamp"))
    buckets = (rides.select("vendorId", us.alias("t"), F.floor(us / gap_us).alias("bucket"))
               .groupBy("vendorId", "bucket")
               .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("vendorId").orderBy("bucket")
    prev_bucket, prev_last = F.lag("bucket").over(w), F.lag("last_t").over(w)
    starts = prev_bucket.isNull() | (prev_bucket < F.col("bucket") - 1) | (F.col("first_t") - prev_last >= gap_us)
    numbered = (buckets.withColumn("is_start", starts.cast("int"))
                .withColumn("session", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("vendorId", "session")
            .agg(F.min("first_t").alias("start_t"), F.max("last_t").alias("end_t"), F.sum("n").alias("rides"))
            .select("vendorId", F.timestamp_micros("start_t").alias("session_start"),
                    F.timestamp_micros(F.col("end_t") + gap_us).alias("session_end"),
                    F.col("rides").cast(T.LongType()).alias("rides")))


def latest_by_vendor(rides: DataFrame) -> DataFrame:
    """Each vendor's most recent ride by message time, ties by (partition, offset); late rides never win."""
    order = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct("timestamp", *[f for f in RIDE_FIELDS if f != "vendorId"]), order)
    return (rides.groupBy("vendorId").agg(latest.alias("r"))
            .select("vendorId", "r.timestamp", *[f"r.{f}" for f in RIDE_FIELDS if f != "vendorId"]))


#: Messages without a time come before all others.
NO_TIME = -(1 << 60)


def first_sent(messages: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """``messages`` without copies (same key and value bytes) sent at most ``within_seconds`` after a kept one.

    Copies are taken by message time, then partition and offset; one sent later than that is kept and starts a new
    interval. Copies pass through a task in order, so however many there are, only one time is remembered.
    """
    ship_package(messages.sparkSession)
    within, columns = within_seconds * 1_000_000, messages.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_id, last_kept = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.stack([np.asarray(batch.column(c)) for c in ("__a", "__b")])
            times = np.asarray(batch.column("__t"))
            starts = np.append(0, np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1)
            ends = np.append(starts[1:], len(times))
            goes_on = last_id == tuple(ids[:, 0])
            kept = np.zeros(len(times), bool)
            kept[starts] = True
            for group in np.flatnonzero((ends - starts > 1) | (goes_on & (starts == 0))):
                own, at = times[starts[group]:ends[group]], 0
                if group == 0 and goes_on:
                    kept[0] = False
                    at = int(np.searchsorted(own, last_kept + within, side="right"))
                while at < len(own):
                    kept[starts[group] + at], last_kept = True, int(own[at])
                    at = int(np.searchsorted(own, own[at] + within, side="right"))
            if ends[-1] - starts[-1] == 1 and kept[-1]:
                last_kept = int(times[-1])
            last_id = tuple(ids[:, -1])
            yield batch.select(columns).filter(pa.array(kept))

    same = lambda seed: F.xxhash64(F.lit(seed), F.col("key").isNull(), "key", F.col("value").isNull(), "value")
    placed = messages.select("*", same(1).alias("__a"), same(2).alias("__b"), F.coalesce(F.unix_micros("timestamp"), F.lit(NO_TIME)).alias("__t"))
    return placed.repartition("__a", "__b").sortWithinPartitions("__a", "__b", "__t", "partition", "offset").mapInArrow(keep, messages.schema)


def resend_pairs(left: DataFrame, right: DataFrame, within_seconds: int, how: str = "inner", late_seconds: int = 3600) -> DataFrame:
    """Stream-stream join of rides to their re-sent copies (same key and value) within a time bound.

    Messages may arrive up to ``late_seconds`` behind the newest one; the join remembers rides for
    that long plus the time bound. Outer joins emit an unmatched ride when this time is over, or when
    ``topic.end_stream`` ends the topic.
    """
    bound = f"{late_seconds} seconds"
    a = left.select(F.col("key").alias("l_key"), F.col("value").alias("l_value"), F.col("partition").alias("l_partition"),
                    F.col("offset").alias("l_offset"), F.col("timestamp").alias("l_time")).withWatermark("l_time", bound)
    b = right.select(F.col("key").alias("r_key"), F.col("value").alias("r_value"),
                     F.col("partition").alias("r_partition"), F.col("offset").alias("r_offset"),
                     F.col("timestamp").alias("r_time")).withWatermark("r_time", bound)
    cond = ((F.col("l_key") == F.col("r_key")) & (F.col("l_value") == F.col("r_value"))
            & (F.col("r_time") >= F.col("l_time"))
            & (F.col("r_time") <= F.col("l_time") + F.expr(f"INTERVAL {within_seconds} SECONDS"))
            & ((F.col("r_partition") != F.col("l_partition")) | (F.col("r_offset") != F.col("l_offset"))))
    joined = a.join(b, cond, how).where(F.coalesce("l_partition", "r_partition") != END_PARTITION)
    return joined.select(F.col("l_partition").alias("partition"), F.col("l_offset").alias("offset"),
                         F.col("l_time").alias("timestamp"), F.col("r_partition").alias("resend_partition"),
                         F.col("r_offset").alias("resend_offset"), F.col("r_time").alias("resend_timestamp"))


def with_time(messages: DataFrame, kind: str, payload_field: str | None = None) -> DataFrame:
    """Add ``event_time`` by the chosen time kind.

    ``event``: the payload's own time field when given, else the producer's message time;
    ``ingestion``: the broker's append time where the topic records it (log-append-time
    messages), else the moment the engine takes the message in;
    ``processing``: the moment the engine processes the row.
    """
    if kind == "event":
        t = F.col(payload_field) if payload_field else F.col("timestamp")
    elif kind == "ingestion":
        t = F.when(F.col("timestampType") == 1, F.col("timestamp")).otherwise(F.current_timestamp())
    elif kind == "processing":
        t = F.current_timestamp()
    else:
        raise ValueError(f"time kind must be event, ingestion or processing, not {kind!r}")
    return messages.withColumn("event_time", t)


def migrate(messages: DataFrame, source_schema: T.StructType, target_schema: T.StructType,
            defaults: dict | None = None, target_topic: str | None = None) -> DataFrame:
    """Re-encode message values from one schema version to another.

    Fields of the target present in the source are cast to the target type; new ones
    get their default (or null); fields the target drops are dropped. Keys are unchanged.
    """
    defaults = defaults or {}
    old = F.from_json(_text(F.col("value")), source_schema)
    source_names = {f.name for f in source_schema.fields}
    fields = []
    for f in target_schema.fields:
        if f.name in source_names:
            fields.append(old[f.name].cast(f.dataType).alias(f.name))
        else:
            fields.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    value = F.encode(F.to_json(F.struct(*fields)), "UTF-8")
    topic = F.lit(target_topic) if target_topic else F.col("topic")
    return messages.select("key", value.alias("value"), topic.alias("topic"), "partition", "offset", "timestamp")


def publish_rows(trips: DataFrame, vendor: str = "VendorID", topic: str = "rides.yellow.json") -> DataFrame:
    """Trips as ride messages: key ``{"vendorId": ..}``, value of the five ride fields, UTF-8 JSON.

    Rows missing any field (or with a NaN amount) cannot form a valid message and are left out.
    """
    fields = {"vendorId": F.col(vendor).cast("int"), "passenger_count": F.col("passenger_count").cast("int"),
              "trip_distance": F.col("trip_distance").cast("double"),
              "payment_type": F.col("payment_type").cast("int"),
              "total_amount": F.col("total_amount").cast("double")}
    ok = None
    for name, c in fields.items():
        cond = c.isNotNull() & (~F.isnan(c) if name in NUMBER_FIELDS else F.lit(True))
        ok = cond if ok is None else ok & cond
    sendable = trips.where(F.coalesce(ok, F.lit(False)))
    key = F.encode(F.to_json(F.struct(fields["vendorId"].alias("vendorId"))), "UTF-8")
    value = F.encode(F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()])), "UTF-8")
    return sendable.select(key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def unsendable_count(trips: DataFrame, vendor: str = "VendorID") -> Column:
    """Aggregate: rows that cannot be published (a missing field or a NaN amount)."""
    bad = F.col(vendor).isNull()
    for name in ("passenger_count", "payment_type"):
        bad = bad | F.col(name).isNull()
    for name in NUMBER_FIELDS:
        bad = bad | F.col(name).isNull() | F.isnan(F.col(name))
    return F.count_if(bad)


def changelog_latest(changes: DataFrame, keys: Sequence[str], order: str, value_cols: Sequence[str]) -> DataFrame:
    """Current contents of a changelog: per key, the values of its last change by ``order``."""
    latest = F.max_by(F.struct(*value_cols), F.col(order))
    return changes.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[f"v.{c}" for c in value_cols])
