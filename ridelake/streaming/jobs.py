"""Streaming jobs over the ride topic, each with its own checkpoint and sink in a run workspace.

Sinks are exactly-once: append-only results go to Spark's file sink (its commit log
ignores files of unfinished batches after a restart); stateful aggregates are written
per micro-batch as a changelog keyed by batch id, whose current contents are the last
change per key, so a replayed batch rewrites the same values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sources.tables import table_path
from ridelake.streaming import rides
from ridelake.streaming.topic import end_stream, ending_stream, publish_stream, read_topic_batch, read_topic_stream, run_to_end
from ridelake.workspace import Workspace

log = logging.getLogger(__name__)


def ride_topic(folder: str) -> str:
    """The file-backed ride topic of a folder of raw tables."""
    return table_path(folder, "ride_messages")


def land(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, once: bool = False):
    """Append a stream to Parquet files through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_to_end(writer, checkpoint, once)


def changelog(df: DataFrame, path: str, checkpoint: str, mode: str = "update", once: bool = False):
    """Write each micro-batch's changed rows, tagged with the batch id, to a changelog folder."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast(T.LongType())).write.mode("append").parquet(path)
    return run_to_end(df.writeStream.outputMode(mode).foreachBatch(write_batch), checkpoint, once)


def current(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current contents of a changelog folder: per key, the values of its latest batch."""
    return rides.changelog_latest(spark.read.parquet(path), keys, "batch_id", values)


def consume(spark: SparkSession, topic: str, ws: Workspace, group: str = "rides", once: bool = False,
            max_per_trigger: int | None = None, starting: str = "earliest") -> tuple[str, str]:
    """Valid rides to one folder and rejects to another, progress in the group's checkpoints.

    A new group starts at the topic's ``earliest`` message, or at ``latest`` after all that are there."""
    valid_path, reject_path = ws.path("sink", group, "valid"), ws.path("sink", group, "rejected")
    stream = read_topic_stream(spark, topic, starting=starting, max_per_trigger=max_per_trigger, positions=ws.path("groups", group))
    land(rides.valid_rides(stream), valid_path, ws.path("checkpoints", group, "valid"), once=once)
    land(rides.rejected_rides(stream), reject_path, ws.path("checkpoints", group, "rejected"), once=once)
    return valid_path, reject_path


def ride_consume(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ride messages landed from the topic exactly once; invalid ones kept apart with a reason."""
    ws = Workspace.for_run(spark, "ride_consume")
    valid_path, _ = consume(spark, ride_topic(folder), ws)
    return spark.read.parquet(valid_path).select(*rides.RIDE_COLUMNS)


def ride_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A consumer group stopped after a first, small batch and restarted; a second group reads independently.

    The restarted group takes all that has gathered in one batch, shared among the tasks."""
    ws = Workspace.for_run(spark, "ride_resume")
    topic = ride_topic(folder)
    consume(spark, topic, ws, group="group-a", once=True, max_per_trigger=1)
    valid_path, _ = consume(spark, topic, ws, group="group-a")
    consume(spark, topic, ws, group="group-b")
    return spark.read.parquet(valid_path).select(*rides.RIDE_COLUMNS)


def stream_to_lake(spark: SparkSession, topic: str, ws: Workspace, once: bool = False,
                   max_per_trigger: int | None = None) -> tuple[str, str]:
    """Valid rides into a lake folder partitioned by message date; rejects, with reasons, apart."""
    lake_path, reject_path = ws.path("lake", "rides"), ws.path("lake", "rides_rejected")
    stream = read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)
    landed = rides.valid_rides(stream).withColumn("message_date", F.to_date("timestamp"))
    land(landed, lake_path, ws.path("checkpoints", "lake"), ["message_date"], once=once)
    land(rides.rejected_rides(stream), reject_path, ws.path("checkpoints", "lake_rejected"), once=once)
    return lake_path, reject_path


def ride_stream_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ride messages landed in a lake folder by message date across a stop, after a first, small batch, and restart."""
    ws = Workspace.for_run(spark, "ride_stream_to_lake")
    stream_to_lake(spark, ride_topic(folder), ws, once=True, max_per_trigger=1)
    lake_path, _ = stream_to_lake(spark, ride_topic(folder), ws)
    return spark.read.parquet(lake_path).select("partition", "offset", "timestamp", "message_date",
                                                *rides.RIDE_FIELDS)


def ride_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ride messages forwarded unchanged to the high- or low-amount topic."""
    ws = Workspace.for_run(spark, "ride_branch")
    out = ws.path("topics", "branched")
    branched = rides.branch_by_amount(read_topic_stream(spark, ride_topic(folder)))
    publish_stream(branched.withColumnRenamed("target_topic", "topic"), out, ws.path("checkpoints", "branch"))
    return spark.read.parquet(out).select("partition", "offset", F.col("topic").alias("target_topic"), "key", "value")


def ride_payment_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rides with the name of their payment type."""
    ws = Workspace.for_run(spark, "ride_payment_enrich")
    out = ws.path("sink", "enriched")
    stream = rides.valid_rides(read_topic_stream(spark, ride_topic(folder)))
    land(rides.enrich_payment(stream, rides.payment_types(spark)), out, ws.path("checkpoints", "enrich"))
    return spark.read.parquet(out)


def vendor_ride_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of valid rides per vendor."""
    ws = Workspace.for_run(spark, "vendor_ride_count")
    out = ws.path("state", "vendor_counts")
    counts = rides.vendor_counts(rides.valid_rides(read_topic_stream(spark, ride_topic(folder))))
    changelog(counts, out, ws.path("checkpoints", "count"))
    return current(spark, out, ["vendorId"], ["ride_count"])


def vendor_ride_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rides per vendor in one-minute windows, window state dropped an hour behind."""
    ws = Workspace.for_run(spark, "vendor_ride_tumbling")
    out = ws.path("state", "tumbling")
    stream = rides.valid_rides(read_topic_stream(spark, ride_topic(folder)))
    changelog(rides.windowed_counts(stream, "1 minute", expire_after="1 hour"), out, ws.path("checkpoints", "w"))
    return current(spark, out, ["vendorId", "window_start"], ["window_end", "ride_count"]).select(
        "vendorId", "window_start", "window_end", "ride_count")


def vendor_ride_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rides per vendor in ten-minute windows sliding by five minutes."""
    ws = Workspace.for_run(spark, "vendor_ride_sliding")
    out = ws.path("state", "sliding")
    stream = rides.valid_rides(read_topic_stream(spark, ride_topic(folder)))
    changelog(rides.windowed_counts(stream, "10 minutes", "5 minutes"), out, ws.path("checkpoints", "w"))
    return current(spark, out, ["vendorId", "window_start"], ["window_end", "ride_count"]).select(
        "vendorId", "window_start", "window_end", "ride_count")


SESSION_GAP_SECONDS = 300


def vendor_ride_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sessions over everything the topic holds (see ``rides.sessions``)."""
    return rides.sessions(rides.valid_rides(read_topic_batch(spark, ride_topic(folder))), SESSION_GAP_SECONDS)


def latest_ride_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's most recent valid ride, as a changelog table."""
    ws = Workspace.for_run(spark, "latest_ride_by_vendor")
    out = ws.path("state", "latest")
    stream = rides.valid_rides(read_topic_stream(spark, ride_topic(folder)))
    changelog(rides.latest_by_vendor(stream), out, ws.path("checkpoints", "latest"))
    return current(spark, out, ["vendorId"], ["timestamp", "passenger_count", "trip_distance", "payment_type",
                                              "total_amount"])


RESEND_WITHIN_SECONDS = 60


def join_resends(spark: SparkSession, topic: str, ws: Workspace, how: str = "inner", last: bool = True,
                 max_per_trigger: int | None = None) -> DataFrame:
    """Join what is new in the topic to re-sent copies and return all pairs so far.

    ``how`` is inner, left, right or full; the ``last`` run ends the topic, so that every ride without a partner is there too.
    """
    out, marks = ws.path("sink", "resends"), ws.path("topics", "end")

    def run() -> None:
        sides = [ending_stream(decoded_valid_messages(read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)), marks) for _ in range(2)]
        land(rides.resend_pairs(*sides, RESEND_WITHIN_SECONDS, how), out, ws.path("checkpoints", "join"))

    run()
    if last and how != "inner":
        end_stream(spark, marks)
        run()
    return spark.read.parquet(out)


def ride_stream_join(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Valid rides joined to their re-sent copies arriving within a minute (stream-stream join)."""
    return join_resends(spark, ride_topic(folder), Workspace.for_run(spark, "ride_stream_join"), how)


def decoded_valid_messages(messages: DataFrame) -> DataFrame:
    return rides.decode(messages).where(F.col("reason").isNull()).select(*messages.columns)


def changelog_table_join(spark: SparkSession, folder: str) -> DataFrame:
    """Current latest valid ride and current latest rejected message per vendor, side by side.

    Both changelogs come from the ride topic; each update of either side updates the
    joined row. A tagged union keeps one aggregate (no windowed join state).
    """
    ws = Workspace.for_run(spark, "changelog_table_join")
    out = ws.path("state", "joined")
    decoded = rides.decode(read_topic_stream(spark, ride_topic(folder)))
    vendor = F.get_json_object(F.decode("key", "UTF-8"), "$.vendorId").try_cast("int")
    order = F.struct("timestamp", "partition", "offset")
    tagged = decoded.select(vendor.alias("vendorId"), order.alias("o"), F.col("reason"),
                            F.col("ride.total_amount").alias("total_amount"))
    joined = tagged.where(F.col("vendorId").isNotNull()).groupBy("vendorId").agg(
        F.max_by(F.struct(F.col("o.timestamp").alias("t"), "total_amount"),
                 F.when(F.col("reason").isNull(), F.col("o"))).alias("ride"),
        F.max_by(F.struct(F.col("o.timestamp").alias("t"), "reason"),
                 F.when(F.col("reason").isNotNull(), F.col("o"))).alias("reject"))
    flat = joined.select("vendorId", F.col("ride.t").alias("ride_timestamp"), "ride.total_amount",
                         F.col("reject.t").alias("reject_timestamp"), F.col("reject.reason").alias("reject_reason"))
    changelog(flat, out, ws.path("checkpoints", "join"))
    return current(spark, out, ["vendorId"], ["ride_timestamp", "total_amount", "reject_timestamp",
                                              "reject_reason"])


def ride_time_select(spark: SparkSession, folder: str, kind: str = "event") -> DataFrame:
    """Valid rides per vendor in one-minute windows of the chosen time kind."""
    ws = Workspace.for_run(spark, "ride_time_select")
    out = ws.path("state", "by_time")
    stream = rides.with_time(read_topic_stream(spark, ride_topic(folder)), kind)
    valid = rides.decode(stream).where(F.col("reason").isNull()).select(
        F.col("ride.vendorId").alias("vendorId"), F.col("event_time").alias("timestamp"))
    counts = rides.windowed_counts(valid, "1 minute").withColumn("time_kind", F.lit(kind))
    changelog(counts, out, ws.path("checkpoints", "w"))
    return current(spark, out, ["time_kind", "vendorId", "window_start"], ["window_end", "ride_count"])


# Schema version 2 of ride values: version 1 plus the payment name and a currency.
RIDE_SCHEMA_V2 = T.StructType(rides.RIDE_SCHEMA.fields + [
    T.StructField("currency", T.StringType()),
    T.StructField("schema_version", T.IntegerType()),
])
MIGRATED_TOPIC = "rides.yellow.json.v2"


def ride_schema_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Republish valid rides under schema version 2 to a new topic."""
    ws = Workspace.for_run(spark, "ride_schema_migrate")
    out = ws.path("topics", "v2")
    valid = decoded_valid_messages(read_topic_stream(spark, ride_topic(folder)))
    migrated = rides.migrate(valid, rides.RIDE_SCHEMA, RIDE_SCHEMA_V2, {"currency": "USD", "schema_version": 2},
                             MIGRATED_TOPIC)
    publish_stream(migrated, out, ws.path("checkpoints", "migrate"))
    return spark.read.parquet(out).select("key", "value", "topic", "partition", "offset", "timestamp")


def ride_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish yellow trips as ride messages to a file-backed topic; counts the rows not sent."""
    ws = Workspace.for_run(spark, "ride_publish")
    out = ws.path("topics", "rides.yellow.json")
    trips = spark.read.parquet(table_path(folder, "yellow_trips"))
    observation = Observation("ride_publish")
    observed = trips.observe(observation, rides.unsendable_count(trips).alias("not_sent"))
    rides.publish_rows(observed).write.parquet(out)
    log.info("ride_publish: %s rows not sent", observation.get["not_sent"])
    return spark.read.parquet(out)


def ride_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid ride messages per message date and reason, kept current as the topic grows."""
    ws = Workspace.for_run(spark, "ride_reject_reasons")
    out = ws.path("state", "reject_reasons")
    decoded = rides.decode(read_topic_stream(spark, ride_topic(folder)))
    counts = (decoded.where(F.col("reason").isNotNull())
              .groupBy(F.to_date("timestamp").alias("message_date"), "reason")
              .agg(F.count(F.lit(1)).alias("messages")))
    changelog(counts, out, ws.path("checkpoints", "reasons"))
    return current(spark, out, ["message_date", "reason"], ["messages"])
