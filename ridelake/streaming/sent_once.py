"""Ride messages without resent copies, and what follows from them, kept right however late a message arrives.

Every micro-batch is stored, and only copies of its own messages are looked up among the earlier ones, on the days that
can matter. What the batch changes is stored as changes: a message that now counts, or one that no longer does since an
earlier copy has turned up. The current result is the sum of all changes. A batch that runs again after a stop writes
the same folders again, so neither the order of arrival nor restarts change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.expressions import hour_start
from ridelake.streaming import rides
from ridelake.streaming.jobs import ride_topic
from ridelake.streaming.topic import read_topic_stream, run_to_end
from ridelake.workspace import Workspace

#: The day under which messages without a time are stored.
UNDATED = dt.date(1970, 1, 1)
MESSAGE = ["partition", "offset", "timestamp", "key", "value"]


def _store(df: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(f"{folder}/batch={batch_id}")


def changes_by(batch: DataFrame, batch_id: int, folder: str, within_seconds: int = 3600) -> DataFrame:
    """Store a micro-batch in ``folder`` and return its messages, and earlier copies of them, whose standing changes.

    ``change`` is 1 for a message that is kept from now on and -1 for one that no longer is.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("timestamp"), F.lit(UNDATED)).alias("message_date")
    _store(batch.select(*MESSAGE, day), folder, batch_id, "message_date")
    stored = spark.read.parquet(folder)
    new = stored.where(F.col("batch") == batch_id)
    linked = lambda rows: {r[0] for r in rows.select(F.explode(F.array(*[F.to_date(F.col("timestamp") + F.make_dt_interval(secs=F.lit(s * within_seconds)))
                                                                         for s in (-1, 1)]))).distinct().collect()} - {None}
    days, more = {UNDATED}, linked(new)
    while more:
        # Copies are linked over days only if each is sent within the interval after the one before.
        days |= more
        past = stored.where((F.col("batch") < batch_id) & F.col("message_date").isin(list(days))).alias("p").join(
            new.select("key", "value").distinct().alias("n"), F.expr("p.key <=> n.key and p.value <=> n.value"), "left_semi")
        more = linked(past) - days
    if not days - {UNDATED}:
        past = stored.where((F.col("batch") < batch_id) & (F.col("message_date") == F.lit(UNDATED)))
    past, new = past.select(*MESSAGE), new.select(*MESSAGE)
    before, after = rides.first_sent(past, within_seconds), rides.first_sent(past.unionByName(new), within_seconds)
    both = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return both.groupBy(*MESSAGE).agg(F.sum("change").alias("change")).where("change != 0")


def keep_sent_once(spark: SparkSession, topic: str, root: str, once: bool = False, max_per_trigger: int | None = None) -> None:
    """Take in what is new in ``topic`` and correct the results below ``root``; ``once`` stops after one micro-batch."""

    def correct(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _store(changes_by(batch, batch_id, f"{root}/messages"), f"{root}/changes", batch_id)
            changed = spark.read.parquet(f"{root}/changes/batch={batch_id}")
            counted = rides.decode(changed).where("reason is null").groupBy(F.col("ride.vendorId").alias("vendorId"), hour_start("timestamp").alias("hour_start"))
            _store(counted.agg(F.sum("change").alias("rides"), F.sum(F.col("change") * F.col("ride.total_amount")).alias("revenue")), f"{root}/hourly", batch_id)

    stream = read_topic_stream(spark, topic, max_per_trigger=max_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(correct), f"{root}/checkpoint", once)


def kept_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that count at present."""
    return spark.read.parquet(f"{root}/changes").groupBy(*MESSAGE).agg(F.sum("change").alias("change")).where("change > 0").select(*MESSAGE)


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rides and revenue per vendor and hour at present."""
    hours = spark.read.parquet(f"{root}/hourly").groupBy("vendorId", "hour_start").agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))
    return hours.where("rides > 0")


def ride_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ride messages without the copies re-sent within an hour of a kept one."""
    root = Workspace.for_run(spark, "ride_dedup").path("sent_once")
    keep_sent_once(spark, ride_topic(folder), root)
    return kept_messages(spark, root)


def ride_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rides and revenue per vendor, resent rides counted once and late ones in their own hour."""
    root = Workspace.for_run(spark, "ride_hourly_revenue").path("sent_once")
    keep_sent_once(spark, ride_topic(folder), root)
    return hourly_revenue(spark, root)
