"""Message topics in a broker's column layout, live (Kafka) or file-backed (Parquet files).

A topic DataFrame has the columns of Spark's Kafka source: ``key`` and ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
Every operator in this package takes and returns that layout, so a file-backed topic
and a live one are interchangeable. Timestamps are normalized to ``timestamp``
(instants); keep the session zone at UTC so wall-clock message times are preserved.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.session import use_utc
from ridelake.sources.files import path_exists

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The partition of end marks; those of real messages start at 0.
END_PARTITION = -1
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def normalize(df: DataFrame) -> DataFrame:
    """Topic columns in order, message time as an instant."""
    return df.select("key", "value", "topic", "partition", "offset",
                     F.col("timestamp").cast(T.TimestampType()).alias("timestamp"), "timestampType")


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        head, name = os.path.split(path)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "files", starting: str = "earliest",
                      max_per_trigger: int | None = None, options: dict[str, str] | None = None,
                      positions: str | None = None) -> DataFrame:
    """Subscribe to a topic as a stream.

    ``fmt="kafka"``: ``source`` is the topic name and ``options`` carry the broker
    settings (``kafka.bootstrap.servers`` ...); ``starting`` is ``earliest`` or ``latest``
    for a new consumer group, whose progress then lives in its checkpoint.
    ``fmt="files"``: ``source`` is a folder (or one file) of Parquet files in topic layout;
    files are taken in arrival order, at most ``max_per_trigger`` per micro-batch. A group that
    starts at ``latest`` keeps the offsets at its first start in the folder ``positions`` and
    sees later messages only, after restarts too.
    """
    use_utc(spark)
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return normalize(reader.load())
    if starting == "latest" and positions is None:
        raise ValueError("a group of a file-backed topic that starts at latest needs a folder for its start positions")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    messages = normalize(reader.parquet(stream_path(source)))
    if starting != "latest":
        return messages
    if not path_exists(spark, positions):
        last = read_topic_batch(spark, source).groupBy("partition").agg(F.max("offset").alias("last_offset"))
        last.coalesce(1).write.parquet(positions)
    # One row for each partition of the topic.
    known = F.broadcast(spark.read.parquet(positions))
    return messages.join(known, "partition", "left").where("last_offset is null or offset > last_offset").select(*TOPIC_COLUMNS)


def read_topic_batch(spark: SparkSession, source: str) -> DataFrame:
    """A file-backed topic's current contents as a batch DataFrame."""
    use_utc(spark)
    return normalize(spark.read.schema(TOPIC_SCHEMA).parquet(source))


def ending_stream(messages: DataFrame, marks: str) -> DataFrame:
    """``messages`` as a stream that ``end_stream`` can end; ``marks`` is a folder of its own for the end mark."""
    spark = messages.sparkSession
    if not path_exists(spark, marks, schema=TOPIC_SCHEMA):
        spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(marks)
    return messages.unionByName(normalize(spark.readStream.schema(TOPIC_SCHEMA).parquet(marks)).select(*messages.columns))


def end_stream(spark: SparkSession, marks: str) -> None:
    """Say that no more messages will come, so that the next run lets go of all that still waits for later ones.

    Without it, joins and windows hold their last rows back until newer messages show that their time is over.
    The end mark is an empty message far in the future, in partition ``END_PARTITION``. It has no nulls, which a
    join's filters would take out before its time is seen.
    """
    end = spark.createDataFrame([(bytearray(), bytearray(), "", END_PARTITION, -1, dt.datetime(3000, 1, 1), 0)], TOPIC_SCHEMA)
    end.write.mode("append").parquet(marks)


def run_to_end(writer, checkpoint: str, once: bool = False, poll_seconds: float = 0.05):
    """Start a streaming write with its checkpoint, process what is available, and wait.

    ``once=True`` stops the query as soon as its first micro-batch has committed, as a
    job stopped part-way; starting again with the same checkpoint resumes after the
    last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if not once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="1 second").start()
    while query.isActive and not query.recentProgress:
        query.awaitTermination(poll_seconds)
    query.stop()
    return query


def publish_stream(df: DataFrame, target: str, checkpoint: str, fmt: str = "files",
                   options: dict[str, str] | None = None, once: bool = False):
    """Publish a stream of messages (``key``, ``value`` and optionally a per-row ``topic``).

    ``fmt="kafka"``: ``target`` is the default topic and ``options`` the broker settings;
    rows with a ``topic`` column go to that topic. ``fmt="files"``: ``target`` is the folder of a
    file-backed topic, one sub-folder per topic, written through the exactly-once file sink.
    """
    if fmt == "kafka":
        writer = df.writeStream.format("kafka").option("topic", target)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        return run_to_end(writer, checkpoint, once)
    writer = df.writeStream.format("parquet").option("path", target).outputMode("append")
    if "topic" in df.columns:
        writer = writer.partitionBy("topic")
    return run_to_end(writer, checkpoint, once)
