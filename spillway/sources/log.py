"""Readers for the message log and the loader's catalogs.

The message envelope is the subscriber's view of one broker message::

    message_id string, topic string, publish_time timestamp,
    received_at timestamp, attributes map<string,string>, payload binary

Batch reads prune to the envelope columns; streaming reads pass the schema
explicitly, as file streams require.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("payload", T.BinaryType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """The message log as envelopes."""
    return read_table(spark, base, "messages").select(*ENVELOPE_COLUMNS)


def read_dest_tables(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dest_tables")


def read_dest_columns(spark: SparkSession, base: str) -> DataFrame:
    # Rows equal in table and column name are copies of one column.
    return read_table(spark, base, "dest_columns").dropDuplicates(["table_id", "column_name"])


def read_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscriptions")


def read_launch_options(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "launch_options")


def topic_of_subscription(subscriptions: DataFrame, subscription: str) -> str:
    """The topic a subscription is attached to; an unknown subscription is an error."""
    rows = subscriptions.where(F.col("subscription") == F.lit(subscription)).select("topic").limit(2).collect()
    if not rows:
        raise ValueError(f"unknown subscription: {subscription!r}")
    return rows[0]["topic"]


def stream_log(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of envelopes from Parquet files.

    ``log_path`` is a folder of Parquet files (or one file); files are taken in
    modification order, so a log written in arrival order streams in that order.
    """
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(spark, log_path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders or globs; a single file becomes a glob of itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def read_subscription(spark: SparkSession, log_path: str, subscriptions: DataFrame, subscription: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages delivered to ``subscription``: those of its topic.

    The subscription's durable position is the streaming checkpoint of the
    query that consumes this stream.
    """
    topic = topic_of_subscription(subscriptions, subscription)
    return stream_log(spark, log_path, max_files_per_trigger).where(F.col("topic") == F.lit(topic))


def from_topic(df: DataFrame, topic: str, start_time) -> DataFrame:
    """Messages of ``topic`` published at or after ``start_time``.

    Works on a batch or a stream; the publish-time test makes a topic read see
    only what was published after it started, however late it arrives. Without
    a start time it sees the whole topic.
    """
    df = df.where(F.col("topic") == F.lit(topic))
    return df if start_time is None else df.where(F.col("publish_time") >= F.lit(start_time).cast("timestamp"))


def read_topic(spark: SparkSession, log_path: str, topic: str, start_time,
               max_files_per_trigger: int | None = None) -> DataFrame:
    return from_topic(stream_log(spark, log_path, max_files_per_trigger), topic, start_time)


def _kafka_envelope_columns(records: DataFrame) -> dict:
    headers = F.col("headers")
    # brokers allow several headers of one name; the last one counts
    last = F.filter(headers, lambda h, i: ~F.exists(F.slice(headers, i + 2, F.size(headers)), lambda later: later["key"] == h["key"]))
    attrs = F.when(
        headers.isNull() | (F.size(headers) == 0), F.lit(None).cast("map<string,string>")
    ).otherwise(
        F.map_from_entries(
            F.transform(last, lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")))
        )
    )
    return {
        "message_id": F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"),
                                  F.col("offset").cast("string")),
        "publish_time": F.col("timestamp"),
        "attributes": attrs,
        "payload": F.col("value"),
    }


def kafka_to_envelope(records: DataFrame) -> DataFrame:
    """Project records of the common broker shape onto the envelope.

    Input columns: key, value, headers array<struct<key string, value binary>>,
    topic, partition, offset, timestamp. The message id is
    ``topic/partition/offset``, unique per record.
    """
    return records.select(*[c.alias(n) for n, c in _kafka_envelope_columns(records).items()])


def record_envelopes(records: DataFrame) -> DataFrame:
    """Records of the common broker shape as full envelopes; they arrive when they are read."""
    cols = _kafka_envelope_columns(records)
    return records.select(
        cols["message_id"].alias("message_id"), F.col("topic"), cols["publish_time"].alias("publish_time"),
        F.current_timestamp().alias("received_at"), cols["attributes"].alias("attributes"), cols["payload"].alias("payload"))


def offset_order_col() -> Column:
    """Orders envelopes made from broker records by offset, then partition and topic."""
    parts = F.split("message_id", "/")
    number = lambda i: F.element_at(parts, i).cast("bigint")
    return F.struct(number(-1), number(-2), F.col("topic"))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: str, start_time=None,
                 options: dict | None = None) -> DataFrame:
    """Kafka topics as a stream of broker records.

    Needs the Spark Kafka connector on the cluster. ``start_time`` (a
    timestamp) starts every partition at that publish time, the Kafka form of a
    topic read from a start time; without it the stream starts at the latest
    offsets. The consumer position lives in the query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("includeHeaders", "true")
    )
    if start_time is not None:
        millis = int(datetime.datetime.fromisoformat(str(start_time)).timestamp() * 1000)
        reader = reader.option("startingTimestamp", str(millis))
    else:
        reader = reader.option("startingOffsets", "latest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    records = reader.load()
    return records if start_time is None else records.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
