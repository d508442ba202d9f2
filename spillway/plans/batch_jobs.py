"""Batch jobs over a folder holding the message log and catalogs.

Every public function takes ``(spark, base)`` where ``base`` is the folder with
``messages.parquet``, ``dest_tables.parquet`` and the other inputs, and returns
a DataFrame. Jobs that write (loads, appends, rejects) write under a fresh
folder in the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.functions.gzip_codec import STATUS_OK
from spillway.operators.catalog import Catalog, destination_schemas as _destination_schemas
from spillway.operators.dedup import dedup_messages as _dedup, join_kept, kept_copies, with_dedup_id
from spillway.operators.payloads import decode_payloads as _decode, decompress_payloads as _decompress
from spillway.operators.payloads import with_inflated, with_text
from spillway.operators.routing import (
    DEFAULT_PROJECT, attr, codec_col, counter_name_col, derive_destination as _derive,
    filter_compression as _filter_compression, filter_routable as _filter_routable, is_routable,
    name_problem, with_route,
)
from spillway.plans.ingest import LoadPaths, Loader, create_catalog_tables, load_batch
from spillway.plans.loader import classify, through_parse, with_facts
from spillway.session import new_run_dir
from spillway.sinks.tables import PartitionedLog
from spillway.sources import log

WINDOW_SECONDS = 10
LATENESS_SECONDS = 3600
ENVELOPE = log.ENVELOPE_COLUMNS


def _messages(spark, base):
    return log.read_messages(spark, base)


def _catalog(spark, base) -> Catalog:
    return Catalog(spark, log.read_dest_tables(spark, base), log.read_dest_columns(spark, base))


def _kept(spark, base) -> DataFrame:
    return _dedup(_messages(spark, base)).drop("id_kind", "dedup_id", "copies")


def window_cols(ts: str, seconds: int) -> tuple:
    w = F.window(F.col(ts), f"{int(seconds)} seconds")
    return w["start"].alias("window_start"), w["end"].alias("window_end")


# Routing and payloads ------------------------------------------------------

def filter_routable(spark: SparkSession, base: str) -> DataFrame:
    return _filter_routable(_messages(spark, base))


def derive_destination(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    return _derive(_messages(spark, base), project).select(
        "message_id", "received_at", "dataset", "table_name", "destination", "counter_name")


def filter_compression(spark: SparkSession, base: str) -> DataFrame:
    return _filter_compression(_messages(spark, base)).select("message_id", "received_at", "codec", "payload")


def decompress_payloads(spark: SparkSession, base: str, max_bytes: int | None = None) -> DataFrame:
    return _decompress(_filter_compression(_messages(spark, base)), max_bytes)


def decode_payloads(spark: SparkSession, base: str) -> DataFrame:
    inflated = with_inflated(_filter_compression(_messages(spark, base)))
    return _decode(inflated.where(F.col("status") == STATUS_OK))


def attribute_key_profile(spark: SparkSession, base: str) -> DataFrame:
    m = _messages(spark, base)
    keys = (
        m.select(F.explode("attributes").alias("attr_key", "value"))
        .groupBy("attr_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.countDistinct("value").alias("distinct_values"),
        )
    )
    null_maps = m.where(F.col("attributes").isNull()).agg(F.count(F.lit(1)).alias("rows")).where("rows > 0").select(
        F.lit(None).cast("string").alias("attr_key"), "rows",
        F.lit(0).cast("bigint").alias("null_values"), F.lit(0).cast("bigint").alias("distinct_values"))
    return keys.unionByName(null_maps)


def unsafe_destination_names(spark: SparkSession, base: str) -> DataFrame:
    routed = with_route(_filter_routable(_messages(spark, base)))
    return (
        routed.groupBy("dataset", "table_name").agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("problem", name_problem(F.col("dataset"), F.col("table_name")))
        .where(F.col("problem").isNotNull())
        .select("dataset", "table_name", "problem", "messages")
    )


def with_log_offsets(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``offset``: the row's 0-based position in ``order``, computed without a
    single-partition sort.

    Rows are range-partitioned and sorted within partitions, then checkpointed
    so the partitioning is fixed. ``monotonically_increasing_id`` then carries
    each row's partition and its position inside it; per-partition counts (one
    number per partition, collected) give every partition's starting offset.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order).checkpoint()
    ranged = ranged.withColumn("_rid", F.monotonically_increasing_id())
    pid = F.shiftright(F.col("_rid"), 33)
    counts = sorted((r["p"], r["n"]) for r in ranged.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    starts, acc = {}, 0
    for p, n in counts:
        starts[p] = acc
        acc += n
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    start = F.lit(0).cast("bigint")
    if starts:
        start = F.try_element_at(F.create_map(*[x for p, s in starts.items() for x in (F.lit(p), F.lit(s))]), pid)
    return ranged.withColumn("offset", (start + local).cast("bigint")).drop("_rid")


def kafka_records(messages: DataFrame) -> DataFrame:
    """The log in the common broker record shape (one partition, offsets in arrival order)."""
    headers = F.when(
        F.col("attributes").isNotNull(),
        F.transform(F.map_entries("attributes"),
                    lambda e: F.struct(e["key"].alias("key"), F.encode(e["value"], "UTF-8").alias("value"))),
    )
    with_offsets = with_log_offsets(messages, ["received_at", "message_id"])
    return with_offsets.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").alias("value"),
        headers.alias("headers"),
        "topic",
        F.lit(0).alias("partition"),
        "offset",
        F.col("publish_time").alias("timestamp"),
    )


def kafka_to_envelope(spark: SparkSession, base: str) -> DataFrame:
    return log.kafka_to_envelope(kafka_records(_messages(spark, base)))


# Deduplication -------------------------------------------------------------

def dedup_messages(spark: SparkSession, base: str) -> DataFrame:
    return _dedup(_messages(spark, base))


def _copy_groups(m: DataFrame, routable_only: bool) -> DataFrame:
    """Rows grouped by id, message_id, received_at and counter, joined to their
    id's kept copy. ``n`` rows per group; ``extra`` of them are not the kept one.

    Grouping first folds exact repeats together (partial aggregation), so the
    join sees one row per distinct copy.
    """
    rows = with_dedup_id(m)
    if routable_only:
        rows = rows.where(is_routable())
    groups = rows.groupBy(
        "id_kind", "dedup_id", "message_id", "received_at", counter_name_col().alias("counter_name")
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = join_kept(groups, kept_copies(m))
    is_kept = (F.col("message_id") == F.col("kept_message_id")) & (F.col("received_at") == F.col("kept_received_at"))
    return joined.withColumn("extra", F.when(is_kept, F.col("n") - 1).otherwise(F.col("n")))


def duplicate_rate_per_table(spark: SparkSession, base: str) -> DataFrame:
    groups = _copy_groups(_messages(spark, base), routable_only=True)
    same_id = F.col("message_id") == F.col("kept_message_id")
    return (
        groups.groupBy("counter_name")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(same_id, F.col("extra")).otherwise(0)).alias("redeliveries"),
            F.sum(F.when(~same_id, F.col("extra")).otherwise(0)).alias("republishes"),
        )
        .withColumn("rate", (F.col("redeliveries") + F.col("republishes")) / F.col("rows"))
    )


DELAY_BUCKETS = [
    # (label, lower bound in seconds), each bucket including its lower bound
    ("<1s", 0), ("1s-10s", 1), ("10s-1m", 10), ("1m-10m", 60), ("10m-1h", 600), (">=1h", 3600),
]


def republish_delays(spark: SparkSession, base: str) -> DataFrame:
    groups = _copy_groups(_messages(spark, base), routable_only=False).where(F.col("extra") > 0)
    delay_us = F.unix_micros("received_at") - F.unix_micros("kept_received_at")
    bucket = None
    for label, lower in reversed(DELAY_BUCKETS):
        cond = delay_us >= F.lit(lower * 1_000_000)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    kind = F.when(F.col("message_id") == F.col("kept_message_id"), F.lit("redelivery")).otherwise(F.lit("republish"))
    return groups.groupBy(kind.alias("kind"), bucket.alias("bucket")).agg(F.sum("extra").cast("bigint").alias("copies"))


def cross_table_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    m = _messages(spark, base).where(attr("uniqueId").isNotNull())
    routable = is_routable()
    counter = F.when(routable, counter_name_col())
    return (
        m.groupBy(attr("uniqueId").alias("unique_id"))
        .agg(
            F.array_sort(F.collect_set(counter)).alias("counter_names"),
            F.count_if(routable).alias("rows"),
            F.min_by(F.struct(counter.alias("c")), F.struct("received_at", "message_id"))["c"].alias("kept_counter"),
        )
        .where(F.size("counter_names") >= 2)
    )


def approx_distinct_ids_per_table(spark: SparkSession, base: str) -> DataFrame:
    m = _filter_routable(_messages(spark, base))
    return m.groupBy(counter_name_col().alias("counter_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(attr("uniqueId"), 0.01).alias("approx_ids"),
    )


# Windows and totals --------------------------------------------------------

def assign_windows(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    return _messages(spark, base).select("message_id", "publish_time", *window_cols("publish_time", window_seconds))


def _kept_routable(spark, base):
    """Kept routable rows without payloads: ``wire_bytes`` stands in for them,
    so the dedup shuffle moves only the small columns these reports use."""
    m = _messages(spark, base).withColumn("wire_bytes", F.octet_length("payload").cast("bigint"))
    narrow = ["message_id", "publish_time", "received_at", "attributes", "wire_bytes"]
    kept = _dedup(m, narrow).drop("id_kind", "dedup_id", "copies")
    return with_route(_filter_routable(kept))


def bytes_per_table(spark: SparkSession, base: str) -> DataFrame:
    return _kept_routable(spark, base).groupBy("counter_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("wire_bytes").cast("bigint").alias("bytes"),
    )


def top_destinations_by_bytes(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    totals = bytes_per_table(spark, base).cache()
    grand = totals.agg(F.sum("bytes")).collect()[0][0] or 0
    ranked = totals.orderBy(F.col("bytes").desc(), F.col("counter_name").asc()).limit(top)
    w = Window.orderBy(F.col("bytes").desc(), F.col("counter_name").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "counter_name", "messages", "bytes",
        (F.col("bytes") / F.lit(grand)).alias("share") if grand else F.lit(None).cast("double").alias("share"),
    )


def messages_per_window(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    rows = _kept_routable(spark, base).select("counter_name", "wire_bytes", *window_cols("publish_time", window_seconds))
    return rows.groupBy("counter_name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("wire_bytes").cast("bigint").alias("wire_bytes"),
    )


def late_arrivals(spark: SparkSession, base: str, window_seconds: int = WINDOW_SECONDS,
                  lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    rows = _kept_routable(spark, base).select(
        "message_id", "counter_name", "publish_time", "received_at", *window_cols("publish_time", window_seconds))
    late = rows.where(F.col("received_at") > F.col("window_end") + F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS"))
    return late.select(
        "message_id", "counter_name", "publish_time", "received_at", "window_end",
        (F.unix_micros("received_at") - F.unix_micros("window_end")).alias("lateness_us"),
    )


QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def publish_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    lag = ((F.unix_micros("received_at") - F.unix_micros("publish_time")) / F.lit(1_000_000.0))
    rows = _kept_routable(spark, base).select("counter_name", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("counter_name").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("lag").alias("max_lag_s")
    ).select("counter_name", "messages", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
             F.col("q")[2].alias("p99_s"), "max_lag_s")


def _kept_inflated(spark, base, max_bytes=None):
    coded = with_route(_filter_compression(_kept(spark, base)))
    return with_inflated(coded, max_bytes)


def payload_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    rows = _kept_inflated(spark, base).select(
        "counter_name", "codec", F.col("wire_bytes"),
        F.when(F.col("status") == STATUS_OK, F.octet_length("body_bytes")).alias("body_len"))
    q = F.percentile_approx("wire_bytes", [0.5, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("counter_name", "codec").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("wire_bytes").alias("max_wire"),
        F.max("body_len").cast("bigint").alias("max_body"),
    ).select("counter_name", "codec", "messages", F.col("q")[0].alias("p50_wire"), F.col("q")[1].alias("p99_wire"),
             "max_wire", "max_body")


def compression_ratio_per_table(spark: SparkSession, base: str) -> DataFrame:
    rows = _kept_inflated(spark, base).where((F.col("codec") == "gzip") & (F.col("status") == STATUS_OK))
    return rows.groupBy("counter_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("wire_bytes").cast("bigint").alias("wire_bytes"),
        F.sum(F.octet_length("body_bytes")).cast("bigint").alias("body_bytes"),
    ).withColumn("ratio", F.col("body_bytes") / F.col("wire_bytes"))


def gzip_anomalies(spark: SparkSession, base: str) -> DataFrame:
    rows = _kept_inflated(spark, base).where(F.col("codec") == "gzip")
    ok = F.col("status") == STATUS_OK
    return rows.groupBy("counter_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok & (F.col("gz_members") >= 2)).alias("multi_member"),
        F.count_if(ok & F.col("gz_trailing")).alias("trailing_bytes"),
        F.count_if(F.col("status") == "corrupt_gzip").alias("corrupt"),
    )


def invalid_utf8_payloads(spark: SparkSession, base: str) -> DataFrame:
    rows = with_facts(with_text(_kept_inflated(spark, base).where(F.col("status") == STATUS_OK)), with_nodes=False)
    return rows.groupBy("counter_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("had_invalid")).alias("invalid"),
        F.count_if(F.col("had_invalid") & F.col("facts.ok")).alias("parsed_invalid"),
    )


def rows_per_destination(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    parsed = through_parse(_kept(spark, base), project, with_nodes=False)
    ok = F.col("routable") & F.col("codec").isNotNull() & (F.col("status") == STATUS_OK) & F.col("facts.ok")
    return parsed.where(ok).groupBy("destination").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("wire_bytes").cast("bigint").alias("wire_bytes"))


# Catalog and launches ------------------------------------------------------

def destination_schemas(spark: SparkSession, base: str) -> DataFrame:
    return _destination_schemas(log.read_dest_tables(spark, base), log.read_dest_columns(spark, base))


def launch_checks(launches: DataFrame) -> DataFrame:
    """Validate loader launches: source, format and window, first failure wins."""
    def is_set(c):
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    topic, sub = is_set("topic"), is_set("subscription")
    reason = (
        F.when(topic & sub, F.lit("source_conflict"))
        .when(~topic & ~sub, F.lit("source_missing"))
        .when(F.col("format").isNotNull() & (F.col("format") != F.lit("json")), F.lit("unsupported_format"))
        .when(F.col("window_seconds") < 1, F.lit("bad_window"))
    )
    window = F.coalesce(F.col("window_seconds"), F.lit(WINDOW_SECONDS))
    return launches.select(
        "job_name",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(topic & ~sub, F.lit("topic")).when(sub & ~topic, F.lit("subscription")).alias("source_kind"),
        F.when(topic & ~sub, F.col("topic")).when(sub & ~topic, F.col("subscription")).alias("source"),
        F.when(F.coalesce(F.col("window_seconds"), F.lit(1)) >= 1, window).cast("int").alias("effective_window"),
        "attached",
    )


def check_launch_options(spark: SparkSession, base: str) -> DataFrame:
    return launch_checks(log.read_launch_options(spark, base))


# The load and what it refuses ----------------------------------------------

def _run(spark, label):
    return LoadPaths(new_run_dir(spark, label))


def ingest_batch(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Load the whole log into freshly created catalog tables; outcome counts."""
    catalog = _catalog(spark, base)
    loader = Loader(spark, catalog, _run(spark, "ingest-batch"), project)
    create_catalog_tables(catalog, loader.store)
    return load_batch(loader, _messages(spark, base))


def payload_limits(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT, max_bytes: int = 4096) -> DataFrame:
    """The same load with a limit on what a message may hold once inflated; larger ones are refused by name."""
    catalog = _catalog(spark, base)
    loader = Loader(spark, catalog, _run(spark, "payload-limits"), project, max_bytes)
    create_catalog_tables(catalog, loader.store)
    return load_batch(loader, _messages(spark, base))


def _classified(spark, base, project=DEFAULT_PROJECT, **options):
    return classify(_kept(spark, base), _catalog(spark, base), project, **options)


def rejected_messages(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every refused kept message with its first failing reason, appended to a
    rejects log (once per write id) and read back from it."""
    rejects = _classified(spark, base, project).where(F.col("reject_reason").isNotNull()).select(
        *ENVELOPE, "destination", "reject_reason")
    sink = PartitionedLog(spark, f"{new_run_dir(spark, 'rejects')}/rejects")
    sink.write(rejects, "batch")
    return sink.read(rejects.schema)


def missing_destinations(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Only messages whose destination is not in the catalog are decoded and parsed."""
    catalog = _catalog(spark, base)
    routed = catalog.with_table_id(with_route(_kept(spark, base), project), project)
    homeless = routed.where(F.col("table_id").isNull()).select(*ENVELOPE)
    return destinations_of_rejects(classify(homeless, catalog, project))


def destinations_of_rejects(rejects: DataFrame) -> DataFrame:
    """The destinations without a table that rejects name, with their volume, time range and producers."""
    unknown = rejects.where(F.col("reject_reason") == "unknown_table")
    return unknown.groupBy(attr("dataset").alias("dataset"), attr("table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("wire_bytes"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.array_sort(F.collect_set(attr("producer"))).alias("producers"),
    )


def rejects_per_hour(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    rejects = _classified(spark, base, project).where(F.col("reject_reason").isNotNull())
    return rejects.groupBy(F.date_trunc("hour", "received_at").alias("hour"), "reject_reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(F.when(F.col("routable"), F.col("counter_name"))).alias("counter_names"),
    )


def require_existing_table(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    parsed = through_parse(_kept(spark, base), project, with_nodes=False).where(F.col("facts.ok"))
    return _catalog(spark, base).with_table_id(parsed, project).select(
        "message_id", "dataset", "table_name", "table_id", F.col("table_id").isNotNull().alias("exists"))


def conform_to_table(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    rows = _classified(spark, base, project).where(F.col("table_id").isNotNull() & F.col("facts.ok"))
    return rows.select(
        "message_id", "destination", F.col("conform_status").alias("status"),
        F.when(F.col("conform_status") == "ok", F.size("present_columns")).cast("int").alias("non_null_columns"),
    )


def route_to_tables(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Append every accepted row to its table; returns the appended rows as JSON.

    Tables hold no message ids, so the rows come from the staged batch that the
    tables were written from, typed in the same way.
    """
    catalog = _catalog(spark, base)
    loader = Loader(spark, catalog, _run(spark, "route"), project)
    create_catalog_tables(catalog, loader.store)
    accepted = classify(_kept(spark, base), catalog, project).where(F.col("outcome") == "written").select(
        "table_id", "message_id", F.lit("written").alias("outcome"), F.col("facts.row_json").alias("row_json"))
    loader.stage_log.write(accepted.sortWithinPartitions("table_id"), "route", partition_by=["table_id"])
    staged = loader.stage_log.read(accepted.schema, "route")
    loader.write_tables(staged, "route")
    return staged.select("table_id", "message_id", catalog.typed_json(F.col("table_id"), F.col("row_json")).alias("typed_json"))
