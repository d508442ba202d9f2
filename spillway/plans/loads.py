"""Loads into existing tables: appends with earlier rows, topic launches and
replays of rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.catalog import Catalog
from spillway.operators.routing import DEFAULT_PROJECT, SAFE_NAME
from spillway.plans import batch_jobs as jobs
from spillway.plans.ingest import LoadPaths, Loader, create_catalog_tables, load_batch, typed_rows
from spillway.plans.loader import classify
from spillway.session import new_run_dir
from spillway.sources import log

STAND_IN_DAY = "2026-05-04"


def append_rows(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT,
                stand_in_day: str = STAND_IN_DAY) -> DataFrame:
    """Tables holding earlier rows receive a full load; per table, rows before,
    added and after.

    The earlier rows are the typed rows of the messages published on
    ``stand_in_day``, written before the load as their own committed write.
    """
    catalog = jobs._catalog(spark, base)
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "append")), project)
    create_catalog_tables(catalog, loader.store)
    messages = log.read_messages(spark, base)

    earlier = Loader(spark, catalog, LoadPaths(f"{loader.paths.root}/earlier"), project)
    earlier_kept = jobs._dedup(messages).drop("id_kind", "dedup_id", "copies")
    # only that day's messages are checked; which copy is kept depends on all
    of_day = earlier_kept.where(F.to_date("publish_time") == F.lit(stand_in_day).cast("date"))
    standin = classify(of_day, catalog, project).where(F.col("outcome") == "written").select(
        "table_id", F.lit("written").alias("outcome"), F.col("facts.row_json").alias("row_json"))
    earlier.stage_log.write(standin.sortWithinPartitions("table_id"), "standin", partition_by=["table_id"])
    staged = earlier.stage_log.read(standin.schema)
    for tid in catalog.tables:
        loader.store.append(tid, typed_rows(staged, catalog, tid), "standin")

    before = {tid: loader.store.read(tid).count() for tid in catalog.tables}
    load_batch(loader, messages)
    added = {r["table_id"]: r["n"] for r in loader.staged().where(F.col("outcome") == "written")
             .groupBy("table_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    after = {tid: loader.store.read(tid).count() for tid in catalog.tables}
    rows = [(tid, before[tid], added.get(tid, 0), after[tid]) for tid in sorted(catalog.tables)]
    schema = "table_id bigint, rows_before bigint, rows_added bigint, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def topic_launch(launch_options: DataFrame) -> tuple[str, object]:
    """The (topic, start_time) of the first valid topic launch, by job name."""
    checks = jobs.launch_checks(launch_options)
    row = (
        checks.where(F.col("valid") & (F.col("source_kind") == "topic"))
        .join(launch_options.select("job_name", "start_time"), "job_name")
        .where(F.col("start_time").isNotNull())
        .orderBy("job_name").select("source", "start_time").first()
    )
    if row is None:
        raise ValueError("no valid topic launch with a start time")
    return row["source"], row["start_time"]


def ingest_topic_from_time(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT,
                           topic: str | None = None, start_time=None) -> DataFrame:
    if topic is None:
        topic, start_time = topic_launch(log.read_launch_options(spark, base))
    catalog = jobs._catalog(spark, base)
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "topic")), project)
    create_catalog_tables(catalog, loader.store)
    return load_batch(loader, log.from_topic(log.read_messages(spark, base), topic, start_time))


NEW_TABLE_COLUMNS = [
    # (column, type, required) of the tables created for reingestion
    ("event_id", "bigint", True),
    ("user_id", "bigint", False),
    ("ts", "timestamp", False),
    ("kind", "string", False),
]


def reingest_rejects(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Create tables for missing destinations with safe names, then replay the
    rejects through every check from routing on, without deduplicating again."""
    catalog = jobs._catalog(spark, base)
    loader = Loader(spark, catalog, LoadPaths(new_run_dir(spark, "reingest")), project)
    create_catalog_tables(catalog, loader.store)
    load_batch(loader, log.read_messages(spark, base))

    missing = jobs.destinations_of_rejects(loader.rejects()).select("dataset", "table_name").where(
        F.col("dataset").rlike(SAFE_NAME) & F.col("table_name").rlike(SAFE_NAME))
    dest_tables = log.read_dest_tables(spark, base)
    next_id = dest_tables.agg(F.max("table_id")).collect()[0][0] or 0
    new = sorted((r["dataset"], r["table_name"]) for r in missing.collect())
    created_at = F.current_timestamp()
    new_tables = spark.createDataFrame(
        [(next_id + i + 1, project, ds, tn) for i, (ds, tn) in enumerate(new)],
        "table_id bigint, project string, dataset string, table_name string",
    ).withColumn("created_at", created_at).withColumn("description", F.lit(None).cast("string"))
    new_columns = spark.createDataFrame(
        [(next_id + i + 1, pos + 1, c, t, req) for i in range(len(new)) for pos, (c, t, req) in enumerate(NEW_TABLE_COLUMNS)],
        "table_id bigint, position int, column_name string, data_type string, is_required boolean",
    ).withColumn("note", F.lit(None).cast("string"))
    stand_in = Catalog(
        spark,
        dest_tables.unionByName(new_tables.select(*dest_tables.columns)),
        log.read_dest_columns(spark, base).unionByName(new_columns),
    )
    replay = Loader(spark, stand_in, LoadPaths(f"{loader.paths.root}/replay"), project)
    replay.store = loader.store
    create_catalog_tables(stand_in, replay.store, table_ids={next_id + i + 1 for i in range(len(new))})
    rejected = loader.rejects().select(*log.ENVELOPE_COLUMNS)
    replay.load(rejected, "replay")
    return replay.outcome_counts()
