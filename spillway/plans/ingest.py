"""Loading the message log into destination tables.

``Loader.load`` runs one batch (a backfill, or one streaming micro-batch):

1. classify every message (``plans.loader.classify``);
2. stage the classified batch once as Parquet, so the fan-out below reads a
   materialised result instead of re-running the Python steps per table;
3. append each destination table's typed rows to that table, one write per
   table present in the batch, typed in the table's column order;
4. append the rejects, with their first failing reason, to the rejects log;
5. append the batch's wire-byte totals per ``dataset.table``.

Every write is keyed by a write id and skipped when already committed, so a
replayed batch adds nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.catalog import Catalog
from spillway.operators.dedup import dedup_messages
from spillway.operators.routing import DEFAULT_PROJECT, attr
from spillway.plans.loader import classify
from spillway.sinks.tables import PartitionedLog, TableStore
from spillway.sources.log import ENVELOPE, ENVELOPE_COLUMNS

# Table writes submitted at once per batch.
TABLE_WRITERS = 8

OUTCOME_COLUMNS = ["dataset", "table_name", "outcome", "messages", "wire_bytes"]

STAGE_COLUMNS = ENVELOPE_COLUMNS + [
    "dataset", "table_name", "destination", "counter_name", "routable", "table_id",
    "reject_reason", "outcome", "wire_bytes", "row_json",
]

REJECTS = T.StructType([*ENVELOPE.fields]).add("destination", "string").add("reject_reason", "string")
DUPLICATE_COUNTS = T.StructType().add("dataset", "string").add("table_name", "string").add("messages", "long").add("wire_bytes", "long")
BYTE_TOTALS = T.StructType().add("counter_name", "string").add("messages", "long").add("bytes", "long")


@dataclass
class LoadPaths:
    root: str

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def byte_totals(self) -> str:
        return f"{self.root}/byte_totals"

    @property
    def duplicates(self) -> str:
        return f"{self.root}/duplicates"


def stage_columns(classified: DataFrame) -> DataFrame:
    """What is staged of classified messages; ``table_id`` is the table that a row is written to, null for rejects."""
    own = {
        "row_json": F.col("facts.row_json"),
        "table_id": F.when(F.col("outcome") == F.lit("written"), F.col("table_id")),
    }
    return classified.select(*[own[c].alias(c) if c in own else F.col(c) for c in STAGE_COLUMNS])


def typed_rows(staged: DataFrame, catalog: Catalog, table_id: int) -> DataFrame:
    """The written rows of one table, typed in its column order."""
    table = catalog.tables[table_id]
    rows = staged.where((F.col("table_id") == F.lit(table_id)) & (F.col("outcome") == F.lit("written")))
    return rows.select(table.typed_from_json(F.col("row_json")).alias("r")).select("r.*")


def create_catalog_tables(catalog: Catalog, store: TableStore, table_ids=None) -> None:
    """Setup step: create (empty) the tables the catalog lists that are missing."""
    wanted = [tid for tid in catalog.tables if table_ids is None or tid in table_ids]
    missing = [tid for tid in wanted if not store.exists(tid)]
    with ThreadPoolExecutor(max_workers=max(1, min(len(missing), TABLE_WRITERS))) as pool:
        list(pool.map(lambda tid: store.create_table(tid, catalog.tables[tid].struct), missing))


class Loader:
    def __init__(self, spark: SparkSession, catalog: Catalog, paths: LoadPaths,
                 project: str = DEFAULT_PROJECT, max_bytes: int | None = None):
        self.spark = spark
        self.catalog = catalog
        self.paths = paths
        self.project = project
        self.max_bytes = max_bytes
        self.store = TableStore(spark, paths.tables)
        self.stage_log = PartitionedLog(spark, paths.stage)
        self.rejects_log = PartitionedLog(spark, paths.rejects)
        self.bytes_log = PartitionedLog(spark, paths.byte_totals)
        self.dup_log = PartitionedLog(spark, paths.duplicates)

    def load(self, kept: DataFrame, write_id: str, received: DataFrame | None = None) -> None:
        """Load deduplicated envelopes; ``received`` are all that came, removed copies included."""
        staged = self.stage(kept, write_id)
        self.write_tables(staged, write_id)

        rejects = staged.where(F.col("outcome") != "written").select(
            *ENVELOPE_COLUMNS, "destination", "reject_reason")
        self.rejects_log.write(rejects, write_id)

        totals = staged.where(F.col("routable")).groupBy("counter_name").agg(
            F.count(F.lit(1)).alias("messages"), F.sum("wire_bytes").alias("bytes"))
        self.bytes_log.write(totals, write_id)

        if received is not None:
            self.dup_log.write(duplicate_counts(received, staged), write_id)

    def stage(self, kept: DataFrame, write_id: str) -> DataFrame:
        """Classify envelopes and write them once; returns them as read back."""
        staged_df = stage_columns(classify(kept, self.catalog, self.project, self.max_bytes))
        # Each table's rows lie in files of their own, so its write below reads no others.
        self.stage_log.write(staged_df.sortWithinPartitions("outcome", "table_id"), write_id,
                             partition_by=["outcome", "table_id"])
        return self.stage_log.read(staged_df.schema, write_id)

    def write_tables(self, staged: DataFrame, write_id: str) -> None:
        """Append each table's written rows to it, one typed write per table present."""
        # Only table ids reach the driver; the list is bounded by the catalog.
        table_ids = [r["table_id"] for r in
                     staged.where(F.col("outcome") == "written").select("table_id").distinct().collect()]

        def append(tid):
            return self.store.append(tid, typed_rows(staged, self.catalog, tid), write_id,
                                     self.catalog.tables[tid].struct)

        # One write job per table, submitted together so small tables share the cluster.
        with ThreadPoolExecutor(max_workers=max(1, min(len(table_ids), TABLE_WRITERS))) as pool:
            list(pool.map(append, sorted(table_ids)))

    # Results -------------------------------------------------------------

    def staged(self) -> DataFrame:
        """Every classified message; none when nothing has arrived yet."""
        nothing = classify(self.spark.createDataFrame([], ENVELOPE), self.catalog, self.project, self.max_bytes)
        return self.stage_log.read(stage_columns(nothing).schema)

    def outcome_counts(self) -> DataFrame:
        """Messages and wire bytes per dataset, table_name and outcome, all loads."""
        written = self.staged().groupBy("dataset", "table_name", "outcome").agg(
            F.count(F.lit(1)).alias("messages"), F.sum("wire_bytes").alias("wire_bytes"))
        dups = self.dup_log.read(DUPLICATE_COUNTS).withColumn("outcome", F.lit("duplicate"))
        return (
            written.unionByName(dups).groupBy("dataset", "table_name", "outcome")
            .agg(F.sum("messages").cast("bigint").alias("messages"),
                 F.sum("wire_bytes").cast("bigint").alias("wire_bytes"))
            .where(F.col("messages") > 0)
            .select(*OUTCOME_COLUMNS)
        )

    def stored_counts(self) -> DataFrame:
        """The outcome counts beside the rows that the outputs themselves hold for them.

        ``stored_rows`` counts a table's rows for "written" and the rejects for a reason;
        removed copies are stored nowhere.
        """
        held = [(t.dataset, t.table_name, "written", self.store.read(tid).count())
                for tid, t in self.catalog.tables.items() if t.project == self.project]
        tables = self.spark.createDataFrame(held, "dataset string, table_name string, outcome string, stored_rows bigint")
        refused = self.rejects().groupBy(
            attr("dataset").alias("dataset"), attr("table").alias("table_name"), F.col("reject_reason").alias("outcome")
        ).agg(F.count(F.lit(1)).alias("stored_rows"))
        stored = tables.unionByName(refused).select(*[F.col(c).alias(f"_{c}") for c in OUTCOME_COLUMNS[:3]], "stored_rows")
        counts = self.outcome_counts()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in OUTCOME_COLUMNS[:3]]
        return counts.join(stored, same[0] & same[1] & same[2], "left").select(
            *OUTCOME_COLUMNS, F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))

    def rejects(self) -> DataFrame:
        return self.rejects_log.read(REJECTS)

    def byte_totals(self) -> DataFrame:
        return self.bytes_log.read(BYTE_TOTALS).groupBy("counter_name").agg(
            F.sum("messages").cast("bigint").alias("messages"), F.sum("bytes").cast("bigint").alias("bytes"))


def duplicate_counts(received: DataFrame, kept: DataFrame) -> DataFrame:
    """Removed copies per (dataset, table_name): everything received minus the staged rows.

    Two partial aggregates, with no join of rows to their kept copy, so a hot id adds no skew.
    """
    everything = received.select(
        attr("dataset").alias("dataset"), attr("table").alias("table_name"), F.lit(1).alias("n"),
        F.octet_length("payload").cast("bigint").alias("wire_bytes"))
    less = kept.select("dataset", "table_name", F.lit(-1).alias("n"), (-F.col("wire_bytes")).alias("wire_bytes"))
    return everything.unionByName(less).groupBy("dataset", "table_name").agg(
        F.sum("n").alias("messages"), F.sum("wire_bytes").alias("wire_bytes")).where(F.col("messages") > 0)


def load_batch(loader: Loader, messages: DataFrame, write_id: str | None = None) -> DataFrame:
    """Deduplicate a whole batch and load it; returns the outcome counts.

    Repeating a load under the same ``write_id`` adds nothing; without one,
    each call is a load of its own.
    """
    write_id = write_id or f"batch-{uuid.uuid4().hex[:12]}"
    kept = dedup_messages(messages).drop("id_kind", "dedup_id", "copies")
    loader.load(kept, write_id, received=messages)
    return loader.outcome_counts()
