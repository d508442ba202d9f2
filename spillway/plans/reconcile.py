"""Comparing what destination tables hold with what the log should have put there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.operators.catalog import Catalog
from spillway.plans.ingest import typed_rows
from spillway.sinks.tables import PartitionedLog, TableStore


def row_differences(expected: DataFrame, held: DataFrame) -> DataFrame:
    """Rows that occur more often on one side: (row, expected, held), the counts on each.

    Rows are equal when all their columns are, at every depth, and repeated rows count each
    time. Equal rows are folded before the shuffle, so a row with many copies is no hot key.
    """
    both = expected.select(F.struct(*expected.columns).alias("row"), F.lit(1).alias("e"), F.lit(0).alias("h")).unionAll(
        held.select(F.struct(*expected.columns).alias("row"), F.lit(0).alias("e"), F.lit(1).alias("h")))
    return both.groupBy("row").agg(F.sum("e").alias("expected"), F.sum("h").alias("held")).where("expected != held")


def reconcile(staged: DataFrame, catalog: Catalog, store: TableStore, out: str) -> DataFrame:
    """Per table its expected and held rows, and how many are lost and surplus.

    ``staged`` holds the classified messages that should be in the tables. The rows that
    differ are written to ``<out>/table_id=<id>`` with their copies: more expected than held
    means lost, fewer means surplus.
    """
    spark = staged.sparkSession
    counts = []
    for tid in sorted(catalog.tables):
        expected, held = typed_rows(staged, catalog, tid), store.read(tid)
        differences = PartitionedLog(spark, f"{out}/table_id={tid}")
        differing = row_differences(expected, held)
        differences.write(differing, "differences")
        lost, surplus = differences.read(differing.schema).agg(
            F.sum(F.greatest(F.col("expected") - F.col("held"), F.lit(0))), F.sum(F.greatest(F.col("held") - F.col("expected"), F.lit(0)))).first()
        n_held = held.count()
        counts.append((tid, n_held + (lost or 0) - (surplus or 0), n_held, lost or 0, surplus or 0))
    return spark.createDataFrame(counts, "table_id bigint, expected bigint, held bigint, lost bigint, surplus bigint")
