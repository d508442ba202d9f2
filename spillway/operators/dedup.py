"""Deduplication of the message log in batch.

The dedup id is the ``uniqueId`` attribute when present with a value, else the
broker's message id; the two kinds never match each other. All rows sharing an
id are copies, whatever their destination. The kept copy is the first by
``received_at``, then ``message_id``.

The kept copy is chosen with ``min_by`` in a grouped aggregate. Its partial
(map-side) step reduces every id to one row per input partition before the
shuffle, so an id carried by a third of the log (the shared empty
``uniqueId``) costs one row per partition in the exchange, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.operators.routing import attr
from spillway.sources.log import ENVELOPE_COLUMNS

ID_UNIQUE = "unique_id"
ID_MESSAGE = "message_id"

# Ids with more copies than this are "hot"; see ``join_kept``.
HOT_ID_COPIES = 100_000
# Upper bound on hot ids broadcast to every task.
MAX_HOT_IDS = 100_000


def id_kind_col() -> Column:
    return F.when(attr("uniqueId").isNotNull(), F.lit(ID_UNIQUE)).otherwise(F.lit(ID_MESSAGE))


def dedup_id_col() -> Column:
    return F.coalesce(attr("uniqueId"), F.col("message_id"))


def with_dedup_id(df: DataFrame) -> DataFrame:
    return df.withColumns({"id_kind": id_kind_col(), "dedup_id": dedup_id_col()})


def keep_order_col() -> Column:
    return F.struct(F.col("received_at"), F.col("message_id"))


def dedup_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per dedup id: the kept copy's columns plus ``copies``."""
    columns = columns or ENVELOPE_COLUMNS
    kept = (
        with_dedup_id(df)
        .groupBy("id_kind", "dedup_id")
        .agg(
            F.min_by(F.struct(*[F.col(c) for c in columns]), keep_order_col()).alias("kept"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    return kept.select("id_kind", "dedup_id", *[F.col("kept")[c].alias(c) for c in columns], "copies")


def kept_copies(df: DataFrame) -> DataFrame:
    """Per dedup id: the kept copy's message_id and received_at, and the copy count."""
    return (
        with_dedup_id(df)
        .groupBy("id_kind", "dedup_id")
        .agg(
            F.min(keep_order_col()).alias("kept"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "id_kind",
            "dedup_id",
            F.col("kept.message_id").alias("kept_message_id"),
            F.col("kept.received_at").alias("kept_received_at"),
            "copies",
        )
    )


def join_kept(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Attach each row's kept copy (by id_kind, dedup_id), splitting hot ids.

    ``kept`` has one row per id and its copy count. Ids with more than
    ``HOT_ID_COPIES`` copies are joined by broadcast, so their rows never meet
    in one task; the rest use a shuffled join where every key is small. The hot
    set is bounded: at most ``total / HOT_ID_COPIES`` ids can be hot, and the
    threshold is raised when that would exceed ``MAX_HOT_IDS``.
    """
    kept = kept.persist()
    totals = kept.agg(F.sum("copies").alias("n")).collect()[0]["n"] or 0
    threshold = max(HOT_ID_COPIES, -(-totals // MAX_HOT_IDS))
    keys = ["id_kind", "dedup_id"]
    hot = kept.where(F.col("copies") > threshold)
    cold = kept.where(F.col("copies") <= threshold)
    hot_keys = hot.select(*keys, F.lit(True).alias("_hot"))
    marked = rows.join(F.broadcast(hot_keys), keys, "left")
    hot_rows = marked.where(F.col("_hot")).drop("_hot").join(F.broadcast(hot), keys, "inner")
    cold_rows = marked.where(F.col("_hot").isNull()).drop("_hot").join(cold, keys, "inner")
    return hot_rows.unionByName(cold_rows)
