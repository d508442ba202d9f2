"""Reading input tables and cutting lineage in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back.

    Later steps reread the files instead of repeating the work, and a lost
    executor takes nothing with it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str) -> Column:
    return F.col(column).cast("binary")


def is_held_out(column: str = "doc_id") -> Column:
    """Marks the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sampled(df: DataFrame, key: str, n: int) -> DataFrame:
    """The `n` rows of smallest key hash (with all that tie), found without moving whole rows."""
    hashed = F.xxhash64(key)
    last = df.select(hashed.alias("h")).orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return df.where(hashed <= F.lit(last))


#: What one batch of rows sent to Python may hold, beyond a single longer row.
BATCH_BYTES = 4_000_000


def in_small_batches(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bounds the texts that Python tasks hold at once, while an operator runs its jobs on a table.

    Spark's own limit counts rows, and ten thousand long texts are too many.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"

    @wraps(operator)
    def bounded(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(setting, None)
        conf.set(setting, str(BATCH_BYTES))
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.unset(setting) if before is None else conf.set(setting, before)

    return bounded
