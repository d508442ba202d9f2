"""Appending to ordinary tables of the session's catalog, each row once.

Such tables have no column for a write id, and an insert that is repeated after a crash
would double its rows. Rows are therefore written to a log of their own first (see
``sinks.tables``), outside the tables. Then its files are moved into the table's folder, one
rename each. A repeated write finds the same files and moves those that are left.
The log's folder and the tables must lie in one file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.catalog import Catalog, TableSchema
from spillway.session import matching_paths, rename_new
from spillway.sinks.tables import PartitionedLog


def sql_name(table: TableSchema) -> str:
    """The table's name as an identifier in SQL. It comes from the catalog list, never from messages."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in (table.dataset, table.table_name))


def registered_catalog(spark: SparkSession, dest_tables: DataFrame, dest_columns: DataFrame) -> Catalog:
    """The listed tables with the columns and types that the session's catalog has for them.

    Only which columns are required comes from ``dest_columns``.
    """
    catalog = Catalog(spark, dest_tables, dest_columns)
    for table in catalog.tables.values():
        table.columns = [(f.name, f.dataType) for f in spark.table(sql_name(table)).schema]
    return catalog


class RegisteredTables:
    """Unpartitioned Parquet tables of the session's catalog, in the place of a ``TableStore``."""

    def __init__(self, spark: SparkSession, catalog: Catalog, root: str):
        self.spark = spark
        self.catalog = catalog
        self.root = root.rstrip("/")

    def exists(self, table_id: int) -> bool:
        return self.spark.catalog.tableExists(sql_name(self.catalog.tables[table_id]))

    def _location(self, name: str) -> str:
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if about.get("Provider", "").lower() != "parquet" or "# Partition Information" in about:
            raise ValueError(f"{name} is not an unpartitioned Parquet table")
        return about["Location"]

    def append(self, table_id: int, rows: DataFrame, write_id: str, schema: T.StructType | None = None) -> bool:
        """Append rows by column name, once per ``write_id``; False when they were all there already."""
        name = sql_name(self.catalog.tables[table_id])
        location = self._location(name)
        columns = schema or self.spark.table(name).schema
        log = PartitionedLog(self.spark, f"{self.root}/table_id={table_id}")
        log.write(rows.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in columns]), write_id)
        moved = [rename_new(self.spark, path, f"{location}/{path.rsplit('/', 1)[1]}")
                 for path in matching_paths(self.spark, f"{log.finished()[write_id]}/part-*")]
        self.spark.catalog.refreshTable(name)
        return any(moved)

    def read(self, table_id: int) -> DataFrame:
        return self.spark.table(sql_name(self.catalog.tables[table_id]))
