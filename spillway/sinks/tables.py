"""Destination tables as Parquet folders, written replay-safely.

A table lives at ``<root>/table_id=<id>``; producer-supplied names never become
paths. Every write has a write id (for instance ``s<stream>-b<batch>``), and each
attempt at it a folder of its own, ``_write=<id>/_attempt=<random>``. A write counts
from the moment its commit file ``_commits/<id>`` exists, which names the attempt that
counts. It appears in one step and is never replaced, so of two attempts running at
once only the first to finish is read. A replay after a crash adds nothing, what a
crash left half-written is never read, and nothing is overwritten or deleted. The file
system must rename files in one step, as Spark's own checkpoints need it too.

Compaction writes the rows of all finished writes into fewer files and then names
those writes in a file ``_merged/<number>``. From then on readers take the merged files
for them; the commit files stay, so replays still add nothing.

A table exists when its schema file ``_schema.json`` does. Tables are created
only by ``create_table`` (an explicit setup step); loads refuse tables that do
not exist.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.session import file_sizes, matching_paths, path_exists, read_text_file, rename_new, write_text_file

TARGET_FILE_BYTES = 128 * 1024 * 1024


class PartitionedLog:
    """An append-only Parquet dataset (table rows, rejects, byte totals, staged rows), written once per write id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders: dict[str, str] = {}

    def finished(self) -> dict[str, str]:
        """The data folder of each finished write."""
        for path in matching_paths(self.spark, f"{self.root}/_commits/*"):
            write_id = path.rsplit("/", 1)[1]
            # commit files never change, so each is read once
            if write_id not in self._folders:
                self._folders[write_id] = f"{self.root}/{read_text_file(self.spark, path)}"
        return self._folders

    def _publish(self, path: str, text: str) -> bool:
        draft = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        write_text_file(self.spark, draft, text)
        return rename_new(self.spark, draft, f"{self.root}/{path}")

    def write(self, df: DataFrame, write_id: str, partition_by: list[str] | None = None) -> bool:
        """Write the rows; returns False when that write was already committed."""
        if path_exists(self.spark, f"{self.root}/_commits/{write_id}"):
            return False
        attempt = f"_write={write_id}/_attempt={uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.root}/{attempt}")
        return self._publish(f"_commits/{write_id}", attempt)

    def _merged(self) -> dict:
        """The latest compaction: its folder and the writes in it."""
        numbers = [int(path.rsplit("/", 1)[1]) for path in matching_paths(self.spark, f"{self.root}/_merged/*")]
        if not numbers:
            return {"number": 0, "folder": None, "writes": []}
        return json.loads(read_text_file(self.spark, f"{self.root}/_merged/{max(numbers)}"))

    def folders(self) -> list[str]:
        """The folders that together hold every row once."""
        merged = self._merged()
        inside = set(merged["writes"])
        own = [folder for write_id, folder in sorted(self.finished().items()) if write_id not in inside]
        return ([f"{self.root}/{merged['folder']}"] if merged["folder"] else []) + own

    def read(self, schema: T.StructType, write_id: str | None = None) -> DataFrame:
        """The rows of every finished write, or of one; none when there is none."""
        if write_id is None:
            folders = self.folders()
        else:
            folders = [folder for key, folder in self.finished().items() if key == write_id]
        return self._read(schema, folders)

    def _read(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)
        return rows.select(*schema.names)

    def files(self, folders: list[str] | None = None) -> list[int]:
        """The sizes of the data files that readers take."""
        return [size for folder in folders or self.folders() for size in file_sizes(self.spark, f"{folder}/*.parquet")]

    def compact(self, schema: T.StructType, target_bytes: int = TARGET_FILE_BYTES) -> bool:
        """Merge the files of finished writes into about as many as their size asks for.

        Returns False when there is nothing to merge, or when another compaction was
        faster. Readers see all old files or all new ones, and writes that finish
        meanwhile stay beside the merged files. The old files are left in place: remove
        them by the storage's own rules once no reader uses them.
        """
        merged, writes, folders = self._merged(), sorted(self.finished()), self.folders()
        sizes = self.files(folders) if folders else []
        files = 1 + sum(sizes) // target_bytes
        while len(sizes) > files:
            folder = f"_write=merged/_attempt={uuid.uuid4().hex}"
            self._read(schema, folders).coalesce(files).write.parquet(f"{self.root}/{folder}")
            written = self.files([f"{self.root}/{folder}"])
            # merged rows can pack tighter than before and then need fewer files still
            fitting = 1 + sum(written) // target_bytes
            if len(written) <= fitting:
                number = merged["number"] + 1
                return self._publish(f"_merged/{number}", json.dumps({"number": number, "folder": folder, "writes": writes}))
            files = fitting
        return False


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table_id: int) -> str:
        return f"{self.root}/table_id={int(table_id)}"

    def log(self, table_id: int) -> PartitionedLog:
        return PartitionedLog(self.spark, self.path(table_id))

    def _schema_path(self, table_id: int) -> str:
        return f"{self.path(table_id)}/_schema.json"

    def exists(self, table_id: int) -> bool:
        return path_exists(self.spark, self._schema_path(table_id))

    def create_table(self, table_id: int, schema: T.StructType) -> None:
        """Create an empty table (its schema file); refuses to replace an existing one."""
        if self.exists(table_id):
            raise ValueError(f"table {table_id} already exists")
        write_text_file(self.spark, self._schema_path(table_id), schema.json())

    def schema(self, table_id: int) -> T.StructType:
        return T.StructType.fromJson(json.loads(read_text_file(self.spark, self._schema_path(table_id))))

    def append(self, table_id: int, rows: DataFrame, write_id: str, schema: T.StructType | None = None) -> bool:
        """Append ``rows`` (in table column order) once per ``write_id``.

        ``schema`` is the table's schema when the caller already knows it.
        Returns False when that write was already committed.
        """
        if not self.exists(table_id):
            raise ValueError(f"table {table_id} does not exist; tables are never created by a load")
        schema = schema or self.schema(table_id)
        if [f.name for f in rows.schema.fields] != [f.name for f in schema.fields]:
            raise ValueError(f"rows do not match the columns of table {table_id}")
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.log(table_id).write(typed, write_id)

    def read(self, table_id: int) -> DataFrame:
        """The table's rows in column order, from every committed write."""
        return self.log(table_id).read(self.schema(table_id))

    def compact(self, table_id: int, target_bytes: int = TARGET_FILE_BYTES) -> bool:
        """Merge the table's small files; its rows stay the same."""
        return self.log(table_id).compact(self.schema(table_id), target_bytes)
