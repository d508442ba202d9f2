"""The destination catalog: which tables exist and what their columns are.

The catalog is metadata (tables and their column lists), bounded by the number
of tables, not by the data. It is read once per job into a ``Catalog`` on the
driver, which generates the per-table expressions, and into small DataFrames
that are broadcast to the data after a size check.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.functions.types import conforms, parse_type, schema_paths, text_schema, type_tree, typed_value

# Catalogs larger than this are refused rather than broadcast.
MAX_CATALOG_TABLES = 100_000


def destination_schemas(dest_tables: DataFrame, dest_columns: DataFrame) -> DataFrame:
    """One row per table: destination text and column names, types and required
    columns in position order."""
    cols = dest_columns.groupBy("table_id").agg(
        F.array_sort(
            F.collect_list(F.struct("position", "column_name", "data_type", "is_required"))
        ).alias("cols")
    )
    return (
        dest_tables.join(cols, "table_id", "left")
        .select(
            "table_id",
            F.concat(F.col("project"), F.lit(":"), F.col("dataset"), F.lit("."), F.col("table_name")).alias("destination"),
            F.coalesce(F.transform("cols", lambda c: c["column_name"]), F.array().cast("array<string>")).alias("column_names"),
            F.coalesce(F.transform("cols", lambda c: c["data_type"]), F.array().cast("array<string>")).alias("data_types"),
            F.coalesce(
                F.transform(F.filter("cols", lambda c: c["is_required"]), lambda c: c["column_name"]),
                F.array().cast("array<string>"),
            ).alias("required"),
        )
    )


@dataclass
class TableSchema:
    table_id: int
    project: str
    dataset: str
    table_name: str
    columns: list[tuple[str, str]] = field(default_factory=list)
    required: list[str] = field(default_factory=list)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, parse_type(t)) for n, t in self.columns])

    def typed_from_json(self, row_json: Column) -> Column:
        """The typed row, a struct in column order, from the converted row's JSON."""
        parsed = F.from_json(row_json, text_schema(self.columns))
        return F.struct(*[typed_value(parsed[n], parse_type(t)).alias(n) for n, t in self.columns])


class Catalog:
    def __init__(self, spark: SparkSession, dest_tables: DataFrame, dest_columns: DataFrame):
        self.spark = spark
        n = dest_tables.count()
        if n > MAX_CATALOG_TABLES:
            raise ValueError(f"catalog of {n} tables exceeds {MAX_CATALOG_TABLES}")
        self.tables_df = dest_tables.select("table_id", "project", "dataset", "table_name")
        schemas = destination_schemas(dest_tables, dest_columns)
        rows = schemas.join(self.tables_df, "table_id").collect()
        self.tables: dict[int, TableSchema] = {}
        for r in rows:
            self.tables[r["table_id"]] = TableSchema(
                r["table_id"], r["project"], r["dataset"], r["table_name"],
                list(zip(r["column_names"], r["data_types"])), list(r["required"]),
            )

    @property
    def decimal_types(self) -> list[tuple[int, int]]:
        return sorted({(p, s) for t in self.tables.values() for _, cls, p, s in schema_paths(t.columns) if cls == "decimal"})

    def lookup_df(self) -> DataFrame:
        """(project, dataset, table_name) -> table_id and column types as JSON, for an exact-match join."""
        rows = [(t.project, t.dataset, t.table_name, t.table_id,
                 json.dumps({name: type_tree(parse_type(text)) for name, text in t.columns})) for t in self.tables.values()]
        return F.broadcast(self.spark.createDataFrame(
            rows, "project string, dataset string, table_name string, table_id bigint, column_types string"))

    def schema_df(self) -> DataFrame:
        """Per table: a map from path to type class and the required column list."""
        path_t = T.StructType([
            T.StructField("cls", T.StringType()),
            T.StructField("prec", T.IntegerType()),
            T.StructField("scale", T.IntegerType()),
        ])
        entry_t = T.StructType([
            T.StructField("key", T.ArrayType(T.StringType())),
            T.StructField("value", path_t),
        ])
        schema = T.StructType([
            T.StructField("table_id", T.LongType()),
            T.StructField("entries", T.ArrayType(entry_t)),
            T.StructField("required", T.ArrayType(T.StringType())),
            T.StructField("column_names", T.ArrayType(T.StringType())),
        ])
        data = []
        for t in self.tables.values():
            entries = [(segs, (cls, p, s)) for segs, cls, p, s in schema_paths(t.columns)]
            data.append((t.table_id, entries, t.required, [n for n, _ in t.columns]))
        df = self.spark.createDataFrame(data, schema)
        df = df.select("table_id", F.map_from_entries("entries").alias("schema_map"), "required", "column_names")
        return F.broadcast(df)

    def with_table_id(self, df: DataFrame, project: str) -> DataFrame:
        """Attach table_id and column_types of the exactly matching catalog table, else null."""
        lookup = self.lookup_df().withColumnRenamed("dataset", "_ds").withColumnRenamed("table_name", "_tn")
        cond = (
            (F.lit(project) == lookup["project"])
            & (F.col("dataset") == lookup["_ds"])
            & (F.col("table_name") == lookup["_tn"])
        )
        return df.join(lookup, cond, "left").drop("project", "_ds", "_tn")

    def typed_json(self, table_id: Column, row_json: Column) -> Column:
        """The typed row as JSON, whatever table the row belongs to."""
        opts = {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
            "dateFormat": "yyyy-MM-dd",
            "timeZone": "UTC",
        }
        expr = None
        for t in self.tables.values():
            branch = F.to_json(t.typed_from_json(row_json), opts)
            expr = F.when(table_id == F.lit(t.table_id), branch) if expr is None else expr.when(
                table_id == F.lit(t.table_id), branch)
        return expr if expr is not None else F.lit(None).cast("string")


def node_checks(catalog: Catalog, facts: str, schema_map: Column, required: Column) -> dict[str, Column]:
    """Schema checks of a converted row against its table, from the JSON facts in the column so named.

    Their node list may lack fields that plainly fit the table.

    * unknown_field: a key with a value whose path is not in the schema while its
      parent is a record (the top level or a struct);
    * type_mismatch: a value whose path is in the schema but which does not conform;
    * missing_required: a required top-level column without a value.

    ``problem`` is the first of them that a row has, or null. ``mismatched`` holds the
    nodes that do not conform. Each node's path is looked up in the schema once.
    """
    nodes = F.col(f"{facts}.nodes")
    live = F.filter(nodes, lambda n: n["reach"].isin("c", "s") & (n["kind"] != F.lit("null")))
    typed = F.transform(live, lambda n: F.struct(n.alias("node"), F.try_element_at(schema_map, n["segs"]).alias("type")))

    def parent_is_record(n):
        segs = n["segs"]
        parent = F.slice(segs, F.lit(1), F.greatest(F.size(segs) - 1, F.lit(0)))
        return (F.size(segs) == 1) | (F.try_element_at(schema_map, parent)["cls"] == F.lit("struct"))

    def mismatch(v):
        n, t = v["node"], v["type"]
        return t.isNotNull() & ~conforms(n["kind"], n["text"], t["cls"], t["prec"], t["scale"], catalog.decimal_types)

    # 1 and 2 stand for the reasons, so that the least of a row is its first
    faults = F.transform(typed, lambda v: F.when(
        v["type"].isNull() & (v["node"]["role"] == "f") & parent_is_record(v["node"]), F.lit(1)).when(mismatch(v), F.lit(2)))
    dropped = F.transform(F.filter(nodes, lambda n: (F.size(n["segs"]) == 1) & (n["reach"] == "d")), lambda n: n["segs"][0])
    present = F.filter(F.col(f"{facts}.field_names"), lambda name: ~F.array_contains(dropped, name))
    missing = F.size(F.array_except(required, present)) > 0
    problem = F.coalesce(
        F.try_element_at(F.array(F.lit("unknown_field"), F.lit("type_mismatch")), F.array_min(faults)),
        F.when(missing, F.lit("missing_required")))
    return {"present": present, "problem": problem,
            "mismatched": F.transform(F.filter(typed, mismatch), lambda v: v["node"])}
