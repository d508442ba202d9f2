"""Jobs about the shape of parsed payloads: nulls, records, arrays and fields.

All of them read the per-message node list made by the JSON helper and work
inside each row with higher-order functions (``filter``, ``transform``,
``exists``), so a per-message report needs no shuffle; only the per-table
profiles aggregate across messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.gzip_codec import STATUS_OK
from spillway.functions.json_facts import DEEPEST
from spillway.functions.lenient_json import lenient_object
from spillway.functions.types import conforms
from spillway.operators.catalog import node_checks
from spillway.operators.payloads import with_inflated, with_text
from spillway.operators.routing import DEFAULT_PROJECT, filter_compression, with_route
from spillway.plans import batch_jobs as jobs
from spillway.plans.loader import classify, through_parse, with_facts
from spillway.sources import log


def path_text(segs: Column) -> Column:
    """Path text: keys joined by ``.``, an array level written ``[]``."""
    parts = F.transform(
        segs, lambda s, i: F.when(s == F.lit("[]"), F.lit("[]")).when(i == 0, s).otherwise(F.concat(F.lit("."), s))
    )
    return F.array_join(parts, "")


def parsed_payloads(spark: SparkSession, base: str, with_nodes: bool = True, brief: bool = False,
                    kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Every decoded payload (repeated rows included) that is one JSON object, with its values of the given kinds."""
    rows = with_inflated(filter_compression(log.read_messages(spark, base)))
    rows = with_text(rows.where(F.col("status") == STATUS_OK))
    return with_facts(rows, with_nodes, brief=brief, kinds=kinds).where(F.col("facts.ok"))


def parse_json_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = with_inflated(filter_compression(log.read_messages(spark, base)))
    rows = with_text(rows.where(F.col("status") == STATUS_OK))
    parsed = with_facts(rows, with_nodes=False)
    return parsed.select("message_id", F.col("facts.ok").alias("ok"), F.col("facts.field_names").alias("field_names"))


def convert_rows(spark: SparkSession, base: str) -> DataFrame:
    return parsed_payloads(spark, base, with_nodes=False).select("message_id", F.col("facts.row_json").alias("row_json"))


def drop_null_fields(spark: SparkSession, base: str) -> DataFrame:
    nulls = F.filter(
        "facts.nodes",
        lambda n: (n["kind"] == "null") & (n["role"] == "f") & n["reach"].isin("c", "m"),
    )
    return parsed_payloads(spark, base, brief=True, kinds=("null",)).select(
        "message_id",
        F.size(nulls).cast("bigint").alias("removed"),
        F.array_sort(F.array_distinct(F.transform(nulls, lambda n: path_text(n["segs"])))).alias("null_paths"),
    )


def nested_records(spark: SparkSession, base: str) -> DataFrame:
    objs = F.transform(
        F.filter("facts.nodes", lambda n: (n["kind"] == "object") & (n["reach"] == "c")),
        lambda n: F.struct(path_text(n["segs"]).alias("path"), (n["n"] == 0).alias("empty")),
    )
    per_path = F.transform(
        F.array_distinct("objs.path"),
        lambda p: F.struct(
            p.alias("path"),
            F.size(F.filter("objs", lambda o: o["path"] == p)).cast("bigint").alias("occurrences"),
            F.size(F.filter("objs", lambda o: (o["path"] == p) & o["empty"])).cast("bigint").alias("empty"),
        ),
    )
    rows = parsed_payloads(spark, base, kinds=("object",)).select("message_id", objs.alias("objs"))
    return rows.select("message_id", F.explode(per_path).alias("r")).select("message_id", "r.*")


def _arrays(spark: SparkSession, base: str, record: bool) -> DataFrame:
    """One row per array that conversion keeps, with its path and place among the arrays of that path."""

    def keep(n):
        base_cond = (n["kind"] == "array") & (n["role"] == "f") & (n["reach"] == "c")
        return base_cond & (n["elem_keys"].isNotNull() if record else n["elem_keys"].isNull())

    arrs = F.transform(F.filter("facts.nodes", keep), lambda n: n.withField("path", path_text(n["segs"])))
    rows = parsed_payloads(spark, base, kinds=("array",)).select("message_id", arrs.alias("arrs"))
    before = F.filter("arrs", lambda m: (m["path"] == F.col("a.path")) & (m["idx"] < F.col("a.idx")))
    return rows.select("message_id", "arrs", F.explode("arrs").alias("a")).select(
        "message_id", "a.*", (F.size(before) + 1).cast("int").alias("ordinal"))


def repeated_records(spark: SparkSession, base: str) -> DataFrame:
    return _arrays(spark, base, record=True).select(
        "message_id", "path", "ordinal", F.col("n").alias("elements"), F.col("elem_keys").alias("element_keys"))


def repeated_scalars(spark: SparkSession, base: str) -> DataFrame:
    return _arrays(spark, base, record=False).select(
        "message_id", "path", "ordinal", F.col("n").alias("elements"), F.col("n_null").alias("null_elements"),
        F.col("n_nested").alias("nested_arrays"), F.col("json").alias("array_json"))


def drop_mixed_arrays(spark: SparkSession, base: str) -> DataFrame:
    dropped = F.filter("facts.nodes", lambda n: n["reach"] == "d")
    return (
        parsed_payloads(spark, base, brief=True, kinds=("array",))
        .select(
            "message_id",
            F.array_sort(F.array_distinct(F.transform(dropped, lambda n: path_text(n["segs"])))).alias("dropped_paths"),
            F.size(dropped).cast("int").alias("drops"),
        )
        .where(F.col("drops") > 0)
    )


def _converted_fields(n) -> Column:
    return (n["role"] == "f") & (n["reach"] == "c") & (n["kind"] != "null")


def field_kinds_per_table(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    parsed = through_parse(jobs._kept(spark, base), project).where(F.col("facts.ok"))
    kinds = F.array_distinct(F.transform(
        F.filter("facts.nodes", _converted_fields),
        lambda n: F.struct(path_text(n["segs"]).alias("path"), n["kind"].alias("kind")),
    ))
    return (
        parsed.select("dataset", "table_name", F.explode(kinds).alias("k"))
        .groupBy("dataset", "table_name", F.col("k.path").alias("path"), F.col("k.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def unknown_fields_per_table(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    rows = jobs._classified(spark, base, project, deepest=DEEPEST).where(F.col("table_id").isNotNull() & F.col("facts.ok"))
    unknown = F.array_distinct(F.transform(
        F.filter("facts.nodes", lambda n: _converted_fields(n) & ~F.map_contains_key(F.col("schema_map"), n["segs"])),
        lambda n: path_text(n["segs"]),
    ))
    return (
        rows.select("dataset", "table_name", "publish_time", F.explode(unknown).alias("path"))
        .groupBy("dataset", "table_name", "path")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("publish_time").alias("first_seen"),
             F.max("publish_time").alias("last_seen"))
    )


def type_mismatch_fields(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    catalog = jobs._catalog(spark, base)
    rows = classify(jobs._kept(spark, base), catalog, project).where(F.col("reject_reason") == "type_mismatch")
    checks = node_checks(catalog, "facts", F.col("schema_map"), F.col("required"))
    bad_cols = F.array_distinct(F.transform(checks["mismatched"], lambda n: n["segs"][0]))
    top_kind = F.map_from_entries(F.transform(
        F.filter("facts.nodes", lambda n: (F.size(n["segs"]) == 1) & (n["reach"] == "c")),
        lambda n: F.struct(n["segs"][0], n["kind"]),
    ))
    per_row = F.transform(bad_cols, lambda c: F.struct(c.alias("column_name"),
                                                         F.try_element_at(top_kind, c).alias("kind")))
    return (
        rows.select("dataset", "table_name", F.explode(per_row).alias("b"))
        .groupBy("dataset", "table_name", F.col("b.column_name").alias("column_name"), F.col("b.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def _value_type(n: Column, decimal_types) -> Column:
    """The column type that one JSON value asks for."""
    kind, text = n["kind"], n["text"]
    fits = lambda cls: conforms(kind, text, F.lit(cls), F.lit(None).cast("int"), F.lit(None).cast("int"), decimal_types)
    return (
        F.when((kind == "integer") & text.try_cast("bigint").isNotNull(), "bigint")
        .when(kind.isin("integer", "number"), "double")
        .when(kind == "string", F.when(fits("date"), "date").when(fits("timestamp"), "timestamp").otherwise("string"))
        .when(kind == "object", "record")
        .otherwise(kind)
    )


def _merged_type(types: Column) -> Column:
    """One type for all values that were seen at a path, or ``mixed``."""
    numbers, texts = F.array(F.lit("bigint"), F.lit("double")), F.array(*map(F.lit, ("date", "timestamp", "string")))
    return (
        F.when(F.size(types) == 1, types[0])
        .when(F.size(F.array_except(types, numbers)) == 0, "double")
        .when(F.size(F.array_except(types, texts)) == 0, "string")
        .otherwise("mixed")
    )


def suggest_schema_changes(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """The columns and fields that accepted payloads carry and their tables lack, with the types their values ask for.

    For a destination without a table that is every path. A payload first folds its own
    values to one entry per path and type, so only those are counted across payloads.
    """
    rows = jobs._classified(spark, base, project, deepest=DEEPEST).where(F.col("facts.ok"))
    schema, exists = F.col("schema_map"), F.col("table_id").isNotNull()

    def missing_key(segs: Column, i: Column) -> Column:
        """Whether the first i steps lead to a key that its record in the table lacks."""
        record = (i == 1) | (F.try_element_at(schema, F.slice(segs, F.lit(1), F.greatest(i - 1, F.lit(1))))["cls"] == "struct")
        return ~F.map_contains_key(schema, F.slice(segs, F.lit(1), i)) & record

    def missing(n: Column) -> Column:
        lacks = F.exists(F.sequence(F.lit(1), F.size(n["segs"])), lambda i: missing_key(n["segs"], i))
        return n["reach"].isin("c", "s") & (n["kind"] != "null") & (~exists | F.coalesce(lacks, F.lit(False)))

    values = F.transform(F.filter("facts.nodes", missing), lambda n: F.struct(path_text(n["segs"]).alias("path"), _value_type(n, []).alias("type")))
    rows = rows.select("dataset", "table_name", exists.alias("table_exists"), F.array_distinct(values).alias("values"))
    rows = rows.withColumn("paths", F.col("values.path"))
    # a payload with several types at a path counts once
    first = F.transform("values", lambda v, i: F.struct(v["path"].alias("path"), v["type"].alias("type"), (F.array_position("paths", v["path"]) == i + 1).cast("long").alias("n")))
    found = rows.select("dataset", "table_name", "table_exists", F.explode(first).alias("v"))
    return found.groupBy("dataset", "table_name", F.col("v.path").alias("path"), "table_exists").agg(
        F.collect_set("v.type").alias("types"), F.sum("v.n").cast("bigint").alias("messages"),
    ).select("dataset", "table_name", "path", _merged_type(F.col("types")).alias("data_type"), "messages", "table_exists")


def lenient_json_rejects(spark: SparkSession, base: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    rows = jobs._classified(spark, base, project).where(F.col("reject_reason") == "malformed_json")
    rows = rows.select("counter_name", lenient_object(F.col("body")).alias("lenient"))
    return rows.groupBy("counter_name").agg(
        F.count(F.lit(1)).alias("malformed"),
        F.count_if(F.col("lenient")).alias("lenient"),
    )
