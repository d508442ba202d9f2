"""The loader's per-message plan: every check in order, first failure wins.

``classify`` takes deduplicated envelopes and adds, without dropping any row,
the routing names, codec, inflated and decoded body, JSON facts, destination
table and schema checks, and finally ``reject_reason`` (null when the row is
written). Checks set columns instead of filtering, so one pass gives the
written rows, the rejects and the byte totals.

Order of checks and reasons::

    missing_route        attributes lack a dataset or table value
    unknown_compression  compression present and not exactly "gzip"
    corrupt_gzip         gzip payload that does not inflate cleanly
    payload_too_large    body over the configured limit
    malformed_json       not exactly one standard JSON object
    unknown_table        destination not in the catalog (exact match)
    unknown_field        a key the table has no column for
    type_mismatch        a value of the wrong kind for its column
    missing_required     a required column without a value
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.functions.gzip_codec import STATUS_OK
from spillway.functions.json_facts import DEEPEST, DEEPEST_LOADED, json_facts
from spillway.operators.catalog import Catalog, node_checks
from spillway.operators.routing import DEFAULT_PROJECT, codec_col, is_routable, with_route
from spillway.operators.payloads import with_inflated, with_text

REASONS = [
    "missing_route",
    "unknown_compression",
    "corrupt_gzip",
    "payload_too_large",
    "malformed_json",
    "unknown_table",
    "unknown_field",
    "type_mismatch",
    "missing_required",
]


def with_facts(df: DataFrame, with_nodes: bool = True, deepest: int = DEEPEST, brief: bool = False,
               kinds: tuple[str, ...] | None = None, types: Column | None = None) -> DataFrame:
    """Parse ``body`` (only where the payload decoded) into the ``facts`` struct, listing values down to ``deepest``.

    ``brief`` leaves out what only reports on arrays need of the values; ``kinds`` lists those of these kinds only.
    ``types`` leaves out fields that plainly fit the column types of the payload's table.
    """
    ok = F.col("status") == F.lit(STATUS_OK)
    return df.withColumn("facts", json_facts(F.when(ok, F.col("body")), with_nodes, deepest, brief, kinds, types))


def decoded(kept: DataFrame, project: str = DEFAULT_PROJECT, max_bytes: int | None = None) -> DataFrame:
    """Route, codec, inflate and decode; adds the columns, keeps all rows."""
    routed = with_route(kept, project).withColumn("routable", is_routable())
    coded = routed.withColumn("codec", F.when(F.col("routable"), codec_col()))
    return with_text(with_inflated(coded, max_bytes))


def through_parse(kept: DataFrame, project: str = DEFAULT_PROJECT, max_bytes: int | None = None,
                  with_nodes: bool = True, deepest: int = DEEPEST) -> DataFrame:
    """The same, and parse. Values are listed in brief."""
    return with_facts(decoded(kept, project, max_bytes), with_nodes, deepest, brief=True)


def classify(kept: DataFrame, catalog: Catalog, project: str = DEFAULT_PROJECT,
             max_bytes: int | None = None, deepest: int = DEEPEST_LOADED) -> DataFrame:
    """All checks on deduplicated envelopes; adds ``reject_reason`` and ``outcome``.

    The table is looked up before the payload is parsed, so only values that may not fit it are listed.
    """
    with_table = catalog.with_table_id(decoded(kept, project, max_bytes), project)
    parsed = with_facts(with_table, deepest=deepest, brief=True, types=F.col("column_types")).drop("column_types")
    joined = parsed.join(catalog.schema_df(), "table_id", "left")
    checks = node_checks(catalog, "facts", F.col("schema_map"), F.col("required"))
    checkable = F.col("table_id").isNotNull() & F.col("facts.ok")
    checked = joined.withColumns(
        {
            "present_columns": F.when(F.col("table_id").isNotNull(), checks["present"]),
            "problem": F.when(checkable, checks["problem"]),
        }
    ).withColumn("conform_status", F.when(checkable, F.coalesce("problem", F.lit("ok"))))
    reason = (
        F.when(~F.col("routable"), F.lit("missing_route"))
        .when(F.col("codec").isNull(), F.lit("unknown_compression"))
        .when(F.col("status") != F.lit(STATUS_OK), F.col("status"))
        .when(~F.col("facts.ok"), F.lit("malformed_json"))
        .when(F.col("table_id").isNull(), F.lit("unknown_table"))
        .otherwise(F.col("problem"))
    )
    return checked.withColumn("reject_reason", reason).withColumn(
        "outcome", F.coalesce(F.col("reject_reason"), F.lit("written"))
    ).drop("problem")
