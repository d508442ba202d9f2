"""Routing: which messages name a destination, and under which names.

All checks are plain column expressions, so they fuse into the scan's
whole-stage code and run before any payload is touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PROJECT = "lumen-data-prod"

CODEC_NONE = "none"
CODEC_GZIP = "gzip"


def attr(name: str) -> Column:
    """An attribute value; null when the map is null, lacks the key or holds null."""
    return F.try_element_at(F.col("attributes"), F.lit(name))


def has_attr(name: str) -> Column:
    return F.coalesce(F.map_contains_key(F.col("attributes"), F.lit(name)), F.lit(False))


def is_routable() -> Column:
    """The attributes name both a dataset and a table (exact keys, non-null values)."""
    return attr("dataset").isNotNull() & attr("table").isNotNull()


def filter_routable(df: DataFrame) -> DataFrame:
    return df.where(is_routable())


def counter_name_col() -> Column:
    return F.concat(attr("dataset"), F.lit("."), attr("table"))


def destination_col(project: str = DEFAULT_PROJECT) -> Column:
    # concat, not concat_ws: a null part must give a null destination.
    return F.concat(F.lit(project), F.lit(":"), attr("dataset"), F.lit("."), attr("table"))


def with_route(df: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Add dataset, table_name, destination and counter_name (names verbatim)."""
    return df.withColumns(
        {
            "dataset": attr("dataset"),
            "table_name": attr("table"),
            "destination": destination_col(project),
            "counter_name": counter_name_col(),
        }
    )


def derive_destination(df: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    return with_route(filter_routable(df), project)


def codec_col() -> Column:
    """``none`` without a compression key, ``gzip`` for exactly that value, else null."""
    return (
        F.when(~has_attr("compression"), F.lit(CODEC_NONE))
        .when(attr("compression") == F.lit(CODEC_GZIP), F.lit(CODEC_GZIP))
    )


def filter_compression(df: DataFrame) -> DataFrame:
    """Routable rows that are plain or marked exactly gzip, with their codec."""
    return filter_routable(df).withColumn("codec", codec_col()).where(F.col("codec").isNotNull())


SAFE_NAME = r"^[A-Za-z0-9_]+\z"


def name_problem(dataset: Column, table_name: Column) -> Column:
    """``empty``, ``bad_character`` or null for a pair of routing names."""
    return (
        F.when((dataset == F.lit("")) | (table_name == F.lit("")), F.lit("empty"))
        .when(~dataset.rlike(SAFE_NAME) | ~table_name.rlike(SAFE_NAME), F.lit("bad_character"))
    )
