"""Destination column types: parsing, conformance checks and typed values.

A destination schema comes from the catalog as Spark type text per top-level
column (``bigint``, ``decimal(12,2)``, ``struct<a:string,b:array<bigint>>``...).
From it we derive

* the *paths* a converted row may use: ``("device", "screen", "w")`` for a
  nested field and ``("events", "[]", "name")`` under an array level, each with
  its type class; the per-table map of paths drives the schema checks;
* a *text schema* of the same shape with string leaves, used with
  ``from_json`` to read the converted row without any lossy coercion;
* the *typed value*: every string leaf cast to its column type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRAY_SEG = "[]"


def parse_type(text: str | T.DataType) -> T.DataType:
    return text if isinstance(text, T.DataType) else T.DataType.fromDDL(text)


def type_class(dt: T.DataType) -> tuple[str, int | None, int | None]:
    if isinstance(dt, T.StructType):
        return "struct", None, None
    if isinstance(dt, T.ArrayType):
        return "array", None, None
    if isinstance(dt, T.DecimalType):
        return "decimal", dt.precision, dt.scale
    if isinstance(dt, T.LongType):
        return "bigint", None, None
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return "int", None, None
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "double", None, None
    if isinstance(dt, T.BooleanType):
        return "boolean", None, None
    if isinstance(dt, T.StringType):
        return "string", None, None
    if isinstance(dt, T.DateType):
        return "date", None, None
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp", None, None
    if isinstance(dt, T.BinaryType):
        return "binary", None, None
    return "unsupported", None, None


def schema_paths(columns: list[tuple[str, str]]) -> list[tuple[list[str], str, int | None, int | None]]:
    """All paths of a table schema with their type class, precision and scale."""
    out = []

    def visit(segs, dt):
        cls, p, s = type_class(dt)
        out.append((segs, cls, p, s))
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                visit(segs + [f.name], f.dataType)
        elif isinstance(dt, T.ArrayType):
            visit(segs + [ARRAY_SEG], dt.elementType)

    for name, text in columns:
        visit([name], parse_type(text))
    return out


def type_tree(dt: T.DataType) -> list:
    """A type as plain lists: class, precision, scale, and the types inside (by name for a struct)."""
    inside = None
    if isinstance(dt, T.StructType):
        inside = {f.name: type_tree(f.dataType) for f in dt.fields}
    elif isinstance(dt, T.ArrayType):
        inside = type_tree(dt.elementType)
    return [*type_class(dt), inside]


def text_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, text_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(text_type(dt.elementType))
    return T.StringType()


def text_schema(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, text_type(parse_type(t))) for name, t in columns])


ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def typed_value(text: Column, dt: T.DataType) -> Column:
    """Cast a value read with ``text_type(dt)`` to ``dt``."""
    if isinstance(dt, T.StructType):
        return F.when(
            text.isNotNull(),
            F.struct(*[typed_value(text[f.name], f.dataType).alias(f.name) for f in dt.fields]),
        )
    if isinstance(dt, T.ArrayType):
        return F.transform(text, lambda e: typed_value(e, dt.elementType))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
        return zoned.try_cast(T.TimestampType()).cast(dt)
    if isinstance(dt, T.BinaryType):
        return F.try_to_binary(text, F.lit("base64"))
    if isinstance(dt, T.StringType):
        return text
    return text.try_cast(dt)


BIGINT_TEXT = r"^-?[0-9]+\z"
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
BASE64_TEXT = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def _decimal_fits(text: Column, precision: int, scale: int) -> Column:
    """Whether a number has no more places than the type, zeros at its end aside; exponents are written out by the cast."""
    places = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*\z", 1))
    wide = text.try_cast(T.DecimalType(38, 18))
    narrow = wide.try_cast(T.DecimalType(precision, scale))
    plain = ~text.rlike("[eE]")
    return narrow.isNotNull() & F.when(plain, places <= scale).otherwise(wide == narrow)


def conforms(kind: Column, text: Column, cls: Column, precision: Column, scale: Column,
             decimal_types: list[tuple[int, int]]) -> Column:
    """Whether one JSON value (kind and scalar text) is acceptable for a type class.

    Containers are checked locally (an object for a struct, an array for an
    array); their children are checked as values of their own paths.
    """
    is_num = kind.isin("integer", "number")
    numeric_text = is_num | ((kind == F.lit("string")) & text.rlike(NUMERIC_TEXT))
    decimal_ok = F.lit(False)
    for p, s in decimal_types:
        decimal_ok = decimal_ok | ((precision == F.lit(p)) & (scale == F.lit(s)) & _decimal_fits(text, p, s))
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return (
        F.when(cls == "bigint", kind.isin("integer", "string") & text.rlike(BIGINT_TEXT)
               & text.try_cast("bigint").isNotNull())
        .when(cls == "int", kind.isin("integer", "string") & text.rlike(BIGINT_TEXT)
              & text.try_cast("int").isNotNull())
        .when(cls == "double", is_num)
        .when(cls == "decimal", numeric_text & decimal_ok)
        .when(cls == "boolean", kind == "boolean")
        .when(cls == "string", kind == "string")
        .when(cls == "date", (kind == "string") & text.rlike(DATE_TEXT) & text.try_cast("date").isNotNull())
        .when(cls == "timestamp", (kind == "string") & text.rlike(TIMESTAMP_TEXT)
              & zoned.try_cast("timestamp").isNotNull())
        .when(cls == "binary", (kind == "string") & text.rlike(BASE64_TEXT))
        .when(cls == "struct", kind == "object")
        .when(cls == "array", kind == "array")
        .otherwise(F.lit(False))
    )
