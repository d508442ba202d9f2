"""Made-up message envelopes and a small catalog for tests (not real traffic)."""

import datetime as dt
import gzip

from spillway.sources.log import ENVELOPE

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)

CATALOG_TABLES = [
    (1, "p", "web", "views", T0, None),
    (2, "p", "shop", "orders", T0, None),
]
CATALOG_COLUMNS = [
    (1, 1, "view_id", "bigint", True, None),
    (1, 2, "ts", "timestamp", False, None),
    (1, 3, "device", "struct<os:string,screen:struct<w:bigint>>", False, None),
    (1, 4, "tags", "array<string>", False, None),
    (2, 1, "order_id", "bigint", True, None),
    (2, 2, "total", "decimal(12,2)", False, None),
    (2, 3, "day", "date", False, None),
    (2, 4, "items", "array<struct<sku:string,qty:bigint>>", False, None),
    (2, 5, "blob", "binary", False, None),
]


def gz(text: str) -> bytes:
    return gzip.compress(text.encode(), mtime=0)


def message(mid, attrs, payload, seconds=0, received_after=0.0, topic="t"):
    publish = T0 + dt.timedelta(seconds=seconds)
    received = publish + dt.timedelta(seconds=received_after)
    if isinstance(payload, str):
        payload = payload.encode()
    return (mid, topic, publish, received, attrs, payload)


def envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)


def catalog_frames(spark):
    tables = spark.createDataFrame(
        CATALOG_TABLES,
        "table_id bigint, project string, dataset string, table_name string, created_at timestamp, description string")
    columns = spark.createDataFrame(
        CATALOG_COLUMNS,
        "table_id bigint, position int, column_name string, data_type string, is_required boolean, note string")
    return tables, columns
