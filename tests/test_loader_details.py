"""Details of the loader on made-up messages: missing payloads, decimals, headers and missing columns."""

import os

from spillway.functions.gzip_codec import inflate_members
from spillway.operators.catalog import Catalog
from spillway.plans.loader import classify
from spillway.plans.row_shapes import suggest_schema_changes
from spillway.session import new_run_dir
from spillway.sources import log

from envelopes import catalog_frames, envelopes, gz, message

ORDERS = {"dataset": "shop", "table": "orders"}


def reasons(spark, rows):
    classified = classify(envelopes(spark, rows), Catalog(spark, *catalog_frames(spark)), "p")
    return {r["message_id"]: r["reject_reason"] for r in classified.select("message_id", "reject_reason").collect()}


def test_message_without_payload_is_refused(spark):
    rows = [message("plain", ORDERS, None), message("gzip", {**ORDERS, "compression": "gzip"}, None)]
    assert reasons(spark, rows) == {"plain": "malformed_json", "gzip": "corrupt_gzip"}


def test_decimals_are_refused_for_places_the_column_lacks(spark):
    totals = {"0.0000000000000000001": "type_mismatch", "1.005": "type_mismatch", "1.500": None, "12": None, "1e1": None, '"7.25"': None}
    rows = [message(total, ORDERS, f'{{"order_id":1,"total":{total}}}') for total in totals]
    assert reasons(spark, rows) == totals


def test_last_of_repeated_headers_counts(spark):
    headers = [("table", b"old"), ("dataset", b"d"), ("table", b"new"), ("note", None)]
    schema = ("key binary, value binary, headers array<struct<key:string,value:binary>>, topic string, partition int, offset long, timestamp timestamp")
    records = spark.createDataFrame([(None, b"{}", headers, "t", 0, 5, None)], schema)
    row = log.record_envelopes(records).first()
    assert (row["message_id"], row["attributes"]) == ("t/0/5", {"table": "new", "dataset": "d", "note": None})


def test_content_over_the_limit_may_still_prove_corrupt():
    data = gz("x" * 3_000_000)
    assert inflate_members(data, 3_000_000)[0] == "ok"
    assert inflate_members(data, 2_999_999)[:2] == ("payload_too_large", None)
    assert inflate_members(data[:-9] + b"?" + data[-8:], 10)[0] == "corrupt_gzip"
    assert inflate_members(data[:-4], 10)[0] == "corrupt_gzip"


def test_suggested_columns(spark):
    base = new_run_dir(spark, "test-suggest")
    for df, name in zip(catalog_frames(spark), ("dest_tables", "dest_columns"), strict=True):
        df.write.parquet(f"{base}/{name}.parquet")
    views, new = {"dataset": "web", "table": "views"}, {"dataset": "web", "table": "new"}
    envelopes(spark, [
        message("1", views, '{"view_id":1,"extra":1,"device":{"os":"x","ram":{"gb":8}},"tags":[1]}'),
        message("2", views, '{"view_id":2,"extra":2.5,"device":{"ram":{"gb":null}},"none":null,"Tags":["2026-05-04","2026-05-05"]}'),
        message("3", new, '{"at":"2026-05-04T00:00:00Z","mix":[1,"a",{"k":true}],"big":99999999999999999999}'),
        message("4", new, '{"at":"soon"}'), message("5", new, "{"),
    ]).write.parquet(os.path.join(base, "messages.parquet"))
    got = {(r["table_name"], r["path"]): (r["data_type"], r["messages"], r["table_exists"]) for r in suggest_schema_changes(spark, base, "p").collect()}
    assert got == {
        ("views", "extra"): ("double", 2, True), ("views", "device.ram"): ("record", 2, True), ("views", "device.ram.gb"): ("bigint", 1, True),
        ("views", "Tags"): ("array", 1, True), ("views", "Tags[]"): ("date", 1, True),
        ("new", "at"): ("string", 2, False), ("new", "mix"): ("array", 1, False), ("new", "mix[]"): ("mixed", 1, False),
        ("new", "mix[].k"): ("boolean", 1, False), ("new", "big"): ("double", 1, False),
    }
