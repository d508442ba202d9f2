"""The loader's checks on made-up messages: every reason, in order, and typed rows."""

import json

import pytest
from pyspark.sql import functions as F

from spillway.operators.catalog import Catalog
from spillway.plans.loader import classify

from envelopes import catalog_frames, envelopes, gz, message

W = {"dataset": "web", "table": "views"}
S = {"dataset": "shop", "table": "orders"}

# Made-up messages, one per check; none of them is real traffic.
CASES = [
    # (message id, attributes, payload, expected reason or None when written)
    ("no-map", None, "{}", "missing_route"),
    ("wrong-key", {"Dataset": "web", "table": "views"}, "{}", "missing_route"),
    ("null-table", {"dataset": "web", "table": None}, "{}", "missing_route"),
    ("empty-dataset", {"dataset": "", "table": "views"}, '{"view_id":1}', "unknown_table"),
    ("upper-gzip", {**W, "compression": "GZIP"}, '{"view_id":1}', "unknown_compression"),
    ("null-codec", {**W, "compression": None}, '{"view_id":1}', "unknown_compression"),
    ("none-codec", {**W, "compression": "none"}, '{"view_id":1}', "unknown_compression"),
    ("plain-marked-gzip", {**W, "compression": "gzip"}, '{"view_id":1}', "corrupt_gzip"),
    ("gzip-no-key", W, gz('{"view_id":1}'), "malformed_json"),
    ("gzip-ok", {**W, "compression": "gzip"}, gz('{"view_id":2}'), None),
    ("top-array", W, "[1]", "malformed_json"),
    ("repeated-key", W, '{"view_id":1,"view_id":2}', "malformed_json"),
    ("other-case-table", {"dataset": "web", "table": "Views"}, '{"view_id":1}', "unknown_table"),
    ("extra-key", W, '{"view_id":1,"extra":1}', "unknown_field"),
    ("extra-null-key", W, '{"view_id":1,"extra":null}', None),
    ("nested-extra", W, '{"view_id":1,"device":{"os":"x","cpu":1}}', "unknown_field"),
    ("text-in-bigint", W, '{"view_id":"abc"}', "type_mismatch"),
    ("digits-as-text", W, '{"view_id":"12"}', None),
    ("float-in-bigint", W, '{"view_id":41.0}', "type_mismatch"),
    ("bool-in-bigint", W, '{"view_id":true}', "type_mismatch"),
    ("object-in-bigint", W, '{"view_id":{"v":1}}', "type_mismatch"),
    ("too-big", W, '{"view_id":9223372036854775808}', "type_mismatch"),
    ("missing-required", W, '{"ts":"2026-05-04T00:00:00Z"}', "missing_required"),
    ("null-required", W, '{"view_id":null}', "missing_required"),
    ("bad-ts", W, '{"view_id":1,"ts":"2026-05-04"}', "type_mismatch"),
    ("ts-offset", W, '{"view_id":1,"ts":"2026-05-04 02:00:00+02:00"}', None),
    ("array-elem", W, '{"view_id":1,"tags":["a",null,"b"]}', None),
    ("array-bad-elem", W, '{"view_id":1,"tags":["a",1]}', "type_mismatch"),
    ("unknown-before-mismatch", W, '{"view_id":"x","zzz":1}', "unknown_field"),
    ("decimal-text", S, '{"order_id":1,"total":"163.47","day":"2026-05-04"}', None),
    ("decimal-3dp", S, '{"order_id":1,"total":1.234}', "type_mismatch"),
    ("bad-date", S, '{"order_id":1,"day":"2026-02-30"}', "type_mismatch"),
    ("records", S, '{"order_id":1,"items":[{"sku":"a","qty":2},{"sku":"b","qty":null}]}', None),
    ("mixed-array-dropped", S, '{"order_id":1,"items":[{"sku":"a"},2]}', None),
    ("record-extra", S, '{"order_id":1,"items":[{"sku":"a","x":1}]}', "unknown_field"),
    ("base64", S, '{"order_id":1,"blob":"aGk="}', None),
    ("bad-base64", S, '{"order_id":1,"blob":"a*k="}', "type_mismatch"),
    ("invalid-utf8", W, b'{"view_id":1,"device":{"os":"a\xffb"}}', None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [message(mid, attrs, payload, seconds=i) for i, (mid, attrs, payload, _) in enumerate(CASES)]
    tables, columns = catalog_frames(spark)
    catalog = Catalog(spark, tables, columns)
    out = classify(envelopes(spark, rows), catalog, project="p")
    out = out.withColumn("typed_json", catalog.typed_json(F.col("table_id"), F.col("facts.row_json")))
    out = out.select("message_id", "reject_reason", "typed_json", "had_invalid", "destination")
    return {r["message_id"]: r for r in out.collect()}


@pytest.mark.parametrize("mid,attrs,payload,reason", CASES, ids=[c[0] for c in CASES])
def test_first_failing_reason(classified, mid, attrs, payload, reason):
    assert classified[mid]["reject_reason"] == reason


def test_typed_rows(classified):
    got = json.loads(classified["decimal-text"]["typed_json"])
    assert got == {"order_id": 1, "total": 163.47, "day": "2026-05-04", "items": None, "blob": None}
    got = json.loads(classified["ts-offset"]["typed_json"])
    assert got["ts"] == "2026-05-04T00:00:00.000000Z"
    got = json.loads(classified["records"]["typed_json"])
    assert got["items"] == [{"sku": "a", "qty": 2}, {"sku": "b", "qty": None}]
    assert json.loads(classified["base64"]["typed_json"])["blob"] == "aGk="
    assert json.loads(classified["digits-as-text"]["typed_json"])["view_id"] == 12
    assert classified["invalid-utf8"]["had_invalid"] is True
    assert json.loads(classified["invalid-utf8"]["typed_json"])["device"]["os"] == "a�b"


def test_destination_keeps_empty_parts(classified):
    assert classified["empty-dataset"]["destination"] == "p:.views"
    assert classified["no-map"]["destination"] is None
