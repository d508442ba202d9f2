"""Payload-shape reports agree with direct recursive walks over parsed payloads."""

import os
from collections import Counter

import duckdb
import pytest

from spillway.plans import row_shapes
from spillway.sources.log import table_path

from brute_force import inflate, parse


def parsed(base):
    """(message_id, object) for every decoded payload that is one JSON object."""
    con = duckdb.connect()
    out = []
    for mid, attrs, payload in con.sql(
            f"SELECT message_id, attributes, payload FROM read_parquet('{table_path(base, 'messages')}')").fetchall():
        a = attrs or {}
        if a.get("dataset") is None or a.get("table") is None:
            continue
        data = bytes(payload)
        if "compression" in a:
            if a["compression"] != "gzip":
                continue
            data = inflate(data)
            if data is None:
                continue
        obj = parse(data.decode("utf-8", "replace"))
        if obj is not None:
            out.append((mid, obj))
    return out


def walk_nulls(obj, path, acc):
    for k, v in obj.items():
        p = f"{path}.{k}" if path else k
        if v is None:
            acc.append(p)
        elif isinstance(v, dict):
            walk_nulls(v, p, acc)
        elif isinstance(v, list) and v and isinstance(v[0], dict):
            for e in v:
                if isinstance(e, dict):
                    walk_nulls(e, p + "[]", acc)


def walk_drops(obj, path, acc):
    for k, v in obj.items():
        p = f"{path}.{k}" if path else k
        if isinstance(v, dict):
            walk_drops(v, p, acc)
        elif isinstance(v, list) and v and isinstance(v[0], dict):
            if all(isinstance(e, dict) for e in v):
                for e in v:
                    walk_drops(e, p + "[]", acc)
            else:
                acc.append(p)


def walk_objects(obj, path, acc):
    for k, v in obj.items():
        p = f"{path}.{k}" if path else k
        if isinstance(v, dict):
            acc.append((p, all(x is None for x in v.values()) and not _has_kept(v)))
            walk_objects(v, p, acc)
        elif isinstance(v, list) and v and isinstance(v[0], dict) and all(isinstance(e, dict) for e in v):
            for e in v:
                acc.append((p + "[]", not _has_kept(e)))
                walk_objects(e, p + "[]", acc)


def _has_kept(obj):
    for v in obj.values():
        if v is None:
            continue
        if isinstance(v, list) and v and isinstance(v[0], dict) and not all(isinstance(e, dict) for e in v):
            continue
        return True
    return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, parsed(base)


def test_drop_null_fields(spark, case):
    base, objs = case
    want = Counter()
    for mid, obj in objs:
        acc = []
        walk_nulls(obj, "", acc)
        want[(mid, len(acc), tuple(sorted(set(acc))))] += 1
    got = Counter((r["message_id"], r["removed"], tuple(r["null_paths"]))
                  for r in row_shapes.drop_null_fields(spark, base).collect())
    assert got == want


def test_drop_mixed_arrays(spark, case):
    base, objs = case
    want = Counter()
    for mid, obj in objs:
        acc = []
        walk_drops(obj, "", acc)
        if acc:
            want[(mid, tuple(sorted(set(acc))), len(acc))] += 1
    got = Counter((r["message_id"], tuple(r["dropped_paths"]), r["drops"])
                  for r in row_shapes.drop_mixed_arrays(spark, base).collect())
    assert got == want


def test_nested_records(spark, case):
    base, objs = case
    want = Counter()
    for mid, obj in objs:
        acc = []
        walk_objects(obj, "", acc)
        per = {}
        for p, empty in acc:
            o, e = per.get(p, (0, 0))
            per[p] = (o + 1, e + int(empty))
        for p, (o, e) in per.items():
            want[(mid, p, o, e)] += 1
    got = Counter((r["message_id"], r["path"], r["occurrences"], r["empty"])
                  for r in row_shapes.nested_records(spark, base).collect())
    assert got == want


def walk_arrays(obj, path, acc):
    for k, v in obj.items():
        p = f"{path}.{k}" if path else k
        if isinstance(v, dict):
            walk_arrays(v, p, acc)
        elif isinstance(v, list) and not (v and isinstance(v[0], dict)):
            acc.append((p, None, len(v), sum(e is None for e in v), sum(isinstance(e, list) for e in v)))
        elif isinstance(v, list) and all(isinstance(e, dict) for e in v):
            acc.append((p, tuple(sum(x is not None for x in e.values()) for e in v), len(v), None, None))
            for e in v:
                walk_arrays(e, p + "[]", acc)


def test_repeated_records_and_scalars(spark, case):
    base, objs = case
    records, scalars = Counter(), Counter()
    for mid, obj in objs:
        acc, seen = [], Counter()
        walk_arrays(obj, "", acc)
        for p, keys, n, nulls, nested in acc:
            seen[p, keys is None] += 1
            if keys is None:
                scalars[mid, p, seen[p, True], n, nulls, nested] += 1
            else:
                records[mid, p, seen[p, False], n, keys] += 1
    got = Counter((r.message_id, r.path, r.ordinal, r.elements, tuple(r.element_keys))
                  for r in row_shapes.repeated_records(spark, base).collect())
    assert got == records
    got = Counter((r.message_id, r.path, r.ordinal, r.elements, r.null_elements, r.nested_arrays)
                  for r in row_shapes.repeated_scalars(spark, base).collect())
    assert got == scalars


def test_values_are_reported_at_any_depth(spark, tmp_path):
    """One message, made up for this test, with a null and arrays below 600 objects."""
    deep = '{"a":' * 600 + '{"n":null,"r":[{"x":1,"m":[{},1]}],"s":[1]}' + "}" * 600
    spark.createDataFrame(
        [("1", "t", {"dataset": "d", "table": "t"}, bytearray(deep.encode()))],
        "message_id string, topic string, attributes map<string,string>, payload binary",
    ).selectExpr("*", "current_timestamp() AS publish_time", "current_timestamp() AS received_at").write.parquet(f"{tmp_path}/messages.parquet")
    below = ".".join("a" * 600)
    assert row_shapes.drop_null_fields(spark, str(tmp_path)).first().null_paths == [f"{below}.n"]
    assert row_shapes.nested_records(spark, str(tmp_path)).count() == 601
    found = row_shapes.repeated_records(spark, str(tmp_path)).first()
    assert (found.path, found.element_keys) == (f"{below}.r", [2])
    assert row_shapes.repeated_scalars(spark, str(tmp_path)).first().path == f"{below}.s"
