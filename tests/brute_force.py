"""A plain-Python loader used as a brute-force check of the Spark jobs.

It shares nothing with the Spark plan except the JSON tokenizer rules: one
pass over the rows in memory, a sort for deduplication, ``gzip`` from the
standard library and a recursive schema check.
"""

import base64
import binascii
import datetime as dt
import decimal
import gzip
import json
import re
import zlib
from collections import Counter

import duckdb
from pyspark.sql import types as T

from spillway.sources.log import table_path


class Num(str):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise ValueError("repeated key")
        out[k] = v
    return out


def parse(text):
    dec = json.JSONDecoder(object_pairs_hook=_pairs, parse_int=Num, parse_float=Num,
                           parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    s = text.lstrip(" \t\n\r")
    if not s.startswith("{"):
        return None
    try:
        return dec.raw_decode(s)[0]
    except ValueError:
        return None


def convert(obj):
    out = {}
    for k, v in obj.items():
        if v is None:
            continue
        if isinstance(v, dict):
            out[k] = convert(v)
        elif isinstance(v, list) and v and isinstance(v[0], dict):
            if all(isinstance(e, dict) for e in v):
                out[k] = [convert(e) for e in v]
        else:
            out[k] = v
    return out


def inflate(data):
    if not data:
        return None
    out, rest = b"", data
    while True:
        d = zlib.decompressobj(31)
        try:
            out += d.decompress(rest)
        except zlib.error:
            return None
        if not d.eof:
            return None
        rest = d.unused_data
        if not rest or rest[:2] != b"\x1f\x8b":
            return out


TS = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
B64 = re.compile(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")


def leaf_ok(v, t):
    is_num = isinstance(v, Num)
    is_int = is_num and not any(c in v for c in ".eE")
    is_str = isinstance(v, str) and not is_num
    if isinstance(t, T.LongType):
        txt = v if (is_int or (is_str and re.fullmatch(r"-?\d+", v))) else None
        return txt is not None and -2**63 <= int(txt) < 2**63
    if isinstance(t, T.DoubleType):
        return is_num
    if isinstance(t, T.DecimalType):
        if not (is_num or (is_str and re.fullmatch(r"-?\d+(\.\d+)?", v))):
            return False
        d = decimal.Decimal(v)
        q = d.quantize(decimal.Decimal(1).scaleb(-t.scale))
        return q == d and abs(q) < decimal.Decimal(10) ** (t.precision - t.scale)
    if isinstance(t, T.BooleanType):
        return isinstance(v, bool)
    if isinstance(t, T.StringType):
        return is_str
    if isinstance(t, T.DateType):
        if not (is_str and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v)):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if isinstance(t, T.TimestampType):
        if not (is_str and TS.fullmatch(v)):
            return False
        try:
            dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False
    if isinstance(t, T.BinaryType):
        if not (is_str and B64.fullmatch(v)):
            return False
        try:
            base64.b64decode(v, validate=True)
            return True
        except binascii.Error:
            return False
    raise AssertionError(t)


def check(v, t, found):
    if isinstance(t, T.StructType):
        if not isinstance(v, dict):
            found.add("type_mismatch")
            return
        fields = {f.name: f.dataType for f in t.fields}
        for k, x in v.items():
            if x is None:
                continue
            if k not in fields:
                found.add("unknown_field")
            else:
                check(x, fields[k], found)
    elif isinstance(t, T.ArrayType):
        if not isinstance(v, list):
            found.add("type_mismatch")
            return
        for e in v:
            if e is not None:
                check(e, t.elementType, found)
    elif not leaf_ok(v, t):
        found.add("type_mismatch")


def outcome_counts(base, project="lumen-data-prod"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.sql(f"SELECT message_id, received_at, attributes, payload "
                   f"FROM read_parquet('{table_path(base, 'messages')}')").fetchall()
    tables = {(p, d, t): i for i, p, d, t in con.sql(
        f"SELECT table_id, project, dataset, table_name FROM read_parquet('{table_path(base, 'dest_tables')}')").fetchall()}
    cols = {}
    for i, name, dtype, req, _ in con.sql(
            f"SELECT DISTINCT table_id, column_name, data_type, is_required, position "
            f"FROM read_parquet('{table_path(base, 'dest_columns')}') ORDER BY table_id, position").fetchall():
        cols.setdefault(i, []).append((name, dtype, req))

    kept_index = {}
    for n, (mid, at, attrs, _) in enumerate(rows):
        attrs = attrs or {}
        key = ("u", attrs["uniqueId"]) if attrs.get("uniqueId") is not None else ("m", mid)
        best = kept_index.get(key)
        if best is None or (at, mid) < (rows[best][1], rows[best][0]):
            kept_index[key] = n
    kept = set(kept_index.values())

    counts = Counter()
    for n, (mid, at, attrs, payload) in enumerate(rows):
        payload = bytes(payload)
        a = attrs if attrs is not None else {}
        ds, tn = a.get("dataset"), a.get("table")
        counts[(ds, tn, outcome(n in kept, a, ds, tn, payload, tables, cols, project))] += 1
    return counts


def outcome(is_kept, a, ds, tn, payload, tables, cols, project):
    if not is_kept:
        return "duplicate"
    if ds is None or tn is None:
        return "missing_route"
    if "compression" in a and a["compression"] != "gzip":
        return "unknown_compression"
    if "compression" in a:
        payload = inflate(payload)
        if payload is None:
            return "corrupt_gzip"
    obj = parse(payload.decode("utf-8", "replace"))
    if obj is None:
        return "malformed_json"
    tid = tables.get((project, ds, tn))
    if tid is None:
        return "unknown_table"
    row = convert(obj)
    schema = T.StructType([T.StructField(c, T.DataType.fromDDL(t)) for c, t, _ in cols.get(tid, [])])
    found = set()
    check(row, schema, found)
    for reason in ("unknown_field", "type_mismatch"):
        if reason in found:
            return reason
    if any(req and c not in row for c, _, req in cols.get(tid, [])):
        return "missing_required"
    return "written"
