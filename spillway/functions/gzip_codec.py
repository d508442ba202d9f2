"""Gzip inflation for message payloads.

Spark has no gunzip expression, so inflation runs as an Arrow UDF on the
executors. Only rows marked as gzip reach it; plain rows are passed as nulls and
cost nothing. A few hundred payloads at a time are held as Python objects.

Rules for a gzip payload:

* every complete member is inflated and the contents are joined in order;
* bytes after the last complete member are ignored unless they begin another
  member (the two magic bytes), in which case the payload is truncated;
* an empty payload, a payload that is not gzip, a truncated member or a member
  failing its CRC or length check makes the payload corrupt;
* inflation stops as soon as the output would exceed ``max_bytes``, so a
  decompression bomb never materialises in memory.
"""

from __future__ import annotations

import sys
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Executors run these helpers without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_MAGIC = b"\x1f\x8b"

STATUS_OK = "ok"
STATUS_CORRUPT = "corrupt_gzip"
STATUS_TOO_LARGE = "payload_too_large"

INFLATE_RESULT = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("members", T.IntegerType()),
        T.StructField("trailing", T.BooleanType()),
    ]
)


CHUNK_BYTES = 1 << 20
#: Payloads whose content a task holds as Python objects at once.
PAYLOADS_AT_ONCE = 256


def inflate_members(data: bytes, max_bytes: int | None = None) -> tuple[str, bytes | None, int, bool]:
    """Inflate all gzip members of ``data``.

    Returns ``(status, body, members, trailing)``; ``body`` is None unless the
    status is ok.
    """
    if not data or not data.startswith(GZIP_MAGIC):
        return STATUS_CORRUPT, None, 0, False
    out = bytearray()
    size = members = 0
    rest = data
    while True:
        inflater = zlib.decompressobj(31)
        try:
            while not inflater.eof:
                chunk = inflater.decompress(rest, CHUNK_BYTES)
                rest = inflater.unconsumed_tail
                if not chunk and not rest and not inflater.eof:
                    return STATUS_CORRUPT, None, members, False
                size += len(chunk)
                # content over the limit is read to its end, since it may prove corrupt, but not held
                if max_bytes is None or size <= max_bytes:
                    out += chunk
        except zlib.error:
            return STATUS_CORRUPT, None, members, False
        members += 1
        rest = inflater.unused_data
        if not rest or not rest.startswith(GZIP_MAGIC):
            if max_bytes is not None and size > max_bytes:
                return STATUS_TOO_LARGE, None, members, bool(rest)
            return STATUS_OK, bytes(out), members, bool(rest)


def inflate_udf(max_bytes: int | None = None):
    """An Arrow UDF mapping gzip payload bytes (or null) to ``INFLATE_RESULT``."""

    def _inflate(payloads: pa.Array) -> pa.Array:
        done = []
        for start in range(0, max(len(payloads), 1), PAYLOADS_AT_ONCE):
            rows = [(None, None, None, None) if data is None else inflate_members(data, max_bytes)
                    for data in payloads.slice(start, PAYLOADS_AT_ONCE).to_pylist()]
            status, body, members, trailing = zip(*rows) if rows else ((), (), (), ())
            done.append(pa.StructArray.from_arrays(
                [pa.array(status, pa.string()), pa.array(body, pa.binary()), pa.array(members, pa.int32()),
                 pa.array(trailing, pa.bool_())], INFLATE_RESULT.names))
        return pa.concat_arrays(done)

    return F.arrow_udf(_inflate, INFLATE_RESULT).asNondeterministic()


def inflate(payload: Column, max_bytes: int | None = None) -> Column:
    return inflate_udf(max_bytes)(payload)
