"""Removing lines that many documents share.

Two Bloom filters are built over the keys of all long lines: one holds keys seen
in some document, the other keys seen in a further document. Only lines that the
second filter suspects are shuffled; counting those by their exact keys confirms
the repeats and picks the one document that keeps them. A filter that fills up
sends more lines to that count, never fewer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.batches import SPACES, mix
from spillway.llm.tables import settled, utf8

CHUNK = 4096
HASHES = 2


def line_key(line: bytes) -> bytes:
    """The line without blanks at its ends and with A-Z lower-cased."""
    return line.strip(SPACES).lower()


def long_keys(text: bytes | None, min_chars: int) -> list[bytes]:
    """The distinct keys of a text that have at least `min_chars` code points."""
    keys = set(map(line_key, (text or b"").split(b"\n")))
    return [k for k in keys if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars]


def bit_places(keys: list[bytes], bits: int) -> np.ndarray:
    """For each key its places in a filter of `bits` bits (a power of two)."""
    first = np.fromiter((zlib.crc32(k) | zlib.adler32(k) << 32 for k in keys), np.uint64, len(keys))
    return np.stack([mix(first + np.uint64(i)) & np.uint64(bits - 1) for i in range(HASHES)], axis=1).astype(np.int64)


def _partition_filters(min_chars: int, bits: int):
    """A function from texts to the filters of one partition, in compressed chunks without the empty ones."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for frame in frames:
            for text in frame["text"]:
                places = bit_places(long_keys(text, min_chars), bits)
                again = places[once[places].all(axis=1)]
                twice[again] = True
                once[places] = True
        once, twice = (np.packbits(x).reshape(-1, min(CHUNK, bits // 8)) for x in (once, twice))
        used = np.flatnonzero(once.any(axis=1))
        for at in range(0, len(used), 1000):
            rows = used[at : at + 1000]
            yield pd.DataFrame({"chunk": rows, "once": [zlib.compress(once[i], 1) for i in rows], "twice": [zlib.compress(twice[i], 1) for i in rows]})

    return build


def _merge_filters(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the rows of each chunk, which come one after another, into its filter of repeated keys."""
    chunk, once, twice = None, None, None
    for frame in frames:
        done = []
        for number, a, b in zip(frame["chunk"], frame["once"], frame["twice"], strict=True):
            a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
            if number != chunk:
                if chunk is not None:
                    done.append((chunk, zlib.compress(twice, 1)))
                chunk, once, twice = number, a, b
            else:
                twice, once = twice | b | (once & a), once | a
        yield pd.DataFrame(done, columns=["chunk", "twice"])
    if chunk is not None:
        yield pd.DataFrame([(chunk, zlib.compress(twice, 1))], columns=["chunk", "twice"])


def repeated_filter(docs: DataFrame, min_chars: int, most_bits: int) -> np.ndarray:
    """A Bloom filter, one bit a place, that holds every key found in more than one row of `docs`.

    It has a place for each line that the corpus can hold at most, up to `most_bits`,
    so its size is bounded whatever the input.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(most_bits, 1 << max(15, int(size // (min_chars + 1)).bit_length()))
    parts = docs.select(utf8("text").alias("text")).mapInPandas(_partition_filters(min_chars, bits), "chunk long, once binary, twice binary")
    merged = parts.repartition("chunk").sortWithinPartitions("chunk").mapInPandas(_merge_filters, "chunk long, twice binary")
    chunk = min(CHUNK, bits // 8)
    out = np.zeros((bits // 8 // chunk, chunk), np.uint8)
    for row in merged.toLocalIterator():
        out[row.chunk] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return out.reshape(-1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, most_bits: int = 1 << 28) -> DataFrame:
    """Keep each line that many documents share only in the document of the largest doc_id.

    Takes rows with at least doc_id and text and returns each with all its
    columns, text now holding the remaining lines, and the counts n_lines and
    n_dropped, which replace columns so named. A line counts by its key (see
    `line_key`); keys of at least `min_chars` code points in at least `min_docs`
    rows lose all their lines elsewhere. A null or empty text is one empty line.
    Rows with equal doc_id count each and keep or lose lines alike; a row
    without doc_id counts but loses nothing.
    """
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    docs = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, min_chars, most_bits).tobytes())

    @F.pandas_udf("array<binary>")
    def suspects(texts: pd.Series) -> pd.Series:
        bits = np.frombuffer(shared.value, np.uint8)
        out = []
        for text in texts:
            keys = long_keys(text, min_chars)
            places = bit_places(keys, len(bits) * 8)
            hit = (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).all(axis=1)
            out.append([keys[i] for i in np.flatnonzero(hit)])
        return pd.Series(out)

    @F.pandas_udf("n_lines long, n_dropped long, text binary")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, dropped, strict=True):
            lines = (text or b"").split(b"\n")
            gone = set(keys) if keys is not None else ()
            kept = [x for x in lines if line_key(x) not in gone] if gone else lines
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])

    found = settled(docs.select("doc_id", F.explode(suspects(utf8("text"))).alias("key")), "repeated-lines")
    keeper = found.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    dropped = (
        found.join(keeper, "key")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"))
    )
    cleaned = docs.join(dropped, "doc_id", "left").select("row", without(utf8("text"), "keys").alias("kept"))
    return cleaned.select("row.*", F.col("kept.text").cast("string").alias("text"), "kept.n_lines", "kept.n_dropped")
