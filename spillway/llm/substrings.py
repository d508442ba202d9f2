"""Removing long byte strings that occur more than once, with suffix arrays.

A string of `length` bytes is keyed by the smallest hash of the shorter strings in
it, so equal strings have equal keys wherever they stand. Passages whose key occurs
once cannot repeat and stay where they are. The others are gathered by key, equal ones
folded into one, and each batch of them gets a suffix array with its common-prefix
lengths. A stack scan over these finds the maximal repeats: intervals of suffixes with a
long common prefix whose preceding bytes are not all the same. All occurrences of each
are reported.

A string that a large part of a corpus shares, in ever new surroundings, gives its key
more passages than one task can hold. The strings of such passages are counted one by one
instead, by hash, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import bitmap
from spillway.llm.batches import mix
from spillway.llm.tables import settled, utf8

BASE = 0x9E3779B97F4A7C15
#: Bytes of passages compared at once; keys with more are counted string by string.
BATCH = 1_000_000
#: Strings hashed into one frame.
STRINGS = 100_000
_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))
_tables: dict[str, np.ndarray] = {}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    table = _tables.get(name)
    if table is None or len(table) < n:
        table = np.full(1 << max(16, n.bit_length()), base, np.uint64)
        table[0] = 1
        table = _tables[name] = np.multiply.accumulate(table)
    return table[:n]


def passages(text: bytes | None, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings of `length` bytes have the same key: keys, first and last starts.

    The fourth array has each key as often as its `gram` bytes stand in the text.
    """
    n = len(text or b"")
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * _powers("up", BASE, n), out=sums[1:])
    grams = mix((sums[gram:] - sums[:-gram]) * _powers("down", pow(BASE, -1, 1 << 64), n - gram + 1))
    width = length - gram + 1
    padded = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    padded[: len(grams)] = grams
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    keys = np.minimum(behind[: n - length + 1], ahead[width - 1 : n - gram + 1])
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    known = np.unique(keys[first])
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return keys[first], first, np.append(first[1:], len(keys)) - 1, grams[known[at] == grams]


def suffix_array(data: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes and the common prefix of each with the one before, where no two share over `longest` values.

    Sorting doubles the compared prefix in each round.
    """
    n = len(data)
    ranks = [data.astype(np.int64)]
    size = 1
    while True:
        rank = ranks[-1]
        after = np.zeros(n, np.int64)
        after[: n - size] = rank[size:] + 1
        both = rank * (int(rank.max()) + 2) + after
        order = np.argsort(both)
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate(([0], both[order][1:] != both[order][:-1])))
        ranks.append(new)
        size *= 2
        if size > longest or new.max() == n - 1:
            break
    common = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        fits = np.maximum(a, b) + (1 << level) <= n
        same = fits & (ranks[level][np.where(fits, a, 0)] == ranks[level][np.where(fits, b, 0)])
        step = same.astype(np.int64) << level
        a, b = a + step, b + step
        common[1:] += step
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
    return order, common


def maximal_repeats(data: np.ndarray, before: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all starts of each maximal repeat of at least `length` bytes.

    Values over 255 separate texts and occur once each. `before` numbers what precedes each byte; a number of its own marks a start that nothing precedes.
    """
    separators = np.flatnonzero(data > 255)
    order, common = suffix_array(data, int(np.diff(separators, prepend=-1, append=len(data)).max()))
    left = before[order]
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    # stretches of long common prefixes; where all have the same byte before them, no repeat is maximal
    long = np.concatenate((common >= length, [False]))
    starts, ends = np.flatnonzero(long[1:] & ~long[:-1]), np.flatnonzero(long[:-1] & ~long[1:])
    for low, high in zip(starts.tolist(), ends.tolist(), strict=True):
        if changes[high] == changes[low]:
            continue
        stack: list[tuple[int, int]] = []
        for at, value in enumerate([*common[low + 1 : high + 1].tolist(), 0], low + 1):
            first = at - 1
            while stack and stack[-1][0] > value:
                size, first = stack.pop()
                if changes[at - 1] > changes[first]:
                    yield size, order[first:at]
            if value and (not stack or stack[-1][0] < value):
                stack.append((value, first))


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text the merged spans of all repeats of at least `length` bytes, in it or in any of the others."""
    counts: dict[bytes, int] = {}
    for text in texts:
        counts[text] = counts.get(text, 0) + 1
    unique = list(counts)
    # separators are all different, so no repeat reaches across texts
    sizes = np.array([len(t) + 1 for t in unique])
    data = np.frombuffer(b"\0".join(unique) + b"\0", np.uint8).astype(np.int64)
    ends = np.cumsum(sizes) - 1
    data[ends] = 256 + np.arange(len(unique))
    reach = np.zeros(len(data), np.int64)
    for size, starts in maximal_repeats(data, np.concatenate(([-1], data[:-1])), length):
        reach[starts] = np.maximum(reach[starts], size)
    covered = np.maximum.accumulate(np.arange(len(data)) + reach) > np.arange(len(data))
    spans = {}
    for text, end in zip(unique, ends.tolist(), strict=True):
        inside = np.concatenate(([False], covered[end - len(text) : end] | (counts[text] > 1 and len(text) >= length), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
        spans[text] = list(zip(edges[::2], edges[1::2], strict=True))
    return [spans[t] for t in texts]


def drop_repeated_strings(docs: DataFrame, length: int = 400, gram: int = 160) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that starts anywhere else too.

    Takes (doc_id, text); texts count as UTF-8 bytes, a null text as empty.
    Overlaps count, and so do repeats within one text; matches never cross
    texts. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans
    (runs removed) and kept, the remaining bytes. Rows that repeat as a whole
    lose all their text if it is long enough. Other columns are not read.
    Passages are told apart by 64-bit hashes before they are compared.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    @F.pandas_udf("array<long>")
    def keys_of(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t, length, gram)[3].view(np.int64) for t in texts])

    keys = docs.select(F.explode(keys_of(utf8("text"))).alias("hash")).groupBy("hash").count().where("count > 1")
    repeated = spark.sparkContext.broadcast(bitmap.build(keys))

    @F.pandas_udf("array<struct<key:long,start:int,passage:binary>>")
    def suspects(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found, first, last, _ = passages(text, length, gram)
            hits = np.flatnonzero(bitmap.contains(repeated.value, found)) if len(found) else []
            out.append([{"key": int(found[i].view(np.int64)), "start": int(first[i]), "passage": text[first[i] : last[i] + length]} for i in hits])
        return pd.Series(out)

    @F.pandas_udf("boolean")
    def is_crowded(keys: pd.Series) -> pd.Series:
        return pd.Series(bitmap.contains(crowded.value, keys.to_numpy()))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None

        def found() -> pd.DataFrame:
            # where every passage of a key has a copy, all are repeats from end to end
            mixed = {key for key, _, _, n, _ in held if n == 1}
            spans = [(*x[:3], 0, len(x[4])) for x in held if x[0] not in mixed]
            others = [x for x in held if x[0] in mixed]
            if others:
                texts, copied = [x[4] for x in others], [x[3] > 1 for x in others]
                for x, whole, own in zip(others, copied, repeated_spans(texts, length), strict=True):
                    spans += [(*x[:3], a, b) for a, b in ([(0, len(x[4]))] if whole else own)]
            return pd.DataFrame(spans, columns=["key", "mark", "shares", "first", "last"])

        for frame in frames:
            for key, mark, shares, n, passage in zip(*(frame[c] for c in ("key", "mark", "shares", "n", "passage")), strict=True):
                if size > BATCH and key != last:
                    yield found()
                    held, size = [], 0
                held.append((key, mark, shares, n, passage))
                size, last = size + len(passage), key
        if held:
            yield found()

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def hashed() -> pd.DataFrame:
            sizes = [len(x[3]) for x in held]
            columns = {c: np.repeat(np.array([x[i] for x in held], np.int64), sizes) for i, c in enumerate(("key", "mark", "n"))}
            digests = b"".join(blake2b(x[4][i : i + length], digest_size=8).digest() for x in held for i in x[3])
            return pd.DataFrame(columns | {"at": np.concatenate([np.array(x[3], np.int32) for x in held]), "string": np.frombuffer(digests, np.int64)})

        for frame in frames:
            for key, mark, n, passage in zip(*(frame[c] for c in ("key", "mark", "n", "passage")), strict=True):
                ends = len(passage) - length + 1
                for at in range(0, ends, STRINGS):
                    held.append((key, mark, n, range(at, min(at + STRINGS, ends)), passage))
                    size += len(held[-1][3])
                    if size >= STRINGS:
                        yield hashed()
                        held, size = [], 0
        if held:
            yield hashed()

    @F.pandas_udf("array<struct<first:int,last:int>>")
    def around(sizes: pd.Series, alone: pd.Series) -> pd.Series:
        out = []
        for size, own in zip(sizes, alone, strict=True):
            repeats = np.ones(size - length + 1, bool)
            if own is not None:
                repeats[own] = False
            edges = np.flatnonzero(np.diff(np.concatenate(([False], repeats, [False])).astype(np.int8))).tolist()
            out.append([{"first": a, "last": b - 1 + length} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        return pd.Series(out)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            text, kept, at, runs = text or b"", [], 0, 0
            for span in sorted((x["first"], x["last"]) for x in own) if own is not None else ():
                if span[0] > at or not runs:
                    kept.append(text[at : span[0]])
                    runs += 1
                at = max(at, span[1])
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select("row", F.explode(suspects(utf8("text"))).alias("s")).select("row", "s.*", F.xxhash64("s.passage").alias("mark"))
    rows = settled(rows, "passages")
    sizes = rows.groupBy(F.col("key").alias("hash")).agg(F.sum(F.octet_length("passage")).alias("size"))
    crowded = spark.sparkContext.broadcast(bitmap.build(sizes.where(F.col("size") > BATCH)))

    # `shares` has a bit for each of 64 shares of the rows that hold the passage, so its spans find their way back to many tasks
    share = F.pmod("row", F.lit(64)).cast("int")
    distinct = rows.groupBy("key", "mark", "passage").agg(F.count("*").alias("n"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), share)).alias("shares"))
    few, many = distinct.where(~is_crowded("key")), distinct.where(is_crowded("key"))

    compared = few.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "key long, mark long, shares long, first int, last int")
    counted = many.select("key", "mark", "n", "passage").mapInPandas(strings, "key long, mark long, n long, at int, string long")
    once = counted.groupBy("key", "string").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"), F.min("at").alias("at")).where("n = 1")
    alone = once.groupBy("key", "mark").agg(F.collect_list("at").alias("alone"))
    many = many.select("key", "mark", "shares", F.octet_length("passage").alias("size")).join(alone, ["key", "mark"], "left")
    many = many.select("key", "mark", "shares", F.explode(around("size", "alone")).alias("s")).select("key", "mark", "shares", "s.*")

    found = compared.unionByName(many).withColumn("share", F.explode(F.expr("filter(sequence(0, 63), i -> (shiftright(shares, i) & 1L) = 1L)")))
    spans = rows.select("row", "start", "key", "mark", share.alias("share")).join(found, ["key", "mark", "share"])
    spans = spans.select("row", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")).alias("span"))
    spans = spans.groupBy("row").agg(F.collect_set("span").alias("spans"))
    cleaned = docs.join(spans, "row", "left").select("doc_id", without(utf8("text"), "spans").alias("s"))
    return cleaned.select("doc_id", "s.*")
