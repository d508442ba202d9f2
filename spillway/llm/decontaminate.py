"""Finding benchmark passages in documents by winnowing.

Every run of words is fingerprinted by its smallest k-gram hash in each sliding
window, so that two texts sharing `span` consecutive words share a fingerprint.
Documents keep only fingerprints that the benchmark may have (a bitmap of bounded
size tells), these are joined with the benchmark's, and each pair so found is
extended word by word to the exact windows it shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm import bitmap
from spillway.llm.batches import ALNUM_SEPARATED, gram_hashes, slices, word_hashes
from spillway.llm.tables import in_small_batches, settled, utf8

#: Words in a fingerprinted k-gram; spans shorter than this are fingerprinted whole.
GRAM = 8


def fingerprints(words: np.ndarray, span: int) -> np.ndarray:
    """The distinct winnowed k-gram hashes: one at least from every `span` consecutive words."""
    grams = gram_hashes(words, min(GRAM, span))
    width = span - min(GRAM, span) + 1
    if len(grams) > width > 1:
        grams = np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1)
    elif len(grams) and width > 1:
        grams = grams.min(keepdims=True)
    return np.unique(grams)


def _matches(words: np.ndarray, items: list[np.ndarray], span: int) -> tuple[int, list[int]]:
    """How many of a document's words lie in windows of the items, and which items have such windows."""
    hit, found = np.zeros(len(words) + 1, np.int64), []
    grams: dict[int, np.ndarray] = {}
    for number, item in enumerate(items):
        size = min(span, len(item))
        if not size or size > len(words):
            continue
        if size not in grams:
            grams[size] = gram_hashes(words, size)
        known = gram_hashes(item, size)
        order = np.argsort(known, kind="stable")
        at = np.minimum(np.searchsorted(known[order], grams[size]), len(known) - 1)
        starts = np.flatnonzero(known[order][at] == grams[size])
        theirs = order[at[starts]]
        same = np.ones(len(starts), bool)
        for i in range(size):
            same &= words[starts + i] == item[theirs + i]
        starts = starts[same]
        if len(starts):
            found.append(number)
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + size, -1)
    return int((np.cumsum(hit[:-1]) > 0).sum()), found


@in_small_batches
def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Words of documents that lie in a window of `span` consecutive words of a benchmark item.

    Takes (doc_id, text) and (item_id, text); words are runs of letters, digits
    and non-ASCII characters, A-Z lower-cased. An item of fewer words is one
    window. Returns one row per document row: doc_id, n_words, n_hit and items,
    the ids (as sorted distinct strings) of items with a window in it. Null or
    empty texts have no words and match nothing. An item without an id marks
    words but is not listed. Other columns are not read.
    """

    @F.pandas_udf("size int, hashes array<long>")
    def item_prints(texts: pd.Series) -> pd.DataFrame:
        words, first = word_hashes(list(texts), ALNUM_SEPARATED)
        parts = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        return pd.DataFrame({
            "size": [min(span, len(w)) for w in parts],
            "hashes": [fingerprints(w, min(span, len(w))).view(np.int64) if len(w) else [] for w in parts],
        })

    items = benchmark.select("item_id", F.col("text").alias("item_text")).where(F.col("item_text").isNotNull())
    prints = settled(
        items.withColumn("prints", item_prints(utf8("item_text"))).select("item_id", "item_text", "prints.size", F.explode("prints.hashes").alias("hash")),
        "benchmark-prints",
    )
    sizes = sorted(r["size"] for r in prints.select("size").distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(bitmap.build(prints))

    @F.pandas_udf("n_words long, hashes array<long>")
    def doc_prints(texts: pd.Series) -> pd.DataFrame:
        counts, hashes = [], []
        texts = list(texts)
        for a, b in slices(texts):
            words, first = word_hashes(texts[a:b], ALNUM_SEPARATED)
            for start, end in zip(first[:-1], first[1:], strict=True):
                own = words[start:end]
                found = [x[bitmap.contains(known.value, x)] for x in (fingerprints(own, s) for s in sizes if s <= len(own))]
                counts.append(end - start)
                hashes.append(np.concatenate(found).view(np.int64) if found else [])
        return pd.DataFrame({"n_words": counts, "hashes": hashes})

    @F.pandas_udf("n_hit long, items array<string>")
    def extended(texts: pd.Series, names: pd.Series, item_texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ids, others in zip(texts, names, item_texts, strict=True):
            if text is None or others is None or not len(others):
                rows.append((0, []))
                continue
            words, first = word_hashes([text, *others], ALNUM_SEPARATED)
            parts = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            n_hit, found = _matches(parts[0], parts[1:], span)
            rows.append((n_hit, sorted({ids[i] for i in found if ids[i] is not None}, key=lambda x: x.encode())))
        return pd.DataFrame(rows, columns=["n_hit", "items"])

    scanned = docs.select("doc_id", "text", doc_prints(utf8("text")).alias("prints"))
    scanned = settled(
        scanned.select(
            "doc_id",
            F.col("prints.n_words").alias("n_words"),
            F.col("prints.hashes").alias("hashes"),
            F.when(F.size("prints.hashes") > 0, F.col("text")).alias("text"),
        ),
        "suspected-leaks",
    )
    pairs = scanned.select("doc_id", F.explode("hashes").alias("hash")).join(prints, "hash").select("doc_id", "item_id", "item_text").distinct()
    near = pairs.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("item_id").cast("string").alias("id"), F.col("item_text").cast("binary").alias("text"))).alias("near"))
    checked = scanned.join(near, "doc_id", "left").select("doc_id", "n_words", extended(utf8("text"), "near.id", "near.text").alias("found"))
    return checked.select("doc_id", "n_words", "found.n_hit", "found.items")
