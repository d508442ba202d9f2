"""Joining documents whose sets of word shingles are alike (n-gram Jaccard join).

If two sets are similar enough, then under any order of all shingles each has one
of the other's among its first few (its prefix). Prefixes are taken under two
different orders, both with very common shingles last; a pair must meet in both
before its texts are compared, and parity sketches must not rule it out.
Equal sets count as one node. Large groups of near copies are linked through
leaders first, and only documents still apart are paired with each other, so no
group is ever written out as all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm import bitmap
from spillway.llm.batches import SPACE_SEPARATED, gram_hashes, mix, slices, word_hashes
from spillway.llm.components import components, shortened
from spillway.llm.tables import in_small_batches, settled, utf8

#: Shingles count as common from so many rows in so many neighbouring ones.
COMMON_IN_BATCH, BATCH_ROWS = 2, 1000
MOST_COMMON = 200_000
#: With so many partners a row or fewer, all pairs that are left are compared without further leaders.
FEW_PARTNERS = 16
#: 64-bit words of a short parity sketch.
SKETCH_WORDS = 8


def shingle_sets(texts: list[bytes | None], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    for a, b in slices(texts):
        words, first = word_hashes(texts[a:b], SPACE_SEPARATED)
        grams = gram_hashes(words, size)
        for start, end in zip(first[:-1], first[1:], strict=True):
            n = end - start
            yield np.unique(grams[start : end - size + 1]) if n >= size else gram_hashes(words[start:end], n) if n else grams[:0]


def prefix(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], order: int, percent: int) -> np.ndarray:
    """The first shingles under the given order, as many as needed to meet every set that is similar enough.

    Shingles known to be common come after the others, the more common the later.
    """
    n = len(shingles)
    if not n:
        return shingles
    rank = mix(shingles + np.uint64(order)) >> np.uint64(6)
    known, level = common
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        rank |= np.where(known[at] == shingles, level[at], 0).astype(np.uint64) << np.uint64(58)
    count = n - -(-percent * n // 100) + 1
    return shingles[np.argpartition(rank, count - 1)[:count]] if count < n else shingles


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bit string in which each shingle flips one bit; its length is a power of two, one bit or more a shingle.

    Two sets differ in at least as many shingles as their strings differ in bits.
    A string whose halves are combined by exclusive or is the set's string of half the length.
    """
    bits = max(SKETCH_WORDS * 64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else SKETCH_WORDS * 64
    places = np.bincount((mix(shingles + np.uint64(3)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def node_of(shingles: np.ndarray) -> np.int64:
    """A hash of the whole set: equal sets are one node."""
    total = np.add.reduce(mix(shingles + np.uint64(1)), keepdims=True, dtype=np.uint64)
    return mix(total + np.uint64(len(shingles))).view(np.int64)[0]


def _common_in_batches(size: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BATCH_ROWS):
                sets = list(shingle_sets(list(frame["text"][start : start + BATCH_ROWS]), size))
                values, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= COMMON_IN_BATCH
                yield pd.DataFrame({"hash": values[often].view(np.int64), "n": counts[often]})

    return count


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents share, sorted, and the binary logarithm of how many do.

    They only set the order of prefixes, never the result.
    """
    counted = docs.select(utf8("text").alias("text")).mapInPandas(_common_in_batches(size), "hash long, n long")
    top = counted.groupBy("hash").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "hash").limit(MOST_COMMON)
    top = top.toArrow()
    known = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    return known[order], np.log2(top["n"].to_numpy()).astype(np.uint8)[order]


def _may_link(percent: int) -> Column:
    """Whether sizes and parity sketches (a_n, a_bits, b_n, b_bits) leave room for enough similarity."""
    apart = sum(F.bit_count(F.col(f"a_bits.w{i}").bitwiseXOR(F.col(f"b_bits.w{i}"))) for i in range(SKETCH_WORDS))
    return (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & (
        apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)
    )


def _outlines_may_link(percent: int) -> Column:
    """The same by parity sketches as long as the sets (a_outline, b_outline), which tell long texts apart too."""
    words = F.least(F.size("a_outline"), F.size("b_outline"))

    def cut(x: str) -> Column:
        halves = F.slice(x, F.lit(1), words), F.slice(x, words + 1, words)
        return F.when(F.size(x) > words, F.zip_with(*halves, lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(x))

    differing = F.zip_with(cut("a_outline"), cut("b_outline"), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    apart = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    # sets that one halving does not bring to one length (only where `percent` is under 50) are left to the texts
    return (F.greatest(F.size("a_outline"), F.size("b_outline")) > 2 * words) | (apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent))


def side(name: str) -> list[Column]:
    return [F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits")]


def all_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes with a token in common that are in different components and may link.

    Takes (token, node, n, bits, outline, root). Long texts all look alike in short
    sketches, so outlines are compared too before a pair is written anywhere.
    """
    a, b = (rows.select("token", *side(x), F.col("root").alias(f"{x}_root"), F.col("outline").alias(f"{x}_outline")) for x in "ab")
    pairs = a.join(b, "token").where("a_root < b_root").where(_may_link(percent)).where(_outlines_may_link(percent))
    return pairs.select("a", "b").distinct()


@in_small_batches
def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Takes (doc_id, text). Two documents link when their sets of `size`-word
    shingles share at least `percent` hundredths of their union. Words are
    what white space separates, A-Z lower-cased. Returns one row per input
    row: doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. A null text or one without words has no shingles and links with
    nothing. Rows with the same doc_id are looked at one by one. Other columns
    are not read. Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    common = spark.sparkContext.broadcast(common_shingles(docs, size))
    words = [f"w{i}" for i in range(SKETCH_WORDS)]

    @F.pandas_udf("n long, node long, tokens array<long>, outline array<long>, " + ", ".join(f"{w} long" for w in words))
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for shingles in shingle_sets(list(texts), size):
            outline = parity(shingles)
            short = np.bitwise_xor.reduce(outline.reshape(-1, SKETCH_WORDS))
            rows.append((len(shingles), node_of(shingles), prefix(shingles, common.value, 1, percent).view(np.int64), outline, *short))
        return pd.DataFrame(rows, columns=["n", "node", "tokens", "outline", *words])

    bits = F.struct(*words).alias("bits")
    sketches = settled(docs.select("doc_id", sketch(utf8("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    marks = sketches.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *(F.min(x).alias(x) for x in ["n", "outline", *words]))
    marks = settled(marks.select("doc_id", "node", "n", "outline", bits), "marks")

    # tokens that several nodes have; where just two rows have one, these are the pair
    met = sketches.select(F.explode("tokens").alias("token"), "node").groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("rows"))
    met = settled(met.where("a != b"), "met")

    def with_marks(pairs: DataFrame, *names: str) -> DataFrame:
        for x in names:
            pairs = pairs.join(marks.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), F.col("bits").alias(f"{x}_bits")), x)
        return pairs

    couples = settled(with_marks(met.where("rows = 2").select("a", "b").distinct(), "a", "b").where(_may_link(percent)).select("a", "b"), "couples")
    busy = met.where("rows > 2").select(F.col("token").alias("hash"))
    filled = spark.sparkContext.broadcast(bitmap.build(busy))

    @F.pandas_udf("array<long>")
    def busy_only(tokens: pd.Series) -> pd.Series:
        joined = np.concatenate([*tokens, np.zeros(0, np.int64)])
        keep = bitmap.contains(filled.value, joined)
        ends = np.cumsum([len(t) for t in tokens])
        return pd.Series([joined[end - len(t) : end][keep[end - len(t) : end]] for t, end in zip(tokens, ends, strict=True)])

    rows = sketches.select("node", F.explode(busy_only("tokens")).alias("token"))
    rows = settled(rows.join(busy.withColumnRenamed("hash", "token"), "token", "left_semi").distinct(), "busy")
    # a shared passage puts the same nodes under many tokens, and one of these tokens is enough
    alike = rows.groupBy("token").agg(F.bit_xor("node").alias("nodes"), F.count("*").alias("n")).groupBy("nodes", "n").agg(F.min("token").alias("token"))
    crowds = settled(rows.join(alike.select("token"), "token", "left_semi").join(marks.select("node", "n", "bits"), "node"), "crowds")

    # only nodes that some other may link with are looked at further
    others = crowds.select(F.col("token").alias("t"), *side("b"))
    crowds = crowds.select("token", *side("a")).join(others, (F.col("token") == F.col("t")) & (F.col("a") != F.col("b")) & _may_link(percent), "left_semi")
    crowds = settled(crowds.select("token", F.col("a").alias("node"), F.col("a_n").alias("n"), F.col("a_bits").alias("bits")), "crowds")

    def texts_of(pairs: DataFrame) -> DataFrame:
        """One text of each node of the pairs, with its prefix under the second order."""
        wanted = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
        wanted = settled(marks.join(wanted, "node", "left_semi").select("doc_id", "node", F.xxhash64("doc_id").alias("hash")), "wanted")
        near = spark.sparkContext.broadcast(bitmap.build(wanted))

        # one function for both steps: each Python function of a stage has workers of its own, and their memory
        @F.pandas_udf("own long, tokens array<long>")
        def second_order(texts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
            """Node and prefix of each text that may be wanted; no tokens for the others."""
            rows = [(0, None)] * len(texts)
            may_be_wanted = np.flatnonzero(bitmap.contains(near.value, hashes.to_numpy()))
            for i, x in zip(may_be_wanted, shingle_sets([texts.iloc[i] for i in may_be_wanted], size), strict=True):
                rows[i] = node_of(x), prefix(x, common.value, 2, percent).view(np.int64)
            return pd.DataFrame(rows, columns=["own", "tokens"])

        texts = docs.select("doc_id", "text", second_order(utf8("text"), F.xxhash64("doc_id")).alias("s")).where("s.tokens is not null")
        texts = texts.join(wanted, "doc_id").where("node = s.own")
        return settled(texts.select("text", "node", "s.tokens").dropDuplicates(["node"]), "near-texts")

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series, a_text: pd.Series, b_text: pd.Series) -> pd.Series:
        unique = {**dict(zip(a, a_text, strict=True)), **dict(zip(b, b_text, strict=True))}
        sets = dict(zip(unique, shingle_sets(list(unique.values()), size), strict=True))
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = sets[x], sets[y]
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose outlines leave room for it, that meet under the second order too and whose texts are similar enough."""
        for x in "ab":
            pairs = pairs.join(marks.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), F.col("outline").alias(f"{x}_outline")), x)
        pairs = settled(pairs.where(_outlines_may_link(percent)).select("a", "b"), "pairs")
        texts = texts_of(pairs)
        for x in "ab":
            pairs = pairs.join(texts.select(F.col("node").alias(x), utf8("text").alias(f"{x}_text"), F.col("tokens").alias(f"{x}_tokens")), x)
        return pairs.where(F.arrays_overlap("a_tokens", "b_tokens")).where(linked("a", "b", "a_text", "b_text")).select("a", "b")

    def apart(rows: DataFrame, roots: DataFrame) -> DataFrame:
        """The rows of tokens whose nodes are in more than one component, each with its component."""
        rows = rows.select("token", "node", "n", "bits").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = rows.groupBy("token").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("token")
        return settled(rows.join(split, "token", "left_semi"), "apart")

    def to_compare(rows: DataFrame) -> tuple[float, int]:
        """How many pairs of nodes in different components all tokens together hold, and how many rows."""
        sizes = rows.groupBy("token", "root").agg(F.count("*").cast("double").alias("n"))
        sizes = sizes.groupBy("token").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("own"))
        pairs, n = sizes.agg(F.sum(F.col("all") * F.col("all") - F.col("own")), F.sum("all")).first()
        return (pairs or 0) / 2, n or 0

    def with_leaders(rows: DataFrame, turn: int) -> DataFrame:
        """Each node with two nodes of each of its tokens, others in each turn."""
        first = [F.min(F.struct(F.xxhash64("node", F.lit(2 * turn + i)), "node", "n", "bits", "root")) for i in (0, 1)]
        leaders = rows.groupBy("token").agg(F.array(*first).alias("leaders")).select("token", F.explode("leaders").alias("leader"))
        leader = leaders.select("token", "leader.*").select("token", *side("b"), F.col("root").alias("b_root"))
        pairs = rows.select("token", *side("a"), F.col("root").alias("a_root")).join(leader, "token")
        return pairs.where("a_root != b_root").where(_may_link(percent)).select("a", "b").distinct()

    pairs = couples.unionAll(with_leaders(crowds.withColumn("root", F.col("node")), 0))
    links, rest, before, turn = None, crowds, float("inf"), 0
    while True:
        found = settled(verified(pairs), "found")
        links = settled(shortened(found if links is None else links.unionAll(found)), "links")
        rest = apart(rest, links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        left, rows_left = to_compare(rest)
        if left <= FEW_PARTNERS * rows_left or left > 0.8 * before:
            break
        before, turn = left, turn + 1
        pairs = with_leaders(rest, turn)
    rest = settled(rest.join(marks.select("node", "outline"), "node"), "outlined")
    roots = components(links.unionAll(settled(verified(all_pairs(rest, percent)), "found")))
    grouped = sketches.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )
