"""Nearest neighbours by counting collisions on single projections.

Every vector is projected on random lines, and each line keeps its vectors sorted.
Around a query's own place on each line a window grows step by step; a vector that
lies in enough of the windows is a candidate, and once there are enough of them
their inner products are computed exactly. Vectors of different lengths are lifted
by one dimension first, so that the largest inner product is the nearest point.

The vectors are split into blocks that are indexed side by side; each query is
answered by every block, and the best of all blocks win.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, on average; ranks within one fit 16 bits.
BLOCK = 8192


class Index:
    """Sorted projections of a block of vectors, and each vector's rank on every line."""

    def __init__(self, vectors: np.ndarray, longest: float, lines: int, seed: int):
        self.vectors = vectors
        self.longest = longest
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        places = np.column_stack([vectors, lift]) @ self.directions
        order = np.argsort(places, axis=0, kind="stable")
        self.places = np.take_along_axis(places, order, axis=0).T.copy()
        ranks = np.empty(places.shape, np.uint16)
        np.put_along_axis(ranks, order, np.arange(len(vectors), dtype=np.uint16)[:, None], axis=0)
        self.ranks = ranks.T.copy()
        self.scratch = np.empty_like(self.ranks), np.empty(self.ranks.shape, bool)

    def candidates(self, query: np.ndarray, enough: int, threshold: float = 0.7, width: float = 0.6, growth: float = 1.25) -> np.ndarray:
        """Vectors that share at least `threshold` of the windows, which grow until `enough` do."""
        n, lines = len(self.vectors), len(self.places)
        if n <= enough:
            return np.arange(n)
        at = np.append(query * (self.longest / np.sqrt(query @ query)), 0) @ self.directions
        half = width * self.longest
        offset, inside = self.scratch
        while True:
            ends = np.array([p.searchsorted((a - half, a + half)) for p, a in zip(self.places, at, strict=True)], np.uint16)
            # ranks below a window wrap around to large numbers, so one comparison tests both of its ends
            np.less(np.subtract(self.ranks, ends[:, :1], out=offset), ends[:, 1:] - ends[:, :1], out=inside)
            found = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= math.ceil(threshold * lines))
            if len(found) >= enough:
                return found
            half *= growth

    def best(self, query: np.ndarray, ids: np.ndarray, found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the `k` best of the vectors found, ties to the smaller id."""
        if len(found) > k:
            rough = self.vectors.take(found, axis=0) @ query
            # equal vectors may differ in the last places of a matrix product, never by this much
            slack = 1e-9 * self.longest * np.sqrt(query @ query)
            found = found[rough >= np.partition(rough, -k)[-k] - slack]
        scores = (self.vectors[found] * query).sum(axis=1)
        first = np.lexsort((ids[found], -scores))[:k]
        return ids[found][first], scores[first]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, lines: int = 48, share: float = 0.25, seed: int = 11
) -> DataFrame:
    """The `k` vectors of largest inner product with each query, itself left out.

    Takes (vec_id, embedding) twice and returns query_id, rank (from 1), vec_id
    and score, ties to the smaller vec_id. Vectors that are null, all zero or
    hold null or non-finite parts take no part. Each query is answered from the
    vectors with as many parts as it has; one that finds fewer than `k` gets all.
    Each block verifies at least `share` of its vectors, which sets the recall.
    Rows that repeat a vec_id are vectors of their own. At most 255 `lines`.
    """

    def usable(rows: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        # the alias makes a column of its own, where both tables come from one source
        return rows.select(F.col("vec_id").alias("vec_id"), x.alias("x"), F.size(x).alias("parts")).where(F.col("x").isNotNull() & fine)

    vectors, queries = usable(vectors), usable(queries)
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    schema = "query_id long, vec_id long, score double"

    def blocks() -> Column:
        return F.ceil(F.count("*") / BLOCK)

    # one row for each number of parts that both tables have
    shapes = vectors.groupBy("parts").agg(blocks().alias("n_blocks"), F.max(length).alias("longest"))
    shapes = F.broadcast(shapes.join(queries.groupBy("parts").agg(blocks().alias("n_groups")), "parts"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def one_of(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n))

    vectors = vectors.join(shapes, "parts").select("vec_id", "x", "parts", "longest", one_of("n_blocks").alias("block"), every("n_groups").alias("group"))
    queries = queries.join(shapes, "parts").select("vec_id", "x", "parts", every("n_blocks").alias("block"), one_of("n_groups").alias("group"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        ids, index = block["vec_id"].to_numpy(), Index(np.stack(block["x"]), block["longest"].iloc[0], lines, seed)
        enough = max(10 * k, int(share * len(ids)))
        rows = []
        for number, query in zip(asked["vec_id"], asked["x"], strict=True):
            found = index.candidates(query, enough)
            rows.append(index.best(query, ids, found[ids[found] != number], k))
        return pd.DataFrame({
            "query_id": np.repeat(asked["vec_id"].to_numpy(), [len(near) for near, _ in rows]),
            "vec_id": np.concatenate([near for near, _ in rows]),
            "score": np.concatenate([scores for _, scores in rows]),
        })

    by = ("parts", "block", "group")
    found = vectors.groupBy(*by).cogroup(queries.groupBy(*by)).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
