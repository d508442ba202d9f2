"""Parity outlines never rule out a similar pair, and do rule out long texts that have little in common."""

from __future__ import annotations

import numpy as np

from spillway.llm.similarity import SKETCH_WORDS, _outlines_may_link, all_pairs, parity


def _pair(rng: np.random.Generator, shared: int, only_a: int, only_b: int) -> tuple:
    values = rng.integers(0, 2**63, shared + only_a + only_b, dtype=np.uint64)
    a, b = values[: shared + only_a], np.concatenate([values[:shared], values[shared + only_a :]])
    return len(a), parity(a).tolist(), len(b), parity(b).tolist()


def _kept(spark, pairs: list[tuple]) -> list[bool]:
    rows = spark.createDataFrame(pairs, "a_n long, a_outline array<long>, b_n long, b_outline array<long>")
    return [row[0] for row in rows.select(_outlines_may_link(80)).collect()]


def test_similar_sets_stay_also_where_their_outlines_differ_in_length(spark):
    rng = np.random.default_rng(5)
    pairs = [_pair(rng, shared, shared // 8, shared // 8) for shared in (1, 8, 400, 5000)]
    pairs += [_pair(rng, 1000, 0, 250), _pair(rng, 1000, 250, 0), _pair(rng, 4000, 50, 900)]
    assert {len(a) == len(b) for _, a, _, b in pairs} == {True, False}
    assert all(_kept(spark, pairs))


def test_long_sets_with_a_common_passage_only_are_ruled_out(spark):
    rng = np.random.default_rng(6)
    assert not any(_kept(spark, [_pair(rng, 60, n, m) for n, m in [(1500, 1500), (20000, 20000), (4000, 4150)]]))


def test_long_sets_under_one_token_are_paired_only_where_they_may_link(spark):
    rng = np.random.default_rng(7)
    sets = [rng.integers(0, 2**63, 3000, dtype=np.uint64) for _ in range(6)]
    sets.append(np.concatenate([sets[0][:2900], sets[1][:100]]))
    outlines = [parity(s) for s in sets]
    bits = [tuple(np.bitwise_xor.reduce(o.reshape(-1, SKETCH_WORDS)).tolist()) for o in outlines]
    rows = [(1, i, len(s), b, o.tolist(), i) for i, (s, b, o) in enumerate(zip(sets, bits, outlines, strict=True))]
    words = ", ".join(f"w{i}: long" for i in range(SKETCH_WORDS))
    table = spark.createDataFrame(rows, f"token long, node long, n long, bits struct<{words}>, outline array<long>, root long")
    assert [tuple(r) for r in all_pairs(table, 80).collect()] == [(0, 6)]
