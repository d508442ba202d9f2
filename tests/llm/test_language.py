"""Language identification: the forward pass against a listing of all segmentations. All words are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from spillway.llm.language import OTHER, START, WordScores, language

MODEL = {
    "x": {START: 0.1, START + "ab": 0.2, "a": 0.1, "b": 0.05, "abc": 0.2, "bc": 0.1, "cab": 0.05, "ß": 0.01},
    "y": {START: 0.1, START + "ab": 0.01, "a": 0.2, "b": 0.2, "abc": 0.01, "bc": 0.02, "cab": 0.3, "ß": 0.2},
}


def listed(word, table):
    """The sum over all segmentations; a single letter may also stand without being a piece."""
    if not word:
        return 1.0
    total = OTHER * listed(word[1:], table)
    return total + sum(p * listed(word[len(piece):], table) for piece, p in table.items() if word.startswith(piece))


def test_all_segmentations_count():
    rng = random.Random(2)
    words = list({START + "".join(rng.choices("abcß\U0001f600", k=rng.randint(0, 11))) for _ in range(300)})
    scores = WordScores(MODEL, ["x", "y"]).scored(words)
    for word, got in zip(words, scores, strict=True):
        assert got == pytest.approx([math.log(listed(word, MODEL[lang])) for lang in ("x", "y")])


def test_very_long_words_are_scored_whole():
    scorer = WordScores(MODEL, ["x", "y"])
    short, long = scorer.scored([START + "ab" + "cab" * 200, START + "ab" + "cab" * 2000])
    assert short[1] > short[0] and long[1] > long[0]
    assert (long / short).round() == pytest.approx([10, 10])
    assert all(map(math.isfinite, [*scorer.scored([START + "z" * 5000])[0]]))


def test_texts_of_every_kind(spark):
    texts = [None, "", " 12 !", "ab abc abc", "CAB cab\ncab", "ab abc abc", "cab" * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: (r.l.lang_pred, r.l.score) for r in df.select("i", language(MODEL, F.col("text")).alias("l")).collect()}
    assert [got[i][0] for i in range(7)] == ["und", "und", "und", "x", "y", "x", "y"]
    assert got[3] == got[5] and all(0 <= score <= 1 for _, score in got.values())
    assert df.select(language({}, F.col("text")).alias("l")).where("l.lang_pred != 'und'").isEmpty()
