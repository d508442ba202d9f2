"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on the passages that set toxic
texts apart and one on ordinary text. Each window of a text (a word with its
blanks) is compressed with both. A window that the toxic dictionary shortens
more than the ordinary one speaks for toxicity; how much, a table learned on
the labelled texts says for each pair of lengths. The strongest windows of a
text give its score.

Windows are single words because one insult in a long harmless text counts: in
longer windows, and in a dictionary of whole toxic texts, it drowns in the rest.
Texts of any length are scored whole, and repeated rows score alike.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm import logistic
from spillway.llm.tables import sampled, utf8

#: Put before each window. It costs the same under both dictionaries and makes
#: every frame a compressed one, so that the length of a short window shows.
LEAD_IN = b"~" * 24
PIECE_SIZES = (4, 5, 6, 7)
STRONGEST = 3
CACHED_WINDOWS = 200_000


def windows(text: bytes | None) -> set[bytes]:
    """The distinct words of a text, A-Z lower-cased, each with a blank on both sides."""
    return {b" " + w + b" " for w in (text or b"").lower().split()}


def pieces(window: bytes) -> set[bytes]:
    return {window[i : i + n] for n in PIECE_SIZES for i in range(max(1, len(window) - n + 1))}


def telling_pieces(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Byte strings far more common in toxic texts than chance allows (by the log-likelihood gain)."""
    least_gain = min(40.0, max(12.0, len(toxic) / 18))
    counts: Counter[bytes] = Counter()
    for window, n in Counter(w for t in toxic for w in windows(t)).items():
        for piece in pieces(window):
            counts[piece] += n
    counts = Counter({p: n for p, n in counts.items() if n >= 4})
    usual: Counter[bytes] = Counter()
    for window, n in Counter(w for t in ordinary for w in windows(t)).items():
        for piece in pieces(window):
            if piece in counts:
                usual[piece] += n
    share = len(toxic) / max(1, len(ordinary))
    found = {}
    for piece, n in counts.items():
        expected = (usual[piece] + 0.5) * share
        if n > 8 * expected:
            found[piece] = n * math.log(n / expected) - (n - expected)
    return {p for p, gain in found.items() if gain > least_gain}


def covered(window: bytes, telling: set[bytes]) -> bytes:
    """The part of a window that telling pieces cover."""
    inside = np.zeros(len(window), bool)
    for n in PIECE_SIZES:
        for i in range(len(window) - n + 1):
            if window[i : i + n] in telling:
                inside[i : i + n] = True
    return np.frombuffer(window, np.uint8)[inside].tobytes()


def train_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=6)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:] or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class Evidence(dict):
    """Log odds of toxicity by window; windows not seen before are compressed on first use."""

    def __init__(self, model: ToxicityModel):
        self.table = model.odds
        self.compress = [
            zstandard.ZstdCompressor(
                level=3,
                dict_data=zstandard.ZstdCompressionDict(data, dict_type=kind),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for data, kind in model.dictionaries
        ]

    def lengths(self, window: bytes) -> tuple[int, int, int]:
        framed = LEAD_IN + window
        toxic, ordinary = self.compress
        return min(len(window), 17), len(toxic(framed)), len(ordinary(framed))

    def __missing__(self, window: bytes) -> float:
        if len(self) >= CACHED_WINDOWS:
            self.clear()
        value = self[window] = self.table.get(self.lengths(window), 0.0)
        return value

    def strongest(self, text: bytes | None) -> list[float]:
        found = heapq.nlargest(STRONGEST, map(self.__getitem__, windows(text)))
        return [max(0.0, x) for x in found] + [0.0] * (STRONGEST - len(found))


@dataclass
class ToxicityModel:
    dictionaries: list[tuple[bytes, int]]
    odds: dict[tuple[int, int, int], float]
    weights: np.ndarray


def _odds(evidence: Evidence, texts: list[bytes], labels: list[int]) -> dict[tuple[int, int, int], float]:
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, labels, strict=True):
        seen[label].update({evidence.lengths(w) for w in windows(text)})
    n = Counter(labels)
    return {
        key: math.log((seen[1][key] + 0.5) / (n[1] + 1)) - math.log((seen[0][key] + 0.5) / (n[0] + 1))
        for key in {*seen[0], *seen[1]}
    }


def fit(texts: Iterable[bytes], labels: Iterable[int], dictionary_bytes: int = 4096) -> ToxicityModel:
    """Learn from labelled texts (1: toxic).

    All of them train the dictionaries, which hold only what many toxic texts
    share; the table of odds and the weights each see every other text.
    """
    texts, labels = list(texts), [int(y) for y in labels]
    toxic, ordinary = ([t for t, y in zip(texts, labels, strict=True) if y == k] for k in (1, 0))
    telling = telling_pieces(toxic, ordinary)
    samples = [b"".join(covered(w, telling) for w in windows(t)) for t in toxic]
    made = [train_dictionary(samples, dictionary_bytes), train_dictionary([b" ".join(t.lower().split()) for t in ordinary], dictionary_bytes)]
    kinds = [
        zstandard.DICT_TYPE_FULLDICT if d.as_bytes()[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
        for d in made
    ]
    model = ToxicityModel([(d.as_bytes(), k) for d, k in zip(made, kinds, strict=True)], {}, np.zeros(STRONGEST + 1))
    if texts:
        by_label = sorted(range(len(texts)), key=labels.__getitem__)
        first, second = by_label[::2], by_label[1::2] or by_label
        model.odds = _odds(Evidence(model), [texts[i] for i in first], [labels[i] for i in first])
        evidence = Evidence(model)
        model.weights = logistic.fit(np.array([evidence.strongest(texts[i]) for i in second]), np.array([labels[i] for i in second]), ridge=0.1)
        model.odds = _odds(evidence, texts, labels)
    return model


def learn(labelled: DataFrame, per_label: int = 4000, longest: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of (doc_id, text, toxic): at most `per_label` texts of each label, in hash order.

    Texts of over `longest` bytes and rows with a null text or label are not learned from.
    """
    usable = labelled.where(F.col("toxic").isin(0, 1) & (F.octet_length("text") <= longest))
    rows = []
    for label in (1, 0):
        chosen = sampled(usable.where(F.col("toxic") == label), "doc_id", per_label)
        texts = chosen.orderBy(F.xxhash64("doc_id"), "text").select(utf8("text").alias("text")).collect()
        rows += [(bytes(r.text), label) for r in texts]
    return fit([t for t, _ in rows], [y for _, y in rows])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic. A null text scores as an empty one."""
    held: list[Evidence] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not held:
            held.append(Evidence(model))
        strongest = np.array([held[0].strongest(t) for t in texts]).reshape(-1, STRONGEST)
        return pd.Series(logistic.probability(model.weights, strongest))

    return score(text.cast("binary"))
