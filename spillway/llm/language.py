"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass along its letters; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import sampled

#: For learning, longer words count as several.
LONGEST_LEARNED = 40
CACHED_WORDS = 200_000
#: Texts of so many letters together are scored at once.
SLICE_LETTERS = 500_000
OTHER = 1e-7
START = "▁"


def vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a sentencepiece model; by default the 32k one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(found)


def words(text: str) -> list[str]:
    """The lower-cased words between white space, each behind the mark of a word's start."""
    return [START + word for word in text.lower().split()]


def forward(word: str, pieces: dict[str, float], longest: int) -> list[float]:
    """For each prefix of a word its probability in one language, over all segmentations."""
    sums = [1.0]
    for end in range(1, len(word) + 1):
        total = sums[end - 1] * OTHER
        for start in range(max(0, end - longest), end):
            p = pieces.get(word[start:end])
            if p is not None:
                total += sums[start] * p
        sums.append(total)
    return sums


def expected_counts(counted: dict[str, int], pieces: dict[str, float]) -> Counter[str]:
    """How often each piece is used in one language's words, over all segmentations by their probability."""
    longest = max(map(len, pieces), default=0)
    backwards = {p[::-1]: x for p, x in pieces.items()}
    found: Counter[str] = Counter()
    for word, n in counted.items():
        left = forward(word, pieces, longest)
        right = forward(word[::-1], backwards, longest)
        total = left[-1]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                p = pieces.get(word[start:end])
                if p:
                    found[word[start:end]] += n * left[start] * p * right[len(word) - end] / total
    return found


def learn(docs: DataFrame, per_language: int = 2500, rounds: int = 2, path: str | None = None) -> dict[str, dict[str, float]]:
    """Piece probabilities by language, by expectation maximisation over (doc_id, text, lang).

    It learns from a sample of at most `per_language` documents for each
    language, in hash order. Only piece totals reach the driver, at most the
    vocabulary for each language. Rows without text or language are left out.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    vocab = vocabulary(path)
    model = {lang: dict.fromkeys(vocab, 1 / len(vocab)) for lang in languages}
    spark = docs.sparkSession
    if not languages:
        return model
    sample = None
    for lang in languages:
        part = sampled(docs.where(F.col("lang") == lang), "doc_id", per_language).select("lang", "text")
        sample = part if sample is None else sample.unionAll(part)
    counts = sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''").groupBy("lang", "word").count()
    counts = counts.repartition(spark.sparkContext.defaultParallelism * 2).persist()
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                by_language: dict[str, Counter[str]] = defaultdict(Counter)
                for lang, word, n in zip(frame["lang"], frame["word"], frame["count"], strict=True):
                    word = START + word
                    for i in range(0, len(word), LONGEST_LEARNED):
                        by_language[lang][word[i : i + LONGEST_LEARNED]] += n
                for lang, counted in by_language.items():
                    found = expected_counts(counted, shared.value[lang])
                    yield pd.DataFrame({"lang": lang, "piece": list(found), "n": list(found.values())})

        totals = counts.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        for lang, part in totals.groupby("lang"):
            total = part["n"].sum() + 0.1 * len(vocab)
            seen = dict(zip(part["piece"], part["n"], strict=True))
            model[lang] = {p: (seen.get(p, 0.0) + 0.1) / total for p in vocab}
    counts.unpersist()
    return model


class WordScores:
    """Log probabilities of words by language, over all segmentations; those of recent words are kept."""

    def __init__(self, model: dict[str, dict[str, float]], languages: list[str]):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        pieces = sorted({p for table in model.values() for p in table})
        for n in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == n]
            hashes = self.hashes("".join(own), n)[::n]
            order = np.argsort(hashes)
            chances = np.array([[model[lang][p] for lang in languages] for p in own])
            self.by_length[n] = hashes[order], chances[order]
        self.known: dict[str, int] = {}
        self.table = np.zeros((CACHED_WORDS, len(languages)))

    @staticmethod
    def hashes(letters: str, n: int, before: np.ndarray | None = None) -> np.ndarray:
        """A hash of the n letters from each place on; `before` holds those of one letter fewer."""
        codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        steps = range(n) if before is None else range(n - 1, n)
        out = np.zeros(len(codes), np.uint64) if before is None else before
        for i in steps:
            out = out[: len(codes) - i] * np.uint64(0x9E3779B97F4A7C15) + codes[i:]
            out ^= out >> np.uint64(29)
        return out

    def scored(self, new: list[str]) -> np.ndarray:
        """The forward pass over all words at once, one step for each letter."""
        order = sorted(range(len(new)), key=lambda i: -len(new[i]))
        letters = "".join(new[i] for i in order)
        lengths = np.array([len(new[i]) for i in order])
        starts = np.cumsum(lengths) - lengths
        found, hashes = [], None
        for n in range(1, min(max(self.by_length, default=0), int(lengths[0])) + 1):
            hashes = self.hashes(letters, n, hashes)
            if n in self.by_length:
                known, chances = self.by_length[n]
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found.append((n, np.where(known[at] == hashes, at, -1), chances))
        longest = max(self.by_length, default=1)
        # the sums of the last prefixes, each word and language with its own scale
        sums = np.ones((longest + 1, len(new), self.table.shape[1]))
        scale, out = np.zeros(sums.shape[1:]), np.zeros(sums.shape[1:])
        for end in range(1, int(lengths[0]) + 1):
            n_left = int(np.searchsorted(-lengths, -end, side="right"))
            total = sums[(end - 1) % (longest + 1), :n_left] * OTHER
            for n, at, chances in found:
                if n > end:
                    break
                piece = at[starts[:n_left] + end - n]
                hit = np.flatnonzero(piece >= 0)
                total[hit] += sums[(end - n) % (longest + 1), hit] * chances[piece[hit]]
            sums[end % (longest + 1), :n_left] = total
            if end % 8 == 0:
                factor = 1 / total
                scale[:n_left] -= np.log(factor)
                sums[:, :n_left] *= factor
            done = slice(int(np.searchsorted(-lengths, -end, side="left")), n_left)
            out[done] = np.log(sums[end % (longest + 1), done]) + scale[done]
        back = np.empty_like(out)
        back[order] = out
        return back

    def totals(self, texts: list[str]) -> np.ndarray:
        """For each text with words the sum over them."""
        split = [words(t) for t in texts]
        new = list({w for text in split for w in text if w not in self.known})
        if len(self.known) + len(new) > len(self.table):
            self.known = {}
            new = list({w for text in split for w in text})
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), self.table.shape[1]))
        if new:
            first = len(self.known)
            self.table[first : first + len(new)] = self.scored(new)
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
        sizes = np.array([len(text) for text in split])
        places = np.fromiter((self.known[w] for text in split for w in text), np.int64, int(sizes.sum()))
        return np.add.reduceat(self.table[places], np.cumsum(sizes) - sizes)


def language(model: dict[str, dict[str, float]], text: Column) -> Column:
    """A struct of the most probable language and its probability (all taken as equally frequent).

    A text that is null or has no letter gets `und` with 0, as does any text if no language was
    learned. Texts and words of any length are scored whole; equal texts score alike.
    """
    languages = sorted(model)
    held: list[WordScores] = []

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held.append(WordScores(model, languages))
        rows = [("und", 0.0)] * len(texts)
        spoken = [i for i, t in enumerate(texts) if languages and t is not None and any(map(str.isalpha, t))]
        ends = np.cumsum([len(texts.iloc[i]) for i in spoken]) // SLICE_LETTERS
        for part in np.split(np.array(spoken, np.int64), np.flatnonzero(np.diff(ends)) + 1):
            if len(part):
                totals = held[0].totals([texts.iloc[i] for i in part])
                best = totals.argmax(axis=1)
                scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
                for i, k, score in zip(part, best, scores, strict=True):
                    rows[i] = languages[k], float(score)
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return identify(text)
