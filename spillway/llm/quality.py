"""Document quality from the text and from where it was found.

A classifier scores the text alone. Labelled documents also tell how good a site
and each of its sections are; these rates are posteriors under a beta prior whose
strength is estimated from how much groups differ, so a site with few labels stays
near the whole corpus and a section with few stays near its site. The text's
evidence and the section's posterior add up in log odds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm import logistic
from spillway.llm.batches import SPACE_SEPARATED, word_hashes
from spillway.llm.tables import sampled, utf8

CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?#$%&*|<>{}[]=+_~^@\\/", b"\n")


def features(texts: list[bytes | None]) -> np.ndarray:
    """Length, repetition, word length and character classes of each text; zeros for one without words."""
    out = np.zeros((len(texts), 5 + 2 * len(CLASSES)))
    for i, text in enumerate(texts):
        hashes, _ = word_hashes([text], SPACE_SEPARATED)
        n = len(hashes)
        if not n:
            continue
        seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
        pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
        classes = [seen[np.frombuffer(c, np.uint8)].sum() for c in CLASSES]
        repeated = (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0.0
        lines = text.split(b"\n")
        out[i] = [
            np.log(n), len(np.unique(pairs)) / max(1, n - 1), repeated, len(text) / n / 10, len(set(lines)) / len(lines),
            *classes, *(np.log(c + 1e-3) for c in classes),
        ]
    return out


def learn_text(labelled: DataFrame, n: int = 12_000, longest: int = 20_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and spread of the features and the weights, from at most `n` rows (doc_id, text, quality) in hash order."""
    usable = labelled.where(F.col("quality").isin(0, 1) & (F.octet_length("text") <= longest))
    rows = sampled(usable, "doc_id", n).orderBy(F.xxhash64("doc_id")).select(utf8("text").alias("text"), "quality").collect()
    x = features([bytes(r.text) for r in rows])
    y = np.array([r.quality for r in rows], float)
    if not len(rows):
        return np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    return mean, spread, logistic.fit((x - mean) / spread, y)


def _strength(groups: DataFrame, prior: Column) -> float:
    """Labels that the prior is worth: few where groups differ much, many where chance explains their differences."""
    p, n = prior, F.col("n")
    row = groups.agg(
        F.sum((F.col("good") - n * p) ** 2 - n * p * (1 - p)).alias("excess"), F.sum(n * (n - 1) * p * (1 - p)).alias("room")
    ).first()
    share = min(0.5, max(1e-3, (row.excess or 0.0) / row.room)) if row.room else 1e-3
    return 1 / share - 1


def site_rates(labelled: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good documents by (site, section), and over all; from rows (site, section, quality)."""
    labelled = labelled.where(F.col("quality").isin(0, 1))
    sections = labelled.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("quality").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    worth = _strength(sites, F.lit(overall))
    sites = sites.select(F.col("site").alias("of"), ((F.col("good") + worth * overall) / (F.col("n") + worth)).alias("site_rate"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    worth = _strength(sections, F.col("site_rate"))
    rate = (F.col("good") + worth * F.col("site_rate")) / (F.col("n") + worth)
    return sections.select("site", "section", "site_rate", rate.alias("section_rate")), overall


def document_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Probability that each document is good.

    Takes (doc_id, text, site, section) and labelled rows of the same columns
    with quality (0 or 1). Returns one row per document: doc_id, text_score,
    site_rate, section_rate and score. An unknown section counts as its site,
    an unknown site as the whole corpus; null is a site or section like any
    other. Null and empty texts are scored as texts without words.
    """
    mean, spread, weights = learn_text(labelled)
    rates, overall = site_rates(labelled)

    @F.pandas_udf("double")
    def text_score(texts: pd.Series) -> pd.Series:
        return pd.Series(logistic.probability(weights, (features(list(texts)) - mean) / spread))

    scored = docs.select("doc_id", "site", "section", text_score(utf8("text")).alias("text_score"))
    sections = rates.select(F.col("site").alias("s1"), F.col("section").alias("s2"), "section_rate")
    sites = rates.select(F.col("site").alias("s3"), "site_rate").distinct()
    scored = scored.join(sections, F.col("site").eqNullSafe(F.col("s1")) & F.col("section").eqNullSafe(F.col("s2")), "left")
    scored = scored.join(sites, F.col("site").eqNullSafe(F.col("s3")), "left")
    site_rate = F.coalesce("site_rate", F.lit(overall))
    section_rate = F.coalesce("section_rate", site_rate)

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    bounded = F.greatest(F.least("text_score", F.lit(1 - 1e-9)), F.lit(1e-9))
    total = odds(bounded) + odds(section_rate) - odds(F.lit(overall))
    return scored.select("doc_id", "text_score", site_rate.alias("site_rate"), section_rate.alias("section_rate"), (1 / (1 + F.exp(-total))).alias("score"))
