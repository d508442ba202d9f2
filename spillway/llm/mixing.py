"""Mixing sources to target weights.

The share of a source in the mix is its share of all tokens raised to a
temperature exponent and normalised: 1 leaves the sources as they are, 0 gives
each the same weight. The exponent is found by bisection, either for a target
entropy of the weights or so that no source repeats more often than allowed. The
weights are then realised as a schedule: each source runs through its blocks of
documents in a new random order on each pass, until its token budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.tables import settled


def weights(tokens: list[int], exponent: float) -> list[float]:
    """Normalised weights; sources without tokens get none."""
    total = sum(tokens)
    raw = [(n / total) ** exponent if n else 0.0 for n in tokens]
    return [x / sum(raw) for x in raw]


def entropy(shares: list[float]) -> float:
    return -sum(p * math.log(p) for p in shares if p)


def repeats(tokens: list[int], shares: list[float]) -> float:
    """Passes over the source repeated most, when the one repeated least is read once."""
    rates = [w / n for n, w in zip(tokens, shares, strict=True) if n]
    return max(rates) / min(rates)


def bisect(allowed: Callable[[float], bool]) -> float:
    """The smallest exponent in 0..1 that is allowed, where all above an allowed one are too."""
    low, high = 0.0, 1.0
    if allowed(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def temperature(tokens: list[int], max_repeats: float, target_entropy: float | None = None) -> float:
    """The exponent for a target entropy if one is given, raised where needed to keep to `max_repeats`."""
    least = bisect(lambda a: repeats(tokens, weights(tokens, a)) <= max_repeats)
    if target_entropy is None:
        return least
    return max(least, bisect(lambda a: entropy(weights(tokens, a)) <= target_entropy))


def mixed(
    docs: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """The documents as a training mix: a row for each time that a document is read.

    Takes rows with at least doc_id, text and source and returns them with all
    their columns and `mix_pass` (from 0) and `mix_order` (0 to 1); reading by
    `mix_order` meets the target weights all along. Tokens are words between
    white space. The budget, in tokens, defaults to the least that reads every
    source once in full, so no document with words is left out. A source's last,
    partial pass ends with a block that is cut where the budget ends, at most
    one document short.

    Rows without a source form a source of their own, and rows with equal
    doc_id are read together. A source without a single word has no share and
    is left out; an empty table gives an empty mix. The table of sources passes
    through the driver, no other. Columns of the input named like the two new
    ones are replaced.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    narrow = settled(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n")), "token-counts")
    sources = narrow.groupBy("source").agg(F.sum("n").alias("tokens")).where("tokens > 0").collect()
    spark = docs.sparkSession
    plan = []
    if sources:
        tokens = [r.tokens for r in sources]
        shares = weights(tokens, temperature(tokens, max_repeats, target_entropy))
        budget = budget or max(n / w for n, w in zip(tokens, shares, strict=True))
        plan = [(r.source, r.tokens, int(budget * w + 1e-6 * r.tokens), max(1, -(-r.tokens // block_tokens))) for r, w in zip(sources, shares, strict=True)]
    plan = spark.createDataFrame(plan, "mix_source string, tokens long, goal long, n_blocks long")

    def blocks_of(rows: DataFrame) -> DataFrame:
        """Each row with its source's plan and its block, without moving the rows when the plan is small."""
        return rows.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn("mix_block", F.pmod(place, "n_blocks"))

    # every block on every pass, in a new order each time, with the tokens read before it
    before = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64(F.lit(seed), "mix_pass", "mix_block"), "mix_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks_of(narrow)
        .groupBy("mix_source", "mix_block", "tokens", "goal")
        .agg(F.sum("n").alias("size"))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.expr("int((goal - 1) div tokens)"))))
        .withColumn("start", F.col("mix_pass") * F.col("tokens") + F.coalesce(F.sum("size").over(before), F.lit(0)))
        .where("start < goal")
    )
    schedule = settled(blocks.select("mix_source", "mix_block", "mix_pass", "start", "size", "goal"), "mix-blocks")

    # where the budget ends inside a block, documents are read in hash order up to that end
    turn = F.xxhash64(F.lit(seed + 1), "mix_pass", "doc_id")
    cut = schedule.where("start + size > goal").withColumnsRenamed({"mix_source": "cut_source", "mix_block": "cut_block"}).drop("goal")
    so_far = Window.partitionBy("mix_source").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        blocks_of(narrow)
        .join(F.broadcast(cut), F.col("mix_source").eqNullSafe(F.col("cut_source")) & (F.col("mix_block") == F.col("cut_block")))
        .withColumn("turn", turn)
        .withColumn("read", F.sum("n").over(so_far))
        .groupBy("mix_source", "mix_block", "mix_pass")
        .agg(F.max(F.when(F.col("start") + F.col("read") <= F.col("goal"), F.col("turn"))).alias("last"), F.lit(True).alias("is_cut"))
    )
    keys = ("mix_source", "mix_block", "mix_pass")
    slots = schedule.alias("a").join(ends.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left")
    slots = slots.select(
        *(F.col(f"a.{k}").alias(f"slot_{k[4:]}") for k in keys),
        (F.col("start") / F.col("goal")).alias("slot_start"),
        (F.least("size", F.col("goal") - F.col("start")) / F.col("goal")).alias("slot_share"),
        F.when(F.col("is_cut"), F.coalesce("last", F.lit(-(1 << 63)))).otherwise(F.lit((1 << 63) - 1)).alias("slot_last"),
    )
    own = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    placed = blocks_of(docs.select("doc_id", "source", F.struct(*own).alias("row"))).join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("mix_block") == F.col("slot_block")))
    turn = F.xxhash64(F.lit(seed + 1), "slot_pass", "doc_id")
    spot = F.pmod(F.xxhash64(F.lit(seed + 2), "slot_pass", "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return placed.where(turn <= F.col("slot_last")).select(
        "row.*", F.col("slot_pass").alias("mix_pass"), (F.col("slot_start") + F.col("slot_share") * spot).alias("mix_order")
    )
