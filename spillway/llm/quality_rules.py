"""Quality rules for documents: counts, fixed limits, and distance from a language's usual text.

Ordinary text of one language has a stable share of capitals, digits, signs and
blanks, and of its most common words. Each document's two histograms are compared
with those of all documents of its language by the Jensen-Shannon distance (0 for
equal ones, 1 for ones without anything in common). Menus, shouting, word lists
and text of another language than stated lie far off. Short texts have rough
histograms, so each comparison needs a least length.

Everything is a built-in column expression. Texts are read twice, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import settled

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Character classes, each counted among the characters that the ones before it leave.
CLASSES = {"lower": "[a-z]+", "blank": BLANKS, "upper": "[A-Z]+", "beyond_ascii": r"[^\x00-\x7F]+", "digit": "[0-9]+", "stop": "[.,;:?'\"()-]+"}
WINDOW = 5
#: References of up to so many languages are sent to every task; more are joined by shuffling the counts.
MOST_LANGUAGES = 10_000


def words_of(text: Column) -> Column:
    """The words of a text, split at blanks; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def following(items: str) -> Column:
    """The list from its second entry on."""
    return F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words: how many words lie in a window of five words that occurs twice or more.

    Takes the column `hashes`. Each step is a column of its own, so that it is evaluated once.
    """
    last = F.size("hashes") - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.struct(F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]).alias("h"), i.alias("at"))
    rows = rows.withColumn("windows", F.sort_array(F.transform(starts, window)))
    # equal windows are neighbours in the sorted list
    pairs = F.zip_with("windows", following("windows"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    rows = rows.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    covered = F.zip_with("places", following("places"), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda t, n: t + n)
    return rows.withColumn("n_repeat_words", total).drop("windows", "places")


def divergence(p: Column, q: Column) -> Column:
    """One entry's part of the Jensen-Shannon divergence, in bits."""
    half = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / half)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)) / 2


def common_words(docs: DataFrame, least_share: float) -> DataFrame:
    """Per language the words that make up at least `least_share` of its text (so at most 1 / least_share words), with their shares."""
    counts = docs.select("lang", F.explode(word_hashes(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    totals = docs.select(F.col("lang").alias("l"), F.size(words_of(F.col("text"))).alias("n")).groupBy("l").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    frequent = counts.where("n > 1").join(totals, F.col("lang").eqNullSafe(F.col("l"))).where(share >= least_share)
    return frequent.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", share.alias("share")))).alias("common"))


def measured(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Every document's counts, its character classes and how often it has each common word of its language."""
    rows = docs.join(common.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left").drop("l")
    rows = rows.withColumn("rest", F.coalesce("text", F.lit(""))).withColumn("n_chars", F.char_length("rest"))
    lines = F.filter(F.split("rest", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({"lines": lines, "hashes": word_hashes(F.col("text"))})
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    rows = rows.withColumns({
        "n_words": F.size("hashes").cast("long"),
        "common_counts": F.transform("common.word", lambda w: F.size("hashes") - F.size(F.array_remove("hashes", w))),
    }).drop("common")
    rows = with_repeated_words(rows).drop("hashes")
    for name, pattern in CLASSES.items():
        rows = rows.withColumn("less", F.regexp_replace("rest", pattern, ""))
        rows = rows.withColumn(name, F.char_length("rest") - F.char_length("less")).drop("rest").withColumnRenamed("less", "rest")
    rows = rows.withColumns({"other": F.char_length("rest"), "n_symbols": F.char_length(F.regexp_replace("rest", SYMBOLS, "")).cast("long")})
    return rows.select(
        "doc_id", "lang", "n_words", (F.col("n_chars") - F.col("blank")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*[F.col(c).cast("long") for c in (*CLASSES, "other")]).alias("classes"), "common_counts",
    )


def total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda t, x: t + x)


def shares(counts: Column, of: Column) -> Column:
    """Counts as shares of a total."""
    return F.transform(counts, lambda n: n / F.greatest(F.lit(1), of))


def distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two lists of shares, 0 to 1."""
    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(p, q, divergence))))


def with_rest(p: Column) -> Column:
    """A list of shares with one entry more: what they leave of the whole."""
    return F.concat(p, F.array(F.greatest(F.lit(0.0), 1 - total(p))))


def document_rules(docs: DataFrame, least_share: float = 0.005, least_words: int = 10, most_repeated_percent: int = 20,
                   compared_from: int = 50, most_char_distance: float = 0.3, most_word_distance: float = 0.35) -> DataFrame:
    """One row per document with its counts, its distances from its language and whether to keep it.

    `base_failed` marks documents of fewer than `least_words` words or with more than
    `most_repeated_percent` of their words in repeated windows. Of the others, `kept` leaves out
    those of `compared_from` words or more that lie further from their language's character
    classes or common words than the given distances.

    Takes rows with at least doc_id, text and lang; other columns are ignored. A null text has
    no words and fails. Documents without a language are compared with each other, and so are
    repeated rows, which each give a row. Texts of any length are read whole. An empty table
    gives no rows.
    """
    docs = docs.select("doc_id", "text", "lang")
    common = settled(common_words(docs, least_share), "common-words")
    rows = settled(measured(docs, common), "document-counts")
    sums = [F.sum(F.col("classes")[i]) for i in range(len(CLASSES) + 1)]
    usual = rows.groupBy(F.col("lang").alias("l")).agg(F.array(*sums).alias("usual"))
    usual = usual.join(common.withColumnRenamed("lang", "m"), F.col("l").eqNullSafe(F.col("m")), "left").drop("m")
    rows = rows.join(F.broadcast(usual) if usual.limit(MOST_LANGUAGES + 1).count() <= MOST_LANGUAGES else usual, F.col("lang").eqNullSafe(F.col("l")))
    count = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda t, n: t + n)
    rows = rows.withColumns({
        "char_distance": distance(shares(F.col("classes"), count("classes")), shares(F.col("usual"), count("usual"))),
        "word_distance": F.coalesce(distance(with_rest(shares(F.col("common_counts"), F.col("n_words"))), with_rest(F.col("common.share"))), F.lit(0.0)),
        "base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")),
    })
    far = (F.col("n_words") >= compared_from) & ((F.col("char_distance") > most_char_distance) | (F.col("word_distance") > most_word_distance))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "char_distance", "word_distance", "base_failed", (~F.col("base_failed") & ~far).alias("kept"),
    )
