"""The operators applied to the tables of a corpus, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import decontaminate, language, line_dedup, mixing, neighbours, quality, quality_rules, similarity, substrings, toxicity, warc
from spillway.llm.tables import is_held_out, table


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; `predicted` is 1 from 0.7 on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.where(~is_held_out()).join(labels, "doc_id"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long lines that five or more of them share."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a training run reads the documents, small sources up to twice."""
    mix = mixing.mixed(table(spark, folder, "documents"), max_repeats=2.0)
    return mix.select("doc_id", "source", "mix_pass", "mix_order")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similarity.similar_documents(table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), language.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the site and the languages of a source are the sections."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    scored = quality.document_quality(docs, docs.where(~is_held_out()).join(labels, "doc_id"))
    return scored.withColumn("held_out", is_held_out()).withColumn("keep", F.col("score") >= 0.5)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed archives and read back, with the record it became."""
    archives = warc.write_pages(table(spark, folder, "pages"))
    return warc.read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 400 bytes or more that occur more than once."""
    kept = substrings.drop_repeated_strings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it reads like ordinary text of its language."""
    return quality_rules.document_rules(table(spark, folder, "documents"))
