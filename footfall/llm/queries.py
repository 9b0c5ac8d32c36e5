"""Queries that run each operator on a directory of tables with its production parameters.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding, label), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, language, mixing, toxicity
from footfall.llm.embedding_dedup import embedding_classes
from footfall.llm.line_dedup import dedup_lines
from footfall.llm.passages import remove_passages
from footfall.llm.repeats import remove_repeats
from footfall.llm.simhash import cluster_near_duplicates

# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split excluded from training. Null ids are held out."""
    return (F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % 5 == 0).alias(
        "held_out"
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words used from each document."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, sf_dir, "documents"))
    return mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    ).usage()


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the vectors within each label at cosine similarity >= 0.98 and keep the first of each cluster."""
    return embedding_classes(read_table(spark, sf_dir, "embeddings"))


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near duplicates of earlier passages."""
    deduped = remove_passages(read_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        F.size("removed_spans").cast("long").alias("n_passages"),
        "n_removed",
        "text",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matching benchmark items for each document."""
    docs, benchmark = (
        read_table(spark, sf_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_run_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate an earlier run and span at least three lines or 50 words."""
    deduped = dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("removed_runs").cast("long").alias("n_runs"),
        "text",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a toxicity lexicon from the training split of the labels and score every document."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out(), "score", "predicted"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on the training split and predict the language of every document and its spans."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out()))
    )
    spans = F.transform(
        "lang_spans", lambda span: F.concat_ws(":", span.lang, span.start, span.end)
    )
    return predictions.select(
        "doc_id",
        held_out(),
        "lang_pred",
        "score",
        F.array_join(spans, ",").alias("spans"),
    )


def exact_repeat_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return the SHA-256 of the remaining bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
