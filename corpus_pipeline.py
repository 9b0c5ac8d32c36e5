"""Five-stage pipeline that builds a training mix from raw documents using the ``footfall.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import language, mixing
from footfall.llm.decontamination import decontaminate
from footfall.llm.line_dedup import dedup_lines
from footfall.llm.queries import SOURCE_WEIGHTS, held_out, read_table
from footfall.llm.simhash import drop_near_duplicates
from footfall.session import stored_step

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text does not match any language in the labelled training data.

    Texts that are null, empty or contain no letters are dropped, as is every row if none has a ``lang``.
    Nulls in other columns are ignored and duplicate rows are treated identically. Extra columns are
    dropped, and empty input returns an empty DataFrame.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language_score(
        docs, language.train_language_model(docs.filter(~held_out()))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents reduced to whitespace.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are kept, null ids sort last, and
    duplicate rows are treated identically. Extra columns are dropped, and empty input returns an empty DataFrame.
    """
    is_modified = F.col("n_removed") > 0
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    deduplicated = deduplicated.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
    return deduplicated.select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Null ids sort last, duplicate rows collapse to one, and texts with no words form a single cluster.
    Extra columns are dropped, and empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Matching uses only the text, so null texts are kept and duplicate rows are treated identically.
    Extra columns are dropped, and empty input returns an empty DataFrame.
    """
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build the training mix as document chunks with their text, to be read in ``slot``, ``position`` order.

    Null is treated as a regular source, texts with no words are never selected, and duplicate rows count
    separately. Extra columns are dropped, and empty input returns an empty DataFrame.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    ).texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""

    @stored_step
    def corpus_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    @stored_step
    def corpus_mix(docs: DataFrame) -> DataFrame:
        *cleaning_stages, (_, mixing_stage) = STAGES
        for _, stage in cleaning_stages:
            docs = corpus_stage(docs, stage)
        return mixing_stage(spark, docs, sf_dir)

    return corpus_mix(read_table(spark, sf_dir, "documents"))
