"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm import definitions, queries
from footfall.llm.passages import remove_passages
from footfall.session import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_row_counts, random_text
from tests.llm.test_repeats import reference_repeat_removal
from tests.llm.test_simhash import reference_simhash

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(sample_tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.embedding_near_dedup,
            definitions.EMBEDDING_CLASSES_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.benchmark_contamination,
            definitions.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
        pytest.param(
            queries.line_run_dedup, definitions.LINE_RUN_DEDUP_SQL, id="lines"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        connection.register(name, pq.read_table(f"{sample_tables}/{name}.parquet"))
    result = query(spark, sample_tables)
    expected = connection.sql(sql)
    assert result.columns == expected.columns and collect_row_counts(result) == Counter(
        expected.fetchall()
    )


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, sample_tables, sample):
    fingerprints = dict(
        queries.simhash_near_dedup(spark, sample_tables)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert fingerprints == {
        doc_id: f"{reference_simhash(row['text']):016x}"
        for doc_id, row in sample.items()
    }


def test_exact_repeat_dedup_returns_sha256_of_deduplicated_text(
    spark, sample_tables, sample
):
    reference_rows = reference_repeat_removal(
        [(doc_id, row["text"]) for doc_id, row in sample.items()], 100
    )
    expected = Counter(
        (*fields, sha256(deduped_text).hexdigest())
        for *fields, deduped_text, _ in reference_rows
    )
    assert (
        collect_row_counts(queries.exact_repeat_dedup(spark, sample_tables)) == expected
    )


def test_passage_removal_has_high_recall_on_exact_duplicates(
    spark, sample_tables, sample
):
    docs_df = queries.read_table(spark, sample_tables, "documents")
    removed_spans = dict(
        remove_passages(docs_df).select("doc_id", "removed_spans").collect()
    )
    seen, removal_counts = set(), Counter()
    for doc_id in sorted(sample):
        word_matches = list(
            re.finditer(rb"\S+", sample[doc_id]["text"].encode().lower())
        )
        words, duplicate_positions = [match[0] for match in word_matches], set()
        for i in range(len(word_matches) - 49):
            if (window_hash := hash(tuple(words[i : i + 50]))) in seen:
                duplicate_positions.update(range(i, i + 50))
            seen.add(window_hash)
        removal_counts.update(
            any(
                start <= word_matches[i].start() < end
                for start, end in removed_spans[doc_id]
            )
            for i in duplicate_positions
        )
    assert removal_counts[True] > 1_000 * removal_counts[False]


def test_language_accuracy_on_held_out_documents(spark, sample_tables, sample):
    rows = queries.language_predictions(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    """Use sf0.1 because the smaller samples have too few held-out toxic documents for reliable metrics."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = collect_row_counts(
        held_out_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(19)
    lines = "\n".join(random_text(rng, 8) for _ in range(3))
    long_text = random_text(rng, 30_000)
    item_text = random_text(rng, 12)
    texts = {
        1: lines,
        2: lines,
        3: f"{lines}\n{random_text(rng, 20)}",
        4: long_text,
        5: long_text.replace(" ", "  ", 5),
        6: None,
    }
    texts |= {
        7: "",
        8: "12 34",
        9: f"{random_text(rng, 20)} {item_text}",
        10: random_text(rng, 20),
        None: random_text(rng, 20),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "xx",
            None if doc_id == 1 else "web",
            None,
        )
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[9]], DOCUMENTS_SCHEMA)
    spark.createDataFrame([(1, item_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    expected_ids_by_stage = [
        [1, 2, 3, 4, 5, 9, 10, 10],
        [1, 3, 4, 5, 9, 10, 10],
        [1, 3, 4, 9, 10],
        [1, 3, 4, 10],
    ]
    schema = docs_df.dtypes
    conflicting_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_columns), str(tmp_path)),
            "stage",
        )
        assert docs_df.dtypes == schema and collect_row_counts(
            docs_df, "doc_id"
        ) == Counter((doc_id,) for doc_id in [*expected_ids, None])
    deduped_text = texts[3].removeprefix(f"{lines}\n")
    assert tuple(docs_df.filter("doc_id = 3").select("text", "n_chars").first()) == (
        deduped_text,
        len(deduped_text),
    )

    pieces = corpus_pipeline.STAGES[-1][1](
        spark, docs_df.withColumns(conflicting_columns), str(tmp_path)
    ).collect()
    assert (
        sum(len(re.findall(r"\S+", piece.text)) for piece in pieces)
        == 24 + 20 + 30_000 + 20 + 20
    )
    assert [piece.text for piece in pieces if piece.doc_id == 1] == [lines] * 3


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
