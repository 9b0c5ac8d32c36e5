import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_longest_matches,
    mark_contamination,
)
from footfall.llm.suffix_arrays import build_suffix_array
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_hits(text, items):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions |= set(range(i, i + n))
                item_ids |= {item_id} - {None}
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(8)
    items = [(item_id, random_text(rng, 30)) for item_id in range(8)]
    edge_cases = [
        (20, "Two Words"),
        (21, ""),
        (22, None),
        (23, "?!"),
        (24, "la " * 12),
        (None, "no id here"),
    ]
    return [*items, *edge_cases, (10, items[0][1]), items[1]]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(9)

    def slice_item(item_index, start, end):
        return " ".join(items[item_index][1].split()[start:end])

    passages = [
        slice_item(0, 0, 30),
        slice_item(1, 5, 15).title(),
        slice_item(2, 5, 14),
        slice_item(3, 0, 12).replace(" ", ",_\n"),
        "la " * 500,
    ]
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}"
        for passage in passages
    ]
    texts += [
        slice_item(4, 0, 5),
        slice_item(4, 5, 10),
        "two-words",
        "two",
        "No id here.",
    ]
    texts += [
        f"{random_text(rng, 9_000)} {slice_item(5, 20, 30)}",
        f"{slice_item(6, 25, 30)} {slice_item(7, 0, 5)}",
    ]
    return with_edge_case_rows(list(enumerate(texts)))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffix_array_is_sorted(values):
    tokens = [*values, 0]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in suffix_array]
    assert (
        suffixes == sorted(suffixes)
        and sorted(suffix_array) == np.flatnonzero(tokens).tolist()
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_contamination_hits_match_reference(spark, rows, items, block_bytes):
    result = mark_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        hit_positions = [
            pos for span in row.hit_spans for pos in range(span.start, span.end)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == reference_contamination_hits(row.text, items) and row.n_hit == len(
            hit_positions
        )


def test_drops_only_contaminated_documents(spark, rows, items):
    clean_rows = [
        row for row in rows if not reference_contamination_hits(row[1], items)[1]
    ]
    assert collect_row_counts(
        decontaminate(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    ) == collect_row_counts(make_documents_df(spark, clean_rows))


def test_finds_longest_match_and_position_for_each_suffix(spark):
    rng = random.Random(10)
    doc_texts, item_texts = (
        [" ".join(rng.choices("abc", k=size)) for _ in range(6)] for size in (60, 15)
    )
    docs_df = make_documents_df(spark, list(enumerate(doc_texts)))
    benchmark_df = make_benchmark_df(spark, list(enumerate(item_texts)))
    matches = find_longest_matches(docs_df, benchmark_df).collect()
    assert len(matches) == 6 * 15
    for row in matches:
        suffix = item_texts[row.item_id].split()[row.item_word :]
        assert (
            doc_texts[row.doc_id].split()[row.start : row.start + row.length]
            == suffix[: row.length]
        )
        assert row.length == len(suffix) or not any(
            " ".join(suffix[: row.length + 1]) in text for text in doc_texts
        )


def test_empty_inputs_produce_no_hits(spark, rows, items):
    assert mark_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, items)
    ).isEmpty()
    assert decontaminate(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).count() == len(rows)
