import random
from collections import Counter

import pytest

from footfall.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    sort_in_corpus_order,
    random_text,
    with_edge_case_rows,
)


def reference_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in sort_in_corpus_order(rows):
        lines = text.split("\n") if text else []
        non_blank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for i in range(len(non_blank_lines) - min_lines + 1):
            line_nos, run = zip(*non_blank_lines[i : i + min_lines])
            if run in seen:
                removed |= set(range(line_nos[0], line_nos[-1] + 1))
            seen.add(run)
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            "extra",
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("min_lines, gram_lines", [(3, 2), (1, 1), (6, 2)])
def test_line_dedup_matches_reference(spark, min_lines, gram_lines):
    rng = random.Random(11)
    lines = ["a", "b", " a\r", "c", "é", "", "\t", "d", "e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(80)]
    texts += [
        *["one\ntwo\n\nthree"] * 300,
        "same\n" * 50,
        "\n".join(str(i % 9_000) for i in range(20_000)),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    result = dedup_lines(make_documents_df(spark, rows), min_lines, gram_lines)
    assert collect_row_counts(
        result, "doc_id", "text", "n_lines", "n_removed", "doc"
    ) == reference_line_dedup(rows, min_lines)


def test_removes_entire_duplicate_run_and_keeps_runs_below_min_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "new\na\nb\n\nc\nd\nend"), (3, "a\nb\nother")]
    result = dedup_lines(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["a\nb\nc\nd", "new\nend", "a\nb\nother"]
    assert [list(map(tuple, row.removed_runs)) for row in result] == [[], [(1, 6)], []]


def test_removes_one_or_two_duplicate_lines_with_at_least_fifty_words(spark):
    rng = random.Random(26)
    long_line = random_text(rng, 50).replace(" ", "\t", 3)
    first_line = random_text(rng, 30)
    second_line = random_text(rng, 20)
    short_line = random_text(rng, 49).replace(" ", "  ")
    texts = [
        f"{long_line}\n{short_line}\nx\n{first_line}\n{second_line}",
        f"a\n {long_line}\r\nb",
        f"{first_line}\n\n{second_line}\nc",
    ]
    texts += [short_line, first_line, long_line]
    result = (
        dedup_lines(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        texts[0],
        "a\nb",
        "c",
        short_line,
        first_line,
        "",
    ]


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
