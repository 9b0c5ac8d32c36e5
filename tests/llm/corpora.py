"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "key",
    "found",
    "value",
    "start",
    "end",
    "spans",
    "n_rows",
    "first",
    "score",
    "n_removed",
    "row",
)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ßa".split()
)


def words(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words, leaving the start and end of the text unchanged."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(8, len(tokens) - 8)
        tokens[index : index + 1] = rng.choice(
            [[], words(rng, 1), [tokens[index], *words(rng, 1)]]
        )
    return " ".join(tokens)


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add null, empty and blank texts, a duplicate row, one id with two texts, and null and negative ids."""
    first_text, second_text = rows[0][1], rows[1][1]
    edge_cases = [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "😀 é\x00"),
        (9005, first_text),
        (9005, second_text),
    ]
    return [
        *rows,
        *edge_cases,
        rows[2],
        (None, first_text),
        (None, None),
        (-5, "short"),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns that collide with the operators' internal ones."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def sort_in_corpus_order(rows: list[tuple]) -> list[tuple]:
    """Deduplicate the documents and sort them by id (nulls last), breaking ties by text hash."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            signed(xxh64_intdigest((row[1] or "").encode(), 42)),
        )

    return sorted(set(rows), key=sort_key)


def reference_component_ids(ids: list, has_edge) -> list:
    """Return the smallest non-null id in each index's connected component, using BFS over ``has_edge(i, j)``."""
    component_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        for node in component:
            component_ids[node] = min(
                (ids[index] for index in component if ids[index] is not None),
                default=None,
            )
    return component_ids


def collect_row_counts(df: DataFrame, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
