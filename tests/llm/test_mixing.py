import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    golden_ratio_stride,
    mix_sources,
    assign_cyclic_weights,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_row_counts, random_text

RECIPE = MixConfig(block_words=16)


def build_mix_plan(docs, config=RECIPE):
    sizes_df = compute_document_sizes(docs)
    return mix_sources(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)), config)


def reference_mix_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sources if source not in capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sources
            if source not in capped
            and words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sources
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    doc_counts = {"Z": 2, "a": 120, "b": 30, "c": 14, "é": 5, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "void"),
        (901, "", "a"),
        (None, " x\x0by\n\nz\xa0z ", "b"),
        (902, random_text(rng, 3_000), "b"),
    ]
    return [*rows, *edge_cases, rows[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "size", "slot")}
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return build_mix_plan(docs)


def test_sources_meet_targets_within_three_epochs(mixture, rows):
    usage = mixture.usage().collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        expected_sizes
    )
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_mix_targets(sizes)
    assert sum(targets[source] == 3 * sizes[source] > 0 for source in sizes) >= 2
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and row.taken <= 3 * row.size
        )


def test_every_schedule_prefix_approximates_target_proportions(mixture):
    blocks = (
        mixture.pieces.groupBy("slot", "source")
        .agg(F.sum("n_words").alias("words"))
        .orderBy("slot")
        .collect()
    )
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    totals = Counter(block.source for block in blocks)
    running_counts = Counter()
    assert (
        max(
            Counter(
                block.source for block in blocks if block.words != RECIPE.block_words
            ).values()
        )
        == 1
    )
    for block in blocks:
        running_counts[block.source] += 1
        assert all(
            abs(
                running_counts[source] - (block.slot + 1) * totals[source] / len(blocks)
            )
            < 4
            for source in totals
        )


def test_pieces_of_each_epoch_concatenate_to_document_prefix(mixture, docs, rows):
    pieces_by_doc_epoch = defaultdict(dict)
    for piece in mixture.texts(docs).collect():
        assert len(piece.text.encode().split()) == piece.n_words
        pieces_by_doc_epoch[piece.doc_id, piece.epoch][piece.first_word] = piece.text
    texts = {doc_id: text for doc_id, text, _ in rows if doc_id != 0}
    reconstructed = [
        (doc_id, "".join(pieces[offset] for offset in sorted(pieces)))
        for (doc_id, _), pieces in pieces_by_doc_epoch.items()
        if doc_id != 0
    ]
    assert all(texts[doc_id].startswith(text) for doc_id, text in reconstructed)
    assert sum(texts[doc_id] != text for doc_id, text in reconstructed) <= 6


def test_mix_depends_on_seed_but_not_on_partitioning(mixture, docs):
    columns = ("doc", "slot", "position", "first_word", "n_words")
    assert collect_row_counts(
        build_mix_plan(docs.repartition(5)).pieces, *columns
    ) == collect_row_counts(mixture.pieces, *columns)
    assert collect_row_counts(
        build_mix_plan(docs, MixConfig(block_words=16, seed=1)).pieces, *columns
    ) != collect_row_counts(mixture.pieces, *columns)


def test_excludes_sources_with_zero_null_or_missing_weight(spark, docs):
    weights_df = spark.createDataFrame(
        [("Z", 1.0), ("b", 0.0), ("c", None)], "source string, weight double"
    )
    usage = mix_sources(compute_document_sizes(docs), weights_df).usage().collect()
    assert all(row.taken == (3 * row.size if row.source == "Z" else 0) for row in usage)


@pytest.mark.parametrize("slots", [1, 2, 6, 210, 30_030, 10**10])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1


def test_empty_input_returns_empty_mix(docs):
    assert build_mix_plan(docs.limit(0)).usage().isEmpty()
