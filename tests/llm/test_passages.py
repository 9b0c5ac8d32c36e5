import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import chaining, first_places, passage_sweep
from footfall.llm.banded import (
    AlignmentBounds,
    find_best_passages,
    hold_passages,
    may_hold_passages,
    build_word_count_filter,
)
from footfall.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    find_similar_segments,
)
from footfall.llm.documents import KEY_TYPE, document_key
from footfall.llm.passages import remove_passages, find_repeated_passages
from footfall.llm.spans import SPANS_TYPE
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_text,
    with_edge_case_rows,
)


def edit_distance(left_words, right_words):
    row = list(range(len(right_words) + 1))
    for i, left in enumerate(left_words, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(right_words, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_quadratic_reference(seed):
    rng = random.Random(seed)
    starts = [
        (rng.randrange(100, 300), diagonal)
        for diagonal in rng.sample(range(-40, 40), 50)
    ]
    seeds = sorted(
        Match(start, start + diagonal, rng.randint(1, 9)) for start, diagonal in starts
    )

    def gap_penalty(prev_match, next_match):
        gaps = (
            next_match.target - prev_match.target - prev_match.length,
            next_match.source - prev_match.source - prev_match.length,
        )
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = []
    for match in seeds:
        best_scores.append(
            match.length
            + max(
                [
                    0,
                    *(
                        score - gap_penalty(prev_match, match)
                        for score, prev_match in zip(best_scores, seeds)
                    ),
                ]
            )
        )
    chains = list(find_collinear_chains(seeds, 0.25))
    assert sum(match.length for match in chains[0]) - sum(
        map(gap_penalty, chains[0], chains[0][1:])
    ) == max(best_scores)
    assert sorted(match for chain in chains for match in chain) == seeds


def test_alignment_extends_across_edits_and_stops_at_unrelated_text():
    shared = [b"%d" % i for i in range(60)]
    target = (
        [b"x"] * 9 + shared[:20] + [b"new"] + shared[20:40] + shared[42:] + [b"y"] * 9
    )
    runs = align_chain(
        target, [b"p"] * 3 + shared + [b"q"] * 9, [Match(35, 28, 5)], edit_cost=4
    )
    ((first, last, identity),) = find_similar_segments(runs, edit_cost=4)
    assert (first.target, first.source, last.target + last.length) == (9, 3, 68)
    assert identity == pytest.approx(58 / 61)


@pytest.fixture(scope="module")
def planted():
    """Return rows with injected duplicate passages and the expected removed text, keyed by document ID."""
    rng = random.Random(5)
    long_passage = random_text(rng, 150)
    exact_passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    intra_doc_passage = random_text(rng, 70)
    huge_text = random_text(rng, 40_000)
    repeated_phrase = random_text(rng, 4) + " "
    near_duplicates = [apply_random_edits(rng, long_passage, 8) for _ in range(5)]

    def pad_with_random_text(*passages):
        return " ".join(
            f"{random_text(rng, 60)} {rng.random()} {passage} {rng.random()}"
            for passage in passages
        )

    fragments = [" ".join(exact_passage.split()[i : i + 25]) for i in range(0, 30, 5)]
    texts = [
        pad_with_random_text(long_passage),
        pad_with_random_text(short_passage),
        pad_with_random_text("alone"),
        pad_with_random_text(*fragments),
        pad_with_random_text(exact_passage),
        pad_with_random_text(short_passage),
        huge_text,
    ]
    duplicates = [
        exact_passage,
        long_passage.upper().replace("SS", "ß").replace("É", "é"),
        *near_duplicates,
        huge_text[len(huge_text) // 2 :].partition(" ")[2],
    ]
    expected_removals = dict(enumerate(duplicates, start=len(texts)))
    texts += [
        *map(pad_with_random_text, duplicates),
        pad_with_random_text(intra_doc_passage, intra_doc_passage),
        repeated_phrase * 200,
    ]
    expected_removals |= {
        len(texts) - 2: intra_doc_passage,
        len(texts) - 1: (repeated_phrase * 199).strip(),
    }
    return with_edge_case_rows(list(enumerate(texts))), expected_removals


def test_removes_only_later_occurrences_of_passages(spark, planted):
    rows, expected_removals = planted
    result = remove_passages(make_documents_df(spark, rows)).collect()
    assert len(result) == len(rows) and all(row.doc == "extra" for row in result)
    for row in result:
        if row.doc_id in (9005, None):
            assert not row.text
        else:
            text = dict(rows)[row.doc_id]
            assert row.text == (
                "".join(text.rsplit(expected_removals[row.doc_id], 1))
                if row.doc_id in expected_removals
                else text
            ), row.doc_id
            assert row.n_removed == len(expected_removals.get(row.doc_id, "").encode())


def test_reported_identity_is_consistent_with_edit_distance(spark, planted):
    texts = {
        doc_id: text.encode()
        for doc_id, text in planted[0]
        if doc_id in range(100) and len(text) < 9_000
    }
    passages = find_repeated_passages(
        make_documents_df(
            spark, [(doc_id, text.decode()) for doc_id, text in texts.items()]
        )
    ).collect()
    assert any(row.identity < 1 for row in passages)
    for row in passages:
        target_words = texts[row.doc_id][row.start : row.end].lower().split()
        source_words = (
            texts[row.source_doc_id][row.source_start : row.source_end].lower().split()
        )
        assert (row.source_doc_id, row.source_start) < (row.doc_id, row.start)
        assert len(target_words) == row.n_words >= 50 and row.identity >= 0.8
        assert (
            edit_distance(target_words, source_words)
            <= len(target_words) * (1 - row.identity) / row.identity + 1e-9
        )


def random_distinct_words(rng, count):
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def get_removed_positions(spark, texts):
    """Run passage removal and return the set of removed word positions for each word list."""
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    spans = dict(
        remove_passages(make_documents_df(spark, rows))
        .select("doc_id", "removed_spans")
        .collect()
    )
    word_offsets = [
        [word.start() for word in re.finditer(r"\S+", text)] for _, text in rows
    ]
    return [
        {
            pos
            for pos, offset in enumerate(word_offsets[doc_id])
            if any(start <= offset < end for start, end in spans[doc_id])
        }
        for doc_id in range(len(rows))
    ]


def reference_passage_words(target, source):
    """Return target word positions in any duplicate passage, and the subset in runs of four consecutive matches.

    Assumes the words in each text are distinct and shared words appear in the same order.
    """
    target_pos, source_pos = np.array(
        [(i, source.index(word)) for i, word in enumerate(target) if word in source]
    ).T
    cumulative_edits = np.cumsum(
        [0, *(np.maximum(np.diff(target_pos), np.diff(source_pos)) - 1)]
    ).tolist()
    passage_positions, run_positions = set(), set()
    for first in range(len(target_pos)):
        for last in reversed(range(first, len(target_pos))):
            if target_pos[last] - target_pos[first] >= 49 and last - first + 1 >= 4 * (
                cumulative_edits[last] - cumulative_edits[first]
            ):
                passage_positions.update(range(target_pos[first], target_pos[last] + 1))
                run_positions.update(
                    *(
                        target_pos[i : i + 4]
                        for i in range(first, last - 2)
                        if cumulative_edits[i] == cumulative_edits[i + 3]
                    )
                )
                break
    return passage_positions, run_positions


def make_edited_pairs(rng, size, identity_pct, count):
    """Yield synthetic originals, each followed by a copy with random word substitutions, insertions and deletions."""
    for _ in range(count):
        original = random_distinct_words(rng, size)
        copy = list(original)
        for i in sorted(
            rng.sample(range(1, size - 1), size * (100 - identity_pct) // 100),
            reverse=True,
        ):
            new_words = random_distinct_words(rng, 1)
            copy[i : i + 1] = rng.choice(
                [new_words, new_words, [], [copy[i], *new_words]]
            )
        for passage in (original, copy):
            yield random_distinct_words(
                rng, rng.randrange(30)
            ) + passage + random_distinct_words(rng, rng.randrange(30))


def test_short_and_heavily_edited_passages_match_brute_force(spark):
    rng = random.Random(21)
    cases = [
        (size, identity_pct)
        for size in (50, 60, 75, 100)
        for identity_pct in (70, 80, 85, 90)
    ]
    texts = [
        text
        for size, identity_pct in cases
        for text in make_edited_pairs(rng, size, identity_pct, 10)
    ]
    original = random_distinct_words(rng, 50)
    texts += [
        original,
        [f"new{i}" if i % 5 == 3 else word for i, word in enumerate(original)],
    ]
    removed = get_removed_positions(spark, texts)
    for i in range(0, len(texts), 2):
        passage_positions, run_positions = reference_passage_words(
            texts[i + 1], texts[i]
        )
        assert (
            not removed[i] and run_positions <= removed[i + 1] <= passage_positions
        ), i
    assert len(removed[-1]) == 50


def test_short_tandem_repeats_do_not_cause_self_alignment(spark):
    rng = random.Random(22)
    repeats = [
        random_distinct_words(rng, period) * (40 // period)
        for period in (1, 2, 5, 20) * 3
    ]
    texts = [
        random_distinct_words(rng, 100) + repeat + random_distinct_words(rng, 100)
        for repeat in repeats
    ]
    assert not any(get_removed_positions(spark, texts))


def make_texts_with_leading_quotes(rng, size):
    """Return overlapping 45-word quotes of a synthetic passage and its edited copy, followed by both in full."""
    original = random_distinct_words(rng, size)
    copy = [
        f"{word}x" if i % 28 == 13 and i < 120 else word
        for i, word in enumerate(original)
    ]
    quotes = [
        passage[i : i + 45]
        for passage in (original, copy)
        for i in range(0, size - 40, 5)
    ]
    return [
        random_distinct_words(rng, 5) + text + random_distinct_words(rng, 5)
        for text in (*quotes, original, copy)
    ]


@pytest.mark.parametrize("tile_places", [4_000, 3])
def test_finds_passage_source_despite_earlier_partial_quotes(
    spark, monkeypatch, tile_places
):
    monkeypatch.setattr("footfall.llm.passage_sweep.TILE_PLACES", tile_places)
    rng, texts, expected = random.Random(23), [], {}
    for size in (80, 120, 400) * 3:
        texts += make_texts_with_leading_quotes(rng, size)
        expected[len(texts) - 1] = set(range(5, 5 + size))
    assert {
        doc_id: positions
        for doc_id, positions in enumerate(get_removed_positions(spark, texts))
        if positions
    } == expected


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the size thresholds to force many shards, buckets and passes, as in a large corpus."""
    monkeypatch.setattr("footfall.llm.census.BUCKET_SEEDS", 500)
    monkeypatch.setattr(passage_sweep, "_SHARD_BYTES", 2_000)
    monkeypatch.setattr(passage_sweep, "MIN_TURN_BYTES", 500_000)


def test_emits_only_seeds_with_enough_nearby_repeats_and_their_sources(
    spark, small_pieces
):
    rng = random.Random(24)
    phrases = [random_distinct_words(rng, size) for size in (10, 9)]
    texts = [
        random_distinct_words(rng, 200) + phrase + random_distinct_words(rng, 200)
        for phrase in phrases * 2
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    keyed_df = docs_df.select(document_key(), F.col("text").cast("binary"))
    empty_spans_df = spark.createDataFrame([], f"doc {KEY_TYPE}, spans {SPANS_TYPE}")
    occurrences_df = passage_sweep.needed_places(
        keyed_df, empty_spans_df, sum(map(len, texts)), AlignmentBounds.of(50, 0.8)
    )
    actual = sorted(
        map(tuple, occurrences_df.selectExpr("doc.id", "word", "role > 0").collect())
    )
    assert actual == [
        (doc, word, doc == 2) for doc in (0, 2) for word in range(200, 207)
    ]


def test_finds_passages_across_shards_buckets_and_passes(spark, small_pieces):
    texts = list(make_edited_pairs(random.Random(25), 60, 80, 30))
    removed = get_removed_positions(spark, texts[::2] + texts[1::2])
    for i in range(30):
        passage_positions, run_positions = reference_passage_words(
            texts[2 * i + 1], texts[2 * i]
        )
        assert (
            not removed[i] and run_positions <= removed[30 + i] <= passage_positions
        ), i


def test_frequent_seed_is_assigned_only_to_tiles_with_candidate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_sweep, "TILE_PLACES", 10)
    covered, target, fresh = range(3)
    preceding = [doc if doc % 50 == 7 else 0 for doc in range(300)]
    roles = [
        fresh if doc % 96 == 5 else covered if doc % 4 == 3 else target
        for doc in range(300)
    ]
    rows = [((doc, 0), 9, 1, preceding[doc], roles[doc]) for doc in range(300)]
    occurrences_df = spark.createDataFrame(
        rows, f"doc {KEY_TYPE}, word int, seed long, before int, role byte"
    )
    tile_rows = passage_sweep._assign_tiles(occurrences_df).collect()
    assert len(tile_rows) < 3 * len(rows)

    def filter_required_pairs(pairs):
        return sorted(
            (target_id, source_id)
            for target_id, source_id in pairs
            if roles[target_id] == fresh or preceding[target_id] != preceding[source_id]
        )

    colocated_pairs = [
        (a.doc.id, b.doc.id)
        for a in tile_rows
        if a.role != covered
        for b in tile_rows
        if b.is_source and a.tile == b.tile
    ]
    assert filter_required_pairs(colocated_pairs) == filter_required_pairs(
        (target_id, source_id)
        for target_id in range(300)
        if roles[target_id] != covered
        for source_id in range(300)
    )


def find_best_sources(codes, bounds):
    """Map each context with a duplicate passage to its best source, using one tile and one document per context."""
    tile = pa.RecordBatch.from_pylist(
        [{"tile": 0, "before": 0, "role": 2, "is_source": True}] * len(codes)
    )
    return dict(
        passage_sweep._select_best_sources(
            tile, codes, np.arange(len(codes)) << 32, bounds
        ).T.tolist()
    )


@pytest.mark.parametrize(
    "min_words, min_identity", [(50, 0.8), (30, 0.9), (35, 0.45), (70, 0.7)]
)
def test_pruned_source_selection_matches_all_pairs_alignment(min_words, min_identity):
    rng = random.Random(26)
    bounds = AlignmentBounds.of(min_words, min_identity)

    def make_original(max_repeats):
        return [
            word
            for _ in range(600)
            for word in [rng.randint(2, 999)] * rng.randint(1, max_repeats)
        ]

    def make_flank(words, edit_rate):
        edits = [
            (
                rng.choice([[1_000], [], [word, 1_001]])
                if rng.random() < edit_rate
                else [word]
            )
            for word in words
        ]
        copy = [
            word if word < 1_000 else rng.randint(1_000, 9_999)
            for edit in edits
            for word in edit
        ]
        copy = (
            copy[: rng.randrange(bounds.flank)]
            + make_original(1)[: rng.randrange(bounds.flank)]
        )
        return (copy + [0] * bounds.flank)[: bounds.flank]

    flanks = [
        (make_original(max_repeats), make_original(max_repeats))
        for max_repeats in (1, 1, 1, 3, 12, 12)
    ] * 8
    edit_rates = [rng.uniform(0, 1 - min_identity) for _ in flanks]
    seed = [1] * bounds.seed_words
    codes = np.array(
        [
            make_flank(left, p)[::-1] + seed + make_flank(right, p)
            for (left, right), p in zip(flanks, edit_rates)
        ]
    )
    pairs = np.stack(np.tril_indices(len(codes), -1))
    matching_pairs = pairs[
        :, hold_passages(*codes[pairs], np.full(pairs.shape[1], 1 << 32), bounds)
    ]

    def rank_key(pair):
        target, source = codes[pair, bounds.flank : -bounds.band]
        return np.cumprod((target == source) & (target > 0)).sum(), -pair[1]

    expected = dict(sorted(matching_pairs.T.tolist(), key=rank_key))
    assert len(expected) > 10 and find_best_sources(codes, bounds) == expected


def test_skips_alignment_for_shuffled_words(monkeypatch):
    monkeypatch.setattr(
        passage_sweep, "hold_passages", lambda *args: pytest.fail("A pair was aligned.")
    )
    rng = random.Random(27)
    bounds = AlignmentBounds.of(50, 0.8)

    def make_flank():
        return np.repeat(rng.sample(range(2, 43), 41), 3)[: bounds.flank].tolist()

    codes = np.array(
        [make_flank() + [1] * bounds.seed_words + make_flank() for _ in range(40)]
    )
    assert find_best_sources(codes, bounds) == {}


def test_skips_alignment_for_single_word_runs_below_min_words(monkeypatch):
    for name in ("may_hold_passages", "hold_passages"):
        monkeypatch.setattr(
            passage_sweep, name, lambda *args: pytest.fail("A pair was aligned.")
        )
    bounds = AlignmentBounds.of(50, 0.8)
    codes = np.repeat(
        np.arange(2, 22)[:, None], 2 * bounds.flank + bounds.seed_words, axis=1
    )
    for row, run_length in zip(codes, range(30, 50)):
        row[bounds.flank : bounds.flank + run_length] = 1
    assert find_best_sources(codes, bounds) == {}


@pytest.mark.parametrize("exact", [True, False])
def test_overlapping_contexts_are_emitted_once_per_tile(exact):
    text = b" ".join([b"la"] * 300) if exact else bytes([7] * 300)
    occurrences = [{"word": word, "tile": word % 2} for word in range(297)]
    shard = pa.RecordBatch.from_pylist(
        [{"doc": doc, "text": text, "places": occurrences} for doc in (1, 2)]
    )
    rows = pa.Table.from_batches(
        passage_sweep._extract_contexts(shard, AlignmentBounds.of(50, 0.8), exact)
    ).to_pylist()
    assert len(rows) == 2 * len(occurrences)
    contexts = sorted(
        (row["doc"], row["tile"], row["context"]) for row in rows if row["context"]
    )
    assert contexts == [(doc, tile, text) for doc in (1, 2) for tile in (0, 1)]


def reference_alignment_scores(target, source, is_allowed_diagonal, bounds):
    """Return the best score of an alignment ending in a match, for each prefix length of the target flank."""
    dp = {(0, j): -bounds.cost * j for j in range(bounds.band + 1)}
    scores = [0]
    for i, word in enumerate(target[: bounds.reach], start=1):
        scores.append(-np.inf)
        for j in range(max(i - bounds.band, 0), i + bounds.band + 1):
            predecessors = (i - 1, j - 1), (i - 1, j), (i, j - 1)
            dp[i, j] = max(dp.get(cell, -np.inf) for cell in predecessors) - bounds.cost
            if j and word == source[j - 1] > 0 and is_allowed_diagonal(j - i):
                dp[i, j] = max(dp[i, j], dp[predecessors[0]] + bounds.gain)
                scores[-1] = max(scores[-1], dp[predecessors[0]] + bounds.gain)
    return scores


@pytest.mark.parametrize(
    "min_words, min_identity", [(50, 0.8), (12, 0.9), (15, 0.45), (20, 0.7)]
)
def test_banded_alignment_matches_dynamic_programming_reference(
    min_words, min_identity
):
    rng = np.random.default_rng(28)
    bounds = AlignmentBounds.of(min_words, min_identity)
    width = 2 * bounds.flank + bounds.seed_words
    target = np.array(
        [np.repeat(rng.integers(1, 9, width), 1 + i % 7)[:width] for i in range(60)]
    )
    shifts = rng.integers(-1, 2, target.shape) * (
        rng.random(target.shape) < (1 - min_identity) / 3
    )
    shifts = np.cumsum(shifts, axis=1)
    source = np.take_along_axis(
        target, (np.arange(width) + shifts - shifts[:, [bounds.flank]]) % width, axis=1
    )
    source[
        rng.random(target.shape) < rng.uniform(0, 3 * (1 - min_identity), (60, 1))
    ] = 9
    target[::4, -bounds.reach :] = source[::2, -bounds.reach :] = 0
    distances = rng.choice([1, 3, 1 << 32], 60)

    def compute_best_score(target_row, source_row, distance):
        left_scores = reference_alignment_scores(
            *(row[::-1][-bounds.flank :] for row in (target_row, source_row)),
            (-distance).__lt__,
            bounds,
        )
        right_scores = reference_alignment_scores(
            target_row[-bounds.flank :],
            source_row[-bounds.flank :],
            distance.__gt__,
            bounds,
        )
        totals = (
            score
            + max(right_scores[max(min_words - bounds.seed_words - left_length, 0) :])
            for left_length, score in enumerate(left_scores)
        )
        return max(totals) + bounds.gain * bounds.seed_words

    has_passage = (
        np.array(
            list(
                map(
                    compute_best_score,
                    target.tolist(),
                    source.tolist(),
                    distances.tolist(),
                )
            )
        )
        >= 0
    )
    assert (
        5 < has_passage.sum() < 55
        and (hold_passages(target, source, distances, bounds) == has_passage).all()
    )
    assert may_hold_passages(target, source, distances, bounds)[has_passage].all()
    word_count_filter = build_word_count_filter(
        np.vstack([target, source]).astype(np.uint8), bounds
    )
    assert word_count_filter(np.arange(60), 60 + np.arange(60))[has_passage].all()
    words_before, words_after, _, _, identity = find_best_passages(
        target[has_passage], source[has_passage], distances[has_passage], bounds
    )
    assert (words_before + bounds.seed_words + words_after >= min_words).all() and (
        identity >= min_identity
    ).all()


def test_early_termination_does_not_change_alignments(monkeypatch):
    rng = random.Random(29)
    pairs = [
        [[0] * 5 + rng.choices(range(vocab_size), k=40) for _ in range(2)]
        for vocab_size in (2, 4, 9, 30) * 100
    ]
    with_early_termination = [
        align_chain(*pair, [Match(0, 0, 5)], cost)
        for pair in pairs
        for cost in (0.8, 4, 9)
    ]
    monkeypatch.setattr(chaining, "_unrelated", lambda *args: False)
    assert with_early_termination == [
        align_chain(*pair, [Match(0, 0, 5)], cost)
        for pair in pairs
        for cost in (0.8, 4, 9)
    ]


@pytest.mark.parametrize(
    "text", ["", " \n", "A", "\t".join(("Aé\0z" * 20)[:size] for size in range(60))]
)
def test_word_hashes_match_lowercase_crc32_for_any_length(text):
    data = text.encode()
    hashes = passage_sweep.hash_words(data, *passage_sweep.find_word_spans(data))
    assert hashes.tolist() == [zlib.crc32(word) for word in data.lower().split()]


def test_finds_first_occurrences_of_packed_seeds_across_shards_and_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(first_places, "BUCKET_OCCURRENCES", 100)
    rng = random.Random(30)

    def make_occurrence(*position):
        return (
            rng.choice([0, rng.randrange(400)]),
            rng.randrange(3),
            rng.random() < 0.9,
            position,
        )

    docs = [
        [make_occurrence(doc // 2, -doc, word, doc, word) for word in range(20)]
        for doc in range(50)
    ]
    rows = rng.sample(docs + docs[:10], 60)
    shards = [
        np.array(sum(rows[i : i + 6], []), first_places.OCCURRENCE_DTYPE)
        for i in range(0, 60, 6)
    ]
    packed_df = spark.createDataFrame(
        [(len(shard), shard.tobytes()) for shard in shards],
        first_places.OCCURRENCE_SCHEMA,
    )
    result_batches = (
        first_places.with_first_occurrences(packed_df).toArrow().to_batches(1)
    )
    assert len(result_batches) == len(shards)
    all_occurrences = sum(docs, [])
    for occurrences, first_positions in map(first_places.first_places, result_batches):
        for occurrence, actual in zip(occurrences.tolist(), first_positions.tolist()):
            assert actual == [
                min(
                    other[3]
                    for other in all_occurrences
                    if other[:n_keys] == occurrence[:n_keys]
                )
                for n_keys in (1, 3)
            ]


def test_empty_input_returns_empty_result(spark):
    assert remove_passages(make_documents_df(spark, [])).isEmpty()
