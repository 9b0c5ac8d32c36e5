import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm.repeats import remove_repeats, repeat_groups
from footfall.llm.suffix_arrays import (
    LEFT_DIVERSE,
    build_enhanced_suffix_array,
    left_diverse_intervals,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    sort_in_corpus_order,
    random_text,
    with_edge_case_rows,
)


def reference_repeat_removal(rows, size):
    seen, results = set(), {}
    for doc_id, text in sort_in_corpus_order(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - size + 1):
            if data[offset : offset + size] in seen:
                removal_mask[offset : offset + size] = b"\1" * size
            seen.add(data[offset : offset + size])
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            kept_bytes,
            "extra",
        )
    return Counter(results[row] for row in rows)


def run_repeat_removal(docs, *args):
    result = remove_repeats(docs, *args)
    return collect_row_counts(
        result, "doc_id", "n_bytes", "n_removed", F.size("removed_spans"), "kept", "doc"
    )


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(bytes))
def test_left_diverse_intervals_match_maximal_repeats(text):
    occurrences = defaultdict(set)
    for start in range(len(text)):
        for end in range(start + 1, len(text) + 1):
            occurrences[text[start:end]].add(start)
    expected = {
        (len(repeat), frozenset(starts))
        for repeat, starts in occurrences.items()
        if len({text[offset - 1 : offset] for offset in starts}) > 1
        and len({text[offset + len(repeat) :][:1] for offset in starts}) > 1
    }
    starts = np.arange(len(text))
    suffix_array, lcp = build_enhanced_suffix_array(
        np.frombuffer(text, np.uint8), starts, len(text) - starts
    )
    intervals = left_diverse_intervals(
        lcp.tolist(),
        [text[offset - 1] if offset else LEFT_DIVERSE for offset in suffix_array],
    )
    assert {
        (length, frozenset(suffix_array[low:high].tolist()))
        for length, low, high in intervals
    } == expected


@pytest.mark.parametrize("bucket_segments", [1_000, 2])
def test_remove_repeats_matches_sliding_window_reference(spark, bucket_segments):
    rng = random.Random(16)
    original = random_text(rng, 200)
    passage = "".join(rng.choices("abcdefgh ", k=100))
    long_text = random_text(rng, 30_000)
    texts = [
        original,
        *(apply_random_edits(rng, original, 6) for _ in range(12)),
        *[original] * 5,
    ]
    texts += [
        f"{random_text(rng, 9)}{passage[:size]}{random_text(rng, 9)}"
        for size in (60, 99, 100)
        for _ in range(6)
    ]
    texts += [
        "x" * 99,
        "x" * 100,
        "x" * 700,
        "né" * 300,
        passage[:50],
        passage[50:],
        long_text,
        long_text[-500:],
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    assert run_repeat_removal(
        make_documents_df(spark, rows), 100, bucket_segments
    ) == reference_repeat_removal(rows, 100)


@pytest.mark.parametrize("size, bucket_segments", [(1, 1_000), (12, 1_000), (14, 5)])
def test_remove_repeats_matches_reference_on_binary_alphabet(
    spark, size, bucket_segments
):
    rng = random.Random(17)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    assert run_repeat_removal(
        make_documents_df(spark, rows), size, bucket_segments
    ) == reference_repeat_removal(rows, size)


def test_repeat_groups_cover_full_repeat_and_list_all_occurrences(spark):
    rng = random.Random(18)
    head, middle, tail = (
        "".join(rng.choices("abcdefgh ", k=size)) for size in (500, 600, 400)
    )
    full_text = head + middle + tail
    rows = [
        (1, f"1{full_text}1"),
        (2, f"22{full_text}2"),
        (3, f"333{middle}3{middle}"),
        (4, full_text),
        (5, "alone " + head[:90]),
    ]
    groups = defaultdict(set)
    for row in repeat_groups(
        make_documents_df(spark, [*rows, rows[0], (6, None)])
    ).collect():
        groups[row.first_doc_id, row.first_start, row.length].add(
            (row.doc_id, row.start)
        )
    assert groups == {
        (1, 1, 1_500): {(1, 1), (2, 2), (4, 0)},
        (1, 501, 600): {(1, 501), (2, 502), (3, 3), (3, 604), (4, 500)},
        (3, 2, 601): {(3, 2), (3, 603)},
    }


def reference_maximal_repeats(rows, size):
    texts = {doc_id: text.encode() for doc_id, text in rows}
    windows = defaultdict(list)
    repeats = Counter()
    for doc_id, data in sorted(texts.items()):
        for offset in range(len(data) - size + 1):
            windows[data[offset : offset + size]].append((doc_id, offset))
    queue = [(size, occurrences) for occurrences in windows.values()]
    for length, occurrences in queue:
        if (
            len(
                {
                    texts[doc_id][offset - 1] if offset else (doc_id,)
                    for doc_id, offset in occurrences
                }
            )
            > 1
        ):
            by_next_byte = defaultdict(list)
            for doc_id, offset in occurrences:
                by_next_byte[
                    texts[doc_id][offset + length : offset + length + 1] or doc_id
                ].append((doc_id, offset))
            if len(by_next_byte) > 1:
                repeats.update(
                    (*occurrence, length, *occurrences[0]) for occurrence in occurrences
                )
            queue += [(length + 1, group) for group in by_next_byte.values()]
    return repeats


@pytest.mark.parametrize("size, bucket_segments", [(100, 1_000), (12, 5)])
def test_repeat_groups_match_brute_force_reference(spark, size, bucket_segments):
    rng = random.Random(25)
    head, middle, tail = (
        "".join(rng.choices("abcdefgé ", k=count)) for count in (300, 400, 300)
    )
    texts = [
        head + middle + tail,
        head + middle + tail,
        head + middle,
        middle + tail,
        "x" * 400,
        f"1{'né' * 150}2",
    ]
    texts += ["".join(rng.choices("a\0", k=rng.randint(0, 90))) for _ in range(30)]
    rows = list(enumerate(texts))
    groups_df = repeat_groups(
        make_documents_df(spark, [*rows, rows[2]]), size, bucket_segments
    )
    assert collect_row_counts(groups_df) == reference_maximal_repeats(rows, size)


def test_empty_input_returns_empty_output(spark):
    assert (
        remove_repeats(make_documents_df(spark, [])).isEmpty()
        and repeat_groups(make_documents_df(spark, [])).isEmpty()
    )
