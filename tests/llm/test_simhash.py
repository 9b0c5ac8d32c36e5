import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from footfall.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    apply_random_edits,
    random_text,
    signed,
    reference_component_ids,
    with_edge_case_rows,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    originals = [random_text(rng, 900) for _ in range(6)]
    texts = [
        *originals,
        *(
            apply_random_edits(rng, text, n_edits)
            for text in originals
            for n_edits in (0, 1, 1, 2, 4, 9)
        ),
    ]
    texts += [
        "One",
        "one\x0btwo",
        "ONE TWO",
        "É b c",
        "é b c",
        "a\xa0b c",
        "a b c d",
        random_text(rng, 30_000),
    ]
    return with_edge_case_rows(list(enumerate(texts)))


def test_clusters_match_all_pairs_reference(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    components = reference_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    assert len(set(components)) < len(set(fingerprints))
    assert collect_row_counts(
        cluster_near_duplicates(make_documents_df(spark, rows))
    ) == Counter(zip(ids, map(signed, fingerprints), components))


@pytest.mark.parametrize(
    "distance, cell_rows", [(0, 1_000), (2, 1_000), (2, 4), (3, 60)]
)
def test_edges_preserve_connected_components_for_any_cell_size(
    spark, distance, cell_rows
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 5)))
        for _ in range(400)
    )
    fingerprints = list({rng.choice(centres) ^ mask for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    edges = {
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            fingerprints_df, distance, cell_rows
        ).collect()
    }
    edges |= {(b, a) for a, b in edges}
    actual = reference_component_ids(
        fingerprints, lambda i, j: (fingerprints[i], fingerprints[j]) in edges
    )
    assert actual == reference_component_ids(
        fingerprints,
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance,
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, rows):
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    component_ids = {
        row.component_id for row in cluster_near_duplicates(docs).collect()
    }
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        component_ids
    )


def test_empty_input_returns_empty_output(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
