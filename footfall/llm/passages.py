"""Near-duplicate passage detection using seeding, collinear chaining and alignment.

1. Each document's seeds are the minimizers of its word k-mers, and are shuffled in packed blocks. Each
   occurrence is matched to the earliest occurrence of its seed, and to the earliest one that also has
   the same following words, so n copies produce O(n) matches.
2. The matches of each document pair are chained in order, with gap costs, using a Fenwick tree.
3. Only the text around a chain is fetched from both documents and aligned word by word. Segments
   that meet the length and identity thresholds are passages.
4. This finds most copied text cheaply, but misses passages whose minimizers were edited or first occur
   elsewhere. ``passage_sweep`` then compares every remaining k-mer with all its earlier occurrences.

Words are split on ASCII whitespace and compared case-insensitively (A-Z only).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from footfall.llm.banded import AlignmentBounds
from footfall.llm.batches import (
    concat_utf8,
    map_rows,
    map_shards,
    find_run_starts,
    to_struct_array,
)
from footfall.llm.census import map_single_rows, use_small_batches
from footfall.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    find_similar_segments,
)
from footfall.llm.documents import (
    KEY_TYPE,
    document_id,
    document_key,
    join_document_results,
)
from footfall.llm.first_places import (
    OCCURRENCE_DTYPE,
    OCCURRENCE_SCHEMA,
    first_places,
    with_first_occurrences,
)
from footfall.llm.passage_sweep import (
    PASSAGE_SCHEMA,
    sweep_uncovered_seeds,
    hash_words,
    find_word_spans,
)
from footfall.llm.seeds import hash_ngrams, find_minimizers
from footfall.llm.spans import (
    merge_spans,
    coalesce_spans,
    remove_spans_from_text,
    total_length,
)
from footfall.operators.joins import SaltingConfig, salted_join
from footfall.session import materialize, setting, stored_step

# Keep Arrow batches small: several off-heap copies of each are held during transfer to Python.
_BATCH_BYTES = "4m"

_EXCERPT_TYPE = "struct<low:int,high:int>"
_CHAIN_SCHEMA = (
    f"target {_EXCERPT_TYPE}, source {_EXCERPT_TYPE}, matches array<int>, apart int"
)


@dataclass(frozen=True)
class PassageConfig:
    """Settings for near-duplicate passage detection.

    A passage has at least ``min_words`` words, and at least ``min_identity`` of its aligned positions match.

    One seed is selected from every ``seed_window`` consecutive k-mers of ``seed_words`` words. A chain is
    penalized ``gap_cost`` per skipped word, and is aligned if it spans at least three seed lengths. Passages
    that chaining misses with these three settings are left to the sweep, which does not depend on them.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 16
    gap_cost: float = 0.05

    def __post_init__(self):
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must lie between 0 and 1.")
        if self.context_words < self.chain_words:
            raise ValueError(
                "A passage must be longer than the seed window and three seeds."
            )

    @property
    def context_words(self) -> int:
        """Number of words every verbatim passage is guaranteed to contain, starting at its first seed."""
        return self.min_words - self.seed_window + 1

    @property
    def chain_words(self) -> int:
        """Minimum number of words a chain must span to be aligned."""
        return 3 * self.seed_words

    @property
    def edit_cost(self) -> float:
        """Number of matches needed to offset one edit at ``min_identity``."""
        return self.min_identity / (1 - self.min_identity)


def find_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find each passage in ``doc_id`` that nearly duplicates an earlier one in ``source_doc_id``.

    The two may be the same document. ``start``, ``end``, ``source_start`` and ``source_end`` are byte offsets,
    ``n_words`` is the later copy's word count, and ``identity`` is the fraction of aligned positions that match.
    Edge cases are handled as in ``remove_passages``.
    """
    passages = _passages(docs, rules)
    id_cols = document_id("doc").alias("doc_id"), document_id("earlier").alias(
        "source_doc_id"
    )
    return passages.select(*id_cols, *passages.drop("doc", "earlier").columns)


def remove_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove passages from ``text`` that nearly duplicate one in a lower-id document or earlier in the same text.

    Adds ``n_removed`` and ``removed_spans``, both in bytes of the input text. Null, empty and short texts are
    unchanged, and long texts are searched in full. Null ids sort last, and duplicate rows get the same result.
    Other columns pass through unless an output column has the same name. Empty input produces empty output.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = result.spans
        return {
            "text": remove_spans_from_text(spans),
            "n_removed": total_length(spans),
            "removed_spans": coalesce_spans(spans),
        }

    return join_document_results(
        docs, merge_spans(_passages(docs, rules)), build_output_columns
    )


@stored_step
def _passages(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    texts = docs.select(document_key(), F.col("text").cast("binary"))
    with setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        chained_passages = _chained_passages(texts, rules)
        covered = materialize(merge_spans(chained_passages), "covered")
        sweep_passages = sweep_uncovered_seeds(
            texts, covered, AlignmentBounds.of(rules.min_words, rules.min_identity)
        )
    return chained_passages.unionByName(sweep_passages.distinct())


@stored_step
def _chained_passages(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    with use_small_batches(texts.sparkSession):
        chains = _chains(texts, rules)
    excerpt_ranges = chains.selectExpr(
        "chain",
        "stack(2, true, doc, target, false, earlier, source) AS (is_target, doc, at)",
    )
    excerpt = F.expr("substring(text, at.low + 1, at.high - at.low)").alias("excerpt")
    excerpts = (
        salted_join(excerpt_ranges, texts, ["doc"], SaltingConfig(rows=250, pairs=None))
        .select("chain", "is_target", excerpt)
        .groupBy("chain")
        .agg(F.max_by("excerpt", "is_target"), F.min_by("excerpt", "is_target"))
        .toDF("chain", "target_text", "source_text")
    )
    offset_exprs = (
        "target.low AS low",
        "source.low AS source_low",
        "if(doc = earlier, apart, double('inf')) AS apart",
    )
    pairs = chains.join(excerpts, "chain")
    pairs = pairs.selectExpr(
        "doc", "earlier", "matches", *offset_exprs, "target_text", "source_text"
    )
    return map_rows(
        pairs,
        partial(_extract_chain_passages, rules),
        ["doc", "earlier"],
        PASSAGE_SCHEMA,
    ).distinct()


@stored_step
def _chains(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    """Build chains of ``matches`` between a ``doc`` and an ``earlier`` one, each with an id and excerpt byte ranges."""
    shards = with_first_occurrences(
        map_shards(texts, partial(_extract_seeds, rules=rules), OCCURRENCE_SCHEMA)
    )
    chain_shard = partial(
        _build_shard_chains,
        rules=rules,
        chain_type=to_arrow_type(StructType.fromDDL(_CHAIN_SCHEMA)),
    )
    chains = map_single_rows(
        shards, chain_shard, f"doc {KEY_TYPE}, earlier {KEY_TYPE}, {_CHAIN_SCHEMA}"
    )
    return chains.withColumn("chain", F.monotonically_increasing_id())


def _extract_seeds(
    shard: pa.RecordBatch, rules: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Pack the shard's minimizers into one row, each with its ``word`` index and surrounding byte range.

    The range ``low`` to ``high`` extends about one passage length to either side. ``context`` is the hash of the
    longer k-mer starting at the same word, and ``has_context`` is false if that k-mer runs past the end of the text.
    """
    data, doc_offsets = concat_utf8(shard["text"])
    starts, ends = find_word_spans(data)
    word_offsets = np.searchsorted(starts, doc_offsets)
    word_hashes = np.pad(hash_words(data, starts, ends), (0, rules.min_words))
    kmer_hashes = hash_ngrams(word_hashes, rules.seed_words)
    window_counts = np.maximum(
        np.diff(word_offsets) - rules.seed_words - rules.seed_window + 2, 0
    )
    rows, _, _, seed_starts = find_minimizers(
        kmer_hashes, rules.seed_window, word_offsets[:-1], window_counts
    )

    doc_start = word_offsets[rows]
    doc_end = word_offsets[rows + 1]
    occurrences = np.empty(len(seed_starts), OCCURRENCE_DTYPE)
    occurrences["seed"], occurrences["context"] = (
        kmer_hashes[seed_starts],
        hash_ngrams(word_hashes, rules.context_words)[seed_starts],
    )
    occurrences["has_context"] = seed_starts + rules.context_words <= doc_end
    locations = occurrences["place"]
    locations["id"], locations["digest"] = (
        field.to_numpy()[rows] for field in shard["doc"].flatten()
    )
    locations["word"] = seed_starts - doc_start
    locations["low"] = (
        starts[np.maximum(seed_starts - rules.min_words, doc_start)] - doc_offsets[rows]
    )
    locations["high"] = (
        ends[np.minimum(seed_starts + rules.min_words + rules.seed_window, doc_end - 1)]
        - doc_offsets[rows]
    )
    if len(occurrences):
        yield pa.record_batch(
            {
                "n_seeds": np.int32([len(occurrences)]),
                "occurrences": [occurrences.tobytes()],
            }
        )


def _build_shard_chains(
    shard: pa.RecordBatch, rules: PassageConfig, chain_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Build the chains for a shard's documents. Its first-occurrence lookup results contain all their matches."""
    occurrences, first_locations = first_places(shard)
    locations = occurrences["place"][:, None]
    is_repeat = (
        (locations["id"] != first_locations["id"])
        | (locations["digest"] != first_locations["digest"])
        | (locations["word"] != first_locations["word"])
    )
    is_repeat[:, 1] &= occurrences["has_context"]
    match_idx = np.flatnonzero(is_repeat)
    if not len(match_idx):
        return
    targets = occurrences.take(match_idx // 2)["place"]
    sources = first_locations.take(match_idx)
    keys, seeds = _merge_overlapping_matches(
        targets, sources, np.where(match_idx % 2, rules.context_words, rules.seed_words)
    )

    starts = find_run_starts(*keys)
    ends = np.append(starts[1:], len(seeds))
    span_words = np.maximum.reduceat(
        seeds[:, 0] + seeds[:, 2], starts
    ) - np.minimum.reduceat(seeds[:, 0], starts)
    starts, ends = (
        starts[span_words >= rules.chain_words],
        ends[span_words >= rules.chain_words],
    )
    chains_per_pair = (
        list(_chain_seeds(rules, seeds[start:end].tolist()))
        for start, end in zip(starts, ends)
    )
    chains = pa.array(chains_per_pair, pa.list_(chain_type))
    keys = keys.take(starts[chains.value_parent_indices().to_numpy()], axis=1)
    batch = pa.RecordBatch.from_struct_array(chains.flatten())
    batch = batch.add_column(0, "earlier", to_struct_array(id=keys[2], digest=keys[3]))
    yield batch.add_column(0, "doc", to_struct_array(id=keys[0], digest=keys[1]))


def _merge_overlapping_matches(
    targets: np.ndarray, sources: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge matches that overlap on a diagonal. Return their sorted document pair keys and seeds for ``_chain_seeds``."""
    keys = np.stack(
        [
            targets["id"],
            targets["digest"],
            sources["id"],
            sources["digest"],
            sources["word"] - targets["word"],
        ]
    )
    order = np.lexsort((targets["word"], *keys[::-1]))
    keys = keys.take(order, axis=1)
    starts = targets["word"][order].astype(np.int64)
    # Offset each diagonal well past the previous one, so that a single running maximum works for all of them.
    diagonal_starts = find_run_starts(*keys)
    starts += np.repeat(
        diagonal_starts << 32, np.diff(diagonal_starts, append=len(order))
    )
    ends = starts + lengths[order]
    max_ends = np.maximum.accumulate(ends)
    group_starts = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
    max_end_idx = np.maximum.accumulate(np.arange(len(order)) * (ends == max_ends))[
        np.append(group_starts[1:], len(order)) - 1
    ]
    first_idx = order[group_starts]
    last_idx = order[max_end_idx]
    match = (
        targets["word"][first_idx],
        sources["word"][first_idx],
        ends[max_end_idx] - starts[group_starts],
    )
    byte_ranges = (
        targets["low"][first_idx],
        targets["high"][last_idx],
        sources["low"][first_idx],
        sources["high"][last_idx],
    )
    return keys[:4, group_starts], np.stack([*match, *byte_ranges], axis=1)


def _chain_seeds(rules: PassageConfig, seeds: list[list[int]]) -> Iterator[tuple]:
    """Chain the seeds of one document pair.

    Each seed has seven integers: a match (target, source, length), then its surrounding byte range in each text.

    For each chain, yields its excerpt byte range in each text, its matches as flattened triples relative to the
    excerpts, and the word offset of the target excerpt relative to the source excerpt.
    """
    seeds_by_start = {(seed[0], seed[1]): seed for seed in seeds}
    seeds_by_end = {(seed[0] + seed[2], seed[1] + seed[2]): seed for seed in seeds}
    for chain in find_collinear_chains([seed[:3] for seed in seeds], rules.gap_cost):
        (target, source, _), last = chain[0], chain[-1]
        if last.target + last.length - target >= rules.chain_words:
            first_seed = seeds_by_start[target, source]
            last_seed = seeds_by_end[
                last.target + last.length, last.source + last.length
            ]
            origin = (
                max(target - rules.min_words, 0),
                max(source - rules.min_words, 0),
                0,
            )
            matches = [
                value - offset
                for match in chain
                for value, offset in zip(match, origin)
            ]
            yield (first_seed[3], last_seed[4]), (
                first_seed[5],
                last_seed[6],
            ), matches, origin[0] - origin[1]


def _extract_chain_passages(
    rules: PassageConfig,
    matches: list[int],
    low: int,
    source_low: int,
    apart: float,
    target_text: bytes,
    source_text: bytes,
) -> Iterator[tuple]:
    """Yield the passages along one chain, given excerpts that start at byte offsets ``low`` and ``source_low``."""
    chain = [Match(*matches[i : i + 3]) for i in range(0, len(matches), 3)]
    runs = align_chain(
        target_text.lower().split(),
        source_text.lower().split(),
        chain,
        rules.edit_cost,
        apart,
    )
    segments = [
        (
            first.target,
            last.target + last.length - 1,
            first.source,
            last.source + last.length - 1,
            identity,
        )
        for first, last, identity in find_similar_segments(runs, rules.edit_cost)
        if last.target + last.length - first.target >= rules.min_words
    ]
    if segments:
        (starts, ends), (source_starts, source_ends) = find_word_spans(
            target_text
        ), find_word_spans(source_text)
        for first, last, source_first, source_last, identity in segments:
            source_span = (
                source_low + source_starts[source_first],
                source_low + source_ends[source_last],
            )
            yield low + starts[first], low + ends[
                last
            ], *source_span, last - first + 1, identity
