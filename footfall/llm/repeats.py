"""Exact substring deduplication using enhanced suffix arrays and longest-common-prefix (LCP) interval trees.

A corpus-wide suffix array would not fit on one machine, so suffixes are partitioned by content. A
*window* is ``min_bytes`` consecutive bytes, its *anchor* (minimizer) is the substring with the smallest
hash, and a *segment* is a run of windows with the same anchor. Equal windows have equal anchors, so:

1. The first shuffle carries only anchor hashes. A segment with a unique anchor contains no repeat.
2. The remaining segments are extracted, and identical ones are aggregated into one row with a count.
3. Segments with the same anchor form a *bucket*. Skewed buckets are resegmented with longer anchors,
   up to the full window length, so every bucket is small.
4. Each task sorts the suffixes of a batch of buckets and traverses their LCP interval tree with a stack.
   Each left-diverse interval (its suffixes are preceded by different bytes) gives all occurrences of a repeat.

Texts are processed as UTF-8 bytes, and matches never cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    to_binary_array,
    concat_utf8,
    map_groups,
    map_shards,
    lengths_to_offsets,
    expand_ranges,
    to_struct_array,
)
from footfall.llm.documents import (
    KEY_TYPE,
    document_id,
    document_key,
    join_document_results,
    exclude_documents,
)
from footfall.llm.seeds import (
    hash_ngrams,
    find_later_occurrences,
    find_minimizers,
    stored_repeats,
)
from footfall.llm.spans import (
    merge_spans,
    coalesce_spans,
    remove_spans_from_text,
    total_length,
)
from footfall.llm.suffix_arrays import (
    LEFT_DIVERSE,
    build_enhanced_suffix_array,
    left_diverse_intervals,
)
from footfall.operators.joins import (
    SaltingConfig,
    broadcast_if_small,
    lookup_join,
    salted_join,
    union_all,
)
from footfall.session import materialize, stored_step

MIN_BYTES = 100

# Maximum number of distinct segments per bucket. Bounds task memory without affecting what is removed.
BUCKET_SEGMENTS = 1_000

# Hashing makes many passes over a shard, so a shard should fit in the CPU cache.
_SHARD_BYTES = 128 << 10
_SEGMENT_BATCH_SIZE = 20_000
_ANCHOR_SCHEMA = f"doc {KEY_TYPE}, start int, bucket long"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Add ``kept``, the text with every ``min_bytes``-byte substring that also starts earlier removed.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences may
    overlap and are matched against the original input. Also adds ``n_bytes``, ``n_removed`` and ``removed_spans``.
    ``kept`` is binary because a removed span can split a multi-byte character.

    Null text is treated as empty, and long texts are searched in full. Null ids sort last, and duplicate rows get
    the same result. Other columns pass through unless an output column has the same name. Empty input gives
    empty output.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("long"),
            "n_removed": total_length(result.spans),
            "removed_spans": coalesce_spans(result.spans),
            "kept": F.coalesce(remove_spans_from_text(result.spans), F.lit("")).cast(
                "binary"
            ),
        }

    return join_document_results(
        docs, _later_spans(docs, min_bytes, bucket_segments), build_output_columns
    )


@stored_step
def repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return one row per occurrence of a maximal repeat.

    The columns are ``doc_id``, ``start``, ``length``, ``first_doc_id`` and ``first_start``; the last three identify
    the group. A group lists all occurrences of a substring of at least ``min_bytes`` bytes that cannot be extended
    on either side without losing an occurrence. All groups are returned, so for periodic text, where a repeat
    overlaps itself, the row count is quadratic in the number of periods. Nulls and duplicate rows are handled as
    in ``remove_repeats``.
    """
    # Segment boundaries may truncate a repeat, but every start position is still found.
    positions = (
        _find_repeat_occurrences(docs, min_bytes, bucket_segments, outermost=False)
        .select("doc", "start")
        .distinct()
    )
    positions = materialize(positions, "places")
    texts = docs.select(document_key(), F.col("text").cast("binary"))
    completed, length, lookahead = [], min_bytes, 256
    while not (completed and positions.isEmpty()):
        extended = _extended(positions, texts, length, lookahead)
        length = length + lookahead
        lookahead = min(lookahead * 8, 8 << 20)
        completed.append(extended.filter(F.col("length") < length))
        positions = extended.filter(F.col("length") == length).select("doc", "start")
    first_cols = document_id("first.doc").alias("first_doc_id"), F.col(
        "first.start"
    ).alias("first_start")
    return union_all(completed).select(
        document_id("doc").alias("doc_id"), "start", "length", *first_cols
    )


@stored_step
def _extended(
    places: DataFrame, texts: DataFrame, length: int, reach: int
) -> DataFrame:
    """Regroup occurrences that share a ``length``-byte prefix (``stem``) by their next ``reach`` bytes (``flank``).

    Returns the members of all left-maximal groups. A repeat that covers the whole flank may extend further right.
    """
    flanks = salted_join(places, texts, ["doc"], SaltingConfig(pairs=None)).selectExpr(
        "doc",
        "start",
        f"if(start = 0, {LEFT_DIVERSE}, int(conv(hex(substring(text, start, 1)), 16, 10))) AS before",
        f"xxhash64(substring(text, start + 1, {length})) AS stem",
        f"substring(text, start + {length} + 1, {reach}) AS flank",
    )
    flanks = materialize(
        flanks.distinct().withColumn("content", F.xxhash64("flank")), "flanks"
    )
    distinct_flanks = flanks.groupBy("stem", "content", "flank").agg(
        F.min(F.struct("doc", "start")).alias("first"),
        F.count("*").alias("n_rows"),
        F.when(F.min("before") == F.max("before"), F.min("before"))
        .otherwise(LEFT_DIVERSE)
        .alias("before"),
    )
    schema = f"stem long, content long, n_rows long, length int, first struct<doc:{KEY_TYPE},start:int>"
    members = map_groups(
        distinct_flanks,
        "stem",
        partial(_split_repeat_groups, length=length),
        schema,
        batch_rows=250,
    )
    occurrences = lookup_join(
        flanks.drop("before", "flank"),
        materialize(members, "members"),
        ["stem", "content"],
    )
    return occurrences.select("doc", "start", "length", "first")


def _split_repeat_groups(
    flanks: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the members of all repeats in a batch of distinct flanks, using each stem's LCP interval tree."""
    flanks = flanks.sort_by([("stem", "ascending"), ("flank", "ascending")])
    flank_bytes = [
        np.frombuffer(value, np.uint8) for value in flanks["flank"].to_pylist()
    ]
    stems = flanks["stem"].to_numpy()
    preceding_bytes = flanks["before"].to_numpy()
    lcp = np.zeros(len(flanks), np.int64)
    for i in np.flatnonzero(stems[:-1] == stems[1:]):
        left, right = flank_bytes[i : i + 2]
        lcp[i + 1] = (
            length + np.append(left[: len(right)] != right[: len(left)], True).argmax()
        )
    is_repeat = (flanks["n_rows"].to_numpy() > 1) & (preceding_bytes == LEFT_DIVERSE)
    duplicate_lengths = is_repeat * (
        length + pc.binary_length(flanks["flank"]).to_numpy()
    )
    lengths, low, high = _find_maximal_repeats(lcp, preceding_bytes, duplicate_lengths)
    if not len(lengths):
        return
    members, (doc_keys, starts) = (
        expand_ranges(low, high - low),
        flanks["first"].flatten(),
    )
    _, ranks = np.unique(
        np.column_stack([*doc_keys.flatten(), starts]), axis=0, return_inverse=True
    )
    first = flanks["first"].take(
        _find_earliest_members(members, ranks[members], high - low)
    )
    passthrough_cols = {
        name: flanks[name].take(members) for name in ("stem", "content", "n_rows")
    }
    yield pa.record_batch(
        passthrough_cols
        | {"length": np.repeat(lengths, high - low).astype(np.int32), "first": first}
    )


@stored_step
def _later_spans(docs: DataFrame, min_bytes: int, bucket_segments: int) -> DataFrame:
    """Return the merged spans to remove from each document.

    An exact duplicate of an earlier document is removed in full and contains no first occurrence, so it is
    excluded from the search.
    """
    duplicate_docs = _later_copies(docs, min_bytes)
    occurrences = _find_repeat_occurrences(
        exclude_documents(docs, duplicate_docs),
        min_bytes,
        bucket_segments,
        outermost=True,
    )
    duplicate_spans = occurrences.filter(
        F.struct("doc", "start") != F.col("first")
    ).selectExpr("doc", "start", "start + length AS end")
    return merge_spans(duplicate_spans.unionByName(duplicate_docs))


@stored_step
def _later_copies(docs: DataFrame, min_bytes: int) -> DataFrame:
    digests = docs.select(
        document_key(),
        F.crc32("text").alias("checksum"),
        F.octet_length("text").alias("end"),
    )
    digests = materialize(
        digests.filter(F.col("end") >= min_bytes).select("*", "doc.digest"),
        "text-digests",
    )
    return find_later_occurrences(
        digests, ["digest", "checksum", "end"], ["doc"]
    ).selectExpr("doc", "0 AS start", "end")


def _find_repeat_occurrences(
    docs: DataFrame, min_bytes: int, bucket_segments: int, outermost: bool
) -> DataFrame:
    """Return the ``doc``, ``start`` and ``length`` of repeats within segments, with each group's ``first`` position."""
    segments = _split_skewed_buckets(
        _candidate_segments(docs, min_bytes), min_bytes, bucket_segments
    )
    members = _scan_buckets(segments, min_bytes, outermost)
    positions = segments.select("bucket", "content", "doc", "start")
    return lookup_join(positions, members, ["bucket", "content"]).select(
        "doc", (F.col("start") + F.col("offset")).alias("start"), "length", "first"
    )


def _choose_anchor_length(min_bytes: int) -> int:
    """Return an anchor length long enough to make chance matches rare and short enough for many windows to share."""
    return max(1, min(32, min_bytes // 2))


def _split_into_segments(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the concatenated text bytes and a batch with one row per segment.

    Each segment has its source ``row``, its ``start`` within that text, its ``position`` within the
    concatenated bytes, its ``length`` and its ``bucket``.
    """
    text, bounds = concat_utf8(texts)
    data = np.frombuffer(text, np.uint8)
    hashes = hash_ngrams(data, anchor_bytes)
    minimizers = find_minimizers(
        hashes,
        min_bytes - anchor_bytes + 1,
        bounds[:-1],
        np.maximum(np.diff(bounds) - min_bytes, 0),
    )
    columns = {
        "row": minimizers.text,
        "start": (minimizers.first_window - bounds[minimizers.text]).astype(np.int32),
        "position": minimizers.first_window,
        "length": minimizers.n_windows + min_bytes - 1,
        "bucket": hashes[minimizers.position].view(np.int64),
    }
    return data, pa.record_batch(columns)


def _attach_segment_bytes(
    data: np.ndarray, segments: pa.RecordBatch, docs: pa.Array
) -> Iterator[pa.RecordBatch]:
    width = segments["length"].to_numpy().max(initial=1)
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    for offset in range(0, len(segments), _SEGMENT_BATCH_SIZE):
        batch = segments.slice(offset, _SEGMENT_BATCH_SIZE)
        lengths = batch["length"].to_numpy()
        segment_bytes = to_binary_array(
            windows[batch["position"].to_numpy()][np.arange(width) < lengths[:, None]],
            lengths,
        )
        position_cols = {"doc": docs.take(batch["row"]), "start": batch["start"]}
        yield pa.record_batch(
            {**position_cols, "bucket": batch["bucket"], "bytes": segment_bytes}
        )


@stored_step
def _candidate_segments(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their ``bytes`` and the anchor hash as ``bucket``."""

    def extract_anchors(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, shard_segments = _split_into_segments(
            shard["text"], min_bytes, _choose_anchor_length(min_bytes)
        )
        yield shard_segments.select(["start", "bucket"]).add_column(
            0, "doc", shard["doc"].take(shard_segments["row"])
        )

    def extract_segments(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, shard_segments = _split_into_segments(
            shard["text"], min_bytes, _choose_anchor_length(min_bytes)
        )
        segment_keys = (
            shard_segments["row"].to_numpy() << 32 | shard_segments["start"].to_numpy()
        )
        candidate_keys = (
            pc.list_parent_indices(shard["starts"]).to_numpy() << 32
            | shard["starts"].flatten().to_numpy()
        )
        return _attach_segment_bytes(
            data,
            shard_segments.take(np.searchsorted(segment_keys, candidate_keys)),
            shard["doc"],
        )

    texts = docs.select(document_key(), "text")
    anchors = map_shards(texts, extract_anchors, _ANCHOR_SCHEMA, _SHARD_BYTES)
    candidate_starts = (
        stored_repeats(anchors, "bucket")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )
    segments = map_shards(
        texts.join(candidate_starts, "doc"),
        extract_segments,
        f"{_ANCHOR_SCHEMA}, bytes binary",
        _SHARD_BYTES,
    )
    return segments.withColumn("content", F.xxhash64("bytes"))


def _split_skewed_buckets(
    segments: DataFrame, min_bytes: int, bucket_segments: int
) -> DataFrame:
    """Split skewed buckets until none remain. With a full-window anchor, each bucket holds one distinct window."""
    completed = []
    anchor_bytes = _choose_anchor_length(min_bytes)
    while anchor_bytes < min_bytes:
        skewed_buckets = _crowded_buckets(segments, bucket_segments)
        if skewed_buckets.isEmpty():
            break
        skewed_buckets = broadcast_if_small(skewed_buckets)
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 5
        completed.append(segments.join(skewed_buckets, "bucket", "left_anti"))
        segments = _cut_finer(
            segments.join(skewed_buckets, "bucket", "left_semi"),
            min_bytes,
            anchor_bytes,
        )
    return union_all([*completed, segments])


@stored_step
def _crowded_buckets(segments: DataFrame, bucket_segments: int) -> DataFrame:
    bucket_sizes = segments.groupBy("bucket").agg(
        F.count_distinct("content").alias("size")
    )
    return bucket_sizes.filter(F.col("size") > bucket_segments).select("bucket")


@stored_step
def _cut_finer(segments: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    def extract_segments(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, shard_segments = _split_into_segments(
            shard["text"], min_bytes, anchor_bytes
        )
        start = pc.add(
            shard_segments["start"], shard["start"].take(shard_segments["row"])
        )
        return _attach_segment_bytes(
            data,
            shard_segments.drop_columns("start").append_column("start", start),
            shard["doc"],
        )

    texts = segments.select("doc", "start", F.col("bytes").alias("text"))
    subsegments = map_shards(
        texts, extract_segments, f"{_ANCHOR_SCHEMA}, bytes binary", _SHARD_BYTES
    )
    return subsegments.withColumn("content", F.xxhash64("bytes"))


@stored_step
def _scan_buckets(segments: DataFrame, min_bytes: int, outermost: bool) -> DataFrame:
    distinct_segments = segments.groupBy("bucket", "content", "bytes").agg(
        F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n_rows")
    )
    schema = f"bucket long, content long, n_rows long, offset int, length int, first struct<doc:{KEY_TYPE},start:int>"
    scan_batch = partial(_scan, min_bytes=min_bytes, outermost=outermost)
    return map_groups(distinct_segments, "bucket", scan_batch, schema, batch_rows=250)


def _scan(
    segments: pa.RecordBatch, min_bytes: int, outermost: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the members of all repeats in a batch of distinct segments, each with its ``offset`` in its segment.

    If ``outermost`` is set, skip members that add no bytes to the spans covered by later occurrences.
    """
    text, bounds = concat_utf8(segments["bytes"])
    data = np.frombuffer(text, np.uint8)
    sizes = np.diff(bounds) - 1
    has_duplicates = segments["n_rows"].to_numpy() > 1
    starts = expand_ranges(bounds[:-1], sizes - min_bytes + 1)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes - min_bytes + 1)
    order, lcp = build_enhanced_suffix_array(
        data, starts, bounds[segment_ids + 1] - 1 - starts
    )
    starts, segment_ids = starts[order], segment_ids[order]
    offsets = starts - bounds[segment_ids]

    lcp[lcp < min_bytes] = 0
    preceding_bytes = np.where(
        offsets > 0, data[starts - 1].astype(np.int16), LEFT_DIVERSE
    )
    duplicate_lengths = np.where(
        (offsets == 0) & has_duplicates[segment_ids], sizes[segment_ids], 0
    )
    lengths, low, high = _find_maximal_repeats(lcp, preceding_bytes, duplicate_lengths)
    if not len(lengths):
        return
    members, lengths = expand_ranges(low, high - low), np.repeat(lengths, high - low)
    doc_keys = segments["first"].field("doc")
    positions = segments["first"].field("start").to_numpy()[segment_ids] + offsets
    _, doc_ranks = np.unique(
        np.column_stack(doc_keys.flatten()), axis=0, return_inverse=True
    )
    earliest = _find_earliest_members(
        members, (doc_ranks[segment_ids] << 32 | positions)[members], high - low
    )
    if outermost:
        keep_mask = duplicate_lengths[members] == lengths
        later_indices = np.flatnonzero(earliest != members)
        keep_mask[
            later_indices[
                _outermost_span_mask(
                    starts[members[later_indices]], lengths[later_indices], len(data)
                )
            ]
        ] = True
        members, lengths, earliest = (
            members[keep_mask],
            lengths[keep_mask],
            earliest[keep_mask],
        )

    first = to_struct_array(
        doc=doc_keys.take(segment_ids[earliest]),
        start=positions[earliest].astype(np.int32),
    )
    repeat_cols = {
        "offset": offsets[members].astype(np.int32),
        "length": lengths.astype(np.int32),
        "first": first,
    }
    passthrough_cols = {
        name: segments[name].take(segment_ids[members])
        for name in ("bucket", "content", "n_rows")
    }
    yield pa.record_batch(passthrough_cols | repeat_cols)


def _find_maximal_repeats(
    lcp: np.ndarray, preceding_bytes: np.ndarray, duplicate_lengths: np.ndarray
) -> np.ndarray:
    """Return the lengths, lower bounds and exclusive upper bounds of the left-diverse LCP intervals.

    A segment that represents several identical copies is itself a repeat. Its length is given in
    ``duplicate_lengths``, and it is a leaf of the tree unless it is a prefix of an adjacent suffix.
    """
    max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    matched_indices = np.flatnonzero(max_lcp)
    intervals = list(
        left_diverse_intervals(
            lcp[matched_indices].tolist(), preceding_bytes[matched_indices].tolist()
        )
    )
    lengths, low, high = np.array(intervals, np.int64).reshape(-1, 3).T
    leaves = np.flatnonzero(duplicate_lengths > max_lcp)
    return np.hstack(
        [
            [lengths, matched_indices[low], matched_indices[high - 1] + 1],
            [duplicate_lengths[leaves], leaves, leaves + 1],
        ]
    )


def _find_earliest_members(
    members: np.ndarray, places: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Map each member to the member of its group with the smallest position. Groups must be contiguous."""
    min_positions = np.minimum.reduceat(places, lengths_to_offsets(group_sizes)[:-1])
    return np.repeat(
        members[places == np.repeat(min_positions, group_sizes)], group_sizes
    )


def _outermost_span_mask(
    starts: np.ndarray, lengths: np.ndarray, buffer_size: int
) -> np.ndarray:
    """Return a mask of the spans not contained in another span. All spans must lie within ``buffer_size``."""
    ends = starts + lengths
    max_ends = np.zeros(buffer_size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    max_ends = np.maximum.accumulate(max_ends)
    return (ends == max_ends[starts + 1]) & (ends > max_ends[starts])
