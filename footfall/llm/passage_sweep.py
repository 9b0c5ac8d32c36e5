"""Exhaustive passage search over the words not covered by an already known passage.

1. Every k-mer is a seed, with k small enough that every passage contains one. An uncovered seed is a *target*
   if enough nearby seeds also occur earlier for a passage to be possible. Two occurrence lookups find the
   targets and their earlier occurrences, covered or not, and only those occurrences are emitted as rows.
2. Each target is compared with all its earlier occurrences. Frequent seeds are partitioned into tiles.
3. Two occurrences with the same preceding word belong to one run of matches, which is evaluated at its first
   seed. A *fresh* target is compared with them regardless: it follows a covered seed, or starts at a multiple
   of ``bounds.reach``. Occurrences that follow a frequent seed's most common preceding word (``usual``) are
   partitioned separately, and tiles that would contain only skippable pairs are not generated.
4. Pairs are prefiltered using one-byte word codes, and dropped if they share too few words or short n-grams
   near the seed to form a passage. Text is fetched only for occurrences that are still in a candidate pair.
5. Pairs that share enough of those words in order are aligned exactly, highest score first. For each target,
   a tile reports the source with the longest run of matches from the seed, which covers the runs of the
   other sources.

A seed therefore costs (targets x occurrences) comparisons, but pairs are never materialized as rows. All tiles
are processed, in enough passes to keep their contexts on disk within roughly the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise, starmap
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.banded import (
    AlignmentBounds,
    find_best_passages,
    hold_passages,
    may_hold_passages,
    build_word_count_filter,
)
from footfall.llm.batches import (
    to_binary_array,
    unpack_binary_array,
    concat_utf8,
    map_groups,
    map_shards,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    find_true_runs,
)
from footfall.llm.census import (
    SeedOccurrenceLookup,
    with_lookup_results,
    map_single_rows,
    use_small_batches,
)
from footfall.llm.documents import KEY_TYPE
from footfall.llm.seeds import hash_ngrams, reduce_sliding_windows
from footfall.operators.joins import lookup_join, union_all
from footfall.session import materialize, stored_step

PASSAGE_SCHEMA = (
    "start int, end int, source_start int, source_end int, n_words int, identity double"
)

# Approximate number of targets, and of sources, per tile. Bounds task memory without dropping any pair.
TILE_PLACES = 4_000

# Minimum shuffle budget for contexts per pass, in bytes, regardless of corpus size.
MIN_TURN_BYTES = 128 << 20

_WHITESPACE_BYTES = bytes(byte for byte in range(256) if bytes([byte]).isspace())
_NON_WHITESPACE_TABLE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()
_CRC_TABLE = ~np.uint32([zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)])
_COVERED, _TARGET, _FRESH = range(3)
_OCCURRENCE_SCHEMA = f"doc {KEY_TYPE}, word int, seed long, before int, role byte"
_CONTEXT_SCHEMA = (
    f"{_OCCURRENCE_SCHEMA}, tile long, is_source boolean, low int, context binary"
)
_SHARD_SCHEMA = f"docs array<{KEY_TYPE}>, sizes array<int>, words binary, roles binary"

# Approximate size of a row excluding its context, measured in words of text.
_ROW_WORDS = 20

_LONG_WORD_BYTES = 24
_SHARD_BYTES = 1 << 20
_CONTEXT_ROWS = 2_000
_GRAM_BITS = 13
_BLOCK_SIZE = 128
_RING_WORDS = 10
_FILTER_BATCH_PAIRS = 8_192
_ALIGN_BATCH_PAIRS = 1_024


def sweep_uncovered_seeds(
    texts: DataFrame, covered: DataFrame, bounds: AlignmentBounds
) -> DataFrame:
    """Find passages shared by a ``doc`` and an ``earlier`` one, from all seeds outside the ``spans`` of ``covered``."""
    codes = materialize(
        map_shards(
            texts,
            _encode_documents,
            f"doc {KEY_TYPE}, n_bytes int, n_words int, text binary",
        ),
        "codes",
    )
    n_bytes, n_words = (
        total or 1 for total in codes.agg(F.sum("n_bytes"), F.sum("n_words")).first()
    )
    rows_per_pass = max(n_bytes, MIN_TURN_BYTES) / (
        2 * bounds.flank + bounds.seed_words
    )
    tiles = _promising_tiles(texts, covered, codes, n_words, rows_per_pass, bounds)
    align = partial(_aligned, texts=_wanted_texts(texts, tiles), bounds=bounds)
    return _process_in_passes(
        tiles,
        _estimate_context_volume(tiles, bounds) * n_bytes / n_words / rows_per_pass,
        align,
    )


def find_word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    return find_true_runs(np.frombuffer(text.translate(_NON_WHITESPACE_TABLE), bool))


def hash_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each lowercased word. Short words are vectorized, one byte position at a time."""
    text, sizes = text.lower(), np.minimum(ends - starts, _LONG_WORD_BYTES).astype(
        np.uint8
    )
    order = np.argsort(sizes, kind="stable")
    *finished_counts, n_short = np.searchsorted(
        sizes[order], np.arange(1, _LONG_WORD_BYTES + 1, dtype=np.uint8)
    )
    data = np.frombuffer(text, np.uint8)
    offsets = starts[order[:n_short]]
    crcs = np.full(n_short, 0xFFFFFFFF, np.uint32)
    for byte_idx, n_finished in enumerate(finished_counts):
        active_crcs = crcs[n_finished:]
        table_values = _CRC_TABLE.take(
            data[byte_idx:].take(offsets[n_finished:]) ^ active_crcs.astype(np.uint8)
        )
        active_crcs >>= 8
        active_crcs ^= table_values
    hashes = np.empty(len(order), np.uint32)
    long_idx = order[n_short:]
    hashes[order[:n_short]] = ~crcs
    hashes[long_idx] = [
        zlib.crc32(text[start:end])
        for start, end in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    ]
    return hashes


def _encode_documents(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each document's byte and word counts, with its ``text`` encoded as one nonzero byte per word."""
    data, doc_offsets = concat_utf8(shard["text"])
    starts, ends = find_word_spans(data)
    sizes = np.diff(np.searchsorted(starts, doc_offsets)).astype(np.int32)
    encoded_text = to_binary_array(
        (hash_words(data, starts, ends) % 255 + 1).astype(np.uint8), sizes
    )
    n_bytes = np.diff(doc_offsets).astype(np.int32)
    yield pa.record_batch(
        {
            "doc": shard["doc"],
            "n_bytes": n_bytes,
            "n_words": sizes,
            "text": encoded_text,
        }
    )


def _estimate_context_volume(tiles: DataFrame, bounds: AlignmentBounds) -> float:
    """Estimate an upper bound on the size of the materialized ``tiles``, in full contexts. Overlaps are shuffled once."""
    width = 2 * bounds.flank + bounds.seed_words
    n_rows = F.count("*")
    span_words = F.max("word") - F.min("word") + width + _ROW_WORDS * n_rows
    volumes = tiles.groupBy("tile", "doc").agg(
        F.least(span_words / width, n_rows).alias("contexts")
    )
    return volumes.agg(F.sum("contexts")).first()[0] or 0


def _process_in_passes(
    tiles: DataFrame, estimated_passes: float, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a materializing ``step`` to the materialized ``tiles`` in passes and union the results. Tiles are never split."""
    n_passes = max(ceil(estimated_passes), 1)
    return union_all(
        step(tiles.filter(F.pmod("tile", F.lit(n_passes)) == pass_idx))
        for pass_idx in range(n_passes)
    )


@stored_step
def _promising_tiles(
    texts: DataFrame,
    covered: DataFrame,
    codes: DataFrame,
    n_words: int,
    turn_rows: float,
    bounds: AlignmentBounds,
) -> DataFrame:
    """Return tiles of the occurrences that are still in a candidate pair after comparing their ``codes``."""
    tiles = _seed_tiles(texts, covered, n_words, bounds)
    paired = _process_in_passes(
        tiles,
        tiles.count() / turn_rows,
        partial(_with_partner, codes=codes, bounds=bounds),
    )
    occurrences = paired.groupBy("doc", "word", "seed", "before").agg(
        F.max("role").alias("role")
    )
    return _assign_tiles(materialize(occurrences, "partners"))


@stored_step
def _seed_tiles(
    texts: DataFrame, covered: DataFrame, n_words: int, bounds: AlignmentBounds
) -> DataFrame:
    with use_small_batches(texts.sparkSession):
        occurrences = needed_places(texts, covered, n_words, bounds)
    return _assign_tiles(occurrences)


@stored_step
def needed_places(
    texts: DataFrame, covered: DataFrame, n_words: int, bounds: AlignmentBounds
) -> DataFrame:
    """Return the targets and all earlier occurrences of their seeds. ``n_words`` is the approximate corpus size."""
    lookup = SeedOccurrenceLookup.of(
        partial(_hash_seeds, bounds=bounds, least_role=_TARGET), n_words, step=-1
    )
    shards = with_lookup_results(
        _shards_with_targets(texts, covered, n_words, bounds), lookup
    )
    return map_single_rows(
        shards,
        partial(_emit_seed_occurrences, census=lookup, bounds=bounds),
        _OCCURRENCE_SCHEMA,
    )


@stored_step
def _shards_with_targets(
    texts: DataFrame, covered: DataFrame, n_words: int, bounds: AlignmentBounds
) -> DataFrame:
    """Build the shards, marking seeds that cannot be part of any passage as covered."""
    lookup = SeedOccurrenceLookup.of(
        partial(_hash_seeds, bounds=bounds, least_role=_COVERED), n_words
    )

    def prune_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, _, roles = _unpack_shard(shard)
        _, rows, _ = _seed_positions(sizes, bounds)
        roles = roles * _passage_candidate_mask(lookup.found(shard), rows, bounds)
        yield shard.drop_columns(["roles", "answers"]).append_column(
            "roles", pa.array([roles.tobytes()])
        )

    return map_single_rows(
        with_lookup_results(_shards(texts, covered, bounds), lookup),
        prune_shard,
        f"shard long, {_SHARD_SCHEMA}",
    )


@stored_step
def _shards(texts: DataFrame, covered: DataFrame, bounds: AlignmentBounds) -> DataFrame:
    """Deduplicate the documents and pack them into rows whose ``shard`` id increases in corpus order."""
    combined = union_all([texts, covered]).repartitionByRange("doc")
    docs = combined.groupBy("doc").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("text", "spans"))
    )
    shards = map_shards(
        docs.orderBy("doc"),
        partial(_pack_shard, bounds=bounds),
        _SHARD_SCHEMA,
        _SHARD_BYTES,
    )
    return shards.withColumn("shard", F.monotonically_increasing_id())


@stored_step
def _shared_seeds(places: DataFrame) -> DataFrame:
    """Return the seeds with a pair to compare, and the number of tile rows (targets) and columns (sources) for each.

    ``usual`` is the most common preceding word, set only for seeds that span multiple tiles. *Inner* targets are
    the non-fresh targets that follow it.
    """
    by_prev_word = places.groupBy("seed", "before").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("role") != _COVERED).alias("n_targets"),
        F.count_if(F.col("role") == _TARGET).alias("n_inner"),
    )
    seeds = by_prev_word.groupBy("seed").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_targets").alias("n_targets"),
        F.max(F.struct("n_rows", "before", "n_inner")).alias("most"),
    )
    seeds = seeds.filter(
        "n_rows > 1 AND n_targets > 0 AND (n_targets > most.n_inner OR n_rows > most.n_rows)"
    )
    usual = F.when(F.col("n_rows") > TILE_PLACES, F.col("most"))
    n_usual = F.zeroifnull(usual["n_rows"])
    n_inner = F.zeroifnull(usual["n_inner"])
    counts = {
        "open_rows": F.col("n_targets") - n_inner,
        "inner_rows": n_inner,
        "open_columns": F.col("n_rows") - n_usual,
        "usual_columns": n_usual,
    }
    bucket_counts = (
        F.ceil(count / TILE_PLACES).alias(name) for name, count in counts.items()
    )
    return seeds.select(
        "seed", "n_rows", usual["before"].alias("usual"), *bucket_counts
    )


def _seed_positions(
    sizes: np.ndarray, bounds: AlignmentBounds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given document word counts, return each seed's word index in the shard, document row and word index in the document."""
    word_offsets = lengths_to_offsets(sizes)
    seed_counts = np.maximum(sizes - bounds.seed_words + 1, 0)
    seed_starts = expand_ranges(word_offsets[:-1], seed_counts)
    rows = np.repeat(np.arange(len(sizes)), seed_counts)
    return seed_starts, rows, seed_starts - word_offsets[rows]


def _pack_shard(
    shard: pa.RecordBatch, bounds: AlignmentBounds
) -> Iterator[pa.RecordBatch]:
    """Pack a shard into one row of keys (``docs``), word counts (``sizes``), word hashes (``words``) and seed ``roles``."""
    data, doc_offsets = concat_utf8(shard["text"])
    starts, ends = find_word_spans(data)
    sizes = np.diff(np.searchsorted(starts, doc_offsets))
    seed_starts, rows, word_idx = _seed_positions(sizes, bounds)

    spans = shard["spans"].flatten()
    base_offsets = doc_offsets[pc.list_parent_indices(shard["spans"]).to_numpy()]
    low, high = (
        np.searchsorted(starts, base_offsets + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_covered = np.zeros(len(starts), bool)
    is_covered[
        expand_ranges(low, np.maximum(high - low - bounds.seed_words + 1, 0))
    ] = True
    is_fresh = is_covered[seed_starts - 1] | (word_idx % bounds.reach == 0)
    roles = np.select(
        [is_covered[seed_starts] | (sizes[rows] < bounds.min_words), is_fresh],
        [_COVERED, _FRESH],
        _TARGET,
    )
    yield pa.record_batch(
        {
            "docs": pa.ListArray.from_arrays([0, len(shard)], shard["doc"]),
            "sizes": pa.array([sizes.astype(np.int32)]),
            "words": [hash_words(data, starts, ends).tobytes()],
            "roles": [roles.astype(np.int8).tobytes()],
        }
    )


def _unpack_shard(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word counts, word hashes and seed roles of a packed shard."""
    words = shard["words"][0].as_py()
    roles = shard["roles"][0].as_py()
    return (
        shard["sizes"].flatten().to_numpy(),
        np.frombuffer(words, np.uint32),
        np.frombuffer(roles, np.int8),
    )


def _hash_seeds(
    shard: pa.RecordBatch, bounds: AlignmentBounds, least_role: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes, words, roles = _unpack_shard(shard)
    seed_starts, _, _ = _seed_positions(sizes, bounds)
    return (
        hash_ngrams(np.pad(words, (0, bounds.seed_words)), bounds.seed_words)[
            seed_starts
        ],
        roles >= least_role,
    )


def _passage_candidate_mask(
    is_repeat: np.ndarray, rows: np.ndarray, bounds: AlignmentBounds
) -> np.ndarray:
    """Return a mask of the repeated seeds that lie in a document window with enough repeats for a passage.

    A run of m matches contains m - k + 1 repeated seeds, and a passage has at most one more run than it has edits.
    This gives a lower bound on its repeats that is linear in its length, so windows can be tested with prefix sums.
    """
    overlap = bounds.seed_words - 1
    weight = bounds.gain + bounds.cost
    min_seeds = bounds.min_words - bounds.seed_words + 1
    if len(is_repeat) < min_seeds:
        return np.zeros_like(is_repeat)
    penalty = bounds.cost - overlap * bounds.gain
    scores = weight * is_repeat - penalty
    # Penalize document boundaries by more than any window can score.
    prefix_sums = np.cumsum(scores) - rows * (
        2 * weight * (bounds.min_words + 2 * bounds.reach)
    )
    min_start_sums = reduce_sliding_windows(
        np.pad(prefix_sums - scores, (bounds.reach, 0), "edge"),
        bounds.reach + 1,
        np.minimum,
    )
    max_end_sums = reduce_sliding_windows(
        np.pad(prefix_sums, (0, bounds.reach), "edge"), bounds.reach + 1, np.maximum
    )
    meets_threshold = max_end_sums[min_seeds - 1 :] - min_start_sums[
        : len(prefix_sums) - min_seeds + 1
    ] >= overlap * (penalty - weight)
    return is_repeat & reduce_sliding_windows(
        np.pad(meets_threshold, min_seeds - 1), min_seeds, np.logical_or
    )


def _emit_seed_occurrences(
    shard: pa.RecordBatch, census: SeedOccurrenceLookup, bounds: AlignmentBounds
) -> Iterator[pa.RecordBatch]:
    """Yield each target and source with its ``word`` index, ``seed``, ``role`` and preceding word hash (``before``)."""
    sizes, words, roles = _unpack_shard(shard)
    seeds, is_target = census.seeds(shard)
    selected = np.flatnonzero(is_target | census.found(shard))
    seed_starts, rows, word_idx = (
        indices[selected] for indices in _seed_positions(sizes, bounds)
    )
    yield pa.record_batch(
        {
            "doc": shard["docs"].flatten().take(rows),
            "word": word_idx.astype(np.int32),
            "seed": seeds[selected].view(np.int64),
            "before": (words[seed_starts - 1] * (word_idx > 0)).astype(np.int32),
            "role": roles[selected],
        }
    )


def _assign_tiles(places: DataFrame) -> DataFrame:
    """Replicate the materialized occurrences so that each required target-source pair of a seed lands in one ``tile``."""
    is_usual = F.col("before").eqNullSafe(F.col("usual"))
    is_target = F.col("role") != _COVERED
    is_inner = is_usual & (F.col("role") == _TARGET)
    open_rows = F.col("open_rows")
    open_columns = F.col("open_columns")
    height = open_rows + F.col("inner_rows")
    width = open_columns + F.col("usual_columns")

    def hash_bucket(bucket_count_col: str) -> Column:
        return F.pmod(F.hash("doc", "word"), F.greatest(bucket_count_col, F.lit(1)))

    def cell_range(start: Column, count: Column, step: Column) -> Column:
        cell_ids = F.sequence(start, start + (count - 1) * step, step)
        return F.when(count > 0, cell_ids).otherwise(F.array().cast("array<long>"))

    row = F.when(is_inner, open_rows + hash_bucket("inner_rows")).otherwise(
        hash_bucket("open_rows")
    )
    column = F.when(is_usual, open_columns + hash_bucket("usual_columns")).otherwise(
        hash_bucket("open_columns")
    )
    source_cells = cell_range(
        column, F.when(is_usual, open_rows).otherwise(height), width
    )
    target_cells = cell_range(
        row * width,
        F.when(is_inner, open_columns).otherwise(width),
        F.lit(1).cast("long"),
    )
    cells = F.when(is_target, F.array_union(source_cells, target_cells)).otherwise(
        source_cells
    )
    joined = lookup_join(places, _shared_seeds(places), ["seed"])
    return joined.withColumn("cell", F.explode(cells)).select(
        *("doc", "word", "seed", "before"),
        F.when(F.floor(F.col("cell") / width) == row, F.col("role"))
        .otherwise(_COVERED)
        .cast("byte")
        .alias("role"),
        F.xxhash64("seed", "cell").alias("tile"),
        (F.col("cell") % width == column).alias("is_source"),
    )


@stored_step
def _wanted_texts(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Keep only the texts referenced by ``tiles``, to avoid shuffling the whole corpus in every pass."""
    return texts.join(tiles.select("doc").distinct().hint("merge"), "doc", "left_semi")


def _with_contexts(
    tiles: DataFrame, texts: DataFrame, bounds: AlignmentBounds, exact: bool
) -> DataFrame:
    occurrences_by_doc = tiles.groupBy("doc").agg(
        F.collect_list(F.struct(*tiles.drop("doc").columns)).alias("places")
    )
    joined = texts.select("doc", "text").join(occurrences_by_doc.hint("merge"), "doc")
    return map_shards(
        joined,
        partial(_extract_contexts, bounds=bounds, exact=exact),
        _CONTEXT_SCHEMA,
        _SHARD_BYTES,
    )


def _extract_contexts(
    shard: pa.RecordBatch, bounds: AlignmentBounds, exact: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the words around each occurrence from byte offset ``low``, as text if ``exact`` and as codes otherwise.

    Overlapping contexts of a document within a tile are merged. The first occurrence (the *owner*) stores the
    merged context, and the others store an empty one.
    """
    data, doc_offsets = concat_utf8(shard["text"])
    occurrences = shard["places"].flatten()
    rows = pc.list_parent_indices(shard["places"]).to_numpy()
    word_idx, tile_ids = (
        occurrences.field(name).to_numpy() for name in ("word", "tile")
    )
    if exact:
        starts, ends = find_word_spans(data)
        word_offsets = np.searchsorted(starts, doc_offsets)
        doc_start = word_offsets[rows]
        doc_end = word_offsets[rows + 1]
    else:
        doc_start = doc_offsets[rows]
        doc_end = doc_offsets[rows + 1] - 1
    low = np.maximum(doc_start + word_idx - bounds.flank, doc_start)
    high = np.minimum(doc_start + word_idx + bounds.seed_words + bounds.flank, doc_end)
    order = np.lexsort((doc_start + word_idx, tile_ids))
    low, high, rows = low[order], high[order], rows[order]
    owners = find_run_starts(tile_ids[order], np.cumsum(low >= np.roll(high, 1)))
    if exact:
        low, high = starts[low], ends[high - 1]
    sizes = np.zeros_like(low)
    sizes[owners] = np.maximum.reduceat(high, owners) - low[owners]

    metadata = pa.RecordBatch.from_struct_array(occurrences.take(order)).add_column(
        0, "doc", shard["doc"].take(rows)
    )
    metadata = metadata.append_column(
        "low", pa.array((low - doc_offsets[rows]).astype(np.int32))
    )
    for chunk in np.split(np.arange(len(rows)), owners[_CONTEXT_ROWS::_CONTEXT_ROWS]):
        chunk_owners = chunk[sizes[chunk] > 0]
        text = b"".join(
            [
                data[start : start + size]
                for start, size in zip(
                    low[chunk_owners].tolist(), sizes[chunk_owners].tolist()
                )
            ]
        )
        yield metadata.take(chunk).append_column(
            "context", to_binary_array(np.frombuffer(text, np.uint8), sizes[chunk])
        )


def _expand_contexts(
    tiles: pa.RecordBatch,
    words: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    bounds: AlignmentBounds,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's zero-padded context, its owner row, and its seed's word offset in the owner's context.

    ``words`` holds the concatenated codes of all stored contexts, and ``sizes`` the number of words each row stores.
    """
    order = np.lexsort((positions, tiles["tile"].to_numpy()))
    word_idx = tiles["word"].to_numpy()
    owners = np.empty_like(order)
    owners[order] = order[
        np.maximum.accumulate(np.arange(len(order)) * (sizes[order] > 0))
    ]
    seed_offsets = word_idx - np.maximum(word_idx[owners] - bounds.flank, 0)
    padded_offsets = lengths_to_offsets(sizes + bounds.flank * (sizes > 0))
    padded = np.zeros(padded_offsets[-1] + bounds.flank, words.dtype)
    padded[expand_ranges(padded_offsets[:-1] + bounds.flank, sizes)] = words
    return (
        sliding_window_view(padded, 2 * bounds.flank + bounds.seed_words)[
            padded_offsets[owners] + seed_offsets
        ],
        owners,
        seed_offsets,
    )


@stored_step
def _aligned(tiles: DataFrame, texts: DataFrame, bounds: AlignmentBounds) -> DataFrame:
    schema = f"doc {KEY_TYPE}, earlier {KEY_TYPE}, {PASSAGE_SCHEMA}"
    contexts = _with_contexts(tiles, texts, bounds, exact=True)
    return map_groups(
        contexts, "tile", partial(_align_batch, bounds=bounds), schema, batch_rows=2_500
    )


@stored_step
def _with_partner(
    places: DataFrame, codes: DataFrame, bounds: AlignmentBounds
) -> DataFrame:
    """Keep the occurrences in a candidate pair. A target paired only with later occurrences is kept as a source."""

    def filter_batch(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        positions = _global_positions(tiles)
        codes, _, _ = _expand_contexts(
            tiles, *unpack_binary_array(tiles["context"], np.uint8), positions, bounds
        )
        is_target, is_source = _flag_candidate_rows(tiles, codes, positions, bounds)
        roles = np.where(is_target, tiles["role"].to_numpy(), _COVERED).astype(np.int8)
        occurrences = tiles.select(["doc", "word", "seed", "before"]).append_column(
            "role", pa.array(roles)
        )
        yield occurrences.filter(is_target | is_source)

    contexts = _with_contexts(places, codes, bounds, exact=False)
    return map_groups(
        contexts, "tile", filter_batch, _OCCURRENCE_SCHEMA, batch_rows=2_000
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _rebatch_pairs(batches: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup pairs into batches of ``size``, since comparing a small batch takes almost as long as a full one."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += batch.shape[1]
        if count >= size:
            *full_batches, remainder = np.hsplit(
                np.hstack(buffer), range(size, count + 1, size)
            )
            yield from full_batches
            buffer, count = [remainder], remainder.shape[1]
    if count:
        yield np.hstack(buffer)


def _global_positions(tiles: pa.RecordBatch) -> np.ndarray:
    """Return positions in corpus order. Differences are word distances within a document, and very large across documents."""
    ids, digests = (
        np.unique(field, return_inverse=True)[1] for field in tiles["doc"].flatten()
    )
    _, doc_ranks = np.unique(ids * len(tiles) + digests, return_inverse=True)
    return doc_ranks << 32 | tiles["word"].to_numpy()


def _hash_ngrams(codes: np.ndarray, bounds: AlignmentBounds) -> np.ndarray:
    """Hash each n-gram, with the side of the seed it starts on, to a small positive integer, or 0 outside the text."""
    n_ngrams = codes.shape[1] - bounds.gram_words + 1
    hashes = (np.arange(n_ngrams) < bounds.flank).astype(np.uint16) << 8
    for offset in range(bounds.gram_words):
        hashes = (hashes + codes[:, offset : offset + n_ngrams]) * np.uint16(0x9E37)
    return ((hashes >> 16 - _GRAM_BITS) + 1) * (
        (codes[:, :n_ngrams] > 0) & (codes[:, -n_ngrams:] > 0)
    )


def _build_ring_thresholds(bounds: AlignmentBounds) -> list[tuple[np.ndarray, int]]:
    """Group a context's n-grams into rings by distance from the seed.

    Each ring is paired with the minimum cumulative number of n-grams shared by a passage that ends in it.
    """
    starts = np.arange(
        -bounds.flank, bounds.flank + bounds.seed_words - bounds.gram_words + 1
    )
    span_words = np.maximum(bounds.seed_words - starts, starts + bounds.gram_words)
    max_span = bounds.seed_words + bounds.reach
    boundaries = [0, *range(bounds.min_words, max_span, _RING_WORDS), max_span]
    return [
        (
            np.flatnonzero((span_words > low) & (span_words <= high)),
            bounds.shared_grams(max(low + 1, bounds.min_words)),
        )
        for low, high in pairwise(boundaries)
    ]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
    codes: np.ndarray,
    positions: np.ndarray,
    bounds: AlignmentBounds,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield target rows, source rows, and a mask of the pairs that must be compared and share enough n-grams.

    Hash collisions can only cause false positives.
    """
    tile_ids, prev_words, roles = (
        tiles[name].to_numpy() for name in ("tile", "before", "role")
    )
    order = np.lexsort((positions, prev_words, tile_ids))
    targets = np.flatnonzero(roles != _COVERED)
    # A row is paired with the rows ranked from the start of its tile up to its own rank. Small dtypes compare faster.
    index_dtype = np.min_scalar_type(len(tiles))
    ranks = np.argsort(np.lexsort((positions, tile_ids))).astype(index_dtype)
    tile_starts = np.searchsorted(tile_ids, tile_ids).astype(index_dtype)
    prev_words = np.unique(prev_words, return_inverse=True)[1].astype(index_dtype)
    excluded_words = np.where(roles == _FRESH, len(tiles), prev_words)
    # N-grams are the most selective filter for ordinary text, and unigrams for repetitive text.
    filters = [
        _build_ngram_filter(codes, filter_bounds)
        for filter_bounds in (bounds, bounds._replace(gram_words=1))
    ]

    for block in _iter_chunks(
        order[tiles["is_source"].to_numpy(zero_copy_only=False)[order]], _BLOCK_SIZE
    ):
        block_targets = targets[
            (tile_starts[targets] <= tile_starts[block[-1]])
            & (ranks[targets] > ranks[block].min())
        ]
        if (prev_words[block] == prev_words[block[0]]).all():
            block_targets = block_targets[
                excluded_words[block_targets] != prev_words[block[0]]
            ]
        pair_mask = (tile_starts[block_targets, None] <= ranks[block]) & (
            ranks[block_targets, None] > ranks[block]
        )
        pair_mask &= excluded_words[block_targets, None] != prev_words[block]
        for ngram_filter in filters:
            active = pair_mask.any(axis=1)
            block_targets = block_targets[active]
            pair_mask = pair_mask[active]
            if len(block_targets):
                pair_mask &= ngram_filter(
                    block_targets, block, np.flatnonzero(pair_mask.any(axis=0))
                )
        yield block_targets, block, pair_mask


def _build_ngram_filter(
    codes: np.ndarray, bounds: AlignmentBounds
) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Build a filter for which targets share enough n-grams with which block rows. Only rows at ``active_idx`` can pass."""
    ngrams = _hash_ngrams(codes, bounds)
    rings = _build_ring_thresholds(bounds)
    presence = np.zeros(((1 << _GRAM_BITS) + 1, _BLOCK_SIZE), np.uint8)

    def shares_enough_ngrams(
        targets: np.ndarray, block: np.ndarray, active_idx: np.ndarray
    ) -> np.ndarray:
        flat_idx = ngrams[block[active_idx]].astype(np.intp)
        flat_idx *= _BLOCK_SIZE
        flat_idx += active_idx[:, None]
        presence.reshape(-1)[flat_idx], presence[0] = 1, 0
        mask = np.zeros((len(targets), _BLOCK_SIZE), bool)
        for rows, chunk_mask in zip(
            _iter_chunks(targets, _BLOCK_SIZE), _iter_chunks(mask, _BLOCK_SIZE)
        ):
            target_ngrams = ngrams[rows].T
            n_shared = np.zeros(chunk_mask.shape, np.min_scalar_type(ngrams.shape[1]))
            for ring, min_shared in rings:
                for ring_chunk in _iter_chunks(ring, 2 * _RING_WORDS):
                    n_shared += np.add.reduce(
                        presence.take(target_ngrams[ring_chunk], axis=0),
                        dtype=n_shared.dtype,
                    )
                chunk_mask |= n_shared >= min_shared
        presence.fill(0)
        return mask[:, : len(block)]

    return shares_enough_ngrams


def _flag_candidate_rows(
    tiles: pa.RecordBatch,
    codes: np.ndarray,
    positions: np.ndarray,
    bounds: AlignmentBounds,
) -> np.ndarray:
    """Return two masks: the rows that are the target of a candidate pair, and those that are the source of one."""
    is_target, is_source = flags = np.zeros((2, len(tiles)), bool)
    for targets, sources, pair_mask in _iter_candidate_pairs(
        tiles, codes, positions, bounds
    ):
        is_target[targets] |= pair_mask.any(axis=1)
        is_source[sources] |= pair_mask.any(axis=0)
    return flags


def _order_pairs_by_rank(targets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return indices that put every target's best pair first, then every target's second best, and so on."""
    order = np.lexsort((-scores, targets))
    ranks = np.arange(len(order)) - np.searchsorted(targets[order], targets[order])
    return order[np.argsort(ranks, kind="stable")]


def _select_best_sources(
    tiles: pa.RecordBatch,
    codes: np.ndarray,
    positions: np.ndarray,
    bounds: AlignmentBounds,
) -> np.ndarray:
    """Return the rows of the targets that have a passage, and the row of the highest-scoring source for each.

    Sources are scored by the length of the run of matches from the seed, with ties going to the earliest source.
    """
    rows_by_rank = np.argsort(-positions)
    n_rows = len(tiles)
    ranks = np.argsort(rows_by_rank)
    best_scores = np.full(n_rows, bounds.seed_words * n_rows - 1)
    forward_codes = codes[:, bounds.flank : codes.shape[1] - bounds.band]
    byte_codes = (
        np.append(0, np.arange(codes.max()) % 255 + 1).astype(np.uint8).take(codes)
    )
    word_count_filter = build_word_count_filter(byte_codes, bounds)

    def prune_candidates(
        block_targets: np.ndarray, block: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        target_idx, source_idx = np.divmod(np.flatnonzero(pair_mask), len(block))
        targets, sources = pairs = np.stack(
            [block_targets[target_idx], block[source_idx]]
        )
        required_idx = (best_scores[targets] - ranks[sources]) // n_rows
        clipped_idx = np.minimum(required_idx, forward_codes.shape[1] - 1)
        target_code = forward_codes[targets, clipped_idx]
        return pairs[
            :,
            (required_idx == clipped_idx)
            & (target_code > 0)
            & (target_code == forward_codes[sources, clipped_idx]),
        ]

    def filter_above_best(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, pairs[2] > best_scores[pairs[0]]]

    def score_pairs(pairs: np.ndarray) -> np.ndarray:
        targets, sources = pairs
        target_codes = forward_codes[targets]
        is_mismatch = (target_codes != forward_codes[sources]) | (target_codes == 0)
        run_lengths = np.where(
            is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), forward_codes.shape[1]
        )
        scores = run_lengths * n_rows + ranks[sources]
        is_verbatim = run_lengths >= bounds.min_words
        np.maximum.at(best_scores, targets[is_verbatim], scores[is_verbatim])
        pairs = filter_above_best(np.stack([targets, sources, scores]))
        return pairs[:, word_count_filter(*pairs[:2])] if pairs.size else pairs

    def filter_pairs(pairs: np.ndarray, predicate: Callable) -> np.ndarray:
        targets, sources, _ = pairs
        distances = positions[targets] - positions[sources]
        return (
            pairs[:, predicate(codes[targets], codes[sources], distances, bounds)]
            if pairs.size
            else pairs
        )

    candidates = starmap(
        prune_candidates, _iter_candidate_pairs(tiles, byte_codes, positions, bounds)
    )
    for pairs in _rebatch_pairs(
        map(score_pairs, _rebatch_pairs(candidates, _FILTER_BATCH_PAIRS)),
        _FILTER_BATCH_PAIRS,
    ):
        pairs = pairs[:, _order_pairs_by_rank(pairs[0], pairs[2])]
        while pairs.size:
            batch, pairs = np.hsplit(filter_above_best(pairs), [_ALIGN_BATCH_PAIRS])
            matched_targets, _, scores = filter_pairs(
                filter_pairs(batch, may_hold_passages), hold_passages
            )
            np.maximum.at(best_scores, matched_targets, scores)
    targets = np.flatnonzero(best_scores >= bounds.seed_words * n_rows)
    return np.stack([targets, rows_by_rank[best_scores[targets] % n_rows]])


def _align_batch(
    tiles: pa.RecordBatch, bounds: AlignmentBounds
) -> Iterator[pa.RecordBatch]:
    """Yield each target's passage, aligned to the earliest source with the longest run of matches from the seed."""
    data, context_offsets = concat_utf8(tiles["context"])
    starts, ends = find_word_spans(data)
    word_offsets = np.searchsorted(starts, context_offsets)
    word_bytes = np.frombuffer(
        data.translate(_LOWERCASE_TABLE, _WHITESPACE_BYTES), np.uint8
    )
    words = to_binary_array(word_bytes, ends - starts).dictionary_encode()
    word_ids = (words.indices.to_numpy() + 1).astype(
        np.min_scalar_type(len(words.dictionary))
    )
    positions = _global_positions(tiles)
    codes, owners, seed_offsets = _expand_contexts(
        tiles, word_ids, np.diff(word_offsets), positions, bounds
    )
    best_pairs = _select_best_sources(tiles, codes, positions, bounds)

    def to_byte_spans(
        rows: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
    ) -> np.ndarray:
        owner_rows = owners[rows]
        seed_starts = word_offsets[owner_rows] + seed_offsets[rows]
        spans = np.stack(
            [
                starts[seed_starts - n_before],
                ends[seed_starts + bounds.seed_words - 1 + n_after],
            ]
        )
        return (
            spans - context_offsets[owner_rows] + tiles["low"].to_numpy()[owner_rows]
        ).astype(np.int32)

    for targets, sources in _rebatch_pairs([best_pairs], _ALIGN_BATCH_PAIRS):
        distances = positions[targets] - positions[sources]
        n_before, n_after, *source_extents, identity = find_best_passages(
            codes[targets], codes[sources], distances, bounds
        )
        spans = *to_byte_spans(targets, n_before, n_after), *to_byte_spans(
            sources, *source_extents
        )
        yield pa.record_batch(
            {
                "doc": tiles["doc"].take(targets),
                "earlier": tiles["doc"].take(sources),
                **dict(zip(("start", "end", "source_start", "source_end"), spans)),
                "n_words": (n_before + bounds.seed_words + n_after).astype(np.int32),
                "identity": identity,
            }
        )
