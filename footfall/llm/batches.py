"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target bytes of text that a task processes at once. A shard may exceed this by less than its last text.
SHARD_BYTES = 2 << 20

_PYTHON_CHUNK_ROWS = 256

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to shards of the ``text`` column, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[shard]) for shard in _split_into_shards(texts, shard_bytes)]
        )

    return F.arrow_udf(apply, result_type)(F.coalesce("text", F.lit("")))


def map_shards(
    df: DataFrame, func: BatchFunction, schema: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Apply ``func`` to each shard of ``df``, after dropping rows with a null ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _split_into_shards(batch["text"], shard_bytes):
                yield from func(batch[shard])

    return df.dropna(subset="text").mapInArrow(apply, schema)


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    passthrough_cols: list[str],
    added_schema: str,
) -> DataFrame:
    """Flat-map each row to its ``passthrough_cols`` plus each ``added_schema`` tuple that ``func`` returns.

    ``func`` receives the remaining columns as arguments. Rows are converted in small chunks because Python
    objects take many times more memory than Arrow data.
    """
    added_fields = StructType.fromDDL(added_schema)
    input_cols = df.drop(*passthrough_cols).columns
    result_type = pa.list_(to_arrow_type(added_fields))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, _PYTHON_CHUNK_ROWS)
            for batch in batches
            for i in range(0, len(batch), _PYTHON_CHUNK_ROWS)
        ):
            results = pa.array(
                map(list, map(func, *(chunk[name].to_pylist() for name in input_cols))),
                result_type,
            )
            columns = [
                *chunk.select(passthrough_cols)
                .take(pc.list_parent_indices(results))
                .columns,
                *results.flatten().flatten(),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_cols, *added_fields.names]
            )

    return df.mapInArrow(
        apply, StructType([*df.select(*passthrough_cols).schema, *added_fields])
    )


def _split_into_shards(texts: pa.Array, shard_bytes: int) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    shard_starts = find_run_starts((np.cumsum(sizes) - sizes) // shard_bytes)
    return [slice(*bounds) for bounds in pairwise([*shard_starts.tolist(), len(texts)])]


def map_groups(
    df: DataFrame, key: str, func: BatchFunction, schema: str, batch_rows: int
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike a grouped map, this avoids one call per group. A batch may exceed ``batch_rows`` by less than
    its last group, so the caller must bound the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            group_starts = find_run_starts(pending[key].to_numpy())
            batch_starts = group_starts[
                find_run_starts(group_starts // batch_rows)
            ].tolist()
            for start, end in pairwise(batch_starts):
                yield from func(pending[start:end])
            pending = pending[batch_starts[-1] :]
        if pending is not None:
            yield from func(pending)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as newline-terminated UTF-8, and their start offsets followed by the total length."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*values, b""]), lengths_to_offsets(
        [len(value) + 1 for value in values]
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the indices where a run of equal values starts in ``values`` or in any of ``others``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    for other in others:
        is_start[1:] |= other[1:] != other[:-1]
    return np.flatnonzero(is_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values, such as the words in a letter mask."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    (edges,) = (padded[1:] != padded[:-1]).nonzero()
    return edges[::2], edges[1::2]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split the bytes of ``data`` into an Arrow binary array with the given value lengths."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_binary_array(
    values: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat zero-copy ``dtype`` view of the binary values, and the number of items in each value."""
    if not len(values):
        return np.empty(0, dtype), np.empty(0, np.int64)
    values = values.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data, dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]),
        np.diff(offsets) // itemsize,
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
