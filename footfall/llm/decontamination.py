"""Benchmark decontamination using suffix arrays of the training text.

Each task splits its documents into shards and builds a suffix array over each shard's words. Every
suffix of every benchmark item is binary-searched in it one word at a time, which yields its longest
verbatim match as well as all occurrences of its first window. The search never shuffles the corpus.
The benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window*
is ``window_words`` consecutive words of an item, or all words of a shorter, non-empty item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    to_binary_array,
    concat_utf8,
    map_shards,
    apply_text_udf,
    expand_ranges,
    find_run_starts,
    find_true_runs,
)
from footfall.llm.documents import (
    KEY_TYPE,
    document_id,
    document_key,
    text_or_empty,
    join_document_results,
    exclude_documents,
)
from footfall.llm.spans import merge_spans, coalesce_spans, total_length
from footfall.llm.suffix_arrays import batch_lower_bound, build_suffix_array
from footfall.operators.joins import union_all
from footfall.operators.running_totals import add_exclusive_running_totals
from footfall.session import materialize, stored_step

WINDOW_WORDS = 10

# Target bytes of benchmark text per broadcast. A block may exceed this by less than its last item.
BLOCK_BYTES = 8 << 20

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class EncodedTexts(NamedTuple):
    """Texts encoded as 1-based token IDs, with their start offsets in ``firsts``.

    Zero terminates each text and also represents out-of-vocabulary words.
    """

    tokens: np.ndarray
    firsts: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each position."""
        text_indices = np.searchsorted(self.firsts, positions, side="right") - 1
        return text_indices, (positions - self.firsts[text_indices]).astype(np.int32)


class SearchContext(NamedTuple):
    """A document shard with its suffix array ``order``, and a block of items encoded with the same vocabulary."""

    keys: pa.Array
    corpus: EncodedTexts
    order: np.ndarray
    item_ids: pa.Array
    items: EncodedTexts

    def descend(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each depth from 1, the item suffixes matching that many words in the shard, and their ``order`` ranges."""
        suffixes = np.flatnonzero(self.items.tokens)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            query_tokens = self.items.tokens[suffixes + depth]
            corpus_tokens = self.corpus.tokens[depth:]
            low = batch_lower_bound(corpus_tokens, self.order, low, high, query_tokens)
            high = batch_lower_bound(
                corpus_tokens, self.order, low, high, query_tokens + 1
            )
            is_match = (low < high) & (query_tokens > 0)
            suffixes = suffixes[is_match]
            low = low[is_match]
            high = high[is_match]
            depth = depth + 1
            yield depth, suffixes, low, high


def find_window_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize every occurrence of a window as ``doc``, ``item_id`` and the word span ``start`` to ``end``."""

    def emit_hits(context: SearchContext) -> Iterator[pa.RecordBatch]:
        for depth, suffixes, low, high in context.descend():
            item, word = context.items.locate(suffixes)
            is_window = (depth == window_words) | (
                (word == 0) & (context.items.tokens[suffixes + depth] == 0)
            )
            item, low, high = np.unique(
                np.stack([item, low, high])[:, is_window], axis=1
            )
            for chunk in np.split(
                np.arange(len(item)), find_run_starts(np.cumsum(high - low) >> 20)[1:]
            ):
                counts = high[chunk] - low[chunk]
                doc, start = context.corpus.locate(
                    context.order[expand_ranges(low[chunk], counts)]
                )
                item_id = context.item_ids.take(np.repeat(item[chunk], counts))
                hits = {
                    "doc": context.keys.take(doc),
                    "item_id": item_id,
                    "start": start,
                    "end": start + depth,
                }
                yield pa.record_batch(hits)
            if depth == window_words:
                return

    return _search_shards(docs, benchmark, emit_hits, "start int, end int", block_bytes)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in any document for the suffix at each ``item_word`` of each ``item_id``.

    Returns the match ``length`` in words, and the ``doc_id`` and ``start`` word of one occurrence.
    Suffixes whose first word does not occur in any document are omitted.
    """

    def emit_matches(context: SearchContext) -> Iterator[pa.RecordBatch]:
        lengths, ranks = np.zeros((2, len(context.items.tokens)), np.int32)
        for depth, suffixes, low, _ in context.descend():
            lengths[suffixes], ranks[suffixes] = depth, low
        matched = np.flatnonzero(lengths)
        (item, word), (doc, start) = context.items.locate(
            matched
        ), context.corpus.locate(context.order[ranks[matched]])
        key_columns = {
            "doc": context.keys.take(doc),
            "item_id": context.item_ids.take(item),
        }
        yield pa.record_batch(
            {
                **key_columns,
                "item_word": word,
                "start": start,
                "length": lengths[matched],
            }
        )

    matches = _search_shards(
        docs,
        benchmark,
        emit_matches,
        "item_word int, start int, length int",
        block_bytes,
        _select_longest_matches,
    )
    return _select_longest_matches(matches).select(
        "item_id", "item_word", "length", document_id("doc").alias("doc_id"), "start"
    )


def _select_longest_matches(matches: DataFrame) -> DataFrame:
    longest = matches.groupBy("item_id", "item_word").agg(
        F.max(F.struct("length", "doc", "start")).alias("best")
    )
    return longest.select("item_id", "item_word", "best.*")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the ``hit_spans`` covered by matching windows, their word count ``n_hit`` and ``item_ids``.

    Null and empty texts have no words, in both documents and benchmark items. An item with a null ID
    produces hits but is not listed, and a duplicate ID is listed once. Duplicate rows and rows with a null
    ``doc_id`` get the result for their text. Other columns pass through unless a result column has the
    same name. An empty benchmark produces no hits.
    """

    def build_result_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": total_length(result.spans),
            "hit_spans": coalesce_spans(result.spans),
            "item_ids": F.coalesce(result.item_ids, F.array()),
        }

    docs_with_counts = docs.withColumn(
        "n_words",
        apply_text_udf(lambda texts: pa.array(np.diff(_tokenize(texts)[1])), "long"),
    )
    return join_document_results(
        docs_with_counts,
        _hits_by_document(docs, benchmark, window_words, block_bytes),
        build_result_columns,
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns. Null and empty texts are kept."""
    return exclude_documents(
        docs, _hits_by_document(docs, benchmark, window_words, BLOCK_BYTES)
    )


@stored_step
def _hits_by_document(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    hits = find_window_hits(docs, benchmark, window_words, block_bytes)
    item_ids = hits.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return merge_spans(hits).join(item_ids, "doc")


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    emit_results: Callable[[SearchContext], Iterator[pa.RecordBatch]],
    extra_fields: str,
    block_bytes: int,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run ``emit_results`` on each shard and block, and materialize its ``doc``, ``item_id`` and ``extra_fields``."""
    schema = f"doc {KEY_TYPE}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, {extra_fields}"

    def search_block(block: pa.Table) -> DataFrame:
        words, word_offsets = _tokenize(block["text"].combine_chunks())
        vocabulary = pc.unique(words)
        encoded_items = tuple(_encode_words(words, word_offsets, vocabulary))
        block_broadcast = docs.sparkSession.sparkContext.broadcast(
            (vocabulary, block["item_id"].combine_chunks(), encoded_items)
        )

        def search_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            block_vocabulary, item_ids, items = block_broadcast.value
            corpus = _encode_words(*_tokenize(shard["text"]), block_vocabulary)
            return emit_results(
                SearchContext(
                    shard["doc"],
                    corpus,
                    build_suffix_array(corpus.tokens),
                    item_ids,
                    EncodedTexts(*items),
                )
            )

        matches = materialize(
            aggregate(
                map_shards(docs.select(document_key(), "text"), search_shard, schema)
            ),
            "matches",
        )
        block_broadcast.unpersist()
        return matches

    return union_all(
        [
            search_block(block)
            for block in _iter_benchmark_blocks(benchmark, block_bytes)
        ]
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks, collecting one block to the driver at a time."""
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    item_bytes = F.octet_length("text") + 1
    if items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0] <= block_bytes:
        yield items.toArrow()
        return
    items_with_offsets = add_exclusive_running_totals(
        items.distinct(), {"offset": item_bytes}, ["item_id", "text"]
    )
    items_with_offsets = materialize(
        items_with_offsets.withColumn("block", F.floor(F.col("offset") / block_bytes)),
        "benchmark",
    )
    for (block_id,) in items_with_offsets.select("block").distinct().collect():
        yield items_with_offsets.filter(F.col("block") == block_id).toArrow()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words of the texts, and each text's starting word offset followed by the total word count."""
    data, byte_offsets = concat_utf8(texts)
    normalized = np.frombuffer(data.translate(_WORD_TRANSLATION_TABLE), np.uint8)
    starts, ends = find_true_runs(normalized > 0)
    return to_binary_array(normalized[normalized > 0], ends - starts), np.searchsorted(
        starts, byte_offsets
    )


def _encode_words(
    words: pa.Array, word_offsets: np.ndarray, vocabulary: pa.Array
) -> EncodedTexts:
    token_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy() + 1
    return EncodedTexts(
        np.insert(token_ids, word_offsets[1:], 0),
        word_offsets[:-1] + np.arange(len(word_offsets) - 1),
    )
