"""Language identification for whole texts and for spans within mixed-language texts.

A word is a run of letters in one script. The script narrows the candidates to the languages that
use it, and each candidate scores the word by its character trigrams. Viterbi decoding then finds
the best language sequence for the words of a text, with a penalty for every language switch.

Training is a single counting pass, pre-aggregated within tasks. The model has a fixed size per
language, and prediction requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    SHARD_BYTES,
    map_shards,
    lengths_to_offsets,
    apply_text_udf,
    find_run_starts,
    to_struct_array,
)
from footfall.llm.documents import with_derived_columns

UNDETERMINED = "und"

# The Unicode blocks of each script, as inclusive code point ranges. All other letters share a fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NUM_CODE_POINTS = 0x32400
_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_TYPE = "struct<lang_pred:string,score:double,lang_spans:array<struct<lang:string,start:int,end:int>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed trigrams (``log_chances``) and a mask of scripts used (``writes``)."""

    languages: list[str]
    log_chances: np.ndarray
    writes: np.ndarray


class TokenizedShard(NamedTuple):
    """A shard's word offsets and scripts, the trigram at each code point, and each text's first code point and word."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Train a model on all rows with non-null ``text`` and ``lang``. Duplicate rows are counted each time.

    The model includes every value of ``lang``, however rare, at about 256 KB each.
    A language uses a script if that script makes up more than ``min_script_share`` of its letters.
    """
    labelled = docs.select("lang", "text").dropna(subset="lang")
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    code_point_table = _build_code_point_table()
    n_features = _NUM_TRIGRAM_BUCKETS + _NUM_SCRIPTS

    def count_features(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lang_ids = shard["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            words = _tokenize(
                shard["text"].filter(lang_ids == lang_id), code_point_table
            )
            letter_counts = np.bincount(
                words.scripts, words.ends - words.starts, _NUM_SCRIPTS
            ).astype(np.int64)
            shard_counts = np.concatenate(
                [
                    np.bincount(words.trigrams, minlength=_NUM_TRIGRAM_BUCKETS),
                    letter_counts,
                ]
            )
            yield pa.record_batch(
                {
                    "feature": lang_id * n_features + np.flatnonzero(shard_counts),
                    "seen": shard_counts[shard_counts > 0],
                }
            )

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    indexed = labelled.select("text", lang_index.alias("language"))
    totals = (
        map_shards(indexed, count_features, "feature long, seen long")
        .groupBy("feature")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_features), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    trigram_counts = counts[:, 1:_NUM_TRIGRAM_BUCKETS]
    letter_counts = counts[:, _NUM_TRIGRAM_BUCKETS:]
    # Smooth all languages with the same floor, so that unseen words do not favour the one with the least training text.
    probs = (
        trigram_counts / np.maximum(trigram_counts.sum(axis=1, keepdims=True), 1)
        + 0.1 / _NUM_TRIGRAM_BUCKETS
    )
    script_mask = letter_counts > min_script_share * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages, np.pad(np.log(probs), ((0, 0), (1, 0))), script_mask
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 20.0,
    max_word_penalty: float = 10.0,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``lang_spans`` with offsets in code points.

    A word's log-likelihood penalty against a language is capped at ``max_word_penalty``, so a single
    foreign word cannot outweigh two switch penalties. The predicted language is the one whose spans
    contain the most letters, with ties broken alphabetically. Its score is the fraction of all letters
    that are in its spans and scripts, times its posterior probability given the words in those spans.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has
    no languages. Each row is classified independently and in full, so ids and duplicates have no effect.
    Other columns pass through unless an output column replaces them, and empty input gives empty output.
    """
    languages = model.languages or [UNDETERMINED]
    padding = ((0, len(languages) - len(model.languages)), (0, 0))
    tables = (
        _build_code_point_table(),
        np.pad(model.log_chances, padding),
        np.pad(model.writes, padding),
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

    def predict(texts: pa.Array) -> pa.Array:
        code_point_table, log_probs, script_mask = broadcast_tables.value
        words = _tokenize(texts, code_point_table)
        scores = _score_words(words, log_probs, script_mask, max_word_penalty)
        path = viterbi(scores, words.first_words, switch_penalty)
        return _build_predictions(
            words, scores, path, script_mask, pa.array([*languages, UNDETERMINED])
        )

    prediction = apply_text_udf(
        predict, _RESULT_TYPE, SHARD_BYTES * 8 // max(len(languages), 8)
    )
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {
            name: result[name] for name in ("lang_pred", "score", "lang_spans")
        },
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` in a known language, with their columns unchanged.

    This drops texts that are null, have no letters, use an unknown script or have no majority language.
    """
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _build_code_point_table() -> np.ndarray:
    """Build a lookup table indexed by code point, with 0 for anything but letters and marks.

    Each entry packs the script id from bit 24, a mark flag in bit 23, and the lowercase code point.
    """
    scripts = np.full(_NUM_CODE_POINTS, _NUM_SCRIPTS - 1, np.uint32)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    characters = list(map(chr, range(_NUM_CODE_POINTS)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return (
        scripts << 24 | (categories == "M").astype(np.uint32) << 23 | lowercase
    ) * np.isin(categories, ["L", "M"])


def _tokenize(texts: pa.Array, code_point_table: np.ndarray) -> TokenizedShard:
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    padded = np.append(code_point_table.take(code_points, mode="clip"), np.uint32(0))
    letters = padded[1:-1]
    hashes = (
        (padded[:-2] * _HASH_MULTIPLIER + letters) * _HASH_MULTIPLIER + padded[2:]
    ) * _HASH_MULTIPLIER
    trigrams = np.maximum(hashes >> (32 - _TRIGRAM_BITS), 1) * (letters > 0)

    boundaries = find_run_starts(letters >> 24)
    first_chars = letters[boundaries[:-1]]
    # A run is a word only if it contains a letter; marks alone do not count.
    is_word = (first_chars > 0) & (
        np.minimum.reduceat(letters, boundaries)[:-1] & (1 << 23) == 0
    )
    starts = boundaries[:-1][is_word]
    text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
    first_words = np.searchsorted(starts, text_starts)
    return TokenizedShard(
        starts,
        boundaries[1:][is_word],
        first_chars[is_word] >> 24,
        trigrams.astype(np.intp),
        text_starts,
        first_words,
    )


def _score_words(
    words: TokenizedShard,
    log_probs: np.ndarray,
    script_mask: np.ndarray,
    max_word_penalty: float,
) -> np.ndarray:
    """Return the log likelihood per word and language, relative to the word's best and clipped at ``-max_word_penalty``."""
    scores = np.full((len(script_mask), len(words.starts)), np.finfo(np.float32).min)
    for lang_id in np.flatnonzero(script_mask[:, np.unique(words.scripts)].any(axis=1)):
        log_likelihoods = np.add.reduceat(
            log_probs[lang_id].take(words.trigrams), words.starts
        )
        np.copyto(
            scores[lang_id], log_likelihoods, where=script_mask[lang_id, words.scripts]
        )
    return np.maximum(scores - scores.max(axis=0), -max_word_penalty).T


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best language for every word, where text i covers words ``offsets[i]`` to ``offsets[i + 1]``.

    All texts are decoded as one batch, sorted longest first, so each step operates on a contiguous block.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(ranks, lengths)
    trellis = np.empty(scores.shape, np.float32)
    trellis[packed_idx] = scores

    transitions = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            step_offsets[2:].tolist(),
        )
    )
    for prev_start, start, end in transitions:
        previous = trellis[prev_start : prev_start + end - start]
        previous -= previous.max(axis=1, keepdims=True)
        trellis[start:end] += np.maximum(previous, -switch_penalty)

    path = trellis.argmax(axis=1)
    rows = np.arange(len(trellis))
    for prev_start, start, end in reversed(transitions):
        previous = slice(prev_start, prev_start + end - start)
        next_langs = path[start:end]
        np.copyto(
            path[previous],
            next_langs,
            where=trellis[rows[previous], next_langs] >= -switch_penalty,
        )
    return path[packed_idx]


def _build_predictions(
    words: TokenizedShard,
    scores: np.ndarray,
    path: np.ndarray,
    script_mask: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    word_counts = np.diff(words.first_words)
    n_texts = len(word_counts)
    n_languages = len(script_mask)
    text_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    word_lengths = words.ends - words.starts

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts)

    coverage = np.bincount(
        text_ids * n_languages + path,
        word_lengths * script_mask[path, words.scripts],
        n_texts * n_languages,
    )
    coverage = coverage.reshape(n_texts, n_languages)
    best_lang = coverage.argmax(axis=1)
    log_likelihoods = np.stack(
        [
            sum_per_text(lang_scores * (path == best_lang[text_ids]))
            for lang_scores in scores.T
        ],
        axis=1,
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    score = (
        coverage.max(axis=1)
        / np.maximum(sum_per_text(word_lengths), 1)
        * likelihoods[np.arange(n_texts), best_lang]
        / likelihoods.sum(axis=1)
    )

    span_first = find_run_starts(text_ids * n_languages + path)
    text_offsets = words.text_starts[text_ids[span_first]]
    span_last = np.append(span_first, len(path))[1:] - 1
    start = (words.starts[span_first] - text_offsets).astype(np.int32)
    end = (words.ends[span_last] - text_offsets).astype(np.int32)
    spans = to_struct_array(lang=labels.take(path[span_first]), start=start, end=end)
    lang_spans = pa.ListArray.from_arrays(
        np.searchsorted(span_first, words.first_words).astype(np.int32), spans
    )
    predicted = labels.take(np.where(word_counts > 0, best_lang, n_languages))
    return to_struct_array(lang_pred=predicted, score=score, lang_spans=lang_spans)
