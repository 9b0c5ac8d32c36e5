"""Deduplication of repeated runs of lines by winnowing, using only built-in DataFrame functions.

Consecutive lines are hashed into n-grams, and the minimum hash in each window is selected as a
fingerprint (Schleimer, Wilkerson and Aiken, SIGMOD 2003). A window spans ``min_lines`` lines, so two
copies of that many lines are guaranteed to share a fingerprint. Positions are joined on fingerprint,
and each match is extended backwards and forwards to every run of ``min_lines`` lines that contains it.
Occurrences that still match are compared with the earliest one rather than pairwise. The extensions
overlap along a longer repeat and are merged into a single span.

A shorter run does not fill a window. If it has enough words, such as a one-line paragraph, it is hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import (
    document_key,
    let,
    text_or_empty,
    join_document_results,
)
from footfall.llm.seeds import find_later_occurrences, stored_repeats
from footfall.llm.spans import span_gaps, merge_spans, coalesce_spans, total_length
from footfall.session import stored_step

MIN_LINES = 3
GRAM_LINES = 2
MIN_WORDS = 50

_TRIM_CHARS = " \t\r"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    gram_lines: int = GRAM_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_lines`` or more lines that also starts earlier in the corpus.

    A shorter duplicate run is also removed if it has at least ``min_words`` words, delimited by spaces,
    tabs and carriage returns. Earlier means in a document with a smaller id, or higher up in the same
    document; runs are matched against the original input. Lines are compared after trimming spaces, tabs
    and carriage returns. Blank lines neither count towards a run nor break it, and are removed with a run
    that encloses them. Adds ``n_lines``, ``n_removed`` and ``removed_runs``, the spans of removed
    zero-based line numbers.

    A null text stays null and, like an empty one, has no lines. Null ids sort last, and duplicate rows get
    the same result. Other columns pass through unless an output column replaces them, and empty input
    gives empty output.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "text": _remove_line_spans(result.spans),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(_split_lines()))
            .cast("long"),
            "n_removed": total_length(result.spans),
            "removed_runs": coalesce_spans(result.spans),
        }

    return join_document_results(
        docs, repeated_runs(docs, min_lines, gram_lines, min_words), build_columns
    )


@stored_step
def repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    gram_lines: int = GRAM_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return each ``doc`` that repeats earlier runs of lines, with the line number ``spans`` of those runs."""
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be between 1 and min_lines.")
    fingerprints = let(
        _hash_non_blank_lines(), lambda lines: _winnow(lines, min_lines, gram_lines)
    )
    texts = docs.select(document_key(), "text")
    matches = stored_repeats(texts.select("doc", F.inline(fingerprints)), "fingerprint")

    extensions = F.transform(
        _window_starts(F.size("around"), min_lines),
        lambda pos: F.slice("around", pos + 1, min_lines),
    )
    candidates = matches.select(
        "doc", "fingerprint", F.explode(extensions).alias("run")
    ).select(
        "doc",
        "fingerprint",
        F.xxhash64("run.hash").alias("extension"),
        F.col("run")[0]["number"].alias("start"),
        (F.col("run")[min_lines - 1]["number"] + 1).alias("end"),
    )
    if min_lines > 1:
        short_runs = let(
            _hash_non_blank_lines(with_words=True),
            lambda lines: _fingerprint_short_runs(lines, min_lines, min_words),
        )
        short_matches = stored_repeats(
            texts.select("doc", F.inline(short_runs)), "fingerprint"
        )
        candidates = candidates.unionByName(
            short_matches.withColumn("extension", F.col("fingerprint"))
        )
    return merge_spans(
        find_later_occurrences(
            candidates, ["fingerprint", "extension"], ["doc", "start"]
        )
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_non_blank_lines(with_words: bool = False) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line, and optionally its word count as ``words``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
        extra_fields = [_word_count(trimmed).alias("words")] if with_words else []
        return F.when(
            trimmed != "",
            F.struct(
                line_number.alias("number"),
                F.xxhash64(trimmed).alias("hash"),
                *extra_fields,
            ),
        )

    return F.array_compact(F.transform(_split_lines(), hash_line))


def _word_count(line: Column) -> Column:
    for separator in _TRIM_CHARS.strip(" "):
        line = F.replace(line, F.lit(separator), F.lit(" "))
    return F.size(F.array_remove(F.split(line, " "), ""))


def _fingerprint_short_runs(lines: Column, min_lines: int, min_words: int) -> Column:
    """Return ``fingerprint``, ``start`` and ``end`` for runs of under ``min_lines`` lines and at least ``min_words`` words."""

    def sliding_windows(width: Column) -> Column:
        return F.transform(
            _window_starts(F.size(lines), width),
            lambda pos: F.slice(lines, pos + 1, width),
        )

    def has_min_words(run: Column) -> Column:
        return (
            F.aggregate(run["words"], F.lit(0), lambda acc, n_words: acc + n_words)
            >= min_words
        )

    def fingerprint_run(run: Column) -> Column:
        start = run[0]["number"]
        end = F.element_at(run, -1)["number"] + 1
        return F.struct(
            F.xxhash64(run["hash"]).alias("fingerprint"),
            start.alias("start"),
            end.alias("end"),
        )

    runs = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(min_lines - 1)), sliding_windows)
    )
    return F.transform(F.filter(runs, has_min_words), fingerprint_run)


def _window_starts(size: Column, width: Column | int) -> Column:
    """Return the zero-based start of every sliding window of ``width`` over ``size`` elements."""
    return F.when(size >= width, F.sequence(F.lit(0), size - width)).otherwise(
        F.array().cast("array<int>")
    )


def _winnow(lines: Column, min_lines: int, gram_lines: int) -> Column:
    """Select each window's minimum n-gram hash as a ``fingerprint``, once per position.

    ``around`` holds the context lines that a match on the fingerprint can extend to.
    """
    window_size = min_lines - gram_lines + 1

    def select_fingerprints(gram_hashes: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            window = F.slice(gram_hashes, start + 1, window_size)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        def build_fingerprint(pos: Column) -> Column:
            context_start = F.greatest(pos - window_size + 1, F.lit(0))
            context = F.slice(lines, context_start + 1, pos + min_lines - context_start)
            return F.struct(
                gram_hashes[pos].alias("fingerprint"), context.alias("around")
            )

        return F.transform(
            F.array_distinct(
                F.transform(
                    _window_starts(F.size(gram_hashes), window_size), window_argmin
                )
            ),
            build_fingerprint,
        )

    gram_starts = _window_starts(F.size(lines), gram_lines)
    return let(
        F.transform(
            gram_starts,
            lambda pos: F.xxhash64(F.slice(lines, pos + 1, gram_lines)["hash"]),
        ),
        select_fingerprints,
    )


def _remove_line_spans(spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        segments = F.transform(
            span_gaps(spans, F.size(lines)),
            lambda gap: F.slice(lines, gap.start + 1, gap.length),
        )
        return F.array_join(F.flatten(segments), "\n")

    return F.when(spans.isNull(), F.col("text")).otherwise(
        let(_split_lines(), join_remaining_lines)
    )
