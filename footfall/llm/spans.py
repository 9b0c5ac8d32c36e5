"""Utilities for half-open spans of bytes, words or lines within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.documents import let, text_or_empty

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per ``doc`` with its sorted ``spans``."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_id = F.count_if(F.col("start") > F.col("reach")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.select("doc", "start", "end", prev_max_end.alias("reach"))
        .withColumn("run", run_id)
        .groupBy("doc", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def coalesce_spans(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    """Return the total length of the merged spans, or 0 if ``spans`` is null."""
    return F.aggregate(
        coalesce_spans(spans),
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the ranges of ``[0, length)`` not covered by the merged spans, as ``(start, length)`` structs."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )


def remove_spans_from_text(spans: Column) -> Column:
    """Remove the merged byte spans from ``text``. The result is valid UTF-8 only if no span splits a character."""

    def concat_gaps(text_bytes: Column) -> Column:
        substrings = F.transform(
            span_gaps(spans, F.length(text_bytes)),
            lambda gap: F.substring(text_bytes, gap.start + 1, gap.length),
        )
        return F.array_join(substrings.cast("array<string>"), "")

    return F.when(
        F.size(spans) > 0, let(text_or_empty().cast("binary"), concat_gaps)
    ).otherwise(F.col("text"))
