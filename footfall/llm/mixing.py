"""Weighted mixing of data sources using a low-discrepancy schedule.

The documents of each source are reshuffled every epoch, concatenated and split into blocks with a fixed
word count until the source's target is met. The mix has one slot per block. Slot i of n maps to the
point i * g mod n, where g / n is close to the golden ratio conjugate 0.618, and is assigned to the source
whose cumulative weight interval contains that point. The points form a permutation, so every source gets
exactly its number of slots, and any contiguous range of slots approximates the target proportions. Each
source's slots are ranked, and its k-th slot is joined to its k-th block.

Only document sizes are shuffled until texts are requested. Neither a large source nor the list of sources
is processed in a single task or collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import document_id, document_key, let, text_or_empty
from footfall.operators.joins import broadcast_if_small, null_safe_join
from footfall.operators.running_totals import add_exclusive_running_totals
from footfall.session import materialize, stored_step

_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_POINTS_PER_BIN = 4_096


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The budget is ``share`` times the corpus word count, and each source is capped at ``max_epochs``."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2_048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the materialized input ``sizes``, the per-source ``targets`` and the scheduled ``pieces``.

    A piece is a slice of ``n_words`` words from one input ``row``, starting at ``first_word`` and placed at
    ``position`` in the block of a ``slot``. All blocks except the last of each source have the same length.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and the number of words ``taken`` from it."""
        row_usage = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = null_safe_join(
            self.sizes, broadcast_if_small(self.targets), ["source"]
        ).join(row_usage, "row", "left")
        return joined.fillna({"taken": 0}).select(
            document_id("doc").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text`` from ``docs``. Order by ``slot`` and ``position`` to read the mix."""
        fields = ["slot", "position", "source", "epoch", "first_word", "n_words"]
        pieces_by_row = self.pieces.groupBy("row", "doc").agg(
            F.collect_list(F.struct(*fields)).alias("pieces"),
            F.bool_and(F.expr("n_words = size")).alias("whole"),
        )

        def slice_pieces(words: Column) -> Column:
            return F.transform(
                "pieces",
                lambda piece: F.array_join(
                    F.slice(words, piece.first_word + 1, piece.n_words), ""
                ),
            )

        sliced_texts = let(
            F.regexp_extract_all("text", F.lit(r"\s*\S+\s*"), 0), slice_pieces
        )
        texts = F.when(
            F.col("whole"), F.array_repeat("text", F.size("pieces"))
        ).otherwise(sliced_texts)
        # Flatten the key struct so that the deduplication and the join share one shuffle of the texts.
        unique_docs = (
            docs.select(document_key(), "text")
            .select("doc.*", "text")
            .dropDuplicates(["id", "digest"])
        )
        joined = unique_docs.join(pieces_by_row.select("*", "doc.*"), ["id", "digest"])
        pieces = joined.select(
            "doc", F.inline(F.arrays_zip("pieces", texts.alias("text")))
        )
        return pieces.select(document_id("doc").alias("doc_id"), "text", "pieces.*")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``row`` id, document key, ``source`` and ``size`` in words. A null text has size 0."""
    word_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")
    sizes = docs.select(
        F.monotonically_increasing_id().alias("row"),
        document_key(),
        "source",
        word_count.alias("size"),
    )
    return materialize(sizes, "sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, nulls last."""
    ranked = add_exclusive_running_totals(
        sizes.select("source").distinct(),
        {"rank": F.lit(1)},
        [F.asc_nulls_last("source")],
    )
    return ranked.select(
        "source", F.lit(list(pattern))[F.col("rank") % len(pattern)].alias("weight")
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from the output of ``compute_document_sizes`` and a ``weight`` per ``source``.

    Each source contributes its target, rounded to a whole word; the document that crosses it is truncated.
    Null is treated as a regular source, and a source without a positive weight contributes nothing. Every
    row counts as a document, including duplicates and rows with a null id. Documents without words are never
    selected, and very long ones span multiple blocks. Other columns are ignored, and empty input gives an
    empty mix. The result is deterministic for the same rows and ``recipe``, regardless of partitioning.
    """
    targets = _source_targets(sizes, weights, recipe)
    return MixPlan(
        sizes, targets, _scheduled_pieces(sizes, targets.filter("n_blocks > 0"), recipe)
    )


@stored_step
def _source_targets(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Allocate the budget by weighted water-filling: cap each source at its ceiling and redistribute the excess.

    Sort the sources by when they reach their ceilings and, for each, assume all earlier ones are capped. The
    remaining budget per unit of weight rises while that assumption holds and falls afterwards, so its
    maximum is the water level.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "ceiling", F.col("source_size") * float(recipe.max_epochs)
    )
    sources = materialize(
        null_safe_join(sources, weights, ["source"], "left").fillna({"weight": 0}),
        "sources",
    )
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()

    amounts = {"full": F.col("ceiling"), "spent": F.col("weight")}
    cumulative = add_exclusive_running_totals(
        sources.filter("weight > 0"), amounts, [F.expr("ceiling / weight"), "source"]
    )
    candidate_levels = F.try_divide(
        recipe.share * total_words - F.col("full"), total_weight - F.col("spent")
    )
    water_level = cumulative.agg(F.zeroifnull(F.max(candidate_levels))).first()[0]

    targets = (
        sources.withColumn("target", F.least("ceiling", water_level * F.col("weight")))
        .withColumn("quota", F.floor(F.least("ceiling", F.col("target") + 0.5)))
        .withColumn("n_blocks", F.ceil(F.col("quota") / recipe.block_words))
    )
    return add_exclusive_running_totals(
        targets.drop("ceiling"), {"first_point": F.col("n_blocks")}, ["source"]
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return the stride near ``0.618 * n_slots`` that is coprime to ``n_slots`` and has the lowest discrepancy bound."""

    def discrepancy_bound(stride: int) -> int:
        """Sum the continued fraction terms of ``n_slots / stride``, which bounds the discrepancy."""
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _GOLDEN_RATIO)
    candidates = (
        stride
        for stride in range(max(1, ideal - 64), ideal + 65)
        if math.gcd(stride, n_slots) == 1
    )
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _build_schedule(targets: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, identified by ``first_point``, with its rank within that source as ``block``."""
    n_slots = targets.agg(F.zeroifnull(F.sum("n_blocks"))).first()[0]
    point = (
        F.col("id").cast("decimal(18, 0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("long")
    points = targets.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )

    def bin_index(col_name: str) -> Column:
        return F.floor(F.col(col_name) / _POINTS_PER_BIN)

    intervals = targets.selectExpr(
        "first_point", "first_point + n_blocks - 1 AS last_point"
    )
    intervals = intervals.withColumn(
        "bin", F.explode(F.sequence(bin_index("first_point"), bin_index("last_point")))
    )
    assigned = points.withColumn("bin", bin_index("point")).join(
        broadcast_if_small(intervals), "bin"
    )
    assigned = assigned.filter("point BETWEEN first_point AND last_point").select(
        "slot", "first_point"
    )
    return add_exclusive_running_totals(
        assigned, {"block": F.lit(1)}, ["slot"], by=["first_point"]
    )


@stored_step
def _scheduled_pieces(
    sizes: DataFrame, targets: DataFrame, recipe: MixConfig
) -> DataFrame:
    doc_epochs = null_safe_join(
        sizes.filter("size > 0"), broadcast_if_small(targets), ["source"]
    ).select(
        *sizes.columns,
        "first_point",
        "quota",
        F.explode(F.expr("sequence(0, (quota - 1) div source_size)")).alias("epoch"),
    )
    shuffle_order = [
        "epoch",
        F.xxhash64(F.lit(recipe.seed), "epoch", "doc"),
        "doc",
        "row",
    ]
    selected = add_exclusive_running_totals(
        doc_epochs, {"start": F.col("size")}, shuffle_order, by=["first_point"]
    ).filter("start < quota")

    block_words = recipe.block_words
    pieces = (
        selected.withColumn("end", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start div {block_words}, (end - 1) div {block_words})"
                )
            ),
        )
        .withColumn("low", F.greatest("start", F.col("block") * block_words))
        .withColumn("high", F.least("end", (F.col("block") + 1) * block_words))
    )
    return pieces.join(_build_schedule(targets), ["first_point", "block"]).select(
        *sizes.columns,
        "slot",
        "epoch",
        (F.col("low") % block_words).cast("int").alias("position"),
        (F.col("low") - F.col("start")).cast("int").alias("first_word"),
        (F.col("high") - F.col("low")).cast("int").alias("n_words"),
    )
