"""Best-match Jaccard similarity join on token sets, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import salted_join

# Sets of up to this many tokens are matched by enumerating their non-empty subsets (at most 63).
MAX_SHORT_TOKENS = 6

# Guards the size bounds below against floating-point error; the final score test is exact.
_EPSILON = 1e-9


def best_jaccard_match(
    queries: DataFrame, candidates: DataFrame, min_score: float
) -> DataFrame:
    """Return the best ``candidate`` and its ``score`` for each distinct ``tokens`` value in ``queries``.

    ``tokens`` is a sorted array of distinct strings on both sides, and ``candidate`` is an id. Ties
    are broken by the smallest id. Queries with no match scoring at least ``min_score`` are dropped.

    A token may occur in a third of all names, so joining on shared tokens is quadratic. However,
    for a given overlap with the query, the smallest candidate set always scores best. Only the
    smallest candidate is therefore kept per subset, and each query is joined to those on its own
    subsets. Long sets are rare and have too many subsets, so they use prefix filtering on their
    least frequent tokens instead. Both strategies are exact.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1.")
    token_count = F.size("tokens")
    is_short = token_count <= MAX_SHORT_TOKENS
    queries = queries.select("tokens").filter(token_count > 0).distinct()
    candidates = (
        candidates.filter(token_count > 0)
        .groupBy("tokens")
        .agg(F.min("candidate").alias("candidate"))
    )
    queries = queries.withColumn("query_tokens", F.col("tokens"))
    candidates = candidates.withColumn("candidate_tokens", F.col("tokens"))

    pairs = _pairs_by_subset(
        queries.filter(is_short), candidates.filter(is_short), min_score
    )
    pairs = pairs.unionByName(
        _pairs_by_prefix_filter(queries.filter(~is_short), candidates, min_score)
    )
    pairs = pairs.unionByName(
        _pairs_by_prefix_filter(
            candidates.filter(~is_short), queries.filter(is_short), min_score
        )
    )

    token_cols = ("query_tokens", "candidate_tokens")
    score = F.size(F.array_intersect(*token_cols)) / F.size(F.array_union(*token_cols))
    return (
        pairs.filter(score >= min_score)
        .groupBy(F.col("query_tokens").alias("tokens"))
        .agg(F.min(F.struct((-score).alias("negated"), "candidate")).alias("best"))
        .select("tokens", "best.candidate", (-F.col("best.negated")).alias("score"))
    )


def _min_overlap(min_score: float) -> Column:
    """Return the minimum number of tokens a set must share with another to reach ``min_score``."""
    return F.greatest(F.ceil(F.size("tokens") * min_score - _EPSILON), F.lit(1))


def _pairs_by_subset(
    queries: DataFrame, candidates: DataFrame, min_score: float
) -> DataFrame:
    def explode_subsets(token_sets: DataFrame) -> DataFrame:
        return (
            token_sets.withColumn(
                "mask", F.expr("explode(sequence(1, shiftleft(1, size(tokens)) - 1))")
            )
            .filter(F.bit_count("mask") >= _min_overlap(min_score))
            .withColumn(
                "subset",
                F.filter("tokens", lambda _, position: F.getbit("mask", position) == 1),
            )
        )

    smallest_candidate = F.min(
        F.struct(F.size("tokens"), "candidate", "candidate_tokens")
    )
    best_per_subset = (
        explode_subsets(candidates)
        .groupBy("subset")
        .agg(smallest_candidate.alias("nominee"))
    )
    pairs = explode_subsets(queries).join(best_per_subset, "subset")
    return pairs.select("query_tokens", "nominee.candidate", "nominee.candidate_tokens")


def _pairs_by_prefix_filter(
    long_sets: DataFrame, other_sets: DataFrame, min_score: float
) -> DataFrame:
    """Generate candidate pairs by prefix filtering.

    A set that needs an overlap of ``k`` can skip its ``k - 1`` most frequent tokens without missing a match.
    """
    meets_min_size = F.size("tokens") >= (MAX_SHORT_TOKENS + 1) * min_score - _EPSILON
    postings = (
        other_sets.filter(meets_min_size)
        .withColumn("token", F.explode("tokens"))
        .drop("tokens")
    )
    frequencies = postings.groupBy("token").agg(F.count("*").alias("frequency"))
    prefix_length = (F.size("tokens") - _min_overlap(min_score) + 1).cast("int")
    probes = (
        long_sets.withColumn("token", F.explode("tokens"))
        .join(frequencies, "token", "left")
        .groupBy(*long_sets.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias(
                "by_rarity"
            )
        )
        .withColumn("token", F.explode(F.slice("by_rarity.token", 1, prefix_length)))
        .drop("tokens", "by_rarity")
    )
    return salted_join(postings, probes, ["token"]).select(
        "query_tokens", "candidate", "candidate_tokens"
    )
