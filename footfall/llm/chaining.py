"""Collinear chaining of the seed matches in a document pair, and word alignment around each chain."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count
from math import inf
from typing import NamedTuple

_NO_PREDECESSOR = (float("-inf"), -1)
_X_DROP_EDITS = 6


class Match(NamedTuple):
    """A run of ``length`` equal words, starting at ``target`` in the later text and ``source`` in the earlier one."""

    target: int
    source: int
    length: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries. Ranks are 1-based."""

    def __init__(self, size: int):
        self._tree = [_NO_PREDECESSOR] * (size + 1)

    def offer(self, rank: int, value: tuple[float, int]) -> None:
        """Record ``value`` at ``rank``."""
        while rank < len(self._tree) and self._tree[rank] < value:
            self._tree[rank] = value
            rank += rank & -rank

    def up_to(self, rank: int) -> tuple[float, int]:
        """Return the maximum value recorded at or below ``rank``."""
        best = _NO_PREDECESSOR
        while rank:
            best = max(best, self._tree[rank])
            rank &= rank - 1
        return best


def find_collinear_chains(
    seeds: Sequence[Match], gap_cost: float
) -> Iterator[list[Match]]:
    """Split seeds into chains that advance in both texts, highest score first, in O(n log n) time.

    A chain's score is its number of matched words minus ``gap_cost`` per word skipped in either text. The
    cost separates into one term for each end of the gap, so a sweep over the target finds each match's best
    predecessor as a prefix maximum over the source positions of the matches that have already ended.
    """
    matches = _merge_overlapping_seeds(seeds)
    if len(matches) == 1:
        yield matches
        return
    source_ends = sorted({match.source + match.length for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda i: -matches[i].target - matches[i].length
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for target, source, length in matches:
        while (
            pending and (ended := matches[pending[-1]]).target + ended.length <= target
        ):
            adjusted_score = scores[pending[-1]] + gap_cost * (
                ended.target + ended.source + 2 * ended.length
            )
            tree.offer(
                bisect_right(source_ends, ended.source + ended.length),
                (adjusted_score, pending.pop()),
            )
        adjusted_score, predecessor = tree.up_to(bisect_right(source_ends, source))
        gain = adjusted_score - gap_cost * (target + source)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    visited = set()
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i is not None and i not in visited:
            visited.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def _merge_overlapping_seeds(seeds: Sequence[Match]) -> list[Match]:
    """Merge seeds that overlap on the same diagonal and return the matches in target order."""
    spans: list[list[int]] = []
    for diagonal, target, end in sorted(
        (source - target, target, target + length) for target, source, length in seeds
    ):
        if spans and spans[-1][0] == diagonal and target <= spans[-1][2]:
            spans[-1][2] = max(spans[-1][2], end)
        else:
            spans.append([diagonal, target, end])
    return sorted(
        Match(target, target + diagonal, end - target)
        for diagonal, target, end in spans
    )


def align_chain(
    target: list[bytes],
    source: list[bytes],
    chain: Sequence[Match],
    edit_cost: float,
    target_offset: float = inf,
) -> list[Match]:
    """Extend a chain's matches in both directions and return the runs of equal words in order.

    Words are compared directly, so a seed caused by a hash collision adds nothing. If both inputs come from
    the same text, the target starts ``target_offset`` words after the source, and gaps may not align a word
    with itself.
    """
    runs: list[Match] = []
    target_end = source_end = 0
    for target_pos, source_pos, length in chain:
        overlap = max(target_end - target_pos, source_end - source_pos, 0)
        if overlap >= length:
            continue
        target_pos, source_pos = target_pos + overlap, source_pos + overlap
        reversed_gaps = (
            target[target_end:target_pos][::-1],
            source[source_end:source_pos][::-1],
        )
        left_runs = _extend_alignment(
            *reversed_gaps, 0, 0, edit_cost, source_pos - target_pos - target_offset
        )
        runs += [
            Match(
                target_pos - run.target - run.length,
                source_pos - run.source - run.length,
                run.length,
            )
            for run in left_runs[::-1]
        ]
        runs += _extend_alignment(
            target, source, target_pos, source_pos, edit_cost, target_offset
        )
        if runs:
            target_end = runs[-1].target + runs[-1].length
            source_end = runs[-1].source + runs[-1].length
    return runs


def _extend_alignment(
    target: list[bytes],
    source: list[bytes],
    at: int,
    source_pos: int,
    edit_cost: float,
    excluded_diagonal: float,
) -> list[Match]:
    """Greedily extend an alignment to the right along furthest-reaching diagonals (Zhang et al., 2000).

    Extension starts from ``target[at]`` and ``source[source_pos]``. A path is pruned once it falls the cost
    of six edits below the best score so far (X-drop). No path moves onto ``excluded_diagonal``.
    """
    frontier = {source_pos - at: (at, 0, ())}
    best_score = 0.0
    best_path = ()
    for edits in count():
        next_frontier: dict[int, tuple] = {}
        for diagonal, (start, matched, path) in frontier.items():
            end = start
            limit = min(len(target), len(source) - diagonal)
            while end < limit and target[end] == source[end + diagonal]:
                end += 1
            if end > start:
                matched = matched + end - start
                path = (path, Match(start, start + diagonal, end - start))
            if matched - edit_cost * edits > best_score:
                best_score = matched - edit_cost * edits
                best_path = path
            if (
                end < limit
                and matched - edit_cost * (edits - _X_DROP_EDITS) > best_score
            ):
                for next_diagonal, next_start in (
                    (diagonal, end + 1),
                    (diagonal - 1, end + 1),
                    (diagonal + 1, end),
                ):
                    if next_diagonal != excluded_diagonal and (
                        next_diagonal not in next_frontier
                        or (next_start, matched) > next_frontier[next_diagonal][:2]
                    ):
                        next_frontier[next_diagonal] = (next_start, matched, path)
        if not (frontier := next_frontier) or (
            edits == 0 and _unrelated(target, source, end, end + diagonal, edit_cost)
        ):
            break
    runs = []
    while best_path:
        best_path, run = best_path
        runs.append(run)
    return runs[::-1]


def _unrelated(
    target: list[bytes], source: list[bytes], at: int, source_pos: int, edit_cost: float
) -> bool:
    """Return whether the words a path can reach before it is pruned have too few matches to offset one edit."""
    lookahead = int(edit_cost) + _X_DROP_EDITS + 3
    return (
        sum(
            map(
                set(source[source_pos : source_pos + lookahead]).__contains__,
                target[at : at + lookahead],
            )
        )
        <= edit_cost
    )


def find_similar_segments(
    runs: Sequence[Match], edit_cost: float
) -> Iterator[tuple[Match, Match, float]]:
    """Yield the best-scoring segments of an alignment as (first run, last run, identity).

    A match adds 1 and an edit subtracts ``edit_cost``. A segment's running score never drops below 0.
    """
    first = 0
    while first < len(runs):
        matched, edits = runs[first].length, 0
        best_score, last, identity = matched, first, 1.0
        for i in range(first + 1, len(runs)):
            prev_run, run = runs[i - 1], runs[i]
            edits += (
                max(run.target - prev_run.target, run.source - prev_run.source)
                - prev_run.length
            )
            if matched < edit_cost * edits:
                break
            matched += run.length
            if matched - edit_cost * edits > best_score:
                best_score = matched - edit_cost * edits
                last = i
                identity = matched / (matched + edits)
        yield runs[first], runs[last], identity
        first = last + 1
