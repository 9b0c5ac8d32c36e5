"""Vectorized exact banded alignment of the words around shared seeds, for batches of candidate pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np

# Losses are clamped to ``hopeless`` after at most this many edits, so that they fit in a small dtype.
_SPARE_EDITS = 8


class AlignmentBounds(NamedTuple):
    """Bounds that hold for every passage of ``min_words`` to twice that many words, wherever its edits occur.

    A passage scores at least 0 when a match adds ``gain`` and an edit subtracts ``cost``. It contains
    ``seed_words`` consecutive matches, ends within ``reach`` words of any such seed and deviates at most
    ``band`` words from the seed's diagonal. It shares many n-grams of ``gram_words`` words with its source.
    """

    min_words: int
    gain: int
    cost: int
    seed_words: int
    reach: int
    band: int
    gram_words: int

    @classmethod
    def of(cls, min_words: int, min_identity: float) -> AlignmentBounds:
        """Derive the bounds from the fact that e edits split the matches into at most e + 1 runs."""
        identity = Fraction(min_identity).limit_denominator()
        max_words = 2 * min_words
        gain = identity.denominator - identity.numerator
        cost = identity.numerator
        max_runs = {
            matches: matches * gain // cost + 1
            for matches in range(ceil(identity * min_words), max_words + 1)
        }
        seed_words = min(ceil(matches / n_runs) for matches, n_runs in max_runs.items())
        return cls(
            min_words,
            gain,
            cost,
            seed_words,
            max_words - seed_words,
            max_runs[max_words] - 1,
            max(seed_words // 2, 1),
        )

    @property
    def flank(self) -> int:
        """The number of context words on each side of the seed."""
        return self.reach + self.band

    @property
    def hopeless(self) -> int:
        """The smallest loss that no passage can recover from."""
        return self.gain * (2 * self.reach + self.seed_words + 1)

    def shared_grams(self, n_words: int) -> int:
        """Return a lower bound on the ``gram_words``-grams a passage of at least ``n_words`` shares with its source."""
        min_matches = -(-n_words * self.cost // (self.gain + self.cost))
        matches = np.arange(min_matches, 2 * self.reach + self.seed_words + 1)
        return max(
            int(
                (
                    matches
                    - (self.gram_words - 1) * (matches * self.gain // self.cost + 1)
                ).min()
            ),
            1,
        )


def build_word_count_filter(
    codes: np.ndarray, bounds: AlignmentBounds
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a prefilter for pairs of rows of ``codes`` that never rejects a pair containing a passage.

    Each row is a context encoded at one byte per word. A target flank can match a word only as often as
    it occurs in the source flank, and an alignment ending on that word must extend to its first occurrence.
    """
    words = _extract_flanks(codes, bounds.flank, bounds)
    flank_offsets = np.arange(words.shape[1]) << 8
    occurrences = np.empty(words.shape, np.min_scalar_type(bounds.flank))
    counts, first_positions = np.zeros((2, len(flank_offsets) << 8), occurrences.dtype)
    for pos, word in enumerate(words):
        cells = flank_offsets + word
        counts[cells] = occurrences[pos] = counts[cells] + 1
        first_positions[cells[occurrences[pos] == 1]] = pos + 1
    counts[flank_offsets] = 0
    # Interleave values that are read together to halve the number of lookups.
    target_table = np.stack([words, occurrences], axis=-1)
    source_table = np.stack([counts, first_positions], axis=-1)

    def is_candidate(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        target_flanks = np.append(targets, len(codes) + targets)
        source_offsets = np.append(sources, len(codes) + sources) << 8
        scores = np.zeros((bounds.reach + 1, len(target_flanks)), _score_dtype(bounds))
        matches = np.zeros(len(target_flanks), scores.dtype)
        for pos in range(bounds.reach):
            word, required_count = _split_pair_columns(
                target_table[pos].take(target_flanks, axis=0)
            )
            count, first_pos = _split_pair_columns(
                source_table.take(source_offsets + word, axis=0)
            )
            matches += count >= required_count
            min_length = np.maximum(
                first_pos.astype(scores.dtype), np.full_like(matches, pos + 1)
            )
            score = (bounds.gain + bounds.cost) * matches - bounds.cost * min_length
            scores[pos + 1] = (score + bounds.hopeless) * (count > 0) - bounds.hopeless
        return _compute_total_scores(*np.hsplit(scores, 2), bounds).max(axis=0) >= 0

    return is_candidate


def _split_pair_columns(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a two-column array of unsigned integers into two contiguous arrays."""
    bits = 8 * pairs.itemsize
    packed = pairs.view(f"<u{2 * pairs.itemsize}")[:, 0]
    return packed & (1 << bits) - 1, packed >> bits


def may_hold_passages(
    target: np.ndarray, source: np.ndarray, apart: np.ndarray, bounds: AlignmentBounds
) -> np.ndarray:
    """Return a mask of the context pairs that would contain a passage if the outer half of each flank fully matched.

    This prefilter has no false negatives and does half the work of ``hold_passages``.
    """
    inner_reach = bounds.reach // 2
    min_losses = _compute_min_losses(target, source, apart, inner_reach, bounds)
    for length in range(inner_reach + 1):
        penalty = min(
            (inner_reach - length) * (bounds.gain + bounds.cost), bounds.hopeless
        )
        np.minimum(
            min_losses[-1],
            np.minimum(min_losses[length], bounds.hopeless - penalty) + penalty,
            out=min_losses[-1],
        )
    min_losses[inner_reach + 1 :] = min_losses[-1]
    return (
        _compute_total_scores(*_compute_side_scores(min_losses, bounds), bounds).max(
            axis=0
        )
        >= 0
    )


def hold_passages(
    target: np.ndarray, source: np.ndarray, apart: np.ndarray, bounds: AlignmentBounds
) -> np.ndarray:
    """Return a mask of the context pairs with a passage that spans their seed and begins and ends with a match.

    A context is a row of positive word codes, padded with 0 outside its text. The source seed is ``apart``
    words before the target seed, and a word can only be matched with an earlier one.
    """
    min_losses = _compute_min_losses(target, source, apart, bounds.reach, bounds)
    return (
        _compute_total_scores(*_compute_side_scores(min_losses, bounds), bounds).max(
            axis=0
        )
        >= 0
    )


def find_best_passages(
    target: np.ndarray, source: np.ndarray, apart: np.ndarray, bounds: AlignmentBounds
) -> tuple[np.ndarray, ...]:
    """Return the best passage's word counts before and after the seed in both texts, and its identity.

    Every pair must contain a passage.
    """
    # Scale the scores and add 1 to the edit cost, so that a score's remainder encodes its edit count.
    scale = bounds.hopeless // bounds.cost + 1
    pairs = np.arange(len(target))
    scaled_bounds = bounds._replace(
        gain=scale * bounds.gain, cost=scale * bounds.cost + 1
    )
    loss_table = np.full(
        (bounds.reach + 1, 2 * bounds.band + 1, 2 * len(pairs)),
        scaled_bounds.hopeless,
        _loss_dtype(scaled_bounds),
    )
    loss_table[0, bounds.band] = 0
    for lengths, antidiagonal, losses in _iter_extension_losses(
        target, source, apart, bounds.reach, scaled_bounds
    ):
        rows = np.arange(lengths.start, lengths.stop)
        loss_table[rows, bounds.band + antidiagonal - 2 * rows] = losses
    left, right = _compute_side_scores(
        np.minimum(loss_table.min(axis=1), scaled_bounds.hopeless), scaled_bounds
    )
    totals = _compute_total_scores(left, right, scaled_bounds)
    n_before = totals.argmax(axis=0)
    best_score = totals.max(axis=0).astype(np.int64)
    long_enough = (
        n_before + bounds.seed_words + np.arange(len(right))[:, None]
        >= bounds.min_words
    )
    n_after = np.where(long_enough, right, right.min() - 1).argmax(axis=0)
    edits = -best_score % scale
    matches = (best_score + scaled_bounds.cost * edits) // scaled_bounds.gain
    target_lengths = np.concatenate([n_before, n_after])
    source_lengths = (
        target_lengths
        + loss_table[target_lengths, :, np.arange(len(target_lengths))].argmin(axis=1)
        - bounds.band
    )
    return n_before, n_after, *np.split(source_lengths, 2), matches / (matches + edits)


def _compute_min_losses(
    target: np.ndarray,
    source: np.ndarray,
    apart: np.ndarray,
    reach: int,
    bounds: AlignmentBounds,
) -> np.ndarray:
    """Return the minimum loss over all diagonals, by length and flank. Lengths beyond ``reach`` get ``hopeless``."""
    min_losses = np.full(
        (bounds.reach + 1, 2 * len(target)), bounds.hopeless, _loss_dtype(bounds)
    )
    min_losses[0] = 0
    for lengths, _, losses in _iter_extension_losses(
        target, source, apart, reach, bounds
    ):
        np.minimum(min_losses[lengths], losses, out=min_losses[lengths])
    return min_losses


def _loss_dtype(bounds: AlignmentBounds) -> np.dtype:
    return np.min_scalar_type(
        bounds.hopeless + (_SPARE_EDITS + 1) * (bounds.gain + bounds.cost)
    )


def _score_dtype(bounds: AlignmentBounds) -> np.dtype:
    return np.min_scalar_type(-4 * (bounds.hopeless + bounds.cost * bounds.flank))


def _compute_side_scores(
    losses: np.ndarray, bounds: AlignmentBounds
) -> list[np.ndarray]:
    """Convert losses to left and right flank scores, indexed by length and pair."""
    max_scores = bounds.gain * np.arange(len(losses), dtype=_score_dtype(bounds))
    return np.hsplit(max_scores[:, None] - losses.astype(max_scores.dtype), 2)


def _compute_total_scores(
    left: np.ndarray, right: np.ndarray, bounds: AlignmentBounds
) -> np.ndarray:
    """For each left length, return the best total score over the right lengths that reach ``min_words``."""
    suffix_max = np.stack(list(accumulate(right[::-1], np.maximum)))[::-1]
    min_right_lengths = np.maximum(
        bounds.min_words - bounds.seed_words - np.arange(len(left)), 0
    )
    return left + bounds.gain * bounds.seed_words + suffix_max[min_right_lengths]


def _extract_flanks(
    contexts: np.ndarray, length: int, bounds: AlignmentBounds
) -> np.ndarray:
    """Return ``length`` words from the seed outwards, one column per flank: all left flanks, then all right flanks."""
    flanks = np.empty((length, 2, len(contexts)), contexts.dtype)
    for side, step in enumerate((-1, 1)):
        flanks[:, side] = contexts.T[::step][-bounds.flank :][:length]
    return flanks.reshape(length, -1)


def _iter_extension_losses(
    target: np.ndarray,
    source: np.ndarray,
    apart: np.ndarray,
    reach: int,
    bounds: AlignmentBounds,
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield the losses of the best flank alignments that end in a match, relative to matching every target word.

    Each item holds the target lengths up to ``reach``, the antidiagonal (words consumed in both texts
    combined) and the losses by length and flank. An antidiagonal of the dynamic programming table depends
    only on the previous two, so it is computed in one vectorized step. Only the latest loss of each
    diagonal is stored, with even and odd diagonals in separate arrays because they advance alternately.
    """
    gain = bounds.gain
    cost = bounds.cost
    band = bounds.band
    dtype = _loss_dtype(bounds)
    target, source = (
        _extract_flanks(target, reach, bounds),
        _extract_flanks(source, reach + band, bounds)[::-1].copy(),
    )
    padding_mask = -(target == 0).astype(dtype)
    shifts = np.arange(band + 1, -band - 2, -1)[:, None]
    initial_losses = np.where(
        abs(shifts) > band,
        bounds.hopeless,
        np.maximum(cost * shifts, -(gain + cost) * shifts),
    )
    initial_losses = np.minimum(initial_losses, bounds.hopeless).astype(dtype)
    latest_losses = [
        np.repeat(initial_losses[parity::2], target.shape[1], axis=1)
        for parity in (0, 1)
    ]
    max_losses = np.full_like(latest_losses[0], bounds.hopeless)
    excluded = None
    if (apart <= band).any():
        excluded = [
            np.hstack([-shifts[parity::2] >= apart, shifts[parity::2] >= apart])
            for parity in (0, 1)
        ]

    for antidiagonal in range(2, 2 * reach + band + 1):
        low = max((antidiagonal - band + 1) // 2, 1)
        high = min((antidiagonal + band) // 2, antidiagonal - 1, reach) + 1
        (first, parity), count = (
            divmod(band + 1 - antidiagonal + 2 * low, 2),
            high - low,
        )
        losses = latest_losses[parity][first : first + count]
        adjacent_losses = latest_losses[1 - parity][first + parity - 1 :]
        is_mismatch = (
            target[low - 1 : high - 1]
            != source[reach + band - antidiagonal + low :][:count]
        )
        if excluded:
            is_mismatch |= excluded[parity][first : first + count]
        masked_losses = np.negative(is_mismatch.view(np.uint8), dtype=dtype)
        losses += masked_losses & (gain + cost)
        masked_losses |= losses
        masked_losses |= padding_mask[low - 1 : high - 1]
        yield slice(low, high), antidiagonal, masked_losses
        gap_losses = adjacent_losses[:count] + gain
        np.minimum(gap_losses, adjacent_losses[1 : count + 1], out=gap_losses)
        gap_losses += cost
        np.minimum(losses, gap_losses, out=losses)
        if antidiagonal // 2 % _SPARE_EDITS == 0:
            np.minimum(losses, max_losses[:count], out=losses)
