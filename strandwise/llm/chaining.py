"""Chain the matches between a query and a reference word sequence, and align along each chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import ne
from typing import NamedTuple

import numpy as np

GAP_COST = 0.05
MAX_GAP = 100
MAX_GAP_EDITS = 20
MAX_STALLED_EDITS = 5


class Match(NamedTuple):
    """A match of ``length`` words at ``start`` in the query and ``source`` in the reference."""

    start: int
    source: int
    length: int


class Alignment(NamedTuple):
    """Two aligned word ranges and the number of edits that turn one into the other."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int):
        self.nodes = [(0.0, -1)] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        """Set the entry at the zero-based ``index`` to ``value`` if that increases it."""
        index += 1
        while index < len(self.nodes):
            self.nodes[index] = max(self.nodes[index], value)
            index += index & -index

    def among_first(self, count: int) -> tuple[float, int]:
        """Return the maximum of the first ``count`` entries."""
        best = self.nodes[0]
        while count:
            best = max(best, self.nodes[count])
            count &= count - 1
        return best


def chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index of the best chain ending at each match.

    ``matches`` must be sorted by start. A chain advances in both texts and scores one per matched
    word, minus ``GAP_COST`` per word skipped in either. The gap cost separates into one term per
    endpoint, so the best predecessor is a prefix maximum over the source ends of earlier matches.
    """
    source_ends = sorted(match.source + match.length for match in matches)
    pending = sorted(
        ((m.start + m.length, i) for i, m in enumerate(matches)), reverse=True
    )
    tree = MaxFenwickTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while pending[-1][0] <= match.start:
            end, prev_idx = pending.pop()
            source_end = matches[prev_idx].source + matches[prev_idx].length
            adjusted_score = scores[prev_idx] + GAP_COST * (end + source_end)
            tree.raise_to(
                bisect_left(source_ends, source_end), (adjusted_score, prev_idx)
            )
        adjusted_score, prev_idx = tree.among_first(
            bisect_right(source_ends, match.source)
        )
        gain = adjusted_score - GAP_COST * (match.start + match.source)
        scores.append(match.length + max(gain, 0))
        predecessors.append(prev_idx if gain > 0 else -1)
    return scores, predecessors


def collinear_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the matches into chains, best first, with no gap over ``MAX_GAP`` words."""
    scores, predecessors = chain_scores(matches)
    visited = set()
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index >= 0 and index not in visited:
            match = matches[index]
            if chain:
                distance = max(
                    chain[-1].start - match.start, chain[-1].source - match.source
                )
                if distance - match.length > MAX_GAP:
                    break
            chain.append(match)
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _wavefronts(query: list[int], ref: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest ``query`` offset per diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    front = {0: 0}
    n_query = len(query)
    n_ref = len(ref)
    low = 0
    high = 0
    while True:
        for diagonal, pos in front.items():
            stop = min(n_query, n_ref - diagonal)
            while pos < stop and query[pos] == ref[pos + diagonal]:
                pos += 1
            front[diagonal] = pos if pos < stop else stop
        yield front
        offsets = [0, 0, *front.values(), -1, -1]
        next_offsets = [-1, 0, *[pos + 1 for pos in offsets[2:]]]
        front = dict(
            enumerate(map(max, offsets, next_offsets[1:], next_offsets[2:]), low - 1)
        )
        low = max(low - 1, -n_query)
        high = min(high + 1, n_ref)
        front.pop(low - 1, None)
        front.pop(high + 1, None)


def edit_distance(query: list[int], ref: list[int], max_edits: int) -> int:
    """Return the Levenshtein distance, capped at ``max_edits + 1``."""
    ref_words = set(ref)
    length_diff = len(ref) - len(query)
    lower_bound = (
        len(query) - sum(map(ref_words.__contains__, query)) + max(length_diff, 0)
    )
    if lower_bound > max_edits or lower_bound == sum(map(ne, query, ref)) + abs(
        length_diff
    ):
        return min(lower_bound, max_edits + 1)
    for edits, front in enumerate(_wavefronts(query, ref)):
        if edits > max_edits or front.get(len(ref) - len(query)) == len(query):
            return edits


def count_aligned_words(query: list[int], ref: list[int]) -> int:
    """Count the ``ref`` words in the minimum-edit alignment of ``query`` that ends in a match."""
    if not query:
        return 0
    last = len(query) - 1
    diagonals = [pos - last for pos, word in enumerate(ref) if word == query[last]]
    for front in _wavefronts(query[:last], ref):
        diagonal = max(diagonals, key=lambda diagonal: front.get(diagonal, -1))
        if front.get(diagonal) == last:
            return len(query) + diagonal


def _extend_alignment(
    query: list[int], ref: list[int], penalty: float
) -> tuple[int, int, int]:
    """Return the query length, reference length and edit count of the best prefix alignment.

    Each ``query`` word scores 1 and each edit costs ``penalty``. The search stops after
    ``MAX_STALLED_EDITS`` edits without improvement.
    """
    best, best_score = (0, 0, 0), 0.0
    for edits, front in enumerate(_wavefronts(query, ref)):
        diagonal = max(front, key=front.get)
        if (score := front[diagonal] - penalty * edits) > best_score:
            best = (front[diagonal], front[diagonal] + diagonal, edits)
            best_score = score
        if edits - best[2] >= MAX_STALLED_EDITS or front[diagonal] == len(query):
            return best
        # At this penalty, edits can only help if a shared bigram is nearby, and usually none is.
        if (
            not edits
            and penalty >= 2
            and _pairs(query, best[0]).isdisjoint(_pairs(ref, best[1]))
        ):
            return best


def _pairs(words: list[int], start: int) -> set[tuple[int, int]]:
    return set(pairwise(words[start : start + 2 * MAX_STALLED_EDITS + 2]))


def exact_match_extents(
    query: np.ndarray, ref: np.ndarray, min_identity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's common prefix length, and a mask of pairs that no edit would extend.

    Each row must end in at least one padding value that does not occur on the other side.
    """
    prefix_lens = (query == ref).argmin(axis=1)
    pos = (prefix_lens + np.arange(2 * MAX_STALLED_EDITS + 2)[:, None]).clip(
        max=query.shape[1] - 1
    )
    rows = np.arange(len(prefix_lens))
    equal = query[rows, pos][:, None] == ref[rows, pos]
    return prefix_lens, ~(equal[:-1, :-1] & equal[1:, 1:]).any(axis=(0, 1)) & (
        min_identity >= 0.5
    )


def align_chain(
    query: list[int],
    ref: list[int],
    chain: Sequence[Match],
    flank: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Align along ``chain``: verify matches, fill gaps and extend each end up to ``flank`` words.

    If a gap needs more than ``MAX_GAP_EDITS`` edits, or the edits per query word exceed
    ``1 - min_identity``, the chain is split at its costliest gap and each segment is aligned
    separately.
    """
    mismatches = [
        sum(map(ne, query[start : start + length], ref[ref_start : ref_start + length]))
        for start, ref_start, length in chain
    ]
    gap_edits = [
        edit_distance(
            query[left.start + left.length : right.start],
            ref[left.source + left.length : right.source],
            MAX_GAP_EDITS,
        )
        for left, right in pairwise(chain)
    ]
    penalty = 1 / max(1 - min_identity, 1e-9)
    split_points = [i + 1 for i, cost in enumerate(gap_edits) if cost > MAX_GAP_EDITS]
    segments = list(pairwise([0, *split_points, len(chain)]))
    while segments:
        first, stop = segments.pop()
        start, ref_start, _ = chain[first]
        last = chain[stop - 1]
        end = last.start + last.length
        ref_end = last.source + last.length
        before = (
            query[max(start - flank, 0) : start],
            ref[max(ref_start - flank, 0) : ref_start],
        )
        bwd = _extend_alignment(before[0][::-1], before[1][::-1], penalty)
        fwd = _extend_alignment(
            query[end : end + flank], ref[ref_end : ref_end + flank], penalty
        )
        edits = (
            sum(mismatches[first:stop])
            + sum(gap_edits[first : stop - 1])
            + bwd[2]
            + fwd[2]
        )
        aln = Alignment(
            start - bwd[0], end + fwd[0], ref_start - bwd[1], ref_end + fwd[1], edits
        )
        if edits <= (1 - min_identity) * (aln.end - aln.start) + 1e-9:
            yield aln
        elif stop - first > 1:
            middle = (first + stop) / 2
            split = max(
                range(first + 1, stop),
                key=lambda i: (gap_edits[i - 1], -abs(i - middle)),
            )
            segments += [(first, split), (split, stop)]
