"""Byte-pair encoding (BPE) merges, vectorised over batches of words."""

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np

from strandwise.errors import SettingError
from strandwise.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    bounded_slices,
)

# Merge code layout, from high to low bits: rank, space for the pair's position, merged symbol.
SYMBOL_BITS = 20
POSITION_BITS = 20
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
RANK_SHIFT = SYMBOL_BITS + POSITION_BITS
NO_MERGE = 1 << 62
SYMBOL_BATCH_SIZE = 1 << 16
LONG_WORD_THRESHOLD = 256
# Larger batches deduplicate more repeated words, but use more memory.
ENCODE_BATCH_BYTES = 4 << 20


class MergeTable:
    """Hash table from adjacent symbol pairs to merge codes, with vectorised lookups."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]):
        """Each entry of ``merges`` is (left symbol, right symbol, rank, merged symbol)."""
        left, right, rank, merged = np.array(list(merges), np.int64).reshape(-1, 4).T
        if (left | right | merged).max(initial=0) > SYMBOL_MASK:
            raise SettingError(f"a vocabulary may have at most {SYMBOL_MASK + 1} ids")
        self._pairs = left << SYMBOL_BITS | right
        self._codes = rank << RANK_SHIFT | merged
        self._bits = (4 * len(rank) + 1).bit_length()

    def __getstate__(self) -> dict:
        """Serialise only the merge list; each task rebuilds its own lookup tables."""
        return {name: vars(self)[name] for name in ("_pairs", "_codes", "_bits")}

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The table's pair and code arrays, with collisions resolved by linear probing."""
        home_slots = self._home(self._pairs)
        order = np.argsort(home_slots, kind="stable")
        indices = np.arange(len(home_slots))
        slots = np.maximum.accumulate(home_slots[order] - indices) + indices
        pairs = np.full(max(1 << self._bits, slots.max(initial=0) + 2), -1)
        codes = np.full(len(pairs), NO_MERGE)
        pairs[slots], codes[slots] = self._pairs[order], self._codes[order]
        return pairs, codes

    @cached_property
    def by_pair(self) -> dict[int, int]:
        """Merge codes keyed by packed symbol pair, for scalar lookups."""
        return dict(zip(self._pairs.tolist(), self._codes.tolist(), strict=True))

    def codes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge code for each symbol pair, or ``NO_MERGE`` if it has none."""
        slot_pairs, codes = self._slots
        pairs = left.astype(np.int64) << SYMBOL_BITS | right
        slots = self._home(pairs)
        probed_pairs = slot_pairs[slots]
        collisions = np.flatnonzero((probed_pairs != pairs) & (probed_pairs >= 0))
        while collisions.size:
            slots[collisions] += 1
            probed_pairs = slot_pairs[slots[collisions]]
            collisions = collisions[
                (probed_pairs != pairs[collisions]) & (probed_pairs >= 0)
            ]
        return codes[slots]


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each non-empty word's lowest-ranked pair, leftmost on ties, until no merge applies.

    The vectorised path takes one round per merge, which is quadratic in word length. Words longer
    than ``LONG_WORD_THRESHOLD`` symbols use a heap instead, with the same result.
    """
    merged = np.full(len(symbols), -1, np.int32)
    starts, lengths = offsets[:-1], np.diff(offsets)
    short_words = np.flatnonzero(lengths <= LONG_WORD_THRESHOLD)
    for word in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
        tokens = _merge_long_word(symbols[offsets[word] : offsets[word + 1]], table)
        merged[starts[word] : starts[word] + len(tokens)], lengths[word] = tokens, len(
            tokens
        )
    for batch_slice in bounded_slices(
        lengths_to_offsets(lengths[short_words]), SYMBOL_BATCH_SIZE
    ):
        words = short_words[batch_slice]
        batch_symbols = symbols[concat_ranges(starts[words], lengths[words])]
        for done, tokens, counts in _merge_rounds(
            words, batch_symbols, lengths[words], table
        ):
            merged[concat_ranges(starts[done], counts)], lengths[done] = tokens, counts
    return merged[merged >= 0], lengths_to_offsets(lengths)


def _merge_rounds(
    words: np.ndarray, symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
):
    """Yield the indices, symbols and lengths of the words that finish merging in each round."""
    offsets = lengths_to_offsets(lengths)
    codes = table.codes(symbols, np.roll(symbols, -1))
    positions = np.arange(len(symbols)) << SYMBOL_BITS
    while len(words):
        codes[offsets[1:] - 1] = NO_MERGE
        best = np.minimum.reduceat(codes | positions[: len(codes)], offsets[:-1])
        done = np.flatnonzero(best >= NO_MERGE)
        active = np.flatnonzero(best < NO_MERGE)
        done_positions = concat_ranges(offsets[done], lengths[done])
        yield words[done], symbols[done_positions], lengths[done]

        best = best[active]
        merge_pos = best >> SYMBOL_BITS & (1 << POSITION_BITS) - 1
        keep = np.ones(len(symbols), bool)
        keep[done_positions] = keep[merge_pos + 1] = False
        keep = np.flatnonzero(keep)
        symbols, codes = symbols[keep], codes[keep]

        merge_pos -= offsets[active]
        words = words[active]
        lengths = lengths[active] - 1
        offsets = lengths_to_offsets(lengths)
        merge_pos += offsets[:-1]
        symbols[merge_pos] = merged = best & SYMBOL_MASK
        codes[merge_pos - 1] = table.codes(symbols[merge_pos - 1], merged)
        codes[merge_pos] = table.codes(merged, symbols.take(merge_pos + 1, mode="clip"))


def _merge_long_word(word: np.ndarray, table: MergeTable) -> list[int]:
    symbols, size = word.tolist(), len(word)
    codes = [*table.codes(word[:-1], word[1:]).tolist(), NO_MERGE]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = [
        (code >> RANK_SHIFT, pos, code)
        for pos, code in enumerate(codes)
        if code != NO_MERGE
    ]
    heapq.heapify(heap)
    while heap:
        _, pos, code = heapq.heappop(heap)
        if codes[pos] != code:
            continue
        right = next_pos[pos]
        symbols[pos], symbols[right] = code & SYMBOL_MASK, None
        codes[pos] = codes[right] = NO_MERGE
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < size:
                pair = symbols[left] << SYMBOL_BITS | symbols[next_pos[left]]
                codes[left] = code = table.by_pair.get(pair, NO_MERGE)
                if code != NO_MERGE:
                    heapq.heappush(heap, (code >> RANK_SHIFT, left, code))
    return [symbol for symbol in symbols if symbol is not None]
