"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007)."""

from collections.abc import Iterator

import numpy as np

from strandwise.llm.arrays import overlapping_view, run_starts

# A difference cover modulo 64: every residue is the difference of two of these numbers.
PERIOD = 64
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
BUCKET_SUFFIXES = 1 << 13


def _build_shift_table() -> np.ndarray:
    """Return the smallest shift that moves both residues into the cover, for every residue pair."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None] & in_cover).argmax(axis=2)


SHIFTS = _build_shift_table()
SLOTS = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def _tied_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Flag the elements of groups with more than one member, given a mask of group starts."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


class SuffixSorter:
    """Sorts any subset of a text's suffixes after ranking only those in the difference cover.

    Any two suffixes can be moved into the cover by a common shift of less than ``PERIOD`` bytes. If
    their first ``PERIOD`` bytes match, the ranks at the shifted positions break the tie. No
    comparison reads further, regardless of the repeat length.
    """

    def __init__(self, data: np.ndarray):
        self.heads = overlapping_view(data, f"S{PERIOD}")
        self.leading = overlapping_view(data, ">u8")
        sample = (np.arange(0, len(data), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < len(data)]
        self.ranks = np.zeros(len(sample) + 1, np.int64)
        self.sample = sample[self._rank_sample(sample)]

    def _rank(self, sample_indices: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Indices past the end of the text get decreasing negative ranks."""
        distance_to_end = len(self.ranks) - 2 - sample_indices
        return np.where(
            distance_to_end < 0,
            distance_to_end,
            self.ranks.take(sample_indices, mode="clip"),
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Populate ``ranks`` by prefix doubling and return the sample's sort order."""
        prefixes = self.heads[sample]
        order = np.argsort(prefixes)
        is_group_start = run_starts(prefixes[order])
        tied = np.arange(len(sample))
        step = len(DIFFERENCE_COVER)
        while tied.size:
            self.ranks[order[tied]] = np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            tied = tied[_tied_mask(is_group_start)]
            sample_indices = order[tied]
            keys = (self.ranks[sample_indices] << 32) + self._rank(
                sample_indices + step
            )
            key_order = np.argsort(keys, kind="stable")
            order[tied], is_group_start, step = (
                sample_indices[key_order],
                run_starts(keys[key_order]),
                2 * step,
            )
        return order

    def buckets(
        self, suffixes: np.ndarray, prefix_length: int = 8
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start positions, one sorted bucket at a time.

        Bucket boundaries are splitters drawn from the sample. Suffixes that share their first
        ``min(prefix_length, 8)`` bytes land in the same bucket.
        """
        shift = 8 * max(8 - prefix_length, 0)
        stride = max(1, len(self.sample) * BUCKET_SUFFIXES // max(len(suffixes), 1))
        splitters = self.leading[self.sample[stride::stride]] >> shift
        bucket_ids = np.searchsorted(splitters, self.leading[suffixes] >> shift)
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(len(splitters))), kind="stable"
        )
        for bucket in np.split(suffixes[order], np.cumsum(np.bincount(bucket_ids))):
            if bucket.size:
                yield self._sort(bucket)

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then break all ties with a vectorised quicksort on sample ranks."""
        prefixes = self.heads[suffixes]
        order = np.argsort(prefixes)
        suffixes = suffixes[order]
        is_group_start = run_starts(prefixes[order])
        tied = np.arange(len(order))
        while (is_tied := _tied_mask(is_group_start)).any():
            tied = tied[is_tied]
            is_group_start = is_group_start[is_tied]
            tied_suffixes = suffixes[tied]
            bounds = np.append(np.flatnonzero(is_group_start), len(tied))
            group_ids = np.cumsum(is_group_start) - 1
            pivots = tied_suffixes[(bounds[:-1] + bounds[1:]) // 2][group_ids]
            shifted = (
                np.stack([tied_suffixes, pivots])
                + SHIFTS[tied_suffixes % PERIOD, pivots % PERIOD]
            )
            suffix_ranks, pivot_ranks = self._rank(
                shifted // PERIOD * len(DIFFERENCE_COVER) + SLOTS[shifted % PERIOD]
            )
            keys = 3 * group_ids + np.sign(suffix_ranks - pivot_ranks)
            order = np.argsort(keys, kind="stable")
            suffixes[tied], is_group_start = tied_suffixes[order], run_starts(
                keys[order]
            )
        return suffixes
