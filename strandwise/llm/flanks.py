"""Exact, vectorised alignment of the words on both sides (flanks) of a shared seed."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strandwise.llm.arrays import (
    Words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
    bounded_slices,
)
from strandwise.llm.chaining import count_aligned_words

CODE_DTYPE = np.dtype("<u4")
NO_WORD = 0
UNREACHED = -(1 << 20)
FREQUENT_BIGRAM_THRESHOLD = 32
LINK_BATCH_SIZE = 1 << 18
MIN_LINKS = 3
LINKS_PER_PAIR = 16
MASK_BITS = 64
# Up to this many pairs, aligning them one at a time is faster than vectorising.
SMALL_PAIR_COUNT = 16


def word_codes(words: Words) -> np.ndarray:
    """Convert word hashes to the non-zero 32-bit codes used for alignment."""
    return np.maximum(words.hashes.astype(CODE_DTYPE), NO_WORD + 1)


def byte_codes(codes: np.ndarray) -> np.ndarray:
    """Reduce each code to one byte. Only ``NO_WORD`` maps to ``NO_WORD``."""
    return np.maximum(codes >> 24, codes != NO_WORD).astype(np.uint8)


def allowed_edits(words: np.ndarray | int, identity: float) -> np.ndarray:
    """Return the maximum number of edits for the given word count and identity threshold."""
    return np.floor((1 - identity) * words + 1e-9).astype(np.int64)


def dense_seed_mask(
    text_ids: np.ndarray,
    positions: np.ndarray,
    seed_words: int,
    min_seeds: int,
    identity: float,
) -> np.ndarray:
    """Return a mask of the shared seeds that are dense enough to belong to a passage.

    Seeds must be sorted by text and position. An edit invalidates at most ``seed_words`` seeds, so
    a passage retains at least ``min_seeds`` seeds and at least a fixed number per word of its
    length, in both the text and its source.
    """
    if len(positions) < min_seeds:
        return np.zeros(len(positions), bool)
    loss_rate = seed_words * (1 - identity)
    runs = run_offsets(text_ids)
    # Offset the texts far enough apart that seeds in one cannot compensate for a gap in another.
    margins = np.diff(runs) + seed_words
    extents = np.ceil((1 - loss_rate) * positions[runs[1:] - 1]) + 2 * margins
    origins = np.repeat(np.cumsum(extents) - extents + margins, np.diff(runs))
    surplus = np.arange(len(positions)) - origins - (1 - loss_rate) * positions
    prefix_min = np.minimum.accumulate(surplus)[: len(positions) - min_seeds + 1]
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1][min_seeds - 1 :]
    is_dense = suffix_max - prefix_min >= -seed_words * loss_rate - 1e-6
    return np.convolve(is_dense, np.ones(min_seeds, int)) > 0


def pair_by_shared_ngrams(
    codes: np.ndarray,
    offers: np.ndarray,
    candidate_counts: np.ndarray,
    ngram_size: int,
    min_shared: int,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Pair rows of byte ``codes`` with earlier source rows that may share ``min_shared`` n-grams.

    ``offers`` marks the source rows. Each repetition of an n-gram within a row counts separately.
    A row's most frequent n-grams are assumed to match in all its pairs, and ``MIN_LINKS`` matches
    (or ``min_shared``, if smaller) must be found among the rest.

    Returns the query rows for which this is faster than testing all their candidates, as given by
    ``candidate_counts``, and an iterator over batches of their pairs.
    """
    width = codes.shape[1] - ngram_size + 1
    ngrams = sum(
        codes[:, i : i + width].astype(np.int32) << 8 * i for i in range(ngram_size)
    )
    ngrams *= (codes[:, :width] != NO_WORD) & (codes[:, -width:] != NO_WORD)
    ngrams = np.sort(ngrams, axis=1).ravel()
    cells = np.flatnonzero(ngrams)
    keys = ngrams[cells].astype(np.int64)
    keys = keys << 8 | concat_ranges(
        0, np.diff(run_offsets(keys, cells // width))
    ).clip(max=255)
    keys = np.sort(keys << 31 | cells)
    is_run_start = np.append(run_starts(keys >> 31), True)
    keys = keys.compress(~(is_run_start[:-1] & is_run_start[1:]))
    cells = keys & (1 << 31) - 1
    runs = run_offsets(keys >> 31)
    rows = cells // width
    is_source = offers[rows]
    postings = rows[is_source]
    offsets = lengths_to_offsets(is_source)
    posting_starts, counts = np.zeros((2, len(codes), width), np.int32)
    starts = np.repeat(offsets[runs[:-1]], np.diff(runs))
    matched = np.flatnonzero(offsets[:-1] > starts)
    posting_starts.put(cells[matched], starts[matched])
    counts.put(cells[matched], offsets[matched] - starts[matched])

    queries = np.flatnonzero(candidate_counts)
    min_links = min(min_shared, MIN_LINKS)
    counts[np.count_nonzero(counts, axis=1) < min_shared] = 0
    eligible = queries[counts[queries].any(axis=1)]
    counts[
        eligible[:, None],
        np.argsort(-counts[eligible], axis=1)[:, : min_shared - min_links],
    ] = 0
    totals = counts.sum(axis=1)
    selected = queries[totals[queries] <= LINKS_PER_PAIR * candidate_counts[queries]]

    def find_pairs(query_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        has_postings = counts[query_rows] > 0
        source_rows = postings[
            concat_ranges(
                posting_starts[query_rows][has_postings],
                counts[query_rows][has_postings],
            )
        ]
        links = np.sort(
            np.repeat(query_rows, totals[query_rows]) * len(codes) + source_rows
        )
        pair_offsets = run_offsets(links)
        return np.divmod(
            links[pair_offsets[:-1][np.diff(pair_offsets) >= min_links]], len(codes)
        )

    batches = bounded_slices(lengths_to_offsets(totals[selected]), LINK_BATCH_SIZE)
    return selected, (find_pairs(selected[batch]) for batch in batches)


def may_align(
    codes: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    core_lengths: np.ndarray,
    span: int,
    min_words: int,
    identity: float,
) -> np.ndarray:
    """Return a mask of the position pairs in the byte ``codes`` that may belong to a passage.

    Each pair matches for ``core_lengths`` words and has a flank of ``span`` codes on either side.
    Every flank word outside the longest common subsequence costs an edit, and the outermost word
    must have a match. The filter has no false negatives.
    """
    depth = min(span, MASK_BITS)
    max_edits = int(allowed_edits(span, identity))
    windows = sliding_window_view(codes, max_edits + depth)
    words = np.arange(depth + 1)
    edit_rate, slacks = np.float32(1 - identity), []
    for view, shift in (
        (windows[:, ::-1], -depth),
        (windows, core_lengths - max_edits),
    ):
        edits, absent = _count_unmatched_words(
            view, queries + shift, sources + shift, max_edits
        )
        slack = edit_rate * words.astype(np.float32)[:, None] - edits
        # Assume that all words beyond the compared window match.
        slack[depth] += edit_rate * (span - depth) * (edits[depth] <= max_edits)
        slack[1:depth] -= absent[: depth - 1] * np.float32(-UNREACHED)
        for i in reversed(range(depth)):
            np.maximum(slack[i], slack[i + 1], out=slack[i])
        slacks.append(slack)

    (left, right), pairs = slacks, np.arange(len(core_lengths))
    words_needed = min_words - core_lengths
    min_slack = -edit_rate * core_lengths - 1e-3
    half = (words_needed // 2).clip(0, depth)
    is_candidate = (
        np.maximum(left[half, pairs] + right[0], left[0] + right[half, pairs])
        >= min_slack
    )
    pairs = pairs[is_candidate]
    right_words = (words_needed[pairs] - words[:, None]).clip(0, depth)
    right_words[depth] = 0
    is_candidate[pairs] = (left[:, pairs] + right[right_words, pairs]).max(
        axis=0
    ) >= min_slack[pairs]
    return is_candidate


def _count_unmatched_words(
    windows: np.ndarray, queries: np.ndarray, sources: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare pairs of ``windows``, starting after their first ``offset`` words.

    Returns the number of words outside the longest common subsequence (LCS), by prefix length and
    pair, and a mask of the query words absent from the source window. Uses bit-parallel LCS: each
    query word has one bit, which is cleared while the word counts toward the LCS (Hyyro, 2004).
    """
    queries, inverse = np.unique(queries, return_inverse=True)
    match_masks = np.zeros(256 * len(queries), np.uint64)
    row_offsets = 256 * np.arange(len(queries))
    for i, word in enumerate(windows[queries, offset:].T.copy()):
        match_masks[row_offsets + word] |= 1 << i
    match_masks[row_offsets + NO_WORD] = 0
    seen = np.zeros(len(sources), "<u8")
    row_offsets = row_offsets[inverse]
    unmatched_bits = ~seen
    unmatched = np.zeros((windows.shape[1] - offset + 1, len(sources)), np.uint8)
    for length, word in enumerate(windows[sources].T.copy(), 1 - offset):
        matched = match_masks.take(row_offsets + word)
        seen |= matched
        if length > 0:
            matched &= unmatched_bits
            unmatched_bits = (unmatched_bits + matched) | (unmatched_bits - matched)
            np.bitwise_count(
                unmatched_bits << MASK_BITS - length, out=unmatched[length]
            )
    absent = (~seen).view(np.uint8).reshape(-1, 8).T.copy()[:, None]
    absent = absent >> np.arange(8, dtype=np.uint8)[:, None] & 1
    return unmatched, absent.reshape(MASK_BITS, -1)


class BigramIndex:
    """Inverted index that prunes position pairs that cannot be in a passage, without aligning them.

    A bigram is two consecutive words on one side of a position. An edit invalidates at most two
    bigrams, which gives a lower bound on how many a passage retains. Bigrams that are frequent in a
    position's group are assumed to match in all its pairs, and the rest are counted per pair. The
    filter has no false negatives.
    """

    def __init__(
        self,
        flanks: np.ndarray,
        groups: np.ndarray,
        offers: np.ndarray,
        min_words: int,
        identity: float,
    ):
        """Build the index from ``flanks``, which holds word codes by position, side and distance.

        ``offers`` marks the source positions; all others are queries.
        """
        bigrams = flanks[..., :-1].astype(np.uint64) << 32 | flanks[..., 1:]
        bigrams += mix64(
            groups.astype(np.uint64)[:, None] + np.arange(2, dtype=np.uint64)
        )[..., None]
        is_valid = flanks[..., 1:] != NO_WORD
        source_bigrams = bigrams[offers][is_valid[offers]]
        order = np.argsort(source_bigrams)
        self.holders, source_bigrams = (
            np.nonzero(is_valid[offers])[0][order],
            source_bigrams[order],
        )

        query_bigrams, inverse = np.unique(bigrams[~offers], return_inverse=True)
        starts, stops = (
            np.searchsorted(source_bigrams, query_bigrams, side)[inverse]
            for side in ("left", "right")
        )
        counts = (stops - starts) * is_valid[~offers]
        is_frequent = counts > FREQUENT_BIGRAM_THRESHOLD
        self.needed = _min_extra_bigrams(is_frequent, min_words, identity)
        counts[is_frequent] = counts[self.needed <= 0] = 0
        self.firsts, self.counts = starts, counts

    def possible(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that need alignment.

        Query and source positions are numbered separately, and the pairs must be sorted.
        """
        pairs = queries << 32 | sources
        shared_counts = np.zeros(len(queries), np.int64)
        unique_queries = np.unique(queries)
        totals = self.counts[unique_queries].sum(axis=(1, 2))
        for batch in bounded_slices(lengths_to_offsets(totals), LINK_BATCH_SIZE):
            query_rows = unique_queries[batch]
            source_rows = self.holders[
                concat_ranges(
                    self.firsts[query_rows].ravel(), self.counts[query_rows].ravel()
                )
            ]
            links = np.sort(np.repeat(query_rows, totals[batch]) << 32 | source_rows)
            indices = np.searchsorted(pairs, links).clip(max=len(pairs) - 1)
            shared_counts += np.bincount(
                indices[pairs[indices] == links], minlength=len(pairs)
            )
        return shared_counts >= self.needed[queries]


def _min_extra_bigrams(
    assumed_matches: np.ndarray, min_words: int, identity: float
) -> np.ndarray:
    """Return, per position, how many bigrams beyond ``assumed_matches`` a passage must retain."""
    words = np.arange(assumed_matches.shape[2] + 2)
    assumed_counts = np.pad(assumed_matches, ((0, 0), (0, 0), (2, 0))).cumsum(axis=2)
    deficit = (2 * identity - 1) * words - 1 - assumed_counts
    suffix_min = np.minimum.accumulate(deficit[:, 1, ::-1], axis=1)[:, ::-1]
    return (deficit[:, 0] + suffix_min[:, np.maximum(min_words - words, 0)]).min(
        axis=1
    ) - 1e-6


def pad_flanks(flanks: np.ndarray, max_edits: int) -> np.ndarray:
    """Pad columns of word codes at both ends to fit the diagonals within ``max_edits``."""
    pad_width = (max_edits, max_edits + 1), (0, 0)
    return np.pad(np.ascontiguousarray(flanks), pad_width, constant_values=NO_WORD)


def furthest_matches(
    flanks: np.ndarray, queries: np.ndarray, sources: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the longest aligned query prefix length that ends in a match, by edit count and pair.

    ``flanks`` has one column of word codes per position, padded by :func:`pad_flanks`. ``queries``
    and ``sources`` hold each pair's column indices. The edit distance matrix is banded to the
    diagonals within ``max_edits``, and each prefix length is recorded under its minimum edit count.
    """
    cost_type = np.min_scalar_type(len(flanks) + max_edits + 1).type
    furthest = np.full((max_edits + 1, len(queries)), UNREACHED, np.int32)
    furthest[0] = 0
    pairs, sources = np.arange(len(queries)), flanks.take(sources, axis=1)
    costs = _initial_costs(len(queries), max_edits, cost_type)
    for i in range(len(flanks) - 2 * max_edits - 1):
        word = flanks[max_edits + i][queries]
        mismatches, sources = (sources[: len(costs)] != word).view(np.uint8), sources[
            1:
        ]
        edits = np.maximum(costs, mismatches * cost_type(max_edits + 1)).min(axis=0)
        matched = np.flatnonzero((edits <= max_edits) & (word != NO_WORD))
        furthest[edits[matched], pairs[matched]] = i + 1
        _advance_costs(costs, mismatches)

        is_active = (costs.min(axis=0) <= max_edits) & (word != NO_WORD)
        if not (n_active := np.count_nonzero(is_active)):
            break
        if 2 * n_active < len(is_active):
            pairs, queries, sources, costs = (
                array.compress(is_active, axis=-1)
                for array in (pairs, queries, sources, costs)
            )
    return furthest


def aligned_source_lengths(
    queries: np.ndarray, sources: np.ndarray, lengths: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Count the source words consumed by aligning the first ``lengths`` words of each query.

    Uses the minimum-cost alignment that ends in a match. Each pair is one row of codes in both
    ``queries`` and ``sources``, and must have such an alignment within its ``edits``.
    """
    source_lengths = lengths.copy()
    max_edits = int(edits.max(initial=0))
    pairs = np.flatnonzero((edits > 0) & (lengths > 0))
    if len(pairs) <= SMALL_PAIR_COUNT:
        for pair in pairs:
            source_lengths[pair] = count_aligned_words(
                queries[pair, : lengths[pair]].tolist(), sources[pair].tolist()
            )
        return source_lengths
    pairs = pairs[np.argsort(lengths[pairs])]
    queries = queries[pairs].T
    sources = pad_flanks(sources[pairs].T, max_edits)
    lengths = lengths[pairs]
    costs = _initial_costs(
        len(pairs), max_edits, np.min_scalar_type(len(sources) + max_edits + 1)
    )
    for i in range(lengths.max(initial=0)):
        start, stop = np.searchsorted(lengths, [i, i + 1], "right")
        mismatches = sources[i : i + len(costs), start:] != queries[i, start:]
        final_costs = np.where(
            mismatches[:, : stop - start], max_edits + 1, costs[:, start:stop]
        )
        source_lengths[pairs[start:stop]] += final_costs.argmin(axis=0) - max_edits
        _advance_costs(costs[:, stop:], mismatches[:, stop - start :].view(np.uint8))
    return source_lengths


def _initial_costs(n_pairs: int, max_edits: int, dtype: np.dtype) -> np.ndarray:
    """Return the edit distances for an empty query prefix, by diagonal and pair."""
    costs = np.full((2 * max_edits + 1, n_pairs), max_edits + 1, dtype)
    costs[max_edits:] = np.arange(max_edits + 1)[:, None]
    return costs


def _advance_costs(costs: np.ndarray, mismatches: np.ndarray) -> None:
    """Update ``costs`` in place for the next query word."""
    insertion_costs = costs[1:] + 1
    costs += mismatches
    np.minimum(costs[:-1], insertion_costs, out=costs[:-1])
    for step in (1 << power for power in range((len(costs) // 2).bit_length())):
        np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])


def best_passages(
    left: np.ndarray, right: np.ndarray, min_words: int, identity: float
) -> tuple[np.ndarray, ...]:
    """Combine the :func:`furthest_matches` of both flanks into the best passage for each pair.

    Among the combinations that satisfy ``min_words`` and ``identity``, selects the one with the
    largest unused edit budget, preferring the longest on ties. Pairs with none are dropped.

    Returns arrays of pair indices, words before the seed, total words and edits.
    """
    words = np.full((2 * len(right) - 1, right.shape[1]), UNREACHED, np.int32)
    for edits, left_words in enumerate(left):
        totals = words[edits : edits + len(right)]
        np.maximum(totals, left_words + right, out=totals)
    slack = (1 - identity + 1e-11) * words - np.arange(len(words))[:, None]
    slack[words < min_words] = -1
    pairs = np.flatnonzero(slack.max(axis=0) >= 0)
    edits = slack[:, pairs].argmax(axis=0)
    words = words[edits, pairs]

    right_edits = edits - np.arange(len(left))[:, None]
    clipped_edits = right_edits.clip(0, len(right) - 1)
    is_valid_split = (right_edits == clipped_edits) & (
        left[:, pairs] + right[clipped_edits, pairs] == words
    )
    return pairs, left[is_valid_split.argmax(axis=0), pairs], words, edits
