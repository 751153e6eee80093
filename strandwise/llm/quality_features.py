"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strandwise.llm.arrays import (
    Words,
    flatten_bytes,
    flatten_lists,
    hash_slices,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
    run_starts,
    split_words,
)

HASH_BITS = 15
NUM_KNOTS = 9
# Byte classes whose relative frequencies are used as features: uppercase letters, digits, prose
# punctuation, other symbols, spaces and tabs, and newlines.
BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:'\"()-?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
NUM_STATISTICS = len(BYTE_CLASSES) + 6
NUM_FEATURES = (1 << HASH_BITS) + NUM_STATISTICS * NUM_KNOTS


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format with no empty rows."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def document_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build one sparse feature row from each text and its list of hashed metadata values.

    Words are weighted by the square root of their term frequency, giving every text the same L2
    norm. Each statistic is interpolated between its two nearest knots, so the model can fit a
    piecewise linear response to it.
    """
    words = split_words(texts)
    total_words = np.maximum(np.diff(words.offsets), 1)
    buckets = (words.hashes >> 64 - HASH_BITS).view(np.int64)
    row_bucket_keys = np.sort(row_indices(words.offsets) << HASH_BITS | buckets)
    runs = run_offsets(row_bucket_keys)
    rows, word_columns = np.divmod(row_bucket_keys[runs[:-1]], 1 << HASH_BITS)
    term_freqs = np.diff(runs) / total_words[rows]

    scaled_stats = np.clip(_statistics(texts, words, rows, term_freqs), 0, 1) * (
        NUM_KNOTS - 1
    )
    lower_knots = np.minimum(scaled_stats.astype(np.int64), NUM_KNOTS - 2)
    knot_columns = (
        (1 << HASH_BITS) + NUM_KNOTS * np.arange(NUM_STATISTICS) + lower_knots
    )
    metadata_buckets = flatten_lists(metadata)[0].reshape(len(texts), -1) % (
        1 << HASH_BITS
    )
    other_columns = np.hstack([knot_columns, knot_columns + 1, metadata_buckets])
    other_values = np.hstack(
        [
            1 - (scaled_stats - lower_knots),
            scaled_stats - lower_knots,
            np.ones(metadata_buckets.shape),
        ]
    )

    counts = np.bincount(rows, minlength=len(texts))
    num_other = other_columns.shape[1]
    offsets = lengths_to_offsets(counts + num_other)
    columns = np.empty(offsets[-1], np.int64)
    values = np.empty(offsets[-1], np.float32)
    indices = offsets[:-1, None] + np.arange(num_other)
    columns[indices], values[indices] = other_columns, other_values
    indices = concat_ranges(offsets[:-1] + num_other, counts)
    columns[indices], values[indices] = word_columns, np.sqrt(term_freqs)
    return SparseRows(offsets, columns, values)


def _statistics(
    texts: pa.Array, words: Words, rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute text statistics in roughly [0, 1], given each distinct word's row and frequency."""
    data, offsets = flatten_bytes(texts, b"\n")
    byte_counts = np.diff(offsets)
    word_counts = np.diff(words.offsets)
    total_words = np.maximum(word_counts, 1)

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    histogram = np.bincount(
        row_indices(offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    class_freqs = [
        histogram[:, list(byte_class)].sum(axis=1) / byte_counts
        for byte_class in BYTE_CLASSES
    ]

    text_indices = row_indices(words.offsets)
    consecutive_repeats = sum_per_text(
        text_indices[~run_starts(text_indices, words.hashes)]
    )

    line_ends = np.flatnonzero(data == 10) + 1
    line_starts = np.append(0, line_ends[:-1])
    text_indices, line_hashes = np.searchsorted(offsets, line_ends) - 1, hash_slices(
        data, line_starts, line_ends
    )
    order = np.lexsort((line_hashes, text_indices))
    duplicate_lines = order[~run_starts(text_indices[order], line_hashes[order])]

    return np.column_stack(
        [
            *np.sqrt(class_freqs),
            np.log1p(word_counts) / 12,
            np.log2(byte_counts / total_words) / 5,
            sum_per_text(rows) / total_words,
            np.sqrt(sum_per_text(rows, term_freqs**2)),
            np.sqrt(consecutive_repeats / total_words),
            np.sqrt(
                sum_per_text(
                    text_indices[duplicate_lines],
                    (line_ends - line_starts)[duplicate_lines],
                )
                / byte_counts
            ),
        ]
    )
