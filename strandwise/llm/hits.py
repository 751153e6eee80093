"""Select each seed's hit: the first matching passage in the earliest source document."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from strandwise.llm.arrays import row_indices, run_offsets, run_starts, bounded_slices
from strandwise.llm.flanks import aligned_source_lengths
from strandwise.llm.frames import stored

HIT_COLUMNS = (
    "doc_id",
    "position",
    "source_id",
    "source_word",
    "word",
    "n_words",
    "edits",
)
HITS_SCHEMA = ", ".join(f"{name} long" for name in HIT_COLUMNS)

type Pairs = tuple[np.ndarray, np.ndarray]


def first_hits(hits: DataFrame) -> DataFrame:
    """Reduce ``HITS_SCHEMA`` rows from all tiles to the first ``hit`` per ``doc_id`` and ``position``."""
    first_hit = F.min(struct(*HIT_COLUMNS[2:])).alias("hit")
    return stored(hits.groupBy("doc_id", "position").agg(first_hit))


def batch_pairs_earliest_first(
    pair_chunks: Iterable[Pairs],
    doc_ids: np.ndarray,
    resolved: np.ndarray,
    batch_size: int,
    flush_threshold: int,
) -> Iterator[Pairs]:
    """Yield each query's pairs, earliest source first, until the caller marks it as ``resolved``.

    Each round covers more source documents and is split into batches of about ``batch_size`` pairs.
    Once at most ``flush_threshold`` pairs remain, they are all yielded in one round. A query's
    pairs must be in a single chunk, sorted by source document.
    """
    for queries, sources in pair_chunks:
        ranks = np.cumsum(run_starts(queries, doc_ids[sources]))
        runs = run_offsets(queries)
        ranks -= np.repeat(ranks[runs[:-1]], np.diff(runs))
        pending, rank_limit = np.arange(len(queries)), 1
        while pending.size:
            is_ready = (ranks[pending] < rank_limit) | (len(pending) <= flush_threshold)
            pairs = pending[is_ready]
            pending = pending[~is_ready]
            runs = run_offsets(queries[pairs])
            for batch in bounded_slices(runs, batch_size):
                batch = pairs[runs[batch.start] : runs[batch.stop]]
                yield queries[batch], sources[batch]
            pending = pending[~resolved[queries[pending]]]
            rank_limit = 4 * rank_limit


def filter_hit_candidates(passages: np.ndarray) -> np.ndarray:
    """Return the indices of the columns of ``passages`` that may be a hit.

    The rows of ``passages`` are the seed's document id and position, its source id and position,
    and the passage's words before the seed, total words and edits.
    """
    order = np.lexsort(passages[2::-1])
    runs = run_offsets(*passages[:2, order])
    order = order[passages[2, order] == passages[2, order[runs[row_indices(runs)]]]]
    doc_ids, positions, _, source_positions, left_words, _, edits = passages[:, order]
    # The hit is the first passage in the source. Each edit can shift a start by at most one word.
    starts = source_positions - left_words
    runs = run_offsets(doc_ids, positions)
    return order[
        starts - edits
        <= np.minimum.reduceat(starts + edits, runs[:-1])[row_indices(runs)]
    ]


def build_hit_batch(
    candidates: np.ndarray, query_flanks: np.ndarray, source_flanks: np.ndarray
) -> pa.RecordBatch:
    """Build a ``HITS_SCHEMA`` batch from the passages selected by :func:`filter_hit_candidates`.

    ``query_flanks`` and ``source_flanks`` hold the words preceding each seed, nearest first.
    """
    doc_ids, positions, source_ids, source_positions, left_words, n_words, edits = (
        candidates
    )
    starts = (
        source_positions
        - aligned_source_lengths(query_flanks, source_flanks, left_words, edits),
        positions - left_words,
    )
    hits = np.stack([doc_ids, positions, source_ids, *starts, n_words, edits])
    hits = hits[:, np.lexsort(hits[::-1])]
    return pa.record_batch(
        list(hits[:, run_starts(*hits[:2])].copy()), list(HIT_COLUMNS)
    )
