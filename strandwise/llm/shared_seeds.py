"""Find seeds (hashed word n-grams) shared by multiple documents, and each seed's first occurrence.

There can be as many seeds as words, so many are packed into each row for the shuffle. The hash
space can also be split into sequential passes (waves). Each wave's shuffle files are deleted
before the next wave starts.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandwise.execution import limit_arrow_batch_size
from strandwise.llm.arrays import (
    Words,
    chunk_slices,
    lengths_to_offsets,
    row_indices,
    run_offsets,
    run_starts,
    split_words,
)
from strandwise.llm.frames import map_groups, stored

SEED_BATCH_SIZE = 1 << 18
BUCKET_TEXT_BYTES = 2 << 20
MESSAGE_SCHEMA = "key long, home long, sent boolean, packed binary"
SHARED_SEEDS_SCHEMA = "doc_id long, packed binary"

type Seeding = Callable[[pa.RecordBatch, Words], tuple[np.ndarray, np.ndarray]]


def find_shared_seeds(
    texts: DataFrame, seeding: Seeding, total_bytes: int, waves: int = 1
) -> DataFrame:
    """Return all occurrences of the seeds that appear in more than one document of ``texts``.

    ``seeding`` returns a hash for each word in a batch and the sorted indices of the words that
    start a seed. ``total_bytes`` is the approximate size of those words and sets the bucket count.

    Each ``doc_id`` has at most one row per wave. :func:`unpack_columns` decodes ``packed`` into
    three columns: the seed's position, the lowest ID of a document containing it, and the offset
    from that position to its first occurrence in that document.
    """
    route = partial(
        _route_to_buckets, buckets=total_bytes // (waves * BUCKET_TEXT_BYTES) + 1
    )

    def process_wave(wave: int) -> DataFrame:
        extract_seeds = partial(
            _seed_occurrences, seeding=seeding, wave=wave, waves=waves
        )
        bucketed = texts.mapInArrow(
            lambda batches: route(extract_seeds(batches)), MESSAGE_SCHEMA
        )
        matches = map_groups(
            bucketed, ["key"], _match_in_buckets, MESSAGE_SCHEMA, "packed"
        )
        return stored(
            map_groups(
                matches, ["key"], _resolve_by_document, SHARED_SEEDS_SCHEMA, "packed"
            )
        )

    with limit_arrow_batch_size(texts.sparkSession):
        return reduce(DataFrame.union, map(process_wave, range(waves)))


def unpack_columns(packed: pa.Array, num_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``num_cols`` integer columns and each entry's row index. Nulls are treated as empty."""
    blobs = packed.fill_null(b"").to_pylist()
    counts = [
        (len(blob) - num_cols) // sum(blob[:num_cols]) if blob else 0 for blob in blobs
    ]
    table = np.zeros((num_cols, sum(counts), 8), np.uint8)
    offset = 0
    for byte_widths, group in groupby(
        filter(None, blobs), lambda blob: blob[:num_cols]
    ):
        group = [
            np.frombuffer(blob, np.uint8, -1, num_cols).reshape(sum(byte_widths), -1)
            for blob in group
        ]
        planes, (columns, byte_indices) = np.concatenate(group, axis=1), _byte_planes(
            byte_widths
        )
        table[columns, offset : offset + planes.shape[1], byte_indices] = planes
        offset += planes.shape[1]
    return table.view("<i8")[..., 0], row_indices(lengths_to_offsets(counts))


def _pack_columns(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Pack each run of equal ``keys`` into one row, split into byte planes for better compression.

    Each row starts with a header of column byte widths. Higher-order bytes are zero and omitted.
    """
    table = np.ascontiguousarray(table, "<i8")
    offsets = run_offsets(keys)
    max_values = table.view("<u8").max(axis=1, initial=1).tolist()
    byte_widths = bytes((max_value.bit_length() + 7) // 8 for max_value in max_values)
    columns, byte_indices = _byte_planes(byte_widths)
    planes = table[..., None].view(np.uint8)[columns, :, byte_indices]
    rows = [
        byte_widths + planes[:, start:end].copy().tobytes()
        for start, end in pairwise(offsets.tolist())
    ]
    return keys[offsets[:-1]], pa.array(rows, pa.binary())


def _byte_planes(byte_widths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the column index and byte index of each stored byte plane."""
    return np.nonzero(np.arange(8) < np.frombuffer(byte_widths, np.uint8)[:, None])


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``hashes`` and the sorted hashes.

    Sorting with each index stored in the low bits is faster than argsort and leaves only a few
    hashes out of order, which a second sort corrects when needed.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask | np.arange(len(hashes))
    order.sort()
    order &= index_mask
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        fixup_order = np.argsort(hashes, kind="stable")
        return order[fixup_order], hashes[fixup_order]
    return order, hashes


def _build_messages(
    table: np.ndarray, keys: np.ndarray, origin_key: int, is_sent: bool
) -> pa.RecordBatch:
    keys, packed = _pack_columns(table, keys)
    columns = [
        keys,
        np.full(len(keys), origin_key, np.int64),
        np.full(len(keys), is_sent),
        packed,
    ]
    return pa.record_batch(columns, ["key", "home", "sent", "packed"])


def _seed_occurrences(
    batches: Iterable[pa.RecordBatch], seeding: Seeding, wave: int, waves: int
) -> Iterator[np.ndarray]:
    """Yield a wave's (seed, document ID, position) occurrences in batches of whole documents."""
    buffer, count = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        words = split_words(chunk["text"])
        hashes, starts = seeding(chunk, words)
        starts = starts.compress((hashes[starts] & 0xFFFF) * waves >> 16 == wave)
        rows = row_indices(np.searchsorted(starts, words.offsets))
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        positions = starts - words.offsets[rows]
        buffer.append(np.stack([hashes[starts].view(np.int64), doc_ids, positions]))
        count += len(starts)
        if count >= SEED_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _route_to_buckets(
    tables: Iterable[np.ndarray], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Route each seed's first occurrence in a batch to its hash bucket.

    A second occurrence is sent if multiple documents in the batch contain the seed. The rest are
    deferred under the batch's origin key (``home``, its lowest document ID), so that frequent
    seeds cannot skew a bucket.
    """
    for table in tables:
        if (table[1, 1:] < table[1, :-1]).any():
            table = table.take(np.argsort(table[1], kind="stable"), axis=1)
        (order, seeds), doc_ids, origin_key = (
            _sort_hashes(table[0]),
            table[1],
            table[1, 0],
        )
        is_sent = run_starts(seeds)
        repeat_indices = np.flatnonzero(~is_sent)
        repeat_indices = repeat_indices[
            doc_ids[order[repeat_indices]] > doc_ids[order[repeat_indices - 1]]
        ]
        is_sent[repeat_indices[run_starts(seeds[repeat_indices])]] = True
        routed = table.take(order[is_sent], axis=1)
        deferred = table.take(order[~is_sent], axis=1)
        yield _build_messages(
            routed, (routed[0] >> 32) * buckets >> 32, origin_key, True
        )
        yield _build_messages(
            deferred, np.full(deferred.shape[1], origin_key), origin_key, False
        )


def _match_in_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Find occurrences that share a seed within a bucket and route them back to their origin keys.

    Each match includes the seed's first occurrence overall. Deferred occurrences pass through.
    """
    yield batch.filter(pc.invert(batch["sent"]))
    batch = batch.filter(batch["sent"])
    table, rows = unpack_columns(batch["packed"], 3)
    order, seeds = _sort_hashes(table[0])
    counts = np.diff(run_offsets(seeds))
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    table = table.take(order, axis=1)
    origin_keys = batch["home"].to_numpy()[rows[order]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(table[1], lengths_to_offsets(counts)[:-1]), counts
    )
    table = np.vstack(
        [table, np.repeat(table[1:, table[1] == min_doc_ids], counts, axis=1)]
    )
    order = np.argsort(origin_keys)
    yield _build_messages(table.take(order, axis=1), origin_keys[order], 0, True)


def _resolve_by_document(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Join deferred occurrences to the bucket matches on seed and pack the results by document.

    Occurrences without a match are not shared and are dropped.
    """
    matches, _ = unpack_columns(batch["packed"].filter(batch["sent"]), 5)
    deferred, _ = unpack_columns(batch["packed"].filter(pc.invert(batch["sent"])), 3)
    match_indices = (
        pc.index_in(deferred[0], pa.array(matches[0])).fill_null(-1).to_numpy()
    )
    deferred = np.vstack(
        [
            deferred[:, match_indices >= 0],
            matches[3:, match_indices[match_indices >= 0]],
        ]
    )
    _, doc_ids, positions, source_ids, source_positions = np.hstack([matches, deferred])
    order = np.argsort(np.unique(doc_ids, return_inverse=True)[1] << 32 | positions)
    table = np.stack([positions, source_ids, source_positions - positions]).take(
        order, axis=1
    )
    yield pa.record_batch(
        list(_pack_columns(table, doc_ids[order])), ["doc_id", "packed"]
    )
