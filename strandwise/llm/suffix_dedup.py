"""Remove repeated byte strings from a corpus by sorting its suffixes, one bucket at a time.

Suffixes that share their first ``length`` bytes must land in the same bucket. The bucket key is the
minimum hash of the shorter substrings (anchors) within those bytes. Adjacent suffixes usually share
a key, so they are shuffled as one piece of text instead of one row each. A bucket whose anchor
occurs only once has no duplicates, so its text is never shuffled. The remaining buckets are sorted
in blocks of about a megabyte.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    sha2,
    struct,
    substr,
    unhex,
    xxhash64,
)

from strandwise.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    overlapping_view,
    ngram_hashes,
    run_offsets,
    bounded_slices,
    sliding_argmin,
)
from strandwise.llm.frames import (
    remove_spans,
    select_unique_texts,
    map_chunks,
    map_groups,
    broadcast_or_salted_join,
    require_positive,
    salted_join,
    stored,
)
from strandwise.llm.suffix_sort import BUCKET_SUFFIXES, SuffixSorter

SLAB_SUFFIXES = 1 << 15
PIECE_SUFFIXES = 1 << 10
LOCATIONS_SCHEMA = "doc_id long, bucket long, start long, size long, anchors long"
PIECES_SCHEMA = "doc_id long, bucket long, start long, content binary, `end` long"
REPEATS_SCHEMA = "digest binary, low long, high long"


def remove_repeated_strings(
    documents: DataFrame, length: int = 400, bucket_pieces: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Texts are
    compared as UTF-8 bytes, and matches never span documents. The result is exact;
    ``bucket_pieces`` only sets the size above which a bucket is split before sorting.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte ranges, and the
    ``kept`` bytes, which may contain partial UTF-8 characters.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are
    dropped, and rows sharing an id are deduplicated by keeping the greatest text. Other columns are
    ignored, and empty input gives an empty result.
    """
    require_positive(length=length, bucket_pieces=bucket_pieces)
    texts = select_unique_texts(documents)
    dfs = list(_bounded_buckets(texts, length, bucket_pieces))
    known_spans = [
        df.select("doc_id", "start", "end") for df in dfs if "end" in df.columns
    ]
    pieces = reduce(
        DataFrame.unionByName, (df for df in dfs if "end" not in df.columns)
    )
    distinct_pieces = pieces.groupBy("bucket", "digest", "content").count()
    repeats = map_groups(
        distinct_pieces,
        ["bucket"],
        partial(_find_repeated_ranges, length=length),
        REPEATS_SCHEMA,
        "content",
    )
    occurrences = salted_join(
        pieces.select("doc_id", "start", "digest"), stored(repeats), "digest"
    )
    spans = occurrences.selectExpr(
        "doc_id", "start + low AS start", "start + high AS `end`"
    )
    return remove_spans(texts, stored(reduce(DataFrame.union, known_spans, spans)))


def _bounded_buckets(
    texts: DataFrame, length: int, bucket_pieces: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of pieces with at most ``bucket_pieces`` distinct pieces per bucket.

    A frequent line skews its bucket because it appears in many contexts. Those pieces are split
    again with longer anchors, up to the full ``length``, where a bucket holds only identical
    strings. Duplicate pieces repeat in full, so they move to their own bucket and only one copy is
    split further. A DataFrame with an ``end`` column holds repeated byte ranges found during
    splitting instead of pieces.
    """
    anchor = max(1, length // 8)
    digest = unhex(sha2("content", 256))
    pieces = stored(_shared_pieces(texts, length, anchor).withColumn("digest", digest))
    while True:
        bucket_sizes = pieces.groupBy("bucket").agg(
            count_distinct("digest").alias("pieces")
        )
        skewed_buckets = stored(
            bucket_sizes.filter(col("pieces") > bucket_pieces).select("bucket")
        )
        if anchor == length or skewed_buckets.count() == 0:
            yield pieces
            return
        yield broadcast_or_salted_join(pieces, skewed_buckets, "bucket", "anti")
        skewed_pieces = broadcast_or_salted_join(pieces, skewed_buckets, "bucket")
        first_occurrence = F.min(struct("doc_id", "start", "bucket", "content")).alias(
            "first"
        )
        distinct_pieces = skewed_pieces.groupBy("digest").agg(
            first_occurrence, count("*").alias("count")
        )
        distinct_pieces = stored(distinct_pieces.select("digest", "count", "first.*"))
        duplicates = broadcast_or_salted_join(
            skewed_pieces,
            distinct_pieces.filter("count > 1").select("digest"),
            "digest",
            "semi",
        )
        yield duplicates.withColumn("bucket", xxhash64("digest"))
        anchor = length - (length - anchor) // 8
        subdivide = partial(_subdivide_pieces, length=length, anchor=anchor)
        subdivided = map_chunks(
            distinct_pieces.sortWithinPartitions("bucket"),
            subdivide,
            PIECES_SCHEMA,
            "content",
        )
        subdivided = stored(subdivided.withColumn("digest", digest))
        yield subdivided.filter(col("end").isNotNull())
        pieces = subdivided.filter(col("end").isNull()).drop("end")


def _shared_pieces(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return the pieces whose anchor occurs more than once in the corpus, with their content."""

    def locate_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, *columns = _split_into_pieces(
            *flatten_bytes(batch["text"]), length, anchor
        )
        names = ["doc_id", "bucket", "start", "size", "anchors"]
        yield pa.record_batch([batch["doc_id"].take(rows), *columns], names)

    locations = stored(map_chunks(texts, locate_pieces, LOCATIONS_SCHEMA))
    anchor_counts = locations.groupBy("bucket").agg(F.sum("anchors").alias("count"))
    shared_buckets = stored(anchor_counts.filter("count > 1"))
    candidates = salted_join(
        locations.drop("anchors"),
        shared_buckets.select("bucket"),
        "bucket",
        demand=shared_buckets,
    )
    location = struct("bucket", "start", "size")
    candidates = candidates.groupBy("doc_id").agg(
        collect_list(location).alias("places")
    )
    joined = texts.join(candidates, "doc_id")
    joined = joined.select(
        "doc_id", col("text").cast("binary").alias("bytes"), "places"
    )
    content = substr("bytes", col("start") + 1, "size").alias("content")
    return joined.select("*", inline("places")).select(
        "doc_id", "bucket", "start", content
    )


def _subdivide_pieces(
    batch: pa.RecordBatch, length: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Split pieces into smaller ones and deduplicate them within each chunk.

    Periodic text and near-duplicates produce many identical pieces. These repeat in full, so each
    consecutive run of them is emitted as a byte range with an ``end``. One copy of each distinct
    piece is still emitted so that it can match duplicates in other batches.
    """
    data, offsets = flatten_bytes(batch["content"])
    pieces = _split_into_pieces(data, offsets, length, anchor)
    names = ["doc_id", "bucket", "start", "content", "end"]
    for chunk in bounded_slices(lengths_to_offsets(pieces[3]), CHUNK_BYTES):
        rows, buckets, starts, sizes, _ = pieces[:, chunk]
        content = to_binary_array(
            data[concat_ranges(offsets[rows] + starts, sizes)],
            lengths_to_offsets(sizes),
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        starts = batch["start"].to_numpy()[rows] + starts
        content_ids = content.dictionary_encode().indices.to_numpy()
        _, first, counts = np.unique(content_ids, return_index=True, return_counts=True)
        content_and_end = content.take(first), pa.nulls(len(first), pa.int64())
        yield pa.record_batch(
            [doc_ids[first], buckets[first], starts[first], *content_and_end], names
        )

        repeated = np.flatnonzero(counts[content_ids] > 1)
        runs = run_offsets(rows[repeated], repeated - np.arange(len(repeated)))
        first = repeated[runs[:-1]]
        last = repeated[runs[1:] - 1]
        content_and_end = pa.nulls(len(first), pa.binary()), starts[last] + sizes[last]
        yield pa.record_batch(
            [doc_ids[first], buckets[first], starts[first], *content_and_end], names
        )


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> np.ndarray:
    """Return the row, bucket, start, size and anchor count of each run of same-bucket suffixes."""
    limbs = overlapping_view(data, "<u8")
    limb_bytes = min(anchor, 8)
    row_bounds = np.union1d(offsets, offsets - length + 1)
    pieces = [np.zeros((5, 0), np.int64)]
    for base in range(0, len(data) - length + 1, SLAB_SUFFIXES):
        n_suffixes = min(SLAB_SUFFIXES, len(data) - length + 1 - base)
        hashes = (
            limbs[base : base + n_suffixes + length - limb_bytes]
            & LOW_BYTE_MASKS[limb_bytes]
        )
        hashes = ngram_hashes(hashes * GOLDEN_GAMMA, anchor, limb_bytes)
        minimizers = sliding_argmin(hashes, length - anchor + 1)
        bounds_in_slab = row_bounds[
            slice(*np.searchsorted(row_bounds, [base, base + n_suffixes]))
        ]
        split_points = np.sort(
            np.append(run_offsets(minimizers) + base, bounds_in_slab)
        )
        rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
        is_valid = (split_points[:-1] < split_points[1:]) & (
            split_points[:-1] + length <= offsets[rows + 1]
        )
        rows = rows[is_valid]
        starts = split_points[:-1][is_valid]
        stops = split_points[1:][is_valid]
        buckets = hashes[minimizers[starts - base]].view(np.int64)
        starts = starts - offsets[rows]
        stops = stops - offsets[rows]
        # Periodic text repeats the same anchor, so merge those consecutive runs into one piece.
        runs = run_offsets(rows, buckets, starts // PIECE_SUFFIXES)
        first, last = runs[:-1], runs[1:] - 1
        sizes = stops[last] - starts[first] + length - 1
        pieces.append(
            np.stack([rows[first], buckets[first], starts[first], sizes, np.diff(runs)])
        )
    return np.hstack(pieces)


def _find_repeated_ranges(
    batch: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of each piece covered by a repeated substring of ``length`` bytes."""
    data, offsets = flatten_bytes(batch["content"])
    suffix_counts = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], suffix_counts)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.repeat(batch["count"].to_numpy() > 1, suffix_counts)

    substrings = overlapping_view(data, f"S{length}")
    tails = overlapping_view(data, f"S{min(length, 8)}")
    for order in SuffixSorter(data).buckets(suffixes, length):
        bucket_tails = tails[order + length - tails.itemsize]
        candidates = np.flatnonzero(bucket_tails[:-1] == bucket_tails[1:])
        for indices in np.split(
            candidates, range(BUCKET_SUFFIXES, len(candidates), BUCKET_SUFFIXES)
        ):
            indices = indices[
                substrings[order[indices]] == substrings[order[indices + 1]]
            ]
            is_repeated[order[indices]] = is_repeated[order[indices + 1]] = True

    starts = np.flatnonzero(is_repeated)
    rows = np.repeat(
        np.arange(len(suffix_counts)), np.diff(np.searchsorted(starts, offsets))
    )
    runs = run_offsets(rows, starts - np.arange(len(starts)))
    rows = rows[runs[:-1]]
    yield pa.record_batch(
        {
            "digest": batch["digest"].take(rows),
            "low": starts[runs[:-1]] - offsets[rows],
            "high": starts[runs[1:] - 1] - offsets[rows] + length,
        }
    )
