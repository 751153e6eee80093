"""Pack documents into training sequences by lexical similarity to each sequence's seed document."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from strandwise.execution import total_cores
from strandwise.llm.arrays import (
    to_binary_array,
    chunk_slices,
    flatten_bytes,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
)
from strandwise.llm.frames import select_unique_texts, require_positive, stored
from strandwise.llm.merging import ENCODE_BATCH_BYTES
from strandwise.llm.word_tokens import WordTokenizer

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1 = 1.2
B = 0.75
SHARDS_PER_TASK = 4
# Terms in more than this fraction of a shard's documents are faster to score as dense rows.
COMMON_SHARE = 1 / 16
TOKENISED_SCHEMA = "doc_id long, doc_tokens long, topic long, ids binary"
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and pack the ids into sequences of ``window`` tokens.

    Documents are partitioned into shards of about ``shard_tokens`` tokens by a MinHash of their
    token ids, which tends to co-locate similar documents. Each shard has an inverted index over
    token ids, weighted by BM25 with corpus-wide statistics. A sequence starts with a seed document,
    whose distinct terms are all used as a query to rank the shard's unused documents; these are
    appended in rank order. The document that overflows is split and its remainder seeds the next
    sequence, so only a shard's last sequence can be incomplete.

    Returns a row per piece: ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids``, as little-endian 32-bit integers.
    ``tokenizer_path`` points to a ``tokenizer.json`` on the machine that starts the application.

    A null or empty text yields only ``end_id``, and a long one spans several sequences. Ties go to
    the smaller ``doc_id``, so the result is independent of input partitioning. Rows with a null id
    are dropped, and rows that share an id are deduplicated to the greatest text. Other columns are
    ignored, and empty input gives an empty result.
    """
    require_positive(window=window, shard_tokens=shard_tokens)
    tokenizer = WordTokenizer(tokenizer_path)
    vocab_size = max(tokenizer.size, end_id + 1)
    texts = select_unique_texts(documents)
    tokenised = texts.mapInArrow(
        lambda batches: _tokenise(batches, tokenizer, end_id, vocab_size),
        TOKENISED_SCHEMA,
    )
    tokenised = stored(tokenised)

    agg_exprs = F.sum("doc_tokens").alias("mass"), count("*").alias("count")
    topics = tokenised.groupBy("topic").agg(*agg_exprs).toArrow().sort_by("topic")
    n_docs = int(topics["count"].to_numpy().sum())
    offsets = lengths_to_offsets(topics["mass"].to_numpy())
    doc_freqs = _document_frequencies(tokenised, vocab_size)
    weights = TermWeights(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        offsets[-1] / max(n_docs, 1),
    )

    # Split the topics' cumulative token range into equal shards, so a large topic spans many.
    layout = topics.select(["topic", "mass"]).append_column(
        "before", pa.array(offsets[:-1])
    )
    joined = tokenised.join(
        broadcast(documents.sparkSession.createDataFrame(layout)), "topic"
    )
    position = col("before") + pmod(xxhash64("doc_id"), "mass")
    sharded = joined.select(
        "doc_id", "ids", (position / shard_tokens).cast("int").alias("shard")
    )
    n_tasks = int(offsets[-1] // (shard_tokens * SHARDS_PER_TASK)) + 1
    sharded = sharded.repartitionById(
        max(n_tasks, total_cores(documents.sparkSession)), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, weights, window), PIECES_SCHEMA
    )


@dataclass(frozen=True)
class TermWeights:
    """BM25 corpus statistics: inverse document frequency per token id, and mean document length."""

    rarity: np.ndarray
    mean_length: float


class InvertedIndex:
    """Index from each token id to the shard's documents that contain it, with BM25 scores."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, weights: TermWeights):
        self.rarity = weights.rarity
        self.count = len(offsets) - 1
        terms, self.documents, freqs = _postings(ids, offsets, len(self.rarity))
        self.starts = np.searchsorted(
            terms, np.arange(len(self.rarity) + 1, dtype=terms.dtype)
        )
        length_norm = K1 * (1 - B + B * np.diff(offsets) / weights.mean_length)
        self.gains = (
            self.rarity[terms]
            * freqs
            * (K1 + 1)
            / (freqs + length_norm[self.documents])
        )

        is_common = np.diff(self.starts) > COMMON_SHARE * self.count
        self.rows = np.where(is_common, np.cumsum(is_common) - 1, -1)
        is_dense = is_common[terms]
        dense_scores = np.zeros((is_common.sum(), self.count))
        dense_scores[self.rows[terms[is_dense]], self.documents[is_dense]] = self.gains[
            is_dense
        ]
        self.table = list(dense_scores)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return every document's BM25 score for a query of distinct terms."""
        rows = self.rows[terms]
        rare = terms[rows < 0]
        postings = concat_ranges(
            self.starts[rare], self.starts[rare + 1] - self.starts[rare]
        )
        scores = np.bincount(
            self.documents[postings], self.gains[postings], self.count
        ).astype(float)
        for row in rows[rows >= 0].tolist():
            scores += self.table[row]
        return scores


def _unpack_ids(column: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode token ids and offsets from a binary column packed in the narrowest dtype that fits."""
    data, offsets = flatten_bytes(column)
    dtype = np.min_scalar_type(vocab_size - 1)
    return data.view(dtype), offsets // dtype.itemsize


def _postings(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Return the postings as term, document index and term frequency arrays, sorted by term."""
    doc_bits = len(offsets).bit_length()
    dtype = np.uint32 if vocab_size << doc_bits < 1 << 32 else np.int64
    keys = ids.astype(dtype) << doc_bits | row_indices(offsets, dtype)
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    return keys >> doc_bits, keys & (1 << doc_bits) - 1, np.diff(runs)


def _tokenise(
    batches: Iterable[pa.RecordBatch],
    tokenizer: WordTokenizer,
    end_id: int,
    vocab_size: int,
) -> Iterator[pa.RecordBatch]:
    dtype = np.min_scalar_type(vocab_size - 1)
    permutation = np.argsort(
        mix64(np.arange(1, vocab_size + 1, dtype=np.uint64))
    ).astype(dtype)
    permutation[end_id] = vocab_size - 1
    for batch in batches:
        for rows in chunk_slices(batch["text"], ENCODE_BATCH_BYTES):
            ids, offsets = flatten_lists(tokenizer.encode(batch["text"][rows]))
            ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "doc_tokens": np.diff(offsets),
                    "topic": np.minimum.reduceat(permutation[ids], offsets[:-1]).astype(
                        np.int64
                    ),
                    "ids": to_binary_array(ids, offsets),
                }
            )


def _document_frequencies(tokenised: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the documents that contain each token id in the vocabulary."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in chunk_slices(batch["ids"]):
                terms, _, _ = _postings(
                    *_unpack_ids(batch["ids"][rows], vocab_size), vocab_size
                )
                freqs += np.bincount(terms, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(freqs), "holders": freqs[freqs > 0]}
        )

    counts = tokenised.select("ids").mapInArrow(
        count_partition, "term long, holders long"
    )
    counts = counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    return np.bincount(
        counts["term"].to_numpy(), counts["holders"].to_numpy(), vocab_size
    )


def _packing_order(
    ids: np.ndarray, offsets: np.ndarray, index: InvertedIndex, window: int
) -> np.ndarray:
    """Return the document indices in concatenation order."""
    lengths = np.diff(offsets)
    unused = np.ones(len(lengths), bool)
    order = []
    packed_tokens = 0
    while (candidates := np.flatnonzero(unused)).size:
        if packed_tokens % window:
            seed = ids[offsets[order[-1]] : offsets[order[-1] + 1]]
            scores = index.scores(np.unique(seed).astype(np.int64))
            ranked = candidates[np.argsort(-scores[candidates], kind="stable")]
            chosen = ranked[
                : np.cumsum(lengths[ranked]).searchsorted(-packed_tokens % window) + 1
            ]
        else:
            chosen = candidates[:1]
        unused[chosen] = False
        order += chosen.tolist()
        packed_tokens += lengths[chosen].sum()
    return np.array(order)


def _pack_shard(shard: pa.Table, weights: TermWeights, window: int) -> pa.Table:
    shard = shard.sort_by("doc_id")
    ids, offsets = _unpack_ids(shard["ids"].combine_chunks(), len(weights.rarity))
    order = _packing_order(ids, offsets, InvertedIndex(ids, offsets, weights), window)

    shard = shard.take(order)
    ids, offsets = _unpack_ids(shard["ids"].combine_chunks(), len(weights.rarity))
    piece_offsets = np.union1d(offsets, np.arange(0, len(ids), window))
    rows = np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": piece_offsets[:-1] - offsets[rows],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(offsets)[rows],
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + piece_offsets[:-1] // window,
            "offset": piece_offsets[:-1] % window,
            "ids": to_binary_array(ids.astype("<u4"), piece_offsets),
        }
    )
