"""Filter out shared seeds that cannot be part of a passage, using one-byte hashes of nearby words.

A phrase groups the seeds that first occur in the same block of ``PHRASE_SEEDS`` words of a text,
with one mask bit per seed. A quote is a sequence of consecutive seeds from one phrase, shuffled as
a single row with its context. A run is a part of a quote whose seeds are also consecutive at their
first occurrence. Most quotes have a single run, but periodic text has one per period. Equal words
hash to equal bytes, so the filter has no false negatives.

In periodic text, nearly every period of every earlier copy would remain a candidate source. Those
quotes therefore carry full word codes and are aligned directly in the tile where they are paired.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    substr,
    when,
    xxhash64,
)

from strandwise.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
    run_starts,
    bounded_slices,
    split_words,
)
from strandwise.llm.flanks import (
    CODE_DTYPE,
    NO_WORD,
    UNREACHED,
    allowed_edits,
    best_passages,
    byte_codes,
    dense_seed_mask,
    furthest_matches,
    may_align,
    pad_flanks,
    pair_by_shared_ngrams,
    word_codes,
)
from strandwise.llm.frames import (
    map_groups,
    prefilter_texts,
    salted_join,
    stored,
    chunked_text_udf,
)
from strandwise.llm.hits import (
    HITS_SCHEMA,
    Pairs,
    filter_hit_candidates,
    batch_pairs_earliest_first,
    first_hits,
    build_hit_batch,
)
from strandwise.llm.shared_seeds import unpack_columns

if TYPE_CHECKING:
    from strandwise.llm.passage_dedup import PassageRule

PHRASE_SEEDS = 64
LOT_QUOTES, LOT_RUNS = 4096, 1 << 15
PAIRS_AT_ONCE = 4096
STRIDE = 31
# Approximate cost of indexing a group of quotes, measured in pair comparisons.
INDEX_COST, INDEX_COST_PER_QUOTE = 512, 8
MANY_RUNS = 4
FEW_QUOTE_PAIRS = 32
WORD_SLOTS = 1024
QUOTE_COLUMNS = ("doc_id", "position", "n_words", "phrase", "seeds", "asks", "runs")
QUOTES = ", ".join(f"{name} long" for name in QUOTE_COLUMNS[:-1]) + ", runs binary"
RUN = np.dtype(
    [(name, "<u8") for name in ("position", "entry", "seeds", "asks", "leads")]
)
MARKS = "doc_id long, origin long, phrase long, marked long, asks long, leads long"


def find_candidate_quotes(
    shared_seeds: DataFrame, removed_spans: DataFrame, rule: "PassageRule"
) -> DataFrame:
    """Group shared seeds of ``sure_words`` words into quotes and flag ``periodic`` phrases.

    ``removed_spans`` holds the ``doc_id``, first ``word`` and ``n_words`` of the passages found so
    far. ``asks`` flags query seeds, which need a source: they have an earlier occurrence and a word
    not yet removed. Two occurrences preceded by the same word are compared through the previous
    seed, unless the query seed has ``leads`` set. That flag marks the first of a sequence of
    consecutive query seeds and every ``min_words``-th seed after it.
    """
    seeds_and_spans = shared_seeds.unionByName(removed_spans, allowMissingColumns=True)
    quotes = map_groups(
        seeds_and_spans,
        ["doc_id"],
        partial(_extract_quotes, rule=rule),
        QUOTES,
        "packed",
    )
    return _filter_queried_quotes(stored(quotes))


def filter_anchors(
    texts: DataFrame, quotes: DataFrame, rule: "PassageRule"
) -> DataFrame:
    """Return the seeds in ``quotes`` that may be part of a passage or its source.

    The runs of a frequent phrase are replicated across many tiles. Their bitmasks are merged before
    being exploded into seeds, so the result has no duplicates.
    """
    tiles = _assign_tiles(_with_context_codes(quotes, texts, _word_bytes, 1, rule))
    runs = map_groups(tiles, ["tile"], partial(_sift, rule=rule), MARKS, "codes")
    merged_masks = (bit_or(name).alias(name) for name in ("marked", "asks", "leads"))
    runs = runs.groupBy("doc_id", "origin", "phrase").agg(*merged_masks)
    bits = sequence(lit(0), lit(PHRASE_SEEDS - 1))
    bits = F.filter(bits, lambda bit: bit_get("marked", bit) == 1)
    return stored(
        runs.withColumn("bit", explode(bits)).select(
            "doc_id",
            (col("origin") + col("bit")).alias("position"),
            col("phrase").bitwiseXOR(col("bit")).alias("seed"),
            *((bit_get(name, "bit") == 1).alias(name) for name in ("asks", "leads")),
        )
    )


def periodic_hits(
    texts: DataFrame, quotes: DataFrame, rule: "PassageRule"
) -> DataFrame:
    """Return the first passage shared with an earlier document for each query seed in ``quotes``."""
    texts = prefilter_texts(texts, quotes)
    tiles = _assign_tiles(
        _with_context_codes(quotes, texts, word_codes, CODE_DTYPE.itemsize, rule)
    )
    return first_hits(
        map_groups(
            tiles, ["tile"], partial(_search_tiles, rule=rule), HITS_SCHEMA, "codes"
        )
    )


def _extract_quotes(
    batch: pa.RecordBatch, rule: "PassageRule"
) -> Iterator[pa.RecordBatch]:
    """Build quotes from the shared seeds that are dense enough to form a passage."""
    doc_ids = batch["doc_id"].to_numpy()
    (positions, source_ids, shifts), rows = unpack_columns(batch["packed"], 3)
    doc_offsets = np.cumsum(run_starts(doc_ids)) << 32
    batch_positions, density_args = doc_offsets[rows] + positions, (
        rule.sure_words,
        rule.sure_seeds,
        rule.identity,
    )
    order = np.argsort(batch_positions, kind="stable")
    order = order[
        dense_seed_mask(doc_ids[rows[order]], positions[order], *density_args)
    ]
    doc_ids, batch_positions, positions, source_ids, shifts = (
        column[order]
        for column in (doc_ids[rows], batch_positions, positions, source_ids, shifts)
    )

    is_query = doc_ids > source_ids
    is_query[is_query] = dense_seed_mask(
        doc_ids[is_query], positions[is_query], *density_args
    )
    starts, lengths = (
        batch[name].fill_null(0).to_numpy() for name in ("word", "n_words")
    )
    is_query[is_query] = ~coverage_mask(
        batch_positions[is_query], rule.sure_words, doc_offsets + starts, lengths
    )
    island_ids = batch_positions - np.arange(len(batch_positions))
    is_lead = is_query & (
        concat_ranges(0, np.diff(run_offsets(island_ids, is_query))) % rule.min_words
        == 0
    )

    blocks, bits = np.divmod((positions + shifts).view(np.uint64), PHRASE_SEEDS)
    phrases = mix64(mix64(source_ids.view(np.uint64)) + blocks)
    chunk_ids = (
        concat_ranges(0, np.diff(run_offsets(island_ids, phrases))) // PHRASE_SEEDS
    )
    quote_offsets = run_offsets(island_ids, phrases, chunk_ids)
    first = run_offsets(island_ids, phrases, chunk_ids, shifts)
    offsets = np.searchsorted(first, quote_offsets)
    first = first[:-1]
    # Runs share an entry hash if they start with the same seed preceded by the same word.
    previous_seeds = (phrases + bits)[first - 1] * (
        batch_positions[first - 1] == batch_positions[first] - 1
    )
    runs = np.empty(len(first), RUN)
    runs["position"], runs["entry"] = (
        positions[first],
        mix64(previous_seeds) + bits[first],
    )
    for name, flags in {"seeds": True, "asks": is_query, "leads": is_lead}.items():
        runs[name] = np.bitwise_or.reduceat((1 << bits) * flags, first)

    first = quote_offsets[:-1]
    n_words = np.diff(quote_offsets) + rule.sure_words - 1
    masks = (
        np.bitwise_or.reduceat(runs[name], offsets[:-1]) for name in ("seeds", "asks")
    )
    numeric_columns = [
        doc_ids[first],
        positions[first],
        n_words,
        phrases[first],
        *masks,
    ]
    columns = [
        *(column.view(np.int64) for column in numeric_columns),
        to_binary_array(runs, offsets),
    ]
    yield pa.record_batch(columns, list(QUOTE_COLUMNS))


def coverage_mask(
    positions: np.ndarray, n_words: int, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag positions where the ranges, which may overlap or touch, cover the next ``n_words``."""
    starts, ends = (
        np.sort(np.append(bounds, -1)) for bounds in (starts, starts + lengths)
    )
    has_gap = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    return positions + n_words <= ends[np.searchsorted(starts, positions, "right") - 1]


def _filter_queried_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes that contain a queried seed, adding their phrase's ``lots`` and ``periodic``."""
    n_runs = length("runs") / RUN.itemsize
    phrase_stats = quotes.groupBy("phrase").agg(
        F.count("*").alias("count"),
        ceil(greatest(F.count("*") / LOT_QUOTES, F.sum(n_runs) / LOT_RUNS)).alias(
            "lots"
        ),
        bit_or("asks").alias("asked"),
        (F.max(n_runs) >= MANY_RUNS).alias("periodic"),
        (F.min("doc_id") < F.max(when(col("asks") != 0, col("doc_id")))).alias(
            "offered"
        ),
    )
    phrase_stats = stored(phrase_stats.filter("offered").drop("offered"))
    quotes = salted_join(quotes, phrase_stats, "phrase", demand=phrase_stats).filter(
        "seeds & asked != 0"
    )
    return stored(quotes.select(*QUOTE_COLUMNS, "lots", "periodic"))


def _word_bytes(words: Words) -> np.ndarray:
    return np.maximum(words.hashes.astype(np.uint8), NO_WORD + 1)


def _with_context_codes(
    quotes: DataFrame,
    texts: DataFrame,
    encode_words: Callable[[Words], np.ndarray],
    width: int,
    rule: "PassageRule",
) -> DataFrame:
    """Add ``codes``, ``width`` bytes per word, for the quote and ``span`` words on either side."""

    def encode_texts(column: pa.Array) -> pa.Array:
        words = split_words(column)
        return to_binary_array(encode_words(words), words.offsets)

    padding = lit(bytes([NO_WORD]) * width * rule.span)
    codes = concat(padding, chunked_text_udf(encode_texts, "binary")("text"), padding)
    texts = texts.select("doc_id", codes.alias("codes"))
    quotes_by_doc = quotes.groupBy("doc_id").agg(
        collect_list(struct(quotes.columns[1:])).alias("all")
    )
    joined = texts.join(quotes_by_doc, "doc_id").select(
        "doc_id", "codes", inline("all")
    )
    size = col("n_words") + 2 * rule.span
    return joined.withColumn(
        "codes", substr("codes", col("position") * width + 1, size * width)
    )


def _assign_tiles(quotes: DataFrame) -> DataFrame:
    """Hash each phrase's quotes into ``lots`` buckets and build one tile per pair of buckets.

    ``side`` distinguishes the two buckets of a tile, each of which queries the other.
    """
    bucket = pmod(xxhash64("doc_id", "position"), "lots")
    other_bucket = col("other")
    return quotes.withColumn(
        "other", explode(sequence(lit(0), col("lots") - 1))
    ).select(
        *QUOTE_COLUMNS,
        "codes",
        xxhash64(
            "phrase", least(bucket, other_bucket), greatest(bucket, other_bucket)
        ).alias("tile"),
        signum(bucket - other_bucket).cast("long").alias("side"),
    )


class _QuoteRuns:
    """Unpacked quote runs with one-byte word codes. A seed is at its run's origin plus its bit index."""

    def __init__(self, batch: pa.RecordBatch, rule: "PassageRule"):
        runs, bounds = flatten_bytes(batch["runs"])
        columns = (runs.view(RUN)[name].copy() for name in RUN.names)
        positions, self.entries, self.seeds, self.asks, self.leads = columns
        self.rule = rule
        self.bounds = bounds // RUN.itemsize
        self.quotes, (self.codes, self.offsets) = row_indices(
            self.bounds
        ), flatten_bytes(batch["codes"])
        self.positions = positions.view(np.int64) - _lowest_bit(self.seeds)
        shifts = self.offsets[:-1] + rule.span - batch["position"].to_numpy()
        self.origins = shifts[self.quotes] + self.positions

    def at_stake(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a bitmask of the seeds to compare for each pair of runs."""
        shared = self.seeds[queries] & self.seeds[sources]
        entries_differ = self.entries[queries] != self.entries[sources]
        return (
            shared
            & self.asks[queries]
            & (self.leads[queries] | -shared * entries_differ)
        )

    def possible(self, queries: np.ndarray, sources: np.ndarray) -> Pairs:
        """Keep the run pairs whose contexts are similar enough to form a passage."""
        shared = self.seeds[queries] & self.seeds[sources]
        rule = self.rule
        core_lengths = np.bitwise_count(shared).astype(np.int64) + rule.sure_words - 1
        starts = (
            self.origins[run_ids] + _lowest_bit(shared)
            for run_ids in (queries, sources)
        )
        is_candidate = may_align(
            self.codes, *starts, core_lengths, rule.span, rule.min_words, rule.identity
        )
        return queries[is_candidate], sources[is_candidate]

    def paired(self, pair_batches: Iterable[Pairs]) -> Iterator[Pairs]:
        """Expand quote pairs into all of their run pairs that have a seed to compare."""
        counts = np.diff(self.bounds)
        for queries, sources in pair_batches:
            queries, sources = concat_ranges(
                self.bounds[queries], counts[queries]
            ), np.repeat(sources, counts[queries])
            queries, sources = np.compress(
                self.asks[queries] != 0, [queries, sources], axis=1
            )
            for chunk in bounded_slices(
                lengths_to_offsets(counts[sources]), STRIDE * PAIRS_AT_ONCE
            ):
                starts = self.bounds[sources[chunk]]
                sizes = counts[sources[chunk]]
                pairs = np.repeat(queries[chunk], sizes), concat_ranges(starts, sizes)
                yield tuple(np.compress(self.at_stake(*pairs) != 0, pairs, axis=1))


def _sift(batch: pa.RecordBatch, rule: "PassageRule") -> Iterator[pa.RecordBatch]:
    """Yield bitmasks of the seeds in a tile that need alignment, for both query and source runs."""
    runs = _QuoteRuns(batch, rule)
    query_masks = np.zeros_like(runs.seeds)
    source_masks = np.zeros_like(runs.seeds)

    def filter_unresolved(queries: np.ndarray, sources: np.ndarray) -> Pairs:
        has_new_seeds = (
            runs.at_stake(queries, sources)
            & ~(query_masks[queries] & source_masks[sources])
            != 0
        )
        return queries[has_new_seeds], sources[has_new_seeds]

    for pairs in _strided_pairs_first(
        runs.paired(_candidate_pairs(batch, rule)), filter_unresolved
    ):
        queries, sources = runs.possible(*pairs)
        for seed_masks, run_ids in ((query_masks, queries), (source_masks, sources)):
            np.bitwise_or.at(seed_masks, run_ids, runs.at_stake(queries, sources))

    run_ids = np.flatnonzero(query_masks | source_masks)
    masks = {
        "marked": query_masks | source_masks,
        "asks": query_masks,
        "leads": query_masks & runs.leads,
    }
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(runs.quotes[run_ids]),
            "origin": runs.positions[run_ids],
            "phrase": batch["phrase"].take(runs.quotes[run_ids]),
            **{name: mask[run_ids].view(np.int64) for name, mask in masks.items()},
        }
    )


def _search_tiles(
    batch: pa.RecordBatch, rule: "PassageRule"
) -> Iterator[pa.RecordBatch]:
    """Yield each query seed's first passage with the earliest matching document in its tile."""
    codes, offsets = flatten_bytes(batch["codes"])
    codes, offsets = codes.view(CODE_DTYPE), offsets // CODE_DTYPE.itemsize
    batch = batch.drop_columns("codes")
    batch = batch.append_column("codes", to_binary_array(byte_codes(codes), offsets))
    runs = _QuoteRuns(batch, rule)
    doc_ids = batch["doc_id"].to_numpy()
    flanks = sliding_window_view(codes, 2 * rule.span)
    sides = flanks[:, rule.span - 1 :: -1], flanks[:, rule.span :]
    max_edits = int(allowed_edits(rule.span, rule.identity))

    def iter_seed_pairs(quote_pairs: Pairs) -> Iterator[np.ndarray]:
        for pairs in _rebatch_pairs(runs.paired([quote_pairs]), PAIRS_AT_ONCE):
            pairs = np.stack(runs.possible(*pairs))
            pair_ids, bits = _set_bits(runs.at_stake(*pairs))
            previous_codes = codes[runs.origins[pairs[:, pair_ids]] + bits - 1]
            is_lead = runs.leads[pairs[0, pair_ids]] >> bits.astype(np.uint64) & 1 != 0
            yield np.vstack([pairs[:, pair_ids], bits])[
                :, is_lead | (previous_codes[0] != previous_codes[1])
            ]

    def align_seeds(*seeds: np.ndarray) -> np.ndarray:
        seeds = np.stack(seeds)
        positions, columns = np.unique(
            runs.origins[seeds[:2]] + seeds[2], return_inverse=True
        )
        padded_flanks = (
            pad_flanks(side[positions - rule.span].T, max_edits) for side in sides
        )
        backward, forward = (
            furthest_matches(side, *columns.reshape(2, -1), max_edits)
            for side in padded_flanks
        )
        pair_ids, *passages = best_passages(
            backward, forward, rule.min_words, rule.identity
        )
        *run_pairs, bits = seeds[:, pair_ids]
        queries, sources = (
            (doc_ids[runs.quotes[run_ids]], runs.positions[run_ids] + bits)
            for run_ids in run_pairs
        )
        hits = np.stack([*run_pairs, bits, *queries, *sources, *passages])
        return hits[:, filter_hit_candidates(hits[3:])]

    pairs = _going_on(
        _candidate_pairs(batch, rule), codes, offsets, np.diff(runs.bounds), rule
    )
    pairs, is_resolved = _coalesce_pair_batches(
        pairs, STRIDE * PAIRS_AT_ONCE
    ), np.zeros(len(batch), bool)
    for quote_pairs in batch_pairs_earliest_first(
        pairs, doc_ids, is_resolved, PAIRS_AT_ONCE, FEW_QUOTE_PAIRS
    ):
        if hits := [
            align_seeds(*seeds)
            for seeds in _rebatch_pairs(iter_seed_pairs(quote_pairs), PAIRS_AT_ONCE)
        ]:
            hits = np.hstack(hits)
            (queries, sources, bits), hits = np.split(
                hits[:, filter_hit_candidates(hits[3:])], [3]
            )
            np.bitwise_and.at(runs.asks, queries, ~(1 << bits.astype(np.uint64)))
            is_resolved[:] = np.bitwise_or.reduceat(runs.asks, runs.bounds[:-1]) == 0
            left_flanks = (
                sides[0][runs.origins[run_ids] + bits - rule.span]
                for run_ids in (queries, sources)
            )
            yield build_hit_batch(hits, *left_flanks)


def _lowest_bit(masks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~masks & (masks - 1))


def _set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit index of every set bit."""
    nonzero_indices = np.flatnonzero(masks)
    flags = np.unpackbits(
        masks[nonzero_indices].astype("<u8").view(np.uint8), bitorder="little"
    )
    rows, bits = np.divmod(np.flatnonzero(flags), PHRASE_SEEDS)
    return nonzero_indices[rows], bits


def _candidate_pairs(batch: pa.RecordBatch, rule: "PassageRule") -> Iterator[Pairs]:
    """Pair each query quote with candidate sources from earlier documents in its tile.

    Large groups use an n-gram index to skip pairs with too little overlap.
    """
    tiles, sides, doc_ids = (
        batch[name].to_numpy() for name in ("tile", "side", "doc_id")
    )
    # In a tile of two different buckets, a quote is a query in one group and a source in the other.
    is_query = batch["asks"].to_numpy() != 0
    cross_bucket_rows = np.flatnonzero(is_query & (sides != 0))
    rows = np.append(cross_bucket_rows, np.arange(len(batch)))
    is_source = np.arange(len(rows)) >= len(cross_bucket_rows)
    groups = (
        3 * np.cumsum(run_starts(tiles))[rows]
        + np.where(is_source, 1, -1) * sides[rows]
    )
    order = np.lexsort((doc_ids[rows], groups))
    rows, is_source, groups = rows[order], is_source[order], groups[order]
    doc_offsets = run_offsets(groups, doc_ids[rows])
    groups = run_offsets(groups)
    source_rows = rows[is_source]
    source_offsets = lengths_to_offsets(is_source)
    sizes = np.diff(groups)
    starts = np.repeat(source_offsets[groups[:-1]], sizes)
    counts = np.repeat(source_offsets[doc_offsets[:-1]], np.diff(doc_offsets)) - starts
    counts *= is_query[rows] & ~(is_source & (sides[rows] != 0))

    passage_lengths = np.arange(rule.min_words, 2 * rule.span + 1)
    for ngram_size in (3, 2):
        min_shared = int(
            (
                passage_lengths
                - ngram_size
                + 1
                - ngram_size * allowed_edits(passage_lengths, rule.identity)
            ).min()
        )
        is_large = (
            np.add.reduceat(counts, groups[:-1])
            > INDEX_COST + INDEX_COST_PER_QUOTE * sizes
        )
        for group in np.flatnonzero(is_large & (min_shared > 0)):
            members = slice(groups[group], groups[group + 1])
            members = members.start + np.flatnonzero(
                is_source[members] | (counts[members] > 0)
            )
            codes = _to_padded_matrix(batch["codes"].take(rows[members]))
            handled, pairs = pair_by_shared_ngrams(
                codes, is_source[members], counts[members], ngram_size, min_shared
            )
            counts[members[handled]] = 0
            for row_pairs in (rows[members[np.stack(pair)]] for pair in pairs):
                yield tuple(row_pairs[:, doc_ids[row_pairs[0]] > doc_ids[row_pairs[1]]])
    for chunk in bounded_slices(lengths_to_offsets(counts), PAIRS_AT_ONCE):
        yield np.repeat(rows[chunk], counts[chunk]), source_rows[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _to_padded_matrix(column: pa.Array) -> np.ndarray:
    """Convert rows of codes to a matrix, right-padding shorter rows with ``NO_WORD``."""
    codes, offsets = flatten_bytes(column)
    in_bounds = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
    windows = sliding_window_view(
        np.pad(codes, (0, in_bounds.shape[1])), in_bounds.shape[1]
    )
    return np.where(in_bounds, windows[offsets[:-1]], NO_WORD)


def _going_on(
    pair_batches: Iterable[Pairs],
    codes: np.ndarray,
    offsets: np.ndarray,
    n_runs: np.ndarray,
    rule: "PassageRule",
) -> Iterator[Pairs]:
    """Drop quote pairs with many runs whose match cannot be extended to ``min_words``.

    If the query quote is too short, a passage must extend into its flanks. Each flank word missing
    from the source's words on that side costs an edit, and the outermost word must be present.
    """
    has_many_runs = n_runs >= MANY_RUNS
    span = rule.span
    words_needed = rule.min_words - (np.diff(offsets) - 2 * span)
    slots = np.maximum(codes % WORD_SLOTS, codes != NO_WORD).astype(np.int32)
    starts = offsets[:-1]
    ends = offsets[1:]
    windows = sliding_window_view(slots, span)
    flanks = np.stack([windows[starts, ::-1], windows[ends - span]], axis=1)
    source_slots = np.zeros((len(starts), 2, WORD_SLOTS), bool)
    sizes = ends - starts - span
    row_offsets = WORD_SLOTS * np.arange(2 * len(starts)).reshape(-1, 2, 1)
    for side, side_starts in enumerate((starts, starts + span)):
        source_slots.put(
            np.repeat(row_offsets[:, side], sizes)
            + slots[concat_ranges(side_starts, sizes)],
            True,
        )
    query_bitmaps = np.zeros_like(source_slots)
    query_bitmaps.put(
        row_offsets + flanks[..., : allowed_edits(span, rule.identity) + 1], True
    )
    source_slots[..., NO_WORD] = False
    query_bitmaps, source_bitmaps = (
        np.packbits(flags, axis=2).view(np.uint64)
        for flags in (query_bitmaps, source_slots)
    )
    edit_budget = np.float32(1 - rule.identity) * np.arange(
        1, span + 1, dtype=np.float32
    )

    def can_reach_min_words(queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        in_source = source_slots.take(row_offsets[sources] + flanks[queries])
        slack = np.where(
            in_source,
            edit_budget - np.cumsum(~in_source, axis=2, dtype=np.float32),
            UNREACHED,
        )
        slack = np.pad(slack[..., ::-1], ((0, 0), (0, 0), (0, 1)))
        slack = np.maximum.accumulate(slack, axis=2)[..., ::-1][
            ..., : rule.min_words + 1
        ]
        right_needed = (
            words_needed[queries, None] - np.arange(rule.min_words + 1)
        ).clip(min=0)
        max_slack = (
            slack[:, 0] + np.take_along_axis(slack[:, 1], right_needed, axis=1)
        ).max(axis=1)
        return (
            max_slack + (1 - rule.identity) * (rule.min_words - words_needed[queries])
            >= -1e-3
        )

    for queries, sources in _coalesce_pair_batches(pair_batches, PAIRS_AT_ONCE):
        is_candidate = (words_needed[queries] <= 0) | ~(
            has_many_runs[queries] | has_many_runs[sources]
        )
        to_check = np.flatnonzero(~is_candidate)
        for chunk in np.split(
            to_check, range(PAIRS_AT_ONCE, len(to_check), PAIRS_AT_ONCE)
        ):
            # Cheap prefilter: most pairs exhaust the edit budget before matching any source word.
            chunk = chunk[
                (query_bitmaps[queries[chunk]] & source_bitmaps[sources[chunk]]).any(
                    axis=(1, 2)
                )
            ]
            is_candidate[chunk] = can_reach_min_words(queries[chunk], sources[chunk])
        yield queries[is_candidate], sources[is_candidate]


def _strided_pairs_first(
    pair_batches: Iterable[Pairs], filter_unresolved: Callable[..., Pairs]
) -> Iterator[Pairs]:
    """Yield all unresolved pairs, starting with every ``STRIDE``-th pair.

    Among duplicates, that sample resolves most of the remaining pairs.
    """
    for queries, sources in _rebatch_pairs(
        (filter_unresolved(*batch) for batch in pair_batches), STRIDE * PAIRS_AT_ONCE
    ):
        in_sample = (np.arange(len(queries)) % STRIDE == 0) | (
            len(queries) <= PAIRS_AT_ONCE
        )
        yield queries[in_sample], sources[in_sample]
        yield from _rebatch_pairs(
            [filter_unresolved(queries[~in_sample], sources[~in_sample])], PAIRS_AT_ONCE
        )


def _rebatch_pairs(pair_batches: Iterable[Pairs], size: int) -> Iterator[Pairs]:
    """Regroup pairs into batches of ``size``. The last batch may be smaller."""
    buffer, count = [], 0
    for batch in pair_batches:
        buffer.append(batch)
        count += len(batch[0])
        while count >= size:
            pairs = np.hstack(buffer)
            yield tuple(pairs[:, :size])
            buffer, count = [pairs[:, size:]], count - size
    if count:
        yield tuple(np.hstack(buffer))


def _coalesce_pair_batches(pair_batches: Iterable[Pairs], size: int) -> Iterator[Pairs]:
    """Merge whole batches until they hold at least ``size`` pairs. The last may be smaller."""
    buffer, count = [], 0
    for batch in pair_batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= size:
            yield tuple(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield tuple(np.hstack(buffer))
