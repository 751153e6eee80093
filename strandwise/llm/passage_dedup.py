"""Find and remove passages that are exact or near duplicates of text in an earlier document."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from strandwise.errors import SettingError
from strandwise.execution import limit_arrow_batch_size
from strandwise.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    ngram_hashes,
    run_offsets,
    run_starts,
    bounded_slices,
    split_words,
    sliding_argmin,
)
from strandwise.llm.chaining import (
    Match,
    align_chain,
    collinear_chains,
    exact_match_extents,
)
from strandwise.llm.flanks import (
    CODE_DTYPE,
    NO_WORD,
    BigramIndex,
    allowed_edits,
    best_passages,
    byte_codes,
    furthest_matches,
    may_align,
    pad_flanks,
    word_codes,
)
from strandwise.llm.frames import (
    remove_spans,
    select_unique_texts,
    map_chunks,
    map_groups,
    broadcast_or_salted_join,
    prefilter_texts,
    require_positive,
    salted_join,
    stored,
    chunked_text_udf,
)
from strandwise.llm.hits import (
    HITS_SCHEMA,
    filter_hit_candidates,
    batch_pairs_earliest_first,
    first_hits,
    build_hit_batch,
)
from strandwise.llm.shared_seeds import find_shared_seeds, unpack_columns
from strandwise.llm.sifting import (
    find_candidate_quotes,
    coverage_mask,
    periodic_hits,
    filter_anchors,
)

CHAINS = (
    "doc_id long, source_id long, low long, high long, sizes binary, matches binary"
)
PROMISING = "doc_id long, packed binary, cut array<long>"
PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "n_words",
    "edits",
    "source_id",
    "source_word",
    "word",
)
PASSAGES = ", ".join(f"`{name}` long" for name in PASSAGE_COLUMNS)
ANCHOR_COLUMNS = ("position", "seed", "asks", "leads", "offers")
FLANKED = (
    "doc_id long, position long, seed long, asks boolean, leads boolean, offers boolean, "
    "across long, down long, flanks binary"
)
WAVES = 2
TILE_SIDE = 2048
PAIRS_AT_ONCE = 4096
PAIRS_SIFTED_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and seeding parameters for passage deduplication.

    A passage has at least ``min_words`` words and an edit rate of at most ``1 - identity``. Its
    first and last words match exactly. A fast search finds close duplicates first, using minimizers
    as seeds: the n-gram of ``seed_words`` words with the smallest hash in every ``window``
    consecutive n-grams. The full search then uses every n-gram of ``sure_words`` words as a seed.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 8
    window: int = 12

    def __post_init__(self):
        require_positive(**vars(self))
        if self.identity > 1 or self.seed_words + self.window - 1 > self.min_words:
            raise SettingError(
                "identity is at most 1, and a passage must hold a window of seeds"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words an alignment may extend beyond its outermost seeds."""
        return self.min_words + self.window

    @property
    def span(self) -> int:
        """Words the full search aligns per direction: two below-minimum matches plus a gap."""
        return round(2 * self.min_words / self.identity)

    @property
    def sure_words(self) -> int:
        """Length of the exact match every passage must contain, wherever its edits fall."""
        words = np.arange(self.min_words, self.span + 1)
        return int((words // (allowed_edits(words, self.identity) + 1)).min())

    @property
    def sure_seeds(self) -> int:
        """Minimum number of exactly matching n-grams of ``sure_words`` words in any passage."""
        words = np.arange(self.min_words, self.span + 1)
        return int(
            (
                words + 1 - self.sure_words * (allowed_edits(words, self.identity) + 1)
            ).min()
        )


def find_passages(documents: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Find the passages that each document shares with a document that has a smaller ``doc_id``.

    The fast search joins every seed to its first occurrence, so the number of matches is linear
    rather than quadratic in the number of duplicates. The matches of each document pair are
    chained, and every chain is aligned, even one with a single seed. This can miss a passage made
    of common phrases, whose seeds each first occur somewhere else. A second search therefore seeds
    on all remaining n-grams of ``min_words`` words whose short seeds are all shared.

    Finally, the full search aligns each still uncovered n-gram of ``sure_words`` words with every
    occurrence in an earlier document, covered or not, over ``span`` words in each direction. It
    prunes only seeds too sparse to form a passage and pairs whose contexts are too dissimilar.
    That check needs one byte per word, so few seeds are shuffled with their full context. Periodic
    text is shuffled one region at a time, and its seeds stop at their earliest source. The number
    of tiles is still quadratic in the occurrences of a phrase that is not removed.
    Words are split on ASCII whitespace and compared by hash.

    Returns ``doc_id``, the byte range ``start`` to ``end``, ``n_words``, ``edits``, ``source_id``
    and ``source_word``, the passage's word offset in the source. Passages may overlap.

    Null and empty texts yield no passages, and long texts are not truncated. Rows with a null id
    are dropped, and rows with the same id are deduplicated by keeping the maximum text. Other
    columns are ignored, and empty input gives an empty result.
    """
    with limit_arrow_batch_size(documents.sparkSession):
        return _find_passages(select_unique_texts(documents), rule).drop("word")


def remove_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by :func:`find_passages`, keeping the first occurrence of each.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``removed``
    byte ranges, the ``source_ids`` they duplicate, and the remaining ``text``.
    """
    texts = select_unique_texts(documents)
    with limit_arrow_batch_size(documents.sparkSession):
        passages = _find_passages(texts, rule)
    source_ids = sort_array(collect_set("source_id")).alias("source_ids")
    deduplicated = remove_spans(texts, passages).join(
        passages.groupBy("doc_id").agg(source_ids), "doc_id", "left"
    )
    return deduplicated.withColumns(
        {
            "source_ids": coalesce("source_ids", array()),
            "text": col("kept").cast("string"),
        }
    ).drop("kept")


def _find_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shared_seeds = find_shared_seeds(
        texts, lambda _, words: _short_seeds(words, rule), total_bytes // rule.window
    )
    passages = _align_candidates(shared_seeds, texts, rule)

    covered_spans = passages.groupBy("doc_id").agg(
        flatten(collect_list(array("start", "end"))).alias("cut"),
        flatten(collect_list(array("word", "n_words"))).alias("cut_words"),
    )
    candidates = shared_seeds.join(covered_spans, "doc_id", "left")
    candidates = stored(
        map_chunks(
            candidates, partial(_filter_candidate_texts, rule=rule), PROMISING, "packed"
        )
    )
    candidates = prefilter_texts(texts, candidates).join(candidates, "doc_id")
    shared_seeds = find_shared_seeds(
        candidates, partial(_remaining_ngrams, rule=rule), total_bytes
    )
    long_seed_rule = replace(rule, seed_words=rule.min_words, window=1)
    passages = passages.union(_align_candidates(shared_seeds, texts, long_seed_rule))

    shared_seeds = find_shared_seeds(
        texts, lambda _, words: _all_ngrams(words, rule.sure_words), total_bytes, WAVES
    )
    return passages.union(_full_search(texts, shared_seeds, passages, rule))


def _filter_candidate_texts(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Keep texts with a run of uncovered shared seeds long and dense enough to form a passage."""
    (positions, _, _), rows = unpack_columns(batch["packed"], 3)
    (spans, offsets), seed_keys = (
        flatten_lists(batch["cut_words"]),
        rows << 32 | positions,
    )
    seed_keys = seed_keys[
        ~coverage_mask(
            seed_keys, 1, row_indices(offsets // 2) << 32 | spans[::2], spans[1::2]
        )
    ]
    runs = run_offsets(np.cumsum(np.diff(seed_keys, prepend=0) > rule.window))
    first = seed_keys[runs[:-1]]
    last = seed_keys[runs[1:] - 1]
    is_long_enough = last - first >= rule.min_words - rule.seed_words - 2 * (
        rule.window - 1
    )
    yield batch.drop_columns("cut_words").take(np.unique(first[is_long_enough] >> 32))


def _align_candidates(
    shared_seeds: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    chains = stored(
        map_chunks(
            shared_seeds, lambda batch: _build_chains(batch, rule), CHAINS, "packed"
        )
    )
    bundle = struct("source_id", "low", "codes", "sizes", "matches")
    candidates = _with_source_words(chains, texts).groupBy("doc_id")
    candidates = candidates.agg(collect_list(bundle).alias("bundles"))
    candidates = prefilter_texts(texts, chains).join(candidates, "doc_id")
    return stored(
        map_chunks(candidates, lambda batch: _align_batch(batch, rule), PASSAGES)
    )


def _window_seeds(
    words: Words, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all seed-length n-gram hashes, each window's start and its minimizer's position."""
    hashes = ngram_hashes(words.hashes, rule.seed_words)
    counts = np.maximum(np.diff(words.offsets) - rule.seed_words - rule.window + 2, 0)
    window_starts = concat_ranges(words.offsets[:-1], counts)
    return hashes, window_starts, sliding_argmin(hashes, rule.window)[window_starts]


def _short_seeds(words: Words, rule: PassageRule) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, minimizers = _window_seeds(words, rule)
    return hashes, minimizers[run_starts(minimizers)]


def _all_ngrams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    return ngram_hashes(words.hashes, length), concat_ranges(words.offsets[:-1], counts)


def _remaining_ngrams(
    batch: pa.RecordBatch, words: Words, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Seed on ``min_words`` n-grams that have only shared minimizers and overlap no ``cut`` span."""
    _, window_starts, minimizers = _window_seeds(words, rule)
    (positions, _, _), rows = unpack_columns(batch["packed"], 3)
    has_shared_seed = np.zeros(len(words.hashes), bool)
    has_shared_seed[window_starts] = np.isin(
        minimizers, positions + words.offsets[rows], kind="table"
    )

    bounds, offsets = flatten_lists(batch["cut"])
    bounds = np.searchsorted(
        words.starts, bounds + words.text_starts[row_indices(offsets)]
    )
    start_counts, end_counts = (
        np.bincount(bounds[n::2], minlength=len(has_shared_seed) + 1) for n in (0, 1)
    )
    is_uncovered = np.cumsum(start_counts - end_counts)[:-1] == 0

    def find_all_true_windows(mask: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)

    candidates = find_all_true_windows(
        has_shared_seed, rule.min_words - rule.seed_words - rule.window + 2
    )
    starts = np.intersect1d(
        candidates,
        find_all_true_windows(is_uncovered, rule.min_words),
        assume_unique=True,
    )
    return ngram_hashes(words.hashes, rule.min_words), starts


def _build_chains(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """Chain each text's matches against the earlier texts where its shared seeds first occur.

    Each row bundles the chains that align against the same source word range, ``low`` to ``high``.
    Periodic text has one chain per period. ``sizes`` holds the number of ``matches`` per chain.
    """
    (starts, source_ids, shifts), rows = unpack_columns(batch["packed"], 3)
    doc_ids = batch["doc_id"].to_numpy()[rows]
    order = np.flatnonzero(doc_ids > source_ids)
    if not order.size:
        return
    order = order[np.lexsort((source_ids[order], rows[order]))]
    doc_ids, source_ids, starts, source_starts = (
        column[order] for column in (doc_ids, source_ids, starts, starts + shifts)
    )
    # Merge consecutive seeds on the same diagonal into a single match.
    segment_ids = np.cumsum(np.diff(starts, prepend=0) > rule.window)
    runs = run_offsets(doc_ids, source_ids, starts - source_starts, segment_ids)
    first, last = runs[:-1], runs[1:] - 1
    lengths = starts[last] - starts[first] + rule.seed_words
    matches = np.stack([starts[first], source_starts[first], lengths], axis=1)

    # If all of a document pair's matches overlap in the source, each forms its own chain.
    pair_offsets = run_offsets(doc_ids[first], source_ids[first])
    min_source_end = np.minimum.reduceat(
        source_starts[first] + lengths, pair_offsets[:-1]
    )
    needs_chaining = (
        np.maximum.reduceat(source_starts[first], pair_offsets[:-1]) >= min_source_end
    )
    is_singleton = np.repeat(~needs_chaining, np.diff(pair_offsets))
    rows, chains = first[is_singleton].tolist(), []
    for begin, stop in zip(
        pair_offsets[:-1][needs_chaining], pair_offsets[1:][needs_chaining], strict=True
    ):
        for chain in collinear_chains(
            list(map(Match._make, matches[begin:stop].tolist()))
        ):
            rows.append(first[begin])
            chains.append(chain)
    flat_matches = np.array(
        [match for chain in chains for match in chain], np.int64
    ).reshape(-1, 3)
    flat_matches = np.vstack([matches[is_singleton], flat_matches])
    offsets = lengths_to_offsets(
        [1] * int(is_singleton.sum()) + [len(chain) for chain in chains]
    )
    low = np.maximum(flat_matches[offsets[:-1], 1] - rule.reach, 0)
    high = flat_matches[offsets[1:] - 1, 1:].sum(axis=1) + rule.reach
    keys = {
        "doc_id": doc_ids[rows],
        "source_id": source_ids[rows],
        "low": low,
        "high": high,
    }
    bundle_offsets = run_offsets(*keys.values())
    yield pa.record_batch(
        {
            **{name: column[bundle_offsets[:-1]] for name, column in keys.items()},
            "sizes": to_binary_array(np.diff(offsets), bundle_offsets),
            "matches": to_binary_array(
                flat_matches.ravel(), 3 * offsets[bundle_offsets]
            ),
        }
    )


def _with_source_words(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``codes`` column with the hashes of only the source words each chain needs."""

    def encode_words(source_texts: pa.Array) -> pa.Array:
        words = split_words(source_texts)
        return to_binary_array(words.hashes.astype(CODE_DTYPE), words.offsets)

    source_counts = chains.groupBy("source_id").count()
    sources = prefilter_texts(texts, chains, "source_id")
    sources = sources.join(source_counts, col("doc_id") == col("source_id"))
    codes = chunked_text_udf(encode_words, "binary")("text")
    sources = sources.select("source_id", codes.alias("codes"))
    low, high = (col(name) * CODE_DTYPE.itemsize for name in ("low", "high"))
    joined = salted_join(chains, sources, "source_id", demand=source_counts)
    return joined.withColumn("codes", substr("codes", low + 1, high - low))


def _align_batch(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    bundles = batch["bundles"].flatten()
    (sizes, offsets), (flat_matches, _) = (
        flatten_bytes(bundles.field(name)) for name in ("sizes", "matches")
    )
    match_lists = to_list_array(
        flat_matches.view(np.int64), 3 * lengths_to_offsets(sizes.view(np.int64))
    )
    bundle_indices = row_indices(offsets // np.int64().itemsize)
    field_names = ["source_id", "low", "codes"]
    rows = row_indices(lengths_to_offsets(batch["bundles"].value_lengths().to_numpy()))[
        bundle_indices
    ]

    def select_chains(selector: slice | np.ndarray) -> pa.StructArray:
        selected_matches = (
            match_lists[selector]
            if isinstance(selector, slice)
            else match_lists.filter(selector)
        )
        bundle_fields = (
            bundles.field(name).take(bundle_indices[selector]) for name in field_names
        )
        return pa.StructArray.from_arrays(
            [*bundle_fields, selected_matches], [*field_names, "matches"]
        )

    codes = words.hashes.astype(CODE_DTYPE)
    passages = set()
    is_resolved = np.zeros(len(rows), bool)
    for chunk in (
        slice(pos, pos + PAIRS_AT_ONCE) for pos in range(0, len(rows), PAIRS_AT_ONCE)
    ):
        bounds = words.offsets[rows[chunk]], words.offsets[rows[chunk] + 1]
        is_resolved[chunk], *columns = _align_exact_chains(
            select_chains(chunk), codes, bounds, rule
        )
        is_passage = is_resolved[chunk] & (columns[1] >= rule.min_words)
        passages.update(
            map(tuple, np.stack([rows[chunk], *columns], axis=1)[is_passage].tolist())
        )

    unresolved = zip(
        rows[~is_resolved].tolist(),
        select_chains(~is_resolved).to_pylist(),
        strict=True,
    )
    for row, row_chains in groupby(unresolved, itemgetter(0)):
        query_codes = codes[words.offsets[row] : words.offsets[row + 1]].tolist()
        for _, chain in row_chains:
            source_codes = np.frombuffer(chain["codes"], CODE_DTYPE).tolist()
            flat_matches, low = chain["matches"], chain["low"]
            matches = list(
                map(
                    Match,
                    flat_matches[::3],
                    [pos - low for pos in flat_matches[1::3]],
                    flat_matches[2::3],
                )
            )
            for start, end, source_start, _, edits in align_chain(
                query_codes, source_codes, matches, rule.reach, rule.identity
            ):
                if end - start >= rule.min_words:
                    passages.add(
                        (
                            row,
                            start,
                            end - start,
                            edits,
                            chain["source_id"],
                            low + source_start,
                        )
                    )
    rows, start_words, *detail_columns = (
        np.array(sorted(passages), np.int64).reshape(-1, 6).T.copy()
    )
    yield _build_passage_batch(batch, words, rows, start_words, detail_columns)


def _align_exact_chains(
    chains: pa.StructArray,
    codes: np.ndarray,
    bounds: tuple[np.ndarray, ...],
    rule: PassageRule,
) -> tuple[np.ndarray, ...]:
    """Align edit-free, single-match chains in one vectorized pass. ``bounds`` index ``codes``.

    Returns a mask of those chains, then the start word, word count, edit count, source id and
    source start word, which are valid only where the mask is true.
    """
    matches, offsets = flatten_lists(chains.field("matches"))
    start, source_start, length = (matches[offsets[:-1] + n] for n in range(3))
    source_ids, source_base = (
        chains.field(name).to_numpy() for name in ("source_id", "low")
    )
    source_codes, source_offsets = flatten_bytes(chains.field("codes"))
    source_codes = source_codes.view(CODE_DTYPE)
    source_offsets = source_offsets // CODE_DTYPE.itemsize
    source_start = source_start - source_base
    sides = (codes, *bounds, start, -1), (
        source_codes,
        source_offsets[:-1],
        source_offsets[1:],
        source_start,
        -2,
    )

    def gather_codes(steps: np.ndarray) -> Iterator[np.ndarray]:
        for values, low, high, position, sentinel in sides:
            indices = (low + position)[:, None] + steps
            in_bounds = (low[:, None] <= indices) & (indices < high[:, None])
            in_bounds[:, -1] = False
            yield np.where(
                in_bounds, values.take(indices, mode="clip"), np.int64(sentinel)
            )

    steps = np.arange(rule.reach + 1)
    left_extent, left_is_final = exact_match_extents(
        *gather_codes(-1 - steps), rule.identity
    )
    right_extent, right_is_final = exact_match_extents(
        *gather_codes(length[:, None] + steps), rule.identity
    )
    mismatches = (
        codes[concat_ranges(bounds[0] + start, length)]
        != source_codes[concat_ranges(source_offsets[:-1] + source_start, length)]
    )
    edits = np.add.reduceat(mismatches, lengths_to_offsets(length)[:-1])
    is_exact = (np.diff(offsets) == 3) & left_is_final & right_is_final & (edits == 0)
    return (
        is_exact,
        start - left_extent,
        left_extent + length + right_extent,
        edits,
        source_ids,
        source_base + source_start - left_extent,
    )


def _full_search(
    texts: DataFrame,
    shared_seeds: DataFrame,
    known_passages: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Find passages around the ``sure_words`` n-grams that ``known_passages`` do not cover.

    The earliest source takes precedence. A seed with more anchors than fit in a tile is therefore
    matched against its earliest documents first (about one tile's worth), and against the rest
    only for anchors that still have no passage.
    """
    quotes = find_candidate_quotes(
        shared_seeds, known_passages.select("doc_id", "word", "n_words"), rule
    )
    anchors = filter_anchors(texts, quotes.filter("NOT periodic"), rule)
    sampled_doc_id = when(
        xxhash64("seed", "doc_id", "position") % TILE_SIDE == 0, col("doc_id")
    )
    hot_seeds = anchors.groupBy("seed").agg(
        count("*").alias("count"), F.min(sampled_doc_id).alias("border")
    )
    hot_seeds = stored(
        hot_seeds.filter(col("count") > TILE_SIDE).drop("count").dropna()
    )
    anchors = broadcast_or_salted_join(anchors, hot_seeds, "seed", "left")
    is_deferred = coalesce(col("doc_id") > col("border"), lit(False))
    hits = _find_hits(texts, anchors.withColumn("offers", ~is_deferred), rule)
    if not hot_seeds.isEmpty():
        deferred_anchors = anchors.filter(is_deferred).join(
            hits, ["doc_id", "position"], "left"
        )
        roles = {"asks": col("asks") & col("hit").isNull(), "offers": lit(True)}
        hits = hits.union(_find_hits(texts, deferred_anchors.withColumns(roles), rule))
    hits = hits.union(periodic_hits(texts, quotes.filter("periodic"), rule))
    hits_by_doc = hits.groupBy("doc_id").agg(collect_set("hit").alias("hits"))
    return stored(
        map_chunks(
            prefilter_texts(texts, hits).join(hits_by_doc, "doc_id"),
            _hits_to_passages,
            PASSAGES,
        )
    )


def _find_hits(texts: DataFrame, anchors: DataFrame, rule: PassageRule) -> DataFrame:
    """Find the first passage each query anchor (``asks``) has with an earlier source (``offers``)."""
    anchors = stored(anchors.filter("asks OR offers").select("doc_id", *ANCHOR_COLUMNS))
    seed_stats = anchors.groupBy("seed").agg(
        count("*").alias("count"),
        ceil(count_if("offers") / TILE_SIDE).alias("across"),
        ceil(count_if("asks") / TILE_SIDE).alias("down"),
    )
    seed_stats = seed_stats.filter("across > 0 AND down > 0")
    anchors = salted_join(anchors, seed_stats.drop("count"), "seed", demand=seed_stats)
    anchor = struct(*ANCHOR_COLUMNS, "across", "down")
    anchors_by_doc = stored(
        anchors.groupBy("doc_id").agg(collect_list(anchor).alias("anchors"))
    )
    anchors_by_doc = prefilter_texts(texts, anchors_by_doc).join(
        anchors_by_doc, "doc_id"
    )
    flanked_anchors = map_chunks(
        anchors_by_doc, lambda batch: _flank(batch, rule), FLANKED
    )

    sort_cols = ["tile", "doc_id", "offers", "position"]
    hits = map_groups(
        _assign_tiles(flanked_anchors),
        sort_cols,
        lambda batch: _compare_anchors(batch, rule),
        HITS_SCHEMA,
        "flanks",
    )
    return first_hits(hits)


def _flank(batch: pa.RecordBatch, rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor with the word codes in ``[position - span, position + span)``."""
    words = split_words(batch["text"])
    anchors = batch["anchors"].flatten()
    codes = word_codes(words)
    all_rows = row_indices(
        lengths_to_offsets(batch["anchors"].value_lengths().to_numpy())
    )
    for start in range(0, len(anchors), TILE_SIDE):
        chunk = anchors[start : start + TILE_SIDE]
        rows = all_rows[start : start + TILE_SIDE]
        low = words.offsets[rows, None]
        high = words.offsets[rows + 1, None]
        indices = (
            low
            + chunk.field("position").to_numpy()[:, None]
            + np.arange(-rule.span, rule.span)
        )
        flanks = np.where(
            (low <= indices) & (indices < high),
            codes.take(indices, mode="clip"),
            NO_WORD,
        )
        flanks = to_binary_array(
            flanks.ravel(), np.arange(len(rows) + 1) * 2 * rule.span
        )
        chunk = pa.RecordBatch.from_struct_array(chunk).append_column("flanks", flanks)
        yield chunk.add_column(0, "doc_id", batch["doc_id"].take(rows))


def _assign_tiles(flanked_anchors: DataFrame) -> DataFrame:
    """Partition a seed's anchors into bounded tiles so each query-source pair occurs once."""
    anchor_hash = xxhash64("doc_id", "position")

    def build_tiles(
        count_col: str, get_coordinates: Callable[[Column], tuple], offers: bool
    ) -> Column:
        return transform(
            sequence(lit(0), col(count_col) - 1),
            lambda n: struct(
                xxhash64("seed", *get_coordinates(n)).alias("tile"),
                lit(offers).alias("offers"),
            ),
        )

    source_tiles = build_tiles("down", lambda n: (n, pmod(anchor_hash, "across")), True)
    query_tiles = build_tiles("across", lambda n: (pmod(anchor_hash, "down"), n), False)
    assignments = when(~col("asks"), source_tiles).when(~col("offers"), query_tiles)
    assignments = assignments.otherwise(concat(source_tiles, query_tiles))
    return flanked_anchors.select(
        "doc_id", "position", "leads", "flanks", inline(assignments)
    )


def _pairs_to_align(
    tiles: np.ndarray,
    offers: np.ndarray,
    leads: np.ndarray,
    flanks: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each query anchor with all earlier sources in its tile that may share a passage."""
    sides = np.stack([flanks[:, rule.span - 1 :: -1], flanks[:, rule.span :]], axis=1)
    query_rows = np.flatnonzero(~offers)
    source_rows = np.flatnonzero(offers)
    sources_before = lengths_to_offsets(offers)
    first_sources = sources_before[np.searchsorted(tiles, tiles[query_rows])]
    counts = sources_before[query_rows] - first_sources
    prev_codes = sides[:, 0, 0].copy()
    bigram_index = None
    for chunk in bounded_slices(lengths_to_offsets(counts), PAIRS_SIFTED_AT_ONCE):
        queries = np.repeat(query_rows[chunk], counts[chunk])
        sources = source_rows[concat_ranges(first_sources[chunk], counts[chunk])]
        is_match_start = leads[queries] | (prev_codes[queries] != prev_codes[sources])
        queries = queries[is_match_start]
        sources = sources[is_match_start]
        # For a small number of pairs, aligning directly is faster than building the index.
        if len(queries) > PAIRS_AT_ONCE:
            bigram_index = bigram_index or BigramIndex(
                sides, tiles, offers, rule.min_words, rule.identity
            )
            candidates = bigram_index.possible(
                queries - sources_before[queries], sources_before[sources]
            )
            queries = queries[candidates]
            sources = sources[candidates]
        yield queries, sources


def _compare_anchors(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield each query anchor's passages against the earliest matching document in its tile."""
    tiles, doc_ids, positions, offers, leads = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "doc_id", "position", "offers", "leads")
    )
    flanks = (
        flatten_bytes(batch["flanks"])[0].view(CODE_DTYPE).reshape(len(batch), -1).T
    )
    max_edits = int(allowed_edits(rule.span, rule.identity))
    left_flanks = flanks[: rule.span][::-1]
    sides = pad_flanks(left_flanks, max_edits), pad_flanks(
        flanks[rule.span :], max_edits
    )

    candidates = _pairs_to_align(tiles, offers, leads, flanks.T, rule)
    is_resolved = np.zeros(len(batch), bool)
    codes = np.pad(byte_codes(flanks.T), ((0, 0), (0, rule.sure_words)))
    for queries, sources in batch_pairs_earliest_first(
        candidates, doc_ids, is_resolved, PAIRS_AT_ONCE, PAIRS_AT_ONCE
    ):
        starts = (rows * codes.shape[1] + rule.span for rows in (queries, sources))
        filter_args = (
            np.full(len(queries), rule.sure_words),
            rule.span,
            rule.min_words,
            rule.identity,
        )
        alignable = may_align(codes.ravel(), *starts, *filter_args)
        queries, sources = queries[alignable], sources[alignable]
        left_extents, right_extents = (
            furthest_matches(side, queries, sources, max_edits) for side in sides
        )
        pairs, left_words, n_words, edits = best_passages(
            left_extents, right_extents, rule.min_words, rule.identity
        )
        queries, sources = queries[pairs], sources[pairs]
        is_resolved[queries] = True
        seed_columns = (
            doc_ids[queries],
            positions[queries],
            doc_ids[sources],
            positions[sources],
        )
        hits = np.stack([*seed_columns, left_words, n_words, edits])
        selected = filter_hit_candidates(hits)
        yield build_hit_batch(
            hits[:, selected],
            left_flanks.T[queries[selected]],
            left_flanks.T[sources[selected]],
        )


def _hits_to_passages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Convert each text's ``hits`` to passage rows."""
    words = split_words(batch["text"])
    hits = pa.RecordBatch.from_struct_array(batch["hits"].flatten())
    rows = row_indices(lengths_to_offsets(batch["hits"].value_lengths().to_numpy()))
    detail_columns = [hits[name].to_numpy() for name in PASSAGE_COLUMNS[3:-1]]
    yield _build_passage_batch(
        batch, words, rows, hits["word"].to_numpy(), detail_columns
    )


def _build_passage_batch(
    batch: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    start_words: np.ndarray,
    detail_columns: list,
) -> pa.RecordBatch:
    """Build passage rows from ``start_words`` and the columns ``n_words`` to ``source_word``."""
    word_indices = words.offsets[rows] + start_words
    text_starts = words.text_starts[rows]
    byte_range = (
        words.starts[word_indices] - text_starts,
        words.ends[word_indices + detail_columns[0] - 1] - text_starts,
    )
    columns = [batch["doc_id"].take(rows), *byte_range, *detail_columns, start_words]
    return pa.record_batch(columns, list(PASSAGE_COLUMNS))
