"""Near-duplicate detection with SetSketch: LSH banding, likelihood filtering and verification."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strandwise.errors import SettingError
from strandwise.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    ngram_hashes,
    run_offsets,
    run_starts,
    split_words,
)
from strandwise.llm.components import connected_components
from strandwise.llm.frames import (
    select_unique_texts,
    map_chunks,
    map_groups,
    broadcast_or_salted_join,
    require_positive,
    salted_join,
    stored,
)
from strandwise.llm.set_sketch import JointEstimate, band_keys, sketch_sets

TILE_SHINGLES = 1 << 19
SLOT_SHINGLES = 1 << 14
SKETCHES = "doc_id long, n_shingles long, set_key binary, bands array<long>"
TALLY = ("shingles", "components", "holders")


@dataclass(frozen=True)
class NearRule:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. The number of bands, each of ``band_size`` registers, is
    chosen so that a pair exactly at the threshold is missed with probability below ``miss_rate``;
    the same bound applies to the similarity estimate. ``tile_size`` limits the number of documents
    compared at once and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 5
    miss_rate: float = 1e-6
    tile_size: int = 256

    def __post_init__(self):
        require_positive(**vars(self))
        if self.threshold > 1 or self.miss_rate >= 1:
            raise SettingError("threshold must be at most 1, and miss_rate under 1")

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        band_miss_rate = max(1 - self.threshold**self.band_size, self.miss_rate)
        return self.band_size * math.ceil(math.log(self.miss_rate, band_miss_rate))


def near_duplicates(documents: DataFrame, rule: NearRule = NearRule()) -> DataFrame:
    """Cluster near duplicates into connected components and mark each one's smallest id as kept.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle length forms a single shingle. Every link is verified against the full sets of 64-bit
    shingle hashes.

    Identical shingle sets are deduplicated first. LSH buckets with the same smallest id (the pivot)
    then form a candidate group, in which a task looks only for links between separate components.
    Oversized groups are split into overlapping tiles, and any links that tiling misses are found by
    :func:`_links_across_tiles`. Buckets are not capped, and candidate pairs are not materialised.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. Null, empty and blank texts
    are never linked, and long texts are not truncated. Rows with a null id are dropped, and rows
    that share an id are deduplicated to the greatest text. Other columns are ignored, and empty
    input gives an empty result.
    """
    texts = select_unique_texts(documents)
    sketches = stored(map_chunks(texts, lambda batch: _sketch(batch, rule), SKETCHES))
    unique_sets = sketches.filter("n_shingles > 0").groupBy(
        "set_key", "n_shingles", "bands"
    )
    unique_sets = stored(unique_sets.agg(F.min("doc_id").alias("doc_id")))
    members = _group_by_pivot(unique_sets, rule)
    texts = stored(texts.join(members, "doc_id", "semi"))

    tile_ids = array_distinct(array(_tile("tiles", 0), _tile("tiles", 1)))
    tiled = members.withColumns(
        {"cell": explode(tile_ids), "component_id": col("doc_id")}
    )
    components = connected_components(_links(tiled, texts, rule))
    oversized_groups = members.filter("tiles > 1")
    if (
        extra_links := _links_across_tiles(oversized_groups, components, texts, rule)
    ) is not None:
        components = connected_components(components.union(extra_links))

    set_labels = _with_component(
        unique_sets.select("set_key", "doc_id"), components
    ).drop("doc_id")
    labelled = salted_join(sketches.drop("bands"), set_labels, "set_key", "left")
    label = coalesce("component_id", "doc_id")
    is_kept = col("doc_id") == label
    return labelled.select(
        "doc_id", "n_shingles", label.alias("component_id"), is_kept.alias("kept")
    )


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(counts + length - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes
    counts = np.maximum(counts - length + 1, counts > 0)
    shingles = ngram_hashes(padded, length)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct = np.flatnonzero(run_starts(shingles, row_indices(offsets)))
    return shingles[distinct], np.searchsorted(distinct, offsets)


def _sketch(batch: pa.RecordBatch, rule: NearRule) -> Iterator[pa.RecordBatch]:
    shingles, offsets = shingle_sets(batch["text"], rule.shingle_words)
    bands = band_keys(sketch_sets(shingles, offsets, rule.registers), rule.band_size)
    set_keys = [
        hashlib.sha256(shingles[a:b]).digest()[:16]
        for a, b in pairwise(offsets.tolist())
    ]
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_key": pa.array(set_keys, pa.binary()),
            "bands": to_list_array(
                bands.ravel(), np.arange(len(offsets)) * bands.shape[1]
            ),
        }
    )


def _load(rule: NearRule) -> Column:
    """Return the tile capacity that a document uses, as an integer so that sums are exact."""
    return greatest("n_shingles", lit(TILE_SHINGLES // rule.tile_size))


def _tile(tile_count_col: str, salt: int) -> Column:
    return pmod(xxhash64("pivot", "doc_id", lit(salt)), col(tile_count_col))


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _group_by_pivot(unique_sets: DataFrame, rule: NearRule) -> DataFrame:
    """Group shared buckets' members by ``pivot`` (the bucket's smallest id) and count ``tiles``."""
    doc_bands = unique_sets.select(
        "doc_id", "n_shingles", explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("count")
    )
    buckets = stored(buckets.filter("count > 1"))
    members = salted_join(doc_bands, buckets.drop("count"), "band", demand=buckets)
    members = stored(members.drop("band").distinct())
    n_tiles = ceil(F.sum(_load(rule)) / TILE_SHINGLES).alias("tiles")
    return broadcast_or_salted_join(
        members, stored(members.groupBy("pivot").agg(n_tiles)), "pivot"
    )


def _links(seats: DataFrame, texts: DataFrame, rule: NearRule) -> DataFrame:
    """Find links between the components of documents with the same ``pivot`` and ``cell``."""

    def find_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = shingle_sets(batch["text"], rule.shingle_words)
        registers = sketch_sets(shingles, offsets, rule.registers)
        components = batch["component_id"].to_numpy()
        links = []
        for start, stop in pairwise(run_offsets(batch["cell"].to_numpy()).tolist()):
            bounds = offsets[start : stop + 1]
            cell_rows = slice(start, stop)
            cell_sets = shingles[bounds[0] : bounds[-1]], bounds - bounds[0]
            links += _spanning_links(
                components[cell_rows], registers[cell_rows], *cell_sets, rule
            )
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    seats = seats.select(
        xxhash64("pivot", "cell").alias("cell"), "doc_id", "component_id"
    )
    cell_texts = seats.join(texts, "doc_id")
    return map_groups(
        cell_texts, ["cell", "doc_id"], find_links, "a long, b long", "text"
    )


def _spanning_links(
    initial_labels: np.ndarray,
    registers: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    rule: NearRule,
) -> set[tuple[int, int]]:
    """Merge a tile's linked components; return (old id, smallest connected id) for each change."""
    threshold = Fraction(str(rule.threshold)).limit_denominator(1 << 20)
    labels = initial_labels.copy()
    sizes = np.diff(offsets)
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy()
    present = np.zeros(len(encoded.dictionary), bool)
    for member in range(len(labels) - 1):
        others = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if not others.size:
            continue
        estimate = JointEstimate(
            registers[member], sizes[member], registers[others], sizes[others]
        )
        others = others[estimate.may_reach(rule.threshold, rule.miss_rate)]
        if not others.size:
            continue
        member_codes = codes[offsets[member] : offsets[member + 1]]
        present[member_codes] = True
        hits = present[codes[concat_ranges(offsets[others], sizes[others])]]
        present[member_codes] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        union = sizes[member] + sizes[others] - overlap
        linked = labels[
            [
                member,
                *others[overlap * threshold.denominator >= union * threshold.numerator],
            ]
        ]
        labels[(labels[:, None] == linked).any(axis=1)] = linked.min()
    changed = initial_labels != labels
    return set(
        zip(initial_labels[changed].tolist(), labels[changed].tolist(), strict=True)
    )


def _links_across_tiles(
    crowds: DataFrame, components: DataFrame, texts: DataFrame, rule: NearRule
) -> DataFrame | None:
    """Return the links that tiling missed in the oversized groups ``crowds``, or ``None``.

    Two rules prune the comparisons. Members of a group's largest component need not be compared
    with each other, which handles large clusters of near duplicates. Members with too many shingles
    private to their component cannot link to another one, which handles groups that only share a
    passage, even if each text has several versions. The remaining members are compared with all
    others, one pair of tiles at a time.
    """
    if crowds.count() == 0:
        return None
    crowds = _with_component(crowds.drop("tiles"), components)
    sizes = crowds.groupBy("pivot", "component_id").count().groupBy("pivot")
    largest = F.max(struct("count", "component_id")).component_id.alias("main")
    split_groups = stored(
        sizes.agg(largest, count("*").alias("parts")).filter("parts > 1").drop("parts")
    )
    if split_groups.count() == 0:
        return None
    crowds = stored(broadcast_or_salted_join(crowds, split_groups, "pivot"))
    crowds = stored(
        crowds.join(_find_isolated_members(crowds, texts, rule), "doc_id", "anti")
    )

    not_main = col("component_id") != col("main")
    count_exprs = (
        ceil(F.sum(when(condition, _load(rule)).otherwise(0)) / TILE_SHINGLES).alias(
            name
        )
        for condition, name in ((not_main, "outer"), (~not_main, "inner"))
    )
    tile_counts = stored(
        crowds.groupBy("pivot").agg(*count_exprs).filter(col("outer") > 0)
    )
    tile_id = when(not_main, _tile("outer", 0)).otherwise(
        col("outer") + _tile("inner", 0)
    )
    n_paired_tiles = col("outer") + when(not_main, col("inner")).otherwise(0)
    tiled = broadcast_or_salted_join(crowds, tile_counts, "pivot").withColumn(
        "own", tile_id
    )
    tiled = tiled.withColumn("other", explode(sequence(lit(0), n_paired_tiles - 1)))
    tiled = tiled.withColumn("cell", sort_array(array("own", "other")))
    links = stored(_links(tiled, texts, rule))
    return links if links.count() else None


def _find_isolated_members(
    crowds: DataFrame, texts: DataFrame, rule: NearRule
) -> DataFrame:
    """Find members of ``crowds`` that share too few shingles with all other components to link.

    A shingle is private to a component if, within ``crowds``, it occurs in all of that component's
    members and no others. Documents are counted per shingle rather than listed, so each shingle is
    shuffled once per batch regardless of its frequency.
    """
    members = crowds.select("doc_id", "n_shingles", "component_id").distinct()
    n_slots = members.agg(F.sum("n_shingles")).first()[0] // SLOT_SHINGLES + 1

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = shingle_sets(batch["text"], rule.shingle_words)
        components = batch["component_id"].to_numpy()[row_indices(offsets)]
        stats = _count_private_shingles(
            shingles.view(np.int64), components, np.ones_like(components)
        )
        slots = stats[0] % n_slots
        order = np.argsort(slots)
        runs = run_offsets(slots[order])
        list_columns = [to_list_array(column[order], runs) for column in stats]
        yield pa.record_batch(
            [slots[order[runs[:-1]]], *list_columns], ["slot", *TALLY]
        )

    def count_private(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, components, doc_freqs = _count_private_shingles(
            *(flatten_lists(batch[name])[0] for name in TALLY)
        )
        table = pa.table({"component_id": components, "holders": doc_freqs})
        counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "private"}).to_batches()

    slot_schema = ", ".join(["slot long", *(f"{name} array<long>" for name in TALLY)])
    partitioned = map_chunks(
        texts.join(members.drop("n_shingles"), "doc_id"),
        partition_shingles,
        slot_schema,
    )
    counts_schema = "component_id long, holders long, private long"
    private = map_groups(partitioned, ["slot"], count_private, counts_schema)
    private = private.groupBy("component_id", "holders").agg(
        F.sum("private").alias("private")
    )
    component_sizes = members.groupBy("component_id").agg(count("*").alias("holders"))
    private = stored(
        private.join(component_sizes, component_sizes.columns, "semi").drop("holders")
    )
    max_similarity = 1 - col("private") / col("n_shingles")
    members = broadcast_or_salted_join(members, private, "component_id")
    return members.filter(max_similarity < rule.threshold - 1e-9).select("doc_id")


def _count_private_shingles(
    shingles: np.ndarray, components: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct shingle, a component that contains it, and its document count there.

    The count is 0 if the shingle also occurs in another component.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    components = components[order]
    starts = run_offsets(shingles)[:-1]
    exclusive = np.minimum.reduceat(components, starts) == np.maximum.reduceat(
        components, starts
    )
    return (
        shingles[starts],
        components[starts],
        np.add.reduceat(holders[order], starts) * exclusive,
    )
