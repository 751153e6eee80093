import numpy as np
import pytest

from strandwise.llm import NearRule, near_dedup, near_duplicates, queries, queries_sql
from strandwise.llm.arrays import mix64, lengths_to_offsets
from strandwise.llm.set_sketch import JointEstimate, sketch_sets
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)


def build_sketches(*sets, size=512):
    elements = mix64(np.concatenate([np.array(values, np.uint64) for values in sets]))
    return sketch_sets(elements, lengths_to_offsets(list(map(len, sets))), size)


def brute_force_dedup(texts, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for i, first in enumerate(shingle_sets):
        for j, second in enumerate(shingle_sets[:i]):
            overlap = len(first & second)
            if overlap and 100 * overlap >= threshold_percent * (
                len(first) + len(second) - overlap
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return {
        n: (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(labels)
    }


def test_merged_sketches_equal_sketch_of_union():
    a, b, union, empty = build_sketches(range(900), range(600, 2000), range(2000), [])
    assert np.array_equal(np.maximum(a, b), union) and not empty.any()


@pytest.mark.parametrize(
    ("first", "second"), [(range(3), range(1, 4)), (range(900), range(3000))]
)
def test_register_match_rate_and_joint_estimate_approximate_jaccard(first, second):
    jaccard = len({*first} & {*second}) / len({*first} | {*second})
    a, b = build_sketches(first, second, size=4096)
    estimate = JointEstimate(a, len(first), b[None], np.array([len(second)]))
    assert np.mean(a == b) == pytest.approx(jaccard, abs=0.03)
    assert estimate.likeliest() == pytest.approx(jaccard, abs=0.03)
    grid = np.linspace(0.01, len(first) / len(second), 500)
    assert (
        estimate.log_likelihood(estimate.likeliest())
        >= estimate.log_likelihood(grid).max() - 1e-6
    )
    assert estimate.may_reach(jaccard, 1e-6) and not estimate.may_reach(
        jaccard + 0.1, 1e-6
    )


def test_handles_transitive_matches_threshold_boundaries_and_edge_cases(spark):
    base = random_words(200, 1)
    long_doc = random_words(100_000, 2)
    chain = [base[10 * step : 10 * step + 150] for step in (3, 0, 4, 1, 2)]
    boundary_docs = [
        random_words(24, 3),
        random_words(24, 3)[:21],
        random_words(104, 4),
        random_words(104, 4)[:88],
    ]
    texts = list(
        map(
            " ".join,
            [*chain, *boundary_docs, long_doc, apply_random_edits(long_doc, 50, 5)],
        )
    )
    texts += [*EDGE_CASE_TEXTS * 2, "ONE", "one two three four five", "É", "é"]
    result = collect_by_doc_id(near_duplicates(documents(spark, texts), NearRule(0.85)))
    assert result == brute_force_dedup(texts, 85)
    assert [result[n].component_id for n in range(9)] == [0, 0, 0, 0, 0, 5, 5, 7, 8]


def test_large_buckets_are_tiled_without_losing_edges(
    spark, no_room_to_broadcast, monkeypatch
):
    copies = [
        apply_random_edits(random_words(100, 1), 1 + n % 4, n) for n in range(150)
    ]
    shared_prefix_docs = [
        random_words(60, 2) + random_words(8 + n % 2 * 12, 10 + n) for n in range(150)
    ]
    shared_prefix_docs += [
        random_words(60, 2) + random_words(4, 500 + n) for n in range(2)
    ]
    texts = list(map(" ".join, copies + shared_prefix_docs))
    original_fn = near_dedup._links_across_tiles
    cross_tile_results = []

    def record_cross_tile_result(*args):
        cross_tile_results.append(original_fn(*args))
        return cross_tile_results[0]

    monkeypatch.setattr(near_dedup, "_links_across_tiles", record_cross_tile_result)
    result = collect_by_doc_id(
        near_duplicates(documents(spark, texts), NearRule(tile_size=8))
    )
    assert result == brute_force_dedup(texts, 80)
    assert cross_tile_results[0] is not None


def test_versioned_template_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    pages = [random_words(60, 1) + random_words(20, 10 + n) for n in range(60)]
    texts = [" ".join([*page, day]) for day in ("monday", "friday") for page in pages]
    original_fn, assignments = near_dedup._links, []

    def record_assignments(assignments_df, *args):
        assignments.append(assignments_df.collect())
        return original_fn(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_links", record_assignments)
    result = collect_by_doc_id(
        near_dedup.near_duplicates(documents(spark, texts), NearRule(tile_size=8))
    )
    assert result == brute_force_dedup(texts, 80)
    # Tiling can only separate a page's two versions if that page is the pivot of a large bucket.
    pivots = {row.pivot for row in assignments[0] if row.tiles > 1}
    assert {row.doc_id % len(pages) for row in assignments[1]} <= pivots
    assert len(assignments[1]) < len(pages)


def test_merged_partial_counts_find_shingles_shared_by_exactly_one_full_component():
    rng = np.random.default_rng(0)
    components = np.array([0, 0, 1, 1, 1, 2])
    incidence = rng.random((2000, len(components))) < 0.4
    shingles, doc_ids = np.nonzero(incidence)
    entries = np.stack([shingles, components[doc_ids], np.ones_like(doc_ids)])
    partial_counts = [
        near_dedup._count_private_shingles(*entries[:, doc_ids % 2 == partition])
        for partition in (0, 1)
    ]
    shingles, component_ids, doc_counts = near_dedup._count_private_shingles(
        *np.hstack(partial_counts)
    )
    expected = [
        n
        for n, row in enumerate(incidence)
        for c in range(3)
        if all(row == (components == c))
    ]
    assert (
        shingles[doc_counts == np.bincount(components)[component_ids]].tolist()
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = near_duplicates(
        documents(spark, [random_text(9, 1)] * 4, [3, 3, None, -8])
    )
    assert sorted(result_df.collect()) == [(-8, 5, -8, True), (3, 5, -8, False)]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tables):
    actual = queries.near_copies(spark, tables).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.NEAR_DUPLICATES, tables))
