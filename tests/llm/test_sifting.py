import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.dataset as ds
import pytest

from strandwise.execution import get_checkpoint_dir
from strandwise.llm import (
    find_passages,
    passage_dedup,
    remove_passages,
    shared_seeds,
    sifting,
)
from strandwise.llm.flanks import (
    best_passages,
    furthest_matches,
    may_align,
    pad_flanks,
    pair_by_shared_ngrams,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    random_words,
)
from tests.llm.test_passage_dedup import apply_edits_at


def test_avoids_writing_all_seeds_or_common_phrase_flanks_to_disk(spark, monkeypatch):
    anchor_count = spark.sparkContext.accumulator(0)
    original_flank = passage_dedup._flank

    def flank_spy(batch, rule):
        anchor_count.add(len(batch["anchors"].flatten()))
        return original_flank(batch, rule)

    monkeypatch.setattr(passage_dedup, "_flank", flank_spy)
    # Synthetic data: a common phrase in different contexts, plus one edited copy.
    texts = [
        random_words(100, n) + random_words(14, 0) + random_words(100, 1000 + n)
        for n in range(1, 301)
    ]
    texts.append(
        apply_edits_at(
            texts[150][80:134], [*range(3, 20, 4), *range(34, 51, 4)], "s", 1
        )
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("corpus-*"))
    actual = collect_by_doc_id(remove_passages(documents(spark, map(" ".join, texts))))
    assert {
        doc_id: row.source_ids for doc_id, row in actual.items() if row.n_removed
    } == {300: [150]}
    rows_written = sum(
        ds.dataset(path).count_rows()
        for path in set(checkpoint_dir.glob("corpus-*")) - existing_paths
    )
    assert 0 < rows_written < sum(map(len, texts)) / 3 and 0 < anchor_count.value < 10


def test_shared_seeds_match_brute_force(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(60))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, "ha " * 90, "ha " * 5]
    doc_ids = rng.sample(range(-(10**12), 10**12), len(texts))
    ngram_index = defaultdict(list)
    for doc_id, text in sorted(zip(doc_ids, texts, strict=True)):
        words = (text or "").encode().split()
        for pos in range(len(words) - 3):
            ngram_index[tuple(words[pos : pos + 4])].append((doc_id, pos))
    shared_postings = [
        postings
        for postings in ngram_index.values()
        if postings[0][0] != postings[-1][0]
    ]
    df = documents(spark, texts, doc_ids)["doc_id", "text"]
    all_ngrams = passage_dedup._all_ngrams
    table = shared_seeds.find_shared_seeds(
        df, lambda _, batch: all_ngrams(batch, 4), 1 << 25, 2
    ).toArrow()
    (positions, source_ids, shifts), row_indices = shared_seeds.unpack_columns(
        table["packed"], 3
    )
    actual = zip(
        table["doc_id"].to_numpy()[row_indices],
        positions,
        source_ids,
        positions + shifts,
    )
    assert sorted(actual) == sorted(
        (*posting, *postings[0]) for postings in shared_postings for posting in postings
    )


@pytest.mark.parametrize(
    ("core", "choices"), [(4, 250), (13, 250), (30, 8), (39, 30), (45, 250)]
)
def test_common_subsequence_filter_has_no_false_negatives(core, choices):
    rng, rows = random.Random(core), []

    def sample_codes(count):
        return rng.choices(range(1, choices), k=count)

    for seed in range(500):
        flanks, edited_flanks, core_codes = (
            [sample_codes(125), sample_codes(125)],
            [],
            sample_codes(core),
        )
        for flank in flanks:
            prefix_length = rng.choice([0, 0, 10, 30, 60, 125])
            edit_range = range(rng.choice([prefix_length, prefix_length // 3]))
            edited = apply_edits_at(
                flank[:prefix_length],
                rng.sample(edit_range, prefix_length // 5),
                "sid",
                seed,
            )
            edited = [word if isinstance(word, int) else 255 for word in edited]
            edited_flanks.append(
                (edited + rng.choice([sample_codes(125), [0] * 125]))[:125]
            )
        rows += [
            left[::-1] + core_codes + right for left, right in (edited_flanks, flanks)
        ]
    codes, (target_rows, source_rows) = (
        np.array(rows, np.uint8),
        np.arange(len(rows)).reshape(-1, 2).T,
    )
    flanks = codes[:, 124::-1], codes[:, 125:250]
    extensions = (
        furthest_matches(pad_flanks(flank.T, 25), target_rows, source_rows, 25)
        for flank in flanks
    )
    matched_pairs = best_passages(*extensions, 50, 0.8)[0]
    starts = (
        row_indices * codes.shape[1] + 125 for row_indices in (target_rows, source_rows)
    )
    is_candidate = may_align(
        codes.ravel(), *starts, np.full(len(target_rows), core), 125, 50, 0.8
    )
    assert (
        len(matched_pairs) > 100
        and is_candidate[matched_pairs].all()
        and (core > 13 or not is_candidate.all())
    )


@pytest.mark.parametrize(("gram", "least"), [(3, 18), (2, 29)])
def test_ngram_index_finds_all_pairs_meeting_overlap_threshold(gram, least):
    rng = np.random.default_rng(gram)
    codes = np.repeat(rng.integers(1, 255, (6, 40)), 2, axis=1)[np.arange(120) % 6]
    codes = np.where(
        rng.random(codes.shape) < 0.2, rng.integers(1, 255, codes.shape), codes
    )
    is_source = rng.random(len(codes)) < 0.5
    covered_rows, pair_batches = pair_by_shared_ngrams(
        codes.astype(np.uint8), is_source, np.cumsum(is_source), gram, least
    )
    actual = {pair for batch in pair_batches for pair in zip(*batch, strict=True)}
    ngram_counts = [
        Counter(zip(*(row[offset:] for offset in range(gram))))
        for row in codes.tolist()
    ]
    pairs = [
        (target, source)
        for target in covered_rows
        for source in np.flatnonzero(is_source[:target])
    ]
    expected = {
        (target, source)
        for target, source in pairs
        if (ngram_counts[target] & ngram_counts[source]).total() >= least
    }
    assert expected and expected <= actual and len(actual) < len(pairs) / 3


def test_prefiltering_periodic_text_in_small_batches_preserves_passages(
    spark, monkeypatch
):
    # Synthetic texts with runs of repeated words.
    rng = random.Random(0)
    vocabulary = random_words(5, 0)
    texts = [
        [f"{rng.choice(vocabulary)} " * rng.randrange(8, 45) for _ in "abc"]
        for _ in range(12)
    ]
    df = documents(
        spark, ("".join(parts) + random_text(3, n + 1) for n, parts in enumerate(texts))
    )
    with monkeypatch.context() as patch:
        patch.setattr(sifting, "LOT_QUOTES", 3)
        patch.setattr(passage_dedup, "TILE_SIDE", 64)
        actual = sorted(find_passages(df).collect())
    monkeypatch.setattr(sifting, "_going_on", lambda pairs, *_: pairs)
    for module in (sifting, passage_dedup):
        monkeypatch.setattr(
            module,
            "may_align",
            lambda _, target_starts, *args: np.ones(len(target_starts), bool),
        )
    assert any(row.edits for row in actual) and actual == sorted(
        find_passages(df).collect()
    )


def test_tile_emits_each_seed_run_at_most_once(spark, monkeypatch):
    input_count, output_count = (spark.sparkContext.accumulator(0) for _ in "ab")
    original_sift = sifting._sift
    run_bytes = sifting.RUN.itemsize

    def sift_spy(batch, rule):
        output_batches = list(original_sift(batch, rule))
        input_count.add(sum(map(len, batch["runs"].to_pylist())) // run_bytes)
        output_count.add(sum(map(len, output_batches)))
        return output_batches

    monkeypatch.setattr(sifting, "_sift", sift_spy)
    monkeypatch.setattr(sifting, "LOT_QUOTES", 64)
    # Synthetic near-duplicates of a single passage.
    rng = random.Random(0)
    passage = random_words(60, 0)
    near_duplicates = [
        apply_edits_at(passage, rng.sample(range(1, 59), 6), "s", seed)
        for seed in range(150)
    ]
    actual = collect_by_doc_id(
        remove_passages(documents(spark, map(" ".join, [passage, *near_duplicates])))
    )
    assert [actual[doc_id].source_ids[:1] for doc_id in range(151)] == [[]] + [
        [0]
    ] * 150
    assert 0 < output_count.value <= input_count.value
