import random
from pathlib import Path

import numpy as np
import pyarrow.dataset as ds
import pytest

from strandwise.execution import get_checkpoint_dir
from strandwise.llm import (
    PassageRule,
    find_passages,
    remove_passages,
    shared_seeds,
    sifting,
)
from strandwise.llm.chaining import count_aligned_words
from strandwise.llm.flanks import furthest_matches, pad_flanks, aligned_source_lengths
from tests.llm.corpora import collect_by_doc_id, documents, random_words


def test_periodic_text_does_not_produce_one_row_per_period(spark):
    # The periodic texts are synthetic test data. All but the last are too short to hold a passage.
    texts = ["ha " * 48 + f"end{n}" for n in range(200)] + [
        "ha " * 24 + "x y z " + "ha " * 24
    ]
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_tables = set(checkpoint_dir.glob("corpus-*"))
    result = collect_by_doc_id(remove_passages(documents(spark, texts)))
    assert {n: row.source_ids for n, row in result.items() if row.n_removed} == {
        200: [0]
    }
    assert result[200].text == " "
    new_tables = set(checkpoint_dir.glob("corpus-*")) - existing_tables
    assert max(ds.dataset(path).count_rows() for path in new_tables) < 2 * len(texts)


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(min_words=30, identity=0.9)]
)
def test_periodic_passages_match_anchor_based_results(spark, monkeypatch, rule):
    # The periodic texts are synthetic test data.
    rng = random.Random(0)
    vocabulary = random_words(6, 0)

    def generate_periodic_words():
        unit = vocabulary[(start := rng.randrange(5)) : start + rng.choice([1, 1, 2])]
        noise = random_words(rng.choice([0, 0, 2, 9]), rng.randrange(1, 9))
        return (unit * 70)[: rng.randrange(3, rng.choice([30, 45, 70]))] + noise

    df = documents(
        spark,
        (
            " ".join(sum((generate_periodic_words() for _ in "abcd"), []))
            for _ in range(30)
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(sifting, "LOT_QUOTES", 16)
        actual = sorted(find_passages(df, rule).collect())
    monkeypatch.setattr(sifting, "MANY_RUNS", sifting.PHRASE_SEEDS + 1)
    assert any(row.edits for row in actual) and actual == sorted(
        find_passages(df, rule).collect()
    )


@pytest.mark.parametrize("limit", [1, 4, 9])
def test_batched_alignment_lengths_match_per_pair_results(limit):
    word_ids = np.random.default_rng(limit).integers(1, 4, (400, 30), np.uint32)
    targets, sources = np.arange(400).reshape(2, -1)
    furthest = furthest_matches(pad_flanks(word_ids.T, limit), targets, sources, limit)
    edits, pairs = np.nonzero(furthest >= 0)
    targets = word_ids[targets[pairs]]
    sources = word_ids[sources[pairs]]
    lengths = furthest[edits, pairs]
    rows = zip(targets.tolist(), sources.tolist(), lengths, strict=True)
    expected = [
        count_aligned_words(target[:length], source) for target, source, length in rows
    ]
    assert aligned_source_lengths(targets, sources, lengths, edits).tolist() == expected


def test_sorts_hashes_that_differ_only_in_low_bits():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-3, 3, 500) << 60 | rng.integers(0, 40, 500)
    order, sorted_hashes = shared_seeds._sort_hashes(hashes)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes)
