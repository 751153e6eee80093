"""Tests for size-limited per-group vocabularies built by merging serialized shingle counters."""

import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwise.functions.tallies import ShingleCounter
from tests.building import table

ALPHABET = "aA \0\né€\uffff😀"
TEXTS = st.lists(st.none() | st.text(ALPHABET, max_size=30), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 6), st.integers(1, 20))
def test_merged_shingle_counts_match_brute_force(
    base_texts, repeated_texts, n, max_size
):
    texts = filter(None, [*base_texts, *repeated_texts * 300])
    counts = Counter(
        text[start : start + n] for text in texts for start in range(len(text) - n + 1)
    )
    base_counter, repeated_counter = (
        ShingleCounter.of(pa.array(batch, pa.string()), n)
        for batch in (base_texts, repeated_texts * 100)
    )
    buckets = [
        ShingleCounter.unpack(counter.pack())
        for _, counter in repeated_counter.in_buckets(3)
    ]
    terms, totals = (
        ShingleCounter.add([base_counter, *buckets * 3]).leading(max_size).ranked()
    )
    expected = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:max_size]
    assert list(zip(terms.to_pylist(), totals, strict=True)) == expected
