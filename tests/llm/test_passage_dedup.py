import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from strandwise.llm import find_passages, passage_dedup, queries, remove_passages
from strandwise.llm.chaining import (
    GAP_COST,
    Match,
    chain_scores,
    collinear_chains,
    edit_distance,
    count_aligned_words,
)
from strandwise.llm.flanks import (
    UNREACHED,
    BigramIndex,
    best_passages,
    furthest_matches,
    pad_flanks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 300), st.integers(0, 300), st.integers(1, 30))
)


def levenshtein_row(target, source):
    row = list(range(len(source) + 1))
    for i, target_word in enumerate(target, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (target_word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(MATCHES.map(sorted))
def test_fenwick_tree_chain_scores_match_brute_force(matches):
    best_scores = []
    for match in matches:
        candidate_scores = [0]
        for predecessor, score in zip(matches, best_scores, strict=False):
            gaps = [
                match[axis] - predecessor[axis] - predecessor.length for axis in (0, 1)
            ]
            if min(gaps) >= 0:
                candidate_scores.append(score - GAP_COST * sum(gaps))
        best_scores.append(match.length + max(candidate_scores))
    assert chain_scores(matches)[0] == pytest.approx(best_scores)
    assert sorted(sum(collinear_chains(matches), [])) == matches


@given(
    st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), max_size=12)
)
def test_edit_distance_agrees_with_full_dp_table(target, source):
    assert edit_distance(target, source, 5) == min(
        levenshtein_row(target, source)[-1], 6
    )


def test_removes_exact_and_fuzzy_duplicates_and_keeps_first_occurrence(spark):
    passage = random_words(120, 0)
    variants = [
        passage,
        passage,
        apply_random_edits(passage, 8, 1),
        passage[:50],
        passage[:49],
        passage[::-1],
    ]
    texts = [
        " ".join(random_words(70, 10 + n) + variant + random_words(70, 20 + n))
        for n, variant in enumerate(variants)
    ]
    result = collect_by_doc_id(remove_passages(documents(spark, texts)))
    assert [result[n].source_ids for n in range(6)] == [[], [0], [0], [0], [], []]
    assert all(result[n].text == texts[n] for n in (0, 4, 5))
    assert all(
        result[n].text.split() == random_words(70, 10 + n) + random_words(70, 20 + n)
        for n in (1, 3)
    )
    assert 140 <= len(result[2].text.split()) < 150


def apply_edits_at(passage, positions, edit_types, seed):
    """Copy ``passage`` and substitute (s), insert (i) or delete (d) a word at each position."""
    rng, result = random.Random(seed), list(passage)
    for pos in sorted(positions, reverse=True):
        edit_type = rng.choice(edit_types)
        result[pos : pos + (edit_type != "i")] = [f"new{seed}x{pos}"] * (
            edit_type != "d"
        )
    return result


def test_detects_injected_passages_down_to_min_identity(spark):
    # The edited texts are synthetic test data.
    rng = random.Random(0)
    cases = [
        (400, range(7, 399, 8), "s"),
        (60, range(5, 60, 10), "s"),
        (54, range(4, 50, 5), "s"),
    ]
    for size, num_edits, edit_types in [
        (50, 5, "s"),
        (50, 10, "s"),
        (100, 20, "s"),
        (60, 10, "sid"),
    ] * 25:
        cases.append((size, rng.sample(range(1, size - 1), num_edits), edit_types))
    texts = []
    for n, (size, positions, edit_types) in enumerate(cases):
        passage = random_words(size, n)
        texts += [
            passage,
            [f"a{n}", *apply_edits_at(passage, positions, edit_types, n), f"z{n}"],
        ]
    texts += [
        random_words(50, 999),
        apply_edits_at(random_words(50, 999), range(4, 48, 4), "s", 999),
    ]
    result = collect_by_doc_id(remove_passages(documents(spark, map(" ".join, texts))))
    for n in range(len(cases)):
        assert (result[2 * n].source_ids, result[2 * n + 1].source_ids) == ([], [2 * n])
        assert len(result[2 * n + 1].text.split()) <= len(texts[2 * n + 1]) - 50
    assert all(result[2 * n + 1].text.split() == [f"a{n}", f"z{n}"] for n in range(3))
    assert result[len(texts) - 1].n_removed == 0


def test_swapped_passages_form_separate_chains_and_preserve_text_between(spark):
    a = random_text(80, 1)
    b = random_text(80, 2)
    unique_text = random_text(40, 3)
    texts = [f"{a} {b}", f"{b} {unique_text} {a}", f"{a} {unique_text} {b}"]
    result = collect_by_doc_id(remove_passages(documents(spark, texts)))
    assert result[1].text.strip() == result[2].text.strip() == unique_text


def test_detects_passage_when_all_seeds_first_occur_in_other_documents(spark):
    passage = random_words(80, 0)
    fragments = [
        " ".join(passage[start : start + 40]) for start in range(0, 50, 10)
    ] + ["ha " * 30]
    full_texts = [
        f"{marker} {body} {marker}"
        for body in (" ".join(passage), "ha " * 60)
        for marker in "ab"
    ]
    result = collect_by_doc_id(
        remove_passages(documents(spark, fragments + full_texts))
    )
    assert [result[n].text.split() for n in (7, 9)] == [["b", "b"]] * 2
    assert not any(result[n].n_removed for n in (*range(7), 8))


@pytest.mark.parametrize("tile_side", [3, passage_dedup.TILE_SIDE])
def test_edited_copy_matches_source_despite_earlier_fragments(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(passage_dedup, "TILE_SIDE", tile_side)
    # The fragments and the edited copy are synthetic test data.
    passage = random_words(120, 0)
    fragments = [passage[start : start + 36] for start in range(0, 96, 12)] * 3
    edited_copy = ["a", *apply_edits_at(passage, range(20, 120, 40), "s", 1), "z"]
    result = collect_by_doc_id(
        remove_passages(
            documents(spark, map(" ".join, [*fragments, passage, edited_copy]))
        )
    )
    assert (result[25].source_ids, result[25].text.split()) == ([24], ["a", "z"])
    assert not any(result[n].n_removed for n in range(25))


@given(*[st.lists(st.integers(1, 3), min_size=12, max_size=12)] * 2, st.integers(0, 5))
def test_furthest_matches_agree_with_full_dp_table(target, source, max_edits):
    expected = [0] + [UNREACHED] * max_edits
    for i, target_word in enumerate(target):
        row = levenshtein_row(target[:i], source)
        edits = min(
            (
                row[j]
                for j, source_word in enumerate(source)
                if source_word == target_word
            ),
            default=max_edits + 1,
        )
        if edits <= max_edits:
            expected[edits] = i + 1
            aligned_length = count_aligned_words(target[: i + 1], source)
            assert (source[aligned_length - 1], row[aligned_length - 1]) == (
                target_word,
                edits,
            )
    flanks = pad_flanks(np.array([target, source], np.uint32).T, max_edits)
    assert (
        furthest_matches(flanks, np.array([0]), np.array([1]), max_edits)[:, 0].tolist()
        == expected
    )


def test_handles_high_frequency_passage_and_edge_cases(spark, no_room_to_broadcast):
    long_text = random_text(150_000, 1)
    shared_text = random_text(60, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"é {long_text}",
        *(f"{n} {shared_text} {n}" for n in range(400)),
    ]
    df = documents(
        spark,
        [*texts, texts[-1], long_text],
        [*range(len(texts)), len(texts) - 1, None],
    )
    actual = [
        row.text for _, row in sorted(collect_by_doc_id(remove_passages(df)).items())
    ]
    expected = [
        long_text,
        "é ",
        f"0 {shared_text} 0",
        *(f"{n}  {n}" for n in range(1, 400)),
    ]
    assert actual == [text or "" for text in EDGE_CASE_TEXTS] + expected
    assert remove_passages(documents(spark, [])).collect() == []


def test_generated_corpus_has_no_false_positives_or_missed_exact_duplicates(
    spark, tiny_tables, generated_texts
):
    df = documents(spark, generated_texts.values(), list(generated_texts))
    for row in find_passages(df).filter("n_words < 400").collect():
        target = generated_texts[row.doc_id].encode()[row.start : row.end].split()
        source = generated_texts[row.source_id].encode().split()[row.source_word :]
        assert len(target) == row.n_words >= 50 and row.source_id < row.doc_id
        assert (
            min(levenshtein_row(target, source[: 2 * len(target)]))
            <= row.edits
            <= 0.2 * len(target)
        )

    seen, duplicate_ids = set(), set()
    for doc_id, text in sorted(generated_texts.items()):
        words = text.split()
        ngrams = {tuple(words[start : start + 50]) for start in range(len(words) - 49)}
        duplicate_ids |= {doc_id} if ngrams & seen else set()
        seen |= ngrams
    result = collect_by_doc_id(queries.repeated_passages(spark, tiny_tables))
    assert result.keys() == generated_texts.keys()
    assert duplicate_ids and all(result[doc_id].n_spans for doc_id in duplicate_ids)


def test_common_phrase_avoids_all_pairs_alignment(spark, monkeypatch):
    alignment_count = spark.sparkContext.accumulator(0)

    def count_alignments(flanks, targets, *args):
        alignment_count.add(len(targets))
        return furthest_matches(flanks, targets, *args)

    monkeypatch.setattr(passage_dedup, "furthest_matches", count_alignments)
    # The phrase, its context and the edited copy are synthetic test data.
    texts = [
        random_words(20, n) + random_words(14, 0) + random_words(20, 1000 + n)
        for n in range(1, 301)
    ]
    texts.append(
        apply_edits_at(texts[150], [*range(3, 20, 4), *range(34, 51, 4)], "s", 1)
    )
    result = collect_by_doc_id(remove_passages(documents(spark, map(" ".join, texts))))
    assert {n: row.source_ids for n, row in result.items() if row.n_removed} == {
        300: [150]
    }
    assert 0 < alignment_count.value < 10 * len(texts)


@pytest.mark.parametrize("kinds", ["s", "i", "d", "sid"])
def test_bigram_count_filter_has_no_false_negatives(kinds):
    rng, count, flanks = random.Random(0), 60, []
    templates = [
        [[*range(1, 7), *rng.choices(range(9, 999), k=119)] for _ in "ab"]
        for _ in "xyz"
    ]
    for n in range(2 * count):
        for flank in templates[n % 3]:
            prefix_length = rng.randrange(12, 45)
            edited = apply_edits_at(
                flank[:prefix_length],
                rng.sample(range(6, prefix_length), prefix_length // 9),
                kinds,
                n,
            )
            edited = [word if isinstance(word, int) else 1000 + n for word in edited]
            flanks.append(edited + [0 if n % 2 else 2000 + n] * (125 - len(edited)))
    flanks = np.array(flanks, np.uint32).reshape(-1, 2, 125)
    targets, sources = np.divmod(np.arange(count * count), count)
    extensions = (
        furthest_matches(pad_flanks(flanks[:, n].T, 25), targets + count, sources, 25)
        for n in (0, 1)
    )
    matching_pairs = best_passages(*extensions, 50, 0.8)[0]
    index = BigramIndex(
        flanks, np.zeros(2 * count, int), np.arange(2 * count) < count, 50, 0.8
    )
    is_candidate = index.possible(targets, sources)
    assert (
        len(matching_pairs) > 10
        and is_candidate[matching_pairs].all()
        and is_candidate.mean() <= 1 / 3
    )
