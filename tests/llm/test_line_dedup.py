import random

import pytest
from pyspark.sql.functions import lit

from strandwise.llm import line_dedup, queries, queries_sql, remove_repeated_lines
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    runs_python,
)


def brute_force_dedup(texts, length):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n") if text else [], set()
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for size in range(1, length + 1):
            for start in range(len(non_blank) - size + 1):
                line_numbers, window = zip(
                    *non_blank[start : start + size], strict=True
                )
                has_min_words = len(" ".join(window).encode().split()) >= 50
                if window in seen and (
                    has_min_words or size in (length, len(non_blank))
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(window)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield text and deduplicated_text, len(lines), len(removed)


def assert_matches_brute_force(spark, texts, length):
    result = collect_by_doc_id(remove_repeated_lines(documents(spark, texts), length))
    actual = [
        (row.text, row.n_lines, row.n_removed) for _, row in sorted(result.items())
    ]
    assert actual == list(brute_force_dedup(texts, length))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_matches_brute_force_on_random_lines(spark, length):
    rng = random.Random(length)
    lines = ["a", "a\r", " b", "c", "é", "", "\t", "d", "e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], length)


def test_removes_short_windows_that_reach_min_words_or_span_whole_document(spark):
    long_line = random_text(50, 1)
    short_line = random_text(49, 2)
    line_pair = f"{random_text(25, 3)}\n\n{random_text(25, 4)}"
    source = f"{long_line}\nx\n{short_line}\ny\n{line_pair}\nhead\nfoot"
    embedded = [
        f"a{n}\n{window}\nz{n}"
        for n, window in enumerate([long_line, line_pair, short_line, "head\nfoot"])
    ]
    texts = [source, *embedded, long_line, "foot", "head\nfoot", "foot\nhead"]
    result = collect_by_doc_id(remove_repeated_lines(documents(spark, texts)))
    expected = [source, "a0\nz0", "a1\nz1", *embedded[2:], "", "", "", "foot\nhead"]
    assert [result[n].text for n in range(len(texts))] == expected


def test_handles_long_document_and_common_boilerplate(spark, no_room_to_broadcast):
    long_text = "\n".join(f"line {n % 70_000}" for n in range(100_000))
    boilerplate_texts = [f"own {n}\nhead\nbody\nfoot\nend {n}" for n in range(600)]
    assert_matches_brute_force(spark, [long_text, *boilerplate_texts], 3)


def test_downstream_filter_does_not_split_text_once_per_line(spark):
    result_df = remove_repeated_lines(
        documents(spark, ["a\nb\nc", "a\nb\nc", "a\nb\nc\nd"])
    )
    non_empty_df = result_df.filter("text != ''")
    plan = non_empty_df._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction(lambda " in plan and "lambdafunction(CASE" not in plan
    assert {n: row.text for n, row in collect_by_doc_id(non_empty_df).items()} == {
        0: "a\nb\nc",
        2: "d",
    }


def test_preserves_other_columns_and_deduplicates_ids(spark):
    df = documents(spark, ["a\nb\nc"] * 4, [2, 1, 1, None]).withColumn(
        "n_lines", lit("x")
    )
    result_df = remove_repeated_lines(df)
    assert result_df.columns == [*df.columns, "n_removed"]
    assert {n: row.text for n, row in collect_by_doc_id(result_df).items()} == {
        1: "a\nb\nc",
        2: "",
    }
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, tables, monkeypatch):
    intermediate_dfs = []
    original_stored = line_dedup.stored
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df: intermediate_dfs.append(df) or original_stored(df),
    )
    result_df = queries.repeated_lines(spark, tables)
    assert not any(map(runs_python, [*intermediate_dfs, result_df]))
    assert_same_rows(result_df.toArrow(), run_sql(queries_sql.REPEATED_LINES, tables))
