"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  two\tTHREE\r\nfour\x0b\x0cfive ",
    "nul\x00inside and ÀÉÎ ß 日本語 😀 é a\xa0b ▁mark",
    "a" * 3000,
    "ab " * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "range key run count row lines score start end ids bucket content kept _lane".split()


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words from a vocabulary large enough that samples share no word n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghij", k=rng.randint(2, 9))) for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``original`` with words randomly replaced, inserted or deleted."""
    rng, result = random.Random(seed), list(original)
    for i in range(num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.choice([0, 1, 1])] = [f"new{seed}x{i}"] * rng.choice(
            [0, 1]
        )
    return result


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions in operators."""
    texts = list(texts)
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(frame: DataFrame) -> dict[int, Row]:
    rows = frame.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def runs_python(frame: DataFrame) -> bool:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
