"""Deduplicate runs of consecutive lines by winnowing, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strandwise.llm.frames import (
    evaluate_once,
    deduplicate_by_id,
    require_positive,
    salted_join,
    stored,
    text_or_empty,
)

WORD = r"[^\x20\x09-\x0D]+"


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines, keeping the first occurrence.

    A shorter duplicate run is also removed if it has at least ``min_words`` words or covers all
    lines of its text. Words are split on ASCII whitespace.

    Occurrences are ordered by ``doc_id``, then by position in the text. Lines are split on line
    feeds and compared by a 64-bit hash after trimming spaces, tabs and carriage returns. Blank
    lines neither count toward nor break a run, and are removed only from inside a removed run.

    Winnowing selects the minimum line hash in each window of ``min_lines`` lines as a fingerprint,
    so equal runs are guaranteed to share one. The positions of shared fingerprints are joined and
    extended in both directions. Each extension is matched only with its earliest occurrence rather
    than pairwise, so the cost stays linear even for a line that appears in most documents. Shorter
    runs may not contain a fingerprint, so they are matched exhaustively.

    Returns the input columns with the deduplicated ``text``, plus ``n_lines`` and ``n_removed``,
    which replace any existing columns with those names. Null texts stay null and, like empty texts,
    have no lines. A text whose lines are all removed becomes empty. Rows with a null id are
    dropped, and among rows that share an id, the one whose text sorts last is kept. Empty input
    produces an empty result.
    """
    require_positive(min_lines=min_lines, min_words=min_words)
    documents = deduplicate_by_id(documents)
    lines = stored(_non_blank_lines(documents))
    fingerprints = stored(_winnow(lines, min_lines))
    shared_counts = stored(
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    matched = salted_join(
        fingerprints,
        shared_counts.select("fingerprint"),
        "fingerprint",
        demand=shared_counts,
    )
    runs = _expand_fingerprints(matched, min_lines)
    for length in range(1, min_lines):
        runs = runs.union(_short_runs(lines, length, min_words))
    return _remove_lines(documents, _find_duplicate_lines(stored(runs)))


def _window_starts(array_col: str, length: int) -> Column:
    """Return the 1-based start of each sliding window of ``length`` elements in ``array_col``."""
    last_start = size(array_col) - length + 1
    return when(last_start > 0, sequence(lit(1), last_start))


def _non_blank_lines(documents: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as structs of hash, line number and word count."""
    hashed = transform(
        split(text_or_empty(), "\n"),
        lambda line, number: struct(
            xxhash64(btrim(line, lit(" \t\r"))).alias("hash"),
            number.alias("number"),
            regexp_count(line, lit(WORD)).alias("words"),
        ),
    )
    non_blank = F.filter(hashed, lambda line: line.hash != xxhash64(lit("")))
    return documents.select("doc_id", non_blank.alias("lines"))


def _winnow(lines: DataFrame, window: int) -> DataFrame:
    """Return one row per line selected by winnowing, with the lines within one window of it."""
    min_positions = transform(
        _window_starts("lines", window),
        lambda start: start
        - 1
        + _min_hash_position(F.slice("lines", start, window).hash),
    )

    def with_flanks(position: Column) -> Column:
        flank_start = greatest(position - window + 1, lit(1))
        return struct(
            element_at("lines", position).hash.alias("fingerprint"),
            F.slice("lines", flank_start, position + window - flank_start).alias(
                "around"
            ),
        )

    return lines.select(
        "doc_id", inline(transform(array_distinct(min_positions), with_flanks))
    )


def _min_hash_position(hashes: Column) -> Column:
    return array_position(hashes, array_min(hashes)).cast("int")


def _expand_fingerprints(matched: DataFrame, length: int) -> DataFrame:
    """Expand each fingerprint into every run of ``length`` lines in which it is the minimum hash."""
    windows = transform(
        _window_starts("around", length), lambda start: F.slice("around", start, length)
    )
    runs = matched.select("doc_id", "fingerprint", explode(windows).alias("lines"))
    return _run_occurrences(
        runs.filter(array_min("lines.hash") == col("fingerprint")), lit(True)
    )


def _short_runs(lines: DataFrame, length: int, min_words: int) -> DataFrame:
    """Return all runs of ``length`` lines, as even a non-deletable one may match a whole later text."""
    windows = transform(
        _window_starts("lines", length), lambda start: F.slice("lines", start, length)
    )
    is_whole_text = (size("lines") == length).alias("whole")
    runs = lines.select("doc_id", is_whole_text, explode(windows).alias("lines"))
    word_count = aggregate("lines.words", lit(0), lambda total, count: total + count)
    return _run_occurrences(runs, col("whole") | (word_count >= min_words))


def _run_occurrences(runs: DataFrame, deletable: Column) -> DataFrame:
    """Select each run's line hashes, its location, and whether it can be removed as a duplicate."""
    return runs.select(
        col("lines.hash").alias("run"),
        "doc_id",
        array_min("lines.number").alias("first"),
        array_max("lines.number").alias("last"),
        deletable.alias("deletable"),
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return, per document, the line numbers in deletable runs that have an earlier occurrence."""
    location = struct("doc_id", "first")
    earliest = runs.groupBy("run").agg(
        F.min(location).alias("earliest"),
        F.count("*").alias("copies"),
        count_if("deletable").alias("count"),
    )
    earliest = stored(earliest.filter("copies > 1 AND count > 0").drop("copies"))
    duplicates = salted_join(
        runs.filter("deletable"), earliest.drop("count"), "run", demand=earliest
    )
    duplicates = duplicates.filter(location > col("earliest")).groupBy("doc_id")
    return duplicates.agg(
        flatten(collect_list(sequence("first", "last"))).alias("repeated")
    )


def _remove_lines(documents: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    text = col("row.text")
    rows = documents.select(struct("*").alias("row"))
    rows = rows.join(
        duplicate_lines, col("row.doc_id") == col("doc_id"), "left"
    ).select(
        "row",
        when(text != "", split(text, "\n")).otherwise(array()).alias("lines"),
        coalesce(array_distinct("repeated"), array()).alias("repeated"),
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "repeated")
    kept_lines = evaluate_once(
        "lines", lambda lines: transform(kept_indices, lambda i: get(lines, i))
    )
    deduplicated_text = array_join(kept_lines, "\n")
    row = (
        col("row")
        .withField(
            "text", when(size("repeated") > 0, deduplicated_text).otherwise(text)
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_removed", size("repeated").cast("long"))
    )
    return rows.select(row.alias("row")).select("row.*")
