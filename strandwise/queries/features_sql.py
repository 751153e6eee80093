"""DuckDB SQL equivalents of the featurization queries."""

from strandwise.queries.inputs_sql import (
    EXPORT_LINES,
    PROTEINS,
    shingle_counts_sql,
    shingle_vectors_sql,
)


def feature_set_stats_sql(source_query: str) -> str:
    """Build CTEs that summarize an (id, text) query's six default feature sets in ``sets``."""
    return f"""{shingle_vectors_sql(source_query, "fitted_vocabulary", 3, 4, 5)},
    sets AS (
        SELECT format('df_{{}}-shingles_sparse-{{}}-vectors.parquet', n, weighting) AS feature_set,
            (SELECT count(*) FROM fitted_vocabulary f WHERE f.n = sizes.n)::INT AS width,
            (SELECT count(*) FROM texts) AS total_rows,
            count(id) AS stored_rows,
            coalesce(sum(nonzeros), 0)::BIGINT AS nonzeros,
            coalesce(sum(CASE weighting WHEN 'count' THEN value_sum ELSE nonzeros END), 0)::BIGINT
                AS value_sum,
            coalesce(sum(index_sum), 0)::BIGINT AS index_sum
        FROM (SELECT n, unnest(['binary', 'count']) AS weighting FROM sizes) sizes
            LEFT JOIN vectors USING (n)
        GROUP BY n, weighting)"""


FEATURIZE_EXPORTS_JOB = f"""
WITH {EXPORT_LINES}, {feature_set_stats_sql("SELECT row_number() OVER (), sequence FROM records")}
SELECT feature_set, width, total_rows, total_rows - stored_rows AS dropped_rows,
    nonzeros, value_sum, index_sum
FROM sets
"""

RESIDUE_ALPHABET = f"""
WITH {shingle_counts_sql(PROTEINS, 1)}
SELECT unicode(term) AS code_point, term AS token, term_count AS occurrences, holders AS proteins,
    contains('ACDEFGHIKLMNPQRSTVWY', term) AS standard
FROM ranked
"""

SEQUENCE_SHINGLES = """
WITH cut AS (
    SELECT entry, regexp_extract_all(coalesce(sequence, ''), '(?s).') AS letters,
        list_transform(list_zip(letters, letters[2:], letters[3:], true),
            lambda run: run[1] || run[2] || run[3]) AS runs
    FROM proteins)
SELECT entry, len(letters)::INT AS tokens, len(runs)::INT AS shingle_count,
    len(list_distinct(runs))::INT AS distinct_shingles,
    coalesce(array_to_string(runs, '|'), '') AS shingles
FROM cut
"""

FIT_VOCABULARY = f"""
WITH {shingle_counts_sql(PROTEINS, 3, 4, 5)}
SELECT n AS n_shingles, term_index, term, term_count, holders AS proteins FROM fitted_vocabulary
"""

COUNT_VECTORS = f"""
WITH {shingle_vectors_sql(PROTEINS, "fitted_vocabulary", 5)}
SELECT entry, entry_name, (SELECT count(*) FROM fitted_vocabulary)::INT AS width, features
FROM proteins JOIN vectors ON id = entry
"""

BINARY_VECTORS = f"""
WITH {shingle_vectors_sql(PROTEINS, "fitted_vocabulary", 4)}
SELECT entry, entry_name, (SELECT count(*) FROM fitted_vocabulary)::INT AS width,
    string_agg(term_index || ':1', ' ' ORDER BY term_index) AS features
FROM proteins JOIN hits ON id = entry GROUP BY entry, entry_name
"""

FEATURIZE_DENSE_RESIDUES = f"""
WITH {shingle_vectors_sql(PROTEINS, "(SELECT * FROM ranked WHERE term_index < 20)", 1)},
    grid AS (
        SELECT id, unnest(range((SELECT max(term_index) + 1 FROM hits)))::INT AS term_index
        FROM vectors)
SELECT entry, entry_name, term_index AS position, coalesce(amount, 0)::DOUBLE AS value
FROM grid LEFT JOIN hits USING (id, term_index) JOIN proteins ON entry = id
"""

VECTORIZE_WITH_SAVED_VOCABULARY = f"""
WITH {shingle_vectors_sql(PROTEINS, "saved_vocabulary", 3)},
    totals AS (SELECT id, sum(amount) AS total FROM occurrences GROUP BY id)
SELECT id AS entry, coalesce(value_sum, 0)::INT AS known_shingles,
    (coalesce(total, 0) - known_shingles)::INT AS unknown_shingles,
    coalesce(features, '') AS features
FROM texts LEFT JOIN vectors USING (id) LEFT JOIN totals USING (id)
"""

DROPPED_SEQUENCES = f"""
WITH {shingle_vectors_sql(PROTEINS, "fitted_vocabulary", 3, 4, 5)}
SELECT n AS n_shingles, id AS entry, coalesce(length(text), 0)::INT AS tokens,
    CASE WHEN tokens = 0 THEN 'missing' WHEN tokens < n THEN 'too_short'
        ELSE 'outside_vocabulary' END AS reason
FROM (SELECT *, unnest([3, 4, 5]) AS n FROM texts) ANTI JOIN hits USING (id, n)
"""

FEATURIZE_PER_ORGANISM = f"""
WITH {shingle_counts_sql(PROTEINS, 5)},
    grouped AS (
        SELECT [organism] AS proteome, id, term, amount
        FROM occurrences JOIN proteins ON id = entry),
    terms AS (
        SELECT proteome, term,
            row_number() OVER (PARTITION BY proteome ORDER BY sum(amount) DESC, term) - 1 AS place
        FROM grouped GROUP BY proteome, term QUALIFY place < 262144),
    written AS (
        SELECT proteome, count(DISTINCT id) AS kept, max(place) + 1 AS width,
            arg_min(term, place) AS top_term, count(*) AS nonzeros, sum(amount) AS value_sum,
            sum(place) AS index_sum
        FROM grouped JOIN terms USING (proteome, term) GROUP BY proteome),
    totals AS (SELECT [organism] AS proteome, count(*) AS total_rows FROM proteins GROUP BY ALL)
SELECT proteome[1] AS organism, total_rows, total_rows - coalesce(kept, 0) AS dropped_rows,
    coalesce(width, 0)::INT AS width, top_term, coalesce(nonzeros, 0) AS nonzeros,
    coalesce(value_sum, 0)::BIGINT AS value_sum, coalesce(index_sum, 0)::BIGINT AS index_sum
FROM totals LEFT JOIN written USING (proteome)
"""

FEATURIZE_TEXT_DOCUMENTS = f"""
WITH {shingle_vectors_sql("SELECT doc_id, text FROM documents", "fitted_vocabulary", 5)}
SELECT doc_id, source, nonzeros::INT AS nonzeros, value_sum, weighted_sum
FROM documents JOIN vectors ON id = doc_id
"""

VOCABULARY_CAP_COVERAGE = f"""
WITH {shingle_vectors_sql(PROTEINS, "ranked", 3, 4, 5)},
    caps AS (SELECT n, unnest([64, 1024, 16384, 262144]) AS cap FROM sizes)
SELECT n AS n_shingles, cap,
    (count(DISTINCT term_index) FILTER (term_index < cap))::INT AS width,
    count(DISTINCT term_index) AS distinct_shingles,
    coalesce(sum(amount), 0)::BIGINT AS total_occurrences,
    coalesce(sum(amount) FILTER (term_index < cap), 0)::BIGINT AS covered_occurrences,
    count(*) FILTER (term_index < cap) AS nonzeros,
    (SELECT count(*) FROM texts) - count(DISTINCT id) FILTER (term_index < cap) AS dropped_rows
FROM caps LEFT JOIN hits USING (n) GROUP BY n, cap
"""

VOCABULARY_DRIFT = f"""
WITH {shingle_counts_sql(PROTEINS, 3)}
SELECT term, s.term_index AS saved_index, s.term_count AS saved_count,
    f.term_index AS fresh_index, f.term_count AS fresh_count,
    CASE WHEN saved_index IS NULL THEN 'new' WHEN fresh_index IS NULL THEN 'gone'
        WHEN saved_index = fresh_index THEN 'same' ELSE 'moved' END AS status
FROM saved_vocabulary s FULL JOIN fitted_vocabulary f USING (term)
"""
