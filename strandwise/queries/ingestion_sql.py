"""DuckDB SQL equivalents of the ingestion queries."""

from strandwise.queries.inputs_sql import (
    EXPORT_LINES,
    MODEL_LABEL,
    PROTEINS,
    UPDATED_COLLECTION,
    shingle_counts_sql,
    shingle_vectors_sql,
)

READ_SEQUENCE_EXPORTS = f"""
WITH {EXPORT_LINES} SELECT parse_filename(file_name, 'forward_slash') AS file_name,
    entry, entry_name, sequence
FROM records
"""

QUARANTINE_EXPORT_LINES = f"""
WITH {EXPORT_LINES}
SELECT file_name, line_no, reason, line FROM checked_lines WHERE reason IS NOT NULL
"""

_SCORES = """has_distance_cost, silhouette_cost, distance_cost,
    min_cluster_size, max_cluster_size, mean_cluster_size"""

UNION_RUN_RESULTS = rf"""
SELECT false AS legacy, run_id, finished_at, in_file, distance, k, {MODEL_LABEL} AS model,
    {_SCORES}, has_log_likelihood, log_likelihood
FROM trial_results
UNION ALL
SELECT true, run_id,
    CASE WHEN regexp_full_match(results_file, 'results-\d{{8}}-\d{{6}}\.parquet')
        THEN try_strptime(results_file, 'results-%Y%m%d-%H%M%S.parquet') END,
    in_file, distance, k, {MODEL_LABEL}, {_SCORES}, has_log_likelihoodlog_likelihood, _12
FROM legacy_results
"""

UPSERT_LATEST_RESULTS = f"""
SELECT run_id, finished_at, in_file, distance, k, model, {_SCORES},
    has_log_likelihood, log_likelihood
FROM trial_results WHERE isfinite(silhouette_cost)
QUALIFY row_number() OVER (
    PARTITION BY in_file, distance, k, model ORDER BY finished_at DESC, run_id DESC) = 1
"""

MERGE_PROTEIN_CHANGES = f"WITH {UPDATED_COLLECTION} SELECT * FROM updated"

_UPDATED = "SELECT entry, sequence FROM updated"

REFRESH_FEATURE_SET = f"""
WITH {UPDATED_COLLECTION}, {shingle_vectors_sql(_UPDATED, "saved_vocabulary", 3)}
SELECT entry, entry_name, features, change_id IS NOT NULL AS refreshed
FROM updated JOIN vectors ON id = entry
"""

UPDATE_VOCABULARY_COUNTS = f"""
WITH {UPDATED_COLLECTION},
    earlier AS (WITH {shingle_counts_sql(PROTEINS, 4)} SELECT * FROM ranked),
    later AS (WITH {shingle_counts_sql(_UPDATED, 4)} SELECT * FROM fitted_vocabulary)
SELECT term, later.term_index, later.term_count, coalesce(earlier.term_count, 0) AS previous_count
FROM later LEFT JOIN earlier USING (term)
"""
