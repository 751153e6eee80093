"""DuckDB reference SQL for the output of the streaming jobs after their feed is fully consumed."""

from strandwise.queries.inputs_sql import (
    CHANGES,
    EXPORT_LINES,
    assigned_sequences_sql,
    shingle_counts_sql,
    shingle_vectors_sql,
)

_ARRIVALS = "SELECT change_id, sequence FROM arrivals"
_CURRENT = "SELECT change_id, sequence FROM latest WHERE NOT withdrawn"

STREAM_INGEST_EXPORTS = f"""
WITH {EXPORT_LINES}
SELECT file_name, count(line_no) FILTER (reason IS NULL) AS records,
    count(reason) AS rejected_lines,
    count(line_no) FILTER (reason IS NULL AND sequence IS NULL) AS missing_sequences,
    coalesce(sum(length(sequence)) FILTER (reason IS NULL), 0)::BIGINT AS residues
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN checked_lines USING (file_name)
GROUP BY file_name
"""

STREAM_FEATURIZE_CHANGES = f"""
WITH {CHANGES}, {shingle_vectors_sql(_ARRIVALS, "saved_vocabulary", 3)}
SELECT change_id, entry, entry_name, features FROM arrivals JOIN vectors ON id = change_id
"""

STREAM_ASSIGN_CLUSTERS = f"""
WITH {CHANGES}, {assigned_sequences_sql(_CURRENT)}
SELECT model_id, entry, change_id, cluster, centre_distance
FROM assigned JOIN latest ON id = change_id
"""

STREAM_VOCABULARY = f"""
WITH {CHANGES}, {shingle_counts_sql(_CURRENT, 3)}
SELECT term, term_index, term_count FROM fitted_vocabulary
"""

STREAM_DAILY_DROP_REPORT = f"""
WITH {CHANGES}, {shingle_vectors_sql(_ARRIVALS, "saved_vocabulary", 3)},
    totals AS (SELECT id AS change_id, sum(amount) AS total FROM occurrences GROUP BY id)
SELECT changed_at::DATE AS day, count(*) AS total_rows, count(*) - count(id) AS dropped_rows,
    count(*) FILTER (received_at - changed_at > INTERVAL 24 HOUR) AS late_rows,
    coalesce(sum(total), 0)::BIGINT AS shingles,
    (shingles - coalesce(sum(value_sum), 0))::BIGINT AS unknown_shingles
FROM arrivals LEFT JOIN totals USING (change_id) LEFT JOIN vectors ON id = change_id GROUP BY day
"""

STREAM_WEEKLY_CLUSTER_COST = f"""
WITH {CHANGES}, {assigned_sequences_sql(_ARRIVALS)}
SELECT model_id, date_trunc('week', changed_at)::DATE AS week, cluster, count(*) AS size,
    sum(centre_distance) AS cluster_cost
FROM assigned JOIN arrivals ON id = change_id GROUP BY ALL
"""

STREAM_TRIAL_LEADERBOARD = """
WITH runs AS (
    SELECT run_id, count(DISTINCT finished_at) AS trials,
        count(DISTINCT finished_at) FILTER (isfinite(silhouette_cost)) AS scored_trials,
        max(finished_at) AS last_finished_at
    FROM trial_results GROUP BY run_id),
best AS (
    SELECT run_id, in_file, distance, k, model, silhouette_cost
    FROM trial_results WHERE isfinite(silhouette_cost)
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY silhouette_cost DESC, in_file, distance, k, model) = 1)
SELECT * FROM runs LEFT JOIN best USING (run_id)
"""
