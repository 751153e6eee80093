"""DuckDB SQL equivalents of the experiment queries."""

from strandwise.queries.inputs_sql import MODEL_LABEL, snap_to_zero_sql

_NAME = "regexp_extract(in_file, '[^/]*$')"
_DECODED = f"""
    try_cast(regexp_extract({_NAME}, '([0-9]+)-shingles', 1) AS INT) AS n_shingles,
    contains({_NAME}, 'binary-vectors') AS binary_vectors"""
_SERIES = "run_id, model, n_shingles, distance, binary_vectors"

_SILHOUETTE_POINTS = f"""
    points AS (
        SELECT {_SERIES}, k, max(silhouette_cost) AS silhouette
        FROM (SELECT *, {_DECODED} FROM trial_results)
        WHERE n_shingles IS NOT NULL AND isfinite(silhouette_cost) GROUP BY ALL)"""

_COST_POINTS = f"""
    costs AS (
        SELECT {_SERIES}, k, min(distance_cost) AS cost
        FROM (SELECT *, {_DECODED} FROM trial_results)
        WHERE n_shingles IS NOT NULL AND has_distance_cost AND isfinite(distance_cost)
        GROUP BY ALL),
    points AS (
        SELECT *, (row_number() OVER curve)::INT AS point_no,
            (cost - lag(cost) OVER curve) / (k - lag(k) OVER curve) AS slope,
            (lead(cost) OVER curve - cost) / (lead(k) OVER curve - k) AS next_slope
        FROM costs WINDOW curve AS (PARTITION BY {_SERIES} ORDER BY k))"""

RESULTS_SUMMARY_JOB = f"""
WITH ranked AS (
    SELECT *, CASE WHEN NOT isnan(silhouette_cost) THEN silhouette_cost END AS score,
        rank() OVER (PARTITION BY run_id
            ORDER BY score DESC NULLS LAST, in_file, distance, k, model) AS place
    FROM legacy_results)
SELECT run_id, place::INT AS trial_rank, in_file, distance, k, {MODEL_LABEL} AS model,
    has_distance_cost, score AS silhouette_cost, distance_cost,
    min_cluster_size, max_cluster_size, mean_cluster_size,
    has_log_likelihoodlog_likelihood AS has_log_likelihood, _12 AS log_likelihood,
    {_DECODED}, contains({_NAME}, 'sparse') AS sparse
FROM ranked
"""

EXPAND_EXPERIMENT_PLANS = """
SELECT DISTINCT run_id,
    format('{}/df_{}-shingles_{}-{}-vectors.parquet', data_root, n,
        if(is_dense, 'dense', 'sparse'), if(is_binary, 'binary', 'count')) AS in_file,
    if(model = 'GaussianMixture', 'N/A', measure) AS distance, k::BIGINT AS k, model,
    CASE WHEN model NOT IN ('KMeans', 'BisectingKMeans', 'GaussianMixture') THEN 'unknown_model'
        WHEN model <> 'GaussianMixture' AND measure NOT IN ('cosine', 'euclidean')
            THEN 'unknown_distance'
        WHEN k < 2 THEN 'bad_k' WHEN n < 1 THEN 'bad_shingle_size' ELSE 'ok' END AS status
FROM experiment_plans, unnest(shingle_sizes) a (n), unnest(binary_flags) b (is_binary),
    unnest(dense_flags) c (is_dense), unnest(distances) d (measure), unnest(ks) e (k),
    unnest(models) f (model)
WHERE n IS NOT NULL AND is_binary IS NOT NULL AND is_dense IS NOT NULL
    AND measure IS NOT NULL AND k IS NOT NULL AND model IS NOT NULL
"""

PENDING_TRIALS = f"""
SELECT run_id, in_file, distance, k, model, count(DISTINCT finished_at) AS failed_attempts
FROM ({EXPAND_EXPERIMENT_PLANS}) LEFT JOIN trial_results USING (run_id, in_file, distance, k, model)
WHERE status = 'ok' GROUP BY run_id, in_file, distance, k, model HAVING count(max_cluster_size) = 0
"""

TOP_TRIALS = """
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id
        ORDER BY score DESC NULLS LAST, in_file, distance, k, model, finished_at))::INT
        AS trial_rank,
    in_file, distance, k, model, score AS silhouette_cost, min_cluster_size, max_cluster_size
FROM (SELECT DISTINCT *, CASE WHEN isfinite(silhouette_cost) THEN silhouette_cost END AS score
    FROM trial_results)
QUALIFY trial_rank <= 5
"""

BEST_BALANCED_TRIALS = """
WITH trials AS (
    SELECT DISTINCT *,
        coalesce(NOT isnan(mean_cluster_size) AND 10 * min_cluster_size >= mean_cluster_size, false)
            AS balanced
    FROM trial_results WHERE isfinite(silhouette_cost))
SELECT run_id, in_file, distance, k, model, silhouette_cost, min_cluster_size,
    (SELECT count(*) FROM trials o WHERE o.run_id = t.run_id AND NOT o.balanced
        AND o.silhouette_cost > t.silhouette_cost) AS unbalanced_ahead
FROM trials t WHERE balanced
QUALIFY row_number() OVER (PARTITION BY run_id
    ORDER BY silhouette_cost DESC, in_file, distance, k, model, finished_at) = 1
"""

SILHOUETTE_CURVES = f"""
WITH {_SILHOUETTE_POINTS}
SELECT {_SERIES}, k, (row_number() OVER (PARTITION BY {_SERIES} ORDER BY k))::INT AS point_no,
    silhouette
FROM points
"""

COMPARE_MODELS = f"""
WITH {_SILHOUETTE_POINTS},
    flat AS (SELECT * FROM points WHERE distance = 'cosine' AND model = 'KMeans'),
    tree AS (SELECT * FROM points WHERE distance = 'cosine' AND model = 'BisectingKMeans')
SELECT run_id, n_shingles, binary_vectors, k,
    flat.silhouette AS kmeans_silhouette, tree.silhouette AS bisecting_silhouette,
    CASE sign(flat.silhouette - tree.silhouette)
        WHEN 1 THEN 'KMeans' WHEN -1 THEN 'BisectingKMeans' WHEN 0 THEN 'tie' END AS better
FROM flat FULL JOIN tree USING (run_id, n_shingles, binary_vectors, k)
"""

FILTER_RESULTS = f"""
SELECT *, {_DECODED}, contains({_NAME}, 'sparse') AS sparse
FROM trial_results WHERE model = 'KMeans' AND distance = 'cosine' AND NOT binary_vectors
"""

ELBOW_CURVES = f"""
WITH {_COST_POINTS}
SELECT run_id, n_shingles, k, point_no, cost, slope
FROM points WHERE model = 'KMeans' AND distance = 'cosine' AND NOT binary_vectors
"""

CHOOSE_K_BY_SILHOUETTE = f"""
WITH {_SILHOUETTE_POINTS}
SELECT {_SERIES}, count(*)::INT AS points, first(k ORDER BY silhouette DESC, k) AS chosen_k,
    max(silhouette) AS silhouette,
    max(silhouette) - list(silhouette ORDER BY silhouette DESC)[2] AS margin
FROM points GROUP BY {_SERIES}
"""

CHOOSE_K_BY_ELBOW = f"""
WITH {_COST_POINTS}
SELECT {_SERIES}, count(*)::INT AS points,
    first(k ORDER BY next_slope - slope DESC, k) FILTER (next_slope - slope IS NOT NULL)
        AS chosen_k,
    max(next_slope - slope) AS bend
FROM points GROUP BY {_SERIES}
"""

COMPARE_WEIGHTINGS = f"""
WITH {_SILHOUETTE_POINTS}
SELECT n_shingles, distance, model, count(*) AS pairs,
    count(*) FILTER (c.silhouette > b.silhouette) AS count_wins,
    count(*) FILTER (c.silhouette < b.silhouette) AS binary_wins,
    avg(c.silhouette - b.silhouette) AS mean_gain
FROM points c JOIN points b USING (run_id, n_shingles, distance, model, k)
WHERE b.binary_vectors AND NOT c.binary_vectors GROUP BY ALL
"""

TRIAL_STABILITY_ACROSS_RUNS = f"""
SELECT in_file, distance, k, model, count(*) AS runs,
    {snap_to_zero_sql("min(score)")} AS min_silhouette, {snap_to_zero_sql("max(score)")} AS max_silhouette,
    {snap_to_zero_sql("avg(score)")} AS mean_silhouette, {snap_to_zero_sql("stddev_samp(score)")} AS sd_silhouette
FROM (SELECT in_file, distance, k, model, run_id, max(silhouette_cost) AS score
    FROM trial_results WHERE isfinite(silhouette_cost) GROUP BY ALL)
GROUP BY in_file, distance, k, model HAVING count(*) >= 2
"""
