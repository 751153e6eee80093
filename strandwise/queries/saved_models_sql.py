"""DuckDB reference SQL for the saved-model queries."""

from strandwise.queries.inputs_sql import (
    ASSIGNED_VECTORS,
    PROTEINS,
    STORED_VECTORS,
    assigned_sequences_sql,
    centre_distances_sql,
    snap_to_zero_sql,
)

_DESCENDED = f"""{STORED_VECTORS}, {centre_distances_sql("saved_trees", "node")},
    nearer AS MATERIALIZED (
        SELECT * FROM distances
        QUALIFY row_number() OVER (PARTITION BY model_id, id, node // 2 ORDER BY gap, node) = 1),
    walk AS (
        SELECT *, 0 AS depth FROM nearer WHERE node = 1
        UNION ALL
        SELECT nearer.*, depth + 1
        FROM walk JOIN nearer USING (model_id, id) WHERE nearer.node // 2 = walk.node),
    leaves AS (
        SELECT model_id, in_file, distance, node, node AS cluster, cluster AS number
        FROM saved_trees t WHERE NOT EXISTS (
            SELECT * FROM saved_trees WHERE model_id = t.model_id AND node = 2 * t.node)),
    assigned AS MATERIALIZED (
        SELECT model_id, in_file, id, cluster, number, depth, {snap_to_zero_sql("gap")} AS centre_distance
        FROM walk JOIN leaves USING (model_id, in_file, node))"""

_UNIT_VALUE = "value / sqrt(sum(value * value) OVER (PARTITION BY in_file, id))"


def _silhouettes_sql(points_sql: str) -> str:
    """Build the CTEs that compute per-point scores in ``silhouettes``.

    ``points_sql`` must select clustering, id, cluster, position and value, in that order.
    """
    return f"""
    points (clustering, id, cluster, position, value) AS MATERIALIZED ({points_sql}),
    members AS (SELECT clustering, id, cluster, sum(value * value) AS q FROM points GROUP BY ALL),
    others AS (
        SELECT clustering, cluster AS other, count(*) AS n, avg(q) AS mean_q
        FROM members GROUP BY ALL),
    sums AS (
        SELECT clustering, cluster AS other, position, sum(value) AS s FROM points GROUP BY ALL),
    products AS (
        SELECT clustering, id, other, sum(value * s) AS product
        FROM points JOIN sums USING (clustering, position) GROUP BY ALL),
    gaps AS (
        SELECT *, q + mean_q - 2 * coalesce(product, 0) / n AS raw,
            CASE WHEN raw < 1e-14 * (q + mean_q) THEN 0 ELSE raw END AS gap
        FROM members JOIN others USING (clustering)
            LEFT JOIN products USING (clustering, id, other)),
    extremes AS (
        SELECT clustering, id, cluster,
            max(gap * n / nullif(n - 1, 0)) FILTER (other = cluster) AS a,
            min(gap) FILTER (other <> cluster) AS b,
            first(other ORDER BY round(gap, 6), other) FILTER (other <> cluster) AS rival_cluster
        FROM gaps GROUP BY ALL),
    silhouettes AS (
        SELECT *,
            CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                ELSE (b - a) / greatest(a, b) END AS score
        FROM extremes)"""


_BY_MODEL = _silhouettes_sql(
    "SELECT model_id, id, cluster, position, value FROM assigned JOIN cells USING (in_file, id)"
)

ASSIGN_NEAREST_CENTRE = f"""
WITH {ASSIGNED_VECTORS}
SELECT model_id, entry, entry_name, cluster, centre_distance
FROM assigned a JOIN usable u ON u.in_file = a.in_file AND entry = id
"""

ASSIGN_BY_SPLIT_TREE = f"""
WITH RECURSIVE {_DESCENDED}
SELECT model_id, id AS entry, cluster AS node, number AS cluster, depth, centre_distance
FROM assigned
"""

DISTANCE_COST = f"""
WITH {ASSIGNED_VECTORS},
    clusters AS (
        SELECT model_id, cluster, count(id) AS size,
            coalesce(sum(centre_distance), 0) AS cluster_cost
        FROM saved_centres LEFT JOIN assigned USING (model_id, cluster) GROUP BY ALL)
SELECT *, sum(cluster_cost) OVER (PARTITION BY model_id) AS model_cost FROM clusters
"""

CLUSTER_SIZE_STATS = f"""
SELECT model_id, count(*) AS k, sum(size)::BIGINT AS vectors, min(size) AS min_cluster_size,
    max(size) AS max_cluster_size, avg(size) AS mean_cluster_size,
    (count(*) FILTER (size = 0))::INT AS empty_clusters
FROM ({DISTANCE_COST}) GROUP BY model_id
"""


def _scores_sql(assignment_ctes: str, clusters_table: str, model: str) -> str:
    return f"""
    WITH RECURSIVE {assignment_ctes}, {_BY_MODEL},
        clusters AS (
            SELECT model_id, in_file, distance, cluster, count(id) AS size,
                sum(centre_distance) AS cost
            FROM {clusters_table} LEFT JOIN assigned USING (model_id, in_file, cluster)
            WHERE cluster IS NOT NULL GROUP BY ALL)
    SELECT model_id, in_file, distance, count(*) AS k, '{model}' AS model,
        true AS has_distance_cost,
        (SELECT avg(score) FROM silhouettes WHERE clustering = model_id) AS silhouette_cost,
        sum(cost) AS distance_cost, min(size) AS min_cluster_size, max(size) AS max_cluster_size,
        avg(size) AS mean_cluster_size, false AS has_log_likelihood, 0::DOUBLE AS log_likelihood
    FROM clusters GROUP BY model_id, in_file, distance HAVING sum(size) > 0"""


SCORE_SAVED_MODELS = f"""
({_scores_sql(ASSIGNED_VECTORS, "saved_centres", "KMeans")})
UNION ALL
({_scores_sql(_DESCENDED, "leaves", "BisectingKMeans")})
"""

_BY_FAMILY = f"""
    SELECT [in_file, 'squaredEuclidean'], id, family_id, position, value FROM labelled
    UNION ALL
    SELECT [in_file, 'cosine'], id, family_id, position, {_UNIT_VALUE} FROM labelled"""

SILHOUETTE_BY_FAMILY = f"""
WITH {STORED_VECTORS},
    labelled AS (SELECT * FROM cells JOIN family_labels ON entry = id AND family_id IS NOT NULL),
    {_silhouettes_sql(_BY_FAMILY)}
SELECT clustering[1] AS in_file, clustering[2] AS measure, count(*) AS vectors,
    count(DISTINCT cluster) AS families, {snap_to_zero_sql("avg(score)")} AS silhouette
FROM silhouettes GROUP BY clustering
"""

SILHOUETTE_PER_SEQUENCE = f"""
WITH {ASSIGNED_VECTORS}, {_BY_MODEL}
SELECT clustering AS model_id, id AS entry, cluster, rival_cluster, {snap_to_zero_sql("score")} AS silhouette
FROM silhouettes
"""

CLASSIFY_NEW_SEQUENCES = f"""
WITH {assigned_sequences_sql(PROTEINS)},
    wanted AS (
        SELECT id, unnest((SELECT list(DISTINCT model_id) FROM saved_centres
            WHERE in_file LIKE '/data/df_3-shingles_sparse-count%')) AS model_id
        FROM texts)
SELECT model_id, id AS entry, cluster, centre_distance
FROM wanted LEFT JOIN assigned USING (model_id, id)
"""

CLUSTER_LENGTH_PROFILE = f"""
WITH {assigned_sequences_sql(PROTEINS)}
SELECT model_id, cluster, count(*) AS size, count(DISTINCT organism) AS organisms,
    min(length(sequence))::INT AS min_length,
    quantile_disc(length(sequence), 0.5)::INT AS median_length,
    max(length(sequence))::INT AS max_length, avg(length(sequence)) AS mean_length
FROM assigned JOIN proteins ON entry = id GROUP BY model_id, cluster
"""

CLUSTER_TOP_SHINGLES = f"""
WITH {ASSIGNED_VECTORS},
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY model_id, cluster) AS size,
            count(*) OVER (PARTITION BY model_id) AS everyone
        FROM assigned WHERE in_file LIKE '/data/df_3-shingles_sparse-%'),
    terms AS (
        SELECT model_id, cluster, position, size, everyone, count(*) AS members,
            sum(count(*)) OVER (PARTITION BY model_id, position) AS holders
        FROM sized JOIN cells USING (in_file, id)
        GROUP BY model_id, cluster, position, size, everyone)
SELECT model_id, cluster,
    (row_number() OVER (PARTITION BY model_id, cluster
        ORDER BY members * everyone - holders * size DESC, position))::INT AS term_rank,
    term, members, members / size - holders / everyone AS contrast
FROM terms JOIN saved_vocabulary ON term_index = position QUALIFY term_rank <= 10
"""

CLUSTER_EXEMPLARS_AND_OUTLIERS = f"""
SELECT model_id, cluster, kind,
    (row_number() OVER (PARTITION BY model_id, cluster, kind
        ORDER BY sign * round(centre_distance, 9), entry))::INT AS member_rank,
    entry, entry_name, centre_distance
FROM (SELECT *, unnest(['exemplar', 'outlier']) AS kind, unnest([1, -1]) AS sign
    FROM ({ASSIGN_NEAREST_CENTRE}))
QUALIFY member_rank <= 5
"""

MODEL_AGREEMENT = f"""
WITH {ASSIGNED_VECTORS},
    tallies AS (
        SELECT x.model_id AS model_a, y.model_id AS model_b,
            grouping(x.cluster, y.cluster) AS level, count(*) AS n, n * (n - 1) / 2 AS pairs
        FROM assigned x JOIN assigned y ON x.id = y.id AND x.model_id < y.model_id
        GROUP BY x.model_id, y.model_id, CUBE (x.cluster, y.cluster)),
    joined AS (
        SELECT model_a, model_b, max(n) AS entries,
            sum(pairs) FILTER (level = 0) AS by_both, sum(pairs) FILTER (level = 1) AS a,
            sum(pairs) FILTER (level = 2) AS b, max(pairs) AS everything
        FROM tallies GROUP BY ALL)
SELECT model_a, model_b, entries, (everything - a - b + 2 * by_both) / everything AS rand_index,
    coalesce((by_both * everything - a * b) / nullif((a + b) / 2 * everything - a * b, 0), 1)
        AS adjusted_rand_index
FROM joined WHERE entries >= 2
"""

CLUSTER_FAMILY_AGREEMENT = f"""
WITH {ASSIGNED_VECTORS},
    labelled AS (
        SELECT * FROM assigned JOIN family_labels ON entry = id AND family_id IS NOT NULL),
    majorities AS (
        SELECT model_id, cluster, max(n) AS n
        FROM (SELECT model_id, cluster, family_id, count(*) AS n FROM labelled GROUP BY ALL)
        GROUP BY ALL)
SELECT model_id, count(*) AS entries, count(DISTINCT cluster) AS clusters,
    count(DISTINCT family_id) AS families,
    (SELECT sum(n) FROM majorities m WHERE m.model_id = labelled.model_id) / count(*) AS purity,
    coalesce(2 - 2 * entropy(cluster || '/' || family_id)
        / nullif(entropy(cluster) + entropy(family_id), 0), 1) AS nmi
FROM labelled GROUP BY model_id
"""

FAMILY_SEEDED_ASSIGNMENT = f"""
WITH {STORED_VECTORS},
    directions AS (
        SELECT id, family_id, position, {_UNIT_VALUE} AS value
        FROM cells LEFT JOIN family_labels ON entry = id
        WHERE in_file = '/data/df_4-shingles_sparse-count-vectors.parquet'),
    centres AS (
        SELECT family_id, position,
            sum(value) / sqrt(sum(sum(value) ** 2) OVER (PARTITION BY family_id)) AS weight
        FROM directions WHERE family_id IS NOT NULL GROUP BY family_id, position),
    unplaced AS (SELECT id, position, value FROM directions WHERE family_id IS NULL),
    best AS (
        SELECT id, family_id, sum(value * weight) AS similarity
        FROM unplaced JOIN centres USING (position) GROUP BY id, family_id HAVING similarity > 0
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY round(similarity, 9) DESC, family_id) = 1)
SELECT id AS entry, family_id, similarity
FROM (SELECT DISTINCT id FROM unplaced) LEFT JOIN best USING (id)
"""
