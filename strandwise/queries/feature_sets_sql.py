"""DuckDB SQL equivalents of the feature set queries."""

from strandwise.queries.inputs_sql import COUNTS_3, STORED_VECTORS

READ_FEATURE_SETS = f"""
WITH {STORED_VECTORS},
    sets AS (
        SELECT in_file, count(*) AS total_rows,
            count(*) FILTER (features IS NULL) AS null_rows,
            count(features) FILTER (NOT well_formed) AS malformed_rows,
            count(*) FILTER (well_formed AND nonzeros = 0) AS zero_rows,
            count(*) FILTER (well_formed AND nonzeros > 0) AS usable_rows,
            (max(width) FILTER (well_formed))::INT AS width,
            coalesce(sum(nonzeros) FILTER (well_formed), 0)::BIGINT AS nonzeros
        FROM checked GROUP BY in_file)
SELECT *, nonzeros / nullif(usable_rows * width, 0) AS density,
    coalesce(8 * usable_rows * width, 0) AS dense_bytes
FROM sets
"""

DROP_REPORT = f"""
WITH {STORED_VECTORS}
SELECT in_file, count(*) AS total_rows,
    count(*) FILTER (NOT well_formed OR nonzeros = 0) AS dropped_rows
FROM checked GROUP BY in_file
"""

DROP_EMPTY_VECTORS = f"""
WITH {STORED_VECTORS} SELECT in_file, entry, entry_name, nonzeros::INT AS nonzeros FROM usable
"""

DENSIFY_FEATURE_SET = f"""
WITH {STORED_VECTORS}
SELECT entry, entry_name, width::INT AS stored_values, nonzeros::INT AS nonzeros,
    sum(value) AS value_sum, sum(value * position) AS weighted_sum
FROM usable u JOIN cells c ON c.in_file = u.in_file AND id = entry
WHERE u.in_file = {COUNTS_3} GROUP BY ALL
"""

MINMAX_SCALE_FEATURES = f"""
WITH {STORED_VECTORS},
    grid AS (
        SELECT in_file, entry AS id, unnest(range(width))::INT AS position
        FROM usable WHERE in_file = {COUNTS_3}),
    dense AS (
        SELECT id, position, coalesce(value, 0) AS value
        FROM grid LEFT JOIN cells USING (in_file, id, position)),
    ranges AS (SELECT position, min(value) AS low, max(value) AS high FROM dense GROUP BY ALL)
SELECT id AS entry, position,
    CASE WHEN low = high THEN 0.5 ELSE (value - low) / (high - low) END AS scaled
FROM dense JOIN ranges USING (position) WHERE scaled <> 0
"""
