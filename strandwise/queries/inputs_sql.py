"""DuckDB SQL fragments shared by the ``*_sql`` query modules.

Most fragments are lists of common table expressions (CTEs) to be placed after ``WITH``.
"""

COUNTS_3 = "'/data/df_3-shingles_sparse-count-vectors.parquet'"


def snap_to_zero_sql(expr: str) -> str:
    """Build a SQL expression that rounds ``expr`` to 0 when within floating-point tolerance."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def shingle_counts_sql(source_query: str, *sizes: int) -> str:
    """Build CTEs ``occurrences`` (id, n, term, amount) and ``ranked`` from an (id, text) query."""
    lead_exprs = ", ".join(f"lead(letter, {i}) OVER w" for i in range(max(sizes)))
    return f"""
    texts (id, text) AS MATERIALIZED ({source_query}),
    sizes (n) AS (SELECT unnest({list(sizes)})),
    letters AS (
        SELECT id, unnest(parts) AS letter, generate_subscripts(parts, 1) AS place
        FROM (SELECT id, regexp_extract_all(text, '(?s).') AS parts FROM texts)),
    runs AS (
        SELECT id, concat({lead_exprs}) AS run
        FROM letters WINDOW w AS (PARTITION BY id ORDER BY place)),
    occurrences AS MATERIALIZED (
        SELECT id, n, left(run, n) AS term, count(*) AS amount
        FROM runs JOIN sizes ON length(run) >= n GROUP BY ALL),
    ranked AS (
        SELECT n, term, sum(amount)::BIGINT AS term_count, count(*) AS holders,
            (row_number() OVER (PARTITION BY n ORDER BY sum(amount) DESC, term) - 1)::INT
                AS term_index
        FROM occurrences GROUP BY n, term),
    fitted_vocabulary AS (SELECT * FROM ranked WHERE term_index < 262144)"""


def shingle_vectors_sql(source_query: str, vocabulary: str, *sizes: int) -> str:
    """Extend :func:`shingle_counts_sql` with ``hits`` in the vocabulary and non-zero ``vectors``."""
    return f"""{shingle_counts_sql(source_query, *sizes)},
    hits AS MATERIALIZED (
        SELECT id, occurrences.n, term_index, amount
        FROM occurrences JOIN {vocabulary} USING (term)),
    vectors AS (
        SELECT id, n, count(*) AS nonzeros, sum(amount)::BIGINT AS value_sum,
            sum(term_index)::BIGINT AS index_sum, sum(term_index * amount)::BIGINT AS weighted_sum,
            string_agg(term_index || ':' || amount, ' ' ORDER BY term_index) AS features
        FROM hits GROUP BY ALL)"""


PROTEINS = "SELECT entry, sequence FROM proteins"

CHANGES = """
    changes AS (SELECT DISTINCT * FROM protein_changes),
    arrivals AS (SELECT * FROM changes WHERE NOT withdrawn),
    latest AS (
        SELECT * FROM changes
        QUALIFY row_number() OVER (PARTITION BY entry ORDER BY changed_at DESC, change_id DESC) = 1)
"""

UPDATED_COLLECTION = f"""{CHANGES},
    updated AS (
        SELECT entry, entry_name, organism, sequence, 'kept' AS origin, NULL::BIGINT AS change_id
        FROM proteins ANTI JOIN latest USING (entry)
        UNION ALL
        SELECT entry, entry_name, organism, sequence,
            CASE WHEN entry IN (SELECT entry FROM proteins) THEN 'revised' ELSE 'added' END,
            change_id
        FROM latest WHERE NOT withdrawn)"""

EXPORT_LINES = r"""
    split_lines AS (
        SELECT *, regexp_replace(line, '\r\z', '') AS content,
            string_split(content, chr(9)) AS fields
        FROM export_lines),
    checked_lines AS (
        SELECT l.file_name, l.line_no, l.line,
            nullif(l.fields[list_position(h.fields, 'Entry')], '') AS entry,
            nullif(l.fields[list_position(h.fields, 'Entry name')], '') AS entry_name,
            nullif(l.fields[list_position(h.fields, 'Sequence')], '') AS sequence,
            CASE
                WHEN list_sort(list_filter(
                        h.fields, lambda name: name IN ('Entry', 'Entry name', 'Sequence')))
                    IS DISTINCT FROM ['Entry', 'Entry name', 'Sequence'] THEN 'bad_header'
                WHEN l.content = '' THEN 'blank'
                WHEN l.content = h.content THEN 'repeated_header'
                WHEN len(l.fields) <> len(h.fields) THEN 'field_count'
                WHEN entry IS NULL THEN 'no_entry'
            END AS reason
        FROM split_lines l LEFT JOIN split_lines h ON h.file_name = l.file_name AND h.line_no = 1
        WHERE l.line_no > 1),
    records AS (SELECT * FROM checked_lines WHERE reason IS NULL)"""


def unnest_vector_sql(vector_col: str) -> str:
    """Build SELECT expressions that unnest a vector into ``position`` and ``value``."""
    positions = f"if({vector_col}.type = 0, {vector_col}.indices, range(len({vector_col}.values)))"
    return f"unnest({positions})::INT AS position, unnest({vector_col}.values) AS value"


STORED_VECTORS = f"""
    checked AS (
        SELECT *,
            coalesce(
                len(list_filter(features.values, lambda x: isfinite(x))) = len(features.values)
                AND (features.type = 1 OR features.type = 0 AND features.size > 0
                    AND len(features.indices) = len(features.values)
                    AND features.indices IS NOT DISTINCT FROM
                        list_sort(list_distinct(features.indices))
                    AND coalesce(features.indices[1] >= 0
                        AND features.indices[-1] < features.size, true)),
                false) AS well_formed,
            len(list_filter(features.values, lambda x: x <> 0)) AS nonzeros,
            CASE features.type WHEN 0 THEN features.size ELSE len(features.values) END AS width
        FROM feature_vectors),
    usable AS MATERIALIZED (SELECT * FROM checked WHERE well_formed AND nonzeros > 0),
    cells AS MATERIALIZED (
        SELECT * FROM (SELECT in_file, entry AS id, {unnest_vector_sql("features")} FROM usable)
        WHERE value <> 0)"""


def centre_distances_sql(table: str, centre_id_col: str) -> str:
    """Build CTEs for ``distances`` from vectors in ``cells`` to centres in ``table``, per set."""
    return f"""
    centre_cells AS (SELECT model_id, in_file, {centre_id_col}, {unnest_vector_sql("centre")} FROM {table}),
    centre_norms AS (
        SELECT model_id, in_file, distance, {centre_id_col},
            list_sum(list_transform(centre.values, lambda x: x * x)) AS centre_square
        FROM {table}),
    norms AS (SELECT in_file, id, sum(value * value) AS square FROM cells GROUP BY ALL),
    dots AS (
        SELECT model_id, {centre_id_col}, id, sum(v.value * c.value ORDER BY position) AS dot
        FROM cells v JOIN centre_cells c USING (in_file, position) GROUP BY ALL),
    distances AS MATERIALIZED (
        SELECT model_id, in_file, id, {centre_id_col},
            CASE distance WHEN 'cosine' THEN 1 - coalesce(dot, 0) / sqrt(square * centre_square)
                ELSE square + centre_square - 2 * coalesce(dot, 0) END AS gap
        FROM norms JOIN centre_norms USING (in_file)
            LEFT JOIN dots USING (model_id, {centre_id_col}, id))"""


_NEAREST = f"""{centre_distances_sql("saved_centres", "cluster")},
    assigned AS MATERIALIZED (
        SELECT model_id, in_file, id, cluster, {snap_to_zero_sql("gap")} AS centre_distance FROM distances
        QUALIFY row_number() OVER (PARTITION BY model_id, id ORDER BY gap, cluster) = 1)"""

ASSIGNED_VECTORS = f"{STORED_VECTORS}, {_NEAREST}"


def assigned_sequences_sql(source_query: str) -> str:
    """Build CTEs for texts ``assigned`` to the nearest saved centre, using the saved vocabulary."""
    return f"""{shingle_vectors_sql(source_query, "saved_vocabulary", 3)},
    cells AS (
        SELECT {COUNTS_3} AS in_file, id, term_index AS position, amount::DOUBLE AS value
        FROM hits),
    {_NEAREST}"""


MODEL_LABEL = """
    CASE WHEN contains(model, 'clustering.KMeans') THEN 'KMeans'
        WHEN contains(model, 'clustering.BisectingKMeans') THEN 'BisectingKMeans'
        WHEN model IN ('KMeans', 'BisectingKMeans', 'GaussianMixture') THEN model END"""
