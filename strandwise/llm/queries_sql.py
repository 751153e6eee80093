"""The results of some corpus queries, stated in DuckDB's SQL without the operators' methods."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, number AS low, list(number) OVER three AS numbers,
           list(content) OVER three AS contents, count(*) OVER (PARTITION BY doc_id) AS n_filled
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, low, numbers[n] AS high, contents[1:n] AS run, n_filled
    FROM ahead, range(1, 4) AS lengths(n) WHERE n <= len(contents)
), later AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, low) > 1 AND (
        len(run) IN (3, n_filled)
        OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 50)
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN low AND high
    ) AS repeated
    FROM lines
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT repeated),
                left(any_value(documents.text), 0)) AS text,
       count(line) AS n_lines,
       count(*) FILTER (repeated) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 4, 1) + 1),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""
