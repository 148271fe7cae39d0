"""DuckDB equivalents of the jobs that SQL can express. They use brute-force comparison, so only suit small tables."""

# Each byte is two hex digits. Sliding windows are keyed by their MD5 hash to reduce the query's memory usage.
REPEATED_BYTES = """
    WITH texts AS (SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(n - 199)) AS start,
            unnest([md5_number(digits[2 * place + 1 : 2 * place + 400]) FOR place IN range(n - 199)]) AS content
        FROM texts
    ),
    repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
    edges AS (
        SELECT doc_id, start, coalesce(start > lag(start) OVER own + 200, true) AS opens,
            coalesce(lead(start) OVER own > start + 200, true) AS closes
        FROM repeated WINDOW own AS (PARTITION BY doc_id ORDER BY start)
    ),
    spans AS (
        SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
            list(start + 200 ORDER BY start) FILTER (closes) AS ends
        FROM edges GROUP BY doc_id
    ),
    cut AS (
        SELECT doc_id, n, coalesce(len(starts), 0) AS n_spans,
            list_zip(list_concat([0], ends), list_concat(starts, [n])) AS gaps,
            unhex(array_to_string([digits[2 * gap[1] + 1 : 2 * gap[2]] FOR gap IN gaps], '')) AS kept
        FROM texts LEFT JOIN spans USING (doc_id)
    )
    SELECT doc_id, n AS n_bytes, n - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM cut
"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[place : place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))])
                AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
    )
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

TOP_INNER_PRODUCTS = """
    WITH usable AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
    SELECT query.vec_id AS query_id,
        row_number() OVER (
            PARTITION BY query.vec_id ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id
        )::INT AS rank,
        other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0 QUALIFY rank <= 5
"""
