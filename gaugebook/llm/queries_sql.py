"""Brute-force DuckDB reference queries for testing the corpus pipelines that have exact results."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"

_CONNECTED_COMPONENTS_CTE = """
reachable(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
components AS (SELECT id, min(other) AS least_id FROM reachable GROUP BY id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
),{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(least_id, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON components.id = vec_id
"""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORD_PAIR_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(if(len(w) < 2, w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS shingle
    FROM split
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT id, other FROM shared JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON components.id = doc_id
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
spread AS (SELECT content, content <> '' AND count(DISTINCT source) >= 5 AS shared FROM lines GROUP BY content),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT shared), '') AS text,
           count(*) FILTER (shared) AS removed
    FROM lines JOIN spread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# Base32 encodes the 160-bit digest at five bits per character.
_BASE32_SHA1 = """array_to_string(list_transform(range(32), lambda i:
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1 : 5 * i + 5])::INT + 1]), '')"""

PAGE_RECORDS = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, {_BASE32_SHA1} AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
