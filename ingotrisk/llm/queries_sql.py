"""DuckDB reference queries for corpus results, limited to the columns expressible in SQL."""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON r.other = l.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached r
GROUP BY vec_id
"""

LISTED_URL_VERDICTS = """
WITH listed(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, l.host || l.path AS rule, l.verdict
FROM parts p
LEFT JOIN listed l ON ends_with('.' || p.host, '.' || l.host) AND starts_with(p.path, l.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(l.host || l.path) DESC) = 1
"""

SOURCE_SIZES = r"""
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""

TEXT_METRICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, one.start
    FROM (SELECT doc_id, unnest([{start: n, run: words[n:n + 4]} FOR n IN range(1, len(words) - 3)])
              AS one FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, one.run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

_LLOYD_ITERATION = """
assigned_{0} AS (
    SELECT vec_id, point, cluster,
           list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)]) AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS moved
        FROM (SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS mean
              FROM assigned_{0}, range(1, 65) axes(axis) GROUP BY ALL)
        GROUP BY cluster
    ) USING (cluster)
)"""

CENTROID_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster,
           point AS centroid
    FROM points QUALIFY cluster < 40
),{",".join(_LLOYD_ITERATION.format(i, i + 1) for i in range(6))}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5 JOIN centroids_5 USING (cluster)
"""
