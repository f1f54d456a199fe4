"""Equivalent DuckDB queries for the reports that can be fully expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT doc_id, position, line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split)
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
), split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           [if(len(words) < 200, 'A', '-'),
            if(100 * list_unique(words) < 50 * len(words), 'B', '-'),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '-'),
            if(regexp_matches(body, '[#$%&*|]'), 'D', '-'),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '-')] AS failed
    FROM split
), met AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter, count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (replace(array_to_string(failed, ''), '-', '') = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM met GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""

_ASSIGN_CLUSTERS_CTE = """nearest_{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((v.value - c.value) * (v.value - c.value))::BIGINT AS distance
    FROM cells v JOIN centroids_{0} c USING (dimension) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_UPDATE_CENTROIDS_CTE = """centroids_{1} AS MATERIALIZED (
    SELECT cluster, dimension, coalesce(mean, value) AS value FROM centroids_{0} LEFT JOIN (
        SELECT cluster, dimension, floor(sum(value) / count(*))::BIGINT AS mean
        FROM nearest_{0} JOIN cells USING (vec_id) GROUP BY cluster, dimension
    ) USING (cluster, dimension)
)"""
_ITERATION_CTES = ", ".join(
    template.format(i, i + 1)
    for i in range(3)
    for template in (_ASSIGN_CLUSTERS_CTE, _UPDATE_CENTROIDS_CTE)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH usable AS (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), cells AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM usable
), centroids_0 AS MATERIALIZED (
    SELECT (dense_rank() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, dimension, value
    FROM cells QUALIFY cluster < 16
), {_ITERATION_CTES}, {_ASSIGN_CLUSTERS_CTE.format(3)}, digests AS (
    SELECT cluster, sha256(string_agg(value, ',' ORDER BY dimension)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest_3 JOIN digests USING (cluster)
"""

NEAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, len(embedding) AS dimensions, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), pairs AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b, list_cosine_similarity(x.vector, y.vector) AS cosine
    FROM usable x JOIN usable y USING (label, dimensions)
), links AS MATERIALIZED (
    SELECT a, b FROM pairs WHERE a != b AND cosine >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
