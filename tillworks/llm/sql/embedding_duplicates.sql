WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM comparable a
    JOIN comparable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reachable AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.vec_id, reached_id
    FROM links
    JOIN reachable ON reachable.vec_id = links.other_id AND reached_id < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached_id) AS component_id, vec_id = component_id AS kept
FROM reachable
GROUP BY vec_id
