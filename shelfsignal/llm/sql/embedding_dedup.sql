-- Compares every two vectors.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links (here, there) AS (
    SELECT a.vec_id, b.vec_id
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, list_resize(b.vector, len(a.vector), 0)) >= 0.95
), reach (vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, there FROM reach JOIN links ON here = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE here = vec_id) AS n_links,
       min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
