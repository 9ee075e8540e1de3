-- For every hundredth embedding, the ten others of highest quantised inner product, by brute force.
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id,
           c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0)::BIGINT
               AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 10
