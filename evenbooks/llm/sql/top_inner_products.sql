WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS position,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), products AS (
    SELECT query.position, query.vec_id AS query_id, item.vec_id,
        coalesce(list_sum(list_transform(query.vector, lambda x, i: x * item.vector[i])), 0)::BIGINT AS score
    FROM vectors query JOIN vectors item ON query.vec_id <> item.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY position ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM products
QUALIFY rank <= 5
