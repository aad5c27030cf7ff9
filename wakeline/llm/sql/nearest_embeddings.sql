WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(value AS DOUBLE)) FOR value IN embedding] AS vector
    FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, CAST(list_dot_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
