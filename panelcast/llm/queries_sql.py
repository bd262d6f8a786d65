"""DuckDB equivalents of the corpus queries, where they can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS integers
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.integers, other.integers)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

# The language model score columns that depend only on word counts. ``folds`` maps each id to its ``held_out`` flag.
UNIGRAM_SCORES = r"""
WITH lowered AS (
    SELECT doc_id, held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['end of text']) AS token
    FROM lowered
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
