"""Reference SQL (DuckDB dialect) for the recipe document jobs with fixed outputs."""

NORMALIZE_EMBEDDINGS_SQL = """
WITH r AS (
  SELECT recipe_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x))) AS norm
  FROM (SELECT *, row_number() OVER (PARTITION BY recipe_id) AS rn FROM recipes)
  WHERE rn = 1 AND embedding IS NOT NULL
)
SELECT recipe_id, COALESCE(norm, 0.0) AS norm,
  CASE WHEN COALESCE(norm, 0.0) > 0 THEN list_transform(embedding, lambda x: CAST(x AS DOUBLE) / norm)
       ELSE list_transform(embedding, lambda x: 0.0::DOUBLE) END AS unit
FROM r
"""
