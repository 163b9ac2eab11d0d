"""Reference SQL (DuckDB dialect) for the survey jobs with fixed outputs."""

SURVEY_FEATURES_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resp_id) AS rn FROM marriage_survey) WHERE rn = 1),
x AS (
  SELECT *, CASE WHEN age IS NULL OR age = 0 OR yrs_married IS NULL THEN NULL ELSE yrs_married / age END AS ratio,
    lower(trim(gender)) AS g
  FROM b
)
SELECT resp_id, CASE WHEN ratio IS NOT NULL AND isfinite(ratio) THEN ratio ELSE 0.0 END AS yrs_per_age,
  rate_marriage * yrs_married AS rate_x_yrs,
  CAST(CASE WHEN g IN ('male', 'm') THEN 1 ELSE 0 END AS INTEGER) AS gender_male,
  CAST(CASE WHEN g IN ('female', 'f') THEN 1 ELSE 0 END AS INTEGER) AS gender_female,
  CAST(CASE WHEN affairs > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM x
"""
