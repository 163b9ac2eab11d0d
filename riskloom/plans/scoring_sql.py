"""Reference SQL (DuckDB dialect) for score, count and yield jobs with fixed outputs."""

from riskloom.plans.lending_sql import grade_sql, loans_cte, month_sql, percent_sql, term_sql, u_sql

VALUE_COUNTS_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
g AS (SELECT purpose, count(*) AS count FROM l WHERE purpose IS NOT NULL GROUP BY purpose)
SELECT purpose, count, 100.0 * count / sum(count) OVER () AS pct,
  CAST(row_number() OVER (ORDER BY count DESC, purpose) AS INTEGER) AS rank
FROM g
"""

RISK_FREE_MONTHLY_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date
                                 ORDER BY published_at DESC, yield_3y DESC NULLS LAST, yield_5y DESC NULLS LAST) AS rn
    FROM treasury_daily)
  WHERE rn = 1
)
SELECT last_day(obs_date) AS month_end, avg(yield_3y) / 100 AS yield_3y, avg(yield_5y) / 100 AS yield_5y,
  count(*) AS n_days
FROM latest
GROUP BY last_day(obs_date)
HAVING count(yield_3y) > 0 AND count(yield_5y) > 0
"""


# Stand-in default score of a loan: 0.025 g + 0.08 u('pd').
_P = f"(0.025 * {grade_sql('grade')} + 0.08 * {u_sql('pd')})"

_STD_TARGET = ("CASE WHEN trim(loan_status) IN ('Charged Off','Default','Late (31-120 days)','Late (16-30 days)') "
               "THEN 1 WHEN trim(loan_status) IN ('Fully Paid','Current','In Grace Period') THEN 0 END")

EXPECTED_RETURN_SQL = f"""
WITH l AS ({loans_cte()}),
s AS (
  SELECT loan_id, loan_amnt, {grade_sql('grade')} AS g, {_P} AS p, {percent_sql('int_rate')} / 100 AS rate,
    {term_sql()} AS n
  FROM l WHERE {grade_sql('grade')} IS NOT NULL AND {percent_sql('int_rate')} IS NOT NULL
)
SELECT loan_id, p, (1 - p) * rate - 0.3 * p AS plain,
  CASE WHEN loan_amnt > 0 THEN (1 - least(p, 0.3)) * rate - 0.3 * least(p, 0.3) + 0.01 * ln(loan_amnt / 10000)
    + 0.005 * (g - 3) + 0.01 * (n - 36) / 36 END AS adjusted
FROM s
"""

RESCALE_PROBABILITIES_SQL = f"""
WITH l AS ({loans_cte()}),
s AS (SELECT loan_id, {_P} AS p FROM l WHERE {grade_sql('grade')} IS NOT NULL),
f AS (SELECT CASE WHEN avg(p) = 0 THEN 1.0 ELSE 0.13 / avg(p) END AS factor FROM s)
SELECT loan_id, p, least(greatest(p * factor, 0.0), 0.5) AS p_rescaled FROM s, f
"""

COMPARE_SETS_SQL = f"""
WITH l AS ({loans_cte()}),
s AS (SELECT loan_id, {_P} AS p FROM l WHERE {grade_sql('grade')} IS NOT NULL)
SELECT loan_id, CASE WHEN p < 0.15 THEN 'both' ELSE 'added' END AS membership
FROM s WHERE p < 0.2
"""

BATCH_SCORE_SQL = f"""
WITH l AS ({loans_cte()}),
s AS (SELECT loan_id, {_P} AS p FROM l WHERE {grade_sql('grade')} IS NOT NULL)
SELECT loan_id, p, CAST(CASE WHEN p >= 0.2 THEN 1 ELSE 0 END AS INTEGER) AS label, greatest(p, 1 - p) AS confidence
FROM s
"""

CLASS_WEIGHTS_SQL = f"""
WITH l AS ({loans_cte()}),
t AS (SELECT {_STD_TARGET} AS target FROM l),
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1
  FROM t WHERE target IS NOT NULL
),
s AS (
  SELECT 'balanced' AS scheme, 0 AS class, n0 AS count, n / (2.0 * n0) AS weight FROM c
  UNION ALL SELECT 'balanced', 1, n1, n / (2.0 * n1) FROM c
  UNION ALL SELECT 'boost_' || b.name, 0, n0, 1.0 FROM c, (VALUES ('1', 1.0), ('1.5', 1.5), ('2', 2.0)) b(name, x)
  UNION ALL SELECT 'boost_' || b.name, 1, n1, b.x * n0 / n1 FROM c, (VALUES ('1', 1.0), ('1.5', 1.5), ('2', 2.0)) b(name, x)
)
SELECT scheme, CAST(class AS INTEGER) AS class, count, weight FROM s
"""

TIME_SPLIT_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
m AS (SELECT loan_id, {month_sql('issue_d')} AS issue_month FROM l)
SELECT loan_id, issue_month, CASE WHEN issue_month < DATE '2017-01-01' THEN 'train' ELSE 'validation' END AS part
FROM m WHERE issue_month IS NOT NULL
"""

STRATIFIED_SPLIT_SQL = f"""
WITH l AS ({loans_cte()}),
t AS (SELECT loan_id, {_STD_TARGET} AS target, {u_sql('split')} AS u FROM l),
r AS (
  SELECT loan_id, target, row_number() OVER (PARTITION BY target ORDER BY u, loan_id) - 1 AS i,
    count(*) OVER (PARTITION BY target) AS n
  FROM t WHERE target IS NOT NULL
)
SELECT loan_id, CAST(target AS INTEGER) AS target,
  CASE WHEN i < floor(0.6 * n) THEN 'train' WHEN i < floor(0.8 * n) THEN 'validation' ELSE 'test' END AS part
FROM r
"""

SAMPLE_ROWS_SQL = f"""
WITH l AS ({loans_cte(content=True)})
SELECT loan_id, {u_sql('sample')} AS u FROM l ORDER BY u, loan_id LIMIT 1000
"""

PORTFOLIO_ROI_SQL = f"""
WITH l AS ({loans_cte()}),
s AS (
  SELECT {term_sql()} AS term_months, loan_amnt, {_P} AS p,
    (1 - {_P}) * {percent_sql('int_rate')} / 100 - 0.3 * {_P} AS ret
  FROM l WHERE {grade_sql('grade')} IS NOT NULL AND {percent_sql('int_rate')} IS NOT NULL AND loan_amnt IS NOT NULL
    AND NOT isnan(loan_amnt)
)
SELECT CAST(term_months AS INTEGER) AS term_months, count(*) AS n, sum(loan_amnt) AS invested,
  sum(loan_amnt * ret) AS profit, sum(loan_amnt * ret) / sum(loan_amnt) AS roi, avg(p) AS mean_p,
  avg(ret) / (stddev_pop(ret) + 1e-8) AS risk_scaled
FROM s GROUP BY term_months
"""
