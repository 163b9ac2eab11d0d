"""Reference SQL (DuckDB dialect) for the loan payment job."""

from riskloom.plans.lending_sql import loans_cte, percent_sql, term_sql

LOAN_PAYMENT_SQL = f"""
WITH l AS ({loans_cte()}),
p AS (
  SELECT loan_id, funded_amnt AS P, {percent_sql("int_rate")} / 1200 AS r, {term_sql()} AS n FROM l
  WHERE funded_amnt > 0 AND {percent_sql("int_rate")} IS NOT NULL
),
a AS (
  SELECT loan_id, P, n,
    CASE WHEN r <= 0 THEN P / n ELSE P * r * power(1 + r, n) / (power(1 + r, n) - 1) END AS payment
  FROM p
)
SELECT loan_id, payment, n * payment AS total_paid, n * payment - P AS total_interest FROM a
"""
