"""Reference SQL (DuckDB dialect) for the loan-book jobs.

Each constant states, in plain SQL over the raw tables, what the job of the
same name returns.  They are written the obvious way (for example, a sweep
joins every cutoff to every loan) so they can check the distributed plans.
"""

# u(tag) over the trimmed loan id: first 8 hex digits of md5('42:<tag>:<id>') / 2^32.
def u_sql(tag: str, key: str = "k") -> str:
    return f"((('0x' || substr(md5('42:{tag}:' || {key}), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0)"


GRADE_LIST = "['A','B','C','D','E','F','G']"
MONTH_LIST = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def grade_sql(col: str = "grade") -> str:
    return f"NULLIF(list_position({GRADE_LIST}, {col}), 0)"


def percent_sql(col: str) -> str:
    cleaned = f"regexp_replace({col}, '[\\s%]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({cleaned} AS DOUBLE) END")


def term_sql(col: str = "term") -> str:
    return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({col}, '([0-9]+)', 1), '') AS INTEGER), 36)"


def month_sql(col: str) -> str:
    mon = f"NULLIF(list_position({MONTH_LIST}, lower(substr({col}, 1, 3))), 0)"
    return (f"CASE WHEN regexp_full_match({col}, '[A-Za-z]{{3}}-[0-9]{{4}}') AND {mon} IS NOT NULL "
            f"THEN make_date(CAST(substr({col}, 5, 4) AS INTEGER), {mon}, 1) END")


# Columns of the raw loan export other than id.
LOAN_BOOK_OTHER_COLUMNS = [
    "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade", "sub_grade", "emp_title",
    "emp_length", "home_ownership", "annual_inc", "verification_status", "issue_d", "loan_status", "pymnt_plan",
    "desc", "purpose", "title", "zip_code", "addr_state", "dti", "delinq_2yrs", "earliest_cr_line", "fico_range_low",
    "fico_range_high", "inq_last_6mths", "mths_since_last_delinq", "mths_since_last_record", "open_acc", "pub_rec",
    "revol_bal", "revol_util", "total_acc", "initial_list_status", "out_prncp", "total_pymnt", "total_rec_prncp",
    "recoveries", "last_pymnt_d", "last_pymnt_amnt", "last_fico_range_high", "last_fico_range_low",
    "application_type", "annual_inc_joint", "dti_joint", "il_util", "all_util", "bc_util", "num_tl_30dpd",
    "num_tl_120dpd_2m", "hardship_flag",
]

ALL_OTHERS_NULL = "(" + " AND ".join(f'"{c}" IS NULL' for c in LOAN_BOOK_OTHER_COLUMNS) + ")"


def loans_cte(cols: str = "*", content: bool = False) -> str:
    """One row per all-digit trimmed id; ``content`` also needs a non-null column besides id."""
    cond = "regexp_full_match(trim(id), '[0-9]+')"
    if content:
        cond += f" AND NOT {ALL_OTHERS_NULL}"
    return (f"SELECT DISTINCT ON (trim(id)) trim(id) AS k, CAST(trim(id) AS BIGINT) AS loan_id, {cols} "
            f"FROM loan_book WHERE {cond}")


FILLED_YIELDS_CTES = """
latest AS (
  SELECT obs_date, yield_3y, yield_5y FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date
      ORDER BY published_at DESC, yield_3y DESC NULLS LAST, yield_5y DESC NULLS LAST) AS rn
    FROM treasury_daily) WHERE rn = 1
),
monthly AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS ms, avg(yield_3y) / 100 AS y3, avg(yield_5y) / 100 AS y5
  FROM latest GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS DATE) AS ms FROM monthly
),
filled AS (
  SELECT cal.ms,
    COALESCE(last_value(y3 IGNORE NULLS) OVER (ORDER BY cal.ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(y3 IGNORE NULLS) OVER (ORDER BY cal.ms ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
             0.03) AS y3,
    COALESCE(last_value(y5 IGNORE NULLS) OVER (ORDER BY cal.ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(y5 IGNORE NULLS) OVER (ORDER BY cal.ms ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
             0.03) AS y5
  FROM cal LEFT JOIN monthly USING (ms)
),
fbounds AS (SELECT min(ms) AS lo, max(ms) AS hi FROM filled)
"""

PRICED_CTES = f"""
raw AS ({loans_cte("grade, int_rate, term, issue_d, funded_amnt")}),
typed AS (
  SELECT k, loan_id, grade, funded_amnt, {grade_sql()} AS g, {percent_sql("int_rate")} AS int_rate,
         {term_sql()} AS term_months, {month_sql("issue_d")} AS issue_month
  FROM raw
),
scored AS (
  SELECT *, 0.025 * g + 0.08 * {u_sql("pd")} AS p FROM typed
  WHERE g IS NOT NULL AND issue_month IS NOT NULL AND int_rate IS NOT NULL
),
{FILLED_YIELDS_CTES.strip()},
priced AS (
  SELECT s.*, (1 - p) * int_rate / 100 - 0.3 * p AS ret,
         CASE WHEN term_months <= 36 THEN f.y3 ELSE f.y5 END AS rf
  FROM scored s CROSS JOIN fbounds b
  LEFT JOIN filled f ON f.ms = greatest(least(s.issue_month, b.hi), b.lo)
)
"""

SHARPE_CUTOFF_SEARCH_SQL = f"""
WITH {PRICED_CTES.strip()},
grid AS (SELECT i / 100.0 AS cutoff FROM range(5, 95) t(i)),
swept AS (
  SELECT g.cutoff, count(p.k) AS n_loans, avg(p.ret) AS mean_return, stddev_pop(p.ret) AS sd_return,
         avg(p.rf) AS mean_rf
  FROM grid g LEFT JOIN priced p ON p.p < g.cutoff
  GROUP BY g.cutoff
),
rated AS (
  SELECT cutoff, n_loans, mean_return, sd_return,
    CASE WHEN n_loans <= 10 THEN NULL WHEN sd_return < 1e-6 THEN 0.0
         ELSE (mean_return - mean_rf) / sd_return END AS sharpe
  FROM swept
)
SELECT cutoff, n_loans, mean_return, sd_return, sharpe,
  COALESCE(sharpe IS NOT NULL AND row_number() OVER (ORDER BY sharpe DESC NULLS LAST, cutoff) = 1, false) AS best
FROM rated
"""
