"""Reference SQL (DuckDB dialect) for the loan cleaning and feature jobs."""

from riskloom.plans.lending_sql import ALL_OTHERS_NULL, grade_sql, loans_cte, month_sql, percent_sql, term_sql

_STRINGS = [
    "term", "int_rate", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status",
    "issue_d", "loan_status", "pymnt_plan", "desc", "purpose", "title", "zip_code", "addr_state", "earliest_cr_line",
    "revol_util", "initial_list_status", "last_pymnt_d", "application_type", "hardship_flag",
]


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


LOAN_ROW_SCREEN_SQL = f"""
WITH flagged AS (
  SELECT id,
    NOT COALESCE(regexp_full_match(trim(id), '[0-9]+'), false) AS footer,
    {ALL_OTHERS_NULL} AS empty,
    ({' OR '.join(f"COALESCE(trim(\"{c}\") = '', false)" for c in _STRINGS)}) AS blank
  FROM loan_book
)
SELECT id, count(*) AS n_rows, bool_or(footer) AS footer, bool_and(empty) AS empty, bool_or(blank) AS blank_text,
  NOT bool_or(footer) AND NOT bool_and(empty) AS keep,
  NOT bool_or(footer) AND NOT bool_and(empty) AND NOT bool_or(blank) AS keep_strict
FROM flagged GROUP BY id
"""

LOAN_BOOK_CLEAN_SQL = f"""
WITH l AS ({loans_cte(content=True)})
SELECT loan_id, {_nan("loan_amnt")} AS loan_amnt, {_nan("funded_amnt")} AS funded_amnt,
  {_nan("installment")} AS installment, {percent_sql("int_rate")} AS int_rate, {percent_sql("revol_util")} AS revol_util,
  {term_sql()} AS term_months, {month_sql("issue_d")} AS issue_month,
  {month_sql("earliest_cr_line")} AS earliest_cr_line_month,
  CASE WHEN dti >= 999 THEN NULL ELSE {_nan("dti")} END AS dti, {_nan("annual_inc")} AS annual_inc,
  NULLIF(trim(grade), '') AS grade, NULLIF(trim(sub_grade), '') AS sub_grade,
  NULLIF(trim(loan_status), '') AS loan_status, NULLIF(trim(purpose), '') AS purpose,
  NULLIF(trim(addr_state), '') AS addr_state
FROM l
"""

_STD_TARGET = ("CASE WHEN trim(loan_status) IN ('Charged Off','Default','Late (31-120 days)','Late (16-30 days)') "
               "THEN 1 WHEN trim(loan_status) IN ('Fully Paid','Current','In Grace Period') THEN 0 END")

LOAN_TARGET_LABELS_SQL = f"""
WITH l AS ({loans_cte(content=True)})
SELECT loan_id, loan_status, {_STD_TARGET} AS target,
  CASE WHEN trim(loan_status) = 'Charged Off' THEN 1 WHEN trim(loan_status) = 'Fully Paid' THEN 0 END
    AS target_terminal
FROM l
"""

LOAN_CALENDAR_HISTORY_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
d AS (SELECT loan_id, {month_sql("issue_d")} AS i, {month_sql("earliest_cr_line")} AS f FROM l),
h AS (SELECT *, CASE WHEN i IS NULL OR f IS NULL THEN 0.0 ELSE date_diff('day', f, i) / 30.44 END AS hm FROM d)
SELECT loan_id, CAST(year(i) AS INTEGER) AS issue_year, CAST(month(i) AS INTEGER) AS issue_month,
  CAST(quarter(i) AS INTEGER) AS issue_quarter,
  CASE WHEN month(i) IN (12, 1, 2) THEN 'Winter' WHEN month(i) IN (3, 4, 5) THEN 'Spring'
       WHEN month(i) IN (6, 7, 8) THEN 'Summer' WHEN month(i) IN (9, 10, 11) THEN 'Autumn' END AS season,
  CASE WHEN i IS NOT NULL THEN year(i) IN (2008, 2009, 2020) END AS recession,
  hm AS history_months, hm / 12 AS history_years,
  CASE WHEN hm / 12 > 0 AND hm / 12 <= 2 THEN 1 WHEN hm / 12 > 2 AND hm / 12 <= 5 THEN 2
       WHEN hm / 12 > 5 AND hm / 12 <= 10 THEN 3 WHEN hm / 12 > 10 AND hm / 12 <= 50 THEN 4 END AS history_bin
FROM h
"""

LOAN_CONTRACT_RETURNS_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
d AS (SELECT loan_id, {term_sql()} * installment AS tp, funded_amnt, {term_sql()} AS n FROM l)
SELECT loan_id, CAST(tp AS DOUBLE) AS total_payment, CAST(tp - funded_amnt AS DOUBLE) AS total_interest,
  CASE WHEN funded_amnt = 0 OR funded_amnt IS NULL THEN NULL
       ELSE (tp - funded_amnt) / funded_amnt / (n / 12.0) END AS simple_annual_return
FROM d
"""

LOAN_FICO_FEATURES_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
d AS (SELECT loan_id, (fico_range_low + fico_range_high) / 2 AS a,
        (last_fico_range_low + last_fico_range_high) / 2 AS la FROM l)
SELECT loan_id, a AS fico_avg, la AS last_fico_avg, la - a AS fico_change, (la - a) / (a + 1e-8) AS fico_change_rate,
  CAST(CASE WHEN a = 300 THEN 300 WHEN a > 300 AND a <= 850 THEN 300 + 50 * (ceil((a - 300) / 50) - 1) END
       AS INTEGER) AS fico_band,
  CASE WHEN a >= 0 AND a <= 580 THEN 1 WHEN a > 580 AND a <= 670 THEN 2 WHEN a > 670 AND a <= 740 THEN 3
       WHEN a > 740 AND a <= 800 THEN 4 WHEN a > 800 AND a <= 850 THEN 5 WHEN a > 850 THEN 6 END AS fico_category
FROM d
"""

LOAN_FILL_CONSTANTS_SQL = f"""
WITH l AS ({loans_cte(content=True)})
SELECT loan_id, COALESCE(mths_since_last_delinq, 999) AS mths_since_last_delinq,
  COALESCE(mths_since_last_record, 999) AS mths_since_last_record, COALESCE(il_util, 0) AS il_util,
  COALESCE(all_util, 0) AS all_util, COALESCE(bc_util, 0) AS bc_util, COALESCE(num_tl_30dpd, 0) AS num_tl_30dpd,
  COALESCE(num_tl_120dpd_2m, 0) AS num_tl_120dpd_2m, COALESCE(annual_inc_joint, 0) AS annual_inc_joint,
  COALESCE(dti_joint, 0) AS dti_joint, COALESCE(hardship_flag, 'None') AS hardship_flag
FROM l
"""

LOAN_IMPUTE_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
p AS (SELECT loan_id, {_nan("annual_inc")} AS annual_inc, CASE WHEN dti >= 999 THEN NULL ELSE {_nan("dti")} END AS dti,
        {_nan("bc_util")} AS bc_util, {_nan("mths_since_last_delinq")} AS mths_since_last_delinq,
        CASE WHEN trim(emp_length) <> '' THEN emp_length END AS emp_length,
        CASE WHEN trim(home_ownership) <> '' THEN home_ownership END AS home_ownership FROM l),
m AS (SELECT quantile_cont(annual_inc, 0.5) AS ai, quantile_cont(dti, 0.5) AS dt, quantile_cont(bc_util, 0.5) AS bc,
        quantile_cont(mths_since_last_delinq, 0.5) AS ms FROM p),
e AS (SELECT emp_length AS v FROM p WHERE emp_length IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
h AS (SELECT home_ownership AS v FROM p WHERE home_ownership IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT loan_id, COALESCE(p.annual_inc, m.ai) AS annual_inc, COALESCE(p.dti, m.dt) AS dti,
  COALESCE(p.bc_util, m.bc) AS bc_util, COALESCE(p.mths_since_last_delinq, m.ms) AS mths_since_last_delinq,
  COALESCE(p.emp_length, (SELECT v FROM e), 'Unknown') AS emp_length,
  COALESCE(p.home_ownership, (SELECT v FROM h), 'Unknown') AS home_ownership
FROM p CROSS JOIN m
"""

LOAN_DOMAIN_REPAIR_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
p AS (SELECT loan_id, {_nan("dti")} AS dti, {percent_sql("revol_util")} AS ru, {_nan("annual_inc")} AS ai FROM l),
s AS (SELECT quantile_cont(dti, 0.5) FILTER (WHERE dti < 999) AS dm,
        quantile_cont(ai, 0.25) AS q1, quantile_cont(ai, 0.75) AS q3 FROM p)
SELECT loan_id, CASE WHEN dti >= 999 THEN dm ELSE dti END AS dti,
  CASE WHEN ru < 0 THEN 0.0 WHEN ru > 100 THEN 100.0 ELSE ru END AS revol_util,
  CASE WHEN ai < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
       WHEN ai > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE ai END AS annual_inc
FROM p CROSS JOIN s
"""

LOAN_OUTLIER_TREATMENT_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
p AS (SELECT loan_id, {_nan("revol_bal")} AS rb, {_nan("installment")} AS ins FROM l),
s AS (SELECT
  quantile_cont(rb, 0.25) - 1.5 * (quantile_cont(rb, 0.75) - quantile_cont(rb, 0.25)) AS rb_lo,
  quantile_cont(rb, 0.75) + 1.5 * (quantile_cont(rb, 0.75) - quantile_cont(rb, 0.25)) AS rb_hi,
  quantile_cont(ins, 0.25) - 1.5 * (quantile_cont(ins, 0.75) - quantile_cont(ins, 0.25)) AS in_lo,
  quantile_cont(ins, 0.75) + 1.5 * (quantile_cont(ins, 0.75) - quantile_cont(ins, 0.25)) AS in_hi,
  avg(rb) - 3 * stddev_samp(rb) AS rb_slo, avg(rb) + 3 * stddev_samp(rb) AS rb_shi,
  avg(ins) - 3 * stddev_samp(ins) AS in_slo, avg(ins) + 3 * stddev_samp(ins) AS in_shi,
  quantile_cont(rb, 0.5) AS rb_med, quantile_cont(ins, 0.5) AS in_med FROM p)
SELECT loan_id,
  CASE WHEN rb IS NOT NULL THEN least(greatest(rb, rb_lo), rb_hi) END AS revol_bal_clip, CASE WHEN ins IS NOT NULL THEN least(greatest(ins, in_lo), in_hi) END AS installment_clip,
  CASE WHEN rb < rb_lo OR rb > rb_hi THEN rb_med ELSE rb END AS revol_bal_replace,
  CASE WHEN ins < in_lo OR ins > in_hi THEN in_med ELSE ins END AS installment_replace,
  COALESCE(rb BETWEEN rb_lo AND rb_hi AND ins BETWEEN in_lo AND in_hi, false) AS keep_remove,
  CASE WHEN rb IS NOT NULL THEN least(greatest(rb, rb_slo), rb_shi) END AS revol_bal_clip_sd, CASE WHEN ins IS NOT NULL THEN least(greatest(ins, in_slo), in_shi) END AS installment_clip_sd,
  COALESCE(rb BETWEEN rb_slo AND rb_shi AND ins BETWEEN in_slo AND in_shi, false) AS keep_remove_sd
FROM p CROSS JOIN s
"""

LOAN_RATIO_FEATURES_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
p AS (SELECT loan_id, loan_amnt, installment, {_nan("annual_inc")} AS inc, dti,
        COALESCE({grade_sql()}, 4) AS gs, {percent_sql("int_rate")} AS rate, {term_sql()} AS n FROM l)
SELECT loan_id,
  CASE WHEN inc <= 0 THEN 0.0 ELSE loan_amnt / (inc + 1e-8) END AS loan_to_income,
  CASE WHEN inc <= 0 THEN 0.0 ELSE 12 * installment / (inc + 1e-8) END AS payment_to_income,
  dti / 100 AS dti_ratio, CAST(gs AS INTEGER) AS grade_score, rate - 0.5 * gs AS expected_return_rate,
  (rate - 0.5 * gs) / gs AS return_per_risk,
  CASE WHEN n <= 36 THEN 1 WHEN n <= 60 THEN 2 ELSE 3 END AS term_bin
FROM p
"""

LOAN_RISK_FLAGS_SQL = f"""
WITH l AS ({loans_cte(content=True)})
SELECT loan_id,
  COALESCE(delinq_2yrs, 0) + 2 * COALESCE(num_tl_30dpd, 0) + 3 * COALESCE(num_tl_120dpd_2m, 0) AS delinquency_score,
  CASE WHEN delinq_2yrs = 0 THEN 'none' WHEN delinq_2yrs <= 2 THEN 'low' WHEN delinq_2yrs <= 4 THEN 'medium'
       WHEN delinq_2yrs >= 5 THEN 'high' END AS delinq_label,
  CASE WHEN {percent_sql("revol_util")} > 80 THEN 3 WHEN {percent_sql("revol_util")} > 60 THEN 2
       WHEN {percent_sql("revol_util")} > 40 THEN 1 WHEN {percent_sql("revol_util")} IS NOT NULL THEN 0 END AS util_risk,
  open_acc / (total_acc + 1e-8) AS account_ratio,
  last_fico_range_low > fico_range_low AS fico_up, last_fico_range_low < fico_range_low AS fico_down,
  COALESCE(application_type = 'Joint App', false) AS joint, COALESCE(hardship_flag = 'Y', false) AS hardship,
  emp_length IS NULL AS tenure_missing
FROM l
"""


def _log(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE ln(1 + greatest({c}, 0)) END"


LOAN_LOG_INTERACTIONS_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
p AS (SELECT loan_id, {_nan("annual_inc")} AS ai, {_nan("revol_bal")} AS rb, {_nan("loan_amnt")} AS la,
        {percent_sql("int_rate")} AS rate, {term_sql()} AS n,
        ({_nan("fico_range_low")} + {_nan("fico_range_high")}) / 2 AS mid, {_nan("delinq_2yrs")} AS d2 FROM l)
SELECT loan_id, {_log("ai")} AS annual_inc_log, {_log("rb")} AS revol_bal_log, {_log("la")} AS loan_amnt_log,
  rate * n AS rate_x_term, mid * {_log("ai")} AS fico_x_income, d2 * mid AS delinq_x_fico
FROM p
"""

LOAN_ORDINAL_ENCODE_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
sg AS (SELECT g || CAST(i AS VARCHAR) AS s, (list_position(['A','B','C','D','E','F','G'], g) - 1) * 5 + i - 1 AS code
       FROM (SELECT unnest(['A','B','C','D','E','F','G']) AS g) CROSS JOIN range(1, 6) t(i))
SELECT loan_id, CAST(COALESCE(sg.code, -1) AS INTEGER) AS sub_grade_code,
  CAST(COALESCE({grade_sql("trim(grade)")}, 0) AS INTEGER) AS grade_code,
  CASE WHEN trim(emp_length) = '< 1 year' THEN 0.5 WHEN trim(emp_length) = '10+ years' THEN 10.0
       WHEN regexp_full_match(trim(emp_length), '[1-9] years?') THEN CAST(substr(trim(emp_length), 1, 1) AS DOUBLE)
       ELSE 0.0 END AS emp_years,
  CASE WHEN trim(home_ownership) IN ('NONE', 'ANY') THEN 'OTHER' ELSE trim(home_ownership) END
    AS home_ownership_merged
FROM l LEFT JOIN sg ON sg.s = trim(l.sub_grade)
"""

COLLAPSE_RARE_PURPOSE_SQL = f"""
WITH l AS ({loans_cte(content=True)}),
p AS (SELECT loan_id, trim(purpose) AS v FROM l),
c AS (SELECT v, count(*) AS n FROM p WHERE v IS NOT NULL GROUP BY v),
r AS (SELECT v, row_number() OVER (ORDER BY n DESC, v) AS rk,
        sum(n) OVER (ORDER BY n DESC, v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1.0
          / (SELECT count(*) FROM p) AS share FROM c),
k AS (SELECT v FROM r WHERE share <= 0.99 OR rk <= 20)
SELECT loan_id, CASE WHEN k.v IS NOT NULL THEN p.v ELSE 'OTHER' END AS purpose_group
FROM p LEFT JOIN k ON p.v = k.v
"""
