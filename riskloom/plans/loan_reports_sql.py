"""Reference SQL (DuckDB dialect) for the reports on the loan book."""

LOAN_SEGMENT_RISK_SQL = r"""
WITH loans AS (
  SELECT DISTINCT trim(id) AS id, CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS income,
    coalesce(trim(purpose), '') AS purpose, trim(loan_status) AS status,
    try_cast(regexp_replace(int_rate, '[\s%]', '', 'g') AS DOUBLE) AS rate,
    CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS amount
  FROM loan_book WHERE regexp_full_match(trim(id), '[0-9]+')
), labelled AS (
  SELECT *, CASE WHEN income <= 0 THEN NULL WHEN income <= 30000 THEN 'Low' WHEN income <= 60000 THEN 'Medium'
      WHEN income <= 100000 THEN 'High' WHEN income > 100000 THEN 'Very High' END AS income_band,
    CASE WHEN purpose IN ('home_improvement', 'major_purchase', 'car', 'house', 'renewable_energy', 'educational') THEN 1
      WHEN purpose = 'small_business' THEN 3 ELSE 2 END AS purpose_risk,
    CASE WHEN status IN ('Charged Off', 'Default', 'Late (31-120 days)', 'Late (16-30 days)') THEN 1
      WHEN status IN ('Fully Paid', 'Current', 'In Grace Period') THEN 0 END AS target
  FROM loans
)
SELECT income_band, purpose_risk, count(*) AS loans, sum(target)::BIGINT AS defaults, avg(target) AS default_rate,
  avg(CASE WHEN NOT isnan(rate) THEN rate END) AS mean_int_rate, sum(amount) AS funded
FROM labelled WHERE target IS NOT NULL GROUP BY ALL
"""
