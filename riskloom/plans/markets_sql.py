"""Reference SQL (DuckDB dialect) for the price indicator jobs with fixed outputs."""

MOVING_AVERAGES_SQL = """
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bar_id) AS rn FROM price_bars)
  WHERE rn = 1 AND close IS NOT NULL
),
w AS (
  SELECT bar_id, symbol, trade_date,
    row_number() OVER s AS k,
    avg(close) OVER (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS a5,
    avg(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
    avg(close) OVER (s ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS a60
  FROM b
  WINDOW s AS (PARTITION BY symbol ORDER BY trade_date, bar_id)
)
SELECT bar_id, symbol, trade_date,
  CASE WHEN k >= 5 THEN a5 END AS ma5, CASE WHEN k >= 20 THEN a20 END AS ma20, CASE WHEN k >= 60 THEN a60 END AS ma60
FROM w
"""
