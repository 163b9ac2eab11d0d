"""Reference SQL (DuckDB dialect) for the hotel booking reports with fixed outputs."""

# English month names, January first.
MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"

_DISTINCT = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id) AS rn FROM hotel_bookings) WHERE rn = 1"

HOTEL_MONTHLY_REPORT_SQL = f"""
WITH b AS ({_DISTINCT}),
m AS (
  SELECT *, NULLIF(list_position({MONTHS}, lower(trim(arrival_date_month))), 0) AS mon FROM b
),
d AS (
  SELECT is_canceled,
    CASE WHEN mon IS NOT NULL AND arrival_date_year IS NOT NULL AND arrival_date_day_of_month >= 1
          AND arrival_date_day_of_month <= day(last_day(make_date(CAST(arrival_date_year AS INTEGER), mon, 1)))
      THEN last_day(make_date(CAST(arrival_date_year AS INTEGER), mon, 1)) END AS month_end
  FROM m
),
g AS (
  SELECT month_end, count(*) AS bookings, count(*) FILTER (WHERE is_canceled = 1) AS cancellations
  FROM d WHERE month_end IS NOT NULL GROUP BY month_end
),
cal AS (
  SELECT last_day(CAST(s AS DATE)) AS month_end
  FROM (SELECT min(month_end) AS lo, max(month_end) AS hi FROM g),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS t(s)
)
SELECT cal.month_end, COALESCE(bookings, 0) AS bookings, COALESCE(cancellations, 0) AS cancellations,
  CASE WHEN COALESCE(bookings, 0) = 0 THEN NULL ELSE cancellations / bookings END AS cancel_rate
FROM cal LEFT JOIN g USING (month_end)
"""

RATE_BY_CATEGORY_SQL = f"""
WITH b AS ({_DISTINCT}),
g AS (
  SELECT market_segment, count(*) AS count, count(*) FILTER (WHERE is_canceled = 1) AS positives
  FROM b WHERE market_segment IS NOT NULL GROUP BY market_segment
)
SELECT market_segment, count, positives, positives / count AS rate,
  CAST(row_number() OVER (ORDER BY positives / count DESC, market_segment) AS INTEGER) AS rank
FROM g
"""

CLASS_BALANCE_SQL = f"""
WITH b AS ({_DISTINCT}),
g AS (
  SELECT 'all' AS grp, count(*) FILTER (WHERE is_canceled = 0) AS negatives,
    count(*) FILTER (WHERE is_canceled = 1) AS positives FROM b
  UNION ALL
  SELECT hotel, count(*) FILTER (WHERE is_canceled = 0), count(*) FILTER (WHERE is_canceled = 1)
  FROM b GROUP BY hotel
),
r AS (
  SELECT *, positives / (negatives + positives) AS positive_rate,
    CASE WHEN positives = 0 THEN NULL ELSE negatives / positives END AS ratio FROM g
)
SELECT grp, negatives, positives, positive_rate, ratio,
  CASE WHEN ratio IS NULL THEN NULL WHEN ratio > 10 THEN 'severe' WHEN ratio > 5 THEN 'high'
       WHEN ratio > 2 THEN 'moderate' ELSE 'balanced' END AS severity
FROM r
"""


# Right-closed bins with the lowest edge included: lead time capped at 365, nights capped at 14.
LEAD_EDGES = [0, 7, 14, 30, 60, 90, 180, 365]
NIGHT_EDGES = [0, 1, 2, 3, 5, 7, 10, 14]


def _bin_case(x: str, edges: list[int]) -> str:
    parts = [f"WHEN {x} >= {edges[0]} AND {x} <= {edges[1]} THEN 1"]
    parts += [f"WHEN {x} > {edges[i - 1]} AND {x} <= {edges[i]} THEN {i}" for i in range(2, len(edges))]
    return "CASE " + " ".join(parts) + " END"


def _edges(edges: list[int]) -> str:
    return "(VALUES " + ", ".join(f"({i}, {float(edges[i - 1])}, {float(edges[i])})" for i in range(1, len(edges))) + ")"


MEAN_BY_BIN_SQL = f"""
WITH b AS ({_DISTINCT}),
x AS (
  SELECT is_canceled, least(lead_time, 365) AS lt,
    least(stays_in_weekend_nights + stays_in_week_nights, 14) AS nt FROM b
),
binned AS (
  SELECT 'lead_time' AS variable, {_bin_case("lt", LEAD_EDGES)} AS bin, is_canceled FROM x
  UNION ALL
  SELECT 'nights', {_bin_case("nt", NIGHT_EDGES)}, is_canceled FROM x
),
edges AS (
  SELECT 'lead_time' AS variable, * FROM {_edges(LEAD_EDGES)} e(bin, lower, upper)
  UNION ALL
  SELECT 'nights', * FROM {_edges(NIGHT_EDGES)} e(bin, lower, upper)
)
SELECT g.variable, CAST(g.bin AS INTEGER) AS bin, e.lower, e.upper, g.n, g.cancel_rate
FROM (SELECT variable, bin, count(*) AS n, avg(is_canceled) AS cancel_rate FROM binned WHERE bin IS NOT NULL
      GROUP BY variable, bin) g
JOIN edges e ON e.variable = g.variable AND e.bin = g.bin
"""

HISTOGRAM_SQL = f"""
WITH b AS ({_DISTINCT}),
v AS (SELECT adr FROM b WHERE adr IS NOT NULL),
s AS (SELECT quantile_cont(adr, 0.99) AS cap, min(adr) AS lo FROM v),
c AS (
  SELECT CAST(CASE WHEN s.cap = s.lo THEN 1
                   ELSE least(floor((least(v.adr, s.cap) - s.lo) / ((s.cap - s.lo) / 30)) + 1, 30) END AS INTEGER) AS bin
  FROM v, s
),
counts AS (SELECT bin, count(*) AS n FROM c GROUP BY bin)
SELECT CAST(k AS INTEGER) AS bin, s.lo + (k - 1) * (s.cap - s.lo) / 30 AS lower, s.lo + k * (s.cap - s.lo) / 30 AS upper,
  COALESCE(counts.n, 0) AS count
FROM range(1, 31) r(k) CROSS JOIN s LEFT JOIN counts ON counts.bin = r.k
"""

PIVOT_TABLE_SQL = f"""
WITH b AS ({_DISTINCT}),
m AS (
  SELECT hotel, adr, NULLIF(list_position(['January','February','March','April','May','June','July','August',
                                            'September','October','November','December'], trim(arrival_date_month)), 0) AS mon
  FROM b WHERE is_canceled = 0 AND adr IS NOT NULL
)
SELECT CAST(mon AS INTEGER) AS month_number, avg(adr) FILTER (WHERE hotel = 'City Hotel') AS city,
  avg(adr) FILTER (WHERE hotel = 'Resort Hotel') AS resort
FROM m WHERE mon IS NOT NULL GROUP BY mon
"""
