"""DuckDB reference queries for the mortgage jobs."""

from tablewright.plans.sql_terms import FEATURES, MORTGAGE_REPORTS

MORTGAGE_REPORT_GAPS = f"""
WITH {MORTGAGE_REPORTS}
SELECT report_id, report_day,
    lag(report_day) OVER (PARTITION BY report_day IS NULL ORDER BY report_day, report_id)
        AS previous_day,
    (report_day - previous_day)::INT AS days_between_report
FROM reports
"""

LENDER_RATE_LAGS = f"""
WITH {MORTGAGE_REPORTS}
SELECT *, lag(rate) OVER series AS rate_lag_1, lag(rate, 4) OVER series AS rate_lag_4,
    (report_day - lag(report_day) OVER series)::INT AS days_between_report
FROM reports WHERE lender_id IS NOT NULL AND report_day IS NOT NULL
WINDOW series AS (PARTITION BY lender_id ORDER BY report_day, report_id)
"""

PIVOT_LENDER_RATES = f"""
WITH {MORTGAGE_REPORTS}
SELECT lender_id, year(report_day)::INT AS report_year,
    first(rate ORDER BY report_day, report_id) FILTER (quarter(report_day) = 1) AS q1,
    first(rate ORDER BY report_day, report_id) FILTER (quarter(report_day) = 2) AS q2,
    first(rate ORDER BY report_day, report_id) FILTER (quarter(report_day) = 3) AS q3,
    first(rate ORDER BY report_day, report_id) FILTER (quarter(report_day) = 4) AS q4
FROM reports WHERE lender_id IS NOT NULL AND report_day IS NOT NULL AND rate IS NOT NULL
GROUP BY 1, 2
"""

LISTING_MARKET_RATES = f"""
WITH {MORTGAGE_REPORTS}, {FEATURES},
days AS (SELECT DISTINCT unnest([list_date, list_date - 7]) AS day FROM features),
standing AS (
    SELECT day, rate FROM days JOIN reports ON report_day BETWEEN day - 28 AND day - 1
    WHERE lender_id IS NOT NULL AND rate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, lender_id ORDER BY report_day DESC, report_id DESC)
),
market AS (SELECT day, count(*) AS n, avg(rate) AS mean, min(rate) AS low FROM standing GROUP BY 1)
SELECT listing_no, list_date, coalesce(now.n, 0) AS n_lenders, now.mean AS market_rate,
    now.low AS lowest_rate, earlier.mean AS week_before_rate
FROM features LEFT JOIN market AS now ON now.day = list_date
LEFT JOIN market AS earlier ON earlier.day = list_date - 7
"""
