"""DuckDB reference queries for the ordering recipes."""

from tablewright.plans.mortgages_sql import LENDER_RATE_LAGS
from tablewright.plans.rating_data_sql import TOP_RATED_PER_USER
from tablewright.plans.sql_terms import MOST_ACTIVE_USER

LAG_COLUMN = """
SELECT *, lag(listprice) OVER (PARTITION BY listing_no ORDER BY changed_at, update_id)
    AS previous_listprice
FROM (SELECT DISTINCT update_id, listing_no, changed_at, listprice FROM listing_updates)
"""

REPORT_GAPS = f"""
SELECT days_between_report AS gap_days, count(*) AS n_reports
FROM ({LENDER_RATE_LAGS}) WHERE gap_days IS NOT NULL GROUP BY 1
"""

ASSIGN_DENSE_IDS = """
SELECT user_name, (row_number() OVER (ORDER BY user_name) - 1)::INT AS userid FROM ratings_wide
"""

TOP_RATED = f"SELECT * EXCLUDE title FROM ({TOP_RATED_PER_USER}) WHERE userid = {MOST_ACTIVE_USER}"

PREVIEW = """
SELECT line_id, if(length(raw_line) > 50, substring(raw_line, 1, 47) || '...', raw_line) AS raw_line
FROM rating_lines ORDER BY line_id DESC LIMIT 100
"""
