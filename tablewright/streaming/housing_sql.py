"""DuckDB reference queries for the final output of the housing streaming jobs."""

from tablewright.plans.sql_terms import (
    GARAGE_TYPE,
    MORTGAGE_REPORTS,
    WALK_LOCATIONS,
    day,
    finite_or_null,
    safe_divide,
    rounded,
    unpivot_columns,
)

STREAM_LISTING_FEATURES = f"""
WITH {WALK_LOCATIONS}
SELECT update_id, listing_no, sqftbelowground::BIGINT + sqftaboveground AS total_sqft,
    {safe_divide("taxes", "listprice")} AS tax_to_list, {GARAGE_TYPE} AS has_attached_garage,
    {finite_or_null("m.medianhomevalue")} AS medianhomevalue, max(walkscore) AS walkscore
FROM listing_updates AS u
LEFT JOIN median_prices AS m ON m.city = u.city AND price_year = year({day("listdate")}) - 1
LEFT JOIN walks AS w
    ON w.latitude = {rounded("u.latitude")} AND w.longitude = {rounded("u.longitude")}
WHERE NOT withdrawn GROUP BY ALL
"""

_PROFILED_COLUMNS = ["listprice", "acres", "sqftaboveground", "daysonmarket"]

STREAM_FEED_PROFILE = f"""
WITH updates AS (SELECT DISTINCT ON (update_id) * FROM listing_updates),
ranges AS (
    SELECT column_name, min(x) AS low, max(x) AS high
    FROM ({unpivot_columns("listings", _PROFILED_COLUMNS)}) GROUP BY 1
)
SELECT changed_at::DATE AS change_day, column_name, count(*) AS n_updates,
    count(*) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value,
    count(*) FILTER (x < low OR x > high) AS n_outside
FROM ({unpivot_columns("updates", _PROFILED_COLUMNS)}) LEFT JOIN ranges USING (column_name) GROUP BY 1, 2
"""

STREAM_LENDER_GAPS = f"""
WITH {MORTGAGE_REPORTS},
gaps AS (
    SELECT lender_id,
        report_day - lag(report_day) OVER (PARTITION BY lender_id ORDER BY report_day) AS gap
    FROM reports WHERE lender_id IS NOT NULL AND report_day IS NOT NULL
)
SELECT lender_id, gap::INT AS gap_days, count(*) AS n_gaps FROM gaps WHERE gap >= 0 GROUP BY 1, 2
"""
