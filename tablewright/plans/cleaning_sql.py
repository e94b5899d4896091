"""DuckDB reference queries for the cleaning jobs."""

from tablewright.plans.sql_terms import (
    FEATURES,
    IS_ORDINARY_MORTGAGE,
    INLIER_SALES,
    std_dev,
)

CLEAN_LISTINGS = f"""
WITH {INLIER_SALES},
measured AS (
    SELECT *, daysonmarket::BIGINT - min(daysonmarket) OVER () AS above_least,
        nullif(max(daysonmarket::BIGINT) OVER () - min(daysonmarket) OVER (), 0) AS span,
        max(yearbuilt::BIGINT) OVER () + 1 - yearbuilt AS reflect_yearbuilt
    FROM typical_sales
)
SELECT listing_no, log_price AS log_salescloseprice, above_least / span AS scaled_daysonmarket,
    100 * (2 * above_least >= span)::INT AS percentagescaleddays,
    ((200 * above_least + span) // (2 * span))::INT AS percent_days,
    reflect_yearbuilt, 1 / nullif(ln(reflect_yearbuilt), 0) AS adj_yearbuilt
FROM measured
"""

CLEANING_ROW_COUNTS = f"""
WITH {INLIER_SALES},
counts AS (
    SELECT (SELECT count(*) FROM listings) AS n_all,
        (SELECT count(*) FROM listings WHERE {IS_ORDINARY_MORTGAGE}) AS n_ordinary,
        (SELECT count(*) FROM ordinary_sales) AS n_sold,
        (SELECT count(*) FROM typical_sales) AS n_typical, low, high
    FROM bounds
)
SELECT 1 AS stage, 'mortgage' AS filter_name, n_all AS rows_before, n_ordinary AS rows_after,
    NULL::DOUBLE AS low_bound, NULL::DOUBLE AS high_bound FROM counts
UNION ALL SELECT 2, 'price', n_ordinary, n_sold, NULL, NULL FROM counts
UNION ALL SELECT 3, 'outlier', n_sold, n_typical, low, high FROM counts
"""

CLIP_OUTLIERS_UNTIL_STABLE = f"""
WITH RECURSIVE {FEATURES},
passes AS (
    SELECT 0 AS round_no, -1::BIGINT AS rows_before, NULL::DOUBLE AS low_bound,
        NULL::DOUBLE AS high_bound, coalesce(list(log_price), []) AS survivors
    FROM features WHERE log_price IS NOT NULL
    UNION ALL
    SELECT round_no + 1, len(survivors), mean - reach, mean + reach,
        list_filter(survivors, lambda x: coalesce(abs(x - mean) < reach, true))
    FROM (
        SELECT round_no, survivors, list_avg(survivors) AS mean,
            if(list_unique(survivors) > 1, 3 * list_stddev_samp(survivors), NULL) AS reach
        FROM passes WHERE rows_before <> len(survivors)
    )
)
SELECT round_no, rows_before, len(survivors) AS rows_after, low_bound, high_bound
FROM passes WHERE round_no > 0
"""

CITY_PRICE_OUTLIERS = f"""
WITH {FEATURES},
cities AS (
    SELECT city, count(log_price) AS n_city, avg(log_price) AS mean, {std_dev("log_price")} AS sd
    FROM features GROUP BY 1
)
SELECT listing_no, city, salescloseprice, n_city, (log_price - mean) / nullif(sd, 0) AS z_score
FROM features JOIN cities USING (city) WHERE abs(z_score) >= 3
"""

_RETAINED_COLUMNS = """
SELECT '{0}' AS table_name, column_name,
    (row_number() OVER (ORDER BY cid))::INT AS column_no, n_rows, n_filled
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {0})
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
    JOIN pragma_table_info('{0}') ON name = column_name
WHERE 5 * (n_rows - n_filled) <= 3 * n_rows
"""

DROP_SPARSE_COLUMNS = f"""
{_RETAINED_COLUMNS.format("listings")} UNION ALL {_RETAINED_COLUMNS.format("ratings_wide")}
"""

FILL_MISSING_NUMBERS = """
WITH present AS (
    SELECT listing_no, sqftbelowground, yearbuilt, nullif(
        COLUMNS('^(acres|taxes|associationfee|salescloseprice|listprice|assessedvaluation)$'), 'NaN'
    )
    FROM listings
)
SELECT listing_no, coalesce(acres, 0) AS acres, coalesce(taxes, 0) AS taxes,
    coalesce(associationfee, 0) AS associationfee, coalesce(sqftbelowground, 0) AS sqftbelowground,
    (4 - list_count([acres, taxes, associationfee, sqftbelowground]))::INT AS n_replaced,
    coalesce(salescloseprice, listprice, assessedvaluation) AS best_price, yearbuilt
FROM present
"""
