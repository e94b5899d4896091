"""DuckDB reference queries for the exploration jobs."""

from tablewright.housing.features import NUMERIC_COLUMNS
from tablewright.plans.sql_terms import (
    FEATURES,
    SKEW_OF_X,
    draw,
    log,
    unpivot_columns,
    std_dev,
)

_TRUNCATED_COLUMN = (
    "CASE WHEN length({0}) > 20 THEN substring({0}, 1, 17) || '...' ELSE {0} END AS {0}"
)

PREVIEW_LISTINGS = f"""
SELECT listing_no, {_TRUNCATED_COLUMN.format("city")}, listprice,
    {_TRUNCATED_COLUMN.format("garagedescription")}, {_TRUNCATED_COLUMN.format("remarks")}
FROM listings ORDER BY listing_no LIMIT 20
"""

SAMPLE_LISTINGS = f"""
SELECT listing_no, city, listdate, salescloseprice, bedrooms
FROM listings WHERE {draw(42, "listing_no")} < 0.5
"""

_NON_NULL_COUNTS = """
SELECT '{0}' AS table_name, column_name, (SELECT count(*) FROM {0}) AS n_rows, n_filled
FROM (SELECT count(COLUMNS(*)) FROM {0}) UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))
"""

NULL_PROFILE = f"""
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null,
    n_null / nullif(n_rows, 0) AS null_share, 5 * n_null > 3 * n_rows AS is_sparse
FROM (
    {_NON_NULL_COUNTS.format("listings")}
    UNION ALL {_NON_NULL_COUNTS.format("walk_scores")}
    UNION ALL {_NON_NULL_COUNTS.format("median_prices")}
    UNION ALL {_NON_NULL_COUNTS.format("mortgage_reports")}
    UNION ALL {_NON_NULL_COUNTS.format("ratings")}
    UNION ALL {_NON_NULL_COUNTS.format("ratings_wide")}
)
"""

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS n_listings,
    count(*) / (SELECT count(*) FROM listings) AS share
FROM listings UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (city, assumablemortgage, schooldistrictnumber, pooldescription)
)
GROUP BY 1, 2
"""

_SUMMARY_COLUMNS = [*NUMERIC_COLUMNS, "baths_per_1000sqft"]

DESCRIBE_LISTINGS = f"""
WITH {FEATURES},
cells AS (
    SELECT column_name, x, x - avg(x) OVER (PARTITION BY column_name) AS d
    FROM ({unpivot_columns("features", _SUMMARY_COLUMNS)})
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, {std_dev("x")} AS std_dev,
    min(x) AS min_value, max(x) AS max_value, {SKEW_OF_X} AS skew
FROM unnest({_SUMMARY_COLUMNS}) AS names(column_name) LEFT JOIN cells USING (column_name)
GROUP BY 1
"""

WEEKDAY_COUNTS = f"""
WITH {FEATURES}
SELECT list_day_of_week, count(*) AS n_listings,
    if(list_day_of_week > 5, 1, 0) AS listed_on_weekend,
    if(list_day_of_week IN (1, 7), 1, 0) AS saturday_or_sunday
FROM features GROUP BY 1
"""

LISTING_HISTOGRAMS = f"""
WITH cells AS (
    SELECT column_name, x::BIGINT AS x
    FROM ({unpivot_columns("listings", ["bedrooms", "daysonmarket", "yearbuilt", "sqftaboveground"])})
    WHERE x IS NOT NULL
),
extents AS (SELECT column_name, count(*) AS n, min(x) AS low, max(x) - low AS span FROM cells
    GROUP BY 1),
counts AS (
    SELECT column_name, if(span = 0, 0, least(20 * (x - low) // nullif(span, 0), 19)) AS bin,
        count(*) AS filled
    FROM cells JOIN extents USING (column_name) GROUP BY 1, 2
),
bins AS (SELECT *, unnest(range(if(span = 0, 1, 20))) AS bin FROM extents)
SELECT column_name, bin::INT AS bin, low + bin * span / 20 AS bin_low,
    low + (bin + 1) * span / 20 AS bin_high, coalesce(filled, 0) AS n_values,
    n_values / n / nullif(span / 20, 0) AS density
FROM bins LEFT JOIN counts USING (column_name, bin)
"""

DENSITY_CURVES = f"""
WITH cells AS (
    SELECT column_name, x FROM ({unpivot_columns("listings", ["bedrooms", "listprice"])})
    WHERE x IS NOT NULL
),
curves AS (
    SELECT column_name, stddev_samp(x) * pow(count(*), -0.2) AS h,
        min(x) - 3 * h AS low, max(x) + 3 * h AS high
    FROM cells GROUP BY 1 HAVING min(x) < max(x)
),
points AS (
    SELECT *, low + point_no * (high - low) / 99 AS point_value
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM curves)
),
heights AS (
    SELECT column_name, point_no, point_value, h,
        avg(exp(-0.5 * ((point_value - x) / h) ** 2)) / sqrt(2 * pi()) AS height
    FROM points JOIN cells USING (column_name) GROUP BY 1, 2, 3, 4
)
SELECT column_name, point_no, point_value, h AS bandwidth,
    if(height < 1e-15, 0, height / h) AS density
FROM heights
"""

_SKEWED_COLUMNS = ["yearbuilt", "salescloseprice", "acres", "daysonmarket"]

SKEW_CORRECTION_REPORT = f"""
WITH cells AS (
    SELECT column_name, x, max(x) OVER (PARTITION BY column_name) AS top
    FROM unnest({_SKEWED_COLUMNS}) AS names(column_name)
    LEFT JOIN ({unpivot_columns("listings", _SKEWED_COLUMNS)}) USING (column_name)
),
treated AS (
    SELECT column_name, 'none' AS treatment, x FROM cells
    UNION ALL SELECT column_name, 'log', {log("x")} FROM cells
    UNION ALL SELECT column_name, 'reflect_inverse_log', 1 / ln(top + 1 - nullif(x, top)) FROM cells
)
SELECT column_name, treatment, count(x) AS n_values, {SKEW_OF_X} AS skew
FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name, treatment) AS d FROM treated)
GROUP BY 1, 2
"""
