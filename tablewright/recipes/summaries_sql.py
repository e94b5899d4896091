"""DuckDB reference queries for the summary recipes."""

from tablewright.housing.features import NUMERIC_COLUMNS
from tablewright.plans.sql_terms import (
    FEATURES,
    MATRIX_CELLS,
    MORTGAGE_REPORTS,
    SKEW_OF_X,
    correlation,
    finite_or_null,
    std_dev,
)
from tablewright.sources.tables import SCHEMAS

ROW_COUNT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in SCHEMAS
)

DISTINCT_VALUES = "SELECT DISTINCT city, schooldistrictnumber FROM listings"

MEAN_STDDEV = f"""
WITH {MORTGAGE_REPORTS}
SELECT lender_id, avg(rate) AS mean_rate, {std_dev("rate")} AS std_dev FROM reports GROUP BY 1
"""

MIN_MAX = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {finite_or_null(name)} AS x FROM listing_updates)
    """ for name in NUMERIC_COLUMNS)

SKEWNESS = f"""
WITH {FEATURES}
SELECT list_year, {SKEW_OF_X} AS skew
FROM (
    SELECT list_year, daysonmarket AS x, x - avg(x) OVER (PARTITION BY list_year) AS d FROM features
)
GROUP BY 1
"""

CORRELATE_WITH_TARGET = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(x + y) AS n_pairs, {correlation("x", "y")} AS corr_complete,
        {correlation("coalesce(x, 0)", "coalesce(y, 0)")} AS corr_zero_filled
    FROM (SELECT {finite_or_null(name)} AS x, daysonmarket AS y FROM listings)
    """ for name in NUMERIC_COLUMNS if name != "daysonmarket")

DESCRIBE_COLUMNS = f"""
WITH {MATRIX_CELLS}
SELECT name AS column_name, count(x) AS n_values, avg(x) AS mean_value, {std_dev("x")} AS std_dev,
    min(x) AS min_value, max(x) AS max_value, {SKEW_OF_X} AS skew
FROM pragma_table_info('ratings_wide')
LEFT JOIN (SELECT movie, rating AS x, x - avg(x) OVER (PARTITION BY movie) AS d FROM cells)
    ON movie = name
WHERE name <> 'user_name' GROUP BY 1
"""

_FIRST_PRICES = ", ".join(
    f"first(listprice ORDER BY list_date, listing_no) FILTER (bucket = {n}) AS bedrooms_{n}"
    for n in range(6)
)

PIVOT_FIRST = f"""
WITH {FEATURES}
SELECT city, list_year, {_FIRST_PRICES}
FROM (SELECT *, if(bedrooms > 5, 5, bedrooms) AS bucket FROM features)
WHERE list_date IS NOT NULL AND isfinite(listprice) GROUP BY 1, 2
"""

WIDE_TO_LONG = f"WITH {MATRIX_CELLS} FROM cells"

LINEAR_FIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_pairs,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        {correlation("x", "y")} ** 2 AS r2
    FROM (SELECT {name} AS x, salescloseprice AS y FROM listings) WHERE isfinite(x) AND isfinite(y)
    """ for name in ("listprice", "assessedvaluation"))

VALUE_COUNTS = """
SELECT column_name, category, count(*) AS n_rows
FROM listings UNPIVOT INCLUDE NULLS (category FOR column_name IN (bedrooms, bathstotal))
GROUP BY 1, 2
"""

HISTOGRAM = f"""
WITH {MORTGAGE_REPORTS},
extent AS (SELECT count(rate) AS n, min(rate) AS low, max(rate) - low AS span FROM reports),
bins AS (SELECT *, unnest(range(if(span = 0, 1, 30)))::INT AS bin FROM extent WHERE n > 0),
counted AS (
    SELECT *, (
        SELECT count(rate) FROM reports
        WHERE span = 0 OR least(floor(30 * (rate - low) / nullif(span, 0)), 29) = bin
    ) AS n_values
    FROM bins
)
SELECT 'rate' AS column_name, bin, low + bin * span / 30 AS bin_low,
    low + (bin + 1) * span / 30 AS bin_high, n_values,
    n_values / n / nullif(span / 30, 0) AS density
FROM counted
"""

DENSITY_CURVE = f"""
WITH {MORTGAGE_REPORTS},
extent AS (SELECT min(rate) - 0.75 AS low, max(rate) + 0.75 AS high FROM reports),
points AS (
    SELECT point_no, low + point_no * (high - low) / 49 AS point_value
    FROM (SELECT *, unnest(range(50))::INT AS point_no FROM extent WHERE low IS NOT NULL)
),
heights AS (
    SELECT *, (SELECT avg(exp(-8 * (point_value - rate) ** 2)) FROM reports) / sqrt(2 * pi()) AS y
    FROM points
)
SELECT 'rate' AS column_name, point_no, point_value, 0.25::DOUBLE AS bandwidth,
    if(y < 1e-15, 0, 4 * y) AS density
FROM heights
"""
