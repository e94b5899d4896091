"""DuckDB reference queries for the row recipes."""

from tablewright.plans.sql_terms import (
    MOST_ACTIVE_USER,
    FEATURES,
    IS_ORDINARY_MORTGAGE,
    draw,
    safe_divide,
    std_dev,
)

PROJECT = "SELECT listing_no, assessedvaluation, taxes, listprice FROM listings"

DERIVE_COLUMNS = f"""
WITH {FEATURES}
SELECT listing_no, total_sqft, {safe_divide("listprice", "total_sqft")} AS price_per_sqft FROM features
"""

FILTER_EQUALS = f"SELECT * FROM ratings WHERE userid = {MOST_ACTIVE_USER}"

EXCLUDE_VALUES = (
    f"SELECT listing_no, assumablemortgage FROM listings WHERE {IS_ORDINARY_MORTGAGE}"
)

FILTER_NULLS = """
SELECT listing_no, city, listprice, daysonmarket
FROM listings WHERE salescloseprice IS NULL AND listprice IS NOT NULL
"""

FILTER_OPEN_RANGE = """
SELECT listing_no, daysonmarket FROM listings WHERE daysonmarket BETWEEN 1 AND 89
"""

FILTER_OUTLIERS = f"""
WITH {FEATURES}
SELECT listing_no, salescloseprice FROM features
WHERE abs(log_price - (SELECT avg(log_price) FROM features))
    < (SELECT 3 * {std_dev("log_price")} FROM features)
"""

SAMPLE_ROWS = f"SELECT * FROM ratings WHERE {draw(0, 'userid')} < 0.5"

SPLIT_ROWS = f"""
SELECT CASE WHEN lot < 0.8 THEN 'train' WHEN lot < 0.9 THEN 'validation' ELSE 'test' END AS part,
    listing_no, salescloseprice
FROM (SELECT *, {draw(42, "listing_no")} AS lot FROM listings)
"""
