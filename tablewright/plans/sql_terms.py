"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over performance and deliberately duplicate the jobs' constants,
so that they validate the Spark code independently.
"""

from collections.abc import Sequence


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END)"


def log(expr: str) -> str:
    return f"ln(CASE WHEN {finite_or_null(expr)} > 0 THEN {expr} END)"


def safe_divide(numerator: str, denominator: str) -> str:
    return finite_or_null(
        f"{finite_or_null(numerator)} / nullif({finite_or_null(denominator)}, 0)"
    )


def day(text: str) -> str:
    return f"""(CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} NOT LIKE '0000%' THEN try_cast(left({text}, 10) AS DATE) END)"""


def parse_decimal(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
        THEN {finite_or_null(f"try_cast({text} AS DOUBLE)")} END)"""


def rounded(expr: str, digits: int | str = 5) -> str:
    """Return SQL that rounds a number using its shortest decimal representation."""
    decimal_expr = f"try_cast({finite_or_null(expr)}::VARCHAR AS DECIMAL(38, 25))"
    return f"coalesce(round({decimal_expr}, {digits})::VARCHAR::DOUBLE, {finite_or_null(expr)})"


def draw(seed: int, *keys: str) -> str:
    concat_args = ", ':', ".join([str(seed), *keys])
    return f"(('0x' || left(md5(concat({concat_args})), 8))::BIGINT / 4294967296)"


def min_max_scale(expr: str) -> str:
    x = finite_or_null(expr)
    return f"({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0)"


def std_dev(expr: str) -> str:
    return f"""(CASE WHEN min({expr}) < max({expr}) THEN stddev_samp({expr})
        WHEN count({expr}) > 1 THEN 0 END)"""


def correlation(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""(CASE WHEN min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}
        THEN corr({x}, {y}) END)"""


def unpivot_columns(table: str, columns: Sequence[str]) -> str:
    """Return SQL that unpivots ``columns`` into ``column_name`` and ``x`` (null if not finite)."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {finite_or_null(name)} AS x, * FROM {table}"
        for name in columns
    )


# Population skewness of x, where d is each value's deviation from the mean.
SKEW_OF_X = "CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END"

IS_ORDINARY_MORTGAGE = "coalesce(assumablemortgage, '') NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')"

FEATURES = f"""features AS (
    SELECT *,
        {log("salescloseprice")} AS log_price,
        {finite_or_null("acres * 43560")} AS lot_size_sqft,
        lot_size_sqft - foundationsize AS yard_size,
        {safe_divide("assessedvaluation", "listprice")} AS assessed_to_list,
        {safe_divide("taxes", "listprice")} AS tax_to_list,
        bedrooms / nullif(bathstotal, 0) AS bed_to_baths,
        sqftbelowground::BIGINT + sqftaboveground AS total_sqft,
        bathstotal / nullif(total_sqft / 1000, 0) AS baths_per_1000sqft,
        {day("listdate")} AS list_date,
        year(list_date)::INT AS list_year,
        (dayofweek(list_date) + 1)::INT AS list_day_of_week
    FROM listings
)"""

GARAGE_TYPE = """CASE WHEN contains(garagedescription, 'Attached Garage') THEN 1
    WHEN contains(garagedescription, 'Detached Garage') THEN 0 END"""

INLIER_SALES = f"""{FEATURES},
ordinary_sales AS (FROM features WHERE {IS_ORDINARY_MORTGAGE} AND log_price IS NOT NULL),
bounds AS (
    SELECT avg(log_price) - 3 * {std_dev("log_price")} AS low,
        avg(log_price) + 3 * {std_dev("log_price")} AS high
    FROM ordinary_sales
),
typical_sales AS (
    FROM ordinary_sales
    WHERE log_price > (SELECT low FROM bounds) AND log_price < (SELECT high FROM bounds)
)"""

DISTRICTS = """districts AS (
    SELECT schooldistrictnumber,
        (row_number() OVER (ORDER BY count(*) DESC, schooldistrictnumber) - 1)::INT AS school_index
    FROM listings WHERE schooldistrictnumber IS NOT NULL GROUP BY 1
)"""

WALK_LOCATIONS = f"""walks AS (
    SELECT {parse_decimal("latitude")} AS latitude, {parse_decimal("longitude")} AS longitude, walkscore
    FROM walk_scores
)"""

ROUNDED_LISTINGS = f"""homes AS (
    SELECT listing_no, {rounded("latitude")} AS latitude, {rounded("longitude")} AS longitude
    FROM listings
)"""

MORTGAGE_REPORTS = f"""reports AS (
    SELECT report_id, lender_id, {day("report_date")} AS report_day, {finite_or_null("rate")} AS rate
    FROM mortgage_reports
)"""

MOST_ACTIVE_USER = """(
    SELECT userid FROM ratings WHERE userid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)"""

VALID_RATINGS = """valid_ratings AS (
    FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating BETWEEN 0.5 AND 5
)"""

IS_CURRENT = """
    row_number() OVER (PARTITION BY userid, movieid ORDER BY rated_at DESC, rating DESC) = 1
"""

CURRENT_RATINGS = (
    f"{VALID_RATINGS}, current_ratings AS (FROM valid_ratings QUALIFY {IS_CURRENT})"
)

TRAIN_AND_TEST = f"""{CURRENT_RATINGS},
split AS (
    SELECT userid, movieid, rating, {draw(1234, "userid", "movieid")} < 0.8 AS is_train,
        CASE WHEN is_train THEN floor(5 * {draw(42, "userid", "movieid")})::INT END AS fold
    FROM current_ratings
),
train AS (FROM split WHERE is_train),
test AS (FROM split WHERE NOT is_train)"""

MATRIX_CELLS = """cells AS (
    FROM ratings_wide UNPIVOT (rating FOR movie IN (COLUMNS(* EXCLUDE user_name)))
    WHERE isfinite(rating)
)"""
