"""DuckDB reference queries for the enrichment jobs."""

from tablewright.plans.sql_terms import (
    FEATURES,
    ROUNDED_LISTINGS,
    WALK_LOCATIONS,
    rounded,
)

ENRICH_WALK_SCORES = f"""
WITH {ROUNDED_LISTINGS}, {WALK_LOCATIONS}
SELECT homes.*, walkscore, walks.latitude IS NOT NULL AS is_matched
FROM homes LEFT JOIN walks USING (latitude, longitude)
"""

WALK_SCORES_BY_SQL = f"""
WITH {ROUNDED_LISTINGS}, {WALK_LOCATIONS}
SELECT homes.*, walks.latitude AS walk_latitude, walks.longitude AS walk_longitude, walkscore
FROM homes LEFT JOIN walks USING (latitude, longitude)
"""

_COVERAGE = """count(*) AS n_rows, count(*) - count({key}) AS n_unmatched,
    count(*) - count({value}) AS n_null_value, count({value}) AS n_with_value"""

JOIN_COVERAGE_AUDIT = f"""
WITH {FEATURES}, {ROUNDED_LISTINGS}, {WALK_LOCATIONS}
SELECT 'walk_unrounded' AS join_name, {_COVERAGE.format(key="walks.latitude", value="walkscore")}
FROM listings LEFT JOIN walks USING (latitude, longitude)
UNION ALL SELECT 'walk_rounded', {_COVERAGE.format(key="walks.latitude", value="walkscore")}
FROM homes LEFT JOIN walks USING (latitude, longitude)
UNION ALL SELECT 'prior_year', {_COVERAGE.format(key="price_year", value="medianhomevalue")}
FROM features AS f LEFT JOIN median_prices AS m ON m.city = f.city AND price_year = list_year - 1
"""

_FANOUT = """
SELECT '{0}' AS key_set, count(*) AS n_listings,
    coalesce(sum(greatest(matches, 1)), 0)::BIGINT AS n_joined,
    count(*) FILTER (matches > 1) AS n_multiplied, coalesce(max(matches), 0) AS max_matches
FROM (
    SELECT count(coalesce(walks.latitude, walks.longitude)) AS matches
    FROM homes LEFT JOIN walks USING ({1}) GROUP BY listing_no
)
"""

JOIN_FANOUT_AUDIT = f"""
WITH {ROUNDED_LISTINGS}, {WALK_LOCATIONS}
{_FANOUT.format("both", "latitude, longitude")}
UNION ALL {_FANOUT.format("longitude", "longitude")}
UNION ALL {_FANOUT.format("latitude", "latitude")}
"""

_ROUNDED_POINT = (
    f"{rounded('latitude', '{0}')} AS y, {rounded('longitude', '{0}')} AS x"
)

_PRECISION = f"""
SELECT {{0}} AS n_digits, count(*) FILTER (matches = 0) AS n_unmatched,
    count(*) FILTER (matches = 1) AS n_single, count(*) FILTER (matches > 1) AS n_ambiguous,
    coalesce(sum(greatest(matches, 1)), 0)::BIGINT AS n_joined
FROM (
    SELECT count(w.x) AS matches
    FROM (SELECT listing_no, {_ROUNDED_POINT} FROM listings)
    LEFT JOIN (SELECT {_ROUNDED_POINT} FROM walks) AS w USING (x, y) GROUP BY listing_no
)
"""

COORDINATE_PRECISION_SWEEP = f"""
WITH {WALK_LOCATIONS} {" UNION ALL ".join(_PRECISION.format(digits) for digits in range(2, 8))}
"""

REPEATED_WALK_LOCATIONS = f"""
WITH {ROUNDED_LISTINGS}, {WALK_LOCATIONS},
repeated AS (
    SELECT latitude, longitude, count(*) AS n_rows, count(DISTINCT walkscore) AS n_scores,
        min(walkscore) AS min_score, max(walkscore) AS max_score
    FROM walks WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2 HAVING n_rows > 1
)
SELECT *, n_listings * (n_rows - 1) AS extra_rows
FROM (
    SELECT repeated.*, count(listing_no) AS n_listings
    FROM repeated LEFT JOIN homes USING (latitude, longitude) GROUP BY ALL
)
"""

NEAREST_WALK_SCORES = f"""
WITH {ROUNDED_LISTINGS}, {WALK_LOCATIONS}, pairs AS (
    SELECT listing_no, walkscore, round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(w.latitude - h.latitude) / 2) ** 2 + cos(radians(w.latitude))
        * cos(radians(h.latitude)) * sin(radians(w.longitude - h.longitude) / 2) ** 2
    ))))::INT AS distance_m
    FROM homes AS h JOIN walks AS w ON w.latitude BETWEEN h.latitude - 0.01 AND h.latitude + 0.01
    WHERE walkscore IS NOT NULL AND abs(h.latitude) <= 90 AND abs(w.latitude) <= 90
        AND abs(h.longitude) <= 180 AND abs(w.longitude) <= 180
), nearest AS (
    FROM pairs WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY listing_no ORDER BY distance_m, walkscore DESC) = 1
)
SELECT listing_no, walkscore, distance_m FROM homes LEFT JOIN nearest USING (listing_no)
"""
