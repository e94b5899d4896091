"""Synthetic input tables for tests, mixing valid and deliberately invalid values."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources import tables

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
MATRIX_MOVIES = [
    "zebra",
    "Apple",
    "mr. dot",
    "tick`s",
    "rating",
    "movie",
    "étoile",
    "unseen",
]
SCHEMAS = {
    name: pa.schema(
        [(col, _ARROW_TYPES[dtype]) for col, dtype in map(str.split, ddl.split(","))]
    )
    for name, ddl in tables.SCHEMAS.items()
}
SCHEMAS["ratings_wide"] = pa.schema(
    [("user_name", pa.string()), *[(movie, pa.float64()) for movie in MATRIX_MOVIES]]
)

_BAD_DOUBLES = [None, nan, inf, -inf, 0.0, -0.0, -7.5]
_BAD_INTEGERS = [None, None, 0, 0, -1, 2**31 - 1, -(2**31)]
_BAD_DATES = [
    *[
        None,
        "",
        "soon",
        "03/04/2021",
        "2021-02-30",
        "2021-13-01",
        "2021-1-5",
        "2021",
        "20210105",
    ],
    *[
        " 2021-01-05",
        "2021-01-05T23:59:59",
        "2021-01-0599",
        "2020-02-29 x",
        "2021-01-5 ",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "２０２１-01-05",
        "+2021-01-05",
    ],
]
_CITIES = ["Aden", "Aden", "Aden", "Brix", "Corve"]
_EDGE_CASE_CITIES = [None, "", "aden", "Aden ", "Ève", "Ève", "A" * 21, "🏠" * 20]
_GARAGES = ["Attached Garage", "Detached Garage", "Heated", "Carport"]
_EDGE_CASE_GARAGES = [
    "",
    "heated",
    " Heated",
    "a.b",
    "a b",
    "a`b",
    "City",
    "x,y",
    "ｚ",
    "🚗",
    "blank",
]
_LATITUDES = [
    44.1,
    44.12345,
    44.123455,
    44.1234549,
    -44.000005,
    0.000004,
    1.005,
    90.0,
    0.0,
]
_LONGITUDES = [-93.5, -93.500005, -93.4999951, 180.0, -0.000001]
_BAD_COORDINATES = [None, nan, inf, 90.000001, -181.0, 1e300]
_WALK_LATITUDES = [
    "44.1",
    "+44.10",
    " 44.12345 ",
    "44.12346",
    "44.123455",
    "-44.00001",
    "-0.0",
]
_WALK_LONGITUDES = ["-93.5", "-093.50000", "-93.50001", "180", "0"]
_BAD_WALK_TEXTS = [
    None,
    "",
    "n/a",
    "44,1",
    "44.1°",
    "4.41e1",
    "NaN",
    "44.1d",
    "44.1\n",
    "\t44.1",
]
_BAD_LINES = [
    *[
        None,
        "",
        "   ",
        "\t",
        "userid,movieid,rating,rated_at",
        " userid,movieid,rating,rated_at",
    ],
    *[
        "1,2,3",
        "1,2,3,4,",
        ",,,",
        "1;2;3;4",
        "-1,2,3,4",
        "1,2.0,3,4",
        '"1",2,3,4',
        "١,2,3,4",
    ],
    *[
        "1" * 19 + ",2,3,4",
        "9" * 18 + ",007,5.00,0",
        "1,2,.5,4",
        "1,2,3.,4",
        "1,2,0.49,4",
    ],
    *[
        "1,2,5.01,4",
        "1,2,NaN,4",
        "1,2,3e0,4",
        "1,2,3,4\n",
        "1,2,3,12345678901",
        "1,2,3,",
    ],
    *[" 1 , 2 , 0.5 , 9999999999 ", "1\t,2,3,4", "x,2,9,never"],
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with ties, skewed keys, duplicates and a range of invalid values."""
    rng = random.Random(seed)
    listings = [
        _random_listing(rng, listing_no) for listing_no in [-5, *range(1, 300), 2**40]
    ]
    updates = [
        {
            "update_id": update_id,
            "changed_at": datetime(2025, 1, 1) + timedelta(hours=23 * rng.randrange(5)),
            "withdrawn": rng.random() < 0.25,
            **_random_listing(
                rng, rng.choice([290, rng.randrange(270, 330)]), novelty=1.5
            ),
        }
        for update_id in range(150)
    ]
    ratings = [_random_rating(rng) for _ in range(1500)]
    lines = [
        f"{rng.randrange(1, 70)},{rng.randrange(1, 30)},{rng.randrange(1, 11) / 2},"
        f"{(_random_timestamp(rng) - datetime(1970, 1, 1)) // timedelta(seconds=1)}"
        for _ in range(300)
    ]
    user_names = [
        "ann",
        "Ann",
        "ann ",
        "",
        "é",
        "é",
        "ｚ",
        "🎬",
        *[f"u{i}" for i in range(40)],
    ]
    return {
        "listings": listings,
        "listing_updates": updates + rng.sample(updates, 30),
        "walk_scores": [
            {
                "latitude": _maybe_edge_case(
                    rng, rng.choice(_WALK_LATITUDES), _BAD_WALK_TEXTS, 0.4
                ),
                "longitude": _maybe_edge_case(
                    rng, rng.choice(_WALK_LONGITUDES), _BAD_WALK_TEXTS
                ),
                "walkscore": _maybe_edge_case(rng, rng.randrange(5) * 25, [None], 0.3),
            }
            for _ in range(70)
        ],
        "median_prices": [
            {
                "city": city,
                "price_year": year,
                "medianhomevalue": _maybe_edge_case(
                    rng, rng.uniform(1e5, 3e5), _BAD_DOUBLES, 0.5
                ),
            }
            for city in ("Aden", "Brix", "aden", "Ève")
            for year in (2017, 2018, 2020, 2021)
        ],
        "mortgage_reports": [
            {
                "report_id": report_id,
                "lender_id": _maybe_edge_case(
                    rng, rng.choice([1, 1, 2, 2**40]), [None, report_id]
                ),
                "report_date": _maybe_edge_case(
                    rng, rng.choice(["2020-06-01", _random_date(rng)]), _BAD_DATES
                ),
                "rate": _maybe_edge_case(
                    rng, rng.randrange(300, 700) / 100, _BAD_DOUBLES
                ),
            }
            for report_id in rng.sample(range(1000), 400)
        ],
        "ratings": ratings + rng.sample(ratings, 100),
        "rating_lines": [
            {"line_id": line_id, "raw_line": line}
            for line_id, line in enumerate([*lines, *_BAD_LINES, *lines[:20]])
        ],
        "ratings_wide": [
            {"user_name": "silent", "zebra": nan},
            *[{"user_name": name, **_random_matrix_cells(rng)} for name in user_names],
        ],
        "movies": [
            {
                "movieid": movie_id,
                "title": _maybe_edge_case(rng, f"Film {movie_id % 20}", [None]),
                "genres": _maybe_edge_case(
                    rng, "Drama|War", [None, "", "|War|War||", "war| War"], 0.5
                ),
            }
            for movie_id in [*range(3, 33), 2**35]
        ],
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Generate tables whose rows differ only by key, so non-key columns have zero variance."""
    base_listing = {
        "city": "Aden",
        "listdate": "2021-01-08",
        "salescloseprice": 100_000.1,
        "listprice": 0.1,
        "acres": 0.7,
        "foundationsize": 900,
        "sqftbelowground": 300,
        "sqftaboveground": 1000,
        "bedrooms": 3,
        "bathstotal": 2,
        "daysonmarket": 12,
        "yearbuilt": 1990,
        "schooldistrictnumber": "only",
        "latitude": 44.1,
        "longitude": -93.5,
    }
    timestamp = datetime(2024, 8, 1)
    base_update = {"changed_at": timestamp, "withdrawn": False, **base_listing}
    keys = range(1, 14)
    return {
        "listings": [{"listing_no": key, **base_listing} for key in keys],
        "listing_updates": [
            {"update_id": key, "listing_no": 2 * key, **base_update} for key in keys
        ],
        "walk_scores": [{"latitude": "44.1", "longitude": "-93.5"} for _ in keys],
        "median_prices": [{"city": "Aden", "price_year": 2020, "medianhomevalue": 0.0}],
        "mortgage_reports": [
            {"report_id": key, "lender_id": 1, "report_date": "2021-01-08"}
            for key in keys
        ],
        "ratings": [
            {"userid": key, "movieid": 1, "rating": 3.3, "rated_at": timestamp}
            for key in keys
        ],
        "rating_lines": [
            {"line_id": key, "raw_line": "1,1,3.3,1722470400"} for key in keys
        ],
        "ratings_wide": [{"user_name": f"u{key}", "zebra": 3.0} for key in keys],
        "movies": [{"movieid": 1}],
    }


def write_tables(
    base_dir: Path, rows_by_table: dict[str, list[dict]], n_files: int = 1
) -> str:
    """Append rows to each table as new Parquet files and return the base directory."""
    for name, rows in rows_by_table.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_existing_files = len(list(table_dir.iterdir()))
        for i in range(n_files):
            part = pa.Table.from_pylist(rows[i::n_files], SCHEMAS[name])
            pq.write_table(part, table_dir / f"part-{n_existing_files + i}.parquet")
    return str(base_dir)


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_date(rng: random.Random) -> str:
    return f"{rng.randrange(2018, 2023)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp at, or one second before, the start of a quarter."""
    quarter_start = datetime(
        rng.choice([2022, 2023, 2024]), rng.choice([1, 4, 7, 10]), 1
    )
    return quarter_start - timedelta(seconds=rng.randrange(2))


def _random_listing(rng: random.Random, listing_no: int, novelty: float = 1.0) -> dict:
    def random_double(median: float) -> float | None:
        return _maybe_edge_case(
            rng, round(median * rng.lognormvariate(0, 0.3 * novelty), 2), _BAD_DOUBLES
        )

    def random_int(
        low: int, high: int, edge_cases: list = _BAD_INTEGERS[:5]
    ) -> int | None:
        return _maybe_edge_case(rng, rng.randint(low, int(high * novelty)), edge_cases)

    garages = [
        _maybe_edge_case(rng, rng.choice(_GARAGES), _EDGE_CASE_GARAGES)
        for _ in range(rng.randrange(4))
    ]
    district = f"d{rng.randrange(int(40 * novelty))}"
    return {
        "listing_no": listing_no,
        "city": _maybe_edge_case(rng, rng.choice(_CITIES), _EDGE_CASE_CITIES),
        "listdate": _maybe_edge_case(rng, _random_date(rng), _BAD_DATES, 0.3),
        "salescloseprice": _maybe_edge_case(
            rng, random_double(2e5), [1.0, 9e3, 4e7, 2e5, 2e5, 2e5], 0.08
        ),
        "listprice": _maybe_edge_case(rng, random_double(2e5), [2e5], 0.3),
        "assessedvaluation": random_double(2e5),
        "taxes": random_double(3e3),
        "acres": random_double(0.5),
        "foundationsize": random_int(400, 2000, _BAD_INTEGERS),
        "sqftbelowground": random_int(0, 1500, _BAD_INTEGERS),
        "sqftaboveground": random_int(500, 3000, _BAD_INTEGERS),
        "bedrooms": random_int(0, 9),
        "bathstotal": random_int(1, 4),
        "daysonmarket": random_int(0, 199, [None, -1, 99, 199]),
        "yearbuilt": random_int(1990, 2020, [None, 1850]),
        "assumablemortgage": _maybe_edge_case(
            rng,
            None,
            ["No", "", "Yes w/ Qualifying", "Yes w/No Qualifying", "yes"],
            0.35,
        ),
        "garagedescription": _maybe_edge_case(rng, ", ".join(garages), [None]),
        "schooldistrictnumber": _maybe_edge_case(
            rng, district, [None, "", "D1", "ｚ", "🏫"]
        ),
        "latitude": _maybe_edge_case(rng, rng.choice(_LATITUDES), _BAD_COORDINATES),
        "longitude": _maybe_edge_case(rng, rng.choice(_LONGITUDES), _BAD_COORDINATES),
        "associationfee": _maybe_edge_case(rng, None, [nan, 50.0, 75.0], 0.4),
        "pooldescription": _maybe_edge_case(rng, None, ["", "Heated"]),
        "remarks": rng.choice(
            [None, " ", "x" * 20, "line\nbreak 'and' \"quotes\"", "é" * 11]
        ),
    }


def _random_rating(rng: random.Random) -> dict:
    user_id = rng.choice([1, *rng.sample(range(2, 66), 2)])
    movie_id = rng.randrange(1, 26)
    rare_id = rng.randrange(100, 150)
    return {
        "userid": _maybe_edge_case(rng, user_id, [None, -3, 2**32 + 2, rare_id]),
        "movieid": _maybe_edge_case(rng, movie_id, [None, 0, 2**35, rare_id]),
        "rating": _maybe_edge_case(
            rng, 1 + user_id % 3 * (movie_id % 3), [*_BAD_DOUBLES, 0.5, 3.3, 5.5], 0.25
        ),
        "rated_at": _random_timestamp(rng),
    }


def _random_matrix_cells(rng: random.Random) -> dict:
    return {
        movie: _maybe_edge_case(rng, rng.randrange(1, 6), _BAD_DOUBLES, 0.5)
        for movie in MATRIX_MOVIES[:-1]
    }
