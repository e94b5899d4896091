"""Parsing and validation of the CSV rating export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import from_epoch_seconds
from tablewright.recommender.ratings import is_valid_rating

HEADER = "userid,movieid,rating,rated_at"
FIELDS = HEADER.split(",")

_ID = r"\A[0-9]{1,18}\z"
_RATING = r"\A[0-9]+(\.[0-9]+)?\z"
_EPOCH_SECONDS = r"\A[0-9]{1,10}\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and four typed fields, null unless it is ``ok``.

    Any other status identifies the first failed check: ``blank``, ``header``, ``field_count``,
    ``bad_id``, ``bad_rating`` or ``bad_time``. Spaces around a field are ignored.
    """
    line = F.col("raw_line")
    user, movie, rating, seconds = (
        F.trim(F.get("_fields", i)) for i in range(len(FIELDS))
    )
    status = (
        F.when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(line == HEADER, "header")
        .when(F.size("_fields") != len(FIELDS), "field_count")
        .when(~(user.rlike(_ID) & movie.rlike(_ID)), "bad_id")
        .when(
            ~(rating.rlike(_RATING) & is_valid_rating(rating.try_cast("double"))),
            "bad_rating",
        )
        .when(~seconds.rlike(_EPOCH_SECONDS), "bad_time")
        .otherwise("ok")
    )
    parsed_fields = {
        "userid": user.try_cast("long"),
        "movieid": movie.try_cast("long"),
        "rating": rating.try_cast("double"),
        "rated_at": from_epoch_seconds(seconds.try_cast("long")),
    }
    is_ok = F.col("status") == "ok"
    return (
        lines.withColumn("_fields", F.split(line, ","))
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_ok, value) for name, value in parsed_fields.items()}
        )
        .drop("_fields")
    )
