"""Encoding of wide-format rating matrices, with one row per user name and one column per movie."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.operators.encoding import assign_dense_ids
from tablewright.operators.reshaping import wide_to_long
from tablewright.sources.outputs import PendingSnapshot


class EncodedMatrix(NamedTuple):
    """Long-format ratings with integer ids, and lookup tables that map the ids back to names."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame

    def save_dictionaries(self, snapshot: PendingSnapshot) -> None:
        snapshot.write("user_dictionary", self.users)
        snapshot.write("movie_dictionary", self.movies)


def encode_matrix(matrix: DataFrame) -> EncodedMatrix:
    """Unpivot to one row per finite cell, assigning ``userid`` and ``movieid`` in name order.

    Names without any rating get no id.
    """
    ratings = wide_to_long(matrix, ["user_name"], "movie", "rating")
    users = assign_dense_ids(ratings, "user_name", "userid")
    movies = assign_dense_ids(ratings, "movie", "movieid")
    return EncodedMatrix(
        movies.encode(users.encode(ratings)), users.table, movies.table
    )
