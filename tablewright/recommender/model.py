"""Matrix factorisation model: settings, factor tables, persistence and prediction."""

from dataclasses import asdict, dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.functions.vectors import dot
from tablewright.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from tablewright.operators.reshaping import union_labelled
from tablewright.sources.outputs import PendingSnapshot, Snapshot


@dataclass(frozen=True, order=True)
class Settings:
    """Hyperparameters for alternating least squares on explicit ratings.

    The loss sums, over all ratings, the squared error of the dot product plus ``reg_param`` times
    the squared L2 norms of both vectors. ``nonnegative`` constrains all factors to be at least 0.

    ``trainer`` selects the ``fit_als`` backend. ``"mllib"`` produces MLlib's vectors, up to rounding
    when a large input makes it iterate in blocks. It supports at most 2^31 ids of any type;
    ``"blocks"`` supports any number of integer ids. Both minimise the same loss but initialise
    differently, so their vectors differ. Tuning and resumable training always use blocks.
    """

    rank: int = 10
    max_iter: int = 15
    reg_param: float = 0.1
    seed: int = 42
    nonnegative: bool = True
    trainer: Literal["mllib", "blocks"] = "mllib"

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1 or not self.reg_param > 0:
            raise ValueError(
                f"Rank, iterations and regularisation must be positive: {self}"
            )
        if self.trainer not in ("mllib", "blocks"):
            raise ValueError(
                f"trainer must be 'mllib' or 'blocks', not {self.trainer!r}"
            )


class RatingColumns(NamedTuple):
    """Names of the user, item and rating columns in a ratings table."""

    user: str = "userid"
    item: str = "movieid"
    rating: str = "rating"


@dataclass(frozen=True)
class FactorModel:
    """Tables of ``n_ratings`` and ``factors``, keyed by the original ``userid`` and ``movieid``.

    ``id_dictionary`` maps the ids to the 32-bit surrogate keys used during training, if the trainer
    needed any. ``columns`` names the id columns of the prediction input.
    """

    settings: Settings
    users: DataFrame
    movies: DataFrame
    id_dictionary: DataFrame | None = None
    columns: RatingColumns = RatingColumns()

    def predict(
        self, pairs: DataFrame, cold_start: Literal["drop", "keep"] = "drop"
    ) -> DataFrame:
        """Add ``prediction``, the unclipped dot product of ``user_factors`` and ``movie_factors``.

        Pairs with an unseen user or movie are dropped or kept with nulls, depending on
        ``cold_start``. Movie vectors are broadcast if their measured size is small, which avoids
        shuffling the pairs with their user vectors attached.
        """
        if cold_start not in ("drop", "keep"):
            raise ValueError(f"cold_start must be 'drop' or 'keep', not {cold_start!r}")
        join_type = "inner" if cold_start == "drop" else "left"
        user_col, item_col, _ = self.columns
        users = self.users.select("userid", "factors").toDF(user_col, "user_factors")
        movies = self.movies.select("movieid", "factors").toDF(
            item_col, "movie_factors"
        )
        id_bytes = F.octet_length(col(item_col).cast("string"))
        movies = broadcast_if_small(
            movies, id_bytes + 4 * self.settings.rank + ROW_OVERHEAD_BYTES
        )
        prediction = dot("user_factors", "movie_factors", self.settings.rank).alias(
            "prediction"
        )
        return (
            pairs.join(users, user_col, join_type)
            .join(movies, item_col, join_type)
            .select(
                *map(col, pairs.columns), prediction, "user_factors", "movie_factors"
            )
        )

    def all_factors(self) -> DataFrame:
        """Return the union of user and movie factors, keyed by ``side`` and ``entity_id``."""
        factors_by_side = {
            "user": self.users.withColumnRenamed("userid", "entity_id"),
            "movie": self.movies.withColumnRenamed("movieid", "entity_id"),
        }
        return union_labelled("side", factors_by_side)

    def save(self, snapshot: PendingSnapshot) -> "FactorModel":
        """Write the model to a pending snapshot and return the reloaded copy."""
        snapshot.write("user_factors", self.users)
        snapshot.write("movie_factors", self.movies)
        if self.id_dictionary is None:
            snapshot.drop("id_dictionary")
        else:
            snapshot.write("id_dictionary", self.id_dictionary)
        snapshot.note(model_settings=asdict(self.settings), model_columns=self.columns)
        return self.load(snapshot)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "FactorModel":
        """Load a saved model from a snapshot."""
        return cls(
            Settings(**snapshot.notes["model_settings"]),
            snapshot.read("user_factors"),
            snapshot.read("movie_factors"),
            snapshot.get("id_dictionary"),
            RatingColumns(*snapshot.notes.get("model_columns", ())),
        )


def to_factor_table(vectors: DataFrame, key: str) -> DataFrame:
    """Convert solved vectors to the model's factor table schema, with single-precision factors."""
    return vectors.select(key, "n_ratings", F.col("factors").cast("array<float>"))
