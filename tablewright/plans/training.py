"""Jobs for training recommender models and predicting ratings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import start_of_day
from tablewright.functions.statistics import rmse
from tablewright.operators.reshaping import wide_to_long
from tablewright.operators.sampling import is_sampled
from tablewright.recommender.biases import fit_biases
from tablewright.recommender.blocks import RatingBlocks
from tablewright.recommender.matrix import encode_matrix
from tablewright.recommender.model import FactorModel, RatingColumns, Settings
from tablewright.recommender.ratings import (
    RATING_KEY,
    TRAIN_FRACTION,
    current_ratings,
    load_current_ratings,
    split_train_test,
    with_split,
)
from tablewright.recommender.stepwise import load_loss_history, train_with_checkpoints
from tablewright.recommender.training import fit_als
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table


def train_recommender_from_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train a recommender on the wide rating matrix and evaluate it on a 20% holdout.

    Writes both dictionaries, the encoded ``ratings`` and the ``test_predictions``, and reports
    the test RMSE. Returns all ratings, with predictions for the scored test rows.
    """
    is_train = is_sampled(["user_name", "movie"], TRAIN_FRACTION, settings.seed)
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        matrix = encode_matrix(load_table(spark, input_dir, "ratings_wide"))
        matrix.save_dictionaries(snapshot)
        ratings = snapshot.write(
            "ratings", matrix.ratings.withColumn("is_train", is_train)
        )
        scored = fit_als(ratings.filter("is_train"), settings).predict(
            ratings.filter("NOT is_train")
        )
        predictions = snapshot.write(
            "test_predictions", scored.select(*RATING_KEY, "rating", "prediction")
        )
        test_rmse = predictions.agg(rmse("rating", "prediction")).first()[0]
        snapshot.report(
            metric="rmse", label="rating", prediction="prediction", test_error=test_rmse
        )
    return (
        ratings.join(predictions.drop("rating"), RATING_KEY, "left")
        .select(*ratings.columns, "prediction")
        .withColumn("rmse", F.lit(test_rmse).cast("double"))
    )


def compare_factor_constraints(
    spark: SparkSession,
    input_dir: str,
    user: str = "member",
    item: str = "film",
    rating: str = "stars",
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare the test RMSE of ALS with and without the non-negativity constraint.

    The matrix is unpivoted using the given column names; ``user`` and ``item`` also serve as the
    ``side`` labels. Returns both models' factor vectors, keyed by the original user and movie
    names, with each model's test RMSE.
    """
    columns = RatingColumns(user, item, rating)
    ratings = wide_to_long(
        load_table(spark, input_dir, "ratings_wide"), ["user_name"], item, rating
    )
    is_train = is_sampled([user, item], TRAIN_FRACTION, settings.seed)
    train, test = split_train_test(
        ratings.toDF(*columns).withColumn("is_train", is_train)
    )

    def fit_and_evaluate(nonnegative: bool) -> DataFrame:
        model = fit_als(train, replace(settings, nonnegative=nonnegative), columns)
        test_rmse = model.predict(test).agg(rmse(rating)).first()[0]
        return model.all_factors().select(
            F.lit(nonnegative).alias("nonnegative"),
            F.when(F.col("side") == "user", user).otherwise(item).alias("side"),
            F.col("entity_id").alias("entity"),
            "n_ratings",
            "factors",
            F.lit(test_rmse).cast("double").alias("test_rmse"),
        )

    return fit_and_evaluate(True).union(fit_and_evaluate(False))


def fit_rating_factors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit non-negative latent factors for every user and movie, and save the model."""
    with scratch_scope(), OutputFolder(spark, output_dir).edition() as snapshot:
        ratings = materialize(load_current_ratings(spark, input_dir))
        return fit_als(ratings, settings).save(snapshot).all_factors()


def predict_held_out_ratings(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return test set predictions for known users and movies, with their factor vectors."""
    train, test = split_train_test(with_split(load_current_ratings(spark, input_dir)))
    return fit_als(train, settings).predict(test)


def score_with_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: str = "2024-07-01",
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on ratings before the cutoff, save and reload the model, and score later ratings.

    Cold-start rows, whose user or movie was not seen in training, are flagged and get a null
    prediction.
    """
    ratings = current_ratings(load_table(spark, input_dir, "ratings"))
    is_train = F.col("rated_at") < start_of_day(train_before)
    train, test = split_train_test(
        ratings.select(*RATING_KEY, "rating", is_train.alias("is_train"))
    )
    output = OutputFolder(spark, output_dir)
    with scratch_scope(), output.edition() as snapshot:
        fit_als(train, settings).save(snapshot)
    return (
        FactorModel.load(output)
        .predict(test, cold_start="keep")
        .select(
            *test.columns,
            F.col("user_factors").isNotNull().alias("known_user"),
            F.col("movie_factors").isNotNull().alias("known_movie"),
            "prediction",
        )
    )


def resumable_factor_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pause_after: int = 5,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train with checkpoints and return the loss history.

    Training pauses after ``pause_after`` iterations to publish an intermediate model, then resumes
    from the checkpoint. A run interrupted at any point resumes the same way.
    """
    output = OutputFolder(spark, output_dir)
    with scratch_scope():
        ratings = materialize(load_current_ratings(spark, input_dir))
        with RatingBlocks(ratings, settings.rank) as blocks:
            if output.notes.get("iteration", 0) < pause_after < settings.max_iter:
                train_with_checkpoints(
                    blocks, replace(settings, max_iter=pause_after), output
                )
                output = OutputFolder(spark, output.root.path)
            train_with_checkpoints(blocks, settings, output)
    return load_loss_history(output)


def rating_bias_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mean ratings per user and movie, adjusted for movie and user bias respectively."""
    biases = fit_biases(materialize(load_current_ratings(spark, input_dir)))
    adjusted_mean = (F.col("global_mean") + F.col("offset")).alias("adjusted_mean")
    return biases.select("side", "entity_id", "n_ratings", "global_mean", adjusted_mean)
