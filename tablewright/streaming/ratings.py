"""Streaming jobs over the rating log."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import start_of_day, month_start
from tablewright.functions.statistics import std_dev
from tablewright.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    join_groups,
)
from tablewright.recommender.evaluation import mean_rating, monthly_errors
from tablewright.recommender.model import FactorModel, Settings
from tablewright.recommender.ratings import (
    RATING_KEY,
    RECENCY_COLUMNS,
    current_ratings,
    valid_ratings,
)
from tablewright.recommender.refreshing import refresh, retrain
from tablewright.recommender.training import fit_als
from tablewright.sources.outputs import PendingSnapshot, OutputFolder
from tablewright.sources.scratch import materialize, scratch_scope
from tablewright.sources.tables import load_table, stream_table
from tablewright.streaming.runner import (
    Pace,
    deduplicate_stream,
    upsert_stream,
    run_stream,
)


def stream_current_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``current_ratings``: each user's latest rating of each movie.

    The table itself resolves each key to its latest rating, so the stream is stateless and batches
    do not need to read existing rows.
    """
    ratings = stream_table(spark, input_dir, "ratings", pace.files_per_batch)
    output = OutputFolder(spark, output_dir)
    return upsert_stream(
        ratings,
        output,
        "current_ratings",
        RATING_KEY,
        pace,
        current_ratings,
        RECENCY_COLUMNS,
    )


def stream_monthly_movie_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``monthly_ratings``: rating count, mean and standard deviation per movie and month.

    Exact duplicates are dropped. For large batches, deduplicating against ``distinct_ratings`` is far
    cheaper than per-row lookups in Spark's state store, which suits the many small batches of a
    stream with an ``interval``. An output folder keeps the strategy chosen on its first run.
    """
    ratings = valid_ratings(
        stream_table(spark, input_dir, "ratings", pace.files_per_batch)
    )
    output = OutputFolder(spark, output_dir)
    table_name = "monthly_ratings"
    key = ["movieid", "month_start"]
    if "distinct_ratings" not in output and (pace.interval or table_name in output):
        return upsert_stream(
            _aggregate_monthly_stats(_with_month(deduplicate_stream(ratings))),
            output,
            table_name,
            key,
            pace,
        )
    return upsert_stream(
        ratings, output, table_name, key, pace, take_in=_add_distinct_ratings
    )


def stream_model_error(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: str = "2024-01-01",
    settings: Settings = Settings(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor a frozen recommender for drift: its monthly error and the ratings it cannot score.

    The first run trains on the ratings before ``train_before`` and saves the model; restarts reuse
    it. ``monthly_errors`` also stores running sums of squared errors, updated once per batch.
    """
    output = OutputFolder(spark, output_dir)
    if "train_before" not in output.notes:
        with scratch_scope(), output.edition() as snapshot:
            training = materialize(_read_ratings_as_of(spark, input_dir, train_before))
            fit_als(training, settings).save(snapshot)
            snapshot.note(
                train_before=train_before, training_mean=mean_rating(training)
            )
    model = FactorModel.load(output)
    training_mean = output.notes["training_mean"]

    def accumulate_errors(batch: DataFrame) -> DataFrame:
        predictions = model.predict(batch, cold_start="keep")
        return monthly_errors(predictions, training_mean, output.get("monthly_errors"))

    ratings = stream_table(spark, input_dir, "ratings", pace.files_per_batch)
    eval_ratings = valid_ratings(ratings).filter(
        F.col("rated_at") >= start_of_day(output.notes["train_before"])
    )
    monthly_metrics = upsert_stream(
        eval_ratings, output, "monthly_errors", ["month_start"], pace, accumulate_errors
    )
    return monthly_metrics.drop("baseline_squares", "model_squares")


def stream_refresh_recommender(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: str = "2024-10-01",
    retrain_share: float = 0.25,
    k: int = 10,
    settings: Settings = Settings(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update a model and each user's top-k unseen movies in ``suggestions``.

    The first run trains on the ratings before ``train_before``. Each batch then refits the users
    whose ratings changed, initialises factors for new users and movies, and scores the new movies
    for all users. Once the changes exceed ``retrain_share`` of the training set, the model is fully
    retrained. In every snapshot, the recommendations are consistent with the stored factors.
    """
    output = OutputFolder(spark, output_dir)
    catalogue = load_table(spark, input_dir, "movies").select("movieid", "title")
    if "suggestions" not in output:
        with scratch_scope(), output.edition() as snapshot:
            retrain(
                snapshot,
                _read_ratings_as_of(spark, input_dir, train_before),
                settings,
                catalogue,
                k,
            )
    ratings = valid_ratings(
        stream_table(spark, input_dir, "ratings", pace.files_per_batch)
    )
    refresh_model = partial(
        refresh, catalogue=catalogue, k=k, retrain_share=retrain_share
    )
    run_stream(ratings, output, refresh_model, pace)
    return (
        output.read("suggestions")
        .select("userid", F.inline("movies"))
        .join(catalogue, "movieid", "left")
        .select("userid", "place", "movieid", "title", "score")
    )


def _with_month(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("month_start", month_start("rated_at"))


def _aggregate_monthly_stats(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    return ratings.groupBy("movieid", "month_start").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        std_dev("rating").alias("std_dev"),
        *extra_aggs,
    )


def _add_distinct_ratings(batch: DataFrame, draft: PendingSnapshot) -> DataFrame:
    """Append new rows to ``distinct_ratings`` and return the affected monthly statistics."""
    month = F.col("month_start")
    # Collect months as epoch days, since Python does not support dates beyond the year 9999.
    month_counts = _with_month(batch).groupBy(F.unix_date(month)).count().collect()
    n_rows = sum(count for _, count in month_counts)
    month_filter = (
        month.isin([F.date_from_unix_date(F.lit(day)) for day, _ in month_counts])
        | month.isNull()
    )
    # Put the timestamp first so that files are sorted by it and reads can skip other months.
    dedup_key = ["rated_at", *RATING_KEY, "rating"]
    existing, n_existing = None, 0
    if "distinct_ratings" in draft:
        existing = draft.read("distinct_ratings").filter(month_filter)
        # For a small batch, find duplicates with a broadcast semi join to avoid shuffling whole
        # months. The broadcast stores each row twice, as key and as value.
        if 2 * n_rows * ROW_OVERHEAD_BYTES <= MAX_BROADCAST_BYTES:
            existing = join_groups(existing, F.broadcast(batch), dedup_key, "left_semi")
            n_existing = n_rows
        else:
            n_existing = existing.count()
    new_ratings = deduplicate_stream(batch, dedup_key, n_rows + n_existing, existing)
    draft.append(
        "distinct_ratings",
        _with_month(new_ratings).withColumn("edition", F.lit(draft.number)),
    )
    is_changed = (F.max("edition") == draft.number).alias("is_changed")
    monthly_stats = _aggregate_monthly_stats(
        draft.read("distinct_ratings").filter(month_filter), is_changed
    )
    return monthly_stats.filter("is_changed").drop("is_changed")


def _read_ratings_as_of(spark: SparkSession, input_dir: str, day: str) -> DataFrame:
    """Return the latest rating per user and movie as of the start of ``day``."""
    ratings = load_table(spark, input_dir, "ratings")
    return current_ratings(ratings.filter(F.col("rated_at") < start_of_day(day)))
