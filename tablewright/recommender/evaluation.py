"""Baselines, evaluation metrics and cold-start statistics for a recommender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.functions.statistics import rmse, total
from tablewright.operators.joins import build_group_lookup
from tablewright.operators.reshaping import aggregate_rows
from tablewright.recommender.ratings import N_FOLDS, RATING_KEY, explode_by_side
from tablewright.sources.tables import small_table

# Whether a test pair's user and movie appear in the training set.
_COLD_START_STATUSES = [
    ("scorable", True, True),
    ("new_user", False, True),
    ("new_movie", True, False),
    ("new_both", False, False),
]


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the global mean rating, the simplest baseline prediction."""
    return ratings.agg(F.avg("rating")).first()[0]


def with_training_means(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_mean`` and ``movie_mean``, each null for an id without training ratings."""
    for key, mean_col in (("userid", "user_mean"), ("movieid", "movie_mean")):
        test = test.join(
            build_group_lookup(train, [key], F.avg("rating").alias(mean_col)),
            key,
            "left",
        )
    return test


def evaluate_mean_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute test RMSE for the global, user and movie means, skipping pairs with no prediction."""
    predictions = with_training_means(test, train).withColumn(
        "global_mean", F.lit(mean_rating(train)).cast("double")
    )
    metrics = [
        {
            "predictor": predictor,
            "n_scored": F.count(predictor),
            "n_dropped": F.count("*") - F.count(predictor),
            "rmse": rmse(prediction=predictor),
        }
        for predictor in ("global_mean", "user_mean", "movie_mean")
    ]
    return aggregate_rows(predictions, metrics)


def summarize_cold_start(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarise test pairs by whether their user and movie appear in the training set."""
    schema = "status string, has_user boolean, has_movie boolean"
    counts = (
        with_training_means(test, train)
        .groupBy(
            F.col("user_mean").isNotNull().alias("has_user"),
            F.col("movie_mean").isNotNull().alias("has_movie"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("userid").alias("n_users"),
            F.count_distinct("movieid").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return (
        small_table(test.sparkSession, _COLD_START_STATUSES, schema)
        .join(counts, ["has_user", "has_movie"], "left")
        .drop("has_user", "has_movie")
        .fillna(0, ["n_pairs", "n_users", "n_movies"])
    )


def compute_fold_sizes(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Count the training, held-out and scorable pairs and the training ids per held-out ``fold``.

    An id is missing from a fit exactly when all of its ratings are in the held-out fold, so one
    aggregation covers every fold without replicating the ratings.
    """
    only_fold = F.when(F.min("fold") == F.max("fold"), F.min("fold")).alias("only_fold")
    ids = build_group_lookup(
        explode_by_side(train, "fold"), ["side", "entity_id"], only_fold
    )
    pairs = train
    for side in ("user", "movie"):
        single_fold_ids = ids.filter(
            (F.col("side") == side) & F.col("only_fold").isNotNull()
        ).select(
            F.col("entity_id").alias(f"{side}id"),
            F.lit(True).alias(f"{side}_is_confined"),
        )
        pairs = pairs.join(single_fold_ids, f"{side}id", "left")
    is_scorable = F.coalesce("user_is_confined", "movie_is_confined").isNull()
    pair_counts = (
        pairs.groupBy("fold").agg(F.count("*"), F.count_if(is_scorable)).collect()
    )
    held_out_counts = {
        fold: (n_pairs, n_scorable) for fold, n_pairs, n_scorable in pair_counts
    }
    exclusive_id_counts = dict(ids.groupBy("only_fold").count().collect())

    n_all_pairs = sum(n for n, _ in held_out_counts.values())
    n_all_ids = sum(exclusive_id_counts.values())
    rows = []
    for fold in range(n_folds):
        n_pairs, n_scorable = held_out_counts.get(fold, (0, 0))
        n_ids = n_all_ids - exclusive_id_counts.get(fold, 0)
        rows.append((fold, n_all_pairs - n_pairs, n_pairs, n_scorable, n_ids))
    schema = (
        "fold int, n_fit bigint, n_held_out bigint, n_scorable bigint, n_fit_ids bigint"
    )
    return small_table(train.sparkSession, rows, schema)


def monthly_errors(
    scored: DataFrame,
    training_mean: float | None,
    previous_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute monthly counts of scored and cold-start ratings, and the model and baseline RMSE.

    The result includes the sums of squared errors, so it can be passed back as ``previous_totals``
    for an incremental update.
    """
    is_scored = F.col("prediction").isNotNull()
    baseline = F.when(is_scored, F.lit(training_mean).cast("double"))
    metrics = {
        "n_scored": is_scored.cast("long"),
        "n_cold": (~is_scored).cast("long"),
        "baseline_squares": F.pow(baseline - F.col("rating"), 2),
        "model_squares": F.pow(F.col("prediction") - F.col("rating"), 2),
    }
    rows = scored.withColumns(metrics).select(
        month_start("rated_at").alias("month_start"), *metrics
    )
    if previous_totals is not None:
        rows = rows.unionByName(previous_totals.select(*rows.columns))
    return (
        rows.groupBy("month_start")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn(
            "baseline_rmse", F.sqrt(F.try_divide("baseline_squares", "n_scored"))
        )
        .withColumn("model_rmse", F.sqrt(F.try_divide("model_squares", "n_scored")))
    )


def hit_rate(recommendations: DataFrame, liked: DataFrame) -> DataFrame:
    """Return one row with the number of liked pairs recommended and the share of users with a hit."""
    per_user = (
        liked.join(recommendations.select(*RATING_KEY, "place"), RATING_KEY, "left")
        .groupBy("userid")
        .agg(F.count("*").alias("liked"), F.count("place").alias("hits"))
    )
    return per_user.agg(
        F.count("*").alias("n_users"),
        total("liked").alias("n_liked"),
        total("hits").alias("n_hits"),
        F.avg((F.col("hits") > 0).cast("int")).alias("hit_rate"),
    )
