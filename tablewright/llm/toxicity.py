"""Toxicity scores from a convolutional classifier, and thresholds calibrated per language.

The score depends only on the text. The language determines which threshold applies.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col, make_unique_column_names
from tablewright.llm.text import map_texts, sanitize_text
from tablewright.llm.text_cnn import Network, NetworkSettings, train_network
from tablewright.operators.joins import broadcast_if_small
from tablewright.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
_N_THRESHOLDS = 100
# Oversample the candidates for the training sample to allow for duplicates.
_CANDIDATES_PER_TEXT = 50


class SampleLimits(NamedTuple):
    """Maximum number of texts and bytes per label in the training sample."""

    n_texts: int = 10_000
    n_bytes: int = 10 << 20


class ToxicityModel(NamedTuple):
    """A trained network, and a table of ``language`` and ``threshold``."""

    network: Network
    thresholds: DataFrame


def fit_toxicity(
    labelled_df: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    sample: SampleLimits = SampleLimits(),
    text: ColumnOrName = "text",
    label: ColumnOrName = "toxic",
    language: ColumnOrName = "lang",
) -> ToxicityModel:
    """Train on a bounded sample of untruncated texts, and calibrate on the remaining labelled rows.

    Sampling by text hash deduplicates the sample and prevents leakage between training and
    calibration. A tenth of the texts is always held out for calibration. Rows whose label is not
    0 or 1 are ignored. If either label is absent, every score is the smoothed positive rate.
    """
    valid_df = materialize(
        labelled_df.select(
            sanitize_text(text),
            col(label).try_cast("int"),
            col(language).cast("string"),
        )
        .toDF("text", "label", "language")
        .filter(F.col("label").isin(0, 1))
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "text"))
        .withColumn("n_bytes", F.octet_length("text"))
    )
    label_counts = {0: 0, 1: 0} | dict(valid_df.groupBy("label").count().collect())
    train_table = _draw_sample(valid_df, label_counts, sample)
    texts = train_table["text"].combine_chunks()
    labels = train_table["label"].to_numpy().astype(np.int64)
    network = train_network(texts, labels, settings)

    # Correct the intercept, as the sample's class balance may differ from the full table's.
    sampling_rates = [
        ((labels == value).sum() + 1) / (label_counts[value] + 1) for value in (0, 1)
    ]
    network = network._replace(
        intercept=network.intercept + math.log(sampling_rates[0] / sampling_rates[1])
    )

    train_hashes_df = F.broadcast(
        valid_df.sparkSession.createDataFrame(train_table.select(["draw"]))
    )
    holdout_df = valid_df.join(train_hashes_df, "draw", "left_anti").withColumn(
        "score", _score(network, "text")
    )
    return ToxicityModel(network, materialize(calibrate_thresholds(holdout_df)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
) -> DataFrame:
    """Add ``score`` from 0 to 1, the language's ``threshold``, and whether the row is ``flagged``.

    Null text is scored as an empty string, and long texts are not truncated. The threshold defaults
    to 0.5 for a null or uncalibrated language, and a score equal to the threshold is flagged.
    All rows are preserved, including duplicates; existing columns with these names are replaced.
    """
    join_key, threshold_col = make_unique_column_names(
        ["language", "threshold"], "_", docs.columns
    )
    thresholds_df = broadcast_if_small(
        model.thresholds, F.octet_length("language") + 48
    )
    new_columns = {
        "score": _score(model.network, text),
        "threshold": F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD)),
    }
    return (
        docs.join(
            thresholds_df.toDF(join_key, threshold_col),
            col(language).cast("string") == F.col(join_key),
            "left",
        )
        .withColumns(new_columns)
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
        .drop(join_key, threshold_col)
    )


def calibrate_thresholds(scored_df: DataFrame, min_examples: int = 10) -> DataFrame:
    """Find the ``score`` threshold per ``language`` that maximises F1 against ``label``.

    Candidates are multiples of 0.01, and ties go to the one nearest 0.5. A language needs at least
    ``min_examples`` of each label.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _N_THRESHOLDS), F.lit(_N_THRESHOLDS - 1)
    )
    histogram_df = (
        scored_df.filter(F.col("language").isNotNull())
        .groupBy("language", score_bin.alias("step"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    )
    is_flagged = (F.col("step") >= F.col("candidate")).cast("int")
    f1 = F.try_divide(2 * F.col("caught"), F.col("flagged") + F.col("toxic"))
    sort_key = F.struct(
        -f1, F.abs(F.col("candidate") - _N_THRESHOLDS // 2), "candidate"
    )
    return (
        histogram_df.withColumn(
            "candidate", F.explode(F.sequence(F.lit(1), F.lit(_N_THRESHOLDS - 1)))
        )
        .groupBy("language", "candidate")
        .agg(
            F.sum(is_flagged * F.col("toxic")).alias("caught"),
            F.sum(is_flagged * F.col("rows")).alias("flagged"),
            F.sum("toxic").alias("toxic"),
            F.sum("rows").alias("rows"),
        )
        .filter(F.least("toxic", F.col("rows") - F.col("toxic")) >= min_examples)
        .groupBy("language")
        .agg((F.min_by("candidate", sort_key) / _N_THRESHOLDS).alias("threshold"))
    )


def _draw_sample(
    df: DataFrame, label_counts: dict[int, int], sample: SampleLimits
) -> pa.Table:
    keys, label_samples = ["label", "draw"], []
    eligible_df = df.filter(
        (F.col("draw") % 10 != 0) & (F.col("n_bytes") <= sample.n_bytes)
    )
    for label, n_rows in label_counts.items():
        modulus = 1 + n_rows // (_CANDIDATES_PER_TEXT * sample.n_texts)
        candidates_df = eligible_df.filter(
            (F.col("label") == label) & (F.xxhash64("draw") % modulus == 0)
        )
        sizes_df = candidates_df.select(*keys, "n_bytes").distinct()
        selected = sizes_df.orderBy("draw").limit(sample.n_texts).toArrow()
        label_samples.append(
            selected.filter(selected["n_bytes"].to_numpy().cumsum() <= sample.n_bytes)
        )
    sample_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(pa.concat_tables(label_samples))
    )
    sample_df = (
        df.join(sample_keys_df, keys, "left_semi").select(*keys, "text").distinct()
    )
    return sample_df.toArrow().sort_by([(name, "ascending") for name in keys])


def _score(network: Network, text: ColumnOrName) -> Column:
    return map_texts(
        text, lambda: lambda texts: pa.array(network.probabilities(texts)), "double"
    )
