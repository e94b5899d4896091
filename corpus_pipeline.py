"""Build a tokenized training mix from raw documents.

Each stage consumes the previous stage's output. All stages except the last return input rows with
every column unchanged, so null ids, duplicate ids and arbitrary extra columns pass through, and
empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, language, mixing, near_duplicates, quality
from tablewright.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS
from tablewright.llm.text import configure_small_batches
from tablewright.sources.scratch import materialize_result
from tablewright.sources.tables import load_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, use an unknown script or are ambiguous.

    The language model is fitted on documents with a ``lang`` label. If there are none, all rows
    are kept.
    """
    configure_small_batches(spark)
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and any source where most texts fail the checks."""
    configure_small_batches(spark)
    return quality.drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    configure_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources by weight, using each document at most twice and only if it has words."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its untruncated ``token_ids`` and flag whether they round-trip."""
    configure_small_batches(spark)
    round_trip = bpe.fit_codec(docs, BYTE_TOKENIZER).encode_and_decode("text")
    columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": F.size(round_trip["ids"]).cast("long"),
        "decodes_back": round_trip["decoded"] == F.coalesce("text", F.lit("")),
    }
    return docs.withColumns(columns).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return load_table(spark, sf_dir, "documents")
        stage = partial(STAGES[n_stages - 1][1], spark)
        # A stage's input and intermediate tables are deleted as soon as its output is written.
        return materialize_result(
            spark, lambda: stage(run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
