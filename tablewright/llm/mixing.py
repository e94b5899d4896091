"""Mix sources to target weights with weighted fair queueing, using only Spark expressions.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish
time is (cumulative word count of its source) / (the source's target). Sorting by finish time
interleaves the sources so that every prefix of the mix has the target proportions. The mix is the
longest prefix that fits within the budget.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.functions.numeric import finite
from tablewright.functions.vectors import constant_array
from tablewright.llm.text import word_count
from tablewright.operators.joins import broadcast_if_small, join_groups
from tablewright.operators.ordering import number_rows, running_totals
from tablewright.sources.scratch import materialize


class Mix(NamedTuple):
    """The documents selected for a mix, with their repeat counts and order."""

    docs: DataFrame
    identity: dict[str, Column]
    turns: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per selected document and epoch, with its 1-based ``position``."""
        return self.turns.filter("is_taken").select(
            "position", *self.identity, "epoch", "size"
        )

    def allocation(self) -> DataFrame:
        """Return each document's size, source size, source target and number of words selected."""
        group_cols = ["doc_id", "size", "source_size", "target", "source"]
        return (
            self.turns.groupBy("queue_place", *group_cols)
            .agg(F.count_if("is_taken").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*group_cols[:-1], "taken", "source", "copies")
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, each repeated as many times as it was selected."""
        keys = [value.alias(name) for name, value in self.identity.items()]
        rows = self.docs.select(F.to_json(F.struct(*keys)), F.struct("*")).toDF(
            "key", "row"
        )
        positions = self.schedule().withColumn(
            "key", F.to_json(F.struct(*self.identity))
        )
        # A single non-null key lets the deduplication and the join share one shuffle.
        return (
            rows.dropDuplicates(["key"])
            .join(positions, "key")
            .orderBy("position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    source: ColumnOrName = "source",
) -> Mix:
    """Select whole documents up to a budget of ``budget_share`` times the corpus word count.

    Each document is selected at most ``max_epochs`` times. ``weights`` has ``source`` and
    ``weight`` columns; sources without a positive weight are excluded. A null source is treated
    like any other. Null and empty texts have size 0 and are never selected, and long texts are not
    truncated. Rows with duplicate or null IDs count as separate documents. Ties in virtual time are
    broken by source order, so the result is deterministic. Other columns of ``docs`` do not affect
    the mix, regardless of their names.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch"
        )
    identity = {
        "doc_id": col(key),
        "source": col(source),
        "text_hash": F.xxhash64(col(text)),
    }
    keys = [value.alias(name) for name, value in identity.items()]
    doc_sizes = materialize(docs.select(*keys, word_count(text).alias("size")))
    targets, budget = allocate_budget(doc_sizes, weights, budget_share, max_epochs)

    queue_order = ["source", F.xxhash64(F.lit(seed), "doc_id", "text_hash"), "doc_id"]
    queues = running_totals(
        doc_sizes, queue_order, {"queue_end": "size", "queue_place": F.lit(1)}
    )
    row_bytes = F.octet_length(F.concat_ws("", "source")) + 64
    cumulative_words = (
        F.col("epoch") * F.col("source_size")
        + F.col("queue_end")
        - F.col("queue_start")
    )
    is_eligible = (F.col("target") > 0) & (F.col("size") > 0)
    candidates = (
        join_groups(queues, broadcast_if_small(targets, row_bytes), ["source"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "finish",
            F.when(is_eligible, cumulative_words / F.col("target")).otherwise(
                float("inf")
            ),
        )
    )
    mix_order = ["finish", "queue_place", "epoch"]
    candidates = running_totals(
        candidates, mix_order, {"mix_end": "size", "position": F.lit(1)}
    )
    is_selected = is_eligible & (F.col("mix_end") <= budget)
    return Mix(docs, identity, candidates.withColumn("is_taken", is_selected))


def allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's ``source_size`` and ``target`` in words, along with the total budget.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight until no target exceeds its cap. ``queue_start`` is the word count of preceding sources.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.max(finite("weight")).alias("weight"))
    sources = join_groups(source_sizes, weights, ["source"], "left")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight

    targets = running_totals(sources, ["source"], {"queue_end": "source_size"}).select(
        "source",
        "source_size",
        F.least(cap, words_per_weight * weight).alias("target"),
        (F.col("queue_end") - F.col("source_size")).alias("queue_start"),
    )
    return materialize(targets), budget


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: ColumnOrName = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select(col(source).alias("source")).distinct())
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank").rows
    weight = F.get(
        constant_array(weights, "double"), (F.col("rank") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))
