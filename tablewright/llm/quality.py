"""Document-level quality rules and host-level filtering by failure rate.

Each host's failure rate is shrunk towards the global rate using a beta prior fitted across hosts
(empirical Bayes). A few failing pages therefore get a host rejected only if rates vary widely
between hosts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from tablewright.llm.text import (
    Words,
    to_struct_array,
    hash_windows,
    map_texts,
    split_words,
)
from tablewright.operators.joins import (
    broadcast_if_small,
    build_group_lookup,
    join_groups,
)
from tablewright.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``min_words`` and ``max_repeat_percent`` define the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    min_mean_word_chars: float = 3.0
    max_mean_word_chars: float = 10.0
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def style_failed(self) -> Column:
        n_words = F.col("n_words")
        word_length_in_range = F.col("word_chars").between(
            self.min_mean_word_chars * n_words, self.max_mean_word_chars * n_words
        )
        return (
            F.col("n_symbols") > self.max_symbols_per_word * n_words
        ) | ~word_length_in_range


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: ColumnOrName = "text",
    host: ColumnOrName = "source",
) -> DataFrame:
    """Compute each document's quality metrics, host failure rate and ``kept`` flag.

    A document is rejected if it fails a base rule or its host is rejected. The style rules give
    false positives on code and tables, so they only count towards the host's failure rate, through
    ``rule_failed``. For URLs, pass ``host=extract_host("url")``.

    The result has one row per input row, including duplicates and null keys, and omits the other
    input columns. Null or empty texts have no words and fail; long texts are not truncated.
    Documents with a null host skip the host check. A rate equal to its threshold passes.
    """
    metrics = map_texts(text, lambda: measure_texts, _METRICS_SCHEMA)
    doc_metrics = materialize(
        docs.select(
            col(key).alias("doc_id"),
            col(host).cast("string").alias("host"),
            F.xxhash64(col(text)).alias("text_hash"),
            metrics.alias("measures"),
        )
        .select("doc_id", "host", "text_hash", "measures.*")
        .withColumn("base_failed", rules.base_failed())
        .withColumn("rule_failed", F.col("base_failed") | rules.style_failed())
    )
    hosts = evaluate_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return (
        doc_metrics.join(
            broadcast_if_small(hosts, F.octet_length("host") + 64), "host", "left"
        )
        .select(
            *doc_metrics.columns,
            "host_failure_rate",
            is_rejected.alias("host_rejected")
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: ColumnOrName = "text",
    host: ColumnOrName = "source",
) -> DataFrame:
    """Return the rows ``evaluate_documents`` keeps, with all columns; ids need not be unique."""
    join_keys = {
        "doc_id": col(key),
        "host": col(host).cast("string"),
        "text_hash": F.xxhash64(col(text)),
    }
    evaluated = evaluate_documents(docs, rules, key, text, host)
    rejected = materialize(
        evaluated.where(~F.col("kept")).select(*join_keys).distinct()
    )
    rejected = broadcast_if_small(
        rejected, F.octet_length(F.concat_ws("", *join_keys)) + 48
    )
    rows = docs.select(
        F.struct("*").alias("row"), *[v.alias(k) for k, v in join_keys.items()]
    )
    return join_groups(rows, rejected, list(join_keys), "left_anti").select("row.*")


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the counts, smoothed ``rule_failed`` rate and rejection flag for each ``host``."""
    hosts = build_group_lookup(
        doc_metrics.where(F.col("host").isNotNull()),
        ["host"],
        F.count("*").alias("n_documents"),
        F.count_if("rule_failed").alias("n_failed"),
    )
    prior = fit_beta_prior(hosts)
    smoothed_failures = F.col("n_failed") + prior.mean * prior.strength
    rate = smoothed_failures / (F.col("n_documents") + prior.strength)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments (Kleinman, 1973).

    The strength is derived from the between-host variance in excess of sampling variance. It is
    clamped between 2 and the total document count.
    """
    n = F.col("n_documents").cast("double")
    n_failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sum_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(n_failed),
        F.sum(n * n),
        F.sum(n_failed * n_failed / n),
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 2.0)
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    excess_sum_sq = weighted_sum_sq_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess_sum_sq - 1 if min(excess_sum_sq, max_excess) > 0 else n_docs
    )
    return BetaPrior(mean, max(2.0, min(n_docs, strength)))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the quality metrics for a chunk of texts."""
    words = split_words(texts)
    data, offsets = get_bytes_and_offsets(texts)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(char_offsets[lengths_to_offsets(words.counts)]),
        n_symbols=np.diff(np.searchsorted(symbol_positions, offsets)),
        n_dup_lines=_count_repeated_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_ids = lengths_to_parent_indices(pc.list_value_length(line_lists).to_numpy())
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(text_ids[is_duplicate & has_word], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    text_ids = lengths_to_parent_indices(words.counts)
    starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1],
        np.maximum(words.counts - REPEAT_WINDOW + 1, 0),
    )
    hashes = hash_windows(splitmix64(words.ids), REPEAT_WINDOW).view(np.int64)
    # Hashes only select candidates; compare the word ids to rule out collisions.
    candidates = starts[
        pd.Index(hashes[starts] + text_ids[starts]).duplicated(keep=False)
    ]
    windows = candidates[:, None] + np.arange(REPEAT_WINDOW)
    ngrams = pd.DataFrame(np.column_stack([text_ids[candidates], words.ids[windows]]))
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[windows[ngrams.duplicated(keep=False).to_numpy()]] = True
    return np.bincount(text_ids[is_covered], minlength=len(words.counts))
