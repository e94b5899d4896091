"""Tests for source mixing: target sizes, weighted fair interleaving and budget truncation."""

import re
from collections import Counter

import pytest

from tablewright.llm.mixing import assign_round_robin_weights, mix_sources
from tablewright.llm.queries import mix_documents
from tablewright.llm.text import WORD
from tests.helpers import executed_plan, to_sorted_rows, table
from tests.llm.corpus import index_by_id, read_sample_table

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def brute_force_targets(sizes: dict, weights: dict) -> dict:
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark, DOCS, *[(1, "", source) for source in (None, "a", "B", "🙂", "Ａ", "a")]
    )
    weights = dict(assign_round_robin_weights(docs_df, [5, 2, 1]).collect())
    assert weights == {"B": 5, "a": 2, "Ａ": 1, "🙂": 5, None: 2}


def test_interleaving_is_deterministic_and_fair_at_every_prefix(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3]) for i in range(600)]
    docs_df = table(spark, DOCS, *rows)
    weights_df = table(spark, WEIGHTS, ("a", 3.0), ("b", 2.0), (None, 1.0))
    mixed_rows = (
        mix_sources(docs_df, weights_df, budget_share=1.0).documents().collect()
    )
    word_counts = Counter()
    for _, text, source in mixed_rows:
        word_counts[source] += len(text.split())
        virtual_times = word_counts["a"] / 3, word_counts["b"] / 2, word_counts[None]
        assert max(virtual_times) - min(virtual_times) <= 7
    budget = sum(len(text.split()) for _, text, _ in rows)
    assert budget - 7 < word_counts.total() <= budget
    first_epoch = [doc_id for doc_id, _, source in mixed_rows if source == "a"][:200]
    assert first_epoch != sorted(first_epoch) == list(range(0, 600, 3))
    assert (
        mix_sources(docs_df.repartition(5), weights_df, 1.0).documents().collect()
        == mixed_rows
    )


def test_handles_edge_case_rows_and_budget_above_source_caps(spark):
    included_rows = [(1, "a b", "x", "s", 0)] * 2
    included_rows += [(1, "c", "x", "s", 0), (None, "d " * 50_000, "x", "", 0)]
    excluded_rows = [
        (2, None, "x", "s", 0),
        (3, " ", "blank", "s", 0),
        (4, "e", "unweighted", "s", 0),
    ]
    docs_df = table(
        spark, f"{DOCS}, size string, position int", *included_rows, *excluded_rows
    )
    mix = mix_sources(
        docs_df, table(spark, WEIGHTS, ("x", 1.0), ("blank", 1.0)), budget_share=9
    )
    assert to_sorted_rows(mix.documents()) == to_sorted_rows(included_rows * 2)
    assert sorted(row.taken for row in mix.allocation().collect()) == [
        0,
        0,
        0,
        2,
        4,
        4,
        100_000,
    ]
    assert sorted(row.position for row in mix.schedule().collect()) == list(range(1, 9))
    assert not re.search("Python|Arrow|Pandas", executed_plan(mix.documents()))


def test_handles_empty_input(spark):
    docs_df = table(spark, DOCS)
    mix = mix_sources(docs_df, assign_round_robin_weights(docs_df, [1]))
    assert mix.allocation().collect() == mix.documents().collect() == []


def test_job_approximates_redistributed_targets(spark, sample_dir):
    docs = index_by_id(read_sample_table(sample_dir, "documents"))
    allocation = index_by_id(mix_documents(spark, sample_dir))
    assert allocation.keys() == docs.keys()
    source_sizes = Counter()
    allocated_sizes = Counter()
    for doc_id, doc in docs.items():
        size = len(re.findall(WORD, doc["text"]))
        assert allocation[doc_id]["size"] == size and allocation[doc_id]["taken"] in (
            0,
            size,
            2 * size,
        )
        source_sizes[doc["source"]] += size
        allocated_sizes[doc["source"]] += allocation[doc_id]["taken"]
    targets = brute_force_targets(
        source_sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(source_sizes))}
    )
    max_doc_size = max(row["size"] for row in allocation.values())
    for row in allocation.values():
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(allocated_sizes[row["source"]] - row["target"]) <= max_doc_size
