"""Tests for document quality metrics, beta prior fitting and host-level filtering."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewright.llm.quality import (
    drop_low_quality,
    fit_beta_prior,
    evaluate_documents,
    measure_texts,
)
from tablewright.llm.queries import judge_document_quality
from tablewright.llm.queries_sql import DOCUMENT_QUALITY
from tablewright.llm.text import WORD, extract_host
from tests.helpers import assert_same_rows, to_sorted_rows, table, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_random_text,
    read_sample_table,
)

DOCS = "doc_id long, text string, source string"
_PARTS = ["a b c d e ", "a ", "b\n", "\n", " ", "\x0b", "é ", "#|"]


def brute_force_measures(text: str) -> dict[str, int]:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(_PARTS), max_size=30).map("".join), min_size=1)
)
@example([text or "" for text in EDGE_CASE_TEXTS])
@example([make_random_text(1, 60_000) + "\n" + make_random_text(1, 9_000)])
def test_metrics_match_brute_force(texts):
    assert measure_texts(pa.array(texts)).to_pylist() == list(
        map(brute_force_measures, texts)
    )


def test_beta_prior_recovers_true_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 3_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = table(
        spark,
        "n_documents long, n_failed long",
        *zip(doc_counts.tolist(), failure_counts.tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def test_rejects_entire_spam_host_and_shrinks_small_host_toward_prior(spark):
    host_stats = {f"usual{i}": (3, 30) for i in range(30)} | {
        "spam": (24, 30),
        "small": (2, 3),
    }
    host_stats[None] = (9, 10)
    pages = [
        (host, i < failed)
        for host, (failed, total) in host_stats.items()
        for i in range(total)
    ]
    rows = [
        (i, "short" if failed else make_random_text(i, 20), host)
        for i, (host, failed) in enumerate(pages)
    ]
    results = index_by_id(evaluate_documents(table(spark, DOCS, *rows)))
    for doc_id, (host, failed) in enumerate(pages):
        assert results[doc_id]["kept"] == (not failed and host != "spam")
    rates = {row["host"]: row["host_failure_rate"] for row in results.values()}
    assert 0.1 < rates["usual0"] < rates["small"] < 0.5 < rates["spam"] < 0.8
    assert rates[None] is None


def test_thresholds_are_inclusive(spark):
    at_limit = (
        f"{make_random_text(1, 5)} {make_random_text(2, 40)} {make_random_text(1, 5)}"
    )
    over_limit = (
        f"{make_random_text(1, 5)} {make_random_text(2, 39)} {make_random_text(1, 5)}"
    )
    texts = [
        make_random_text(3, 10),
        make_random_text(3, 9),
        at_limit,
        over_limit,
        None,
    ]
    results = index_by_id(
        evaluate_documents(table(spark, DOCS, *[(*r, None) for r in enumerate(texts)]))
    )
    assert [results[i]["base_failed"] for i in range(5)] == [
        False,
        True,
        False,
        True,
        True,
    ]


def test_filter_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    valid_rows = [
        (doc_id, make_random_text(1, 20), None, "mine", 5) for doc_id in (1, 1, None)
    ]
    invalid_rows = [
        (doc_id, text, None, "mine", 5)
        for doc_id, text in [(1, "short"), (None, None), (2, "")]
    ]
    docs_df = table(spark, f"{DOCS}, kept string, host int", *valid_rows, *invalid_rows)
    assert to_sorted_rows(drop_low_quality(docs_df)) == to_sorted_rows(valid_rows)
    assert evaluate_documents(docs_df).count() == 6
    assert drop_low_quality(table(spark, DOCS)).collect() == []


def test_extracts_host_from_url(spark):
    host_by_url = {
        "https://me@Blog.Example.org:80/a?b": "blog.example.org",
        "words": None,
        None: None,
    }
    assert (
        dict(
            values(spark, "string", *host_by_url)
            .select("x", extract_host("x"))
            .collect()
        )
        == host_by_url
    )


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_sample_table(small_dir, "documents"))
        expected = connection.sql(DOCUMENT_QUALITY).to_arrow_table()
    result_df = judge_document_quality(spark, small_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
