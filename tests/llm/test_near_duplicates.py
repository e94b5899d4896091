"""Tests that weighted MinHash finds the same duplicate clusters as an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablewright.llm.queries import deduplicate_documents
from tablewright.llm.weighted_minhash import weighted_samples
from tests.helpers import to_sorted_rows, table
from tests.llm.corpus import (
    brute_force_components,
    index_by_id,
    documents,
    make_random_text,
    read_sample_table,
)


def brute_force_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts = {text or "": count_shingles(text or "") for text in texts.values()}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    smoothing = 1 + 0.01 * len(counts)
    idf = {
        shingle: 1 + math.log((smoothing + len(counts)) / (smoothing + n))
        for shingle, n in doc_freq.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in shingles.items())
        for text, shingles in counts.items()
    }

    def is_similar(left: str, right: str) -> bool:
        common = counts[left].keys() & counts[right].keys()
        overlap = sum(
            min(counts[left][shingle], counts[right][shingle]) * idf[shingle]
            for shingle in common
        )
        return (
            left == right
            or overlap
            >= threshold * (total_weights[left] + total_weights[right] - overlap)
            > 0
        )

    pairs = combinations(texts, 2)
    edges = [(a, b) for a, b in pairs if is_similar(texts[a] or "", texts[b] or "")]
    return brute_force_components(texts, edges)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(0, len(words), 12), n_edits):
        words[index] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("n_features", [3, 2_000])
def test_collision_rate_approximates_weighted_jaccard_similarity(n_features):
    rng = np.random.default_rng(1)
    keys, (weights_a, weights_b) = np.arange(n_features), rng.integers(
        0, 9_000, (2, n_features)
    )
    signature_a = weighted_samples(keys, weights_a, 5_000, seed=7)
    signature_b = weighted_samples(keys[::-1], weights_b[::-1], 5_000, seed=7)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.025)


@pytest.mark.parametrize("cut", [{}, {"block_bytes": 20_000, "tile_features": 3_000}])
def test_clusters_match_brute_force(spark, cut):
    shared_passage = make_random_text(0, 60)
    long_text = make_random_text(1, 30_000)
    words = make_random_text(2, 500).split()
    texts = [
        None,
        "",
        " ",
        "two words",
        "Two\nWORDS",
        "two others",
        long_text,
        f"{long_text} more",
    ]
    texts += [f"{make_random_text(10 + i, 60)} {shared_passage}" for i in range(80)]
    texts += [f"start{i} {make_random_text(3, 200)}" for i in range(60)] + [
        make_random_text(4, 50)
    ] * 30
    texts += [
        apply_random_edits(make_random_text(5, 120), 2 + i % 4, i) for i in range(70)
    ]
    texts += [" ".join(words[i : i + 200]) for i in range(0, 300, 12)]
    texts += [f"{make_random_text(6, 10)} " * n for n in (1, 9, 10, 30)]
    random.Random(1).shuffle(texts)
    results = index_by_id(
        find_near_duplicates(documents(spark, *texts), MinHashSettings(**cut))
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert {doc_id: row["class_id"] for doc_id, row in results.items()} == expected
    cluster_sizes = Counter(expected.values())
    for doc_id, row in results.items():
        assert (row["kept"], row["class_size"]) == (
            doc_id == row["class_id"],
            cluster_sizes[row["class_id"]],
        )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_column_collisions(
    spark,
):
    a, b, c = (make_random_text(seed, 100) for seed in range(3))
    unique_rows = [
        (1, a, "mine", 0),
        (1, b, "mine", 0),
        (None, c, "mine", 0),
        (7, None, "mine", 0),
    ]
    duplicate_rows = [
        unique_rows[0],
        (None, f"{a} more", "mine", 0),
        (5, b, "mine", 0),
        (8, "", "mine", 0),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, digest string, row int",
        *duplicate_rows,
        *unique_rows,
    )
    assert to_sorted_rows(drop_near_duplicates(docs_df)) == to_sorted_rows(unique_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark)).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = read_sample_table(small_dir, "documents").to_pydict()
    result_df = deduplicate_documents(spark, small_dir).select("doc_id", "class_id")
    assert dict(result_df.collect()) == brute_force_clusters(
        dict(zip(docs["doc_id"], docs["text"]))
    )
