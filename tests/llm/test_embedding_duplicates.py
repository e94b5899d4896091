"""Test HNSW near-duplicate search against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tablewright.llm.embedding_duplicates import GraphSettings, find_similar_vectors
from tablewright.llm.hnsw import build_graph
from tablewright.llm.queries import deduplicate_embeddings
from tests.helpers import to_sorted_rows, table
from tests.llm.corpus import brute_force_components, index_by_id, read_sample_table

EMBEDDINGS = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_deduplicate(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_id, i == component_id)
        for i, component_id in component_ids.items()
    ]


def make_clustered_vectors(n_base: int) -> np.ndarray:
    """Generate random vectors, near-threshold pairs, a dense cluster, duplicates and a long chain."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(n_base, 32))
    angles = np.arange(0, 3, 0.3)[:, None]
    pairs = base_vectors[:200] + 0.37 * rng.normal(size=(200, 32))
    cluster = 5 * base_vectors[200] + rng.normal(size=(400, 32))
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return np.vstack([base_vectors, pairs, cluster, cluster[[0] * 50], chain])


def test_graph_search_finds_nearest_neighbour():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(make_clustered_vectors(3_000)).astype(np.float32)
    queries = normalize_vectors(
        vectors[:3_000] + 0.06 * rng.normal(size=(3_000, 32))
    ).astype(np.float32)
    graph = build_graph(vectors, n_neighbours=12, beam=24)
    assert [len(layer) for layer in graph.layers] == [3_660, 305, 25, 2, 1]
    assert (
        np.mean(
            graph.nearest(queries, 24)[:, 0] == (queries @ vectors.T).argmax(axis=1)
        )
        > 0.97
    )


@pytest.mark.parametrize("shard_size", [16_384, 550])
def test_links_match_brute_force(spark, shard_size):
    vectors = make_clustered_vectors(1_200)
    labels = (np.arange(len(vectors)) % 10 == 3).astype(int)
    embeddings = table(
        spark, EMBEDDINGS, *zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = index_by_id(
        find_similar_vectors(embeddings, GraphSettings(shard_size=shard_size)), "vec_id"
    )
    expected = brute_force_deduplicate(vectors, labels)
    for vec_id, n_links, component_id, is_kept in expected:
        assert actual[vec_id]["n_links"] <= n_links
        assert (actual[vec_id]["component_id"], actual[vec_id]["kept"]) == (
            component_id,
            is_kept,
        )
    assert sum(row["n_links"] for row in actual.values()) >= 0.99 * sum(
        row[1] for row in expected
    )


def test_audit_increases_beam_width_when_recall_is_low(spark):
    vectors = make_clustered_vectors(1_200)[:1_400]
    embeddings = table(
        spark,
        EMBEDDINGS,
        *[(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    actual = find_similar_vectors(
        embeddings, GraphSettings(n_neighbours=4, beam=2)
    ).collect()
    assert all(row.beam > 2 and row.audited_recall >= 0.98 for row in actual)
    n_links = sum(
        row[1] for row in brute_force_deduplicate(vectors, np.zeros(len(vectors)))
    )
    assert sum(row.n_links for row in actual) >= 0.95 * n_links


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    rng = np.random.default_rng(3)
    pairs = np.tile(rng.normal(size=(600, 32)), (2, 1)) + 0.15 * rng.normal(
        size=(1_200, 32)
    )
    cluster = rng.normal(size=32) + 0.01 * rng.normal(size=(600, 32))
    vectors = np.vstack([pairs, cluster])
    embeddings = table(
        spark,
        EMBEDDINGS,
        *[(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    settings = GraphSettings(shard_size=900, n_neighbours=4, beam=2)
    actual = index_by_id(find_similar_vectors(embeddings, settings), "vec_id")
    expected = brute_force_deduplicate(vectors, np.zeros(len(vectors)))[: len(pairs)]
    n_found = sum(actual[vec_id]["n_links"] for vec_id, *_ in expected)
    assert n_found >= settings.min_recall * sum(n_links for _, n_links, *_ in expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None)]
    unmatched_rows += [(32, [1.0, 2.0, 0.0], 1), (33, [3.0], 2)]
    duplicate_rows = [(2, [1.0, 2.0], 1)] * 2 + [
        (3, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    embeddings = table(
        spark,
        f"{EMBEDDINGS}, node string",
        *[(*r, "x") for r in unmatched_rows + duplicate_rows],
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows] + [
        (k, 3, 2, k == 2) for k, *_ in duplicate_rows
    ]
    assert to_sorted_rows(
        find_similar_vectors(embeddings).select(*RESULT_COLUMNS)
    ) == to_sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, EMBEDDINGS)).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    columns = read_sample_table(small_dir, "embeddings").sort_by("vec_id").to_pydict()
    expected = brute_force_deduplicate(
        np.array(columns["embedding"]), np.array(columns["label"])
    )
    assert to_sorted_rows(
        deduplicate_embeddings(spark, small_dir).select(*RESULT_COLUMNS)
    ) == to_sorted_rows(expected)
