"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Each label's distinct vectors are hash-partitioned into shards of bounded size, and every vector
queries every shard of its label. One task searches a pair of shards in both directions, so it can
count each edge once and emit only counts and a spanning forest, regardless of cluster density.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.arrays import to_list_array, lengths_to_offsets
from tablewright.llm.components import connected_components, min_reachable_nodes
from tablewright.llm.hnsw import (
    QUERY_BATCH_SIZE,
    Graph,
    build_graph,
    iter_cell_chunks,
    layer_sizes,
)
from tablewright.operators.joins import build_group_lookup
from tablewright.sources.scratch import materialize, materialize_result

_GRAPH_SCHEMA = """
    space long, shard long, n_shards long, place long, node long, copies long, vector {},
    neighbours array<int>
"""
_MATCH_SCHEMA = "node long, linked long, n_links long, beam long, audited_recall double"


@dataclass(frozen=True)
class GraphSettings:
    """Similarity threshold and HNSW parameters for near-duplicate search.

    A search expands through vectors within ``slack`` of the threshold. ``beam`` is doubled until
    recall against brute force reaches ``min_recall`` on two samples of ``audit_size`` queries:
    real ones, and synthetic ones placed just within the threshold of a shard vector. Both pair
    recall and mean recall per query with a match must pass, so that a dense cluster cannot mask
    missed isolated pairs.
    """

    threshold: float = 0.93
    shard_size: int = 16_384
    n_neighbours: int = 12
    beam: int = 24
    slack: float = 0.03
    audit_size: int = 128
    min_recall: float = 0.98
    seed: int = 42


class _Shard(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    graph: Graph


def find_similar_vectors(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    key: str = "vec_id",
    vector: ColumnOrName = "embedding",
    label: ColumnOrName = "label",
) -> DataFrame:
    """Match vectors with the same label whose float64 cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (its match count), ``component_id``
    (the minimum id in its connected component), a ``kept`` flag, and the maximum ``beam`` and
    minimum ``audited_recall`` of its searches. Other columns are ignored. Pass a constant as
    ``label`` to compare all rows.

    Rows never match if the label is null, or the vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths never match. Identical vectors,
    including duplicate rows, all match each other. Null ids sort last.
    """
    values = F.col("vector")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(values, lambda value: F.abs(value) < float("inf"))
        & F.exists(values, lambda value: value != 0)
    )
    hashes = [
        F.xxhash64(F.lit(settings.seed + i), "label", values).alias(f"h{i}")
        for i in (0, 1)
    ]
    rows = embeddings.select(col(key), col(vector), col(label)).toDF(
        "vec_id", "vector", "label"
    )
    rows = rows.withColumn("fingerprint", F.when(is_valid, F.struct(*hashes)))
    return materialize_result(
        rows.sparkSession, partial(_cluster_vectors, rows, settings)
    )


def _cluster_vectors(rows: DataFrame, settings: GraphSettings) -> DataFrame:
    distinct_vectors = materialize(
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", "label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
        )
    )
    spaces = materialize(
        distinct_vectors.groupBy("label", "length")
        .agg(F.ceil(F.count("*") / settings.shard_size).alias("n_shards"))
        .withColumn("space", F.monotonically_increasing_id())
    )
    graphs = (
        distinct_vectors.join(spaces, ["label", "length"])
        .withColumn("shard", F.pmod("fingerprint.h0", "n_shards"))
        .select(
            "space", "shard", "n_shards", "fingerprint.h1", "node", "copies", "vector"
        )
        .groupBy("space", "shard")
        .applyInArrow(
            partial(_build_shard_index, settings),
            _GRAPH_SCHEMA.format(dict(rows.dtypes)["vector"]),
        )
    )
    matches = materialize(
        graphs.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        )
        .groupBy("space", F.least("shard", "partner"), F.greatest("shard", "partner"))
        .applyInArrow(partial(_compare_shards, settings), _MATCH_SCHEMA)
    )
    node_stats = matches.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("audited_recall").alias("audited_recall"),
    )
    components = connected_components(
        matches.filter("node != linked").select("node", "linked")
    )
    members = materialize(
        distinct_vectors.select("node", "fingerprint", "first_id", "copies")
        .join(node_stats, "node")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = build_group_lookup(
        members, ["component"], F.min("first_id").alias("component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(members.join(min_ids, "component"), "fingerprint", "left").select(
        "vec_id",
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        "beam",
        "audited_recall",
    )


def _scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow and preserve cosine similarity."""
    matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _neighbour_list_nodes(n_nodes: int, settings: GraphSettings) -> np.ndarray:
    """Return the node index of each neighbour list, concatenated across layers."""
    return np.concatenate(
        [np.arange(n) for n in layer_sizes(n_nodes, settings.n_neighbours)]
    )


def _build_shard_index(settings, rows):
    """Build a shard's HNSW graph and append each vector's index and neighbours in all layers."""
    rows = rows.sort_by("h1").drop_columns("h1")
    graph = build_graph(
        _l2_normalize(_scaled_matrix(rows)), settings.n_neighbours, settings.beam
    )
    node_idx = _neighbour_list_nodes(len(rows), settings)
    adjacency = np.vstack(graph.layers)[np.argsort(node_idx, kind="stable")]
    neighbours = to_list_array(
        adjacency.ravel(),
        lengths_to_offsets(np.bincount(node_idx) * adjacency.shape[1]),
    )
    rows = rows.append_column("place", pa.array(np.arange(len(rows))))
    return rows.append_column("neighbours", neighbours)


def _load_shard(rows: pa.Table, settings: GraphSettings) -> _Shard:
    rows = rows.sort_by("place")
    node_idx = _neighbour_list_nodes(len(rows), settings)
    vectors = _scaled_matrix(rows)
    stored = (
        rows["neighbours"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(node_idx), -1)
    )
    adjacency = np.empty_like(stored)
    adjacency[np.argsort(node_idx, kind="stable")] = stored
    graph = Graph(
        _l2_normalize(vectors), np.split(adjacency, np.flatnonzero(node_idx == 0)[1:])
    )
    return _Shard(rows["node"].to_numpy(), rows["copies"].to_numpy(), vectors, graph)


def _compare_shards(settings, rows):
    """Find matches between two shards, or within one. A pair found in either direction counts."""
    shard_ids = rows["shard"].to_numpy()
    shards = [
        _load_shard(rows.filter(shard_ids == i), settings) for i in np.unique(shard_ids)
    ]
    targets = shards[::-1]
    beams, recalls = zip(
        *[_tune_beam_width(*pair, settings) for pair in zip(shards, targets)]
    )
    bitmaps = [_query_shard(*args, settings) for args in zip(shards, targets, beams)]

    sizes = [len(shard.nodes) for shard in shards]
    offsets = lengths_to_offsets(np.array(sizes))[:-1]
    n_links = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    for side, target in enumerate(targets):
        for start in range(0, sizes[side], QUERY_BATCH_SIZE):
            stop = min(sizes[side], start + QUERY_BATCH_SIZE)
            mask = np.unpackbits(
                bitmaps[side][start:stop], axis=1, count=len(target.nodes)
            )
            reverse_mask = np.unpackbits(
                bitmaps[-1 - side][:, start // 8 :], axis=1, count=stop - start
            )
            mask[reverse_mask.view(bool).nonzero()[::-1]] = 1
            query_idx, match_idx = mask.view(bool).nonzero()
            query_idx += offsets[side] + start
            n_links += np.bincount(
                query_idx, target.copies[match_idx], len(rows)
            ).astype(np.int64)
            match_idx += offsets[-1 - side]
            labels = min_reachable_nodes(
                len(rows), labels[query_idx], labels[match_idx]
            )[labels]
    nodes = np.concatenate([shard.nodes for shard in shards])
    audit_columns = {
        "beam": np.repeat(beams, sizes),
        "audited_recall": np.repeat(recalls, sizes),
    }
    return pa.table(
        {"node": nodes, "linked": nodes[labels], "n_links": n_links, **audit_columns}
    )


def _search(
    graph: Graph,
    queries: np.ndarray,
    beam: int,
    settings: GraphSettings,
    *extra_seeds: np.ndarray,
) -> np.ndarray:
    """Return a candidate mask per query, searching exhaustively if the beam covers the shard."""
    if beam < len(graph.vectors):
        seeds = np.column_stack([graph.nearest(queries, beam), *extra_seeds])
    else:
        seeds = np.arange(len(graph.vectors))
    return graph.spread(queries, seeds, settings.threshold - settings.slack)


def _tune_beam_width(
    source: _Shard, target: _Shard, settings: GraphSettings
) -> tuple[int, float]:
    """Return the first beam width that passes the recall audit, and its lowest measured recall."""
    rng = np.random.default_rng(settings.seed)
    vectors = target.graph.vectors
    sample_idx = rng.permutation(len(source.nodes))[: settings.audit_size]
    anchors = rng.permutation(vectors)[: settings.audit_size]
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal -= np.vecdot(orthogonal, anchors)[:, None] * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    angle = 0.99 * np.arccos(settings.threshold)
    samples = source.graph.vectors[sample_idx], _l2_normalize(
        np.cos(angle) * anchors + np.sin(angle) * orthogonal
    )
    ground_truth = [queries @ vectors.T >= settings.threshold for queries in samples]
    true_neighbours = [truth.copy() for truth in ground_truth]
    if source is target:
        # Exclude self-matches from per-query recall.
        true_neighbours[0][np.arange(len(sample_idx)), sample_idx] = False
    beam = settings.beam
    while True:
        found = [_search(target.graph, queries, beam, settings) for queries in samples]
        recall = min(
            *map(_pair_recall, found, ground_truth),
            *map(_query_recall, found, true_neighbours),
        )
        if recall >= settings.min_recall or beam >= len(vectors):
            return beam, recall
        beam *= 2


def _pair_recall(found: np.ndarray, truth: np.ndarray) -> float:
    """Return the fraction of ground-truth pairs that were found."""
    return found[truth].mean() if truth.any() else 1.0


def _query_recall(found: np.ndarray, truth: np.ndarray) -> float:
    """Return the mean per-query recall over queries with at least one true match."""
    recalls = [
        hits[expected].mean() for hits, expected in zip(found, truth) if expected.any()
    ]
    return np.mean(recalls) if recalls else 1.0


def _query_shard(
    source: _Shard, target: _Shard, beam: int, settings: GraphSettings
) -> np.ndarray:
    """Return a packed bitmap of verified matches in ``target`` for each vector in ``source``."""
    norms = [np.linalg.norm(shard.exact, axis=1) for shard in (source, target)]
    bitmaps = []
    for start in range(0, len(source.nodes), QUERY_BATCH_SIZE):
        queries = source.graph.vectors[start : start + QUERY_BATCH_SIZE]
        self_seeds = [start + np.arange(len(queries))] if source is target else []
        mask = _search(target.graph, queries, beam, settings, *self_seeds)
        if source is target:
            np.fill_diagonal(mask[:, start:], False)
        for rows, candidates in iter_cell_chunks(
            np.flatnonzero(mask), *target.exact.shape
        ):
            dot_products = np.vecdot(
                source.exact[start + rows], target.exact[candidates]
            )
            cosines = dot_products / (norms[0][start + rows] * norms[1][candidates])
            mask[rows, candidates] = cosines >= settings.threshold
        bitmaps.append(np.packbits(mask, axis=1))
    return np.vstack(bitmaps)
