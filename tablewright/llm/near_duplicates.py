"""Near-duplicate text detection using weighted MinHash LSH over TF-IDF shingles.

Two texts match if they share an LSH band and their weighted Jaccard similarity meets the
threshold; clusters are the connected components of the matches. Exact duplicates are collapsed
first. Within an LSH bucket, every text is compared with one leader, which resolves most buckets in
linear time. A second pass compares the candidate pairs still in different clusters, so no match is
lost. Both passes run in tiles of bounded size, and candidate pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from tablewright.llm.components import connected_components
from tablewright.llm.shingle_weights import (
    BLOCK_BYTES,
    VECTOR_SCHEMA,
    build_shingle_vectors,
)
from tablewright.llm.text import sanitize_text
from tablewright.llm.weighted_minhash import band_keys, weighted_samples
from tablewright.operators.joins import (
    broadcast_if_small,
    build_group_lookup,
    join_groups,
)
from tablewright.sources.scratch import materialize, materialize_result

_DIGEST_ROW_BYTES = 64


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    With 25 bands of 5 samples, LSH misses a pair with similarity 0.8 about once in 20,000 times.

    A shingle is significantly downweighted only when the fraction of texts containing it exceeds
    ``idf_smoothing``. With unsmoothed IDF, the content shared by a large cluster of near duplicates
    would weigh less than the edits that distinguish its members.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.01
    n_bands: int = 25
    band_size: int = 5
    seed: int = 42
    block_bytes: int = BLOCK_BYTES
    tile_features: int = 500_000


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    key: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one per cluster as ``kept``.

    The result contains only ``doc_id``, ``class_id`` (the cluster's smallest id), ``kept``,
    ``class_size`` (the cluster's input row count) and the text's ``digest``.

    Texts are lowercased and split on ASCII whitespace, and a text shorter than the shingle width
    yields one shingle. Null is treated as empty text; texts without words match only their exact
    duplicates. Long texts are not truncated, and the similarity threshold is inclusive.

    Rows with the same id and text are reported once. Null ids sort last and ties on id go to the
    smaller digest, so exactly one row per cluster is kept.
    """
    texts = docs.select(col(key).alias("doc_id"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("digest", _digest("text"))
    return materialize_result(docs.sparkSession, partial(_classify, texts, settings))


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    key: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return the row ``find_near_duplicates`` keeps for each cluster, with all input columns."""
    duplicates = find_near_duplicates(docs, settings, key, text).where(
        F.col("class_size") > 1
    )
    digests = materialize(duplicates.select("digest").distinct())
    digests = broadcast_if_small(digests, _DIGEST_ROW_BYTES)
    kept_keys = broadcast_if_small(
        duplicates.where("kept").select("digest", "doc_id"), _DIGEST_ROW_BYTES
    )
    rows = docs.select(F.struct("*"), col(key), _digest(text)).toDF(
        "row", "doc_id", "digest"
    )
    kept_rows = join_groups(
        rows, kept_keys, kept_keys.columns, "left_semi"
    ).dropDuplicates(["digest"])
    return (
        rows.join(digests, "digest", "left_anti").unionByName(kept_rows).select("row.*")
    )


def _digest(text: ColumnOrName) -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def _classify(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    distinct_docs = build_group_lookup(
        texts.withColumn("n_bytes", F.octet_length("text")),
        ["digest", "n_bytes", "doc_id"],
        F.count("*").alias("n_rows"),
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    digest_stats = build_group_lookup(
        distinct_docs,
        ["digest", "n_bytes"],
        F.min("doc_id").alias("doc_id"),
        F.sum("n_rows").alias("n_rows"),
    ).withColumn("first", sort_key)
    duplicate_digests = broadcast_if_small(
        digest_stats.where("n_rows > 1").select("digest"), _DIGEST_ROW_BYTES
    )
    texts = texts.select("digest", "text")
    vectors = materialize(
        build_shingle_vectors(
            texts.join(duplicate_digests, "digest", "left_anti").union(
                texts.join(duplicate_digests, "digest", "left_semi").distinct()
            ),
            *digest_stats.agg(
                F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
            ).first(),
            settings.shingle_words,
            settings.idf_smoothing,
            # A text that shares less than this fraction of its weight cannot meet the threshold.
            settings.threshold,
            partial(_add_bands, settings),
            f"{VECTOR_SCHEMA}, size int, bands array<long>",
            settings.block_bytes,
        )
    )
    members = materialize(
        _with_component(
            vectors.select("node", "digest"),
            _find_duplicate_components(vectors, settings),
        )
        .join(digest_stats, "digest")
        .select("digest", "component", "first", "n_rows")
    )
    clusters = build_group_lookup(
        members,
        ["component"],
        F.min("first").alias("head"),
        F.sum("n_rows").alias("class_size"),
    )
    digest_clusters = members.select("digest", "component").join(clusters, "component")
    # Materialize one row per digest first, so the join can be split when duplicates skew it.
    assignments = materialize(
        digest_stats.join(digest_clusters, "digest", "left").select(
            "digest",
            F.coalesce("head", "first").alias("head"),
            F.coalesce("class_size", "n_rows").alias("class_size"),
        )
    )
    class_id = F.col("head.doc_id")
    is_kept = sort_key.eqNullSafe(F.col("head"))
    return distinct_docs.join(assignments, "digest").select(
        "doc_id",
        class_id.alias("class_id"),
        is_kept.alias("kept"),
        "class_size",
        "digest",
    )


def _add_bands(settings: MinHashSettings, vectors: pa.Table) -> pa.Table:
    n_samples = settings.n_bands * settings.band_size
    bands = []
    for keys, weights in zip(vectors["keys"].to_numpy(), vectors["weights"].to_numpy()):
        samples = weighted_samples(keys, weights, n_samples, settings.seed)
        bands.append(band_keys(samples, settings.n_bands))
    vectors = vectors.append_column(
        "size", vectors["keys"].combine_chunks().value_lengths()
    )
    return vectors.append_column("bands", pa.array(bands, pa.list_(pa.int64())))


def _find_duplicate_components(
    vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    banded = vectors.select(F.explode("bands").alias("group"), "node", "size")
    buckets = banded.groupBy("group").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    banded = materialize(banded.join(materialize(buckets.where("n > 1")), "group"))
    is_leader = F.col("node") == F.col("leader")
    candidates = banded.select("leader", "node", "size", "node", is_leader)
    candidates = candidates.toDF(
        "group", "node", "size", "component", "is_probe"
    ).distinct()
    components = connected_components(
        _verify_candidate_pairs(candidates, vectors, settings)
    )

    # Every pair that is still unconnected has a node outside its bucket's largest component.
    non_leaders = _with_component(
        banded.where((F.col("n") > 2) & ~is_leader), components
    )
    mixed_buckets = materialize(
        non_leaders.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("n_classes"),
        )
        .where("n_classes > 1")
    )
    unresolved = non_leaders.join(mixed_buckets, "group").withColumn(
        "is_probe", F.expr("component != largest")
    )
    edges = _verify_candidate_pairs(
        unresolved.select(*candidates.columns), vectors, settings
    )
    return connected_components(components.union(edges))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _verify_candidate_pairs(
    candidates: DataFrame, vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each probe with all nodes in its ``group``; return edges of matching components."""
    candidates = materialize(candidates)
    half_tile = settings.tile_features / 2
    probe_size = F.sum(F.when(F.col("is_probe"), F.col("size")))
    group_size = F.sum("size")
    n_rows = F.least(F.ceil(probe_size / half_tile), F.count_if("is_probe"))
    n_columns = F.least(F.ceil(group_size / half_tile), F.count("*"))
    tile_grids = build_group_lookup(
        candidates,
        ["group"],
        n_rows.alias("n_rows"),
        n_columns.alias("n_columns"),
        (probe_size * n_columns + group_size * n_rows).alias("load"),
    )
    n_tasks = max(
        int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(
            (tile_grids.agg(F.sum("load")).first()[0] or 0) / settings.tile_features
        ),
    )

    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64("node"), n_rows) * n_columns
    row_end = row_start + n_columns - 1
    grid_column = F.pmod(F.xxhash64("node"), n_columns)
    target_tiles = F.sequence(grid_column, n_rows * n_columns - 1, n_columns)
    probe_tiles = F.array_union(target_tiles, F.sequence(row_start, row_end))
    # Materialize now: another Python operator in this stage would need a second worker per core.
    return materialize(
        candidates.join(tile_grids, "group")
        .join(vectors.select("node", "keys", "weights"), "node")
        .withColumn(
            "tile",
            F.explode(F.when(F.col("is_probe"), probe_tiles).otherwise(target_tiles)),
        )
        .select(
            F.pmod(F.xxhash64("group", "tile"), F.lit(n_tasks)).alias("task"),
            *["group", "tile", "component", "keys", "weights"],
            (F.col("is_probe") & tile.between(row_start, row_end)).alias("is_probe"),
            (tile % n_columns == grid_column).alias("is_target"),
        )
        .groupBy("task")
        .applyInArrow(
            partial(_verify_tiles, settings.threshold), "one long, other long"
        )
    )


def _verify_tiles(threshold, seats):
    seats = seats.drop_columns("task").sort_by(
        [("group", "ascending"), ("tile", "ascending")]
    )
    columns = {name: seats[name].to_numpy() for name in seats.column_names}
    edges = []
    for start, length in zip(*find_runs(columns.pop("group"), columns.pop("tile"))):
        tile = {
            name: values[start : start + length] for name, values in columns.items()
        }
        edges += _verify_tile(threshold, **tile)
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _verify_tile(
    threshold, component, keys, weights, is_probe, is_target
) -> list[tuple[int, int]]:
    """Return edges between the components of similar texts, skipping already connected pairs."""
    offsets = lengths_to_offsets(np.fromiter(map(len, keys), np.int64))
    (features, unique_keys), weights = pd.factorize(
        np.concatenate(keys)
    ), np.concatenate(weights)
    totals = np.add.reduceat(weights, offsets[:-1])
    shared_weights = totals - weights[offsets[1:] - 1]
    probe_weights, component, edges = (
        np.zeros(len(unique_keys), np.int64),
        component.copy(),
        [],
    )
    for probe in np.flatnonzero(is_probe):
        max_overlap = np.minimum(shared_weights, shared_weights[probe])
        can_match = max_overlap / (totals + totals[probe] - max_overlap) >= threshold
        targets = np.flatnonzero(
            is_target & can_match & (component != component[probe])
        )
        if not targets.size:
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        sizes = np.diff(offsets)[targets]
        target_indices = concat_ranges(offsets[targets], sizes)
        probe_weights[features[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[features[target_indices]], weights[target_indices]
        )
        probe_weights[features[probe_slice]] = 0
        overlap = np.add.reduceat(min_weights, lengths_to_offsets(sizes)[:-1])
        is_match = overlap / (totals[targets] + totals[probe] - overlap) >= threshold
        matched_components = np.unique(component[targets[is_match]])
        edges += [(component[probe], other) for other in matched_components]
        component[np.isin(component, matched_components)] = component[probe]
    return edges
