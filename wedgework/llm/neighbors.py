"""Approximate nearest neighbours by Euclidean distance: inverted lists, searched by an adaptive dimension scan.

Every vector lies in the list of its nearest centroid, and a query probes only the lists of the centroids near it.
It scans the very nearest first, and the neighbours found there give it a radius. In the other lists, most
candidates then fail a test on their first dimensions (see ``dimension_scan``).

Lists, and the queries that probe them, are hashed into blocks of bounded size, and each pair of blocks is a
task's unit of work. So neither a crowded list nor a popular one is held whole, and queries are never broadcast.

In every table of ``(vec_id, embedding)``, a row takes no part if its id is null, or if its vector is null, empty,
zero, or has a null or non-finite component. Rows that share an id count once, with the least of their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    sequence,
    size,
    xxhash64,
)

from wedgework.functions.arithmetic import deterministic_randint
from wedgework.llm.arrays import lengths_to_offsets
from wedgework.llm.dimension_scan import DimensionScan, squared_distances
from wedgework.plans.checkpoints import materialize
from wedgework.plans.ranking import rank_top_n

SAMPLE_ROWS = 16_384
_SAMPLE_ROWS_PER_LIST = 16
_HELD_OUT_ROWS = 256
_CALIBRATION_NEIGHBORS = 10
_K_MEANS_PASSES = 10
_ROWS_PER_MATMUL = 1024
# The share of a query's lists that it scans without a radius.
_INITIAL_PROBE_FRACTION = 1 / 8
_SEED = 21
_NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """The stored ``rows`` ``(vec_id, embedding, list)``, each list's centroid and size, and the lists to probe."""

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    probes: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.asarray(pc.list_flatten(vectors))
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _centroid_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    centre = np.median(centroids, axis=0)
    for start in range(0, len(vectors), _ROWS_PER_MATMUL):
        yield squared_distances(
            vectors[start : start + _ROWS_PER_MATMUL] - centre, centroids - centre
        )


def _nearest_lists(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in _centroid_distances(vectors, centroids)
        ]
    )


def _k_means(sample: np.ndarray, lists: int) -> np.ndarray:
    centroids = np.random.default_rng(_SEED).permutation(np.unique(sample, axis=0))[
        :lists
    ]
    for _ in range(_K_MEANS_PASSES):
        members = _nearest_lists(sample, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(members, minlength=len(centroids))
        np.add.at(sums, members, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _estimate_num_probes(
    held_out: np.ndarray, sample: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """How many lists hold that share of the true neighbours that held-out rows have in the sample."""
    neighbors = next(_centroid_distances(held_out, sample)).argsort(axis=1)[
        :, :_CALIBRATION_NEIGHBORS
    ]
    places = (
        next(_centroid_distances(held_out, centroids)).argsort(axis=1).argsort(axis=1)
    )
    needed = np.take_along_axis(
        places, _nearest_lists(sample, centroids)[neighbors], axis=1
    )
    return int(np.quantile(needed, recall, method="higher")) + 1


def _list_sizes(rows: DataFrame, lists: int) -> np.ndarray:
    counts = rows.groupBy("list").count().toArrow()
    sizes = np.zeros(lists, np.int64)
    sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def build_index(
    vectors: DataFrame, recall: float = 0.97, sample_rows: int = SAMPLE_ROWS
) -> VectorIndex:
    """Index every usable vector of the commonest length; there is no distance to vectors of another length.

    At most ``sample_rows`` rows, drawn by hash, are collected. They fix the centroids, about one per square root
    of the rows, and the number of probes with which held-out rows reach the ``recall``.
    """
    usable = materialize(_clean_vectors(vectors))
    lengths = usable.groupBy(size("embedding").alias("length")).count()
    dimensions, count = lengths.orderBy(desc("count"), "length").first() or (0, 0)
    if not count:
        return VectorIndex(
            usable.withColumn("list", lit(0)),
            np.zeros((0, 0)),
            np.zeros(0, np.int64),
            0,
        )
    usable = usable.filter(size("embedding") == dimensions)
    drawn = (
        usable.filter(deterministic_randint(count, _SEED, "vec_id") < sample_rows)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
    )
    sample = _to_matrix(drawn.toArrow()["embedding"])
    held_out, sample = np.vsplit(sample, [min(_HELD_OUT_ROWS, len(sample) // 4)])
    centroids = _k_means(
        sample, max(1, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    )
    probes = (
        _estimate_num_probes(held_out, sample, centroids, recall)
        if len(centroids) > 1
        else 1
    )

    def assign(embeddings: pa.Array) -> pa.Array:
        return pa.array(_nearest_lists(_to_matrix(embeddings), centroids), pa.int32())

    rows = materialize(usable.withColumn("list", arrow_udf(assign, "int")("embedding")))
    return VectorIndex(rows, centroids, _list_sizes(rows, len(centroids)), probes)


def _select_probe_lists(index: VectorIndex, k: int) -> Column:
    """A query's ``first`` lists, which hold more than ``k`` vectors if the index does, and its ``later`` ones."""
    centroids = index.centroids
    sizes = index.sizes
    probes = min(index.probes, len(index.sizes))

    def route(distances: np.ndarray) -> pa.StructArray:
        order = distances.argsort(axis=1, kind="stable").astype(np.int32)
        places = np.arange(len(sizes))
        first = (sizes[order].cumsum(axis=1) - sizes[order] <= k) | (
            places < probes * _INITIAL_PROBE_FRACTION
        )
        parts = (first, ~first & (places < probes))
        lists = [
            pa.ListArray.from_arrays(lengths_to_offsets(part.sum(axis=1)), order[part])
            for part in parts
        ]
        return pa.StructArray.from_arrays(lists, ["first", "later"])

    def routes(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(route, _centroid_distances(_to_matrix(embeddings), centroids))
        )

    return arrow_udf(routes, "first array<int>, later array<int>")("embedding")


def _scan_lists(
    index: VectorIndex, visits: DataFrame, scan: DimensionScan, k: int, block_rows: int
) -> DataFrame:
    """For visits ``(vec_id, embedding, radius, list)``, the ``k`` nearest vectors in each block of that list."""

    def blocks_of(sizes: np.ndarray) -> Column:
        counts = ", ".join(map(str, -(-sizes // block_rows)))
        return expr(f"array({counts})[list]")

    def own(blocks: Column) -> Column:
        return deterministic_randint(blocks, _SEED + 1, "vec_id").cast("int")

    def every(blocks: Column) -> Column:
        return explode(sequence(lit(0), blocks - 1))

    def search(queries: pa.Table, stored: pa.Table) -> pa.Table:
        asking = np.zeros(0, np.int64)
        found = np.zeros(0, np.int64)
        distances = np.zeros(0)
        if len(queries) and len(stored):
            stored = stored.sort_by("vec_id")
            own_rows = (
                pc.index_in(queries["vec_id"], stored["vec_id"])
                .fill_null(-1)
                .to_numpy()
            )
            wanted = _to_matrix(queries["embedding"])
            radii = queries["radius"].to_numpy()
            asking, found, distances = scan.nearest(
                wanted, radii, own_rows, _to_matrix(stored["embedding"]), k
            )
        columns = [
            queries["vec_id"].take(asking),
            stored["vec_id"].take(found),
            distances,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    query_blocks = blocks_of(_list_sizes(visits, len(index.sizes)))
    vector_blocks = blocks_of(index.sizes)
    needed = (query_blocks > 0) & (vector_blocks > 0)
    tile = ("list", "query_block", "vector_block")
    queries = visits.filter(needed).select(
        "*", own(query_blocks).alias(tile[1]), every(vector_blocks).alias(tile[2])
    )
    stored = index.rows.filter(needed).select(
        "*", every(query_blocks).alias(tile[1]), own(vector_blocks).alias(tile[2])
    )
    return (
        queries.groupBy(*tile)
        .cogroup(stored.groupBy(*tile))
        .applyInArrow(search, _NEIGHBOR_SCHEMA)
    )


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    significance: float = 1e-3,
    block_dimensions: int = 16,
    block_values: int = 1 << 20,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the ``k`` nearest vectors found for each usable query.

    The score is the exact distance between the original vectors, in double precision. Ranks start at 1, and
    ties go to the smaller id. A query never finds its own id, and gets all other vectors if there are fewer than
    ``k``. An empty index, or a query of another length, gives no rows. A block holds about ``block_values`` numbers.
    """
    if not index.probes:
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    dimensions = index.centroids.shape[1]
    scan = DimensionScan.of(
        np.median(index.centroids, axis=0), block_dimensions, significance, _SEED
    )

    def visit(rows: DataFrame, lists: str, radius: Column) -> DataFrame:
        visits = rows.select(
            "vec_id", "embedding", radius.alias("radius"), explode(lists).alias("list")
        )
        return _scan_lists(index, visits, scan, k, max(1, block_values // dimensions))

    def nearest(found: DataFrame) -> DataFrame:
        return rank_top_n(found, ["query_id"], ["score", "vec_id"], k)

    usable = _clean_vectors(queries).filter(size("embedding") == dimensions)
    routed = materialize(usable.withColumn("route", _select_probe_lists(index, k)))
    first = materialize(nearest(visit(routed, "route.first", lit(math.inf))))
    radii = first.filter(col("place") == k).selectExpr("query_id AS vec_id", "score")
    later = visit(
        routed.join(radii, "vec_id", "left"),
        "route.later",
        coalesce("score", lit(math.inf)),
    )
    return nearest(first.drop("place").unionByName(later)).selectExpr(
        "query_id", "place AS rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, found: DataFrame, k: int = 10
) -> float:
    """The share of the true ``k`` nearest of the queries that is in ``found``; 1 if there are none.

    The truth is found by brute force, in blocks, so pass a small set of queries.
    """
    truth = nearest_neighbors(
        replace(index, probes=len(index.sizes)), queries, k, significance=0
    )
    hits = found.select("query_id", "vec_id", lit(1.0).alias("hit"))
    share = (
        truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if share is None else share
