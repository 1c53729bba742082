"""Approximate nearest neighbor search by Euclidean distance, using inverted lists (IVF) and an adaptive dimension scan.

Vectors are rows of ``vec_id`` and ``embedding``. Each is stored in the inverted list of its nearest centroid. Lists
are split into tiles, and the queries that probe a list into blocks, so that a task holds one tile and one block
regardless of skew in list sizes. A query first scans its closest lists exhaustively. This gives a search radius,
which ``dimension_scan`` uses to prune most candidates in the remaining probed lists early.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.arrays import lengths_to_offsets, to_list_array
from claimflow.llm.dimension_scan import (
    Quantizer,
    Tile,
    find_nearest_centroids,
    rank_centroids,
)
from claimflow.llm.frames import bounded_sample, with_computed_columns
from claimflow.sources.parallelism import get_shuffle_partitions
from claimflow.sources.scratch import stage

BLOCK_DIMENSIONS = 16
TILE_ROWS = 2048

# The exhaustive first pass scans enough of a query's closest lists to cover this many vectors per requested neighbor.
_CLOSEST_ROWS_PER_NEIGHBOR = 32

_TILE_SCHEMA = (
    "list int, tile long, ids array<long>, blocks array<binary>, originals binary"
)
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the quantizer, the size of each inverted list, and the lists stored as one row per tile."""

    quantizer: Quantizer
    list_sizes: np.ndarray
    tiles: DataFrame
    tile_rows: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, and deduplicate by id, keeping the maximum vector."""
    typed = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_vectors = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def _count_splits_per_list(
    df: DataFrame, output_col: str, rows_per_split: int
) -> DataFrame:
    """Return the number of splits for each list. The result is small: there are no more lists than sampled vectors."""
    return df.groupBy("list").agg(
        F.ceil(F.count("*") / rows_per_split).alias(output_col)
    )


def build_index(
    vectors: DataFrame,
    sample_rows: int = 20_000,
    target_recall: float = 0.98,
    tile_rows: int = TILE_ROWS,
) -> VectorIndex:
    """Build an index of the n valid vectors, with about sqrt(n) inverted lists.

    The centroids, and the number of probes needed for ``target_recall``, are fitted on at most ``sample_rows``
    vectors, and the number of lists is capped at 1/24 of the sample size. Rows are dropped if the id is null, or if
    the vector is null, empty or all zeros, contains a null or non-finite value, or does not have the most common
    length. Duplicate ids are resolved by keeping the maximum vector. Other columns are ignored, and empty input
    gives an empty index.
    """
    valid_vectors = stage(_filter_valid_vectors(vectors))
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    sample = (
        _to_matrix(
            bounded_sample(valid_vectors, sample_rows, "vec_id").toArrow()["vector"]
        )
        if num_vectors
        else np.ones((1, 1))
    )
    quantizer = Quantizer.fit(sample, math.isqrt(num_vectors), target_recall)
    quantizer_bc = vectors.sparkSession.sparkContext.broadcast(quantizer)

    def assign_lists(batch: pa.Array) -> list:
        return [
            find_nearest_centroids(
                quantizer_bc.value.rotate(_to_matrix(batch)),
                quantizer_bc.value.centroids,
            )
        ]

    def serialize_tile(group: pa.Table) -> pa.Table:
        originals = _to_matrix(group["vector"])
        blocks = np.hsplit(
            quantizer_bc.value.rotate(originals),
            range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS),
        )
        payload = {
            "blocks": [[block.tobytes() for block in blocks]],
            "originals": [originals.tobytes()],
        }
        return pa.table(
            {
                "list": group["list"][:1],
                "tile": group["tile"][:1],
                "ids": [group["vec_id"].to_numpy()],
                **payload,
            }
        )

    assigned = stage(
        with_computed_columns(valid_vectors, "list int", assign_lists, F.col("vector"))
    )
    size_by_list = dict(assigned.groupBy("list").count().collect())
    with_tile_counts = assigned.join(
        F.broadcast(_count_splits_per_list(assigned, "tiles", tile_rows)), "list"
    )
    tile_groups = with_tile_counts.withColumn(
        "tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles"))
    ).groupBy("list", "tile")
    list_sizes = np.array(
        [size_by_list.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
    )
    return VectorIndex(
        quantizer,
        list_sizes,
        stage(tile_groups.applyInArrow(serialize_tile, _TILE_SCHEMA)),
        tile_rows,
    )


def _with_probe_lists(
    queries: DataFrame, index: VectorIndex, k: int, probes: int
) -> DataFrame:
    """Add the lists each query probes: ``closest`` for the first pass and ``further`` for the second.

    The ``closest`` lists contain more than k vectors whenever the index does.
    """
    index_metadata_bc = queries.sparkSession.sparkContext.broadcast(
        (index.quantizer, index.list_sizes)
    )

    def select_probe_lists(vectors: pa.Array) -> list:
        (quantizer, list_sizes), closest, further = index_metadata_bc.value, [], []
        for ranked_lists in rank_centroids(
            quantizer.rotate(_to_matrix(vectors)), quantizer.centroids
        ):
            num_closest = (
                np.searchsorted(
                    np.cumsum(list_sizes[ranked_lists]), k * _CLOSEST_ROWS_PER_NEIGHBOR
                )
                + 1
            )
            closest.append(ranked_lists[:num_closest].astype(np.int32))
            further.append(ranked_lists[num_closest:probes].astype(np.int32))
        return [
            to_list_array(
                np.concatenate(lists), lengths_to_offsets(list(map(len, lists)))
            )
            for lists in (closest, further)
        ]

    return with_computed_columns(
        queries,
        "closest array<int>, further array<int>",
        select_probe_lists,
        F.col("vector"),
    )


def _scan_lists(
    queries: DataFrame, lists_col: str, index: VectorIndex, k: int, margin: float
) -> DataFrame:
    """Return the k nearest vectors within each query's ``radius`` from every tile of the lists in ``lists_col``."""
    quantizer_bc = queries.sparkSession.sparkContext.broadcast(index.quantizer)

    def scan_tile(query_block: pa.Table, tile_table: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for row in tile_table.to_pylist() if len(query_block) else []:
            ids, query_vectors = np.array(row["ids"]), _to_matrix(query_block["vector"])
            buffers = [row["originals"], *row["blocks"]]
            originals, *dimension_blocks = (
                np.frombuffer(buffer).reshape(len(ids), -1) for buffer in buffers
            )
            tile = Tile(ids, dimension_blocks, originals)
            query_radii = zip(
                query_block["query_id"].to_pylist(), query_block["radius"].to_pylist()
            )
            for (query_id, radius), vector, rotated in zip(
                query_radii, query_vectors, quantizer_bc.value.rotate(query_vectors)
            ):
                if len(candidate_rows := tile.survivors(rotated, radius, margin)):
                    neighbor_ids, distances = tile.nearest(
                        candidate_rows[ids[candidate_rows] != query_id], vector, k
                    )
                    results.append(
                        (np.full(len(neighbor_ids), query_id), neighbor_ids, distances)
                    )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    probes = queries.select(
        "query_id", "vector", "radius", F.explode(lists_col).alias("list")
    )
    last_tiles = index.tiles.groupBy("list").agg(F.max("tile").alias("last_tile"))
    grid = F.broadcast(
        stage(
            _count_splits_per_list(probes, "query_blocks", index.tile_rows).join(
                last_tiles, "list"
            )
        )
    )
    query_blocks = probes.join(grid, "list").selectExpr(
        *probes.columns,
        "pmod(xxhash64(query_id), query_blocks) AS block",
        "explode(sequence(0L, last_tile)) AS tile",
    )
    tiles = index.tiles.join(grid, "list").selectExpr(
        *index.tiles.columns, "explode(sequence(0L, query_blocks - 1)) AS block"
    )
    # An explicit partition count stops Spark from coalescing partitions because their input is small.
    group_keys = ["list", "tile", "block"]
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    query_blocks, tiles = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (query_blocks, tiles)
    )
    return query_blocks.cogroup(tiles).applyInArrow(scan_tile, _CANDIDATE_SCHEMA)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    probes: int | None = None,
    margin: float = 2.1,
) -> DataFrame:
    """Return the approximate k nearest neighbors: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact distance, and ties are broken by the lower id. A query is never its own neighbor, and
    returns all other vectors if there are fewer than k. Queries that ``build_index`` would drop return no rows.
    Raising ``probes`` above the index default, or widening the pruning ``margin``, increases both recall and cost.
    """
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == len(index.quantizer.center))
        .toDF("query_id", "vector")
    )
    valid_queries = stage(
        _with_probe_lists(valid_queries, index, k, probes or index.quantizer.probes)
    )
    first_pass = stage(
        _select_top_k(
            _scan_lists(
                valid_queries.withColumn("radius", F.lit(math.inf)),
                "closest",
                index,
                k,
                margin,
            ),
            k,
        )
    )
    radii = first_pass.groupBy("query_id").agg(F.max("score").alias("radius"))
    return _select_top_k(
        first_pass.drop("rank").union(
            _scan_lists(
                valid_queries.join(radii, "query_id"), "further", index, k, margin
            )
        ),
        k,
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of ``search``, measured against a brute-force scan with no pruning."""
    exact = search(index, queries, k, probes=len(index.list_sizes), margin=math.inf)
    approximate = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(1).alias("is_found")
    )
    recall = (
        exact.join(approximate, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("is_found", F.lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall
