"""Test nearest-neighbor search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from claimflow.llm import queries
from claimflow.llm.dimension_scan import Quantizer, Tile
from claimflow.llm.neighbors import build_index, measure_recall, search
from tests.support import create_df, read_records, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, list string"


def test_scan_prunes_distant_candidates_after_one_block_and_keeps_neighbors():
    random = np.random.default_rng(0)
    vectors = random.normal(0, 3, (20, 64)).repeat(100, axis=0) + random.normal(
        size=(2000, 64)
    )
    rotated = Quantizer.fit(vectors, 1, 0.9).rotate(vectors)
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    radius = np.sort(distances)[10]
    blocks = np.hsplit(rotated, 4)
    assert (
        len(
            Tile(np.arange(2000), blocks[:1], vectors).survivors(
                rotated[0], radius, 2.1
            )
        )
        <= 110
    )
    candidates = Tile(np.arange(2000), blocks, vectors).survivors(
        rotated[0], radius, 2.1
    )
    assert candidates.tolist() == np.flatnonzero(distances <= radius).tolist()


def test_query_has_exact_scores_and_high_recall(spark, samples):
    records = sorted(
        read_records(samples / "sf0.1", "embeddings"),
        key=lambda record: record["vec_id"],
    )
    vectors = np.array([record["embedding"] for record in records])
    result = rows(queries.nearest_neighbors(spark, str(samples / "sf0.1")))
    hits = 0
    assert [row[:2] for row in result] == list(
        product(range(0, len(vectors), 100), range(1, 11))
    )
    assert result == sorted(result, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbor_id, score in result:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert score == pytest.approx(distances[neighbor_id], rel=1e-14)
        hits += neighbor_id in np.argsort(distances)[1:11]
    assert hits / len(result) >= 0.9


def test_splits_duplicate_vectors_across_tiles_and_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 20))
    vectors[::3] = vectors[0]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector.tolist(), "mine") for vec_id, vector in enumerate(vectors)],
    )
    index = build_index(vectors_df, sample_rows=500, tile_rows=50)
    tile_sizes = [size for (size,) in rows(index.tiles, "size(ids)")]
    assert sum(tile_sizes) == 900 and max(tile_sizes) < 80
    neighbors_df = search(index, vectors_df.filter("vec_id = 3"), k=4)
    assert rows(neighbors_df, "rank", "vec_id", "score") == [
        (1, 0, 0),
        (2, 6, 0),
        (3, 9, 0),
        (4, 12, 0),
    ]
    assert measure_recall(index, vectors_df.filter("vec_id % 4 = 0")) >= 0.9


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [4.0, 5.0]),
        (2, [0.0, 1.0]),
        (3, [1.0, 2.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(*row, None) for row in [*valid_vector_rows, *enumerate(invalid_vectors, 10)]],
    )
    result = rows(
        search(build_index(vectors_df), vectors_df.filter("vec_id IS DISTINCT FROM 2"))
    )
    assert result == [
        (1, 1, 3, 1),
        (1, 2, 2, 5),
        (3, 1, 1, 1),
        (3, 2, 2, math.sqrt(18)),
    ]
    assert rows(search(build_index(vectors_df.limit(0)), vectors_df)) == []
