"""Test approximate nearest-neighbour search with the LSH prefix forest against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carerota.llm import queries
from carerota.llm.neighbours import ForestSettings, find_nearest_neighbours
from carerota.llm.prefix_forest import HASH_BITS, PrefixForest
from carerota.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.llm.samples import make_df_with_colliding_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_df(spark, points):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    )


def validate_and_compute_recall(neighbours_df, points):
    """Assert that ranks and scores are correct, and return recall@10."""
    rows = collect_sorted_rows(neighbours_df)
    hits = []
    for query_id in range(0, len(points), 100):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in rows if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        hits += [
            expected_id in neighbour_ids
            for expected_id in np.argsort(distances, kind="stable")[:10]
        ]
    return np.mean(hits)


def test_recall_on_full_shards_of_random_vectors_far_from_origin(spark):
    points = np.random.default_rng(1).standard_normal(
        (2 * ForestSettings.shard_rows, 64), np.float32
    )
    points = 5 + points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors = make_vectors_df(spark, points)
    neighbours_df = find_nearest_neighbours(
        vectors,
        vectors.filter("vec_id % 100 = 0"),
        10,
        ForestSettings(block_queries=100),
    )
    assert validate_and_compute_recall(neighbours_df, points) >= 0.9


def test_recall_on_sample_data(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, str(data_dir / "sf0.1")), points
        )
        >= 0.9
    )


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_full_recall_is_exact_regardless_of_partition_count(spark, partitions):
    random = np.random.default_rng(3)
    points = random.standard_normal((1200, 16)) * random.uniform(0.1, 10, (1200, 1))
    vectors = make_vectors_df(spark, points).selectExpr(
        "*", "'x' AS task", "0 AS score", "NULL AS width"
    )
    settings = ForestSettings(recall=1, trees=8, shard_rows=100, block_queries=5)
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: partitions}):
        assert (
            validate_and_compute_recall(
                find_nearest_neighbours(
                    vectors, vectors.filter("vec_id % 100 = 0"), 10, settings
                ),
                points,
            )
            == 1
        )


def test_ascend_yields_each_row_once_at_longest_prefix_across_trees():
    points, query_points = np.split(
        np.random.default_rng(2).standard_normal((1005, 24)), [1000]
    )
    forest = PrefixForest(points, trees=6, seed=0)
    for query_hashes in forest.hash(query_points):
        longest_prefixes = [
            HASH_BITS - int(bits).bit_length()
            for bits in (forest.hash(points) ^ query_hashes).min(axis=1)
        ]
        steps = list(forest.ascend(query_hashes))
        assert steps[0][0] == max(longest_prefixes)
        assert sorted(
            (row, prefix_length) for prefix_length, rows in steps for row in rows
        ) == list(enumerate(longest_prefixes))


def test_search_stops_after_few_candidates_when_neighbours_are_close():
    random = np.random.default_rng(4)
    points = random.standard_normal((100, 64)).repeat(40, axis=0) + random.normal(
        0, 0.2, (4000, 64)
    )
    forest = PrefixForest(points, trees=64, seed=0)
    for query, query_hashes in zip(points[::400], forest.hash(points[::400])):
        distances = np.linalg.norm(points - query, axis=1)
        candidates = set()
        for prefix_length, rows in forest.ascend(query_hashes):
            candidates |= set(rows)
            if (
                forest.miss_chance(query, np.sort(distances)[10], prefix_length)
                <= 0.001
            ):
                break
        assert (
            set(np.argsort(distances)[:11]) <= candidates
            and len(candidates) < len(points) / 20
        )


def test_handles_invalid_vectors_ties_duplicates_and_dimension_mismatches(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    valid_rows = [
        (10, [1, 0]),
        (12, [1, 1]),
        (11, [1, -1]),
        (11, [1, -1]),
        (11, [9, 9]),
        (13, [1, 0]),
    ]
    vectors = make_df_with_colliding_columns(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1, 0]), (20, [1, 0, 0])],
        VECTORS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors,
        vectors.filter("vec_id <= 10 OR vec_id = 20"),
        10,
        ForestSettings(shard_rows=3),
    )
    assert collect_sorted_rows(neighbours_df) == [
        (10, 1, 13, 0),
        (10, 2, 11, 1),
        (10, 3, 12, 1),
    ]


def test_breaks_ties_by_lowest_id_among_many_identical_vectors(spark):
    vectors = make_df_with_colliding_columns(
        spark, [(vec_id, [1, 2 + vec_id % 2]) for vec_id in range(3000)], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors,
        vectors.filter("vec_id = 2"),
        3,
        ForestSettings(trees=8, shard_rows=1000),
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 4),
        (3, 6),
    ]


def test_handles_empty_input(spark):
    empty_df = make_df_with_colliding_columns(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 10).isEmpty()
