"""Test the generic operators against brute-force results, including heavily skewed keys."""

from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from carerota.operators.combine import skew_safe_join
from carerota.operators.graphs import (
    connected_components,
    find_cycles,
    compute_topological_levels,
)
from carerota.operators.intervals import DateIntervals
from carerota.operators.ordering import (
    with_position_and_lag,
    with_row_number,
    rank_rows,
    top_k_rows,
    with_prefix_sum,
)
from carerota.operators.recurrence import repeat_rows
from carerota.operators.skew import split_hot_partitions
from carerota.session import temporary_settings
from carerota.sources.tables import create_small_dataframe
from tests.support import day, collect_rows, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, how):
    left_df = create_small_dataframe(
        spark,
        [(0, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e")],
        "key int, mine string",
    )
    right_df = create_small_dataframe(
        spark, [(0, "x"), (1, "y"), (None, "z")], "key int, theirs string"
    )
    assert collect_sorted_rows(
        skew_safe_join(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_split_hot_partitions_preserves_rows_and_leaves_balanced_partitions(
    spark, hot_key
):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    )
    balanced_df, hot_df = split_hot_partitions(df, "key")
    assert collect_sorted_rows(balanced_df.union(hot_df)) == collect_sorted_rows(df)
    assert (hot_key,) not in collect_sorted_rows(balanced_df, "key")
    partition_sizes = collect_sorted_rows(
        balanced_df.repartition("key").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) < (500,)


def test_skew_safe_join_splits_hot_key_when_joining_to_aggregate(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, numPartitions=12).select(
        skewed_key.alias("key"), F.md5(F.hex("id")).alias("text")
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), "key")
    low_threshold_settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with temporary_settings(spark, low_threshold_settings):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skew_safe_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(5000).withColumn("key", F.when(F.col("id") < 10, F.col("id")))
    joined_df = skew_safe_join(
        df, spark.range(5).selectExpr("id AS key", "true AS found"), "key"
    )
    by_partition = joined_df.withColumn("part", F.spark_partition_id()).groupBy("part")
    partition_stats = collect_sorted_rows(
        by_partition.agg(F.count("*"), F.count("found"))
    )
    assert (
        max(size for _, size, _ in partition_stats) < 1200
        and sum(match_count for _, _, match_count in partition_stats) == 5
    )


def test_with_row_number_is_consecutive_across_partitions_and_files(spark):
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "70"}):
        numbered_df = with_row_number(
            spark.range(0, 3000, 3).repartition(4), [F.desc("id")], "n", start=10
        )
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate(range(2997, -1, -3), start=10)
    )


def test_with_prefix_sum_sums_all_preceding_rows(spark):
    weights = Random(1).choices(range(2**31 - 9, 2**31), k=400)
    prefix_sum_df = with_prefix_sum(
        create_small_dataframe(spark, enumerate(weights), "id int, weight int"),
        ["id"],
        "weight",
        "before",
    )
    assert collect_sorted_rows(prefix_sum_df, "id", "before") == list(
        enumerate(accumulate(weights[:-1], initial=0))
    )


@pytest.mark.parametrize(
    ("descending", "expected"),
    [
        (False, [(0, 1), (5, 2), (5, 2), (7, 4), (None, 5), (None, 5)]),
        (True, [(None, 1), (None, 1), (7, 3), (5, 4), (5, 4), (0, 6)]),
    ],
)
def test_rank_rows_gives_ties_equal_rank_and_sorts_null_as_greatest(
    spark, descending, expected
):
    df = create_small_dataframe(
        spark, enumerate([5, None, 0, 7, None, 5]), "id int, value int"
    )
    assert (
        collect_rows(rank_rows(df, "value", descending), "value", "position")
        == expected
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rank_rows_handles_ties_across_range_partitions(spark, descending):
    values = Random(5).choices(range(12), [1, 1, 40, 1, 1, 1, 9, 1, 1, 9, 1, 1], k=600)
    sorted_values = sorted(values, reverse=descending)
    expected = sorted(
        (sorted_values.index(value) + 1, row_id) for row_id, value in enumerate(values)
    )
    ranked_df = rank_rows(
        create_small_dataframe(spark, enumerate(values), "id int, value int"),
        "value",
        descending,
    )
    assert collect_rows(ranked_df, "position", "id") == expected


def test_top_k_rows_handles_fewer_than_k_rows(spark):
    df = create_small_dataframe(
        spark, [("b", 2), ("c", 5), ("a", 2)], "name string, n int"
    )
    assert collect_rows(top_k_rows(df, [-F.col("n"), "name"], 9)) == [
        ("c", 5, 1),
        ("a", 2, 2),
        ("b", 2, 3),
    ]


def test_with_position_and_lag_handles_hot_group_across_range_partitions(spark):
    rng = Random(2)
    groups = rng.choices([1, 2, 3, 4], [1, 30, 1, 8], k=900)
    # Non-null values are sparse enough that some range partitions of the hot group contain only nulls.
    rows = sorted(
        (group, step, step if rng.random() < 0.008 else None)
        for step, group in enumerate(groups)
    )
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        last_non_null = None
        for position, row in enumerate(group_rows, start=1):
            expected.append((*row, position, last_non_null))
            last_non_null = last_non_null if row[2] is None else row[2]
    lagged_df = with_position_and_lag(
        create_small_dataframe(spark, rows, "group int, step int, value int"),
        "group",
        ["step"],
        "value",
    )
    assert collect_sorted_rows(lagged_df) == expected


def test_repeat_rows_handles_block_boundaries(spark):
    counts = [None, -1, 0, 1, 1024, 1025, 5000]
    repeated_df = repeat_rows(
        create_small_dataframe(spark, enumerate(counts), "id int, n int"),
        "id",
        F.col("n"),
    )
    assert collect_sorted_rows(repeated_df, "id", "step") == [
        (row_id, step) for row_id, n in enumerate(counts) for step in range(n or 0)
    ]


class TestDayWindows:
    WINDOWS = DateIntervals("key", "start", "end")

    @pytest.fixture
    def windows(self):
        """Return reversed, single-day, short, long and open-ended intervals before and after the Unix epoch."""
        rng, rows = Random(3), []
        for interval_id in range(150):
            start = day("1968-01-01") + timedelta(rng.randrange(1500))
            length = rng.choice([-1, 0, 0, 1, 5, 31, 32, 200, 1023, 1024, 3000, None])
            end = None if length is None else start + timedelta(length)
            rows.append(
                (interval_id, rng.choice([1, 1, 2]), rng.randrange(12), start, end)
            )
        return rows

    @pytest.fixture
    def days(self):
        return [
            (key, day("1967-12-01") + timedelta(offset))
            for key in (1, 2, 3)
            for offset in range(0, 3000, 17)
        ]

    def frames(self, spark, windows, days):
        return (
            create_small_dataframe(
                spark, windows, "id int, key int, holder int, start date, end date"
            ),
            create_small_dataframe(spark, days, "key int, day date"),
        )

    def covering(self, windows, key, date):
        return [
            (interval_id, holder)
            for interval_id, k, holder, start, end in windows
            if k == key and start <= date <= (end or date)
        ]

    def test_join_finds_every_covering_window_once(self, spark, windows, days):
        intervals_df, dates_df = self.frames(spark, windows, days)
        expected = [
            (key, date, interval_id)
            for key, date in days
            for interval_id, _ in self.covering(windows, key, date)
        ]
        assert (
            collect_sorted_rows(
                self.WINDOWS.join(dates_df, intervals_df, "day"), "key", "day", "id"
            )
            == expected
        )

    def test_least_returns_minimum_id_of_covering_windows(self, spark, windows, days):
        intervals_df, dates_df = self.frames(spark, windows, days)
        expected = [
            (*key_date, min(matches)[0])
            for key_date in days
            if (matches := self.covering(windows, *key_date))
        ]
        assert (
            collect_sorted_rows(self.WINDOWS.least(intervals_df, "id", dates_df, "day"))
            == expected
        )

    def test_join_salts_a_key_with_many_windows(
        self, spark, windows, days, monkeypatch
    ):
        monkeypatch.setattr("carerota.operators.intervals._WINDOWS_PER_SALT", 20)
        self.test_join_finds_every_covering_window_once(spark, windows, days)

    def test_coverage_counts_windows_and_distinct_holders(self, spark, windows, days):
        intervals_df, dates_df = self.frames(spark, windows, days)
        holders_by_key_date = {
            key_date: [holder for _, holder in self.covering(windows, *key_date)]
            for key_date in days
        }
        expected = [
            (*key_date, len(set(holders)), len(holders))
            for key_date, holders in holders_by_key_date.items()
        ]
        assert (
            collect_sorted_rows(
                self.WINDOWS.coverage(intervals_df, "holder", dates_df, "day")
            )
            == expected
        )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1500, node) for node in range(1000, 1400)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    ignored_edges = [(3000, 3000), (3001, None)]
    components_df = connected_components(
        create_small_dataframe(
            spark,
            chain_edges + star_edges + cycle_edges + ignored_edges,
            "a int, b int",
        )
    )
    expected_components = [range(301), [*range(1000, 1400), 1500], range(2000, 2003)]
    assert collect_sorted_rows(components_df) == [
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    ]


def test_topological_levels_are_longest_path_lengths_and_null_when_blocked_by_cycles(
    spark,
):
    rng = Random(4)
    dag_edges = [
        (node, rng.randrange(node))
        for node in range(1, 60)
        for _ in range(rng.randint(1, 3))
    ]
    chain_edges = [(node + 1, node) for node in range(59, 700)]
    blocked_edges = [
        (801, 802),
        (802, 803),
        (803, 801),
        (803, 5),
        (804, 803),
        (804, 700),
        (900, 900),
    ]
    levels = {0: 0}
    for node, dependency in sorted(dag_edges + chain_edges):
        levels[node] = max(levels.get(node, 0), levels[dependency] + 1)
    expected = [
        *sorted(levels.items())[1:],
        *((node, None) for node in (801, 802, 803, 804, 900)),
    ]
    assert (
        collect_sorted_rows(
            compute_topological_levels(
                create_small_dataframe(
                    spark,
                    dag_edges + chain_edges + blocked_edges,
                    "node int, needs int",
                )
            )
        )
        == expected
    )


def test_find_cycles_returns_mutually_reachable_nodes(spark):
    rng = Random(6)
    random_edges = [
        (base + rng.randrange(12), base + rng.randrange(12))
        for base in [*range(0, 240, 12)] * 16
    ]
    edges = [
        *random_edges,
        *((1000 + node, 1000 + (node + 1) % 60) for node in range(60)),
    ]
    transitive_closure = set(edges)
    while (
        new_pairs := {(a, d) for a, b in transitive_closure for c, d in edges if b == c}
        - transitive_closure
    ):
        transitive_closure |= new_pairs
    mutually_reachable = transitive_closure & {(b, a) for a, b in transitive_closure}
    expected = dict(sorted(mutually_reachable, reverse=True)).items()
    assert collect_sorted_rows(
        find_cycles(create_small_dataframe(spark, edges, "node int, needs int"))
    ) == sorted(expected)
