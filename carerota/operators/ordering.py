"""Distributed row numbering, ranking and lag that never require a whole group in one task.

A plain window function sends each group, or the whole table if unpartitioned, through one task. Here
the rows are range-partitioned on the full sort key, which stays balanced for any key distribution.
Each range is processed independently and then adjusted using a summary of the preceding ranges. The
ranges are materialized in between, because Spark resamples the boundaries every time it sorts.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carerota.session import shuffle_partitions
from carerota.sources.scratch import materialize
from carerota.sources.tables import create_small_dataframe

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` must have no ties."""
    return with_file_order_row_number(
        materialize(df.orderBy(*order_by)), output_col, start
    )


def with_file_order_row_number(
    sorted_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers in file order to a table produced by a single sorted write."""
    indexed_df = sorted_df.select(
        "*",
        F.col("_metadata.file_name").alias("_range"),
        (F.col("_metadata.row_index") + start).alias(output_col),
    )
    return _add_range_offsets(indexed_df, output_col, F.count("*"))


def with_prefix_sum(
    df: DataFrame, order_by: SortOrder, weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``weight_col`` over all preceding rows in ``order_by`` order."""
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sums_df = _range_partition(df, order_by).withColumn(
        output_col, F.coalesce(F.sum(weight_col).over(preceding_window), F.lit(0))
    )
    return _add_range_offsets(
        materialize(partial_sums_df), output_col, F.sum(weight_col)
    )


def rank_rows(
    df: DataFrame, sort_col: str, descending: bool = False, tiebreak_col: str = "id"
) -> DataFrame:
    """Sort by ``sort_col`` and add the rank as ``position``: 1 plus the number of rows strictly before.

    Null sorts as the greatest value, as in most SQL databases. Tied rows are sorted by ``tiebreak_col``
    and may span any number of ranges.
    """
    sort_order = (
        F.desc_nulls_first(sort_col) if descending else F.asc_nulls_last(sort_col)
    )
    # Rebalance first: a sort reads its input twice, and this input is usually a selective scan of a large table.
    sorted_df = materialize(df.hint("rebalance").orderBy(sort_order, tiebreak_col))
    indexed_df = sorted_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )

    sort_value = F.struct(F.isnull(sort_col), sort_col)
    row_index = F.col("_row")
    last_tie_start = (
        F.min_by(row_index, F.struct(sort_value, row_index))
        if descending
        else F.max_by(row_index, F.struct(sort_value, -row_index))
    )
    boundary_values = (
        agg_func(sort_value, row_index).cast("string")
        for agg_func in (F.min_by, F.max_by)
    )
    range_stats = (
        indexed_df.groupBy("_file")
        .agg(F.count("*"), *boundary_values, last_tie_start)
        .collect()
    )
    range_offsets = []
    offset = 0
    previous_value = None
    previous_position = None
    for file_name, row_count, first_value, last_value, tie_start in sorted(
        range_stats, key=lambda stats: _natural_sort_key(stats[0])
    ):
        first_position = (
            previous_position if first_value == previous_value else offset + 1
        )
        range_offsets.append((file_name, len(range_offsets), offset, first_position))
        previous_value = last_value
        previous_position = offset + tie_start + 1 if tie_start else first_position
        offset += row_count

    offsets_df = create_small_dataframe(
        df.sparkSession,
        range_offsets,
        "_file string, _range int, _offset bigint, _first bigint",
    )
    local_rank = F.rank().over(Window.partitionBy("_range").orderBy(sort_order))
    return (
        indexed_df.join(F.broadcast(offsets_df), "_file")
        .repartitionById(
            max(len(range_offsets), shuffle_partitions(df.sparkSession)), "_range"
        )
        .select(
            *df.columns,
            F.when(local_rank == 1, F.col("_first"))
            .otherwise(F.col("_offset") + local_rank)
            .alias("position"),
        )
        .sortWithinPartitions("position", tiebreak_col)
    )


def top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order_by`` order, with a 1-based ``position``."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries.row").alias("index", "row"))
        .select("row.*", (F.col("index") + 1).alias("position"))
    )


def with_position_and_lag(
    df: DataFrame, group_col: str, order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add a row number and a lagged value within groups of any size. ``order_by`` must have no ties.

    ``position`` is the 1-based row number within the group, and ``previous`` is the last non-null
    ``value_col`` on an earlier row of the group.
    """
    range_window = Window.partitionBy("_range", group_col).orderBy(*order_by)
    partial_df = materialize(
        _range_partition(df, [group_col, *order_by]).select(
            "*",
            F.row_number().over(range_window).cast("long").alias("position"),
            F.last(value_col, True)
            .over(range_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("previous"),
            F.lead("_range").over(range_window).isNull().alias("_last"),
        )
    )

    # A range boundary splits at most one group, so there is at most one carry-over row per range.
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = partial_df.filter("_last").select(
        F.col("_range").alias("_into"),
        F.col(group_col).alias("_group"),
        F.sum("position").over(preceding_window).alias("_rows"),
        F.last(F.coalesce(value_col, "previous"), True)
        .over(preceding_window)
        .alias("_carried"),
    )
    join_condition = (F.col("_range") == F.col("_into")) & F.col(group_col).eqNullSafe(
        F.col("_group")
    )
    return partial_df.join(
        F.broadcast(carryover_df.filter(F.col("_rows") > 0)), join_condition, "left"
    ).select(
        *df.columns,
        (F.col("position") + F.coalesce("_rows", F.lit(0))).alias("position"),
        F.coalesce("previous", "_carried").alias("previous"),
    )


def binary_search(boundaries: Sequence, value: Column) -> Column:
    """Return the index of the last of the ascending ``boundaries`` that is at most ``value``, or 0 if none is."""
    boundary_array = F.lit(list(boundaries))
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(boundary_array, index + stride) <= value, index + stride
        ).otherwise(index),
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_range``, for use in window functions.

    A window would otherwise hash-partition the ranges, giving some tasks several and others none.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return partitioned_df.repartitionById(shuffle_partitions(df.sparkSession), "_range")


def _add_range_offsets(df: DataFrame, output_col: str, size_agg: Column) -> DataFrame:
    """Add the total size of all preceding ranges to ``output_col``. There is one range per shuffle partition."""
    df = df.withColumn("_range", F.col("_range").cast("string"))
    sizes = dict(df.groupBy("_range").agg(size_agg).collect())
    ranges = sorted(sizes, key=_natural_sort_key)
    offsets = zip(ranges, accumulate((sizes[label] for label in ranges), initial=0))
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range string, _offset bigint"
    )
    return (
        df.join(F.broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_range", "_offset")
    )


def _natural_sort_key(label: str) -> tuple[int, str]:
    """Return a sort key that puts range 10 after range 9, for numbers and for numbered file names."""
    return len(label), label
