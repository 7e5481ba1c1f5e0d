"""Date interval operators: range joins, coverage counts and merging.

Joining dated rows to intervals on the key alone compares every pair within a key. These operators
first reduce each key to its distinct dates, whose number is bounded by the calendar regardless of row
count. Every window function here runs over those distinct dates.

For range joins, an interval is split exactly into aligned *blocks* of 1, 4, 16, ... days, at most
six per size. A date falls in one block of each size, so an equi-join on the block finds exactly the
intervals that cover it, however long they are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.session import shuffle_partitions

_BLOCK_KEY = ["_level", "_block"]
_WINDOWS_PER_SALT = 256


@dataclass(frozen=True)
class DateIntervals:
    """The names of the key, start and end columns of a table of date intervals.

    Both bounds are inclusive and a null end is open-ended. An interval with a null key or start, or
    one that ends before it starts, is empty.
    """

    key: str
    start: str
    end: str

    def covers(self) -> Column:
        """Return whether an interval covers at least one day."""
        return all_not_null(self.start) & (
            F.col(self.end).isNull() | (F.col(self.end) >= F.col(self.start))
        )

    def covering(self, intervals_df: DataFrame) -> DataFrame:
        """Filter to intervals that have a non-null key and cover at least one day."""
        return intervals_df.filter(all_not_null(self.key) & self.covers())

    def least(
        self,
        intervals_df: DataFrame,
        value_col: str,
        dated_df: DataFrame,
        date_col: str,
    ) -> DataFrame:
        """Return the minimum ``value_col`` of the covering intervals per key and covered date in ``dated_df``.

        Each block is pre-aggregated to its minimum before the join, so interval-date pairs are never built.
        """
        calendars_df = (
            self._days(dated_df, date_col)
            .groupBy(self.key)
            .agg(*_calendar_aggregates(date_col))
        )
        blocks_df = (
            self._blocks(intervals_df, calendars_df)
            .groupBy(self.key, *_BLOCK_KEY)
            .agg(F.min(value_col).alias(value_col))
        )
        candidates_df = _build_probe_keys(calendars_df, date_col).join(
            blocks_df, [self.key, *_BLOCK_KEY]
        )
        return candidates_df.groupBy(self.key, date_col).agg(
            F.min(value_col).alias(value_col)
        )

    def join(
        self, dated_df: DataFrame, intervals_df: DataFrame, date_col: str
    ) -> DataFrame:
        """Join each dated row to every interval that covers it, without building non-matching pairs.

        For a key with many intervals, the intervals are salted and the dates replicated per salt. The partition
        count is fixed before the join multiplies the rows, because input size does not reflect the work.
        """
        num_partitions = shuffle_partitions(dated_df.sparkSession)
        num_salts = F.col("_salts")
        num_salts_agg = F.least(
            F.ceil(F.count_if(F.isnull(date_col)) / _WINDOWS_PER_SALT),
            F.lit(num_partitions),
        ).alias("_salts")
        combined_df = self._days(dated_df, date_col).unionByName(
            self.covering(intervals_df).select(self.key), allowMissingColumns=True
        )
        calendars_df = (
            combined_df.groupBy(self.key)
            .agg(*_calendar_aggregates(date_col), num_salts_agg)
            .filter((num_salts > 0) & all_not_null("_first"))
        )
        blocks_df = self._blocks(intervals_df, calendars_df).withColumn(
            "_salt", F.pmod(F.xxhash64(*intervals_df.columns), num_salts)
        )
        probes_df = _build_probe_keys(calendars_df, date_col).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys = [self.key, *_BLOCK_KEY, "_salt"]
        matched_df = blocks_df.repartition(num_partitions, *join_keys).join(
            probes_df.repartition(num_partitions, *join_keys), join_keys
        )
        return matched_df.select(*intervals_df.columns, date_col).join(
            dated_df, [self.key, date_col]
        )

    def coverage(
        self,
        intervals_df: DataFrame,
        holder_col: str,
        dated_df: DataFrame,
        date_col: str,
    ) -> DataFrame:
        """Count covering intervals (``windows``) and their distinct ``holders`` per key and date in ``dated_df``.

        Uses a sweep line: each interval adds 1 on its start date and subtracts 1 the day after its end, so
        the cost does not depend on how long the intervals are or how many overlap.
        """
        start_event = F.struct(
            F.col(self.start).alias(date_col), F.lit(1).alias("windows")
        )
        end_event = F.struct(
            F.date_add(self.end, 1).alias(date_col), F.lit(-1).alias("windows")
        )
        active_count = F.sum("windows").over(
            Window.partitionBy(self.key, holder_col).orderBy(date_col)
        )
        deltas_df = (
            self.covering(intervals_df.filter(all_not_null(holder_col)))
            .select(self.key, holder_col, F.inline(F.array(start_event, end_event)))
            .filter(all_not_null(date_col))
            .groupBy(self.key, holder_col, date_col)
            .agg(F.sum("windows").alias("windows"))
            .withColumn(
                "holders",
                (active_count > 0).cast("int")
                - (active_count > F.col("windows")).cast("int"),
            )
        )
        query_dates_df = self._days(dated_df, date_col).withColumn("asked", F.lit(True))
        running_window = Window.partitionBy(self.key).orderBy(date_col)
        return (
            deltas_df.unionByName(query_dates_df, allowMissingColumns=True)
            .groupBy(self.key, date_col)
            .agg(
                F.coalesce(
                    F.sum(F.sum("holders")).over(running_window), F.lit(0)
                ).alias("holders"),
                F.coalesce(
                    F.sum(F.sum("windows")).over(running_window), F.lit(0)
                ).alias("windows"),
                F.bool_or("asked").alias("asked"),
            )
            .filter("asked")
            .drop("asked")
        )

    def merge(self, intervals_df: DataFrame, holder_col: str) -> DataFrame:
        """Merge overlapping or adjacent intervals per key and holder, counting the originals in ``windows``."""
        group_cols = [self.key, holder_col]
        open_end_sentinel = F.lit(2**62)
        # Represent the exclusive end as an epoch day, so that an open end can sort after any date.
        exclusive_end = F.coalesce(
            F.unix_date(self.end).cast("long") + 1, open_end_sentinel
        )
        start_window = Window.partitionBy(*group_cols).orderBy(self.start)
        previous_max_end = F.max("_reach").over(
            start_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_end = F.date_from_unix_date(
            (F.nullif(F.max("_reach"), open_end_sentinel) - 1).cast("int")
        )
        return (
            self.covering(intervals_df.filter(all_not_null(holder_col)))
            .groupBy(*group_cols, self.start)
            .agg(F.max(exclusive_end).alias("_reach"), F.count("*").alias("windows"))
            .withColumn("_after_gap", F.unix_date(self.start) > previous_max_end)
            .withColumn("_period", F.count_if("_after_gap").over(start_window))
            .groupBy(*group_cols, "_period")
            .agg(
                F.min(self.start).alias(self.start),
                merged_end.alias(self.end),
                F.sum("windows").alias("windows"),
            )
            .drop("_period")
        )

    def _days(self, dated_df: DataFrame, date_col: str) -> DataFrame:
        return dated_df.filter(all_not_null(self.key, date_col)).select(
            self.key, date_col
        )

    def _blocks(self, intervals_df: DataFrame, calendars_df: DataFrame) -> DataFrame:
        """Clip each interval to its key's date range and explode it into one row per block."""
        start_offset = F.greatest(F.datediff(self.start, "_first"), F.lit(0))
        end_offset = F.datediff(F.least(self.end, "_last"), "_first") + 1
        joined_df = skew_safe_join(
            self.covering(intervals_df), calendars_df.drop("_days"), self.key, "inner"
        )
        clipped_df = joined_df.withColumns(
            {"_from": start_offset, "_after": end_offset}
        ).filter("_from < _after")

        # At each level, take the full blocks that are not contained in a full block of the next level.
        start_block = F.expr("-shiftright(-_from, 2 * _level)")
        end_block = F.expr("shiftright(_after, 2 * _level)")
        leading_count = F.least(F.pmod(-start_block, F.lit(4)), end_block - start_block)
        block_count = F.least(leading_count + end_block % 4, end_block - start_block)
        index = F.col("_nth")
        return (
            clipped_df.withColumn(
                "_level", _explode_levels(F.col("_after") - F.col("_from"))
            )
            .withColumn(
                "_nth",
                F.explode(
                    F.when(block_count > 0, F.sequence(F.lit(0), block_count - 1))
                ),
            )
            .withColumn(
                "_block",
                F.when(index < leading_count, start_block + index).otherwise(
                    end_block - block_count + index
                ),
            )
        )


def _calendar_aggregates(date_col: str) -> list[Column]:
    """Return aggregates for a key's first, last and distinct dates. Blocks are indexed from the first date."""
    return [
        F.min(date_col).alias("_first"),
        F.max(date_col).alias("_last"),
        F.collect_set(date_col).alias("_days"),
    ]


def _build_probe_keys(calendars_df: DataFrame, date_col: str) -> DataFrame:
    """Return each key's dates with their containing block at every level that fits in the key's date range."""
    return (
        calendars_df.withColumn(date_col, F.explode("_days"))
        .withColumn("_level", _explode_levels(F.datediff("_last", "_first") + 1))
        .withColumn(
            "_block", F.expr(f"shiftright(datediff(`{date_col}`, _first), 2 * _level)")
        )
        .drop("_first", "_last", "_days")
    )


def _explode_levels(num_days: Column) -> Column:
    """Generate one row per level whose block size, ``4 ** level`` days, is at most ``num_days``."""
    return F.explode(F.sequence(F.lit(0), (F.log2(num_days + 0.5) / 2).cast("int")))
