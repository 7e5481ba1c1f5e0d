"""Expansion of recurrence rules into due dates.

A rule is a row with ``start_date``, ``recurrence``, ``recurrence_count`` and
``recurrence_end_date``. Step k is due k days, weeks or months after the start. Months are always
counted from the start and clamped to month end, so 31 January gives 28 February and then 31 March.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.functions.dates import calendar_month_diff
from carerota.model.tasks import CADENCES, DAILY, MONTHLY, ONCE, WEEKLY
from carerota.session import shuffle_partitions

_STEPS_PER_BLOCK = 1024


def is_valid_rule() -> Column:
    """Return whether a rule has a start date and a known cadence. Never null."""
    return F.col("start_date").isNotNull() & F.coalesce(
        F.col("recurrence").isin(*CADENCES), F.lit(False)
    )


def due_date(step: Column) -> Column:
    """Return the due date of a rule's 0-based ``step``."""
    cadence = F.col("recurrence")
    return (
        F.when(cadence == MONTHLY, F.add_months("start_date", step))
        .when(cadence == WEEKLY, F.date_add("start_date", step * 7))
        .otherwise(F.date_add("start_date", step))
    )


def due_count(horizon: date) -> Column:
    """Return a rule's number of due dates, limited by its count, its end date and ``horizon``, all inclusive.

    A null count is unlimited, and a one-off rule ignores its count.
    """
    count_in_range = (
        _last_step_on_or_before(F.least("recurrence_end_date", F.lit(horizon))) + 1
    )
    max_count = F.when(F.col("recurrence") == ONCE, 1).otherwise(
        F.col("recurrence_count")
    )
    return F.when(
        is_valid_rule(), F.greatest(F.least(count_in_range, max_count), F.lit(0))
    ).otherwise(0)


def is_due(day: Column, horizon: date) -> Column:
    """Return whether a rule is due on ``day``, without expanding the rule. Never null."""
    step = _last_step_on_or_before(day)
    return F.coalesce(
        (step >= 0) & (step < due_count(horizon)) & (due_date(step) == day),
        F.lit(False),
    )


def expand_rules(rules_df: DataFrame, key_col: str, count: Column) -> DataFrame:
    """Expand each rule into ``count`` rows, each with a 0-based ``step`` and its ``occurrence_date``."""
    return repeat_rows(rules_df, key_col, count).withColumn(
        "occurrence_date", due_date(F.col("step"))
    )


def repeat_rows(df: DataFrame, key_col: str, count: Column) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based ``step``, dropping it if ``count`` is not positive.

    Rows are repartitioned in blocks of steps before the final explode, so a small input still uses
    the whole cluster and a large count does not build a huge array.
    """
    block_start = F.col("_first")
    last_step = F.col("_count") - 1
    return (
        df.withColumn("_count", count)
        .filter(F.col("_count") > 0)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), last_step, F.lit(_STEPS_PER_BLOCK))),
        )
        .repartition(shuffle_partitions(df.sparkSession), key_col, "_first")
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    block_start,
                    block_start
                    + F.least(last_step - block_start, F.lit(_STEPS_PER_BLOCK - 1)),
                )
            ),
        )
        .drop("_count", "_first")
    )


def _last_step_on_or_before(day: Column) -> Column:
    """Return the last step due on or before ``day``; negative if ``day`` is before the start date."""
    cadence = F.col("recurrence")
    start = F.col("start_date")
    days = F.datediff(day, start)
    months = calendar_month_diff(day, start)
    return (
        F.when(
            cadence == MONTHLY, months - (F.add_months(start, months) > day).cast("int")
        )
        .when(cadence == WEEKLY, F.floor(days / 7).cast("int"))
        .when(cadence.isin(DAILY, ONCE), days)
    )
