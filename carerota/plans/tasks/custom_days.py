"""Custom recurrence rules for tasks due on specific days of the week, month or year.

A recurring task can have any number of rows in ``task_day_rule``. Each rule defines a period, optional
month and weekday filters, and an optional ordinal that selects one of the matching days:

====== ===== ======= ======= =================================
period month weekday ordinal
====== ===== ======= ======= =================================
week         2               every Tuesday
month                15      the 15th of every month
month                -1      the last day of every month
month        5       -1      the last Friday of every month
year   8     1               every Monday in August
year   2             29      29 February, or the 28th
year                 100     the year's 100th day
====== ===== ======= ======= =================================

Weeks begin on Monday. An out-of-range ordinal, however large, is clamped to the period. A rule with
an invalid period, weekday or month, or with ordinal 0, is rejected and produces no dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_HORIZON
from carerota.functions.dates import calendar_month_diff
from carerota.model import TASK, TASK_DAY_RULE
from carerota.model.tasks import DAILY, MONTHLY, WEEKLY
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.recurrence import repeat_rows
from carerota.registry import job
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_tables

_USED = "used"


@job
def expand_custom_recurrence(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    horizon: date = DEFAULT_HORIZON
) -> DataFrame:
    """Expand the weekly, monthly and yearly rules in ``task_day_rule`` into due dates.

    Publishes and returns ``due_day``: one row per task and date, with a 1-based ``sequence_no``.
    Dates run from the task's start to the earlier of its end date and the horizon, limited to its
    ``recurrence_count``. Rules that are invalid, or whose task is unknown, has no start date or does
    not recur, are quarantined.
    """
    tasks, day_rules = read_tables(spark, source, TASK, TASK_DAY_RULE)
    with Store(spark, target).new_version() as version:
        valid_rules = version.route(
            "day_rule", _validate_day_rules(day_rules, tasks), _USED
        ).accepted
        return version.write(
            "due_day", _expand_day_rules(valid_rules.drop("id").distinct(), horizon)
        )


def _validate_day_rules(day_rules: DataFrame, tasks: DataFrame) -> DataFrame:
    period = F.col("period")
    task_limits = tasks.select(
        "id",
        "start_date",
        "recurrence_count",
        "recurrence_end_date",
        F.col("recurrence")
        .isin(DAILY, WEEKLY, MONTHLY)
        .eqNullSafe(True)
        .alias("recurs"),
    )
    is_invalid_month = (period == "year") & ~F.col("month").between(1, 12)
    outcome = (
        F.when(F.isnull("recurs"), "unknown_task")
        .when(~F.col("recurs") | ~all_not_null("start_date"), "task_does_not_recur")
        .when(
            ~period.isin(*TASK_DAY_RULE.field("period").labels).eqNullSafe(True),
            "unknown_period",
        )
        .when(
            is_invalid_month
            | ~F.col("weekday").between(1, 7)
            | (F.col("ordinal") == 0),
            "out_of_range",
        )
        .otherwise(_USED)
    )
    return (
        skew_safe_join(day_rules, task_limits, {"task_id": "id"})
        .withColumn("outcome", outcome)
        .drop("recurs")
    )


def _expand_day_rules(rules: DataFrame, horizon: date) -> DataFrame:
    period = F.col("period")
    start_date = F.col("start_date")
    end_date = F.least("recurrence_end_date", F.lit(horizon))
    max_period_offset = (
        F.when(
            period == "week",
            F.floor(F.datediff(end_date, F.trunc(start_date, "week")) / 7).cast("int"),
        )
        .when(period == "month", calendar_month_diff(end_date, start_date))
        .otherwise(F.year(end_date) - F.year(start_date))
    )
    # Every period after the first yields at least one date, so recurrence_count + 1 periods are enough.
    periods = repeat_rows(
        rules.withColumn("rule", F.xxhash64(*rules.columns)),
        "rule",
        F.least(max_period_offset, "recurrence_count") + 1,
    )
    sequence_window = Window.partitionBy("task_id").orderBy("occurrence_date")
    return (
        _select_days_by_ordinal(periods.withColumns(_period_bounds()))
        .filter(F.col("occurrence_date").between(start_date, end_date))
        .select("task_id", "occurrence_date", "recurrence_count")
        .distinct()
        .withColumn("sequence_no", F.row_number().over(sequence_window))
        .filter(F.col("sequence_no") <= F.coalesce("recurrence_count", "sequence_no"))
        .drop("recurrence_count")
    )


def _period_bounds() -> dict[str, Column]:
    """Return the first (``opens``) and last (``closes``) dates of the period at offset ``step`` from the start."""
    period = F.col("period")
    step = F.col("step")
    start_date = F.col("start_date")
    period_start = (
        F.when(period == "week", F.date_add(F.trunc(start_date, "week"), 7 * step))
        .when(period == "month", F.add_months(F.trunc(start_date, "month"), step))
        .otherwise(
            F.add_months(
                F.trunc(start_date, "year"),
                12 * step + F.coalesce("month", F.lit(1)) - 1,
            )
        )
    )
    num_months = F.when((period == "year") & F.isnull("month"), 12).otherwise(1)
    end_exclusive = F.when(period == "week", F.date_add(period_start, 7)).otherwise(
        F.add_months(period_start, num_months)
    )
    return {"opens": period_start, "closes": F.date_sub(end_exclusive, 1)}


def _select_days_by_ordinal(periods: DataFrame) -> DataFrame:
    """Index each period's matching days from 0 and select the one given by ``ordinal``, or all if it is null."""
    weekday = F.col("weekday")
    ordinal = F.col("ordinal")
    first_date = F.date_add(
        "opens",
        F.coalesce(F.pmod(weekday - 1 - F.weekday("opens"), F.lit(7)), F.lit(0)),
    )
    stride = F.when(weekday.isNull(), 1).otherwise(7)
    last_index = F.floor(F.datediff("closes", first_date) / stride).cast("int")
    index_from_start = F.least(ordinal - 1, last_index)
    index_from_end = F.greatest(last_index + ordinal + 1, F.lit(0))
    selected_index = F.when(ordinal > 0, index_from_start).when(
        ordinal < 0, index_from_end
    )
    exploded = periods.withColumn(
        "nth",
        F.explode(
            F.sequence(
                F.coalesce(selected_index, F.lit(0)),
                F.coalesce(selected_index, last_index),
            )
        ),
    )
    return exploded.withColumn(
        "occurrence_date", F.date_add(first_date, stride * F.col("nth"))
    )
