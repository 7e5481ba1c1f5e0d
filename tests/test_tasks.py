"""Tests for task schedules, status updates, overdue notices, custom recurrence and dependencies."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from random import Random

import pytest

from carerota.model import (
    OCCURRENCE_UPDATE,
    PERSON,
    TASK,
    TASK_DAY_RULE,
    TASK_DEPENDENCY,
    TASK_OCCURRENCE,
)
from carerota.plans.loading.bulk import load_task_tables
from carerota.plans.tasks import (
    custom_days,
    dependencies,
    ownership,
    progress,
    schedule,
    status,
)
from carerota.sources.store import Store
from carerota.sources.tables import read_table
from tests.support import SourceFolder, day, instant, collect_sorted_rows, run_sql

RECURRENCE_RULE_COLUMNS = (
    "id title start_date recurrence recurrence_count recurrence_end_date"
)


def test_monthly_one_off_and_daily_tasks_produce_loadable_schedule(
    spark, folder, target
):
    folder.add(PERSON, "id full_name", [(1, "Alva"), (2, "Bram"), (7, "Cleo")])
    folder.add(
        TASK,
        RECURRENCE_RULE_COLUMNS,
        [
            (1, "Report sales", "2026-01-01", "monthly", 12, "2026-12-01"),
            (2, "Choose items", "2026-01-01", "none", 1, "2026-01-01"),
            (3, "Count sales", "2026-01-01", "daily", 30, "2026-01-30"),
        ],
    )
    windows = [
        *(
            (1, day(f"2026-{month:02}-01"), day(f"2026-{month:02}-06"))
            for month in range(1, 13)
        ),
        (2, day("2026-01-01"), day("2026-01-08")),
        *(
            (3, day(f"2026-01-{day_num:02}"), day(f"2026-01-{day_num:02}"))
            for day_num in range(1, 31)
        ),
    ]
    schedule_df = schedule.build_task_schedule(spark, folder.path, target)
    expected = [
        (assignment_id, *window)
        for assignment_id, window in enumerate(windows, start=1)
    ]
    assert (
        collect_sorted_rows(
            schedule_df, "assignment_id", "task_id", "assigned_from", "assigned_to"
        )
        == expected
    )

    sources = [target, folder.path]
    counts = [
        ownership.person_assigned_occurrences(spark, sources, person_id=key).count()
        for key in (1, 2, 7)
    ]
    assert sum(counts) == 43
    assert (
        collect_sorted_rows(load_task_tables(spark, sources), "outcome", "completed_at")
        == [("loaded", None)] * 92
    )


def test_initial_schedule_uses_recurrence_count_and_ignores_end_date(spark, folder):
    folder.add(PERSON, "id", [(4,)])
    folder.add(
        TASK,
        RECURRENCE_RULE_COLUMNS,
        [
            (1, None, "2026-01-31", "monthly", 3, "2026-01-01"),
            (2, None, "2030-01-01", "none", -1, None),
            (3, None, "2026-01-01", "weekly", 2, None),
            (4, None, "2026-01-01", "daily", None, None),
            (5, None, "2026-01-01", "daily", 0, None),
            (6, None, None, "none", 1, None),
        ],
    )
    actual = collect_sorted_rows(
        schedule.build_task_schedule(spark, folder.path), "occurrence_date", "person_id"
    )
    assert actual == [
        (day(text), 4)
        for text in ("2026-01-31", "2026-02-28", "2026-03-31", "2030-01-01")
    ]


def test_random_assignment_is_uniform_and_reproducible(spark, sample, as_if_large):
    schedule_df = schedule.build_task_schedule(spark, sample)
    assignments = collect_sorted_rows(
        schedule_df, "task_id", "occurrence_date", "assignment_id", "person_id"
    )
    assert [row[2] for row in assignments] == list(range(1, len(assignments) + 1))
    people = collect_sorted_rows(run_sql(sample, "SELECT id FROM person"))
    counts = Counter(row[3:] for row in assignments)
    expected_count = len(assignments) / len(people)
    assert set(counts) <= set(people)
    assert sum(
        (counts[person] - expected_count) ** 2 / expected_count for person in people
    ) < 1.5 * len(people)

    def build_assignments(seed):
        return collect_sorted_rows(
            schedule.build_task_schedule(spark, sample, seed=seed),
            "assignment_id",
            "person_id",
        )

    assert (
        [row[2:] for row in assignments]
        == build_assignments(42)
        != build_assignments(43)
    )


def test_regenerate_occurrences_is_idempotent(spark, sample, target):
    first_run = Counter(
        collect_sorted_rows(
            schedule.regenerate_occurrences(spark, sample, target), "action"
        )
    )
    ((max_id,),) = collect_sorted_rows(
        run_sql(sample, "SELECT max(id) FROM task_occurrence")
    )
    new_ids = [
        key
        for (key,) in collect_sorted_rows(
            read_table(spark, target, TASK_OCCURRENCE), "id"
        )
        if key > max_id
    ]
    assert new_ids == list(range(max_id + 1, max_id + 1 + first_run["inserted",]))

    second_run = Counter(
        collect_sorted_rows(
            schedule.regenerate_occurrences(spark, [target, sample], target), "action"
        )
    )
    assert second_run == {("kept",): first_run["kept",] + first_run["inserted",]}


def test_random_statuses_are_uniform_and_set_completed_at(spark, sample):
    input_rows = collect_sorted_rows(read_table(spark, sample, TASK_OCCURRENCE))
    output_rows = collect_sorted_rows(status.randomize_task_status(spark, sample))
    assert output_rows == collect_sorted_rows(
        status.randomize_task_status(spark, sample)
    )
    for (key, task_id, due_date, _, person_id, completed_at), row in zip(
        input_rows, output_rows, strict=True
    ):
        if row[3] == "Completed":
            completed_at = due_date and instant(str(due_date))
        assert row == (key, task_id, due_date, row[3], person_id, completed_at)
    counts = Counter(row[3] for row in output_rows).values()
    assert list(counts) == pytest.approx(
        [len(input_rows) / 3] * 3, abs=3 * math.sqrt(len(input_rows))
    )


def test_updates_apply_exactly_once_in_event_time_order(
    spark, folder, target, tmp_path, stopped_before_publishing
):
    folder.add(PERSON, "id", [(1,)])
    folder.add(
        TASK_OCCURRENCE,
        "id occurrence_date status completed_at",
        [
            (1, "2026-01-05", "Not Started", None),
            (2, "2026-01-06", "Completed", "2026-01-09 12:00"),
        ],
    )
    feed = SourceFolder(tmp_path / "feed")
    feed.add(
        OCCURRENCE_UPDATE,
        "update_id occurrence_id status assigned_person_id changed_at",
        [
            (1, 1, "In Progress", None, "2026-01-07"),
            (2, 1, "Completed", None, "2026-01-06"),
            (3, 2, None, 1, "2026-01-06"),
            (4, 2, "Completed", 9, "2026-01-07"),
            (5, 2, "done", None, "2026-01-07"),
            (6, 3, "Completed", None, "2026-01-07"),
        ]
        * 2,
    )
    expected = [
        (1, None, day("2026-01-05"), "In Progress", None, instant("2026-01-05"), 2),
        (2, None, day("2026-01-06"), "Completed", 1, instant("2026-01-09 12:00"), 1),
    ]
    assert (
        collect_sorted_rows(
            status.apply_occurrence_updates(spark, folder.path, target, feed=feed.path)
        )
        == expected
    )
    store = Store(spark, target)
    rejected = collect_sorted_rows(
        store.read("quarantine/update"), "update_id", "outcome"
    )
    assert rejected == [
        (4, "unknown_person"),
        (5, "unknown_status"),
        (6, "unknown_occurrence"),
    ]

    with stopped_before_publishing():
        status.apply_occurrence_updates(spark, folder.path, target)
    assert collect_sorted_rows(store.read(TASK_OCCURRENCE.name)) == [
        row[:-1] for row in expected
    ]
    assert (
        collect_sorted_rows(
            status.apply_occurrence_updates(
                spark, [target, folder.path], target, feed=feed.path
            )
        )
        == expected
    )


def test_status_history_rerun_does_not_duplicate_transitions(spark, sample, target):
    first_run = collect_sorted_rows(
        status.occurrence_status_history(spark, sample, target)
    )
    status.occurrence_status_history(spark, sample, target)
    assert collect_sorted_rows(Store(spark, target).read("status_history")) == first_run


def test_overdue_notices_are_written_once_per_day(spark, folder, target):
    folder.add(
        TASK_OCCURRENCE, "id occurrence_date", [(1, "2026-01-01"), (2, "2026-01-02")]
    )
    for today in ("2026-01-02", "2026-01-02", "2026-01-03"):
        progress.overdue_occurrences(spark, folder.path, target, today=day(today))
    all_notices_df = spark.read.option("recursiveFileLookup", True).parquet(target)
    assert collect_sorted_rows(all_notices_df, "id", "days_overdue") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_row_loaded_between_same_day_runs_gets_one_notice(spark, folder, target):
    for key in (1, 2):
        folder.add(TASK_OCCURRENCE, "id occurrence_date", [(key, "2025-12-01")])
        assert progress.overdue_occurrences(spark, folder.path, target).count() == key
    assert collect_sorted_rows(
        Store(spark, f"{target}/2026-01-01").read("notice"), "id"
    ) == [(1,), (2,)]


@cache
def chosen_days(period, month, weekday, ordinal):
    """Return the dates that match a day rule by enumerating the candidate dates in each period."""
    dates_by_period = defaultdict(list)
    for date in (day("2023-01-01") + timedelta(offset) for offset in range(1461)):
        period_key = {
            "week": date.isocalendar()[:2],
            "month": (date.year, date.month),
            "year": date.year,
        }.get(period)
        if (
            period_key
            and weekday in (None, date.isoweekday())
            and (period != "year" or month in (None, date.month))
        ):
            dates_by_period[period_key].append(date)
    if ordinal is None:
        return {date for dates in dates_by_period.values() for date in dates}
    return {
        dates[:ordinal][-1] if ordinal > 0 else dates[ordinal:][0]
        for dates in dates_by_period.values()
        if ordinal
    }


def test_custom_recurrence_matches_brute_force_reference(spark, folder):
    rng, horizon = Random(5), day("2026-06-30")
    tasks, rules, expected = [], [], []
    for task_id in range(120):
        start = day("2023-12-01") + timedelta(rng.randrange(1000))
        count = rng.choice([None, None, -1, 0, 1, 2, 7])
        end = rng.choice([None, start + timedelta(rng.randrange(-9, 500))])
        task_rules = [
            (
                rng.choice(["week", "month", "month", "year", "decade"]),
                rng.choice([1, 2, 2, 12, 13, None]),
                rng.choice([None, None, 1, 5, 7, 8]),
                rng.choice(
                    [
                        1,
                        2,
                        5,
                        29,
                        31,
                        32,
                        100,
                        2**31 - 1,
                        -1,
                        -2,
                        -5,
                        -31,
                        -(2**31),
                        0,
                        None,
                    ]
                ),
            )
            for _ in range(rng.randrange(5))
        ]
        tasks.append((task_id, None, str(start), "weekly", count, end and str(end)))
        rules += [(task_id, *rule) for rule in task_rules * 2]
        dates = (
            start + timedelta(offset)
            for offset in range((min(end or horizon, horizon) - start).days + 1)
        )
        due_dates = [
            date
            for date in dates
            if any(date in chosen_days(*rule) for rule in task_rules)
        ]
        expected += [
            (task_id, date, seq)
            for seq, date in enumerate(due_dates, 1)
            if count is None or seq <= count
        ]
    folder.add(TASK, RECURRENCE_RULE_COLUMNS, tasks)
    folder.add(TASK_DAY_RULE, "task_id period month weekday ordinal", rules)
    assert len(expected) > 300
    assert (
        collect_sorted_rows(
            custom_days.expand_custom_recurrence(spark, folder.path, horizon=horizon)
        )
        == expected
    )


def test_large_ordinal_is_clamped_and_invalid_day_rules_are_quarantined(
    spark, folder, target
):
    folder.add(
        TASK,
        RECURRENCE_RULE_COLUMNS,
        [
            (1, None, "2026-01-01", "monthly", 3, None),
            (2, None, "2026-01-01", "none", 3, None),
        ],
    )
    rules = [
        (1, "month", 32),
        (2, "month", 1),
        (3, "month", 1),
        (1, "decade", 1),
        (1, "month", 0),
    ]
    folder.add(
        TASK_DAY_RULE,
        "id task_id period ordinal",
        [(key, *rule) for key, rule in enumerate(rules)],
    )
    due_dates = collect_sorted_rows(
        custom_days.expand_custom_recurrence(spark, folder.path, target),
        "occurrence_date",
    )
    assert due_dates == [
        (day(text),) for text in ("2026-01-31", "2026-02-28", "2026-03-31")
    ]
    rejected = collect_sorted_rows(
        Store(spark, target).read("quarantine/day_rule"), "id", "outcome"
    )
    assert rejected == [
        (1, "task_does_not_recur"),
        (2, "unknown_task"),
        (3, "unknown_period"),
        (4, "out_of_range"),
    ]


def test_task_between_two_cycles_belongs_to_neither(spark, folder):
    folder.add(TASK, "id", [(key,) for key in range(1, 6)])
    folder.add(
        TASK_DEPENDENCY,
        "task_id prerequisite_id",
        [(1, 2), (2, 1), (3, 2), (4, 3), (4, 5), (5, 4)],
    )
    assert collect_sorted_rows(
        dependencies.task_dependency_order(spark, folder.path),
        "task_id",
        "state",
        "cycle_id",
    ) == [
        (1, "in_cycle", 1),
        (2, "in_cycle", 1),
        (3, "behind_cycle", None),
        (4, "in_cycle", 4),
        (5, "in_cycle", 4),
    ]


def test_task_without_dependencies_is_unblocked_at_level_zero(spark, folder):
    folder.add(TASK, "id", [(1,)])
    assert collect_sorted_rows(
        dependencies.task_dependency_order(spark, folder.path)
    ) == [(1, "ordered", 0, *[None] * 4)]


def test_dependency_order_reports_levels_cycles_and_blocked_occurrences(spark, folder):
    folder.add(TASK, "id", [(key,) for key in range(1, 10)])
    dag_edges = [(2, 1), (3, 1), (3, 2), (3, 2)]
    cycle_edges = [(5, 6), (6, 5), (5, 3), (7, 6)]
    folder.add(
        TASK_DEPENDENCY,
        "task_id prerequisite_id",
        [*dag_edges, *cycle_edges, (8, 8), (9, 99), (9, None)],
    )
    folder.add(
        TASK_OCCURRENCE,
        "id task_id occurrence_date status",
        [
            (10, 1, "2026-01-01", "Completed"),
            (11, 1, "2026-01-05", None),
            (20, 2, "2026-01-04", "Not Started"),
            (21, 2, "2026-01-05", "In Progress"),
            (22, 2, "2026-01-06", "Completed"),
            (30, 3, "2026-01-09", "Not Started"),
        ],
    )
    report_df = dependencies.task_dependency_order(spark, folder.path)
    assert collect_sorted_rows(report_df.drop("occurrence_date")) == [
        (1, "ordered", 0, None, None, None),
        (2, "ordered", 1, None, 21, 1),
        (3, "ordered", 2, None, 30, 2),
        (4, "ordered", 0, None, None, None),
        (5, "in_cycle", None, 5, None, None),
        (6, "in_cycle", None, 5, None, None),
        (7, "behind_cycle", None, None, None, None),
        (8, "in_cycle", None, 8, None, None),
        (9, "ordered", 0, None, None, None),
    ]
