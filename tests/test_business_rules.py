"""Tests for order-dependent writes (against row-by-row references), assignment window changes and patient merges."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from carerota.model import (
    DELETE_REQUEST,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    OCCURRENCE_UPDATE,
    PATIENT,
    PERSON,
    PRACTITIONER,
    TASK,
    TASK_ASSIGNMENT,
    TASK_OCCURRENCE,
)
from carerota.model.tasks import COMPLETED, NOT_STARTED, STATUSES
from carerota.plans.loading import appends, deliveries
from carerota.plans.patients import duplicates
from carerota.plans.tasks import completion, single_owner, staffing
from carerota.sources.store import Store
from carerota.sources.tables import create_small_dataframe, read_table
from tests.support import day, instant, collect_sorted_rows, uid

WINDOW_COLUMNS = "id task_id person_id assigned_from assigned_to"


def january_date(day_number):
    return (
        None if day_number is None else str(day("2025-12-31") + timedelta(day_number))
    )


class TestInserts:
    def test_rejected_row_does_not_reserve_its_keys(self, spark, folder, target):
        """Random ids and identifiers form chains of key conflicts, so rejecting one row can allow a later insert."""
        rng = Random(1)
        rows = [(1, "X"), (2, "X"), (2, "Y")]
        rows += [(rng.randrange(3, 40), str(rng.randrange(40))) for _ in range(70)]
        folder.add(PATIENT, "id identifier", [(uid(3), "3")])
        ids, identifiers, expected = {3}, {"3"}, []
        for request_id, (key, identifier) in enumerate(rows):
            outcome = (
                "primary_key"
                if key in ids
                else "unique" if identifier in identifiers else "inserted"
            )
            expected.append((request_id, outcome))
            if outcome == "inserted":
                ids.add(key)
                identifiers.add(identifier)
        requests = [
            (request_id, uid(key), identifier, "Name")
            for request_id, (key, identifier) in enumerate(rows)
        ]
        requests_df = create_small_dataframe(
            spark, requests, "request_id int, id string, identifier string, name string"
        )
        assert (
            collect_sorted_rows(
                appends.append_rows(requests_df, PATIENT, folder.path, target),
                "request_id",
                "outcome",
            )
            == expected
        )

    def test_deliveries_load_in_dependency_order_and_are_not_appended_twice(
        self, spark, folder, target
    ):
        folder.add(PATIENT, "id", [(uid(1),)])
        folder.add(TASK, "id", [(1,)])
        practitioners = [
            (uid(2), "L", "Late", None),
            (uid(3), "L", "Early", "2025-01-01"),
            ("locum", "M", "Bad id", None),
        ]
        folder.add(PRACTITIONER, "id identifier name created_at", practitioners)
        prescriptions = [
            (uid(5), uid(3), "active"),
            (uid(5), uid(3), "cancelled"),
            (uid(6), uid(2), "active"),
        ] * 2
        columns = "id practitioner_id status patient_id medication_name"
        folder.add(
            MEDICATION_REQUEST,
            columns,
            [(*row, uid(1), "Salve") for row in prescriptions],
        )
        folder.add(PERSON, "id full_name", [(1, "Alva"), (2, None)])
        assignments = [(1, 1, 1, None), (2, 1, 1, "1900-01-01"), (3, 1, 2, None)]
        folder.add(TASK_ASSIGNMENT, "id task_id person_id assigned_from", assignments)
        occurrences = [
            (1, 1, january_date(5), "done"),
            (2, 1, january_date(5), COMPLETED),
            (3, 1, january_date(5), NOT_STARTED),
        ]
        folder.add(TASK_OCCURRENCE, "id task_id occurrence_date status", occurrences)
        expected_by_table = {
            "medication_request": [
                (uid(5), "inserted"),
                (uid(5), "primary_key"),
                (uid(6), "foreign_key"),
            ],
            "person": [("1", "inserted"), ("2", "not_null")],
            "practitioner": [
                (uid(2), "unique"),
                (uid(3), "inserted"),
                ("locum", "uuid"),
            ],
            "task_assignment": [
                ("1", "inserted"),
                ("2", "unique"),
                ("3", "foreign_key"),
            ],
            "task_occurrence": [("1", "enum"), ("2", "inserted"), ("3", "unique")],
        }
        outcomes = collect_sorted_rows(
            deliveries.append_delivered_rows(spark, folder.path, target)
        )
        assert outcomes == [
            (name, *row) for name, rows in expected_by_table.items() for row in rows
        ]

        folder.add(
            TASK_OCCURRENCE,
            "id task_id occurrence_date status",
            [(4, 1, january_date(5), NOT_STARTED)],
        )
        redelivered_df = read_table(spark, folder.path, TASK_OCCURRENCE)
        deliveries.append_delivery(
            TASK_OCCURRENCE.name, redelivered_df, folder.path, target
        )
        store = Store(spark, target)
        assert collect_sorted_rows(
            store.read("task_occurrence"), "id", "completed_at"
        ) == [(2, instant(january_date(5)))]
        quarantined = collect_sorted_rows(
            store.read("quarantine/task_occurrence"), "id", "outcome"
        )
        assert quarantined == [(1, "enum"), (3, "unique"), (4, "unique")]


@pytest.mark.parametrize("block_rows", [25, 1000])
def test_assignment_outcomes_match_sequential_inserts(
    spark, folder, target, block_rows
):
    rng, rows, accepted, expected = Random(2), [], [], []
    for key in range(400):
        start = rng.choice([None, *range(120)])
        end = rng.choice([None, *[(start or 0) + rng.randint(-2, 6)] * 30])
        task, person = rng.choice([*[1] * 9, 2, 2, 3, 9, None]), rng.choice(
            [*[1, 2, 3] * 4, 9, None]
        )
        rows.append((key, task, person, january_date(start), january_date(end)))
        days = (
            set()
            if start is None
            else set(range(start, 200 if end is None else end + 1))
        )
        duplicate_ids = [
            other_id
            for other_id, *unique_key, _ in accepted
            if unique_key == [task, person, start]
        ]
        overlapping_ids = [
            other_id
            for other_id, t, p, _, other_days in accepted
            if t == task and p != person and days & other_days
        ]
        violations = {
            "not_null": None in (task, person),
            "foreign_key": 9 in (task, person),
            "unique": duplicate_ids,
        }
        outcome = next(
            (name for name, violated in violations.items() if violated),
            "double_booked" if overlapping_ids else "admitted",
        )
        expected.append(
            (
                key,
                task,
                outcome,
                (
                    min(duplicate_ids or overlapping_ids)
                    if outcome in ("unique", "double_booked")
                    else None
                ),
            )
        )
        accepted += [(key, task, person, start, days)] * (outcome == "admitted")
    for table in (TASK, PERSON):
        folder.add(table, "id", [(1,), (2,), (3,)])
    folder.add(TASK_ASSIGNMENT, WINDOW_COLUMNS, rows)
    assert (
        collect_sorted_rows(
            single_owner.enforce_single_owner(
                spark, folder.path, target, block_rows=block_rows
            )
        )
        == expected
    )
    assert collect_sorted_rows(read_table(spark, target, TASK_ASSIGNMENT), "id") == [
        row[:1] for row in accepted
    ]
    assert Store(spark, target).read("quarantine/task_assignment").count() == len(
        rows
    ) - len(accepted)


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_update_outcomes_match_sequential_updates(spark, folder, target, block_rows):
    rng = Random(3)
    recurrence_counts = {1: 3, 2: 1, 3: 0, 4: None, 5: 50}
    task_by_occurrence = dict(enumerate([*[1] * 8, 2, 2, 2, 3, 3, 3, 4, 5, 5, 9, None]))
    statuses = {key: rng.choice([*STATUSES, None]) for key in task_by_occurrence}
    due_dates = {
        key: january_date(rng.choice([None, 1, 1, 4])) for key in task_by_occurrence
    }
    folder.add(TASK, "id recurrence_count", list(recurrence_counts.items()))
    occurrences = [
        (key, task_by_occurrence[key], due_dates[key], statuses[key])
        for key in task_by_occurrence
    ]
    folder.add(TASK_OCCURRENCE, "id task_id occurrence_date status", occurrences)
    updates = [
        (
            january_date(rng.randint(1, 20)),
            key,
            rng.randrange(20),
            rng.choice([*STATUSES * 5, None, "done"]),
        )
        for key in range(300)
    ]
    folder.add(
        OCCURRENCE_UPDATE,
        "changed_at update_id occurrence_id status",
        updates + updates[:30],
    )
    expected = []
    for changed_at, key, occurrence, status in sorted(updates):
        task, outcome = task_by_occurrence.get(occurrence), "applied"
        completed_count = sum(
            statuses[other_id] == COMPLETED
            for other_id in task_by_occurrence
            if task_by_occurrence[other_id] == task
        )
        is_finished = (
            recurrence_counts.get(task) is not None
            and completed_count >= recurrence_counts[task]
        )
        if occurrence not in task_by_occurrence or status == "done":
            outcome = "invalid"
        elif status == COMPLETED and changed_at < (due_dates[occurrence] or ""):
            outcome = "too_early"
        elif (
            status not in (None, NOT_STARTED)
            and statuses[occurrence] != COMPLETED
            and is_finished
        ):
            outcome = "task_finished"
        else:
            statuses[occurrence] = status or statuses[occurrence]
        expected.append((key, occurrence, outcome))
    for source in (folder.path, [target, folder.path]):
        outcomes_df = completion.enforce_completion_rules(
            spark, source, target, block_rows=block_rows
        )
        assert collect_sorted_rows(outcomes_df) == sorted(expected)
        assert (
            dict(
                collect_sorted_rows(
                    read_table(spark, target, TASK_OCCURRENCE), "id", "status"
                )
            )
            == statuses
        )


def test_closing_finished_task_truncates_windows_and_deletes_future_unstarted_occurrences(
    spark, folder, target
):
    folder.add(TASK, "id recurrence_count", [(1, 2), (2, 0)])
    windows = [
        (1, None, None),
        (2, january_date(1), january_date(5)),
        (3, january_date(5), january_date(9)),
        (4, january_date(6), None),
    ]
    folder.add(
        TASK_ASSIGNMENT,
        "id assigned_from assigned_to task_id",
        [(*window, 1) for window in windows],
    )
    occurrences = [
        (5, COMPLETED),
        (5, COMPLETED),
        (None, COMPLETED),
        (5, NOT_STARTED),
        (6, NOT_STARTED),
        (7, None),
    ]
    rows = [
        (key, 1, january_date(due_day), status)
        for key, (due_day, status) in enumerate(occurrences)
    ]
    folder.add(TASK_OCCURRENCE, "id task_id occurrence_date status", rows)
    end_date = day(january_date(5))
    assert [
        row[2:]
        for row in collect_sorted_rows(
            completion.close_finished_tasks(spark, folder.path, target)
        )
    ] == [
        *[("updated", end_date), ("kept", None)],
        *[
            ("updated", end_date),
            ("kept", end_date),
            ("updated", end_date),
            ("deleted", None),
        ],
        *[*[("kept", None)] * 4, ("deleted", None), ("kept", None)],
    ]
    assert (
        collect_sorted_rows(
            completion.close_finished_tasks(spark, target, target), "action"
        )
        == [("kept",)] * 10
    )


def test_unowned_occurrences_get_windows_that_end_before_next_assignment(
    spark, folder, target
):
    folder.add(PERSON, "id", [(4,), (8,)])
    folder.add(TASK, "id recurrence", [(1, "monthly"), (2, "weekly")])
    reversed_windows = [
        (1, 1, 4, january_date(1), january_date(0)),
        *((key, 2, key, january_date(8), january_date(0)) for key in (4, 8)),
    ]
    folder.add(
        TASK_ASSIGNMENT,
        WINDOW_COLUMNS,
        [*reversed_windows, (20, 1, 8, january_date(7), january_date(9))],
    )
    occurrences = [
        (1, 1, None),
        (1, 1, None),
        (1, 4, None),
        (1, 8, None),
        (1, 12, 4),
        (1, 20, None),
    ]
    occurrences += [(2, 1, None), (2, 8, None), (3, 1, None)]
    rows = [
        (key, task, january_date(due_day), person)
        for key, (task, due_day, person) in enumerate(occurrences)
    ]
    folder.add(TASK_OCCURRENCE, "id task_id occurrence_date assigned_person_id", rows)
    inserted = collect_sorted_rows(
        staffing.assign_unowned_occurrences(spark, folder.path, target)
    )
    windows = [(task, start.day, end.day, key) for task, start, end, key, _ in inserted]
    assert (
        windows == [(1, 1, 3, 21), (1, 4, 6, 22), (1, 20, 25, 23), (2, 1, 1, 24)]
        and inserted[0][4] == 8
    )
    assert staffing.assign_unowned_occurrences(spark, folder.path, target).isEmpty()
    assert read_table(spark, target, TASK_ASSIGNMENT).count() == 8


def test_handover_distributes_assignments_evenly_across_available_people(
    spark, folder, target
):
    tasks = range(600)
    folder.add(TASK, "id", [(task,) for task in tasks])
    folder.add(PERSON, "id", [(person,) for person in (1, 2, 3, 5, 8, 13)])
    folder.add(DELETE_REQUEST, "person_id", [(1,), (1,), (99,)])
    windows = [
        (1, "2025-06-01", january_date(3)),
        (1, january_date(1), None),
        (1, "2025-01-01", "2025-12-31"),
    ]
    windows += [(person, january_date(1), january_date(1)) for person in (2, 8)]
    rows = [
        (5 * task + index, task, *window)
        for task in tasks
        for index, window in enumerate(windows)
    ]
    folder.add(TASK_ASSIGNMENT, WINDOW_COLUMNS, rows)
    assignments = collect_sorted_rows(
        staffing.hand_over_assignments(spark, folder.path, target)
    )
    assert [row[5] for row in assignments[:5]] == [
        "closed",
        "deleted",
        "kept",
        "kept",
        "kept",
    ]
    assert assignments[0][4] == date(2025, 12, 31)
    assert {row[3:] for row in assignments[len(rows) :]} == {
        (date(2026, 1, 1), None, "inserted")
    }
    assert Counter(row[2] for row in assignments[len(rows) :]) == pytest.approx(
        {3: 200, 5: 200, 13: 200}, abs=45
    )
    rerun_df = staffing.hand_over_assignments(spark, [target, folder.path], target)
    remaining_ids = [key for key in range(3600) if key >= len(rows) or key % 5 != 1]
    assert collect_sorted_rows(rerun_df, "stored_id", "action") == [
        (key, "kept") for key in remaining_ids
    ]


def test_merges_duplicate_patients_into_earliest_registration(spark, folder, target):
    folder.add(
        PATIENT,
        "id identifier telecom birth_date created_at",
        [
            ("a", "R-1", None, None, None),
            ("b", " r-1", "555", "1980-01-01", "2024-01-01"),
            ("c", "R-2", "555", "1980-01-01", "2023-01-01"),
            ("d", "R-3", "555", None, "2020-01-01"),
        ],
    )
    folder.add(ENCOUNTER, "patient_id", [("a",), ("b",), ("d",), ("unknown",), (None,)])
    folder.add(OBSERVATION, "id patient_id", [("o", "a")] * 2)
    survivors = [("c", "c", 2, 2, 0), ("d", "d", 1, 0, 0)]
    merged = collect_sorted_rows(
        duplicates.merge_duplicate_patients(spark, folder.path, target)
    )
    assert merged == [("a", "c", 0, 0, 0), ("b", "c", 0, 0, 0), *survivors]
    encounter_patient_ids = collect_sorted_rows(
        read_table(spark, target, ENCOUNTER), "patient_id"
    )
    assert encounter_patient_ids == [("c",), ("c",), ("d",), ("unknown",), (None,)]
    assert (
        collect_sorted_rows(duplicates.merge_duplicate_patients(spark, target, target))
        == survivors
    )
