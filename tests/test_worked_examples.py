"""Tests for reports and integrity checks on small inputs with hand-computed expected results."""

import json

import pytest

from carerota.model import (
    DELETE_REQUEST,
    ENCOUNTER,
    INSERT_REQUEST,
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
from carerota.model.tasks import COMPLETED, IN_PROGRESS, NOT_STARTED
from carerota.plans.encounters import activity, cohorts, visits
from carerota.plans.integrity import checks, deletes
from carerota.plans.loading import submissions
from carerota.plans.observations import readings
from carerota.plans.patients import history
from carerota.plans.prescribing import medications, oversight
from carerota.plans.tasks import ownership, progress, status
from carerota.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.support import (
    parse_datetime,
    day,
    collect_rows,
    instant,
    collect_sorted_rows,
    uid,
)


def december_date(day_num):
    return day_num and f"2025-12-{day_num:02}"


def add_windows(folder, windows):
    """Add December assignment windows for task 1 from ``(person, start day, end day)`` tuples, with ids from 1."""
    rows = [
        (key, 1, person, december_date(start), december_date(end))
        for key, (person, start, end) in enumerate(windows, 1)
    ]
    folder.add(TASK_ASSIGNMENT, "id task_id person_id assigned_from assigned_to", rows)


def add_occurrences(folder, occurrences):
    """Add occurrences from ``(task, day in December, status, assignee)`` tuples, with ids from 1."""
    rows = [
        (key, task, december_date(due_day), *rest)
        for key, (task, due_day, *rest) in enumerate(occurrences, 1)
    ]
    folder.add(
        TASK_OCCURRENCE, "id task_id occurrence_date status assigned_person_id", rows
    )


class TestOwnership:
    def test_assignee_precedence_is_explicit_then_latest_start_then_lowest_id(
        self, spark, folder
    ):
        add_windows(
            folder,
            [
                (10, 1, None),
                (20, 5, 6),
                (30, 5, 8),
                (None, 7, 9),
                (40, 9, 3),
                (50, None, 20),
            ],
        )
        unassigned = [
            (1, 4, None, None),
            (1, 6, None, None),
            (1, 8, None, None),
            (1, 9, None, None),
        ]
        add_occurrences(
            folder,
            [
                *unassigned,
                (1, 6, None, 99),
                (1, None, None, None),
                (None, 6, None, None),
            ],
        )
        assert [
            row[3:]
            for row in collect_sorted_rows(
                ownership.effective_assignee(spark, folder.path)
            )
        ] == [
            *((person, "assignment") for person in (10, 20, 30, 10)),
            (99, "occurrence"),
            *[(None, "none")] * 2,
        ]

    def test_overlaps_require_shared_day_and_exclude_adjacent_windows(
        self, spark, folder
    ):
        add_windows(
            folder, [(1, 1, 4), (1, 1, 4), (None, 5, None), (None, 9, None), (2, 3, 2)]
        )
        assert collect_sorted_rows(
            ownership.assignment_overlaps(spark, folder.path)
        ) == [
            (1, 1, 2, True, day("2025-12-01"), day("2025-12-04")),
            (1, 3, 4, False, day("2025-12-09"), None),
        ]

    def test_double_booking_requires_two_distinct_people(self, spark, folder):
        add_windows(folder, [(1, 1, 9), (1, 2, 5), (2, 5, 5), (None, 1, 9)])
        add_occurrences(folder, [(1, 4, None, 7), (1, 5, None, 7)])
        assert collect_sorted_rows(
            ownership.double_booked_occurrences(spark, folder.path)
        ) == [(2, 1, day("2025-12-05"), 2, 3, True)]

    def test_merges_adjacent_windows_but_not_across_gaps(self, spark, folder):
        add_windows(
            folder, [(1, 1, 9), (1, 2, 3), (1, 10, 10), (1, 12, None), (1, 11, 5)]
        )
        assert collect_sorted_rows(
            ownership.merge_assignment_windows(spark, folder.path)
        ) == [
            (1, 1, day("2025-12-01"), day("2025-12-10"), 3),
            (1, 1, day("2025-12-12"), None, 1),
        ]

    def test_handovers_between_adjacent_overlapping_and_open_ended_windows(
        self, spark, folder
    ):
        add_windows(folder, [(1, 1, 2), (1, 3, 4), (2, 5, 9), (3, 8, None), (1, 8, 9)])
        handovers_df = ownership.task_handovers(spark, folder.path).drop(
            "task_id", "handover_date"
        )
        assert collect_sorted_rows(handovers_df) == [
            (3, 1, 2, 0),
            (4, 2, 3, -2),
            (5, 3, 1, None),
        ]

    def test_person_history_sorts_null_dates_first_and_ranks_ties_equally(
        self, spark, folder
    ):
        folder.add(TASK, "id title", [(1, "Sweep")])
        occurrences = [
            (1, 2, 3),
            (1, 5, 3),
            (1, 5, 3),
            (1, None, 3),
            (9, 5, 3),
            (1, 5, 4),
        ]
        add_occurrences(
            folder,
            [(task, due_day, None, person) for task, due_day, person in occurrences],
        )
        actual = collect_rows(
            ownership.person_task_history(spark, folder.path), "id", "position"
        )
        assert actual == [(4, 1), (2, 2), (3, 2), (1, 4)]

    def test_workload_counts_direct_and_inherited_assignments(self, spark, folder):
        add_windows(folder, [(7, 1, 10)])
        add_occurrences(
            folder,
            [
                (1, 2, COMPLETED, None),
                (1, 2, None, None),
                (None, 3, "", 7),
                (1, 11, None, None),
            ],
        )
        assert collect_sorted_rows(
            progress.person_monthly_workload(spark, folder.path)
        ) == [(7, "2025-12", 3, 1, 1, 2)]

    def test_assignee_history_records_only_valid_changes(self, spark, folder):
        folder.add(PERSON, "id", [(1,), (2,)])
        add_occurrences(folder, [(1, 1, None, 1)])
        updates = [
            (-day_num, 1, person, december_date(day_num))
            for day_num, person in enumerate([1, 2, 2, 99, None, 1], 1)
        ]
        folder.add(
            OCCURRENCE_UPDATE,
            "update_id occurrence_id assigned_person_id changed_at",
            updates,
        )
        assert collect_sorted_rows(
            status.occurrence_assignee_history(spark, folder.path)
        ) == [
            (-6, 1, 2, 1, instant("2025-12-06"), None),
            (-2, 1, 1, 2, instant("2025-12-02"), instant("2025-12-06")),
        ]


class TestProgress:
    def test_task_finishes_when_completions_reach_recurrence_count(self, spark, folder):
        folder.add(TASK, "id recurrence_count", [(1, 2), (2, None), (3, 0)])
        occurrences = [
            (1, 3, COMPLETED),
            (1, 3, COMPLETED),
            (1, 3, IN_PROGRESS),
            (1, 4, NOT_STARTED),
            (1, 5, "done"),
        ]
        add_occurrences(
            folder, [(*row, None) for row in [*occurrences, (2, None, COMPLETED)]]
        )
        assert collect_sorted_rows(progress.task_progress(spark, folder.path)) == [
            (1, 1, 1, 2, True),
            (2, 0, 0, 1, False),
            (3, 0, 0, 0, True),
        ]
        after_finish = collect_sorted_rows(
            progress.occurrences_after_finish(spark, folder.path), "id", "finished_on"
        )
        assert after_finish == [(4, day("2025-12-03")), (5, day("2025-12-03"))]

    def test_early_completion_cutoff_is_midnight_utc(self, spark, folder):
        rows = [
            (1, COMPLETED, "2025-12-04 23:59:59"),
            (2, COMPLETED, "2025-12-05"),
            (3, IN_PROGRESS, "2025-12-01"),
        ]
        folder.add(
            TASK_OCCURRENCE,
            "id status completed_at occurrence_date",
            [(*row, december_date(5)) for row in rows],
        )
        assert collect_sorted_rows(
            progress.early_completions(spark, folder.path), "id", "days_early"
        ) == [(1, 1)]


class TestEncounters:
    def test_calendar_includes_empty_days_and_rolling_7_day_total(self, spark, folder):
        rows = [
            (december_date(1), "planned"),
            (december_date(1), "Planned"),
            (december_date(8), None),
            (None, "planned"),
        ]
        folder.add(ENCOUNTER, "encounter_date status", rows)
        calendar_df = activity.daily_encounter_calendar(spark, folder.path)
        assert [
            row[1:]
            for row in collect_sorted_rows(
                calendar_df, "day", "encounters", "planned", "other", "last_7_days"
            )
        ] == [
            (2, 1, 1, 2),
            *[(0, 0, 0, 2)] * 6,
            (1, 0, 1, 1),
        ]

    def test_cohort_offsets_use_calendar_months(self, spark, folder):
        rows = [
            ("a", "2025-01-31"),
            ("a", "2025-02-01"),
            ("a", "2025-02-09"),
            ("b", "2025-01-01"),
            ("b", None),
        ]
        folder.add(ENCOUNTER, "patient_id encounter_date", rows)
        matrix = collect_sorted_rows(
            cohorts.cohort_retention_matrix(spark, folder.path)
        )
        assert matrix == [("2025-01", 0, 2, 2, 1.0), ("2025-01", 1, 1, 2, 0.5)]

    def test_repeat_patient_requires_two_encounters_with_same_practitioner(
        self, spark, folder
    ):
        folder.add(
            ENCOUNTER,
            "patient_id practitioner_id",
            [("a", "x"), ("a", "x"), ("b", "x"), ("b", None)],
        )
        assert collect_sorted_rows(visits.repeat_patients(spark, folder.path)) == [
            ("a",)
        ]

    def test_timeline_orders_by_time_then_event_type_then_id(self, spark, folder):
        folder.add(
            ENCOUNTER,
            "id patient_id encounter_date",
            [("z", "p", december_date(2)), ("y", "p", None)],
        )
        folder.add(
            OBSERVATION,
            "id patient_id recorded_at",
            [("b", "p", december_date(2)), ("a", "p", december_date(2))] * 2,
        )
        folder.add(
            MEDICATION_REQUEST,
            "id patient_id created_at",
            [("m", "p", december_date(1))],
        )
        timeline = collect_sorted_rows(
            history.patient_timeline(spark, folder.path),
            "position",
            "event_id",
            "previous_time",
        )
        dec_1 = parse_datetime(december_date(1))
        dec_2 = parse_datetime(december_date(2))
        assert timeline == [
            (1, "m", None),
            (2, "z", dec_1),
            (3, "a", dec_2),
            (4, "b", dec_2),
        ]


class TestMeasurements:
    def test_patient_mismatch_requires_two_non_null_patient_ids(self, spark, folder):
        folder.add(ENCOUNTER, "id patient_id", [("e", "p"), ("f", None)])
        rows = [
            ("1", "e", "P"),
            ("1", "e", "P"),
            ("2", "e", "p"),
            ("3", "e", None),
            ("4", "f", "q"),
            ("5", "g", "q"),
        ]
        folder.add(OBSERVATION, "id encounter_id patient_id", rows)
        assert collect_sorted_rows(
            readings.observation_patient_mismatch(spark, folder.path)
        ) == [("1", "e", "P", "p")]

    def test_latest_observation_breaks_ties_by_lowest_id(self, spark, folder):
        rows = [
            ("a", december_date(1)),
            ("c", december_date(2)),
            ("b", december_date(2)),
            ("b", december_date(2)),
            ("d", None),
        ]
        folder.add(
            OBSERVATION,
            "id recorded_at patient_id type",
            [(*row, "p", "Pulse") for row in rows],
        )
        latest_df = readings.latest_observation_per_type(spark, folder.path)
        assert collect_sorted_rows(latest_df, "observation_id", "readings") == [
            ("b", 3)
        ]

    @pytest.mark.parametrize("partitions", ["1", "5"], ids=["even", "hot"])
    def test_latest_observation_preserves_nulls_and_drops_only_exact_duplicates(
        self, spark, folder, partitions
    ):
        dec_1, dec_2 = december_date(1), december_date(2)
        # Synthetic observations, deliberately incomplete or conflicting.
        rows = [
            ("a", "p", "Pulse", "60", "bpm", dec_1),
            ("a", "p", "Pulse", "61", "bpm", dec_1),
            ("b", "p", "Pulse", None, None, dec_2),
            ("c", "p", "pulse ", "62", "bpm", dec_1),
            (None, "p", "pulse ", "63", "", dec_1),
            ("d", "", "", "", None, dec_1),
            ("e", None, "Pulse", "64", "bpm", dec_2),
            ("f", "p", None, "65", "bpm", dec_2),
            ("g", "p", "Pulse", "66", "bpm", None),
        ]
        with temporary_settings(spark, {SHUFFLE_PARTITIONS: partitions}):
            assert (
                collect_sorted_rows(
                    readings.latest_observation_per_type(spark, folder.path)
                )
                == []
            )
            for _ in range(2):
                folder.add(
                    OBSERVATION, "id patient_id type value unit recorded_at", rows
                )
            assert collect_sorted_rows(
                readings.latest_observation_per_type(spark, folder.path)
            ) == [
                ("", "", "d", "", None, parse_datetime(dec_1), 1),
                ("p", "Pulse", "b", None, None, parse_datetime(dec_2), 3),
                ("p", "pulse ", None, "63", "", parse_datetime(dec_1), 2),
            ]

    def test_monthly_stats_parse_only_leading_plain_decimals(self, spark, folder):
        values = ["118/76", " -3.5 °C", "5.5", "36,8", "<5", "1e3", None]
        rows = [
            (str(key), value, "T", december_date(1)) for key, value in enumerate(values)
        ]
        folder.add(OBSERVATION, "id value type recorded_at", rows * 2)
        assert collect_sorted_rows(
            readings.observation_monthly_stats(spark, folder.path)
        ) == [("T", "", "2025-12", 7, 3, -3.5, 118, 40)]


class TestPrescribing:
    def test_prior_encounter_includes_equal_timestamps_and_breaks_ties_by_lowest_id(
        self, spark, folder
    ):
        earlier, later = "2025-12-01 23:00", "2025-12-09"
        encounters = [
            ("b", "p", earlier),
            ("a", "p", earlier),
            ("c", "p", later),
            ("d", None, earlier),
        ]
        folder.add(ENCOUNTER, "id patient_id encounter_date", encounters)
        prescriptions = [
            ("1", "p", earlier),
            ("2", "p", "2025-12-02 01:00"),
            ("3", "p", december_date(1)),
            ("4", None, later),
        ]
        folder.add(MEDICATION_REQUEST, "id patient_id created_at", prescriptions * 2)
        joined_df = oversight.prescription_prior_encounter(spark, folder.path)
        expected = [("1", "a", 0), ("2", "a", 1), ("3", None, None), ("4", None, None)]
        assert (
            collect_sorted_rows(joined_df, "request_id", "encounter_id", "days_since")
            == expected
        )

    def test_patient_seen_only_by_another_practitioner_counts_as_unseen(
        self, spark, folder
    ):
        folder.add(PRACTITIONER, "id", [("x",), ("idle",)])
        folder.add(
            ENCOUNTER,
            "practitioner_id patient_id",
            [("x", "p"), ("x", "p"), ("x", None), ("y", "q")],
        )
        folder.add(
            MEDICATION_REQUEST,
            "id practitioner_id patient_id",
            [("1", "x", "p"), ("2", "x", "q")] * 2,
        )
        assert collect_sorted_rows(
            oversight.practitioner_caseload(spark, folder.path)
        ) == [
            ("idle", None, 0, 0, 0, 0, 0),
            ("x", None, 3, 1, 2, 2, 1),
        ]

    def test_top_medications_by_specialty_breaks_ties_by_code_point(
        self, spark, folder
    ):
        folder.add(PRACTITIONER, "id specialty", [("x", "Skin"), ("y", None)])
        prescriptions = [
            ("1", "z"),
            ("2", "z"),
            ("3", "a"),
            ("4", "B"),
            *[("5", "c")] * 3,
        ]
        rows = [
            (*row, practitioner_id) for row in prescriptions for practitioner_id in "xy"
        ]
        folder.add(MEDICATION_REQUEST, "id medication_name practitioner_id", rows)
        actual = collect_sorted_rows(
            medications.top_medications_by_specialty(spark, folder.path)
        )
        assert actual == [("Skin", 1, "z", 2), ("Skin", 2, "B", 1), ("Skin", 3, "a", 1)]

    def test_twice_daily_doubles_the_dose(self, spark, folder):
        dosages = [
            " 2.5 MG Twice Daily ",
            "20mg once daily",
            "5  mg once daily",
            "as needed",
            None,
        ]
        rows = [(str(key), dosage, "Salve") for key, dosage in enumerate(dosages)]
        folder.add(MEDICATION_REQUEST, "id dosage medication_name", rows * 2)
        assert collect_sorted_rows(
            medications.medication_daily_dose(spark, folder.path)
        ) == [("Salve", 5, 2, 12.5, 20)]


class TestRules:
    def test_not_null_length_uuid_and_enum_checks_report_violations(
        self, spark, folder
    ):
        padded = "x" * 10 + "  "
        too_long = " " + "é" * 10
        patients = [
            (uid(0xAB).upper(), "", "Alva", padded),
            (uid(1) + "\n", None, "Bram", too_long),
        ]
        folder.add(PATIENT, "id identifier name gender", patients)
        folder.add(
            TASK,
            "id title start_date recurrence",
            [(1, "T", december_date(1), "Daily"), (2, "T", None, None)],
        )
        invalid_id = patients[1][0]
        assert collect_sorted_rows(checks.check_not_null(spark, folder.path)) == [
            ("patient", "identifier", invalid_id),
            ("task", "recurrence", "2"),
            ("task", "start_date", "2"),
        ]
        assert collect_sorted_rows(checks.check_length(spark, folder.path)) == [
            ("patient", "gender", invalid_id, 10, 11)
        ]
        assert collect_sorted_rows(checks.check_uuid(spark, folder.path)) == [
            ("patient", "id", invalid_id, invalid_id)
        ]
        assert collect_sorted_rows(checks.check_enum(spark, folder.path)) == [
            ("task", 1, "Daily")
        ]

    def test_primary_key_check_distinguishes_exact_duplicates_from_swapped_nulls(
        self, spark, folder
    ):
        folder.add(
            OBSERVATION,
            "id type value",
            [*[("a", "x", None)] * 2, ("b", "x", None), ("b", None, "x")],
        )
        folder.add(MEDICATION_REQUEST, "id", [("a",)])
        duplicates = collect_sorted_rows(checks.check_primary_key(spark, folder.path))
        assert duplicates == [("observation", "a", 2, 1), ("observation", "b", 2, 2)]

    def test_null_keys_violate_uniqueness_only_when_coalesced(self, spark, folder):
        folder.add(
            PATIENT,
            "id identifier",
            list(zip("abcdef", ["", "", "R", "r", None, None])),
        )
        assignments = [
            (1, 1, 1, None),
            (2, 1, 1, "1900-01-01"),
            (3, 1, None, None),
            (4, 1, None, None),
        ]
        folder.add(TASK_ASSIGNMENT, "id task_id person_id assigned_from", assignments)
        assert collect_sorted_rows(checks.check_unique(spark, folder.path)) == [
            ("patient", "a", 2),
            ("patient", "b", 2),
        ]
        violations = collect_sorted_rows(checks.check_unique_expr(spark, folder.path))
        assert violations == [(key, 1, 1, day("1900-01-01"), 2) for key in (1, 2)]

    def test_foreign_keys_flag_orphans_and_restrict_parent_deletes(self, spark, folder):
        folder.add(PERSON, "id", [(1,), (2,)])
        folder.add(TASK, "id", [(1,)])
        add_windows(folder, [(2, 1, 1)])
        add_occurrences(folder, [(None, 1, None, 1), (1, 1, None, 9)])
        folder.add(DELETE_REQUEST, "person_id", [(1,), (1,), (2,), (9,)])
        violations = collect_sorted_rows(checks.check_foreign_key(spark, folder.path))
        assert violations == [("task_occurrence", "assigned_person_id", "2", "9")]
        assert collect_sorted_rows(deletes.delete_restrict(spark, folder.path)) == [
            ("person", "1", "task_occurrence", "1")
        ]

    def test_defaults_fill_missing_fields_but_not_explicit_nulls(self, spark, folder):
        payloads = [
            ("patient", {"inner": {"active": False}}),
            ("task", {"recurrence": None}),
            ("task", {"id": "x"}),
        ]
        rows = [
            (key, table, json.dumps(payload))
            for key, (table, payload) in enumerate(payloads)
        ]
        folder.add(INSERT_REQUEST, "request_id table_name payload", rows * 2)
        assert collect_sorted_rows(submissions.apply_defaults(spark, folder.path)) == [
            (0, "patient", True, None, None, parse_datetime("2026-01-01"), 2),
            (1, "task", None, None, None, parse_datetime("2026-01-01"), 1),
        ]
        assert collect_sorted_rows(
            submissions.assign_serial_keys(spark, folder.path)
        ) == [(1, None, None, 1)]
