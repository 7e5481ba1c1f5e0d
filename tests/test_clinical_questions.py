"""Tests for the clinical queries, using a small synthetic dataset with hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pandas as pd
import pytest

from carerota.model import (
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
)
from carerota.plans.encounters import cohorts, networks, visits
from carerota.plans.patients import duplicates, lookups
from carerota.plans.prescribing import medications, oversight
from carerota.plans.questions import answer_clinical_questions
from carerota.sources.store import Store
from carerota.sources.tables import create_small_dataframe
from tests.support import parse_datetime, collect_rows, collect_sorted_rows


@pytest.fixture
def clinic(folder):
    folder.add(
        PATIENT,
        "id active",
        [*((key, True) for key in "ABCDE"), ("F", False), ("G", None)],
    )
    folder.add(PRACTITIONER, "id", [("X",), ("Y",), ("Z",)])
    folder.add(
        ENCOUNTER,
        "id patient_id practitioner_id status encounter_date",
        [
            ("e1", "A", "X", "finished", "2023-08-31 10:00"),
            ("e2", "A", "X", "finished", "2024-02-29 10:00"),
            ("e3", "B", "X", "planned", "2024-01-15 08:00"),
            ("e4", "B", "Y", "finished", "2024-07-16 08:00"),
            ("e5", "C", "X", "finished", "2024-03-01 09:00"),
            ("e6", "C", None, "cancelled", "2024-03-01 09:00"),
            ("e7", "D", "Y", "planned", None),
            ("e8", "D", None, "finished", "2024-04-10 12:00"),
            ("e9", "E", None, "planned", None),
        ],
    )
    folder.add(
        OBSERVATION,
        "id patient_id value",
        [("o1", "A", "140"), ("o2", "A", "99"), ("o3", "A", "120/80")],
    )
    folder.add(
        MEDICATION_REQUEST,
        "id patient_id practitioner_id medication_name",
        [
            ("m1", "A", "X", "Aspirin"),
            ("m2", "F", "X", "Aspirin"),
            ("m3", "F", "Y", "Metformin"),
            ("m3", "F", "Y", "Metformin"),
            ("m4", "B", "Y", "Ibuprofen"),
            ("m5", "B", "X", "Lisinopril"),
        ],
    )
    return folder.path


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        (visits.repeat_patient_counts, [("A", 2), ("B", 2)]),
        (visits.multi_practitioner_patients, [("B",)]),
        (visits.avg_encounters_seen_patients, [(Decimal("1.80"),)]),
        (visits.avg_encounters_all_patients, [(Decimal("1.29"),)]),
        (
            medications.top_medications,
            [("Aspirin", 2, 1), ("Ibuprofen", 1, 2), ("Lisinopril", 1, 3)],
        ),
        (oversight.non_prescribers, [("Z",)]),
        (oversight.rx_without_encounter, [("F",)]),
        (cohorts.cohort_retention, [("2023-08", 1)]),
        (cohorts.cohort_long_span, [("2024-01", 1)]),
    ],
)
def test_query_returns_expected_rows(spark, clinic, question, expected):
    assert collect_sorted_rows(question(spark, clinic)) == expected


def test_active_patients_excludes_null_active_flag(spark, clinic):
    assert collect_sorted_rows(lookups.active_patients(spark, clinic), "id") == [
        (key,) for key in "ABCDE"
    ]


def test_lookups_return_sorted_rows(spark, clinic):
    assert collect_rows(
        lookups.patient_encounters(spark, clinic, patient_id="D"), "id"
    ) == [("e8",), ("e7",)]
    values = collect_rows(
        lookups.patient_observations(spark, clinic, patient_id="A"), "value"
    )
    assert values == [("99",), ("140",), ("120/80",)]


def test_latest_encounter_queries_differ_on_ties_and_null_dates(spark, clinic):
    tied_date = parse_datetime("2024-03-01 09:00")
    non_null_date = parse_datetime("2024-04-10 12:00")
    with_ties = collect_sorted_rows(visits.latest_encounter_ties(spark, clinic))
    assert with_ties[2:] == [
        ("C", tied_date, "cancelled"),
        ("C", tied_date, "finished"),
        ("D", non_null_date, "finished"),
    ]
    one_per_patient = collect_sorted_rows(visits.latest_encounter(spark, clinic))
    assert one_per_patient == [
        *with_ties[:2],
        ("C", tied_date, "finished"),
        ("D", None, "planned"),
        ("E", None, "planned"),
    ]


def test_retention_period_is_configurable(spark, clinic):
    assert collect_rows(cohorts.cohort_retention(spark, clinic, months=7)) == [
        ("2023-08", 1),
        ("2024-01", 1),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        cohorts.cohort_retention(spark, clinic, months=0)


@pytest.mark.parametrize("months", [1, 2, 6, 13])
def test_return_visits_match_brute_force_search(spark, months):
    """Generated return visits cluster at the first visit and the retention cutoff, across all calendar dates."""
    rng, rows, expected = Random(months), [], []
    epsilon = timedelta(microseconds=1)
    for patient_id in range(3000):
        first_visit = parse_datetime("1968-01-01") + timedelta(
            patient_id // 2, rng.choice([0, 86_399])
        )
        cutoff = (first_visit + pd.DateOffset(months=months)).to_pydatetime()
        random_times = [
            first_visit + (cutoff - first_visit) * rng.uniform(0, 6) for _ in range(8)
        ]
        visit_times = [
            first_visit,
            *rng.sample(
                [
                    first_visit,
                    first_visit + epsilon,
                    cutoff,
                    cutoff + epsilon,
                    *random_times,
                ],
                rng.randrange(4),
            ),
        ]
        rows += [(patient_id, time) for time in visit_times]
        expected.append(
            (
                patient_id,
                first_visit,
                any(first_visit < time <= cutoff for time in visit_times),
            )
        )
    first_visits_df = cohorts.get_first_visits(
        create_small_dataframe(
            spark, rows, "patient_id int, encounter_date timestamp_ntz"
        ),
        months,
    )
    assert [
        (patient_id, first_visit, return_visit is not None)
        for patient_id, first_visit, return_visit in collect_sorted_rows(
            first_visits_df
        )
    ] == expected


def test_results_are_published_atomically_and_exactly_once(
    spark, clinic, target, stopped_before_publishing
):
    with stopped_before_publishing():
        answer_clinical_questions(spark, clinic, target, patient_id="D")
    store = Store(spark, target)
    assert store.current() is None

    counts = dict(
        collect_sorted_rows(
            answer_clinical_questions(spark, clinic, target, patient_id="D")
        )
    )
    assert (
        len(counts) == 14
        and counts["patient_encounters"] == 2
        and counts["patient_observations"] == 0
    )
    assert {name: store.read(name).count() for name in counts} == counts


def test_duplicates_match_transitively_on_identifier_and_contact_details(spark, folder):
    folder.add(
        PATIENT,
        "id identifier telecom birth_date",
        [
            ("d", "R-1", None, None),
            ("c", " r-1", "555", "1980-01-01"),
            ("b", "R-2", "555 ", "1980-01-01"),
            ("a", "R-2", None, None),
            ("e", "", "555", None),
            ("f", " ", "555", None),
        ],
    )
    groups = collect_sorted_rows(
        duplicates.duplicate_patient_groups(spark, folder.path)
    )
    assert groups == [*((key, "a", 4) for key in "abcd"), ("e", "e", 1), ("f", "f", 1)]


def test_care_networks_use_separate_patient_and_practitioner_id_namespaces(
    spark, folder
):
    pairs = [
        ("1", "x"),
        ("1", "y"),
        ("2", "y"),
        ("2", "z"),
        ("2", "z"),
        ("x", "w"),
        (None, "w"),
        (None, "x"),
    ]
    folder.add(
        ENCOUNTER,
        "id patient_id practitioner_id",
        [(str(key), *pair) for key, pair in enumerate(pairs)],
    )
    components = collect_sorted_rows(
        networks.care_network_components(spark, folder.path)
    )
    assert components == [("w", "w", 1, 1), *((key, "x", 3, 2) for key in "xyz")]
