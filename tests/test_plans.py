"""Physical plan tests: predicate pushdown, column pruning, shuffles, and operators that must not appear."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from carerota.model import CLINICAL_TABLES, ENCOUNTER, OBSERVATION
from carerota.operators.rules import validate_rows
from carerota.plans.encounters import cohorts, visits
from carerota.plans.integrity import checks
from carerota.plans.loading import submissions
from carerota.plans.observations import readings
from carerota.plans.patients import history, lookups
from carerota.plans.tasks import ownership, schedule
from carerota.sources.tables import read_table_group
from carerota.streaming import observations
from tests.support import get_physical_plan


@pytest.fixture
def plans_of(spark, sample, monkeypatch):
    """Return a function that runs a job and concatenates the physical plans of its result and all its writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(self, df):
        plans.append(get_physical_plan(df))
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return lambda job: get_physical_plan(job(spark, sample)) + "".join(plans)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (lookups.active_patients, "EqualTo(active,true)"),
        (lookups.patient_encounters, "EqualTo(patient_id,"),
        (lookups.patient_observations, "EqualTo(patient_id,"),
        (schedule.filter_counted_tasks, "EqualTo(title,Count shelf stock)"),
        (ownership.person_task_history, "EqualTo(assigned_person_id,3)"),
    ],
)
def test_filters_are_pushed_down(plans_of, job, pushed):
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plans_of(job)))


@pytest.mark.parametrize(
    "job",
    [
        cohorts.cohort_retention,
        cohorts.cohort_retention_matrix,
        cohorts.cohort_long_span,
    ],
)
def test_cohort_jobs_scan_two_columns_once_without_joins(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "patient_id:string,encounter_date:timestamp_ntz"
    ]
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        visits.latest_encounter,
        visits.multi_practitioner_patients,
        visits.first_last_encounter,
    ],
)
def test_per_patient_jobs_use_partial_aggregation_and_one_shuffle(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "partial_" in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_latest_observations_shuffle_once_and_partition_by_id_only_for_hot_patients(
    spark, folder
):
    def add_observations_and_get_shuffle_keys(patient_ids):
        rows = [
            (str(index), patient_id, "Pulse", "2025-12-01")
            for index, patient_id in enumerate(patient_ids)
        ]
        folder.add(OBSERVATION, "id patient_id type recorded_at", rows)
        plan = get_physical_plan(
            readings.latest_observation_per_type(spark, folder.path)
        )
        return [
            re.findall(r"(\w+)#", keys)
            for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
        ]

    assert add_observations_and_get_shuffle_keys(map(str, range(500))) == [
        ["patient_id"]
    ]
    assert any(
        "id" in keys for keys in add_observations_and_get_shuffle_keys(["hot"] * 250)
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [(checks.check_not_null, 9), (checks.check_length, 7), (checks.check_uuid, 5)],
)
def test_value_checks_scan_each_table_once(spark, sample, job, tables):
    assert get_physical_plan(job(spark, sample)).count("ReadSchema") == tables


def test_filters_on_parsed_fields_do_not_reparse_json(spark, sample):
    assert (
        get_physical_plan(submissions.assign_uuid_keys(spark, sample)).count(
            "from_json("
        )
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        visits.avg_encounters_all_patients,
        ownership.effective_assignee,
        ownership.assignment_overlaps,
        ownership.double_booked_occurrences,
        checks.check_foreign_key,
    ],
)
def test_no_cartesian_product_forced_broadcast_or_python_udf(spark, sample, job):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", get_physical_plan(job(spark, sample))
    )


@pytest.mark.parametrize(
    "job",
    [history.patient_timeline, lookups.patient_observations, ownership.task_handovers],
)
def test_window_functions_run_per_range_partition_without_extra_shuffle(plans_of, job):
    plans = plans_of(job)
    assert "shufflepartitionidpassthrough" in plans
    assert not re.search(r"SinglePartition|hashpartitioning\(_range", plans)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("table", "wide", "shuffles"), [(ENCOUNTER, "reason", 1), (OBSERVATION, "value", 2)]
)
def test_validation_shuffles_full_rows_only_for_deduplication_and_outcomes(
    spark, sample, table, wide, shuffles
):
    tables = read_table_group(spark, sample, CLINICAL_TABLES)
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*",
        get_physical_plan(validate_rows(tables[table], table, tables)),
        re.MULTILINE,
    )
    assert sum(f" {wide}#" in columns for columns in exchange_inputs) == shuffles


def test_landing_scans_batch_once_without_shuffle_or_sort_when_few_ids_are_missing(
    plans_of,
):
    plans = plans_of(observations.stream_land_observations)
    assert len(re.findall(r"ReadSchema: .*reading:", plans)) == 1
    assert not re.search(r"^\(\d+\) (Exchange|Sort)", plans, re.MULTILINE)


@pytest.mark.usefixtures("as_if_large")
def test_landing_scans_batch_once_without_forced_broadcast(plans_of):
    plans = plans_of(observations.stream_land_observations)
    assert (
        len(re.findall(r"ReadSchema: .*reading:", plans)) == 1
        and "Broadcast" not in plans
    )


@pytest.mark.usefixtures("as_if_large")
def test_encounter_observation_stream_scans_each_side_once_for_a_single_join(plans_of):
    plans = plans_of(observations.stream_encounter_observations)
    assert len(re.findall(r"^\(\d+\) \w+Join", plans, re.MULTILINE)) == 1
    assert (
        len(re.findall(r"ReadSchema: .*seen_at:", plans))
        == len(re.findall(r"ReadSchema: .*visit:", plans))
        == 1
    )
    assert "IsNull(observation_id)" in "".join(re.findall(r"PushedFilters: .*", plans))
