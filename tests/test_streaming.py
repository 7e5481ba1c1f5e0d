"""Streams resume after a stop without losing or repeating rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from carerota.model import (
    ALL_TABLES,
    ENCOUNTER,
    FEEDS,
    INSERT_REQUEST,
    MEDICATION_REQUEST,
    OBSERVATION,
    OCCURRENCE_UPDATE,
    PATIENT,
)
from carerota.session import temporary_settings
from carerota.sources import files
from carerota.sources.store import Store
from carerota.streaming import encounters, medications, observations, tasks
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql_query,
    collect_sorted_rows,
    uid,
)

STREAMED_TABLES = {
    observations.stream_land_observations: [OBSERVATION],
    observations.stream_encounter_observations: [OBSERVATION, ENCOUNTER],
    encounters.stream_latest_encounter: [ENCOUNTER],
    encounters.stream_cohort_retention: [ENCOUNTER],
    medications.stream_top_medications: [MEDICATION_REQUEST],
    tasks.stream_occurrence_status: [OCCURRENCE_UPDATE],
    tasks.stream_completion_notices: [OCCURRENCE_UPDATE],
    tasks.stream_hourly_status_changes: [OCCURRENCE_UPDATE],
    tasks.stream_schedule_new_tasks: [INSERT_REQUEST],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_stream_survives_stops_before_and_after_publishing(
    spark, data_dir, folder, target, job, monkeypatch, stopped_before_publishing
):
    """The rows come shuffled in three deliveries. The second is cut short twice and thus run three times."""
    deliveries = [[], [], []]
    for table in (*ALL_TABLES, *FEEDS):
        rows = pq.read_table(data_dir / "sf0.001" / f"{table.name}.parquet")
        if table not in STREAMED_TABLES[job]:
            folder.add_file(table, rows)
            continue
        order = Random(6).sample(range(rows.num_rows), rows.num_rows)
        for index, delivery in enumerate(deliveries):
            delivery.append(
                (
                    table,
                    rows.take(
                        order[index::3] + (order[:40] if table.redelivered else [])
                    ),
                )
            )

    def deliver():
        for table, rows in deliveries.pop():
            folder.add_file(table, rows)

    def publish_and_stop(spark, path, publish=files.create_marker):
        publish(spark, path)
        raise InterruptedError("stopped by the test")

    deliver()
    job(spark, folder.path, target)
    deliver()
    with stopped_before_publishing():
        job(spark, folder.path, target)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "create_marker", publish_and_stop)
        job(spark, folder.path, target)
    deliver()
    assert_matches_sql_query(job(spark, folder.path, target), job.__name__, folder.path)
    starting_state = [0] if job is tasks.stream_occurrence_status else []
    assert [version.number for version in Store(spark, target).versions()] == [
        *starting_state,
        1,
        2,
        3,
    ]


def test_a_refused_update_is_quarantined_once(spark, folder, target):
    for _ in range(2):
        folder.add(
            OCCURRENCE_UPDATE,
            "update_id occurrence_id changed_at",
            [(1, 9, "2025-12-01")] * 2,
        )
        tasks.stream_occurrence_status(spark, folder.path, target)
    refused = Store(spark, target).read("quarantine/update")
    assert collect_sorted_rows(refused, "update_id", "outcome") == [
        (1, "unknown_occurrence")
    ]


def test_standing_tables_enter_the_state_once_and_then_only_with_their_changes(
    spark, folder, target
):
    def land(first_id):
        readings = [
            (uid(first_id + patient), uid(patient), "Pulse", "60")
            for patient in (1, 2, 3)
        ]
        folder.add(OBSERVATION, "id patient_id type value", readings)
        return [
            row[3]
            for row in collect_sorted_rows(
                observations.stream_land_observations(spark, folder.path, target)
            )[-3:]
        ]

    folder.add(PATIENT, "id", [(uid(1),), (uid(2),)])
    assert land(10) == land(20) == ["loaded", "loaded", "foreign_key"]
    with Store(spark, folder.path).new_version() as version:
        version.write(PATIENT.name, version.find(PATIENT.name).replace(uid(2), uid(3)))
    assert land(30) == ["loaded", "foreign_key", "loaded"]
    assert [
        pq.read_table(edition).num_rows
        for edition in sorted(Path(target, "standing").iterdir())
    ] == [2, 2]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_landing_gives_null_repeated_and_unknown_keys_their_first_broken_rule(
    spark, folder, target, settings
):
    patient = uid(0xA)
    visit = uid(0xB)
    unknown = uid(0xC)
    folder.add(PATIENT, "id", [(patient,), (patient,), (None,)])
    folder.add(ENCOUNTER, "id", [(visit,), (visit,), (None,)])
    # Made-up measurements, most of them broken on purpose.
    cases = [
        (uid(1), patient, visit, "60", "loaded"),
        (uid(2), patient, None, "", "loaded"),
        (uid(3), unknown, unknown, "60", "foreign_key"),
        (uid(4), visit, None, "60", "foreign_key"),
        (uid(5), patient, patient, "60", "foreign_key"),
        (uid(6), patient.upper(), visit, "60", "foreign_key"),
        (uid(7), unknown, visit, "6" * 256, "length"),
        (uid(8), patient, "", "60", "uuid"),
        (uid(9), None, unknown, "60", "not_null"),
        (uid(10), patient, visit, None, "not_null"),
        (None, unknown, visit, "60", "not_null"),
    ]
    for _ in range(2):
        folder.add(
            OBSERVATION,
            "id patient_id encounter_id value type",
            [(*case[:4], "Pulse") for case in cases] * 2,
        )
        with temporary_settings(spark, settings):
            landed = observations.stream_land_observations(spark, folder.path, target)
        assert collect_sorted_rows(landed, "id", "outcome") == [
            (case[0], case[-1]) for case in cases
        ]
    assert Store(spark, target).read(OBSERVATION.name).columns == OBSERVATION.columns


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_only_measurements_without_their_encounter_wait_and_each_matches_once(
    spark, folder, target, settings
):
    start = "2025-03-01T08:00"
    last = "2025-03-02T08:00"
    late = "2025-03-02T08:00:01"
    store = Store(spark, target)

    def attach(visits, readings):
        folder.add(ENCOUNTER, "id practitioner_id encounter_date", visits * 2)
        folder.add(OBSERVATION, "id encounter_id recorded_at", readings * 2)
        with temporary_settings(spark, settings):
            matches = observations.stream_encounter_observations(
                spark, folder.path, target
            )
        return collect_sorted_rows(
            matches, "observation_id", "practitioner_id"
        ), collect_sorted_rows(store.read("early"), "observation_id")

    assert attach([("ahead", "x", start)], []) == ([], [])
    # Made-up rows, most of them incomplete or out of order on purpose.
    visits = [("along", None, start), ("undated", None, None), (None, "y", start)]
    readings = [
        ("1", "ahead", start),
        ("2", "along", last),
        ("3", "along", late),
        ("4", "along", None),
        ("5", "undated", start),
        ("6", None, start),
        ("7", "behind", start),
        ("8", "behind", late),
        ("9", "", start),
        (None, "along", start),
    ]
    matched = [("1", "x"), ("2", None)]
    waiting = [("7",), ("8",), ("9",)]
    assert attach(visits, readings) == (matched, waiting)
    assert attach([("behind", "z", start)], []) == ([*matched, ("7", "z")], waiting)
    assert attach([("behind", "z", start)], readings) == (
        [*matched, ("7", "z")],
        waiting,
    )
    assert store.read("early").columns == [*store.read("match").columns[:-2], "seen_at"]


def test_tasks_that_cannot_be_scheduled_are_quarantined_with_a_reason(
    spark, folder, target
):
    # Made-up requests, each broken in its own way.
    task = '{"title": "Sweep", "start_date": "2026-01-01"'
    endings = [
        "",
        ', "recurrence": 7}',
        ', "recurrence": null}',
        ', "recurrence_end_date": "2025-01-01"}',
    ]
    payloads = [*(task + ending for ending in endings), "{}"]
    folder.add(
        INSERT_REQUEST,
        "request_id payload table_name",
        [(*row, "task") for row in enumerate(payloads)],
    )
    assert tasks.stream_schedule_new_tasks(spark, folder.path, target).isEmpty()
    refused = collect_sorted_rows(
        Store(spark, target).read("quarantine/task_request"), "request_id", "outcome"
    )
    assert refused == list(
        enumerate(["malformed", "bad_value", "enum", "never_due", "not_null"])
    )


def test_a_stream_can_start_before_any_file_has_arrived(
    spark, tmp_path, sample, target
):
    inbox = tmp_path / "inbox" / "encounter.parquet"
    inbox.mkdir(parents=True)
    assert encounters.stream_latest_encounter(
        spark, str(inbox.parent), target
    ).isEmpty()
    (inbox / "first.parquet").write_bytes(
        Path(sample, "encounter.parquet").read_bytes()
    )
    latest = encounters.stream_latest_encounter(spark, str(inbox.parent), target)
    assert_matches_sql_query(latest, "stream_latest_encounter", sample)


def test_a_polling_stream_takes_files_until_it_is_stopped(spark, folder, target):
    store = Store(spark, target)

    def wait_for(expected):
        deadline = time.monotonic() + 60
        while (cohorts := store.find("cohort")) is None or collect_sorted_rows(
            cohorts
        ) != expected:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            encounters.stream_cohort_retention,
            spark,
            folder.path,
            target,
            poll_seconds=1,
        )
        try:
            folder.add(
                ENCOUNTER, "id patient_id encounter_date", [("e1", "p", "2025-03-01")]
            )
            wait_for([("2025-03", 1, 0)])
            folder.add(
                ENCOUNTER, "id patient_id encounter_date", [("e2", "p", "2025-01-15")]
            )
            wait_for([("2025-01", 1, 1)])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(running.result()) == [("2025-01", 1, 1)]


def test_a_batch_job_cannot_take_a_version_number_from_a_stream(spark, folder, target):
    encounters.stream_latest_encounter(spark, folder.path, target)
    with pytest.raises(FileExistsError, match="belongs to a stream"), Store(
        spark, target
    ).new_version():
        pass


def test_versions_without_their_checkpoint_are_refused(spark, folder, target):
    with Store(spark, target).new_version():
        pass
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        encounters.stream_latest_encounter(spark, folder.path, target)
