"""Tests for the output and rerun behavior of the table creation, seed, load, insert and export jobs."""

import json
import re
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carerota.model import (
    CLINICAL_TABLES,
    ENCOUNTER,
    INSERT_REQUEST,
    OBSERVATION,
    PATIENT,
    PERSON,
    TASK,
    TASK_ASSIGNMENT,
    TASK_OCCURRENCE,
)
from carerota.plans.loading import (
    appends,
    bulk,
    definitions,
    exports,
    seed,
    submissions,
    upserts,
)
from carerota.plans.tasks.status import apply_occurrence_updates
from carerota.sources.store import Store
from carerota.sources.tables import create_small_dataframe, read_table
from tests.support import (
    parse_datetime,
    day,
    collect_rows,
    instant,
    get_physical_plan,
    collect_sorted_rows,
    uid,
)


def submit(folder, table, payloads: dict) -> None:
    """Add insert requests keyed by request ID. Non-dict payloads are written as is to simulate malformed JSON."""
    rows = [
        (
            request_id,
            table.name,
            json.dumps(payload) if isinstance(payload, dict) else payload,
        )
        for request_id, payload in payloads.items()
    ]
    folder.add(INSERT_REQUEST, "request_id table_name payload", rows)


class TestDefinitions:
    def test_clinical_tables_store_constraints_and_are_not_overwritten(
        self, spark, sample, target
    ):
        columns = collect_sorted_rows(
            definitions.create_clinical_tables(spark, sample, target)
        )
        assert len(columns) == 37 and sum(row[4] for row in columns) == 18
        assert (
            "encounter",
            "encounter_date",
            5,
            "timestamp_ntz",
            False,
            True,
        ) in columns
        assert {row[1] for row in columns if not row[5]} == {"id", "created_at"}

        stored_df = spark.read.parquet(f"{target}/observation.parquet")
        assert stored_df.isEmpty() and stored_df.schema["id"].metadata["primary_key"]
        foreign_key = stored_df.schema["encounter_id"].metadata
        assert (foreign_key["parent"], foreign_key["on_delete"]) == (
            "encounter.id",
            "restrict",
        )
        with pytest.raises(FileExistsError):
            definitions.create_clinical_tables(spark, sample, target)

    def test_existing_task_tables_keep_their_rows(self, spark, sample, target):
        initial_columns = collect_sorted_rows(
            definitions.create_task_tables(spark, sample, target)
        )
        assert (
            len(initial_columns) == 22 and sum(row[4] for row in initial_columns) == 12
        )
        assert {row[1] for row in initial_columns if not row[5]} == {
            "id",
            "task_id",
            "person_id",
            "created_at",
        }
        path = f"{target}/task.parquet"
        schema = spark.read.parquet(path).schema
        assert schema["recurrence"].metadata["labels"] == [
            "none",
            "daily",
            "weekly",
            "monthly",
        ]

        tasks_df = read_table(spark, sample, TASK)
        tasks_df.write.parquet(path, mode="append")
        assert (
            collect_sorted_rows(definitions.create_task_tables(spark, sample, target))
            == initial_columns
        )
        assert spark.read.parquet(path).count() == tasks_df.count()

    def test_schemas_are_preserved_across_loads_and_updates(
        self, spark, folder, target
    ):
        initial_columns = collect_sorted_rows(
            definitions.create_task_tables(spark, folder.path, target)
        )
        bulk.load_task_tables(spark, folder.path, target)
        apply_occurrence_updates(spark, [target, folder.path], target)
        assert (
            collect_sorted_rows(
                definitions.create_task_tables(spark, folder.path, target)
            )
            == initial_columns
        )
        published_path = Store(spark, target).current().path(TASK_OCCURRENCE.name)
        assert spark.read.parquet(published_path).schema == TASK_OCCURRENCE.declaration

    def test_published_clinical_table_is_not_overwritten(self, spark, folder, target):
        with Store(spark, target).new_version() as version:
            version.write(OBSERVATION.name, read_table(spark, folder.path, OBSERVATION))
        with pytest.raises(FileExistsError):
            definitions.create_clinical_tables(spark, folder.path, target)
        assert not list(Path(target).glob("*.parquet"))

    def test_rejects_source_with_mismatched_schema(
        self, spark, folder, target, tmp_path
    ):
        pq.write_table(pa.table({"id": ["text"]}), tmp_path / "task.parquet")
        with pytest.raises(ValueError, match="task is declared as"):
            definitions.create_task_tables(spark, [str(tmp_path), folder.path], target)
        assert not Path(target).exists()


class TestSeeding:
    def test_generated_rows_are_in_range_and_pass_validation(self, spark, target):
        generated_rows = collect_sorted_rows(
            seed.seed_clinical_tables(spark, target=target, patients=601)
        )
        row_counts = {
            "encounter": 902,
            "medication_request": 601,
            "observation": 1202,
            "patient": 601,
            "practitioner": 301,
        }
        assert [row[:2] for row in generated_rows] == [
            (name, n) for name, count in row_counts.items() for n in range(1, count + 1)
        ]
        assert collect_sorted_rows(bulk.load_clinical_tables(spark, target)) == [
            (name, "loaded", n) for name, n in row_counts.items()
        ]

        records = {
            table: [
                json.loads(row[3]) for row in generated_rows if row[0] == table.name
            ]
            for table in CLINICAL_TABLES
        }
        assert all(
            list(record) == table.columns
            for table in records
            for record in records[table]
        )
        patients, _, encounters, observations, medication_requests = records.values()
        ages = {
            2026 - day(row["birth_date"]).year - (row["birth_date"][5:] > "01-01")
            for row in patients
        }
        assert (min(ages), max(ages)) == (20, 80)
        assert all("2025-03-07" <= row["encounter_date"] < "2026" for row in encounters)
        assert {int(row["value"]) for row in observations} == set(range(90, 141))
        assert len({(row["type"], row["unit"]) for row in observations}) == 9
        assert all(
            5
            <= int(re.fullmatch(r"(\d+)mg (once|twice) daily", row["dosage"])[1])
            <= 500
            for row in medication_requests
        )

    def test_source_determines_row_count_and_seed_determines_values(
        self, spark, folder
    ):
        folder.add(PATIENT, "id", [("a",), ("b",), ("c",)])
        generated_rows = collect_sorted_rows(
            seed.seed_clinical_tables(spark, folder.path)
        )
        assert generated_rows == collect_sorted_rows(
            seed.seed_clinical_tables(spark, patients=3)
        )
        assert set(generated_rows).isdisjoint(
            collect_sorted_rows(seed.seed_clinical_tables(spark, patients=3, seed=1))
        )

    def test_child_rows_require_parent_rows(self, spark, folder):
        assert seed.seed_clinical_tables(spark, folder.path).isEmpty()
        with pytest.raises(ValueError, match="at least one practitioner"):
            seed.seed_clinical_tables(spark, patients=3, practitioners=0)


def test_rejections_cascade_and_interrupted_load_publishes_nothing(
    spark, folder, target, stopped_before_publishing
):
    folder.add(
        PATIENT, "id identifier name", [(uid(1), "R-1", "Alva"), (uid(2), "R-2", None)]
    )
    folder.add(
        ENCOUNTER,
        "id patient_id status",
        [(uid(3), uid(1), "finished"), (uid(4), uid(2), "finished")],
    )
    observations = [
        (uid(5), uid(1), uid(3), "Pulse", "60"),
        (uid(6), uid(1), uid(4), "Pulse", "61"),
    ]
    folder.add(OBSERVATION, "id patient_id encounter_id type value", observations * 2)
    store = Store(spark, target)
    with stopped_before_publishing():
        bulk.load_clinical_tables(spark, folder.path, target)
    assert store.current() is None

    bulk.load_clinical_tables(spark, folder.path, target)
    assert all(
        store.read(table.name).schema == table.declaration for table in CLINICAL_TABLES
    )
    assert collect_sorted_rows(store.read("observation"), "id") == [(uid(5),)]
    assert collect_sorted_rows(store.read("quarantine/patient"), "id", "outcome") == [
        (uid(2), "not_null")
    ]
    assert collect_sorted_rows(
        store.read("quarantine/observation"), "id", "outcome"
    ) == [(uid(6), "foreign_key")]


def test_append_rows_accepts_a_subset_of_table_columns(spark, folder, target):
    definitions.create_task_tables(spark, folder.path, target)

    def append(table, schema, rows):
        requests_df = create_small_dataframe(
            spark,
            [(request_id, *row) for request_id, row in enumerate(rows)],
            f"request_id int, {schema}",
        )
        outcomes_df = appends.append_rows(requests_df, table, target, target)
        return [
            outcome
            for _, outcome in collect_sorted_rows(outcomes_df, "request_id", "outcome")
        ]

    assert append(PERSON, "full_name string", [("Alva",), ("Bram",), (None,)]) == [
        "inserted",
        "inserted",
        "not_null",
    ]
    assert append(
        TASK, "title string, start_date string", [("Sweep", "2026-01-05")]
    ) == ["inserted"]
    assignment_outcomes = append(
        TASK_ASSIGNMENT, "task_id int, person_id int", [(1, 2), (1, 2), (1, 3)]
    )
    assert assignment_outcomes == ["inserted", "unique", "foreign_key"]
    append(
        TASK_OCCURRENCE,
        "task_id int, occurrence_date string, status string",
        [(1, "2026-01-05", "Completed")],
    )

    loaded_at = instant("2026-01-01")
    assert collect_sorted_rows(read_table(spark, target, PERSON)) == [
        (1, "Alva", loaded_at),
        (2, "Bram", loaded_at),
    ]
    assert collect_sorted_rows(
        read_table(spark, target, TASK_OCCURRENCE), "id", "completed_at"
    ) == [(1, instant("2026-01-05"))]
    with pytest.raises(ValueError, match="no column name"):
        append(PERSON, "name string", [("Cleo",)])
    with pytest.raises(ValueError, match="request_id of its own"):
        appends.append_rows(
            create_small_dataframe(spark, [(9,), (9,)], "request_id int"),
            PERSON,
            target,
            target,
        )


class TestSubmissions:
    def test_parses_valid_requests_and_quarantines_malformed_payloads(
        self, spark, folder, target
    ):
        submit(
            folder,
            TASK,
            {
                1: {
                    "recurrence_count": 2,
                    "title": None,
                    "created_at": "2025-12-01 08:00:00",
                },
                2: "{",
            },
        )
        submissions.parse_insert_requests(spark, folder.path, target)
        store = Store(spark, target)
        parsed_rows = collect_rows(
            store.read("task_request"), "given", "recurrence_count", "created_at"
        )
        assert parsed_rows == [
            (
                ["title", "recurrence_count", "created_at"],
                2,
                instant("2025-12-01 08:00"),
            )
        ]
        assert collect_sorted_rows(
            store.read("quarantine/task_request"), "payload", "outcome"
        ) == [("{", "malformed")]

    def test_assigned_uuid_is_independent_of_other_requests(self, spark, folder):
        submit(folder, PATIENT, {5: {"identifier": "R-1", "id": uid(1)}})
        (initial_row,) = collect_sorted_rows(
            submissions.assign_uuid_keys(spark, folder.path)
        )
        submit(
            folder,
            PATIENT,
            {1: {"identifier": "R-1", "id": uid(1)}, 2: {}, 3: {"active": 1}},
        )
        keyed_rows = collect_sorted_rows(
            submissions.assign_uuid_keys(spark, folder.path)
        )
        assert [row[:2] for row in keyed_rows] == [(1, "R-1"), (2, None), (5, "R-1")]
        assert (
            keyed_rows[2] == initial_row
            and len({uid(1), *(row[2] for row in keyed_rows)}) == 4
        )

    def test_append_is_idempotent_per_request(
        self, spark, folder, target, stopped_before_publishing
    ):
        folder.add(PATIENT, "id", [(uid(1),)])
        folder.add(ENCOUNTER, "id reason", [(uid(2), "stored")])
        encounter = {"patient_id": uid(1), "status": "planned"}
        submit(
            folder,
            ENCOUNTER,
            {
                1: encounter | {"id": uid(3), "reason": "first"},
                2: encounter | {"id": uid(2)},
                3: "[",
            },
        )
        appends.append_encounters(spark, folder.path, target)

        submit(
            folder,
            ENCOUNTER,
            {4: encounter | {"id": uid(3)}, 5: encounter | {"reason": "second"}},
        )
        with stopped_before_publishing():
            appends.append_encounters(spark, folder.path, target)
        assert appends.append_encounters(spark, folder.path, target).count() == 4
        assert collect_sorted_rows(read_table(spark, target, ENCOUNTER), "reason") == [
            ("first",),
            ("second",),
            ("stored",),
        ]
        rejected_rows = collect_sorted_rows(
            Store(spark, target).read("quarantine/encounter_request"),
            "request_id",
            "outcome",
        )
        assert rejected_rows == [
            (2, "primary_key"),
            (3, "malformed"),
            (4, "primary_key"),
        ]

    def test_serial_keys_continue_across_runs(self, spark, folder, target):
        folder.add(TASK, "id title", [(40, "stored")])
        for request_id, title in ((7, "first"), (2, "late")):
            submit(
                folder, TASK, {request_id: {"title": title, "start_date": "2026-01-01"}}
            )
            appends.append_tasks(spark, folder.path, target)
        tasks = collect_sorted_rows(
            read_table(spark, target, TASK), "id", "title", "recurrence"
        )
        assert tasks == [
            (40, "stored", None),
            (41, "first", "none"),
            (42, "late", "none"),
        ]

    def test_explicit_serial_keys_are_validated_against_constraints(
        self, spark, folder
    ):
        folder.add(TASK, "id", [(40,)])
        id_fields = [{"id": 40}, {"id": None}, {"id": 7}, {"id": 7}, {}, {"id": 41}]
        submit(
            folder,
            TASK,
            {
                request_id: id_field | {"title": "T", "start_date": "2026-01-01"}
                for request_id, id_field in enumerate(id_fields)
            },
        )
        assert [
            row[1:3]
            for row in collect_sorted_rows(appends.append_tasks(spark, folder.path))
        ] == [
            ("primary_key", None),
            ("not_null", None),
            ("inserted", 7),
            ("primary_key", None),
            ("inserted", 42),
            ("inserted", 41),
        ]
        assert collect_sorted_rows(
            submissions.assign_serial_keys(spark, folder.path), "id"
        ) == [(key,) for key in range(41, 47)]

    def test_upsert_applies_last_write_wins_per_field(self, spark, folder, target):
        existing_rows = [
            (patient_id, identifier, "Old", "555", False)
            for patient_id, identifier in zip("abcd", ["R", "R", "r", None])
        ]
        folder.add(PATIENT, "id identifier name telecom active", existing_rows)
        submit(
            folder,
            PATIENT,
            {
                2: {
                    "identifier": "R",
                    "telecom": None,
                    "id": "ignored",
                    "created_at": "2020-01-01 00:00:00",
                },
                1: {"identifier": "R", "name": "New", "telecom": "556"},
                3: {"identifier": "S"},
                4: {"identifier": "T", "active": None},
                5: {"name": "Nobody"},
                6: {"identifier": "R", "name": 1},
            },
        )
        merged_df = upserts.upsert_patients(spark, folder.path, target)
        assert collect_sorted_rows(
            merged_df,
            "stored_id",
            "identifier",
            "name",
            "telecom",
            "active",
            "created_at",
            "action",
        ) == [
            ("a", "R", "New", None, False, None, "updated"),
            ("b", "R", "New", None, False, None, "updated"),
            ("c", "r", "Old", "555", False, None, "kept"),
            ("d", None, "Old", "555", False, None, "kept"),
            (None, "S", None, None, True, parse_datetime("2026-01-01"), "inserted"),
            (None, "T", None, None, None, parse_datetime("2026-01-01"), "inserted"),
        ]
        store = Store(spark, target)
        patient_rows = collect_sorted_rows(store.read("patient"))
        assert len({row[0] for row in patient_rows}) == 6
        rejected_rows = collect_sorted_rows(
            store.read("quarantine/patient_request"), "request_id", "outcome"
        )
        assert rejected_rows == [(5, "no_identifier"), (6, "bad_value")]
        upserts.upsert_patients(spark, [target, folder.path], target)
        assert collect_sorted_rows(store.read("patient")) == patient_rows


@pytest.mark.usefixtures("as_if_large")
class TestFileExports:
    def test_part_files_are_globally_sorted_in_filename_order(
        self, spark, sample, target
    ):
        positions = collect_sorted_rows(
            exports.export_sorted_encounters(spark, sample, target), "position", "id"
        )
        part_files = sorted(
            Path(Store(spark, target).current().path("encounter")).glob("*.parquet")
        )
        exported_table = pa.concat_tables(map(pq.read_table, part_files))
        assert len(part_files) > 1 and exported_table.column_names == ENCOUNTER.columns
        assert list(enumerate(exported_table["id"].to_pylist(), start=1)) == positions

    def test_month_partitions_are_sorted_and_pruned_on_read(
        self, spark, sample, target
    ):
        exports.write_clustered_task_tables(spark, sample, target)
        table_path = Path(Store(spark, target).current().path("task_occurrence"))
        for part_file in table_path.glob("*/*.parquet"):
            sort_keys = [
                (task_id or 0, status or "")
                for task_id, status in collect_rows(
                    pq.read_table(part_file), "task_id", "status"
                )
            ]
            assert sort_keys == sorted(sort_keys)

        march_df = exports.read_month(spark, target, TASK_OCCURRENCE, "2025-03")
        expected_df = read_table(spark, sample, TASK_OCCURRENCE).filter(
            "occurrence_date LIKE '2025-03-%'"
        )
        assert collect_sorted_rows(march_df) == collect_sorted_rows(expected_df)
        assert re.search(
            r"PartitionFilters: .*month#\d+ = 2025-03", get_physical_plan(march_df)
        )
