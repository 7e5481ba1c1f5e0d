"""Tests for versioned outputs, layered sources and scratch storage."""

import pytest

from carerota.model import PERSON, TASK
from carerota.sources import files
from carerota.sources.scratch import materialize, materialized
from carerota.sources.store import Store
from carerota.sources.tables import create_small_dataframe, read_table, read_tables
from tests.support import collect_sorted_rows

LOG_SCHEMA = "id int, outcome string"


def test_readers_see_published_versions_only(spark, target):
    store = Store(spark, target)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    with store.new_version() as version:
        version.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.new_version() as version:
        version.write("numbers", spark.range(50))
        raise InterruptedError
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]

    with store.new_version() as version:
        version.write("numbers", spark.range(7, 8))
    assert [version.number for version in store.versions()] == [1, 2]
    assert collect_sorted_rows(store.read("numbers")) == [(7,)]


def test_read_returns_latest_snapshot_plus_later_appends(spark, target):
    store = Store(spark, target)
    for number, is_append in enumerate([True, False, True, True]):
        with store.new_version() as version:
            (version.added if is_append else version).write(
                "numbers", spark.range(number, number + 1)
            )
    with store.new_version() as version:
        version.write("another", spark.range(1))
    assert collect_sorted_rows(store.read("numbers")) == [(1,), (2,), (3,)]


def test_incremental_writes_are_compacted_to_limit_directory_count(
    spark, target, monkeypatch
):
    monkeypatch.setattr("carerota.sources.store.MERGE_FAN", 2)
    store = Store(spark, target)
    expected = {0: 0, 9: 0}
    with store.new_version() as version:
        version.write(
            "item", create_small_dataframe(spark, expected.items(), "key int, n int")
        )
    for number in range(1, 7):
        changes = {0: number, number // 2: number}
        with store.new_version() as version:
            version.upsert(
                "item",
                create_small_dataframe(spark, changes.items(), "key int, n int"),
                ["key"],
            )
            version.added.route(
                "log",
                create_small_dataframe(
                    spark, [(number, "good"), (-number, "bad")], LOG_SCHEMA
                ),
                "good",
            )
        expected |= changes
        assert collect_sorted_rows(store.read("item")) == sorted(expected.items())
        assert {
            len(layout.additions) for layout in store.current().tables.values()
        } == {number.bit_count()}
    assert collect_sorted_rows(store.read("log")) == [
        (number,) for number in range(1, 7)
    ]
    assert collect_sorted_rows(store.read("quarantine/log")) == [
        (number, "bad") for number in range(-6, 0)
    ]


def test_filesystem_calls_per_read_do_not_grow_with_version_count(
    spark, target, monkeypatch
):
    store = Store(spark, target)
    original_locate = files._locate
    calls = []
    monkeypatch.setattr(
        files,
        "_locate",
        lambda spark, path: calls.append(path) or original_locate(spark, path),
    )

    def count_filesystem_calls():
        calls.clear()
        store.read("numbers")
        return len(calls)

    with store.new_version() as version:
        version.added.write("numbers", spark.range(1))
    initial_call_count = count_filesystem_calls()
    for number in range(2, 51):
        with store.version_after(version, number) as version:
            pass
    assert count_filesystem_calls() == initial_call_count


def test_route_keeps_main_and_quarantine_tables_readable_for_empty_writes(
    spark, target
):
    store = Store(spark, target)
    for batch in (
        [(1, "good"), (2, "late"), (3, "odd")],
        [(4, "good")],
        [(5, "late")],
        [],
    ):
        with store.new_version() as version:
            routed = version.added.route(
                "item", create_small_dataframe(spark, batch, LOG_SCHEMA), "good"
            )
        assert collect_sorted_rows(routed.outcomes) == batch
        assert store.read("item").columns == ["id"]
        assert store.read("quarantine/item").columns == ["id", "outcome"]
    assert collect_sorted_rows(store.read("item")) == [(1,), (4,)]
    assert collect_sorted_rows(store.read("quarantine/item")) == [
        (2, "late"),
        (3, "odd"),
        (5, "late"),
    ]


def test_layered_read_prefers_target_and_falls_back_to_source(spark, folder, target):
    folder.add(PERSON, "id", [(1,), (2,)])
    folder.add(TASK, "id", [(9,)])
    with Store(spark, target).new_version() as version:
        version.write(
            PERSON.name, read_table(spark, folder.path, PERSON).filter("id = 2")
        )
    people_df, tasks_df = read_tables(spark, [target, folder.path], PERSON, TASK)
    assert (
        collect_sorted_rows(people_df, "id"),
        collect_sorted_rows(tasks_df, "id"),
    ) == ([(2,)], [(9,)])


def test_scratch_tables_use_checkpoint_dir_and_cleanup_removes_only_scoped_files(spark):
    retained_files = materialize(spark.range(3)).inputFiles()
    with materialized(spark.range(3)) as df:
        scoped_files = df.inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in retained_files + scoped_files
    )
    assert {files.exists(spark, path) for path in retained_files} == {True}
    assert {files.exists(spark, path) for path in scoped_files} == {False}
