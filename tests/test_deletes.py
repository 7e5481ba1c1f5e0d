"""Tests for the published output and idempotency of the delete jobs."""

from carerota.model import ENCOUNTER, PATIENT, PRACTITIONER
from carerota.plans.integrity.checks import check_foreign_key
from carerota.plans.integrity.deletes import apply_clinical_deletes, delete_cascade
from carerota.sources.store import Store
from tests.support import collect_sorted_rows


def test_cascade_delete_creates_no_orphans_and_is_idempotent(spark, sample, target):
    first_run_rows = collect_sorted_rows(delete_cascade(spark, sample, target))
    retained_rows = [row for row in first_run_rows if row[2] in ("kept", "refused")]
    assert len(retained_rows) < len(first_run_rows)
    assert set(collect_sorted_rows(check_foreign_key(spark, [target, sample]))) <= set(
        collect_sorted_rows(check_foreign_key(spark, sample))
    )
    assert (
        collect_sorted_rows(delete_cascade(spark, [target, sample], target))
        == retained_rows
    )


def test_clinical_deletes_remove_exactly_the_rows_reported_as_deleted(
    spark, sample, target, stopped_before_publishing
):
    outcomes = collect_sorted_rows(
        apply_clinical_deletes(spark, sample, target), "table_name", "id", "outcome"
    )
    assert {row[2] for row in outcomes} == {"deleted", "refused", "not_found"}
    with stopped_before_publishing():
        apply_clinical_deletes(spark, [target, sample], target)

    store = Store(spark, target)
    for table in (ENCOUNTER, PATIENT, PRACTITIONER):
        deleted_ids = {
            key
            for name, key, outcome in outcomes
            if name == table.name and outcome == "deleted"
        }
        source_rows = collect_sorted_rows(
            spark.read.parquet(f"{sample}/{table.name}.parquet")
        )
        assert collect_sorted_rows(store.read(table.name)) == [
            row for row in source_rows if row[0] not in deleted_ids
        ]
        assert {
            row[0] for row in collect_sorted_rows(store.read(f"removed/{table.name}"))
        } == deleted_ids
