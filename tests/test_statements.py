"""Tests that each job with a reference SQL query matches it on the sample, edge-case and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from carerota.plans.loading.upserts import upsert_patients
from carerota.plans.tasks.schedule import build_task_schedule
from carerota.plans.tasks.staffing import (
    assign_unowned_occurrences,
    hand_over_assignments,
)
from carerota.registry import all_jobs
from carerota.statements import has_sql_query
from tests import awkward
from tests.support import LARGE_DATA_SETTINGS, SourceFolder, assert_matches_sql_query

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if has_sql_query(name)}


@pytest.fixture(scope="module")
def sources(tmp_path_factory, sample):
    edge_case_folder, empty_folder = (
        SourceFolder(tmp_path_factory.mktemp(name)) for name in ("awkward", "empty")
    )
    awkward.populate_tables(edge_case_folder, seed=1)
    return {
        "sample": sample,
        "awkward": edge_case_folder.path,
        "empty": empty_folder.path,
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Run the selected test cases in a thread pool, since each mostly waits on small Spark stages."""

    def run_job(name, tables):
        session, options = spark.newSession(), {}
        if tables == "awkward":
            for key, value in LARGE_DATA_SETTINGS.items():
                session.conf.set(key, value)
            if "files_per_batch" in inspect.signature(JOBS_WITH_SQL[name]).parameters:
                options["files_per_batch"] = 1
        return JOBS_WITH_SQL[name](session, sources[tables], **options).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    ("job", "open_column", "stated_as"),
    [
        (upsert_patients, "id", "merged_patients"),
        (build_task_schedule, "person_id", "first_schedule"),
        (assign_unowned_occurrences, "person_id", "windows_for_unowned_days"),
        (hand_over_assignments, "person_id", "windows_after_handover"),
    ],
)
def test_job_matches_sql_query_excluding_unspecified_column(
    spark, sources, source, job, open_column, stated_as
):
    assert_matches_sql_query(
        job(spark, sources[source]).drop(open_column), stated_as, sources[source]
    )
