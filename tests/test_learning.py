"""Tests that the models beat baselines on held-out data, avoid data leakage, and are deterministic."""

import numpy as np
import pandas as pd
import pytest

from carerota.model import ENCOUNTER, PATIENT, TASK, TASK_OCCURRENCE
from carerota.plans.learning.predictions import (
    predict_occurrence_completion,
    predict_patient_return,
)
from carerota.plans.learning.segments import segment_patients
from carerota.session import temporary_settings
from carerota.sources.store import Store
from carerota.statements import load_sql_query
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql_query,
    collect_sorted_rows,
    run_sql,
)

COUNT_COLUMNS = ["encounters", "observations", "prescriptions"]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_return_model_beats_age_baseline(spark, data_dir, target):
    source = str(data_dir / "sf0.1")
    predictions = predict_patient_return(spark, source, target).toArrow()
    ground_truth = run_sql(source, load_sql_query("scored_patients"))
    assert collect_sorted_rows(
        predictions.drop_columns("probability")
    ) == collect_sorted_rows(ground_truth.drop_columns("birth_date"))

    eval_pdf = (
        predictions.to_pandas()
        .merge(ground_truth.to_pandas())
        .query("first_date < '2025-07-01'")
    )
    auc = area_under_roc(eval_pdf.probability, eval_pdf.returned)
    age_scores = eval_pdf.birth_date.map(
        lambda birth_date: -birth_date.toordinal() if birth_date else -np.inf
    )
    assert auc > area_under_roc(age_scores, eval_pdf.returned)
    assert collect_sorted_rows(Store(spark, target).read("evaluation")) == [
        (len(eval_pdf), eval_pdf.returned.sum(), pytest.approx(auc))
    ]


def test_completion_model_beats_weekday_baseline(spark, data_dir, target):
    source = str(data_dir / "sf0.1")
    predictions = predict_occurrence_completion(spark, source, target).toArrow()
    assert_matches_sql_query(
        predictions.drop_columns("probability"), "scored_occurrences", source
    )

    eval_pdf = predictions.to_pandas(date_as_object=False).query(
        "occurrence_date < '2026-01-01'"
    )
    auc = area_under_roc(eval_pdf.probability, eval_pdf.completed)
    assert auc > area_under_roc(
        eval_pdf.occurrence_date.dt.weekday < 5, eval_pdf.completed
    )
    assert collect_sorted_rows(
        Store(spark, target).read("evaluation"), "area_under_roc"
    ) == [(pytest.approx(auc),)]


def test_return_model_does_not_leak_future_visits(spark, sample, folder):
    visits_sql = (
        f"SELECT * EXCLUDE (first_seen) FROM ({load_sql_query('dated_visits')})"
    )
    masked_sql = (
        f"{visits_sql} WHERE first_seen < '2024-07-01' OR encounter_date = first_seen"
    )
    folder.add_file(ENCOUNTER, run_sql(sample, masked_sql))
    folder.add_file(PATIENT, run_sql(sample, "FROM patient"))
    expected = collect_sorted_rows(
        predict_patient_return(spark, sample), "patient_id", "probability"
    )
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(
                predict_patient_return(spark, folder.path), "patient_id", "probability"
            )
            == expected
        )


def test_completion_model_does_not_leak_held_out_labels(spark, sample, folder):
    mask_column = "CASE WHEN occurrence_date < '2025-07-01' THEN {0} END AS {0}".format
    masked_sql = f"SELECT * REPLACE ({mask_column('status')}, {mask_column('completed_at')}) FROM task_occurrence"
    folder.add_file(TASK_OCCURRENCE, run_sql(sample, masked_sql))
    folder.add_file(TASK, run_sql(sample, "FROM task"))
    expected = collect_sorted_rows(
        predict_occurrence_completion(spark, sample), "id", "probability"
    )
    assert (
        collect_sorted_rows(
            predict_occurrence_completion(spark, folder.path), "id", "probability"
        )
        == expected
    )


def test_probability_defaults_to_half_without_training_data(spark, folder):
    folder.add(
        ENCOUNTER, "id patient_id encounter_date", [("e", "unregistered", "2025-02-01")]
    )
    folder.add(TASK_OCCURRENCE, "id occurrence_date", [(1, "2025-08-01"), (2, None)])
    assert collect_sorted_rows(
        predict_patient_return(spark, folder.path), "returned", "probability"
    ) == [(False, 0.5)]
    assert collect_sorted_rows(
        predict_occurrence_completion(spark, folder.path), "completed", "probability"
    ) == [(False, 0.5)]


def test_segments_are_compact_and_independent_of_partitioning(spark, sample, target):
    segments = segment_patients(spark, sample, target).toArrow()
    summary = run_sql(sample, load_sql_query("patient_summary"))
    assert collect_sorted_rows(
        segments, "patient_id", *COUNT_COLUMNS
    ) == collect_sorted_rows(summary, "patient_id", *COUNT_COLUMNS)

    features = np.log1p(segments.select(COUNT_COLUMNS).to_pandas().to_numpy())
    labels = segments["segment"].to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.99
    assert ((features - centroids[labels]) ** 2).sum() < (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2
    stored_segments = np.array(
        collect_sorted_rows(Store(spark, target).read("segment"))
    )
    assert np.allclose(
        stored_segments, np.column_stack([range(5), np.bincount(labels), centroids])
    )

    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(
            segment_patients(spark, sample)
        ) == collect_sorted_rows(segments)


def test_segmentation_handles_fewer_points_than_segments(spark, folder):
    assert segment_patients(spark, folder.path).isEmpty()
    folder.add(PATIENT, "id", [("a",), ("b",), ("c",)])
    folder.add(ENCOUNTER, "id patient_id", [("e", "c")])
    assert collect_sorted_rows(
        segment_patients(spark, folder.path), "patient_id", "segment"
    ) == [("a", 0), ("b", 0), ("c", 1)]
