"""Predict patient returns and task occurrence completion.

Each job trains on an earlier period and scores a later one. It publishes the ``model``, the
``prediction`` table produced by the saved model, and the holdout ``evaluation``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.defaults import RETURN_WINDOW_MONTHS, DEFAULT_TODAY
from carerota.functions.dates import month_start, add_calendar_months
from carerota.model import ENCOUNTER, PATIENT, TASK, TASK_OCCURRENCE
from carerota.model.tasks import CADENCES, COMPLETED
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.plans.encounters.cohorts import get_first_visits
from carerota.plans.learning.classifier import (
    Features,
    evaluate,
    score,
    train_classifier,
)
from carerota.registry import job
from carerota.sources.scratch import materialize
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_tables

# Keywords in an encounter's reason that indicate ongoing care.
_ONGOING_CARE_PATTERN = r"(?i)\b(review|follow-up|monitoring|chronic)\b"
_TYPICAL_AGE = 45
_MAX_AGE = 110


@job
def predict_patient_return(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    train_before: date = date(2024, 7, 1),
    score_from: date = date(2025, 1, 1),
    today: date = DEFAULT_TODAY,
    months: int = RETURN_WINDOW_MONTHS,
) -> DataFrame:
    """Train on earlier cohorts and predict each new patient's probability of returning within ``months``.

    Features use only the patient record and the encounters at their first timestamp, never later ones.
    The evaluation covers the scored patients whose return window ended before ``today``.
    """
    examples = materialize(
        _build_first_visit_examples(
            *read_tables(spark, source, ENCOUNTER, PATIENT), months
        )
    )
    first_day = F.col("first_date").cast("date")
    features = _return_features()
    with Store(spark, target).new_version() as version:
        model_path = train_classifier(
            version, examples.filter(first_day < train_before), features, "returned"
        )
        scored_df = score(
            model_path, examples.filter(first_day >= score_from), features
        )
        predictions = version.write(
            "prediction",
            scored_df.select("patient_id", "first_date", "returned", "probability"),
        )
        version.write(
            "evaluation",
            evaluate(
                predictions.filter(add_calendar_months(first_day, months) < today),
                "returned",
            ),
        )
    return predictions


@job
def predict_occurrence_completion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    score_from: date = date(2025, 7, 1),
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Train on occurrences before ``score_from`` and predict the completion probability of the rest.

    The evaluation covers the scored occurrences that were due before ``today``.
    """
    occurrences, tasks = read_tables(spark, source, TASK_OCCURRENCE, TASK)
    occurrence_date = F.col("occurrence_date")
    features = _completion_features()
    labeled_df = occurrences.filter(occurrence_date.isNotNull()).withColumns(
        {
            "completed": F.col("status").eqNullSafe(COMPLETED),
            "month": month_start(occurrence_date),
        }
    )
    task_history = skew_safe_join(
        _compute_completion_history(labeled_df, score_from),
        tasks.select("id", "recurrence"),
        {"task_id": "id"},
    )
    examples = skew_safe_join(
        labeled_df, materialize(task_history), ["task_id", "month"]
    )
    with Store(spark, target).new_version() as version:
        model_path = train_classifier(
            version,
            examples.filter(occurrence_date < score_from),
            features,
            "completed",
        )
        scored_df = score(
            model_path, examples.filter(occurrence_date >= score_from), features
        )
        predictions = version.write(
            "prediction",
            scored_df.select("id", "occurrence_date", "completed", "probability"),
        )
        version.write(
            "evaluation",
            evaluate(predictions.filter(occurrence_date < today), "completed"),
        )
    return predictions


def _build_first_visit_examples(
    encounters: DataFrame, patients: DataFrame, months: int
) -> DataFrame:
    """Return one row per patient seen, with the ``returned`` label and the attributes known at their first visit."""
    first_visits = get_first_visits(encounters, months).withColumn(
        "returned", all_not_null("return_date")
    )
    visit_features = (
        skew_safe_join(
            encounters,
            first_visits,
            {"patient_id": "patient_id", "encounter_date": "first_date"},
            "inner",
        )
        .groupBy("patient_id", F.col("encounter_date").alias("first_date"), "returned")
        .agg(
            F.bool_and(F.col("status") == "cancelled").alias("cancelled"),
            F.bool_or(F.col("reason").rlike(_ONGOING_CARE_PATTERN)).alias(
                "ongoing_care"
            ),
            F.bool_and(F.col("reason").isNull()).alias("no_reason"),
        )
    )
    registered_patients = patients.select(
        "id", "birth_date", F.lit(True).alias("registered")
    )
    return skew_safe_join(visit_features, registered_patients, {"patient_id": "id"})


def _return_features() -> Features:
    raw_age = F.year("first_date") - F.year("birth_date")
    age = F.when(raw_age.between(0, _MAX_AGE), raw_age)
    return {
        "years above the typical age": age - _TYPICAL_AGE,
        "age unknown": age.isNull(),
        "not registered": F.col("registered").isNull(),
        "first visit cancelled": F.col("cancelled"),
        "came for ongoing care": F.col("ongoing_care"),
        "no reason given": F.col("no_reason"),
    }


def _compute_completion_history(occurrences: DataFrame, score_from: date) -> DataFrame:
    """Count the completed and missed training occurrences from earlier months, per task and month.

    To prevent label leakage, an occurrence's history excludes its own outcome and all scored occurrences.
    """
    is_training = F.col("occurrence_date") < score_from
    prior_months_window = (
        Window.partitionBy("task_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return occurrences.groupBy("task_id", "month").agg(
        F.sum(F.count_if(is_training & F.col("completed")))
        .over(prior_months_window)
        .alias("done_before"),
        F.sum(F.count_if(is_training & ~F.col("completed")))
        .over(prior_months_window)
        .alias("missed_before"),
    )


def _completion_features() -> Features:
    completed_count = F.col("done_before")
    missed_count = F.col("missed_before")
    return {
        "weekend": F.weekday("occurrence_date") >= 5,
        "has its own assignee": all_not_null("assigned_person_id"),
        "has a track record": completed_count + missed_count > 0,
        "smoothed log odds of the track record": F.round(
            F.log((completed_count + 3) / (missed_count + 3)), 1
        ),
        **{
            f"cadence {cadence}": F.col("recurrence") == cadence for cadence in CADENCES
        },
    }
