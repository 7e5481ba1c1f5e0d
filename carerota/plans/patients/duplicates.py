"""Detect and merge duplicate patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.text import match_key
from carerota.model import ENCOUNTER, MEDICATION_REQUEST, OBSERVATION, PATIENT
from carerota.operators.combine import skew_safe_join, union_all
from carerota.operators.graphs import connected_components, build_edges_by_shared_key
from carerota.registry import job
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_table_group, read_table

_RECORD_COUNT_COLUMNS = {
    ENCOUNTER: "encounters",
    OBSERVATION: "observations",
    MEDICATION_REQUEST: "prescriptions",
}


@job
def duplicate_patient_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient records that belong to the same person, using the lowest id as the group id.

    Two records match if they share an identifier, or both telecom and birth date, ignoring leading and
    trailing spaces and ASCII case. Matching is transitive: each group is a connected component.
    """
    patients = read_table(spark, source, PATIENT)
    return skew_safe_join(
        patients, _find_duplicate_groups(patients), {"id": "node"}
    ).select(
        F.col("id").alias("patient_id"),
        F.coalesce("component", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


@job
def merge_duplicate_patients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep each person's earliest patient record and reassign all their child records to it.

    Uses the same groups as ``duplicate_patient_groups``. Publishes the four tables in one version along
    with ``patient_merge``, which maps each removed id to its survivor. Returns each input patient's
    ``survivor_id`` and the counts of rows that reference the patient after the merge.
    """
    tables = read_table_group(spark, source, [PATIENT, *_RECORD_COUNT_COLUMNS])
    patients = tables.pop(PATIENT)
    members = skew_safe_join(
        patients.select("id", "created_at"),
        _find_duplicate_groups(patients),
        {"id": "node"},
        "inner",
    )
    survivor_id = F.min_by(
        "id", F.struct(F.isnull("created_at"), "created_at", "id")
    ).alias("survivor_id")
    duplicates = skew_safe_join(
        members, members.groupBy("component").agg(survivor_id), "component"
    ).filter("id != survivor_id")
    with Store(spark, target).new_version() as version:
        survivor_mapping = version.write(
            "patient_merge",
            duplicates.select(F.col("id").alias("patient_id"), "survivor_id"),
        )
        merged = {
            PATIENT.name: skew_safe_join(
                patients, survivor_mapping, {"id": "patient_id"}, "left_anti"
            )
        }
        for table, df in tables.items():
            remapped = skew_safe_join(df, survivor_mapping, "patient_id").withColumn(
                "patient_id", F.coalesce("survivor_id", "patient_id")
            )
            merged[table.name] = remapped[table.columns]
        written = version.write_all(merged)

    records = (
        written[table.name].select("patient_id", F.lit(1).alias(column))
        for table, column in _RECORD_COUNT_COLUMNS.items()
    )
    count_exprs = (
        F.count(column).alias(column) for column in _RECORD_COUNT_COLUMNS.values()
    )
    counts = (
        union_all(records, allow_missing=True).groupBy("patient_id").agg(*count_exprs)
    )
    return (
        patients.select(F.col("id").alias("patient_id"))
        .join(survivor_mapping, "patient_id", "left")
        .join(counts, "patient_id", "left")
        .withColumn("survivor_id", F.coalesce("survivor_id", "patient_id"))
        .fillna(0)
    )


def _find_duplicate_groups(patients: DataFrame) -> DataFrame:
    normalized = patients.withColumns(
        {name: match_key(F.col(name)) for name in ("identifier", "telecom")}
    )
    edges = (
        build_edges_by_shared_key(normalized, "id", key_columns)
        for key_columns in (["identifier"], ["telecom", "birth_date"])
    )
    return connected_components(union_all(edges))
