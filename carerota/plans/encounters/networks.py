"""Networks of practitioners connected by shared patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import ENCOUNTER
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.graphs import connected_components
from carerota.registry import job
from carerota.sources.scratch import materialize
from carerota.sources.tables import Source, read_table


@job
def care_network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group practitioners into connected components, each identified by its lowest practitioner id.

    Each patient's lowest-id practitioner acts as a hub with an edge to each of that patient's practitioners.
    The graph therefore contains only practitioners, and each patient is counted on exactly one self-loop.
    """
    patient_practitioners = (
        read_table(spark, source, ENCOUNTER)
        .filter(all_not_null("patient_id", "practitioner_id"))
        .select("patient_id", F.col("practitioner_id").alias("b"))
        .distinct()
    )
    hubs = patient_practitioners.groupBy("patient_id").agg(F.min("b").alias("a"))
    edges = materialize(
        skew_safe_join(patient_practitioners, hubs, "patient_id")
        .groupBy("a", "b")
        .count()
    )

    practitioners = edges.groupBy(F.col("b").alias("practitioner_id")).agg(
        F.sum(F.when(F.col("a") == F.col("b"), F.col("count")).otherwise(0)).alias(
            "own_patients"
        )
    )
    members = skew_safe_join(
        practitioners, connected_components(edges), {"practitioner_id": "node"}
    ).select(
        "practitioner_id",
        F.coalesce("component", "practitioner_id").alias("network_id"),
        "own_patients",
    )
    networks = members.groupBy("network_id").agg(
        F.count("*").alias("practitioners"), F.sum("own_patients").alias("patients")
    )
    return skew_safe_join(members.drop("own_patients"), networks, "network_id")
