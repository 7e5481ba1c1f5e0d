"""Patient segmentation by care utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_SEED
from carerota.plans.patients.history import patient_summary
from carerota.registry import job
from carerota.sources.scratch import materialize
from carerota.sources.store import Store
from carerota.sources.tables import Source

_COUNT_COLUMNS = ("encounters", "observations", "prescriptions")


@job
def segment_patients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    segments: int = 5,
    partitions: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster patients by their log-transformed encounter, observation and prescription counts.

    Segments are numbered from 0 in ascending order of utilization. Publishes the patient assignments,
    which are also returned, and each segment's size and centroid. The distinct count combinations are
    clustered in ``partitions`` partitions; both ``partitions`` and ``seed`` affect the result.
    """
    usage = materialize(
        patient_summary(spark, source).select("patient_id", *_COUNT_COLUMNS)
    )
    with Store(spark, target).new_version() as version:
        assignments = version.write(
            "patient_segment", _assign_segments(usage, segments, partitions, seed)
        )
        means = (
            F.avg(F.log1p(name)).alias(f"mean_log_{name}") for name in _COUNT_COLUMNS
        )
        version.write(
            "segment",
            assignments.groupBy("segment").agg(F.count("*").alias("patients"), *means),
        )
    return assignments


def _assign_segments(
    usage: DataFrame, segments: int, partitions: int, seed: int
) -> DataFrame:
    """Run k-means on distinct points weighted by patient count, as there are far fewer points than patients."""
    features = array_to_vector(F.array(*(F.log1p(name) for name in _COUNT_COLUMNS)))
    points = usage.groupBy(*_COUNT_COLUMNS).count()
    num_points = points.count()
    if min(num_points, segments) < 2:
        return usage.withColumn("segment", F.lit(0))

    # K-means initialization samples per partition, so reproducibility requires cluster-independent partitioning.
    training_df = points.repartition(partitions, *_COUNT_COLUMNS).sortWithinPartitions(
        *_COUNT_COLUMNS
    )
    estimator = KMeans(
        k=min(num_points, segments),
        initSteps=segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=1e-3,
    )
    model = estimator.fit(training_df.withColumn("features", features))

    centroid_sums = [center.sum() for center in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = (
        F.array_position(F.lit(clusters_by_usage), F.col("prediction")).cast("int") - 1
    )
    return model.transform(usage.withColumn("features", features)).select(
        *usage.columns, segment.alias("segment")
    )
