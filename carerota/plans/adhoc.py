"""Ad hoc Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from carerota.model import ALL_TABLES, FEEDS
from carerota.registry import job
from carerota.sources.tables import Source, read_table_if_exists, snapshot_source


def register_views(spark: SparkSession, source: Source) -> None:
    """Register each declared table that exists in the source as a temporary view of the same name."""
    snapshot = snapshot_source(spark, source)
    for table in (*ALL_TABLES, *FEEDS):
        if (
            df := read_table_if_exists(spark, snapshot, table.name, table.schema)
        ) is not None:
            df.createOrReplaceTempView(table.name)


@job
def sql(spark: SparkSession, source: Source, *, query: str) -> DataFrame:
    """Run a Spark SQL query over the source's tables."""
    register_views(spark, source)
    return spark.sql(query)
