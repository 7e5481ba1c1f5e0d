"""Create empty tables whose schemas include comments, defaults, keys and foreign keys.

These definitions are stored as column metadata in each table's Parquet summary file. Spark reads
the schema from that file first, so the metadata survives appends. Jobs that publish a new copy of
a table write the metadata with it.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carerota.model import CLINICAL_TABLES, TASK_TABLES, Table
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources import files
from carerota.sources.scratch import create_scratch_folder
from carerota.sources.store import Store, table_path
from carerota.sources.tables import Source, create_small_dataframe, read_table_by_name

_DEFINITIONS_SCHEMA = "table_name string, column_name string, position int, data_type string, required boolean, has_comment boolean"


@job
def create_clinical_tables(
    spark: SparkSession, source: Source | None = None, target: str | None = None
) -> DataFrame:
    """Create the five clinical tables with no rows, failing if any already exists.

    If a source is given, its tables must match the declared schemas. Returns the stored column definitions.
    """
    folder = target or create_scratch_folder(spark)
    for table in CLINICAL_TABLES:
        if Store(spark, folder).find(table.name) is not None:
            raise FileExistsError(f"table {table.name} already exists in {folder}")
    return _create_missing_tables(spark, source, folder, CLINICAL_TABLES)


@job
def create_task_tables(
    spark: SparkSession, source: Source | None = None, target: str | None = None
) -> DataFrame:
    """Create the four task tables with no rows, skipping any that already exist.

    If a source is given, its tables must match the declared schemas. Returns the stored column definitions.
    """
    return _create_missing_tables(
        spark, source, target or create_scratch_folder(spark), TASK_TABLES
    )


def _create_missing_tables(
    spark: SparkSession, source: Source | None, folder: str, tables: Sequence[Table]
) -> DataFrame:
    if source:
        run_concurrently(
            spark, lambda table: _validate_schema(spark, source, table), tables
        )

    def create_if_missing(table: Table) -> StructType:
        if Store(spark, folder).find(table.name) is None:
            # Write to a staging path and rename, so a partial write is never mistaken for an existing table.
            staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
            empty_df = create_small_dataframe(spark, [], table.declaration)
            empty_df.write.option(
                "parquet.summary.metadata.level", "COMMON_ONLY"
            ).parquet(staging_path)
            files.rename_folder(spark, staging_path, table_path(folder, table.name))
        return _validate_schema(spark, folder, table)

    definitions = [
        (
            table.name,
            column.name,
            position,
            column.dataType.simpleString(),
            column.metadata.get("required", False),
            "comment" in column.metadata,
        )
        for table, schema in zip(
            tables, run_concurrently(spark, create_if_missing, tables)
        )
        for position, column in enumerate(schema, start=1)
    ]
    return create_small_dataframe(spark, definitions, _DEFINITIONS_SCHEMA)


def _validate_schema(spark: SparkSession, source: Source, table: Table) -> StructType:
    schema = read_table_by_name(spark, source, table.name).schema
    actual = schema.simpleString()
    expected = table.schema.simpleString()
    if actual != expected:
        raise ValueError(
            f"{table.name} is declared as {expected}, but in {source} it is {actual}"
        )
    return schema
