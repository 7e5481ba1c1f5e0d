"""Readers for the declared tables.

A source is either a folder containing ``<table>.parquet`` for each table, or the target of an earlier
job, which resolves to the tables published there. Given a list of sources, each table is read from the
first one that has it, so a job's output can be layered over the tables it did not change.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carerota.model import Table
from carerota.sources import files
from carerota.sources.store import Snapshot, Store, table_path

Source = str | Sequence[str | Snapshot]


def snapshot_source(spark: SparkSession, source: Source) -> list[Snapshot]:
    """Pin a source to its current state, so that versions published later are not visible."""
    return [
        layer if isinstance(layer, Snapshot) else Store(spark, layer).snapshot()
        for layer in _as_source_list(source)
    ]


def read_table_if_exists(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame | None:
    """Read a table by name, or return None if it does not exist. ``schema`` overrides the stored schema."""
    candidates = (layer.find(name, schema) for layer in snapshot_source(spark, source))
    return next((df for df in candidates if df is not None), None)


def read_table_by_name(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame:
    """Like ``read_table_if_exists``, but raises ``FileNotFoundError`` if the table does not exist."""
    if (df := read_table_if_exists(spark, source, name, schema)) is None:
        raise FileNotFoundError(f"the source has no table {name}")
    return df


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas from one consistent snapshot of the source."""
    snapshots = snapshot_source(spark, source)
    return [
        read_table_by_name(spark, snapshots, table.name, table.schema).selectExpr(
            *table.columns
        )
        for table in tables
    ]


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, source, table)[0]


def read_table_group(
    spark: SparkSession, source: Source, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Read related tables into a dict keyed by table declaration."""
    return dict(zip(tables, read_tables(spark, source, *tables)))


def stream_table(
    spark: SparkSession, source: Source, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream files from ``<table>.parquet`` in an unversioned folder, using the declared schema."""
    paths = (table_path(layer, table.name) for layer in _as_source_list(source))
    input_path = next((path for path in paths if files.exists(spark, path)), None)
    if input_path is None:
        raise FileNotFoundError(f"the source has no {table.name}.parquet to watch")
    folder, name = input_path.rsplit("/", 1)
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # File streams require a directory or a glob. Use a glob so that the path can also be a single file.
    return reader.parquet(f"{folder}/{{{name}}}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it has a known size and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, columns))), schema)


def _as_source_list(source: Source) -> Sequence[str | Snapshot]:
    return source if isinstance(source, list | tuple) else [source]
