"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from carerota.session import is_local
from carerota.sources import files

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted on application exit, and return its path."""
    folder = _new_scratch_path(spark)
    files.create_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. The table lasts until release or application exit.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so downstream joins broadcast the table exactly when it is small enough.
    """
    spark = rows.sparkSession
    folder = _new_scratch_path(spark)
    cleanup = files.create_temporary_folder(spark, folder)
    rows.write.parquet(folder, mode="append")
    table = spark.read.schema(rows.schema).parquet(folder)
    _cleanup_callbacks[table] = cleanup
    return table


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the number of rows that match ``condition``."""
    table = materialize(rows)
    return table, table.filter(condition).count()


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``, ignoring any other DataFrames.

    Call this only once nothing will read the tables again.
    """
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and release it when the ``with`` block exits."""
    table = materialize(rows)
    try:
        yield table
    finally:
        release(table)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are all released when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/carerota-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
