"""Versioned table storage with atomic multi-table commits.

Each job run or streaming micro-batch writes a new version and publishes it by creating a commit marker::

    target/v00000001-9f3c2a1b/patient.parquet/           full copy of a table
    target/v00000002-04d7be55/added/encounter.parquet/   rows appended to a table
    target/v00000002-04d7be55/_tables.json               manifest of each table's folders as of this version
    target/_published/v00000002-04d7be55

Readers use the latest marker, so they never see partial output from an interrupted run. Files are never
overwritten, moved or deleted. Only one job may write to a target at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carerota.model import ALL_TABLES
from carerota.session import run_concurrently
from carerota.sources import files
from carerota.sources.scratch import create_scratch_folder

QUARANTINE_TABLE = "quarantine"

# Compaction fan-in: this many deltas at one level are merged into a single delta at the next level.
# This keeps both the number of rewrites per row and the number of folders per table logarithmic.
MERGE_FAN = 8

_MARKERS, _LISTING = "_published", "_tables.json"
_COLUMN_METADATA = {
    table.name: {field.name: field.metadata for field in table.declaration}
    for table in ALL_TABLES
}
_log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` under ``folder``. The path may be a file or a directory."""
    return f"{folder}/{name}.parquet"


class RoutedOutput(NamedTuple):
    """Result of ``Version.route``: the accepted rows, and all rows with their ``outcome``."""

    accepted: DataFrame
    outcomes: DataFrame


class TableLayout(NamedTuple):
    """Manifest entry listing a table's folders, relative to the target.

    ``full`` is the latest full copy, or None if only deltas have been written. ``additions`` holds the delta
    folders and their compaction levels, oldest first. Deltas are upserted if ``keys`` is set, else appended.
    """

    schema: dict
    full: Sequence[str] | None = None
    additions: Sequence[tuple[str, int]] = ()
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Snapshot:
    """Point-in-time view of a folder's tables. Tables stored directly under the root precede all versions."""

    spark: SparkSession
    root: str
    tables: dict[str, TableLayout]

    def find(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """Read a table's latest full copy with later deltas applied, or return None if it has neither."""
        layout = self.tables.get(name)
        base_folders = layout.full if layout else None
        if base_folders is None:
            base_folders = (
                [f"{name}.parquet"]
                if files.exists(self.spark, table_path(self.root, name))
                else []
            )
        if layout is None:
            return self._read(base_folders, schema) if base_folders else None
        return self._assemble(
            layout._replace(full=base_folders),
            schema or StructType.fromJson(layout.schema),
        )

    def _assemble(self, layout: TableLayout, schema: StructType) -> DataFrame:
        delta_folders = [folder for folder, _ in layout.additions]
        if not layout.keys:
            return self._read([*layout.full, *delta_folders], schema)
        upserts_df = _get_latest_per_key(
            [self._read([folder], schema) for folder in delta_folders], layout.keys
        )
        if not layout.full:
            return upserts_df
        return upserts_df.unionByName(
            self._read(layout.full, schema).join(
                upserts_df, list(layout.keys), "left_anti"
            )
        )

    def _read(self, folders: Sequence[str], schema: StructType | None) -> DataFrame:
        # This option allows partition discovery across multiple version folders.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", len(folders) > 1)
        return (reader.schema(schema) if schema else reader).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


@dataclass(frozen=True)
class Version(Snapshot):
    """Writable snapshot holding the table state produced by one job run or micro-batch."""

    name: str
    appending: bool = False

    @property
    def number(self) -> int:
        return int(self.name[1:].partition("-")[0])

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def added(self) -> "Version":
        """An append-mode view of this version, whose writes add to a table instead of replacing it."""
        return replace(self, appending=True)

    def path(self, name: str) -> str:
        return f"{self.root}/{self._place(name)}"

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and return the stored rows. Declared tables keep their column metadata."""
        df = _with_column_metadata(name, df)
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return self._enter(name, [self._place(name)], df.schema, partition_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored rows by table name."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def write_apart(
        self,
        df: DataFrame,
        routing_column: str,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Write each row to the table named in ``routing_column``, in a single pass.

        ``table_columns`` maps each table name to its columns.
        """
        combined_name = "-".join(table_columns)
        # Leave the combined table out of the manifest and register each partition as its own table.
        replace(self, tables={}).write(combined_name, df, partition_by=routing_column)
        for name, columns in table_columns.items():
            folder = f"{self._place(combined_name)}/{routing_column}={name}"
            written_folders = (
                [folder] if files.exists(self.spark, f"{self.root}/{folder}") else []
            )
            self._enter(name, written_folders, df.select(*columns).schema)

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert rows on non-null ``keys``, writing only the delta, and return the stored delta."""
        df = _with_column_metadata(name, df)
        df.write.parquet(self.added.path(name))
        return self.added._enter(name, [self.added._place(name)], df.schema, keys=keys)

    def route(
        self,
        name: str,
        df: DataFrame,
        accepted_outcome: str,
        aside: str = QUARANTINE_TABLE,
    ) -> RoutedOutput:
        """Write rows whose ``outcome`` is ``accepted_outcome`` to table ``name``, and the rest to ``<aside>/<name>``.

        The input is computed and written once, partitioned by outcome, and the results are read back from storage.
        """
        df = _with_column_metadata(name, df)
        accepted_schema = df.drop("outcome").schema
        rejected_schema = StructType([*accepted_schema, df.schema["outcome"]])
        flagged_df = df.withColumn("accepted", F.col("outcome") == accepted_outcome)
        flagged_df.write.parquet(self.path(name), partitionBy=["accepted", "outcome"])

        def find_partition(subdir: str) -> list[str]:
            return (
                [f"{self._place(name)}/{subdir}"]
                if files.exists(self.spark, f"{self.path(name)}/{subdir}")
                else []
            )

        accepted_df = self._enter(
            name,
            find_partition(f"accepted=true/outcome={accepted_outcome}"),
            accepted_schema,
        )
        rejected_df = self._enter(
            f"{aside}/{name}",
            find_partition("accepted=false"),
            rejected_schema,
            "outcome",
        )
        return RoutedOutput(
            accepted_df,
            accepted_df.withColumn("outcome", F.lit(accepted_outcome)).unionByName(
                rejected_df
            ),
        )

    def _place(self, name: str) -> str:
        return table_path(f"{self.name}/added" if self.appending else self.name, name)

    def _enter(
        self,
        name: str,
        folders: list[str],
        schema: StructType,
        partition_by: str | None = None,
        keys: Sequence = (),
    ) -> DataFrame:
        """Register written folders in the manifest, compacting deltas as needed, and return the folders' rows."""
        layout = TableLayout(schema.jsonValue(), folders, keys=keys)
        if self.appending:
            previous_layout = self.tables.get(name, TableLayout({}))
            if previous_layout.additions and list(previous_layout.keys) != list(keys):
                raise ValueError(
                    f"{name} cannot be both appended to and changed by keys"
                )
            deltas = [*previous_layout.additions, *((folder, 0) for folder in folders)]
            while len(deltas) >= MERGE_FAN and deltas[-MERGE_FAN][1] == (
                level := deltas[-1][1]
            ):
                compacted_name = f"merged-{level}/{name}"
                compacted_df = self._assemble(
                    layout._replace(full=[], additions=deltas[-MERGE_FAN:]), schema
                )
                compacted_df.write.parquet(
                    self.path(compacted_name), partitionBy=partition_by
                )
                deltas[-MERGE_FAN:] = [(self._place(compacted_name), level + 1)]
            layout = layout._replace(full=previous_layout.full, additions=deltas)
        self.tables[name] = layout
        return self._read(folders, schema)


class Store:
    """Manages the versions under a target folder. Without a target, they last only until the application ends."""

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.root = str(target).rstrip("/") if target else create_scratch_folder(spark)
        self.checkpoint = f"{self.root}/_checkpoint"

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return list(map(self._open, self._published()))

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(map(self._open, reversed(self._published())), None)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the currently published tables."""
        return self.current() or Snapshot(self.spark, self.root, {})

    def find(self, name: str) -> DataFrame | None:
        """Read a published table, or return None if it does not exist."""
        return self.snapshot().find(name)

    def read(self, name: str) -> DataFrame:
        """Read a published table, raising ``FileNotFoundError`` if it does not exist."""
        if (df := self.find(name)) is None:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.root}"
            )
        return df

    def not_yet_in(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is not in the published table, or all rows if the table does not exist."""
        existing_df = self.find(name)
        return (
            df
            if existing_df is None
            else df.join(existing_df.select(key), key, "left_anti")
        )

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a writable version and publish it if the ``with`` block exits without error."""
        if files.exists(self.spark, self.checkpoint):
            raise FileExistsError(
                f"{self.root} belongs to a stream, which numbers the versions by its batches"
            )
        latest = self.current()
        with self.version_after(latest, latest.number + 1 if latest else 1) as version:
            yield version

    @contextmanager
    def version_after(self, latest: Version | None, number: int) -> Iterator[Version]:
        """Like ``new_version``, but skips the lookup for writers that already know the latest version."""
        name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
        version = Version(
            self.spark, self.root, dict(latest.tables) if latest else {}, name
        )
        yield version
        manifest = {table: layout._asdict() for table, layout in version.tables.items()}
        files.create_file(
            self.spark, f"{self.root}/{name}/{_LISTING}", json.dumps(manifest).encode()
        )
        files.create_marker(self.spark, f"{self.root}/{_MARKERS}/{name}")
        _log.info("published %s/%s", self.root, name)

    def _published(self) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/{_MARKERS}")

    def _open(self, name: str) -> Version:
        manifest = json.loads(
            files.read_file(self.spark, f"{self.root}/{name}/{_LISTING}")
        )
        return Version(
            self.spark,
            self.root,
            {table: TableLayout(**layout) for table, layout in manifest.items()},
            name,
        )


def _with_column_metadata(name: str, df: DataFrame) -> DataFrame:
    metadata = _COLUMN_METADATA.get(name)
    if metadata is None or not metadata.keys() <= set(df.columns):
        return df
    return df.select(
        *(
            F.col(column).alias(column, metadata=metadata.get(column, {}))
            for column in df.columns
        )
    )


def _get_latest_per_key(
    dfs_oldest_first: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    if len(dfs_oldest_first) == 1:
        return dfs_oldest_first[0]
    indexed_dfs = (
        df.select(*keys, F.struct("*").alias("_row"), F.lit(index).alias("_turn"))
        for index, df in enumerate(dfs_oldest_first)
    )
    latest_df = (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy(*keys)
        .agg(F.max_by("_row", "_turn").alias("_row"))
    )
    return latest_df.select("_row.*")
