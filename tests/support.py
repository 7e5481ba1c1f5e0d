"""Test helpers for building small tables and comparing results with reference SQL."""

import io
import uuid
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from carerota.model import ALL_TABLES, FEEDS, TASK_DAY_RULE, TASK_DEPENDENCY, Table
from carerota.model.spec import TIMESTAMP_NTZ, DATE, TIMESTAMP
from carerota.statements import load_sql_query

# Disable broadcast joins and partition coalescing so that small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

day = date.fromisoformat
parse_datetime = datetime.fromisoformat


def instant(text: str) -> datetime:
    return parse_datetime(text).replace(tzinfo=UTC)


def uid(number: int) -> str:
    """Return a deterministic UUID string that sorts in the same order as ``number``."""
    return str(uuid.UUID(int=number))


_PARSERS_BY_TYPE = {DATE: day, TIMESTAMP_NTZ: parse_datetime, TIMESTAMP: instant}


class SourceFolder:
    """A test source that stores each table as a directory of Parquet files, like a streaming file source."""

    def __init__(self, root: Path):
        self.root, self.path = root, str(root)
        for table in (*ALL_TABLES, *FEEDS, TASK_DAY_RULE, TASK_DEPENDENCY):
            self.add(table, "", [])

    def add(self, table: Table, columns: str, rows: list[tuple]) -> None:
        """Append a file of rows for the space-separated ``columns``. Pass dates and timestamps as ISO strings."""
        fields = [table.field(name) for name in columns.split()]
        records = [
            {
                field.name: (
                    _PARSERS_BY_TYPE[field.type](value)
                    if value and field.type in _PARSERS_BY_TYPE
                    else value
                )
                for field, value in zip(fields, row, strict=True)
            }
            for row in rows
        ]
        self.add_file(
            table, pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        )

    def add_file(self, table: Table, arrow_table: pa.Table) -> None:
        table_dir = self.root / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores underscore-prefixed files, so a running stream never reads a partially written file.
        pq.write_table(arrow_table, table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = _as_arrow(result)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(
        collect_rows(result, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the rows have been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(source: str, text: str) -> pa.Table:
    """Run SQL in DuckDB over a source's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*ALL_TABLES, *FEEDS):
            path = Path(source) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(text).to_arrow_table()


def assert_matches_sql_query(
    result: DataFrame | pa.Table, query_name: str, source: str
) -> None:
    """Assert that a job's result has the same column names, types and rows as its reference SQL query."""
    actual = _as_arrow(result)
    expected = run_sql(source, load_sql_query(query_name))
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
