"""Full-table data quality checks, one per constraint type. A valid table produces no rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.text import stored_length
from carerota.model import ALL_TABLES, TASK_ASSIGNMENT, Field, UniqueKey
from carerota.model.tasks import ASSIGNMENT_UNIQUE_KEY
from carerota.operators.combine import skew_safe_join, union_all
from carerota.operators.rules import (
    content_hash,
    key_expressions,
    union_foreign_keys,
    find_duplicate_keys,
    build_value_checks,
)
from carerota.registry import job
from carerota.sources.tables import Source, read_table_group, read_table


@job
def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns."""
    return _find_value_violations(
        spark, source, "not_null", lambda field: []
    ).distinct()


@job
def check_uuid(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed UUIDs in the clinical primary and foreign keys."""
    return _find_value_violations(spark, source, "uuid", _value_details).distinct()


@job
def check_enum(spark: SparkSession, source: Source) -> DataFrame:
    """Find cadences and occurrence statuses that are not allowed enum values."""
    violations = _find_value_violations(spark, source, "enum", _value_details)
    return violations.select("table_name", F.col("id").cast("bigint"), "value")


@job
def check_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's length limit, reporting the maximum length per id."""

    def length_details(field: Field) -> list[Column]:
        return [
            F.lit(field.max_length).alias("max_length"),
            stored_length(F.col(field.name)).alias("length"),
        ]

    return (
        _find_value_violations(spark, source, "length", length_details)
        .groupBy("table_name", "column_name", "id", "max_length")
        .agg(F.max("length").alias("text_length"))
    )


@job
def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids in tables with redelivered rows. Exact duplicates count as one version."""
    tables = read_table_group(
        spark, source, [table for table in ALL_TABLES if table.redelivered]
    )
    return union_all(
        df.groupBy("id", content_hash(table))
        .count()
        .groupBy(F.lit(table.name).alias("table_name"), "id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
        for table, df in tables.items()
    )


@job
def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find all rows with a duplicate unique key. Keys containing a null never conflict."""
    tables = read_table_group(
        spark, source, [table for table in ALL_TABLES if table.unique]
    )
    return union_all(
        _find_duplicate_key_rows(df, key).select(
            F.lit(table.name).alias("table_name"),
            F.col("id").cast("string"),
            "group_size",
        )
        for table, df in tables.items()
        for key in table.unique
        if not key.null_as
    )


@job
def check_unique_expr(spark: SparkSession, source: Source) -> DataFrame:
    """Find assignments with the same task, person and start date, treating null start dates as equal."""
    duplicates = _find_duplicate_key_rows(
        read_table(spark, source, TASK_ASSIGNMENT), ASSIGNMENT_UNIQUE_KEY
    )
    return duplicates.drop("assigned_to").withColumnRenamed(
        "assigned_from", "effective_from"
    )


@job
def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find non-null foreign keys without a parent row."""
    tables = read_table_group(spark, source, ALL_TABLES)
    return union_all(
        skew_safe_join(
            union_foreign_keys(children, tables),
            parent_df.select("id"),
            {"parent_id": "id"},
            "left_anti",
        ).select(
            F.col("child_table").alias("table_name"),
            "column_name",
            F.col("child_id").cast("string").alias("id"),
            F.col("parent_id").cast("string").alias("missing_id"),
        )
        for parent, parent_df in tables.items()
        if (children := parent.children(tables))
    )


def _find_value_violations(
    spark: SparkSession,
    source: Source,
    rule: str,
    detail_columns: Callable[[Field], Sequence[Column]],
) -> DataFrame:
    """Return one row per value that violates ``rule``, scanning each table once for all of its columns."""
    checks_by_table = {
        table: checks
        for table in ALL_TABLES
        if (checks := build_value_checks(table, rule))
    }
    violation_dfs = []
    for table, df in read_table_group(spark, source, list(checks_by_table)).items():
        violation_structs = [
            F.when(
                is_invalid,
                F.struct(
                    F.lit(field.name).alias("column_name"), "id", *detail_columns(field)
                ),
            )
            for field, is_invalid in checks_by_table[table]
        ]
        violation_dfs.append(
            df.filter(
                reduce(or_, (is_invalid for _, is_invalid in checks_by_table[table]))
            )
            .withColumn("id", F.col("id").cast("string"))
            .select(
                F.lit(table.name).alias("table_name"),
                F.inline(F.array_compact(F.array(*violation_structs))),
            )
        )
    return union_all(violation_dfs)


def _value_details(field: Field) -> list[Column]:
    return [F.col(field.name).alias("value")]


def _find_duplicate_key_rows(df: DataFrame, key: UniqueKey) -> DataFrame:
    return skew_safe_join(
        df.withColumns(key_expressions(key)),
        find_duplicate_keys(df, key),
        key.columns,
        "inner",
    )
