"""Validate a DataFrame against its table's declared constraints.

Single-value rules are column expressions. Cross-row rules are lookups against parent ids or against
duplicate keys found by aggregation. The lookups carry only key columns, and full rows are joined
just once, to the failures. Narrow rows can instead go through the lookup joins directly.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.functions.text import is_uuid, stored_length
from carerota.model import Field, Table, UniqueKey
from carerota.operators.combine import (
    all_not_null,
    skew_safe_join,
    with_match_flag,
    union_all,
)

LOADED = "loaded"
PRIMARY_KEY = UniqueKey(("id",))

# Rule name -> (whether it applies to a field, violation condition), in order of precedence.
_VALUE_RULES = {
    "not_null": (lambda field: field.required, lambda field, value: value.isNull()),
    "uuid": (lambda field: field.uuid, lambda field, value: ~is_uuid(value)),
    "length": (
        lambda field: field.max_length,
        lambda field, value: stored_length(value) > field.max_length,
    ),
    "enum": (
        lambda field: field.labels,
        lambda field, value: ~value.isin(*field.labels),
    ),
}


class KeyCheck(NamedTuple):
    """A ``rule`` requiring a row's ``key`` to be present in, or absent from, the distinct rows of ``values``.

    ``key`` maps columns of ``values`` to expressions on the row. A key containing a null always passes.
    """

    rule: str
    key: Mapping[str, Column]
    values: DataFrame
    must_match: bool = False


def build_value_checks(table: Table, rule: str) -> list[tuple[Field, Column]]:
    """Return each field that declares a single-value rule, paired with its violation condition."""
    applies_to, violation_expr = _VALUE_RULES[rule]
    return [
        (field, violation_expr(field, F.col(field.name)))
        for field in table.fields
        if applies_to(field)
    ]


def key_expressions(key: UniqueKey) -> dict[str, Column]:
    """Return the expressions used to compare a key, with nulls coalesced to its ``null_as`` values."""
    return {
        name: (
            F.coalesce(name, F.lit(key.null_as[name]))
            if name in key.null_as
            else F.col(name)
        )
        for name in key.columns
    }


def find_duplicate_keys(df: DataFrame, key: UniqueKey) -> DataFrame:
    """Return the key values that occur in more than one row, with their ``group_size``."""
    return (
        df.withColumns(key_expressions(key))
        .filter(all_not_null(*key.columns))
        .groupBy(*key.columns)
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )


def build_uniqueness_checks(df: DataFrame, table: Table) -> list[KeyCheck]:
    """Build checks that fail every row involved in a primary key or unique key conflict.

    For tables with redelivered rows, exact duplicates do not count as primary key conflicts.
    """
    duplicate_ids = (
        _find_conflicting_ids(df, table)
        if table.redelivered
        else find_duplicate_keys(df, PRIMARY_KEY)
    )
    return [
        KeyCheck("primary_key", key_expressions(PRIMARY_KEY), duplicate_ids),
        *(
            KeyCheck("unique", key_expressions(key), find_duplicate_keys(df, key))
            for key in table.binding_keys
        ),
    ]


def build_foreign_key_checks(
    table: Table, parents: Mapping[Table, DataFrame], missing: bool = False
) -> list[KeyCheck]:
    """Build checks that each foreign key is in ``parents``, or is not if they hold the ``missing`` ids."""
    return [
        KeyCheck(
            "foreign_key",
            {"id": F.col(key.name)},
            parents[key.parent],
            must_match=not missing,
        )
        for key in table.foreign_keys
    ]


def with_validation_outcome(
    df: DataFrame,
    table: Table,
    key_checks: Sequence[KeyCheck],
    identity: str | None = "id",
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``outcome``: the first rule violated (value rules, then ``key_checks``), or ``loaded``.

    Rows with the same ``identity`` all get the first key check that any of them fails, and each check
    rescans the key columns. Without an identity, rows are validated independently and scanned once, but
    full rows go through each check's join. That suits narrow rows and requires keys to be plain columns.
    """
    violations = [
        F.when(is_invalid, rule)
        for rule in _VALUE_RULES
        for _, is_invalid in build_value_checks(table, rule)
    ]
    checked_df = df.distinct() if drop_copies else df
    if identity is None:
        for index, check in enumerate(key_checks):
            join_keys = dict(zip(df.select(*check.key.values()).columns, check.key))
            match_col = f"_matched_{index}"
            checked_df = with_match_flag(checked_df, check.values, join_keys, match_col)
            violations.append(
                F.when(
                    all_not_null(*join_keys) & (F.col(match_col) != check.must_match),
                    check.rule,
                )
            )
    elif key_checks:
        failures = union_all(
            _find_failing_rows(df, check, identity).withColumn("_test", F.lit(index))
            for index, check in enumerate(key_checks)
        )
        checked_df = skew_safe_join(
            checked_df,
            failures.groupBy(identity).agg(F.min("_test").alias("_test")),
            identity,
        )
        violations += [
            F.when(F.col("_test") == index, check.rule)
            for index, check in enumerate(key_checks)
        ]
    return checked_df.select(
        *df.columns, F.coalesce(*violations, F.lit(LOADED)).alias("outcome")
    )


def validate_rows(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Deduplicate redelivered rows and add an ``outcome`` based on all rules that ``table`` declares."""
    checks = [
        *build_uniqueness_checks(df, table),
        *build_foreign_key_checks(table, parents),
    ]
    return with_validation_outcome(df, table, checks, drop_copies=table.redelivered)


def union_foreign_keys(
    children: Iterable[tuple[Table, Field]], tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Union the distinct non-null foreign keys as ``child_table``, ``column_name``, ``child_id``, ``parent_id``."""
    return union_all(
        drop_redelivered_rows(
            tables[child].select("id", key.name).filter(all_not_null(key.name)), child
        ).select(
            F.lit(child.name).alias("child_table"),
            F.lit(key.name).alias("column_name"),
            F.col("id").alias("child_id"),
            F.col(key.name).alias("parent_id"),
        )
        for child, key in children
    )


def drop_redelivered_rows(df: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates if the table's rows can be redelivered. Other tables skip the shuffle."""
    return df.distinct() if table.redelivered else df


def content_hash(table: Table, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns, used to compare rows without shuffling them."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(
        F.lit(seed), *table.columns, *(F.isnull(name) for name in table.columns)
    )


def _find_failing_rows(df: DataFrame, check: KeyCheck, identity: str) -> DataFrame:
    if list(check.key) == [identity] and not check.must_match:
        return check.values.select(identity)
    join_keys = {f"_key_{name}": name for name in check.key}
    keys_df = df.select(
        identity, *(check.key[name].alias(alias) for alias, name in join_keys.items())
    ).filter(all_not_null(*join_keys))
    return skew_safe_join(
        keys_df,
        check.values.select(*check.key),
        join_keys,
        "left_anti" if check.must_match else "left_semi",
    )[[identity]]


def _find_conflicting_ids(df: DataFrame, table: Table) -> DataFrame:
    row_hash = content_hash(table)
    return (
        df.groupBy("id")
        .agg((F.min(row_hash) < F.max(row_hash)).alias("differ"))
        .filter("differ")
    )
