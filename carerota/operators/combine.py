"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns, if allowed, are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def skew_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``left_df``, which may have skewed keys, to ``right_df``, which must not.

    ``on`` names the join keys, or maps left keys to right keys. The right keys are dropped from
    the result. Null keys never match, as in any equi-join.

    Spark broadcasts ``right_df`` if its measured size is small enough. Otherwise, adaptive query
    execution (AQE) splits the skewed partitions of ``left_df``, but only when both sides come directly
    from a shuffle, which is not the case for a side just grouped by the key. Null-safe equality forces
    a dedicated shuffle on both sides. Callers must drop exact duplicates first, as they compress too well
    to be detected as skew, and must not chain two lookups on the same key, as they would share a shuffle.
    Rows with a null key are either filtered out before the shuffle or salted by their first non-key ID column.
    """
    join_columns = [on] if isinstance(on, str) else on
    join_keys = (
        join_columns
        if isinstance(join_columns, Mapping)
        else {name: name for name in join_columns}
    )
    aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    if how in ("inner", "left_semi"):
        left_df = left_df.filter(all_not_null(*join_keys))
    right_df = right_df.filter(all_not_null(*aliases)).withColumnsRenamed(aliases)
    conditions = [
        F.col(left_key).eqNullSafe(F.col(aliases[right_key]))
        for left_key, right_key in join_keys.items()
    ]
    id_columns = [
        name
        for name in left_df.columns
        if (name == "id" or name.endswith("_id")) and name not in join_keys
    ]
    if how in ("left", "left_anti") and id_columns:
        # The salt is 0 wherever a match is possible. Comparing it to a literal 0 would not make it a join key.
        salt = F.when(all_not_null(*join_keys), 0).otherwise(F.hash(id_columns[0]))
        conditions.append(salt == F.hash(*aliases.values()) % 1)
    return left_df.join(right_df, conditions, how).drop(*aliases.values())


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, str], flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col``: whether the row's key exists in ``lookup_df``, whose keys must be unique."""
    joined_df = skew_safe_join(
        df, lookup_df.select(*on.values(), F.lit(True).alias(flag_col)), on
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())
