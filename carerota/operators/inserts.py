"""Insert processing: default values, key generation and constraint validation.

New rows carry a unique ``request_id`` that defines their order, and ``given``, the names of the
columns set in the request. An omitted column takes its default; an explicit null is preserved.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.functions.dates import timestamp_ntz_literal, utc_timestamp_literal
from carerota.functions.draws import SeededRandom
from carerota.model import Field, Generated, Table
from carerota.model.spec import TIMESTAMP
from carerota.operators.combine import skew_safe_join
from carerota.operators.ordering import with_row_number
from carerota.operators.rules import (
    LOADED,
    PRIMARY_KEY,
    key_expressions,
    build_foreign_key_checks,
    with_validation_outcome,
)
from carerota.sources.requests import is_field_present
from carerota.sources.scratch import materialize, materialize_and_count, release

INSERTED = "inserted"


def default_value(field: Field, now: datetime) -> Column:
    """Return the default for an omitted field. Keys are generated separately and are null here."""
    if field.default is Generated.LOAD_TIME:
        return (
            utc_timestamp_literal(now)
            if field.type == TIMESTAMP
            else timestamp_ntz_literal(now)
        )
    return F.lit(None if isinstance(field.default, Generated) else field.default).cast(
        field.type
    )


def fill_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Fill omitted columns with their defaults."""
    return df.withColumns(
        {
            field.name: F.when(
                is_field_present(field.name), F.col(field.name)
            ).otherwise(default_value(field, now))
            for field in table.fields
            if field.default is not None
        }
    )


def generate_uuid(table: Table, seed: int) -> Column:
    """Generate a deterministic UUID from the seed, the table and the ``request_id``."""
    return SeededRandom(seed, F.col("request_id")).uuid(f"submitted {table.name}")


def get_next_serial_id(existing_df: DataFrame) -> int:
    """Return the maximum existing ``id`` plus one, or 1 for an empty table."""
    return (existing_df.agg(F.max("id")).first()[0] or 0) + 1


def validate_inserts(
    df: DataFrame,
    table: Table,
    existing_dfs: Mapping[Table, DataFrame],
    now: datetime,
    seed: int,
) -> DataFrame:
    """Fill in defaults and keys, and add ``outcome``: ``inserted``, or the first violated constraint.

    An explicit ``id`` is kept and validated like any other value. Generated serial IDs continue after the
    maximum existing or explicit ID, and as with a database sequence, a rejected row still consumes its ID.
    """
    df = fill_defaults(df, table, now)
    has_id = is_field_present("id")
    if table.field("id").default is Generated.SERIAL:
        next_id = get_next_serial_id(
            existing_dfs[table].select("id").union(df.select("id"))
        )
        df = df.filter(has_id).unionByName(
            with_row_number(
                df.filter(~has_id).drop("id"), ["request_id"], "id", next_id
            )
        )
    else:
        df = df.withColumn(
            "id", F.when(has_id, F.col("id")).otherwise(generate_uuid(table, seed))
        )
    return simulate_sequential_inserts(df, table, existing_dfs, "request_id")


def simulate_sequential_inserts(
    df: DataFrame,
    table: Table,
    existing_dfs: Mapping[Table, DataFrame],
    row_id_col: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the ``outcome`` that each row would have if the rows were inserted one at a time.

    Rows are ordered by ``order_by`` ascending, then by the unique ``row_id_col``. ``existing_dfs`` holds the
    table and its parents. Only existing and inserted rows reserve keys, so a rejected row blocks no other.
    """
    validated_df = materialize(
        with_validation_outcome(
            df, table, build_foreign_key_checks(table, existing_dfs), row_id_col
        )
    )
    new_keys_df = validated_df.filter(F.col("outcome") == LOADED).select(
        F.struct(*order_by, row_id_col).alias("turn"), _keys(table)
    )
    conflicts_df = _find_key_conflicts(
        new_keys_df, existing_dfs[table].select(_keys(table)), chains=bool(table.unique)
    )
    conflict_type = F.when(F.col("_clash") == 0, "primary_key").when(
        F.col("_clash") > 0, "unique"
    )
    outcome = F.when(
        F.col("outcome") == LOADED, conflict_type.otherwise(INSERTED)
    ).otherwise(F.col("outcome"))
    rejected_df = conflicts_df.select(
        f"turn.{row_id_col}", F.col("rule").alias("_clash")
    )
    return skew_safe_join(validated_df, rejected_df, row_id_col).select(
        *df.columns, outcome.alias("outcome")
    )


def _keys(table: Table) -> Column:
    """Explode a row's fully non-null keys into ``rule`` (key index, 0 for the primary key) and a string ``key``."""
    entries = []
    for key_index, key in enumerate([PRIMARY_KEY, *table.binding_keys]):
        parts = [
            part
            for value in key_expressions(key).values()
            for part in (value.cast("string"), F.lit("\0"))
        ]
        serialized_key = F.concat(*parts)
        entries.append(
            F.when(
                serialized_key.isNotNull(),
                F.struct(F.lit(key_index).alias("rule"), serialized_key.alias("key")),
            )
        )
    return F.inline(F.array_compact(F.array(*entries)))


def _find_key_conflicts(
    new_keys_df: DataFrame, existing_keys_df: DataFrame, chains: bool
) -> DataFrame:
    """Return each ``turn`` whose key already exists or was inserted earlier, with the first violated ``rule``.

    With several keys (``chains``), rejecting one row can unblock another. In each iteration, only rows not
    rejected by the previous one reserve keys. This alternately over- and under-rejects until it converges.
    """
    key_cols = ["rule", "key"]
    matched_keys_df = existing_keys_df.join(
        new_keys_df.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    grouped_keys = new_keys_df.unionByName(
        matched_keys_df, allowMissingColumns=True
    ).groupBy(*key_cols)
    duplicate_keys_df = grouped_keys.agg(
        F.count("*").alias("claims"), F.bool_or(F.isnull("turn")).alias("taken")
    ).filter("claims > 1")
    candidates_df = accepted_df = materialize(
        skew_safe_join(new_keys_df, duplicate_keys_df, key_cols, "inner")
    )
    scratch_dfs, previous_count = [candidates_df], 0
    while True:
        earliest_df = accepted_df.groupBy(*key_cols).agg(F.min("turn").alias("first"))
        violations_df = skew_safe_join(candidates_df, earliest_df, key_cols).filter(
            "taken OR first < turn"
        )
        rejected_df, rejected_count = materialize_and_count(
            violations_df.groupBy("turn").agg(F.min("rule").alias("rule"))
        )
        if rejected_count == previous_count or not chains:
            release(*scratch_dfs)
            return rejected_df
        scratch_dfs = [*scratch_dfs, rejected_df]
        previous_count = rejected_count
        accepted_df = candidates_df.join(rejected_df, "turn", "left_anti")
