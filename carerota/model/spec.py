"""Building blocks for declaring table schemas and constraints.

Parquet does not enforce constraints, so they are declared once here and every validation, load
and delete is driven by the declaration.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


class Generated(Enum):
    """A default value that is generated at load time."""

    LOAD_TIME = "load time"
    UUID = "new uuid"
    SERIAL = "next serial number"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``parent`` makes the column a foreign key to that table's ``id``. Deleting the parent row
    deletes this row if ``cascade`` is set, and is rejected otherwise.
    """

    name: str
    type: DataType
    comment: str | None = None
    required: bool = False
    uuid: bool = False
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    default: bool | str | Generated | None = None
    parent: Table | None = None
    cascade: bool = False


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on one or more columns.

    A key containing a null never conflicts, unless ``null_as`` provides a substitute value.
    """

    columns: tuple[str, ...]
    null_as: Mapping[str, date] = dataclasses.field(default_factory=dict)

    def implies(self, other: UniqueKey) -> bool:
        """Return whether ``other`` is a longer key whose violations all violate this key too."""
        return set(self.columns) < set(other.columns) and not other.null_as

    def __str__(self) -> str:
        null_suffixes = {
            name: f" (null as {value})" for name, value in self.null_as.items()
        }
        return ", ".join(name + null_suffixes.get(name, "") for name in self.columns)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``redelivered`` means that its sources may deliver a row more than once."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[UniqueKey, ...] = ()
    redelivered: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The read schema. All columns are nullable because raw rows may violate constraints."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def declaration(self) -> StructType:
        """The write schema, with each column's comment and constraints as its metadata."""
        return StructType(
            [
                StructField(field.name, field.type, True, self._rules(field))
                for field in self.fields
            ]
        )

    @property
    def binding_keys(self) -> list[UniqueKey]:
        """The unique keys that need checking: those not implied by a shorter key."""
        return [
            key
            for key in self.unique
            if not any(other.implies(key) for other in self.unique)
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain from this table. Sorting by depth puts parents first."""
        return max((key.parent.depth + 1 for key in self.foreign_keys), default=0)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def children(self, tables: Iterable[Table]) -> list[tuple[Table, Field]]:
        """Return a ``(table, foreign key)`` pair for each reference to this table from ``tables``."""
        return [
            (table, key)
            for table in tables
            for key in table.foreign_keys
            if key.parent is self
        ]

    def _rules(self, field: Field) -> dict[str, object]:
        metadata = {
            "comment": field.comment,
            "required": field.required,
            "primary_key": field.name == "id",
            "unique_keys": [
                str(key) for key in self.unique if field.name in key.columns
            ],
            "uuid": field.uuid,
            "max_length": field.max_length,
            "labels": list(field.labels),
            "default_value": (
                field.default.value
                if isinstance(field.default, Generated)
                else field.default
            ),
            "parent": field.parent and f"{field.parent.name}.id",
            "on_delete": field.parent and ("cascade" if field.cascade else "restrict"),
        }
        return {name: value for name, value in metadata.items() if value}
