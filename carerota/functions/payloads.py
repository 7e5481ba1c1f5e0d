"""Strict parsing of JSON objects.

Spark's JSON parser is permissive: it ignores trailing content, coerces numbers to strings and
treats a missing field as null. Validating submitted rows requires detecting all three cases.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from carerota.model.spec import (
    BIGINT,
    BOOLEAN,
    TIMESTAMP_NTZ,
    DATE,
    TIMESTAMP,
    INT,
    TEXT,
)

CORRUPT_RECORD_FIELD = "_unread"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_TYPE_NAMES = {
    TEXT: "STRING",
    BOOLEAN: "BOOLEAN",
    INT: "BIGINT",
    BIGINT: "BIGINT",
}
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_PATTERNS_BY_TYPE = {
    DATE: _DATE_PATTERN + r"\z",
    TIMESTAMP_NTZ: _TIMESTAMP_PATTERN + r"\z",
    TIMESTAMP: _TIMESTAMP_PATTERN + r"\z",
}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Never returns null.

    The text is wrapped in a JSON array, followed by its own hash as a sentinel. The sentinel is
    parsed as the second element only if the text is a single complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(elements, 1).eqNullSafe(sentinel) & text.rlike(r"\A\s*\{")


def parse_json_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of variants. Missing fields are SQL nulls.

    The struct's ``CORRUPT_RECORD_FIELD`` is non-null if any requested field could not be parsed.
    """
    fields = [StructField(name, VariantType()) for name in field_names]
    schema = StructType([*fields, StructField(CORRUPT_RECORD_FIELD, TEXT)])
    return F.from_json(
        text,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null unless its JSON type or format matches exactly."""
    if data_type in _VARIANT_TYPE_NAMES:
        return F.when(
            F.schema_of_variant(value) == _VARIANT_TYPE_NAMES[data_type],
            value.try_cast(data_type),
        )
    text = value.try_cast(TEXT)
    cast_input = F.concat(text, F.lit("Z")) if data_type == TIMESTAMP else text
    return F.when(
        text.rlike(_PATTERNS_BY_TYPE[data_type]), cast_input.try_cast(data_type)
    )
