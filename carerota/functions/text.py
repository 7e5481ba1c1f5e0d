"""String validation, normalization and extraction of numbers from free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with \z, because $ also matches before a trailing newline.
_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_LEADING_NUMBER_PATTERN = r"\A *(-?[0-9]{1,15}(?:\.[0-9]+)?)(?:[ /]|\z)"
_DOSAGE_PATTERN = r"(?i)\A *([0-9]{1,9}(?:\.[0-9]+)?) ?mg (?:once|twice) daily *\z"


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is a UUID in 8-4-4-4-12 hexadecimal format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def stored_length(text: Column) -> Column:
    """Return the length used for limit checks: the number of code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def leading_number(reading: Column) -> Column:
    """Extract a reading's leading number, if any: 118 for ``118/76``, null for ``36,8``."""
    return _extract_number(reading, _LEADING_NUMBER_PATTERN)


def daily_milligrams(dosage: Column) -> Column:
    """Milligrams per day for a dosage such as ``50mg twice daily``; null for any other wording."""
    return _extract_number(dosage, _DOSAGE_PATTERN) * F.when(
        dosage.rlike("(?i)twice"), 2
    ).otherwise(1)


def _extract_number(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast("double")


def match_key(text: Column) -> Column:
    """Normalize text for matching by trimming spaces and lowercasing ASCII letters. Empty results become null."""
    normalized = F.translate(
        F.trim(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))
