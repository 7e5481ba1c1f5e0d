"""Edge-case tests for column expressions."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carerota.functions import dates, payloads, text
from carerota.functions.draws import SeededRandom
from carerota.functions.numbers import rounded_ratio
from carerota.model.spec import (
    BIGINT,
    BOOLEAN,
    TIMESTAMP_NTZ,
    DATE,
    TIMESTAMP,
    INT,
    TEXT,
)
from carerota.sources.tables import create_small_dataframe
from tests.support import (
    parse_datetime,
    day,
    collect_rows,
    instant,
    collect_sorted_rows,
)


def assert_column_function_results(
    spark, function, input_types: str, cases: dict
) -> None:
    """Assert that a column function maps each input key in ``cases`` to its expected value."""
    schema = ", ".join(
        f"c{index} {type_name}" for index, type_name in enumerate(input_types.split())
    )
    input_df = create_small_dataframe(
        spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    outputs = collect_rows(input_df.select(function(*map(F.col, input_df.columns))))
    assert {key: value for key, (value,) in zip(cases, outputs)} == cases


def test_calendar_span_borrows_days_from_earlier_month(spark):
    spans = {
        ("2023-03-01", "2023-01-31"): (0, 1, 1),
        ("2024-02-28", "2023-02-28"): (1, 0, 0),
        ("2025-02-28", "2024-02-29"): (0, 11, 28),
        ("2024-01-01", "2024-01-01"): (0, 0, 0),
    }
    cases = {
        tuple(map(day, key)): dict(zip(("years", "months", "days"), span))
        for key, span in spans.items()
    }
    assert_column_function_results(spark, dates.calendar_span, "date date", cases)


def test_add_calendar_months_clamps_to_month_end_and_preserves_time(spark):
    cases = {
        parse_datetime("2023-08-31 10:00"): parse_datetime("2024-02-29 10:00"),
        None: None,
    }
    assert_column_function_results(
        spark,
        lambda timestamp: dates.add_calendar_months(timestamp, 6),
        "timestamp_ntz",
        cases,
    )


def test_utc_functions_ignore_session_time_zone(spark):
    assert_column_function_results(
        spark,
        dates.utc_midnight,
        "date",
        {day("2026-03-08"): instant("2026-03-08 00:00"), None: None},
    )
    assert_column_function_results(
        spark,
        dates.utc_clock,
        "timestamp",
        {instant("2026-03-08 02:30"): parse_datetime("2026-03-08 02:30")},
    )
    assert_column_function_results(
        spark,
        dates.utc_hour,
        "timestamp",
        {instant("1969-12-31 23:59:59.5"): instant("1969-12-31 23:00")},
    )


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    cases = {
        (201, 200): "1.01",
        (1_004_999_999, 10**9): "1.00",
        (2, 3): "0.67",
        (0, 5): "0.00",
        (5, 0): None,
    }
    assert_column_function_results(
        spark, lambda a, b: rounded_ratio(a, b).cast("string"), "bigint bigint", cases
    )


def test_is_uuid_requires_full_match(spark):
    valid_uuid = "0123abcd-ABCD-0000-ffff-0123456789ab"
    invalid_uuids = [
        valid_uuid + "\n",
        " " + valid_uuid,
        valid_uuid.replace("-", ""),
        valid_uuid.replace("0", "０"),
        valid_uuid[:-1] + "g",
        "",
    ]
    assert_column_function_results(
        spark,
        text.is_uuid,
        "string",
        {valid_uuid: True, None: None} | dict.fromkeys(invalid_uuids, False),
    )


def test_stored_length_counts_code_points_excluding_trailing_spaces(spark):
    assert_column_function_results(
        spark,
        text.stored_length,
        "string",
        {" a  ": 2, "😀é": 2, "a\t": 2, "a ": 2, "   ": 0},
    )


def test_numbers_are_parsed_only_from_well_formed_text(spark):
    valid_cases = {"118/76": 118.0, " 36.8 °C": 36.8, "-2": -2.0}
    null_cases = dict.fromkeys(["36,8", "<5", "1e3", "NaN", "5.", "5\n", "", None])
    assert_column_function_results(
        spark, text.leading_number, "string", valid_cases | null_cases
    )
    dose_cases = {
        "50mg twice daily": 100.0,
        " 2.5 MG Once Daily ": 2.5,
        "5  mg once daily": None,
        "as needed": None,
    }
    assert_column_function_results(spark, text.daily_milligrams, "string", dose_cases)


def test_match_key_lowercases_ascii_only(spark):
    assert_column_function_results(
        spark,
        text.match_key,
        "string",
        {" MRN-1 ": "mrn-1", "É": "É", "\tA": "\ta", "  ": None},
    )


def test_is_json_object_requires_entire_input_to_be_one_object(spark):
    # The invalid payloads are synthetic test data.
    invalid = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},0]",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a',
        None,
    ]
    valid = ["{}", ' {"a": {"b": [1]}}\n', '{"a": 1, "a": 2}']
    assert_column_function_results(
        spark,
        payloads.is_json_object,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            TEXT,
            {'"5"': "5", '"\\u00e9"': "é", '"null"': "null"},
            ["5", "true", "[]", "{}"],
        ),
        (BOOLEAN, {"false": False}, ['"true"', "1"]),
        (INT, {"-2147483648": -(2**31)}, ["2147483648", "1.5", '"1"', "true"]),
        (BIGINT, {"2147483648": 2**31}, ["9223372036854775808"]),
        (
            DATE,
            {'"2024-02-29"': day("2024-02-29")},
            ['"2023-02-29"', '"2024-2-9"', '"0000-01-01"', "20240229"],
        ),
        (
            TIMESTAMP_NTZ,
            {'"2024-03-10 02:30:00"': parse_datetime("2024-03-10 02:30")},
            ['"2024-03-10"', '"2024-03-10 23:59:60"'],
        ),
        (
            TIMESTAMP,
            {'"2024-03-10 02:30:00"': instant("2024-03-10 02:30")},
            ['"2024-03-10 02:30:00Z"'],
        ),
    ],
    ids=str,
)
def test_json_values_are_not_coerced(spark, data_type, accepted, refused):
    cases = accepted | dict.fromkeys([*refused, "null"])
    assert_column_function_results(
        spark,
        lambda json: payloads.cast_variant_strict(F.parse_json(json), data_type),
        "string",
        cases,
    )


def test_seeded_random_depends_only_on_seed_tag_and_key(spark):
    def generate_rows(seed, num_partitions):
        rng = SeededRandom(seed, F.col("id"))
        columns = (
            rng.integer("a", 1, 3).alias("a"),
            rng.choice("b", "xyz").alias("b"),
            rng.uuid("c").alias("c"),
        )
        return collect_sorted_rows(
            spark.range(9000).repartition(num_partitions).select("id", *columns)
        )

    rows = generate_rows(1, 2)
    assert rows == generate_rows(1, 7) != generate_rows(2, 2)
    pair_counts = Counter((a, b) for _, a, b, _ in rows)
    assert len(pair_counts) == 9 and all(
        880 < count < 1120 for count in pair_counts.values()
    )
    keys = {key for *_, key in rows}
    assert len(keys) == 9000 and all(
        str(uuid.UUID(key, version=4)) == key for key in keys
    )
