"""Test column functions on edge cases where they differ from the closest Spark built-in."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
from pyspark.sql.functions import col, lit

from loadstone.functions import lists, numbers, text, times
from loadstone.functions.csv_lines import split_fields
from tests.support import frame

# All inputs are synthetic test data; the malformed ones are intentional.

NAN, INFINITY = float("nan"), float("inf")


def assert_column_function(spark, function, data_type, cases):
    inputs, expected = zip(*cases)
    df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
    assert [row[0] for row in df.select(function("value")).collect()] == list(expected)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = [
        ("\u00a0\t a b\u2003\n", "a b"),
        ("\u200ba", "\u200ba"),
        ("\x85", ""),
        (None, None),
    ]
    assert_column_function(spark, text.strip, "string", cases)


def test_matches_label_ignores_case_and_surrounding_whitespace(spark):
    cases = [
        (" iN\u3000", True),
        ("In\n", True),
        ("inside", False),
        ("İn", False),
        (None, None),
    ]
    assert_column_function(
        spark, lambda value: text.matches_label(value, "in"), "string", cases
    )
    cases = [("ДА (1.5)", True), ("да (1x5)", False)]
    assert_column_function(
        spark, lambda value: text.matches_label(value, "Да (1.5)"), "string", cases
    )


def test_words_tokenizes_unicode_text(spark):
    assert_column_function(
        spark,
        text.words,
        "string",
        [("Café, ЁЖ-2 🦔", ["café", "ёж", "2"]), (None, [])],
    )


def test_parse_iso_time_applies_offsets_and_rejects_invalid_timestamps(spark):
    valid_cases = [
        ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("2024-01-01T00:15:00.25+03:00", datetime(2023, 12, 31, 21, 15, 0, 250_000)),
        ("2024-02-29T23:45:00-00:30", datetime(2024, 3, 1, 0, 15)),
    ]
    invalid_inputs = [
        "2023-02-29T00:00:00Z",
        "2024-01-01",
        "2024-01-01T00:00Z",
        "2024-1-1T00:00:00Z",
        "2024-01-01T00:00:00z",
        "2024-01-01T00:00:00+0300",
        "2024-01-01T00:00:00+03:60",
        "0000-01-01T00:00:00Z",
    ]
    assert_column_function(
        spark,
        times.parse_iso_time,
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_parse_day_first_time_accepts_unpadded_fields_and_rejects_invalid_timestamps(
    spark,
):
    valid_cases = [
        ("08-12-2018 09:30", datetime(2018, 12, 8, 9, 30)),
        ("8-2-2024 0:7", datetime(2024, 2, 8, 0, 7)),
    ]
    invalid_inputs = [
        "31-04-2024 10:00",
        "1-13-2024 1:1",
        "01-01-2024 10:60",
        "01-01-2024 10:00:00",
    ]
    cases = valid_cases + [(value, None) for value in invalid_inputs]
    assert_column_function(spark, times.parse_day_first_time, "string", cases)


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 1, 500_000)
    midnight = lit("2024-03-10").cast("timestamp_ntz")
    for function, expected in [
        (times.hour_start, datetime(2024, 3, 10, 2)),
        (times.week_start, date(2024, 3, 4)),
        (times.format_iso_time, "2024-03-10T02:30:01.5Z"),
        (lambda time: times.elapsed(time, midnight, times.MINUTE), -150.025),
    ]:
        assert_column_function(
            spark, function, "timestamp_ntz", [(dst_gap_time, expected), (None, None)]
        )


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.545, 1.015, -2.675, *(step / 200 for step in range(-300, 300))]
    cases = [(value, np.round(value, 2)) for value in values]
    assert_column_function(spark, numbers.round_half_even, "double", cases)


def test_to_hundredths_rounds_half_away_from_zero(spark):
    cases = [
        (0.125, Decimal("0.13")),
        (-1.015, Decimal("-1.02")),
        (NAN, None),
        (-INFINITY, None),
    ]
    assert_column_function(spark, numbers.to_hundredths, "double", cases)


def test_exact_mean_rounds_only_once(spark):
    def mean(col_name):
        return numbers.exact_mean(col(col_name)[0], col(col_name)[1])

    cases = [
        ([1, 200], Decimal("0.01")),
        ([-1, 200], Decimal("-0.01")),
        ([10**12, 2 * 10**14 + 1], Decimal("0.00")),
        ([None, 0], None),
    ]
    assert_column_function(spark, mean, "array<bigint>", cases)


def test_is_finite(spark):
    cases = [(-1e308, True), (NAN, False), (-INFINITY, False), (None, None)]
    assert_column_function(spark, numbers.is_finite, "double", cases)


def test_array_functions_skip_null_elements(spark):
    inputs = [["a", None, "", "a", None], [None], [], None]
    for function, expected in [
        (lists.join_entries, ["a, , a", "", "", None]),
        (lists.join_entries_or_empty, ["a, , a", "", "", ""]),
        (lists.distinct_entries, [["a", ""], [], [], None]),
        (lists.last_entry, ["a", None, None, None]),
    ]:
        assert_column_function(
            spark, function, "array<string>", list(zip(inputs, expected))
        )


def test_split_fields_unquotes_csv_fields_of_any_length(spark):
    cases = [
        ('a, b ,"c,""d""",', ["a", " b ", 'c,"d"', ""]),
        ('"",""""', ["", '"']),
        ('a,"open""', None),
        ('"' + 'x""' * 50_000 + '"', ['x"' * 50_000]),
        (",".join(['"x"'] * 50_000), ["x"] * 50_000),
    ]
    assert_column_function(spark, split_fields, "string", cases)
