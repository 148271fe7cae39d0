"""Boundary and edge case tests for column functions."""

import re
from datetime import datetime
from decimal import Decimal
from itertools import combinations, product

from hypothesis import example, given, settings, strategies
from pyspark.sql.functions import col, lit

from tests.support import INF, NAN
from wakeline.functions.gear import class_code, gear_label
from wakeline.functions.numbers import finite, argmax_with_tolerance, whole_part
from wakeline.functions.positions import position_key
from wakeline.functions.speeds import is_plausible, speed_band
from wakeline.functions.times import (
    is_daytime,
    parse_report_time,
    time_bucket_index,
    slot_start,
)
from wakeline.sources.tables import create_small_dataframe


def evaluate_column_function(spark, function, values, data_type="double"):
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


def test_non_finite_values_become_null(spark):
    assert (
        str(evaluate_column_function(spark, finite, [1.5, -0.0, NAN, INF, -INF, None]))
        == "[1.5, 0.0, None, None, None, None]"
    )


def test_whole_part_truncates_toward_zero_and_returns_null_on_overflow(spark):
    assert evaluate_column_function(
        spark, whole_part, [1.9, -1.9, -(2.0**63), 2.0**63, -1e19]
    ) == [1, -1, -(2**63), None, None]


def test_speed_limit_is_exclusive(spark):
    speeds = [-1.0, 0.0, 12.99, 13.0, NAN, -INF, None]
    assert evaluate_column_function(spark, is_plausible, speeds) == [
        True,
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_speed_band_upper_bounds_are_inclusive(spark):
    speeds = [0.0, 1.0, 1.5, 2.0, 6.0, 8.0, 12.0, 15.0, 15.1, NAN, -1.0]
    assert evaluate_column_function(spark, speed_band, speeds) == [
        None,
        0,
        1,
        1,
        2,
        3,
        4,
        4,
        None,
        None,
        None,
    ]


def test_label_encoding_requires_exact_match_and_round_trips(spark):
    labels = ["拖网", "围网", "刺网", "拖网 ", "圍網", "", None]
    assert evaluate_column_function(spark, class_code, labels, "string") == [
        0,
        1,
        2,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, gear_label, [0, 1, 2, None], "int") == [
        *labels[:3],
        None,
    ]


def test_argmax_breaks_ties_by_lowest_index(spark):
    scores = [[0.4, 0.4, 0.2], [0.1, 0.5, 0.5], [0.3, 0.3 + 1e-13, 0.0]]
    for tolerance, expected in ((0.0, [0, 1, 1]), (1e-12, [0, 1, 0])):
        argmax = argmax_with_tolerance(
            [col("value")[code] for code in range(3)], tolerance
        )
        assert (
            evaluate_column_function(
                spark, lambda _, argmax=argmax: argmax, scores, "array<double>"
            )
            == expected
        )


def test_daytime_includes_entire_last_hour(spark):
    times = [
        datetime(2000, 3, 1, *hms)
        for hms in ((4, 59, 59), (5, 0, 0), (19, 59, 59), (20, 0, 0))
    ]
    assert evaluate_column_function(spark, is_daytime, times, "timestamp_ntz") == [
        False,
        True,
        True,
        False,
    ]


def test_time_buckets_align_to_midnight_in_any_year(spark):
    times = [
        datetime(2024, 3, 10, 2, 19, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    bucket_starts = evaluate_column_function(
        spark,
        lambda ts: slot_start(time_bucket_index(ts, 600), 600),
        times,
        "timestamp_ntz",
    )
    assert bucket_starts == [
        datetime(2024, 3, 10, 2, 10),
        datetime(1969, 12, 31, 23, 50),
    ]


def test_parse_report_time_matches_strict_reference_parser(spark):
    def parse_strict(text):
        match = re.fullmatch(r"(\d\d)(\d\d) (\d\d):(\d\d):(\d\d)", text or "", re.ASCII)
        try:
            return match and datetime(2000, *map(int, match.groups()))
        except ValueError:
            return None

    # Mutate a valid timestamp by replacing, deleting or expanding the characters at every pair of positions.
    valid = "0229 12:30:45"
    replacements = (
        "",
        " ",
        "T",
        "Z",
        ":",
        "-",
        "+",
        ".",
        "0",
        "6",
        "11",
        "\n",
        "：",
        "٣",
    )
    texts = [
        valid[:i] + a + valid[i + 1 : j] + b + valid[j + 1 :]
        for i, j in combinations(range(len(valid) + 1), 2)
        for a, b in product(replacements, repeat=2)
    ]
    texts += [
        valid,
        None,
        "",
        "0230 00:00:00",
        "0402 00:30:00",
        "1231 23:59:59",
        "0101 24:00:00",
        "0101 23:59:60",
    ]
    assert evaluate_column_function(
        spark, lambda _: parse_report_time("value"), texts, "string"
    ) == [parse_strict(text) for text in texts]


def test_leap_day_parses_to_null_in_non_leap_year(spark):
    assert evaluate_column_function(
        spark, lambda _: parse_report_time("value", 2023), ["0229 00:00:00"], "string"
    ) == [None]


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.floats(allow_nan=False, allow_infinity=False), min_size=50
    )
)
@example([6100000.0, 5200000.25, -0.0, 1e7, 1e10, 2e23, 0.002, 1e-7, 5e-324, 0.1 + 0.2])
def test_position_keys_use_shortest_decimal_without_exponent(spark, values):
    texts = [format(Decimal(repr(value + 0.0)), "f") for value in values]
    expected = [f"{text if '.' in text else text + '.0'}_1.5" for text in texts]
    assert (
        evaluate_column_function(spark, lambda x: position_key(x, lit(1.5)), values)
        == expected
    )
