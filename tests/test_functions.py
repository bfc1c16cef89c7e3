import struct
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milepost.functions.cities import city_bucket, city_hash, plain_name
from milepost.functions.dates import utc_day, utc_month
from milepost.functions.distances import format_distance, parse_distance
from tests import brute_force
from tests.conftest import settings
from tests.samples import frame

FAST_HYPOTHESIS_SETTINGS = hypothesis_settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values, data_type):
    return [
        row[0]
        for row in frame(spark, [(v,) for v in values], f"v {data_type}")
        .select(column_fn(col("v")))
        .collect()
    ]


def test_known_hashes_and_buckets(spark):
    expected = {
        "": (0, 0),
        "A": (65, 1),
        "BOS": (65958, 6),
        "San Francisco": (1540367136, 0),
        "Los Angeles": (-425347233, 1),
        "Zürich": (-1482116162, 2),
        "\U0001f600": (1772899, 3),
        "polygenelubricants": (-(2**31), 0),
    }
    actual = apply(
        spark,
        lambda name: F.struct(city_hash(name), city_bucket(name, 8)),
        expected,
        "string",
    )
    assert [tuple(pair) for pair in actual] == list(expected.values())
    assert apply(
        spark, lambda name: city_bucket(name, 10), ["polygenelubricants"], "string"
    ) == [8]


@FAST_HYPOTHESIS_SETTINGS
@given(names=st.lists(st.text(max_size=40), min_size=20, max_size=40))
def test_city_hash_matches_reference_implementation(spark, names):
    assert apply(spark, city_hash, names, "string") == [
        brute_force.name_hash(name) for name in names
    ]


@pytest.mark.parametrize("count", [0, -8])
def test_rejects_bucket_count_below_one(spark, count):
    with pytest.raises(ValueError, match="at least 1"):
        city_bucket(lit("A"), count)


def test_parse_distance_handles_valid_and_invalid_numbers(spark):
    valid_cases = {
        " 5 ": 5,
        "+5": 5,
        "-1": -1,
        "1e3": 1000,
        "5d": 5,
        "5F": 5,
        "0x1p3": 8,
        ".5": 0.5,
        "5.": 5,
        "\t5": 5,
    }
    invalid_cases = [
        "",
        "1_5",
        "5 mi",
        '"5"',
        "NaN",
        "nan",
        "Infinity",
        "-inf",
        "1e999",
        "0x10",
        "n/a",
        "５",
        None,
    ]
    assert apply(spark, parse_distance, [*valid_cases, *invalid_cases], "string") == [
        *valid_cases.values(),
        *[None] * len(invalid_cases),
    ]


def test_format_distance_for_known_values(spark):
    expected = {
        5.0: "5.0",
        -12.25: "-12.25",
        0.0: "0.0",
        0.001: "0.001",
        9999999.0: "9999999.0",
        1e7: "1.0E7",
        2.5e-4: "2.5E-4",
        0.1 + 0.2: "0.30000000000000004",
        1e23: "1.0E23",
        -2e23: "-2.0E23",
        2.82879384806159e17: "2.82879384806159E17",
    }
    assert apply(spark, format_distance, expected, "double") == list(expected.values())


@FAST_HYPOTHESIS_SETTINGS
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=50,
    )
)
def test_format_distance_round_trips_with_fewest_digits(spark, values):
    def count_significant_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    for value, text in zip(values, apply(spark, format_distance, values, "double")):
        assert struct.pack("d", float(text)) == struct.pack("d", value)
        assert count_significant_digits(text) == count_significant_digits(repr(value))


def test_normalizes_city_names(spark):
    names = ['  "Zürich" ', "ZÜRICH", "\tA", "ΟΔΟΣ", ""]
    assert apply(spark, plain_name, names, "string") == [
        "zürich",
        "zürich",
        "\ta",
        "οδος",
        "",
    ]


def test_utc_day_and_month_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999999),
        datetime(2025, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    timestamps = [ts.replace(tzinfo=timezone.utc) for ts in timestamps]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert apply(spark, utc_day, timestamps, "timestamp") == [
            ts.date() for ts in timestamps
        ]
        assert apply(spark, utc_month, timestamps, "timestamp") == [
            date(2025, 1, 1),
            date(2025, 2, 1),
            date(1969, 12, 1),
        ]
