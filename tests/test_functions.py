"""Tests for the geospatial, timestamp and text column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from spokewise.functions import geo, text, times
from tests.support import collect_by_key, table


def evaluate(spark, column_fn, data_type, values):
    results_by_index = collect_by_key(
        table(spark, enumerate(values), f"n int, x {data_type}").select(
            "n", column_fn(col("x"))
        )
    )
    return [results_by_index[n] for n in range(len(values))]


def test_haversine_handles_known_null_and_antipodal_coordinates(spark):
    antipodes = (2, 12.0, 30.0, -12.0, -150.0)
    pairs = [
        (0, 40.7, -74.0, 40.71, -74.0),
        (1, 5.0, 5.0, 5.0, 5.0),
        antipodes,
        (3, 1, 1, None, 1),
    ]
    positions_df = table(spark, pairs, "n int, a double, b double, c double, d double")
    distances = collect_by_key(
        positions_df.select("n", geo.haversine_km("a", "b", "c", "d"))
    )
    assert distances == pytest.approx({0: 1.111949, 1: 0, 2: math.pi * 6371, 3: None})
    assert distances == collect_by_key(
        positions_df.select("n", geo.haversine_km("c", "d", "a", "b"))
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, lambda _: geo.is_finite("x"), "double", values) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_epoch_millis_rounds_down_and_ignores_daylight_saving(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2022, 3, 13, 2, 30, 0, 1999),
    ]
    assert evaluate(
        spark, lambda _: times.epoch_millis("x"), "timestamp_ntz", timestamps
    ) == [-1, 1647138600001]


def test_parse_time_requires_valid_date_and_time(spark):
    expected = datetime(2021, 12, 6, 7, 8, 9)
    valid = [
        "2021-12-06 07:08:09",
        "2021-12-6 7:8:9",
        "2021-12-06 07:08:09.750",
        "2021-12-06 07:08:09+02:00",
    ]
    invalid = [
        "2021-11-31 00:00:00",
        "2021-12-06 24:00:00",
        "2021-12-06 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2021-12-06",
        "2021-12-06T07:08:09",
        " 2021-12-06 07:08:09",
        "12/06/2021 07:08",
        "",
        None,
    ]
    assert evaluate(spark, text.parse_time, "string", valid + invalid) == [
        expected
    ] * len(valid) + [None] * len(invalid)


def test_parse_coordinate_accepts_only_finite_decimals(spark):
    invalid = ["NaN", "Infinity", "1e999", "1.5f", "0x1p3", "40,7", ".", ""]
    assert evaluate(
        spark, text.parse_coordinate, "string", ["-.5", "4e1", *invalid]
    ) == [-0.5, 40.0] + [None] * len(invalid)


def test_parse_id_accepts_only_64_bit_integers(spark):
    invalid = [str(2**63), "1.0", " 1", "1\n", "١", ""]
    assert evaluate(
        spark, text.parse_id, "string", [str(-(2**63)), "007", *invalid]
    ) == [-(2**63), 7] + [None] * len(invalid)


def test_string_key_wraps_on_overflow_and_hashes_surrogate_pairs(spark):
    wrapped_hash = sum(ord("z") * 31**power for power in range(20)) % 2**32
    keys = evaluate(
        spark, text.string_key, "string", ["JC013", "Aa", "BB", "", "🚲", "z" * 20]
    )
    assert keys == [70384249, 2112, 2112, 0, 0xD83D * 31 + 0xDEB2, wrapped_hash]


def test_two_decimals_rounds_half_up(spark):
    assert evaluate(spark, text.two_decimals, "double", [0.0, 0.4, 1234.125]) == [
        "0.00",
        "0.40",
        "1234.13",
    ]
