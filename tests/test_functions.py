"""Tests for array expressions, numeric checks, fingerprints and checksums."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seqloom.functions import arrays
from seqloom.functions.checksum import crc32c, masked_crc32c
from seqloom.functions.day_sets import collect_day_set, days_in
from seqloom.functions.fingerprint import fingerprint64, register_fingerprint
from seqloom.functions.numeric import all_finite, is_finite, has_no_nulls
from seqloom.session import create_small_dataframe
from tests.wire import plain_masked_crc32c

X, NAN, INF = "x", math.nan, math.inf


def evaluate(spark, expression, values, sql_type):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"{X} {sql_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def test_time_deltas_start_at_zero(spark):
    days = [date(2016, 2, 28), date(2016, 2, 28), date(2016, 3, 1)]
    deltas = evaluate(
        spark, arrays.time_deltas(col(X)), [days, days[:1], []], "array<date>"
    )
    assert deltas == [[0, 0, 2], [0], []]


def test_seconds_between_keeps_fractions_and_ignores_daylight_saving(spark):
    timestamps = [datetime(2024, 4, 7, 1), datetime(2024, 4, 7, 4, 0, 0, 250)]
    seconds = arrays.time_deltas(col(X), arrays.seconds_between)
    assert evaluate(spark, seconds, [timestamps], "array<timestamp_ntz>") == [
        [0, 10_800.00025]
    ]


def test_arrays_round_trip_through_sparse_format(spark):
    inputs = [[], [-1], [5], [-1, 0, -1, -1, 7, -1], [3, 2, 1]]
    sentinel = lit(-1)
    indices = arrays.non_missing_indices(col(X), sentinel)
    values = arrays.non_missing_values(col(X), sentinel)
    assert evaluate(spark, indices, inputs, "array<int>") == [
        [],
        [],
        [0],
        [1, 4],
        [0, 1, 2],
    ]
    dense = arrays.to_dense(indices, values, F.size(X), sentinel)
    assert evaluate(spark, dense, inputs, "array<int>") == inputs


def test_to_rows_reshapes_flat_array(spark):
    rows = evaluate(
        spark, arrays.to_rows(col(X), lit(2)), [[1, 2, 3, 4], []], "array<int>"
    )
    assert rows == [[[1, 2], [3, 4]], [[], []]]


@pytest.mark.parametrize("first", [date(1968, 1, 1), date(2016, 1, 1)], ids=str)
def test_day_set_distinguishes_all_days_of_leap_year(spark, first):
    days = [
        first + timedelta(n)
        for n in [0, 365, *random.Random(2).choices(range(366), k=250)]
    ]
    day_set_df = create_small_dataframe(spark, zip([*days, None]), f"{X} date").agg(
        collect_day_set(X).alias(X)
    )
    (epoch_days,) = day_set_df.select(
        days_in(col(X), lit(min(days)), lit(max(days)))
    ).first()
    assert [date(1970, 1, 1) + timedelta(day) for day in epoch_days] == sorted(
        set(days)
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    results = evaluate(
        spark, is_finite(X), [0.0, -1e308, NAN, INF, -INF, None], "double"
    )
    assert results == [True, True, False, False, False, None]


def test_all_finite_checks_arrays_and_never_returns_null(spark):
    valid = [[], [0.0], [1.0, 1.0], [1e300, -0.0]]
    invalid = [
        None,
        [None],
        [1.0, None],
        [None, 1.0],
        [NAN],
        [1.0, NAN],
        [2.0, -INF],
        [INF, 2.0],
    ]
    results = evaluate(spark, all_finite(col(X)), valid + invalid, "array<double>")
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_nulls_are_detected_in_string_arrays(spark):
    inputs = [["", "a"], ["a", None, "a"]]
    assert evaluate(spark, has_no_nulls(col(X)), inputs, "array<string>") == [
        True,
        False,
    ]


def test_fingerprint_matches_published_values(spark):
    test_vectors = {
        "3true": -4880158226897771312,
        "1footrue": -1541654101129638711,
        "2applefalse": 2794438866806483259,
        None: None,
    }
    assert evaluate(spark, fingerprint64(X), test_vectors, "string") == list(
        test_vectors.values()
    )


def test_fingerprint_matches_guava_across_input_lengths(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcXYZ09 ", k=length)) for length in range(200)]
    texts += ["".join(rng.choices("aå漢\0", k=length)) for length in range(1, 60)]
    guava = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    expected = [guava.hashBytes(text.encode()).asLong() for text in texts]
    assert evaluate(spark, fingerprint64(X), texts, "string") == expected


def test_fingerprint_is_available_to_sql(spark):
    register_fingerprint(spark)
    assert (
        spark.sql("SELECT FARM_FINGERPRINT('BBB00000001')").first()[0]
        == 1608231535721696065
    )


def test_crc32c_matches_published_check_value():
    digits = np.frombuffer(b"123456789", np.uint8)
    assert crc32c(digits, np.array([0]), np.array([9])).tolist() == [0xE3069283]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=300), min_size=1, max_size=6))
def test_vectorized_checksums_match_bitwise_reference(payloads):
    lengths = np.array([len(payload) for payload in payloads])
    content = np.frombuffer(b"".join(payloads), np.uint8)
    checksums = masked_crc32c(content, lengths.cumsum() - lengths, lengths)
    assert checksums.tolist() == [plain_masked_crc32c(payload) for payload in payloads]


def test_checksums_of_long_empty_and_overlapping_slices():
    content = np.random.default_rng(0).integers(0, 256, 600_001, np.uint8)
    starts = np.array([1, 600_001, 0, 7, 7])
    lengths = np.array([600_000, 0, 128, 129, 1024])
    slices = [
        content[start : start + size].tobytes()
        for start, size in zip(starts, lengths, strict=True)
    ]
    assert masked_crc32c(content, starts, lengths).tolist() == [
        *map(plain_masked_crc32c, slices)
    ]
    assert masked_crc32c(content, starts[:0], lengths[:0]).tolist() == []
