"""Tests for column functions against hand-computed expected values."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.functions.arrow import to_list_array, to_matrix
from tallyfold.functions.draws import (
    sample_distinct_indexes,
    xxhash64_longs,
    random_index,
    uniform,
)
from tallyfold.functions.numeric import (
    floor_div,
    percent,
    round_half_away,
    softplus,
    rounded_percent,
)
from tallyfold.functions.prices import dip_pct, is_dip
from tallyfold.functions.text import (
    split_last_parts,
    parse_count,
    recode,
    to_signed_label,
    split_at_first,
)
from tallyfold.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    format_iso_minute,
)
from tallyfold.functions.vectors import is_finite_vector
from tallyfold.results import create_df_from_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each `(*inputs, expected)` case."""

    def assert_expression(expression, schema: str, *cases: tuple) -> None:
        input_df = create_df_from_rows(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in input_df.select(expression).collect()] == [
            case[-1] for case in cases
        ]

    return assert_expression


def test_parse_count_accepts_only_plain_formats(check):
    valid_cases = [
        ("12", 12),
        ("  -3 ", -3),
        ("12.0", 12),
        ("007", 7),
        ("999999999", 999_999_999),
    ]
    invalid_inputs = [
        "",
        "1,250",
        "12*",
        "+4",
        "1.00",
        "1e3",
        "7\n",
        "\t7",
        "١٢",
        "1234567890",
        "- 3",
        None,
    ]
    check(
        parse_count("text", 9),
        "text string",
        *valid_cases,
        *((text, None) for text in invalid_inputs),
    )
    check(
        parse_count("text", 12),
        "text string",
        ("999999999999.0", 999_999_999_999),
        ("1" * 13, None),
    )


def test_round_half_away_uses_binary_float_value(check):
    cases = (1.005, 1.0), (0.125, 0.13), (-0.125, -0.13), (1e30, 1e30), (None, None)
    check(round_half_away(F.col("v"), 2), "v double", *cases)


def test_percentages(check):
    check(
        percent("a", "b", 2),
        "a int, b double",
        (1234, 10_000, 12.34),
        (1, 0, None),
        (None, 1, None),
    )
    cases = [
        (1234, 10_000, 12),
        (125, 1000, 13),
        (-125, 1000, -13),
        (125, -1000, -13),
        (1, 0, None),
    ]
    cases.append((5 * 10**15 - 1, 10**18 - 199, 0))
    decimal_cases = [
        (Decimal(part), Decimal(total), expected) for part, total, expected in cases
    ]
    check(rounded_percent("a", "b"), "a decimal(18,0), b decimal(18,0)", *decimal_cases)


def test_floor_div_is_exact_and_rounds_down(check):
    check(
        floor_div("v", 10),
        "v bigint",
        (19, 1),
        (-1, -1),
        (-10, -1),
        (2**62 + 7, (2**62 + 7) // 10),
    )


def test_softplus_stays_finite(check):
    check(softplus(F.col("v")), "v double", (0, math.log(2)), (800, 800), (-800, 0))


def test_recode_does_not_chain_replacements(check):
    cases = ("Y", "Yes"), ("Yes", "No"), ("y", "y"), (None, None)
    check(recode("v", {"Y": "Yes", "Yes": "No"}), "v string", *cases)


def test_signed_labels(check):
    check(
        to_signed_label("v", "g"),
        "v string",
        ("g", 1),
        ("g ", -1),
        ("G", -1),
        (None, None),
    )


def test_split_at_first_comma(check):
    cases = (
        ("1 MAIN ST, A, B", ["1 MAIN ST", " A, B"]),
        ("1 MAIN", ["1 MAIN", None]),
        (",", ["", ""]),
    )
    check(F.array(*split_at_first("v", ",")), "v string", *cases, (None, [None, None]))


def test_split_last_parts_is_right_aligned(check):
    check(
        F.array(*split_last_parts("v", 3, "[,.]", 4)),
        "v string",
        ("1 ST. JOHN RD, CITY, TN", [" JOHN RD", " CITY", " TN"]),
        ("CITY, TN", [None, "CITY", " TN"]),
        ("a,,c,", [None, "c", None]),
        ("a,b,c,d,e", [None, None, None]),
    )


def test_dip_threshold_is_exclusive(check):
    cases = (
        (100, 90, False),
        (100, 89, True),
        (0, 0, False),
        (None, None, False),
        (math.inf, math.inf, False),
    )
    check(is_dip(dip_pct("peak", "bottom")), "peak double, bottom double", *cases)


@pytest.mark.usefixtures("daylight_saving_zone")
def test_timestamp_functions_ignore_session_timezone(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    check(format_iso_minute("t"), "t timestamp_ntz", (dst_gap_ts, "2024-03-10T02:30"))
    check(to_epoch_micros("t"), "t timestamp_ntz", (dst_gap_ts, 1_710_037_859_999_999))
    check(from_epoch_micros("t"), "t bigint", (1_710_037_859_999_999, dst_gap_ts))


def test_is_finite_vector_requires_expected_length_and_finite_values(check):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [None, None],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    check(
        is_finite_vector("v", 2),
        "v array<double>",
        ([1.0, -2.0], True),
        *((v, False) for v in invalid),
    )


def test_random_values_are_uniform_independent_and_partition_invariant(spark):
    def collect_samples(num_partitions: int) -> np.ndarray:
        random_cols = (
            uniform(1, "a", "id"),
            uniform(1, "b", "id"),
            uniform(2, "a", "id"),
            random_index(4, 1, "c", "id"),
        )
        return np.array(
            spark.range(0, 20_000, 1, num_partitions).select(*random_cols).collect()
        )

    samples = collect_samples(1)
    assert (samples == collect_samples(7)).all()
    assert samples.mean(axis=0) == pytest.approx([0.5, 0.5, 0.5, 1.5], rel=0.02)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(4), abs=0.03)


@given(st.integers(-(2**63), 2**63 - 1), st.integers(1, 40), st.integers(0, 10**12))
def test_sampled_indexes_are_distinct_and_in_range(seed, count, num_unsampled):
    (indexes,) = sample_distinct_indexes(np.array([seed]), count + num_unsampled, count)
    assert (
        len(set(indexes)) == count
        and 0 <= indexes.min()
        and indexes.max() < count + num_unsampled
    )


def test_index_subsets_are_equally_likely():
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    counts = Counter(map(frozenset, sample_distinct_indexes(seeds, 5, 3).tolist()))
    assert list(counts.values()) == pytest.approx([5_000] * 10, rel=0.06)


def test_arrays_round_trip_through_arrow():
    tensor = np.arange(24.0).reshape(4, 3, 2)
    assert to_list_array(tensor).to_pylist() == tensor.tolist()
    assert (to_matrix(to_list_array(tensor[:, :, 0])[1:3]) == tensor[1:3, :, 0]).all()


def test_xxhash64_longs_matches_spark_xxhash64(spark):
    values = [0, 1, -1, 2**63 - 1, -(2**63)]
    hashes = (
        F.xxhash64(F.lit(7).cast("bigint"), F.lit(value).cast("bigint"))
        for value in values
    )
    assert (
        list(spark.range(1).select(*hashes).first())
        == xxhash64_longs(7, values).tolist()
    )
