"""Test column expressions on edge-case values. All malformed text is synthetic test data."""

import datetime
import itertools
import math
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import (
    arrays,
    dates,
    distributions,
    draws,
    lookups,
    numbers,
    text,
)
from tallyloom.functions.columns import to_column, is_finite

date, moment = datetime.date, datetime.datetime


@pytest.fixture
def evaluate(table):
    """Evaluate an expression over a column ``x`` with the given values."""
    return lambda expression, dtype, values: [
        row[0]
        for row in table(f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_to_column_escapes_special_characters(table):
    df = table("a int", [(1,)]).toDF("sum(valor).€ `net`")
    assert df.select(to_column("sum(valor).€ `net`") + 1).first()[0] == 2


def test_is_finite(evaluate):
    assert evaluate(
        is_finite("x"), "double", [1.0, math.nan, math.inf, -math.inf, None]
    ) == [True, *[False] * 3, None]


def test_clean_whitespace_matches_three_step_reference(evaluate):
    values = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("a- \n 𝒵", repeat=size)
    ]
    expected = [
        re.sub(r"\s*-\s*", "-", re.sub(r"\s{2,}", " ", value.strip()))
        for value in values
    ]
    assert evaluate(text.clean_whitespace("x"), "string", values) == expected
    expected_flags = [
        value != value.strip() or bool(re.search(r"\s\s", value)) for value in values
    ]
    assert evaluate(text.has_extra_whitespace("x"), "string", values) == expected_flags


@pytest.mark.parametrize(
    ("anchor", "expected"),
    {
        "whole": "10000",
        "prefix": "11010",
        "suffix": "10100",
        "anywhere": "11110",
    }.items(),
)
def test_regex_validate_respects_anchor_mode(evaluate, anchor, expected):
    texts = ["abbb", "abbb222", "aabbb", "abbb\n", None]
    actual = evaluate(text.regex_validate("x", "ab{3}|z", anchor), "string", texts)
    assert actual == [flag == "1" for flag in expected]


def test_regex_extract_returns_null_without_match(evaluate):
    digits = text.regex_extract("x", "0+([1-9][0-9]*)", 1, "whole")
    assert evaluate(digits, "string", ["00123", "011", "100", "000"]) == [
        "123",
        "11",
        None,
        None,
    ]


def test_concat_label_and_normalize_text(evaluate):
    assert evaluate(
        text.concat_label([F.lit(7), "x"], " - "), "string", ["a", None]
    ) == ["7 - a", None]
    assert evaluate(
        text.normalize_text("x", replace={"_": " "}), "string", ["NÃO_Sim"]
    ) == ["não sim"]


def test_numeric_parsing_accepts_only_plain_decimals(evaluate):
    values = [
        " -3.9 ",
        "0007",
        "1e2",
        "+5",
        "5.",
        ".5",
        "12,5",
        "١٢",
        "18\n",
        "NaN",
        "",
        None,
    ]
    assert evaluate(numbers.parse_decimal("x"), "string", values) == [
        -3.9,
        7.0,
        *[None] * 10,
    ]
    assert evaluate(numbers.coerce_int("x"), "string", values) == [-3, 7, *[0] * 10]
    assert evaluate(numbers.coerce_int("x"), "string", ["9007199254740993.7"]) == [
        9007199254740993
    ]


def test_parse_money(evaluate):
    values = ["1 234,50 €", " € -0,5", "1 000", "1.234,50 €", "- €"]
    assert evaluate(numbers.parse_money("x"), "string", values) == [
        1234.5,
        -0.5,
        1000.0,
        None,
        None,
    ]


def test_rounding_modes(evaluate):
    expected = {"half_up": [3.0, -3.0], "half_even": [2.0, -2.0], "floor": [2.0, -3.0]}
    assert {
        mode: evaluate(numbers.round_to("x", 0, mode), "double", [2.5, -2.5])
        for mode in expected
    } == expected


def test_bucketize_has_no_gaps_at_boundaries(evaluate):
    values = [4.9, 5.0, 7.0, 9.0, math.nan, None]
    assert evaluate(numbers.bucketize("x", [5, 7], "abc"), "double", values) == [
        *"abcc",
        None,
        None,
    ]
    assert evaluate(
        numbers.bucketize("x", [5, 7], "abc", closed="right"), "double", values
    ) == [*"aabc", None, None]
    with pytest.raises(ValueError):
        numbers.bucketize("x", [7, 5], "abc")


def test_date_parsing_is_strict(evaluate):
    values = [
        "01/01/69",
        "31/12/68",
        "29/02/00",
        "31/04/23",
        "1/2/23",
        "2023-01-05",
        "2023-1-5",
        "0000-01-01",
    ]
    expected = [
        date(1969, 1, 1),
        date(2068, 12, 31),
        date(2000, 2, 29),
        None,
        None,
        date(2023, 1, 5),
        None,
        None,
    ]
    assert (
        evaluate(dates.parse_date("x", ["dd/MM/yy", "yyyy-MM-dd"]), "string", values)
        == expected
    )


def test_naive_timestamps_ignore_daylight_saving(evaluate):
    dst_gap_time = moment(2019, 3, 10, 2, 30, 0, 500_000)
    assert evaluate(
        dates.parse_datetime("x", ["d/M/yyyy"]),
        "string",
        ["10/3/2019 02:30:00.5", "10/3/2019", "x"],
    ) == [
        dst_gap_time,
        moment(2019, 3, 10),
        None,
    ]
    since_midnight = dates.duration(
        F.lit("2019-03-10").cast("timestamp_ntz"), "x", "second"
    )
    assert evaluate(since_midnight, "timestamp_ntz", [dst_gap_time]) == [9000.5]
    assert evaluate(dates.hour_floor("x"), "timestamp_ntz", [dst_gap_time]) == [
        moment(2019, 3, 10, 2)
    ]
    opening_time = F.lit("2000-01-01 09:00:59").cast("timestamp_ntz")
    assert evaluate(
        dates.schedule_label(opening_time, "x"), "timestamp_ntz", [dst_gap_time]
    ) == ["09:00 - 02:30"]
    assert evaluate(
        dates.opening_hours(opening_time, "x"), "timestamp_ntz", [dst_gap_time]
    ) == [17.5]


def test_calendar_arithmetic(evaluate):
    serial_date = dates.date_from_serial("x", date(1900, 1, 1))
    assert evaluate(serial_date, "bigint", [44590, 2**40, None]) == [
        date(2022, 1, 31),
        None,
        None,
    ]
    age = dates.age_years("x", F.lit(None), as_of=date(2020, 4, 5))
    assert evaluate(
        age, "date", [date(1990, 4, 6), date(2020, 5, 1), date(2022, 1, 1)]
    ) == [29, 0, -2]
    parts = F.array(
        *[
            dates.date_part("x", part).cast("string")
            for part in ("iso_year", "iso_week", "weekday_name")
        ]
    )
    assert evaluate(parts, "date", [date(2022, 1, 1)]) == [["2021", "52", "Saturday"]]


def test_lookups(evaluate):
    values = ["a", "b", None]
    assert evaluate(
        lookups.recode("x", {"a": "b", "b": None}), "string", [*values, "c"]
    ) == ["b", None, None, "c"]
    assert evaluate(lookups.recode("x", {}), "string", values) == values
    assert evaluate(lookups.map_strict("x", {"a": 1}), "string", values) == [
        1,
        None,
        None,
    ]
    assert evaluate(lookups.ordinal_encode("x", ["b", "a"]), "string", values) == [
        1,
        0,
        None,
    ]


def test_arrays(evaluate):
    rows = [[1.0, None, 3.0], [0.0, 0.0, 0.0]]
    assert evaluate(arrays.row_proportions("x"), "array<double>", rows) == [
        [0.25, None, 0.75],
        [None] * 3,
    ]
    assert evaluate(arrays.bucketize_array("x", [2], "lh"), "array<double>", rows) == [
        ["l", None, "h"],
        ["l"] * 3,
    ]
    assert evaluate(
        arrays.at_least_n("x", lambda value: value < 2, 2), "array<double>", rows
    ) == [False, True]


def test_seeded_randint_streams_are_uniform_and_independent(spark):
    samples = spark.range(20_000).select(
        *[draws.seeded_randint(4, ["id"], stream=name).alias(name) for name in "ab"]
    )
    counts = {
        (row.a, row.b): row["count"]
        for row in samples.groupBy("a", "b").count().collect()
    }
    assert set(counts) == set(itertools.product([1, 2, 3, 4], repeat=2))
    assert all(1100 < count < 1400 for count in counts.values())


def test_tail_probabilities_match_published_critical_values(evaluate):
    cases = [
        (distributions.normal_tail("x"), 1.6448536269514722),
        (distributions.t_tail("x", F.lit(10)), 1.8124611228107335),
        (distributions.t_tail("x", F.lit(10**12)), 1.6448536269514722),
        (distributions.f_tail("x", F.lit(3), F.lit(20)), 3.0983912121407795),
        (distributions.chi_square_tail("x", F.lit(1)), 3.841458820694124),
        (distributions.chi_square_tail("x", F.lit(100)), 124.34211340400407),
    ]
    for tail_probability, critical_value in cases:
        assert evaluate(tail_probability, "double", [critical_value, None]) == [
            pytest.approx(0.05, rel=1e-5),
            None,
        ]


def test_tail_probabilities_match_closed_forms(evaluate):
    values = [0.0, 0.3, 1.0, 4.0, 50.0]
    cauchy = [0.5 - math.atan(-value) / math.pi for value in values]
    assert evaluate(
        distributions.t_tail(-F.col("x"), F.lit(1)), "double", values
    ) == pytest.approx(cauchy, rel=1e-12)
    fisher = [(1 + 2 * value / 7) ** -3.5 for value in values]
    assert evaluate(
        distributions.f_tail("x", F.lit(2), F.lit(7)), "double", values
    ) == pytest.approx(fisher, rel=1e-12)
    large = [19_500.0, 20_000.0, 20_002.0, 20_900.0]
    poisson = [
        sum(
            math.exp(n * math.log(x / 2) - x / 2 - math.lgamma(n + 1))
            for n in range(10_000)
        )
        for x in large
    ]
    assert evaluate(
        distributions.chi_square_tail("x", F.lit(20_000)), "double", [0.0, *large]
    ) == pytest.approx([1.0, *poisson], rel=1e-8)


def test_normal_quantile(evaluate):
    probabilities = [1e-12, 0.001, 0.02425, 0.3, 0.5, 0.9, 0.999999]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate(
        distributions.normal_quantile("x"), "double", probabilities
    ) == pytest.approx(expected, rel=2e-9)
