"""Test the parsing, date and aggregate column expressions."""

import csv
import itertools
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from heatrank.functions import aggregates, dates, parsing
from tests.support import assert_same_rows, frame, collect_sorted_rows

CONVERSIONS = [
    (
        parsing.plain_decimal,
        {"12": 12.0, "-0.50": -0.5, "007": 7.0},
        ["NaN", "1e3", "+1", "1.", ".5", "1,5", " 1", "1\n", "1 ", "٣", "--", ""],
    ),
    (
        parsing.plain_integer,
        {"-9223372036854775808": -(2**63), "007": 7},
        ["9223372036854775808", "1.0", "+1"],
    ),
    (parsing.from_tenths, {"-35": -3.5}, ["abc"]),
    (
        parsing.compact_date,
        {"20200229": date(2020, 2, 29), "00010101": date(1, 1, 1)},
        [
            "20210229",
            "20201301",
            "2020011",
            "202001011",
            "2020-1-1",
            "00000101",
            "20200100",
        ],
    ),
    (
        parsing.iso_date,
        {"2021-03-31": date(2021, 3, 31)},
        ["2021-3-31", "2021-03-31 ", "2021-03-31T00", "2021-02-30", "20210331", "2021"],
    ),
    (
        parsing.minute_of_day,
        {"0000": 0, "0759": 479, "2400": 1440},
        ["2401", "0060", "700", "-100", "07:00"],
    ),
]


@pytest.mark.parametrize(("convert", "good", "bad"), CONVERSIONS)
def test_converters_are_strict(spark, convert, good, bad):
    expected = {**good, **dict.fromkeys([*bad, None])}
    df = frame(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(df.select("text", convert(col("text"))))) == expected
    )


@pytest.mark.parametrize("delimiter", ["\t", ",", "|", "^"])
def test_quoted_field_splitting_matches_csv_reader(spark, delimiter):
    fields = [
        "",
        "a",
        '"b"',
        f'"c{delimiter}d"',
        '"e ""f"""',
        '""',
        'g"h',
        f'"{"x" * 20_000}"',
    ]
    lines = [delimiter.join(pair) for pair in itertools.product(fields, repeat=2)]
    df = frame(spark, "line string", [(line,) for line in lines])
    result = df.select(
        "line", parsing.split_fields(col("line"), delimiter, quoted=True)
    )
    assert_same_rows(
        result, zip(lines, csv.reader(lines, delimiter=delimiter), strict=True)
    )


@pytest.mark.parametrize(
    "value",
    ["2021-02-30", "20210331", "2021-03-31' --", "", None, datetime(2021, 3, 31)],
)
def test_as_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        dates.as_date(value)


def test_year_before_handles_leap_day():
    assert dates.year_before(date(2020, 2, 29)) == date(2019, 2, 28)


def test_trailing_year_expiry_handles_leap_days(spark):
    calendar = [date(2019, 1, 1) + timedelta(offset) for offset in range(1300)]
    days = calendar[:900]
    expected = [
        (day, next(d for d in calendar if dates.year_before(d) > day)) for day in days
    ]
    df = frame(spark, "day date", [(day,) for day in days])
    assert_same_rows(df.select("day", dates.trailing_year_expiry(col("day"))), expected)


def test_median_at_least_matches_exact_median(spark):
    choices = [None, 0, 29, 30, 31, 61]
    groups_by_size = (
        itertools.combinations_with_replacement(choices, size) for size in range(1, 5)
    )
    groups = list(itertools.chain(*groups_by_size))
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    non_null_groups = (
        [value for value in group if value is not None] for group in groups
    )
    expected = list(
        enumerate(statistics.median(v) >= 30 if v else None for v in non_null_groups)
    )

    df = frame(spark, "number int, value int", rows)
    assert_same_rows(
        df.groupBy("number").agg(aggregates.median_at_least(lit(30))), expected
    )
    grouped_counts = df.groupBy("number", "value").count().groupBy("number")
    assert_same_rows(
        grouped_counts.agg(aggregates.median_at_least(lit(30), col("count"))), expected
    )


def test_latest_integer_keeps_extreme_values_and_later_nulls(spark):
    early, late = date(1901, 1, 1), date(1950, 1, 1)
    rows = [
        *[("least", early, 5), ("least", late, -(2**31)), ("least", late, None)],
        *[("greatest", date.max, 2**31 - 1), ("greatest", date.max, 0)],
        *[("null", early, 2**31 - 1), ("null", early + timedelta(1), None)],
    ]
    grouped = frame(spark, "key string, day date, value int", rows).groupBy("key")
    assert_same_rows(
        grouped.agg(aggregates.latest_integer("value", "day")),
        [("least", -(2**31)), ("greatest", 2**31 - 1), ("null", None)],
    )
