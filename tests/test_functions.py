from __future__ import annotations

import csv
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgate.functions.columns import MAX_UNROLLED, matching_labels, map_elements
from feedgate.functions.csv import (
    Quoting,
    format_field,
    header_names,
    join_fields,
    split_fields,
    values_at,
)
from feedgate.functions.dates import age_in_years, is_timestamp, parse_date
from feedgate.functions.text import (
    comparable_address,
    first_folder,
    to_number,
    value_shape,
)
from tests.support import table


def apply(spark, column_fn, inputs, data_type="string"):
    """Evaluate ``column_fn`` on each input and return the results in input order."""
    df = table(spark, f"n int, x {data_type}", list(enumerate(inputs)))
    return [
        value for _, value in sorted(df.select("n", column_fn(F.col("x"))).collect())
    ]


def check(spark, column_fn, expected: dict):
    assert dict(zip(expected, apply(spark, column_fn, expected))) == expected


def test_split_fields(spark):
    long_field = "word, " * 20_000
    expected = {
        "a,b,": ["a", "b", ""],
        ",": ["", ""],
        " a , b": [" a ", " b"],
        '"a,b","",c': ["a,b", "", "c"],
        r'"say \"hi\"",\\x': ['say "hi"', r"\\x"],
        ',"a",': ["", "a", ""],
        f'1,"{long_field}"': ["1", long_field],
        None: None,
    }
    check(spark, split_fields, expected)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.text(' \t",\\aé😀\u2028', max_size=5), min_size=1, max_size=4),
        min_size=30,
        max_size=60,
    )
)
def test_csv_format_and_split_round_trip(spark, rows):
    lines = apply(
        spark,
        lambda values: join_fields(F.transform(values, format_field)),
        rows,
        "array<string>",
    )
    assert list(csv.reader(lines)) == rows
    assert apply(spark, lambda line: split_fields(line, Quoting.DOUBLED), lines) == rows


def test_values_are_padded_truncated_and_reordered(spark):
    expected = {
        "a": [None, "a", None],
        "a,,c,d": ["c", "a", None],
        'a,b,""': [None, "a", None],
    }
    for max_length in (None, 3, MAX_UNROLLED + 1):
        check(
            spark,
            lambda line: values_at(split_fields(line), F.lit([2, 0, -1]), max_length),
            expected,
        )


def test_header_names_match_spark_csv_reader(spark, tmp_path):
    headers = ["k,K,", '"a b", c,a', "x,y,x,y"]
    for index, header in enumerate(headers):
        (tmp_path / f"{index}.csv").write_text(header + "\n")
    expected = [
        spark.read.csv(str(tmp_path / f"{index}.csv"), header=True).columns
        for index in range(len(headers))
    ]
    assert apply(spark, header_names, [*headers, "", None]) == [*expected, [], []]


def test_parse_date_accepts_only_strict_iso_dates(spark):
    invalid = [
        "2021-3-4",
        "2021",
        "2021-03-04 ",
        " 2021-03-04",
        "2021-03-04 01:02:03",
        "2021-02-29",
        "+12021-03-04",
        "",
        None,
    ]
    check(
        spark, parse_date, {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)}
    )


@pytest.mark.parametrize(
    ("date_format", "good", "bad"),
    [
        ("dd/MM/yyyy", "04/03/2021", "4/3/2021"),
        ("yyyyMMdd", "20210304", "20210230"),
        ("yyyy-MM-dd HH:mm:ss", "2021-03-04 23:59:59", "2021-03-04 24:00:00"),
        ("yyyy-MM-ddTHH:mm", "2021-03-04T01:02", "2021-03-04 01:02"),
        ("yyyy.MM.dd", "2021.03.04", "2021-03-04"),
        ("d MMM yyyy", "4 Mar 2021", "4 Mrz 2021"),
    ],
)
def test_parse_date_with_custom_format(spark, date_format, good, bad):
    check(
        spark,
        lambda text: parse_date(text, date_format),
        {good: date(2021, 3, 4), bad: None},
    )


def test_is_timestamp_parses_leniently(spark):
    valid = [
        "2021",
        "2021-03",
        "2021-3-4",
        " 2021-03-04 ",
        "2021-03-04 01:02:03",
        "2021-03-04T01:02",
    ]
    valid += ["12021-03-04", "105881", "294247-01-10"]
    invalid = [
        "04-03-2021",
        "04-03-21",
        "2021-02-30",
        "2021-03-04 25:00:00",
        "294247-01-11",
        "20210304",
        "\t2021",
        "",
        None,
    ]
    check(
        spark,
        is_timestamp,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_age_uses_average_year_length_and_truncates_toward_zero(spark):
    ages = {
        "2024-05-26": 0,
        "2024-05-25": 1,
        "1990-05-11": 35,
        "2025-12-01": 0,
        "2030-01-01": -4,
    }
    check(
        spark,
        lambda text: age_in_years(parse_date(text), F.lit(date(2025, 5, 26))),
        ages,
    )


def test_to_number(spark):
    invalid = [
        "n/a",
        "41,500",
        "$900",
        "NaN",
        "Infinity",
        "12f",
        "0x10",
        "1e",
        ".",
        "\t1",
        "",
        None,
    ]
    check(
        spark,
        to_number,
        {
            " 4.15E4 ": 41500.0,
            "-5": -5.0,
            "+.5": 0.5,
            "7.": 7.0,
            **dict.fromkeys(invalid),
        },
    )


def test_text_helpers(spark):
    check(
        spark, value_shape, {"Ab O'c": "a a'a", "03/11/1980": "99/99/9999", "Zoë": "aë"}
    )
    check(
        spark, comparable_address, {" A@X.test ": "a@x.test", "É@X": "É@x", " ": None}
    )
    check(spark, first_folder, {"a/b/c.csv": "a", "c.csv": None})


def test_array_helpers(spark):
    arrays = [[], [1], [1, None, 3], None]
    assert apply(
        spark,
        lambda items: map_elements(items, lambda item: item + 1, 3),
        arrays,
        "array<int>",
    ) == [
        [],
        [2],
        [2, None, 4],
        None,
    ]
    check(
        spark,
        lambda x: matching_labels([("a", x.contains("a")), ("b", x.contains("b"))]),
        {"ba": ["a", "b"], None: []},
    )
