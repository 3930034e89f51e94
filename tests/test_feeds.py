from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from feedgate.feeds import EMPLOYEE_FEED, Feed
from feedgate.operators.conform import Field, conform_columns
from feedgate.operators.flags import flag_pattern, make_rule
from tests.support import to_multiset, physical_plan, table


def test_name_flags(spark):
    expected = {
        None: (0, 1),
        "": (0, 0),
        " ": (1, 1),
        "Ann Lee": (1, 1),
        "O'Neil": (1, 0),
        "Zoë": (1, 0),
        "Ann\u2028": (1, 0),
    }
    flagged_df = EMPLOYEE_FEED.flag(
        table(spark, "emp_name string", [(name,) for name in expected])
    )
    assert {
        row.emp_name: (row.emp_name_null_check_flag, row.emp_name_char_check_flag)
        for row in flagged_df.collect()
    } == expected


def test_missing_column_fails_its_check(spark):
    flagged_row = EMPLOYEE_FEED.flag(
        table(spark, "emp_name string", [("Ann",)])
    ).first()
    assert (flagged_row.dob, flagged_row.dob_date_check_flag) == (None, 0)


def test_flag_pattern_matches_substrings_and_supports_dotted_column_names(spark):
    flagged_df = flag_pattern(
        table(spark, "`a.b` string", [("x1y",), ("xy",), (None,)]), "a.b", "[0-9]"
    )
    assert flagged_df.columns == ["a.b", "a.b_char_check_flag"]
    assert to_multiset(flagged_df) == to_multiset([("x1y", 1), ("xy", 0), (None, 1)])


@pytest.mark.parametrize(
    "rule", [("a", "length", "3"), ("a", "char"), ("a", "null", "x")]
)
def test_make_rule_rejects_malformed_rule(rule):
    with pytest.raises(ValueError):
        make_rule(*rule)


def test_only_optional_columns_may_be_missing(spark):
    df = table(spark, "n string", [("7",), ("x",), ("",)])
    fields = [
        Field("number", "n", "int"),
        Field("pay", "salary", "double", optional=True),
    ]
    assert to_multiset(conform_columns(df, fields)) == to_multiset(
        [(7, None), (None, None), (None, None)]
    )
    with pytest.raises(AnalysisException):
        conform_columns(df, [Field("pay", "salary", "double")])


def test_feed_rejects_rule_on_undeclared_column():
    with pytest.raises(ValueError, match="typo"):
        Feed(("a",), (make_rule("typo", "null"),), ())


def test_custom_feed_from_json(spark):
    definition = {
        "columns": ["tag", "bought"],
        "rules": [["tag", "null"], ["bought", "date", "dd/MM/yyyy"]],
        "fields": [
            {"name": "asset", "source": "tag"},
            {
                "name": "bought_on",
                "source": "bought",
                "data_type": "date",
                "date_format": "dd/MM/yyyy",
            },
        ],
    }
    feed = Feed.from_json(json.dumps(definition))
    df = table(
        spark,
        "tag string, bought string",
        [("A1", "04/03/2021"), ("", "04/03/2021"), ("A2", "2021-03-04")],
    )
    today = date(2025, 1, 2)
    assert to_multiset(feed.curate(feed.flag(df), today)) == to_multiset(
        [("A1", date(2021, 3, 4), today, 2025, 1, 2)]
    )


def test_curate_pushes_down_flag_filters_without_shuffle(spark, tmp_path):
    processed_df = spark.read.schema(EMPLOYEE_FEED.processed_schema).parquet(
        str(tmp_path)
    )
    curated_df = EMPLOYEE_FEED.curate(processed_df, date(2025, 5, 26))
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        curated_df._jdf.queryExecution(), "formatted"
    )
    assert all(f"EqualTo({flag},1)" in formatted_plan for flag in EMPLOYEE_FEED.flags)
    assert "email" not in formatted_plan
    assert "Exchange" not in physical_plan(curated_df)
