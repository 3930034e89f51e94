"""Test URL rule matching and the tree model's accuracy on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from feedgate.llm import queries
from feedgate.llm.urls import (
    fit_url_model,
    host_of,
    classify_urls,
    label_by_host_keywords,
    lexical_features,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, table

CASES = {
    "https://A.Example.ORG/es/x?y#z": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?to=http://x.com/de/": ("example.org", "", None, "allow"),
    "ftp://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://x.com/fr/"
    + "a" * 200_000: ("x.com", "/fr/" + "a" * 200_000, "com/fr/", "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def labelled_urls(spark, seed: int):
    rng = random.Random(seed)

    def make_word(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def make_url(blocked: bool) -> str:
        host = make_word("aeinrst", 7)
        path = make_word("aeinrst", 9)
        suffix = rng.choice(["com", "org"])
        query = ""
        match rng.randrange(3) if blocked else None:
            case 0:
                host = make_word("abcdefghijklmnop0123456789", 18)
            case 1:
                suffix = "biz"
            case 2:
                query = "?" + "&".join(f"{make_word('abc', 1)}=1" for _ in range(5))
        return f"https://{host}.example.{suffix}/{path}{query}"

    return table(
        spark,
        "url string, blocked boolean",
        [(make_url(n % 3 == 0), n % 3 == 0) for n in range(600)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(labelled_urls(spark, 0), max_examples=400)


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = table(spark, "url string", [(url,) for url in CASES])
    classified_df = classify_urls(
        pages_df, queries.URL_RULES, fit_url_model(label_by_host_keywords(pages_df))
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == CASES


def test_extracts_lexical_features(spark):
    features = lexical_features(F.lit("ab://a-1.b/c/d.txt?x=1&y#z&z"))
    row = spark.range(1).withColumns(features).first()
    expected_counts = {
        "host_depth": 1,
        "path_depth": 2,
        "host_hyphens": 1,
        "parameters": 2,
        "extension_length": 3,
    }
    assert {name: row[name] for name in expected_counts} == expected_counts
    assert (row.host_digit_ratio, row.host_entropy) == pytest.approx(
        (0.2, math.log2(5))
    )


def test_held_out_accuracy(spark, model, no_broadcast):
    classified_df = classify_urls(labelled_urls(spark, 1), [], model)
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.98
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    rows = [(url, "mine", "mine", "mine") for url in [*CASES, None]]
    pages_df = with_conflicting_columns(
        table(spark, "url string, row string, probability string, verdict string", rows)
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES, model)
    assert to_multiset(
        classified_df.select("url", "row", "probability", "features")
    ) == to_multiset(rows)
    assert classified_df.filter(
        "verdict IN ('allow', 'block') AND block_probability BETWEEN 0 AND 1"
    ).count() == len(rows)
    assert (
        classify_urls(
            pages_df.limit(0),
            [],
            fit_url_model(label_by_host_keywords(pages_df.limit(0))),
        ).count()
        == 0
    )


def test_query_blocks_abusive_hosts_without_matching_rule(spark, sample_archive):
    unmatched_df = queries.url_verdicts(spark, sample_archive).filter("rule IS NULL")
    is_correct = F.col("host").rlike("casino|pills|spam|bets|adult|ads-") == (
        F.col("verdict") == "block"
    )
    assert unmatched_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98


def test_rules_match_python_reference(spark, model):
    hosts = [
        "example.org",
        "A.Example.ORG",
        "notexample.org",
        "x.com",
        "com",
        "x.net",
        "",
    ]
    paths = ["", "/", "/es/", "/es", "/en/12", "/fr/a?b", "/de/#c", "?/de/"]
    urls = [
        f"{scheme}{host}{path}"
        for scheme in ("http://", "")
        for host in hosts
        for path in paths
    ]

    def expected_rule(url: str) -> str | None:
        host, slash, path = (
            url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
        )
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        return max(
            (rule.text for rule in host_rules if (slash + path).startswith(rule.path)),
            key=len,
            default=None,
        )

    classified_df = classify_urls(
        table(spark, "url string", [(url,) for url in urls]), queries.URL_RULES, model
    )
    assert to_multiset(classified_df.select("url", "rule")) == to_multiset(
        [(url, expected_rule(url)) for url in urls]
    )


def test_model_generalizes_to_unseen_hosts(spark, sample_archive):
    labelled_df = label_by_host_keywords(
        queries.read_table(spark, sample_archive, "pages")
    )
    is_held_out = F.crc32(host_of(F.col("url"))) % 3 == 0
    classified_df = classify_urls(
        labelled_df.filter(is_held_out),
        [],
        fit_url_model(labelled_df.filter(~is_held_out)),
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.9
    )
