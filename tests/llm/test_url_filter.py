"""Test URL parsing, rule matching and classifier holdout accuracy. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.url_filter import (
    UrlRule,
    evaluate_on_holdout,
    classify_urls,
    train_url_model,
)
from tests.llm.corpora import TextGenerator
from tests.support import make_df, values

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]
CASES = [
    (
        "https://A.Example.COM/en/X?q=/1#2",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?next=http://b/c", "example.com", "", None, "allow"),
    ("http://u@É.example.com:80/en/\n", "u@É.example.com:80", "/en/\n", None, "allow"),
    (
        "http://example.com/en/" + "x" * 200_000,
        "example.com",
        "/en/" + "x" * 200_000,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls_df(spark, rows):
    return make_df(spark, "url string, blocked boolean", rows)


def test_longest_matching_rule_takes_precedence(spark):
    untrained_model = train_url_model(
        make_labelled_urls_df(spark, [(None, True), ("http://a/", None)])
    )
    pages_df = make_df(
        spark,
        "page_id long, url string",
        [(page_id, case[0]) for page_id, case in enumerate(CASES)],
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 host", "2 verdict", "3 features"),
        RULES,
        untrained_model,
    )
    assert [
        row[1:]
        for row in values(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == CASES
    assert classify_urls(pages_df.limit(0), [], untrained_model).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "com")


def test_classifier_predicts_holdout_urls_and_rules_override_it(spark):
    text_gen = TextGenerator(7)

    def make_example(index):
        domain, path = text_gen.words(2)
        domain += "-casino" * (index % 6 == 0)
        path += "/pills" * (index % 6 == 1)
        return f"https://{domain}.test/{path}/{index}", index % 6 < 2

    model = train_url_model(
        make_labelled_urls_df(spark, [make_example(i) for i in range(600)])
    )
    holdout_df = make_labelled_urls_df(
        spark, [make_example(i) for i in range(600, 900)]
    )
    misclassified_df = classify_urls(holdout_df, [], model).filter(
        (col("verdict") == "block") != col("blocked")
    )
    assert misclassified_df.count() <= 3
    assert set(
        values(classify_urls(holdout_df, [UrlRule("allow", "test")], model), "verdict")
    ) == {"allow"}


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "test", "/x/"),
        UrlRule("allow", "a.test"),
        UrlRule("allow", "test", "/x/"),
    ]
    pages_df = make_df(
        spark, "url string", [("http://a.test/x/",), ("http://b.test/x/",)]
    )
    classified_df = classify_urls(
        pages_df, rules, train_url_model(make_labelled_urls_df(spark, []))
    )
    assert values(classified_df, "rule", "verdict") == [
        ("a.test/", "allow"),
        ("test/x/", "block"),
    ]


def test_classifies_unseen_sites_by_host_and_path_despite_hard_negatives(spark):
    text_gen = TextGenerator(8)
    templates = [("{}-bets", "news", True), ("{}", "pills", True)]
    templates += [("{}-alphabets", "news", False), ("{}", "pillars", False)]
    rows = [
        (f"http://{host.format(*text_gen.words(1))}.test/{path}/", blocked)
        for host, path, blocked in templates * 250
    ]
    report = {
        row.threshold: row
        for row in evaluate_on_holdout(
            make_labelled_urls_df(spark, rows + [(None, True)])
        ).collect()
    }
    assert (
        report[0.5].urls > 150 and min(report[0.5].precision, report[0.5].recall) > 0.95
    )


def test_site_memorization_does_not_inflate_holdout_precision(spark):
    domains = sorted(set(TextGenerator(9).words(400)))
    rows = [
        (f"http://{domain}.test/{page}", i % 2 == 0)
        for i, domain in enumerate(domains)
        for page in "abcd"
    ]
    assert (
        evaluate_on_holdout(make_labelled_urls_df(spark, rows))
        .filter("threshold = 0.5")
        .first()
        .precision
        < 0.7
    )
    assert evaluate_on_holdout(make_labelled_urls_df(spark, [])).isEmpty()
