"""Tests for URL rules, lexical features and boosted trees. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from martwright.llm import jobs
from martwright.llm.boosting import BoostingParams, fit_boosted_trees
from martwright.llm.url_filters import (
    apply_rules,
    filter_urls,
    fit_url_model,
    lexical_features,
)
from tests.llm.support import PYTHON_OPERATORS, read_source_rows, collect_rows
from tests.support import assert_rows, plans_without

RULES_SCHEMA = "verdict string, host string, path string"


def compute_reference_verdict(url, rules):
    _, _, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict == "block", domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, blocked, rule = max(matching_rules, default=(None, None, None))
    return host, path, rule, blocked


def test_longest_matching_rule_takes_precedence(table):
    rules = [*jobs.URL_RULES, *jobs.URL_RULES, ("allow", "net", "/es/")]
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com?/",
            "x://É.COM/#/en/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/1",
            "http://m.example.com/en/",
            "http://example.com/EN/",
        ),
        *(
            "http://notexample.com/en/",
            "http://a.net/es/\n?u=http://b.com/",
            "http://a.com:80/",
        ),
        "http://" + "a." * 5_000 + "net/fr/",
    ]
    pages = table(
        "page_id long, url string, host int, rule int",
        *((1, url, 0, 0) for url in urls),
    )
    result = apply_rules(pages, table(RULES_SCHEMA, *rules, ("block", None, "/")))
    assert_rows(
        result, *((1, url, *compute_reference_verdict(url, rules)) for url in urls)
    )


def test_lexical_features(table):
    urls = table("url string", ("a://x-y.z/1/2?p=1&q#&",), ("abab",), (None,))
    features_df = urls.withColumns(lexical_features(F.col("url"))).drop("url")
    full, plain, missing = collect_rows(features_df)
    assert full[:6] == (21, 5, 2, 1, 2, 3 / 21) and full[7] == 2
    assert plain == (4, 0, 0, 0, 0, 0, pytest.approx(1), 0) and not any(missing)


def test_boosting_outperforms_single_tree(spark):
    points = spark.range(4_096).selectExpr(
        "id % 16 AS x", "id DIV 16 % 16 AS y", "id DIV 256 AS z"
    )
    train_df = points.withColumn("label", F.expr("x + y > 15"))
    model = fit_boosted_trees(
        train_df, ["x", "y", "z"], "label", BoostingParams(trees=8, depth=2)
    )

    def error_rate(ensemble):
        return (
            train_df.where((ensemble.probability() > 0.5) != F.col("label")).count()
            / 4_096
        )

    assert (
        error_rate(model) < 0.08
        and error_rate(type(model)(model.base, model.trees[:1])) > 0.11
    )
    assert {name for tree in model.trees for name, _ in tree.splits.values()} == {
        "x",
        "y",
    }


def test_unseen_value_is_classified_like_nearest_training_value(spark, table):
    train_df = spark.range(100).selectExpr("id % 2 * 10 AS x", "id % 2 = 1 AS label")
    model = fit_boosted_trees(
        train_df, ["x"], "label", BoostingParams(trees=1, depth=1)
    )
    assert collect_rows(table("x int", (1,), (9,)), model.probability() > 0.5) == [
        (False,),
        (True,),
    ]


def test_classifies_held_out_urls(table, prose):
    rng = random.Random(8)

    def make_example():
        site, page = prose(2)
        spam_urls = [
            f"http://{rng.getrandbits(40)}.example.org/{rng.getrandbits(64):x}",
            f"https://{site}.example.com/{page}.exe",
            f"https://{site}.example.com/{page}?a=1&b=2&c=3&d={page}",
        ]
        benign_urls = [
            f"https://{site}.example.com/{page}.html",
            f"http://{site}.example.org/{page}?p=2",
        ]
        blocked = rng.random() < 0.4
        return rng.choice(spam_urls if blocked else benign_urls), blocked

    train_df, test_df = (
        table("url string, blocked boolean", *(make_example() for _ in range(600)))
        for _ in range(2)
    )
    scored = fit_url_model(train_df, BoostingParams(trees=3)).score(
        test_df.withColumn("length", F.lit("x"))
    )
    assert scored.columns == ["url", "blocked", "length", "block_score"]
    assert scored.where("(block_score > 0.5) = blocked").count() >= 590


@pytest.mark.parametrize("urls", [[], [None, "http://a.org/"]])
def test_allows_all_urls_when_none_are_labelled(table, urls):
    pages = table("page_id long, url string", *((None, url) for url in urls))
    assert collect_rows(filter_urls(pages, table(RULES_SCHEMA)), "verdict") == [
        ("allow",)
    ] * len(urls)


def test_job_applies_rules_without_python_operators(spark, small_data):
    with plans_without(*PYTHON_OPERATORS) as check_plan:
        result = jobs.url_verdicts(spark, small_data)
        check_plan(result)
    urls = dict(read_source_rows(small_data, "pages", "page_id", "url"))
    for page_id, *actual, verdict, score in collect_rows(result):
        *expected, blocked = compute_reference_verdict(
            urls.pop(page_id), jobs.URL_RULES
        )
        assert actual == expected
        assert (verdict == "block") == (score > 0.5 if blocked is None else blocked)
    assert not urls
