"""Tests for URL rules, lexical features and boosted trees. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from stopclock.llm import queries, url_filter
from stopclock.llm.boosting import bin_features, fit_trees
from tests.builders import evaluate, make_df
from tests.comparing import only, values
from tests.llm.corpus import with_conflicting_columns


def generate_labelled_urls(seed: int, count: int):
    """Generate URLs, labelled blocked for a digit-heavy host or 3+ query parameters under .test-a."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_numeric_host = rng.random() < 0.2
        tld_suffix = rng.choice("ab")
        num_params = rng.randrange(6)
        host = "".join(
            rng.choices(
                "0123456x" if is_numeric_host else "abcdefgh", k=rng.randint(6, 12)
            )
        )
        url = f"https://{host}.test-{tld_suffix}/{rng.randrange(999)}?{'k=v&' * num_params}"
        rows.append((url, is_numeric_host or (tld_suffix == "a" and num_params >= 3)))
    return make_df(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model():
    invalid_df = make_df(
        [(None, False), ("https://a.test/", None)], "url string, blocked boolean"
    )
    return url_filter.train_url_model(
        generate_labelled_urls(1, 1500).union(invalid_df), max_trees=6
    )


def test_classifies_unseen_urls_without_python_udfs(model, capsys):
    classified_df = url_filter.classify_urls(generate_labelled_urls(2, 500), model)
    assert classified_df.filter("(verdict = 'block') = blocked").count() >= 495
    classified_df.explain()
    assert not re.search("Python|Pandas|Arrow|UDF|NestedLoop", capsys.readouterr().out)


def test_longest_matching_rule_takes_precedence(model):
    expected = {
        "HTTP://M.Example.ORG/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
    }
    classified_df = url_filter.classify_urls(
        make_df(zip(expected), "url string"), model, queries.URL_RULES
    )
    for url, *actual in values(classified_df, "url", "host", "path", "rule", "verdict"):
        assert tuple(actual[: len(expected[url])]) == expected[url]


def test_handles_edge_case_rows(model):
    urls = [
        None,
        "",
        "://",
        "http://" + "a." * 50_000 + "/" + "é/" * 50_000,
        *["http://a.b/"] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(zip(urls), "url string"), "host", "rule", "row", "bins", "domain"
    )
    classified_df = url_filter.classify_urls(pages_df, model, queries.URL_RULES)
    assert values(classified_df, "rule", "row", "domain") == [
        (None, "clash", "clash")
    ] * len(urls)
    assert set(values(classified_df, "verdict")) <= {"allow", "block"}
    assert url_filter.classify_urls(pages_df.limit(0), model).isEmpty()


def test_model_trained_without_labels_allows_all_urls():
    empty_model = url_filter.train_url_model(
        url_filter.generate_seed_labels(make_df([], "url string"))
    )
    assert set(
        values(
            url_filter.classify_urls(generate_labelled_urls(3, 5), empty_model),
            "verdict",
        )
    ) == {"allow"}


def test_query_blocks_by_rule_and_host_features(spark, sample_dir):
    actual = values(queries.url_verdicts(spark, sample_dir), "host", "rule", "verdict")
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for host, rule, verdict in actual:
        blocked_words = set(re.split("[.-]", host)) & set(url_filter.BLOCKED_WORDS)
        assert verdict == verdict_by_rule.get(
            rule, "block" if blocked_words else "allow"
        )


def test_lexical_features(spark):
    url_parts = ("http://a-1.b/c/d?x=1&y&#z&", "a-1.b", "/c/d")
    features = url_filter.lexical_features(*map(lit, url_parts))
    actual = only(spark.range(1).withColumns(features))
    assert (actual["length"], actual["path_depth"], actual["parameters"]) == (26, 2, 2)
    assert (actual["digit_ratio"], actual["host_hyphens"]) == (2 / 26, 1)


def test_entropy():
    texts = ["", "aaaa", "abab", "mississippi", "é😀é"]
    distributions = [
        [count / len(text) for count in Counter(text).values()] for text in texts
    ]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert evaluate(url_filter.entropy(col("x")), texts, "string") == pytest.approx(
        expected
    )


def test_decision_stump_takes_one_newton_step_from_prior():
    train_df = make_df([(1, False)] * 30 + [(9, True)] * 10, "x int, label boolean")
    ensemble = fit_trees(
        train_df.select(bin_features({"x": col("x")}), "label"), 1, 1, learning_rate=1
    )
    p = 10.5 / 41.5
    newton_steps = {
        2: -30 * p / (30 * p * (1 - p) + 1),
        3: 10 * (1 - p) / (10 * p * (1 - p) + 1),
    }
    assert ensemble.trees[0].values == pytest.approx({1: 0, **newton_steps})
