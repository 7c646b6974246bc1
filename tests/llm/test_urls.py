"""Test URL parsing, rule precedence, and classification of unseen hosts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfgap.llm import queries
from shelfgap.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    create_seed_labels,
    train_url_model,
)
from shelfgap.operators.reshape import create_small_dataframe
from tests.llm.corpus import generate_text
from tests.plans import get_physical_plan

NEUTRAL_MODEL = UrlModel([0.0], 0.0)


def collect_url_verdicts(spark, urls, model=NEUTRAL_MODEL, rules=()):
    pages_df = create_small_dataframe(
        spark, enumerate(urls), "page_id bigint, url string"
    )
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "path", "rule", "verdict")}
    )
    return sorted(classify_urls(pages_df, model, rules).collect())


def labelled_url(number: int) -> tuple[str, bool]:
    """Return a synthetic URL and its blocked label. Every tenth URL has a gambling host."""
    subdomain = generate_text(2, number).replace(
        " ", "-jackpot-" if number % 10 == 0 else "-"
    )
    return (
        f"https://{subdomain}.example.com/{generate_text(2, -number).replace(' ', '/')}",
        number % 10 == 0,
    )


def test_parses_host_and_path(spark):
    cases = {
        "HTTPS://WWW.Éxample.ORG/Path/To?x=/y#z": ("www.Éxample.org", "/Path/To"),
        "http://User@a.test:80": ("user@a.test:80", ""),
        "http://a.test?next=http://b.test/c": ("a.test", ""),
        "x?y=://a.test/line\nbreak#top": ("a.test", "/line\nbreak"),
        "file:///etc": ("", "/etc"),
        "http://a.test/" + "long/" * 20_000: ("a.test", "/" + "long/" * 20_000),
        "a.test/path": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert [(row.host, row.path) for row in collect_url_verdicts(spark, cases)] == list(
        cases.values()
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/en/1"),
        UrlRule(ALLOW, "a.test", "/en/1"),
    ]
    cases = {
        "http://www.a.test/en/12": ("a.test/en/1", BLOCK),
        "http://a.test/en/1": ("a.test/en/1", BLOCK),
        "http://a.test/EN/1": ("test/", ALLOW),
        "http://nota.test/en/1": ("test/", ALLOW),
        "http://a.test": (None, BLOCK),
        "http://a.contest/": (None, BLOCK),
        None: (None, BLOCK),
    }
    rows = collect_url_verdicts(spark, [*cases, *cases], UrlModel([0.0], 1.0), rules)
    assert [(row.rule, row.verdict) for row in rows] == 2 * list(cases.values())


def test_classifier_blocks_unseen_hosts_without_python_udf_or_shuffle(spark):
    examples = [*map(labelled_url, range(400)), (None, False), ("http://a.test/", None)]
    labelled_df = create_small_dataframe(
        spark, examples, "url string, blocked boolean"
    ).withColumn("grams", lit(1))
    model = train_url_model(labelled_df)
    urls, blocked = zip(*map(labelled_url, range(1_000, 1_300)))
    assert (
        tuple(row.verdict == BLOCK for row in collect_url_verdicts(spark, urls, model))
        == blocked
    )

    plan = get_physical_plan(
        classify_urls(spark.range(3).selectExpr("string(id) AS url"), model)
    )
    assert not any(node in plan for node in ("Python", "Exchange", "Join"))


def reference_split_url(url: str) -> tuple[str, str]:
    host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
    return host.lower(), slash + path


def test_probabilities_match_dense_logistic_regression(spark):
    examples = [*map(labelled_url, range(30))]
    num_buckets = 64
    num_steps = 4
    ngrams = [
        (row, part, [*f"^{text}$"[i : i + size]])
        for row, (url, _) in enumerate(examples)
        for part, text in enumerate(reference_split_url(url))
        for size in (3, 4, 5)
        for i in range(len(text) + 3 - size)
    ]
    hashed_df = create_small_dataframe(
        spark, ngrams, "row int, part int, gram array<string>"
    ).select("row", F.hash("part", "gram"))
    counts = np.zeros((len(examples), num_buckets))
    for row, hash_value in hashed_df.collect():
        counts[row, hash_value % num_buckets] += 1
    features = np.column_stack(
        [counts / np.sqrt(counts.sum(axis=1, keepdims=True)), np.ones(len(counts))]
    )

    blocked = np.array([label for _, label in examples])
    sample_weights = np.where(blocked, 0.5 / blocked.sum(), 0.5 / (~blocked).sum())
    step_scale = np.append(np.ones(num_buckets), 0.25)
    weights = lookahead = np.zeros(num_buckets + 1)
    for step in range(num_steps):
        grad = (
            step_scale
            * (
                sample_weights
                * (1 / (1 + np.exp(-features @ lookahead)) - blocked)
                @ features
            )
            + 1e-4 * lookahead
        )
        next_weights = lookahead - 4 * grad
        lookahead = next_weights + step / (step + 3) * (next_weights - weights)
        weights = next_weights

    model = train_url_model(
        create_small_dataframe(spark, examples, "url string, blocked boolean"),
        num_buckets,
        num_steps,
    )
    actual = [
        row.block_probability
        for row in collect_url_verdicts(spark, [url for url, _ in examples], model)
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-features @ lookahead)), abs=1e-4)


def test_query_applies_rules_and_classifies_unseen_hosts(spark, sample_folder):
    folder = sample_folder.replace("sf0.001", "sf0.1")
    urls = dict(
        spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    )
    rows = queries.url_verdicts(spark, folder).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert not {row.host for row in rows} & {
        reference_split_url(row.url)[0] for row in create_seed_labels(spark).collect()
    }

    num_misclassified = 0
    for row in rows:
        host, path = reference_split_url(urls[row.page_id])
        matching_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in matching_rules if path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert row.verdict == (
            rule.verdict if rule else BLOCK if row.block_probability > 0.5 else ALLOW
        )
        num_misclassified += (row.block_probability > 0.5) != bool(
            re.search(r"\b(ads|adult|bets|casino|pills|spam)\b", host)
        )
    assert num_misclassified <= 0.01 * len(rows)


def test_handles_empty_input(spark):
    model = train_url_model(
        create_small_dataframe(spark, [], "url string, blocked boolean"),
        buckets=8,
        steps=2,
    )
    (row,) = collect_url_verdicts(spark, ["http://a.test/"], model)
    assert (row.block_probability, row.verdict) == (pytest.approx(0.5), ALLOW)
    assert collect_url_verdicts(spark, [], model) == []
