"""Tests for URL filtering. All URLs in this file are synthetic."""

import random
import re
from collections import Counter, defaultdict
from math import log

import pytest

from slotwise.llm import url_filters
from slotwise.llm.url_filters import (
    UrlModel,
    filter_urls,
    fit_url_model,
    run_url_verdicts,
)
from tests.llm import corpus
from tests.support import to_multiset

LABELLED_URL_SCHEMA = "url string, verdict string"

# URL, host, path, rule
CASES = [
    ("https://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/10#x", "example.org", "/en/10", "example.org/en/1"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://org/", "org", "/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?to=http://b.com/de/", "example.org", "", None),
    ("http://a.com/fr/\nx", "a.com", "/fr/\nx", "com/fr/"),
    ("://a.com/de/", "a.com", "/de/", "com/de/"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None),
    ("http://İÉ.telecom/de/", "İÉ.telecom", "/de/", None),
    ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000, "org/"),
    ("a.org/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def pages(spark, urls):
    return spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )


def make_labelled_urls(seed, count):
    rng = random.Random(seed)
    keywords = {
        "allow": ["library", "museum", "science", "garden", "history", "news"],
        "block": ["casino", "pills", "bets", "jackpot", "free", "win"],
    }

    def generate_url(verdict):
        name, path = corpus.generate_words(rng, 2)
        host_keyword, path_keyword = rng.choices(keywords[verdict], k=2)
        return f"https://{host_keyword}-{name}.example.net/{path}/{path_keyword}{rng.randrange(999)}"

    return [
        (generate_url(verdict), verdict)
        for verdict in rng.choices(list(keywords), [4, 1], k=count)
    ]


def test_parses_urls_and_matches_rules(spark):
    pages_df = corpus.with_clashing_columns(
        pages(spark, [case[0] for case in CASES] * 2)
    )
    result = filter_urls(pages_df)
    actual = result.select("url", "host", "path", "rule", "verdict").collect()
    expected = [
        (*case, url_filters.DEFAULT_URL_RULES.get(case[3], "allow")) for case in CASES
    ]
    assert to_multiset(actual) == to_multiset(expected * 2)
    corpus.assert_preserves_columns(result, "verdict")


def test_scores_match_reference_witten_bell_model(spark):
    training, order = make_labelled_urls(9, 60), 3

    def extract_ngrams(url):
        padded = "\x02" * order + url.lower() + "\x03"
        positions = range(order, len(padded))
        return [
            [(padded[i - n : i], padded[i]) for n in range(order + 1)]
            for i in positions
        ]

    next_char_counts = defaultdict(Counter)
    context_counts = Counter()
    for url, verdict in training:
        for context, character in sum(extract_ngrams(url), []):
            next_char_counts[verdict, context][character] += 1
            context_counts[context] += 1

    def estimate_prob(verdict, ngrams):
        prob = 1 / 128
        for context, character in ngrams:
            if context_counts[context] >= 4 and (
                counts := next_char_counts[verdict, context]
            ):
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return prob

    tree = url_filters._build_context_tree(
        spark.createDataFrame(training, LABELLED_URL_SCHEMA), order, 4
    )
    urls = [url for url, _ in make_labelled_urls(10, 20)] + ["x", "HTTP://🙂"]
    for row in filter_urls(pages(spark, urls), {}, UrlModel(tree, order)).collect():
        log_ratios = [
            log(estimate_prob("block", ngrams) / estimate_prob("allow", ngrams))
            for ngrams in extract_ngrams(row.url)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_held_out_accuracy_with_capped_training_sample(spark):
    labelled_df = spark.createDataFrame(
        make_labelled_urls(11, 3000), LABELLED_URL_SCHEMA
    )
    model = fit_url_model(labelled_df, max_chars=10_000)
    root = model.contexts.where("context = ''").first().node
    assert 7000 < root.allow.total <= 10_000 and 7000 < root.block.total <= 10_000
    labels = dict(make_labelled_urls(12, 500))
    predictions = filter_urls(pages(spark, labels), model=model).collect()
    assert sum(row.verdict == labels[row.url] for row in predictions) > 0.98 * len(
        labels
    )
    squared_errors = [
        (row.block_probability - (labels[row.url] == "block")) ** 2
        for row in predictions
    ]
    assert sum(squared_errors) / len(squared_errors) < 0.01


def test_empty_table(spark):
    assert filter_urls(pages(spark, [])).collect() == []


def test_sample_tables(spark, sample_dir):
    result = run_url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", corpus.get_executed_plan(result))
    page_ids = corpus.read_sample_rows(sample_dir, "pages", ["page_id"])
    assert to_multiset(result.select("page_id")) == to_multiset(page_ids)
    assert {row.verdict for row in result.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
