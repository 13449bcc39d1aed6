"""Test URL filtering rules and character n-gram models. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import NormalDist, mean, variance

import pytest
import xxhash

from riskcard.llm import jobs, urls
from riskcard.llm.urls import ALLOW, BLOCK, Calibration, UrlRule, filter_urls
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    get_executed_plan,
)

PAGES_SCHEMA = "page_id long, url string"
EXPECTED_URL_MATCHES = {
    "https://WWW.Example.COM/en/1?q=/x": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://awww.example.com/en/#top": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "x://net/fr/a\nb://com/": ("net", "/fr/a\nb://com/", "net/fr/", BLOCK),
    "http://É.net/es/"
    + "é" * 50_000: ("É.net", "/es/" + "é" * 50_000, "net/es/", BLOCK),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def log_likelihood(url: str, examples: list[str], order: int) -> float:
    """Return the per-character log-likelihood, using interpolated Witten-Bell smoothing."""

    def extract_ngrams(text: str) -> list[str]:
        padded = "\n" * order + re.sub("[^ -~]", "\x7f", text) + "\n"
        return [
            padded[end - order - 1 : end] for end in range(order + 1, len(padded) + 1)
        ]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for example in examples for ngram in extract_ngrams(example)):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    total = 0.0
    for ngram in extract_ngrams(url):
        prob = 1 / 97
        for start in reversed(range(order + 1)):
            if counts := counts_by_context[ngram[start:-1]]:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / len(extract_ngrams(url))


def test_applies_longest_matching_rule_and_classifies_every_row(spark):
    rows = [
        (None if i % 2 else 1, url) for i, url in enumerate(EXPECTED_URL_MATCHES)
    ] * 2
    classified = filter_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), jobs.URL_RULES
    ).collect()
    assert Counter((row.page_id, row.url) for row in classified) == Counter(rows)
    for row in classified:
        *parts, verdict = EXPECTED_URL_MATCHES[row.url]
        assert [row.host, row.path, row.rule] == parts
        assert row.verdict == (
            verdict or (BLOCK if row.block_probability > 0.5 else ALLOW)
        )


@pytest.mark.parametrize(("order", "broadcast_rows"), [(3, 12), (0, 1000)])
def test_likelihood_ratios_match_reference_models(
    spark, monkeypatch, order, broadcast_rows
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_ROWS", broadcast_rows)
    allowed = [
        "http://a.example/docs/1",
        "http://a.example/docs/22",
        "http://b.example/é",
    ]
    blocked = ["http://win-big.example/$$$", "http://win.example/big\tnow"]
    examples = (
        [(url, ALLOW) for url in allowed]
        + [(url, BLOCK) for url in blocked]
        + [("x", None)]
    )
    models = urls.train_url_models(
        spark.createDataFrame(examples, ["url", "verdict"]), order
    )
    query_urls = [
        *allowed,
        *blocked,
        "http://c.example/docs/3",
        "win-big",
        "",
        "\U0001f600",
    ]
    ratios = urls.compute_likelihood_ratios(
        spark.createDataFrame(zip(query_urls), ["url"]), models, order
    )
    expected = {
        u: log_likelihood(u, allowed, order) - log_likelihood(u, blocked, order)
        for u in query_urls
    }
    assert dict(ratios.collect()) == pytest.approx(expected, abs=1e-8)
    assert "Python" not in get_executed_plan(ratios)


def test_job_matches_reference_models_and_calibration(spark, tmp_path):
    rng = random.Random(2)
    sites = {
        "a.com/de": ALLOW,
        "www.example.com/en": ALLOW,
        "b.net/es": BLOCK,
        "c.org/fr": None,
    }
    sites |= {"example.com/en": BLOCK, "b.net/de": None, "a.co/de": None}
    labels = {
        f"http://{site}/{rng.getrandbits(20):x}": sites[site] for site in [*sites] * 12
    }
    spark.createDataFrame(enumerate([*labels] * 2), PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def get_fold(url: str) -> int:
        return int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), signed=True) % 5

    train_urls = {
        label: [url for url in labels if labels[url] == label and get_fold(url)]
        for label in urls.VERDICTS
    }
    ratios = {
        url: log_likelihood(url, train_urls[ALLOW], 4)
        - log_likelihood(url, train_urls[BLOCK], 4)
        for url in labels
    }
    allow_ratios, block_ratios = (
        [ratios[u] for u in labels if labels[u] == label and not get_fold(u)]
        for label in train_urls
    )
    pooled_std = math.sqrt((variance(allow_ratios) + variance(block_ratios)) / 2)
    classified = jobs.url_verdicts(spark, str(tmp_path)).collect()
    assert len(classified) == 2 * len(labels)
    for row in classified:
        ratio = ratios[url := f"http://{row.host}{row.path}"]
        allow_density, block_density = (
            NormalDist(mean(values), pooled_std).pdf(ratio)
            for values in (allow_ratios, block_ratios)
        )
        assert row[-2:] == pytest.approx(
            (ratio, block_density / (allow_density + block_density)), abs=1e-6
        )
        assert row.verdict == (
            labels[url] or (BLOCK if block_density > allow_density else ALLOW)
        )


def test_models_generalize_to_hosts_without_rules(spark):
    rng = random.Random(1)
    vocabulary = {
        ALLOW: ["guide", "history", "manual", "science", "theory"],
        BLOCK: ["bonus", "cash", "jackpot", "prize", "xxl"],
    }

    def generate_url(verdict: str, host: str) -> str:
        return f"https://{host}/{'-'.join(rng.choices(vocabulary[verdict], k=4))}/{rng.random():.3}"

    hosts = {ALLOW: "a.example", BLOCK: "b.example"}
    matched_urls = [
        generate_url(verdict, host)
        for verdict, host in hosts.items()
        for _ in range(150)
    ]
    unmatched_urls = {
        generate_url(verdict, "c.example"): verdict
        for verdict in hosts
        for _ in range(100)
    }
    pages = spark.createDataFrame(
        enumerate([*matched_urls, *unmatched_urls]), PAGES_SCHEMA
    )
    classified = filter_urls(
        pages, [UrlRule(verdict, host, "/") for verdict, host in hosts.items()]
    )
    actual = classified.where("rule IS NULL").collect()
    assert {row.url: row.verdict for row in actual} == unmatched_urls
    assert all(
        abs(row.block_probability - (row.verdict == BLOCK)) < 0.01 for row in actual
    )


def test_calibration_midpoint_lies_between_class_means(spark):
    def fit_calibration(rows):
        return urls.calibrate(
            spark.createDataFrame(rows, "log_ratio double, verdict string")
        )

    rows = [
        (3.0, ALLOW),
        (5.0, ALLOW),
        (-1.0, BLOCK),
        (1.0, BLOCK),
        (9.0, None),
        (8.0, None),
    ]
    assert fit_calibration(rows) == Calibration(slope=2.0, midpoint=2.0)
    assert fit_calibration(rows[1:]) == Calibration()


def test_allows_all_urls_without_rules_and_handles_empty_input(spark):
    pages = spark.createDataFrame([(1, "http://a.example/"), (2, None)], PAGES_SCHEMA)
    assert to_multiset(filter_urls(pages, []), "verdict", "log_ratio") == {
        (ALLOW, 0.0): 2
    }
    assert filter_urls(pages.limit(0), jobs.URL_RULES).collect() == []


def test_preserves_other_columns(spark, tiny):
    pages = jobs.read_table(spark, tiny, "pages").drop("html")
    assert_preserves_other_columns(
        lambda df: filter_urls(df, jobs.URL_RULES), pages, "verdict"
    )
