"""A URL filter that generalizes a few rules to all URLs using character n-gram language models.

One Markov model is trained on the URLs that the rules allow, and another on those they block. Both
interpolate all orders up to a limit with Witten-Bell smoothing, so a long context is weighted by
how often it was observed. A URL's score is its per-character log-likelihood ratio, which is
calibrated to a probability on held-out, rule-labeled URLs.

Every step is a DataFrame operation, and the models are tables that may be of any size.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import MAX_BROADCAST_ROWS, checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import (
    column,
    salted_left_join,
    lookup_trie_path,
    select_most_frequent,
    unique_column_names,
)

VERDICTS = ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5

# Printable ASCII, plus one symbol for all other characters and one for the URL boundary.
ALPHABET_SIZE = 95 + 2
OTHER, EDGE = "\x7f", "\n"
# In a trie key, stands for any symbol observed after the context.
WILDCARD = "\t"
# Log-ratios are summed as integer multiples of this, so results don't depend on summation order.
RESOLUTION = 1e-9


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps a log-likelihood ratio to a block probability."""

    slope: float = 1.0
    midpoint: float = 0.0

    def block_probability(self, log_ratio: Column) -> Column:
        return 1 / (1 + F.exp(self.slope * (log_ratio - self.midpoint)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_above: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL by the longest matching rule, falling back to the models.

    Adds the columns ``host``, ``path``, ``rule``, ``log_ratio`` (per character; positive when a
    URL resembles the allowed ones), ``block_probability`` and ``verdict``.

    URLs are deduplicated before training, and rows with the same URL get the same verdict. A null
    URL is treated as empty. A URL without ``://`` has no host or path, so the models classify it.
    A probability of exactly ``block_above`` is allowed, as is every URL if no rule matches any.
    """
    if order < 0 or any(rule.verdict not in VERDICTS for rule in rules):
        raise InvalidInputError(
            f"The order must be 0 or more, and verdicts one of {VERDICTS}"
        )
    key_col, ratio_col = unique_column_names(pages, "key", "evidence")
    keyed_df = pages.withColumn(key_col, F.coalesce(column(url_col), F.lit("")))

    urls = checkpoint(keyed_df.select(F.col(key_col).alias("url")).distinct())
    label = match_longest_rule(F.col("url"), rules)["verdict"].alias("verdict")
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    models = train_url_models(urls.where(~is_holdout).select("url", label), order)
    ratios = checkpoint(compute_likelihood_ratios(urls, models, order))
    calibration = calibrate(ratios.where(is_holdout).select("log_ratio", label))

    host, path = parse_host_and_path(F.col(key_col))
    rule_match = match_longest_rule(F.col(key_col), rules)
    probability = calibration.block_probability(F.col(ratio_col))
    model_verdict = F.when(probability > block_above, BLOCK).otherwise(ALLOW)
    new_cols = {
        "host": host,
        "path": path,
        "rule": rule_match["rule"],
        "log_ratio": F.col(ratio_col),
        "block_probability": probability,
        "verdict": F.coalesce(rule_match["verdict"], model_verdict),
    }
    scored_df = salted_left_join(
        keyed_df, ratios.toDF(key_col, ratio_col), key_col, spread_by=column(id_col)
    )
    return scored_df.withColumns(new_cols).drop(key_col, ratio_col)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and the path that follow the first ``://``."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Ties go to the first."""
    host, path = parse_host_and_path(url)
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def train_url_models(examples: DataFrame, order: int) -> DataFrame:
    """Train both models as one trie from ``url`` and ``verdict`` rows, skipping null verdicts.

    Each key is a context followed by a symbol or by ``WILDCARD``. For each verdict, its node holds
    the occurrence count and the number of distinct symbols observed.
    """
    ngrams = (
        _explode_ngrams(examples.where(F.isnotnull("verdict")), order, "verdict")
        .groupBy("gram")
        .agg(*[F.count_if(F.col("verdict") == name).alias(name) for name in VERDICTS])
    )
    suffixes = F.array(
        *[F.right("gram", F.lit(length + 1)) for length in range(order + 1)]
    )
    totals = [F.sum(name).alias(name) for name in VERDICTS]
    edges = (
        ngrams.select(F.explode(suffixes).alias("edge"), *VERDICTS)
        .groupBy("edge")
        .agg(*totals)
    )
    keys = F.explode(F.array("edge", _context_key(F.col("edge"))))
    distinct_counts = [
        F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in VERDICTS
    ]
    nodes = edges.select(keys.alias("key"), *VERDICTS).groupBy("key")
    return checkpoint(nodes.agg(F.struct(*totals, *distinct_counts).alias("node")))


def compute_likelihood_ratios(
    urls: DataFrame, models: DataFrame, order: int
) -> DataFrame:
    """Compute each distinct URL's ``log_ratio`` in nats per character, including the end marker.

    Frequent n-grams are broadcast, so the join on the remaining n-grams has no skewed keys.
    """
    digests = urls.select("url", F.unhex(F.md5("url")).alias("digest"))
    ngrams = _explode_ngrams(digests, order, "digest")
    counts = ngrams.groupBy("gram").agg(F.count("*").alias("n"))
    ngram_ratios = checkpoint(
        counts.join(_compute_ngram_ratios(counts, models, order), "gram")
    )
    frequent = F.broadcast(select_most_frequent(ngram_ratios, MAX_BROADCAST_ROWS))
    scored_df = ngrams.join(frequent, "gram").unionByName(
        ngrams.join(frequent, "gram", "left_anti").join(ngram_ratios, "gram")
    )
    mean = (F.sum("steps") * RESOLUTION / F.count("*")).alias("log_ratio")
    return digests.join(scored_df.groupBy("digest").agg(mean), "digest").select(
        "url", "log_ratio"
    )


def calibrate(holdout_df: DataFrame) -> Calibration:
    """Fit a Gaussian to each verdict's ``log_ratio``, with a shared variance and equal priors.

    The priors are equal because rule match counts say nothing about the unmatched URLs. If there
    are too few rows, or allowed URLs do not score higher, the default calibration is returned,
    which classifies by the sign of the ratio.
    """
    moments = holdout_df.groupBy("verdict").agg(
        F.avg("log_ratio").alias("mean"), F.var_samp("log_ratio").alias("variance")
    )
    stats = {row.verdict: row for row in moments.dropna().collect()}
    if stats.keys() != set(VERDICTS):
        return Calibration()
    mean_diff = stats[ALLOW].mean - stats[BLOCK].mean
    variance = (stats[ALLOW].variance + stats[BLOCK].variance) / 2
    if mean_diff <= 0 or variance <= 0:
        return Calibration()
    return Calibration(
        slope=mean_diff / variance, midpoint=stats[BLOCK].mean + mean_diff / 2
    )


def _explode_ngrams(urls: DataFrame, order: int, keep: str) -> DataFrame:
    """Explode each URL into one n-gram row per character, plus one for the end marker."""
    symbols = F.regexp_replace("url", "[^ -~]", OTHER)
    # Cast to binary because slicing bytes takes constant time, unlike slicing characters.
    padded = F.concat(F.lit(EDGE * order), symbols, F.lit(EDGE)).cast("binary")
    starts = F.sequence(F.lit(1), F.length("padded") - order)
    ngram = F.col("padded").substr(F.col("start"), F.lit(order + 1)).cast("string")
    return (
        urls.select(keep, padded.alias("padded"))
        .select(keep, "padded", F.explode(starts).alias("start"))
        .select(keep, ngram.alias("gram"))
    )


def _compute_ngram_ratios(
    ngrams: DataFrame, models: DataFrame, order: int
) -> DataFrame:
    """Compute the allow/block log-ratio of each n-gram's last symbol, in ``RESOLUTION`` steps."""
    edges = [F.right("gram", F.lit(length + 1)) for length in range(order + 1)]
    nodes_df = lookup_trie_path(
        ngrams, "gram", edges + [_context_key(edge) for edge in edges], models
    )

    def log_probability(verdict: str) -> Column:
        probability = F.lit(1 / ALPHABET_SIZE)
        for length in range(order + 1):
            edge, context = F.col("nodes")[length], F.col("nodes")[len(edges) + length]
            count, total = (
                F.coalesce(node[verdict], F.lit(0)) for node in (edge, context)
            )
            n_distinct = F.greatest(context[f"{verdict}_kinds"], F.lit(1))
            probability = (count + n_distinct * probability) / (total + n_distinct)
        return F.log(probability)

    steps = F.round((log_probability(ALLOW) - log_probability(BLOCK)) / RESOLUTION)
    return nodes_df.select("gram", steps.cast("long").alias("steps"))


def _context_key(edge: Column) -> Column:
    return F.concat(F.left(edge, F.length(edge) - 1), F.lit(WILDCARD))
