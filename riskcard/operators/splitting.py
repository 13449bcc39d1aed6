"""Stratified train/test split with exact class quotas, without shuffling the input rows.

Each row gets a pseudo-random value from a hash of the seed and its key, and the lowest values in
each class go to test. One scan finds the threshold for each quota; the split is then a comparison
with a literal. The result is deterministic regardless of row order, storage or recomputation.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskcard.cluster import run_concurrently
from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.functions.lookups import lookup
from riskcard.operators.frames import class_counts
from riskcard.spec import SAMPLE, SEED, TEST, TRAIN

TEST_SHARE = Fraction(1, 4)
FOLD_COL = "fold"

# By Hoeffding's inequality, the k-th smallest of m uniform random values deviates from k / m
# by more than _WINDOW_MARGIN / sqrt(m) with probability below 1e-17.
_WINDOW_MARGIN = 4.5


def holdout_quotas(
    class_sizes: Mapping[int, int], test_share: Fraction = TEST_SHARE
) -> dict[int, int]:
    """Allocate ``ceil(n * test_share)`` test rows to classes by the largest remainder method."""
    total = sum(class_sizes.values())
    n_test = math.ceil(total * test_share)
    shares = {
        label: Fraction(size * n_test, max(total, 1))
        for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(share) for label, share in shares.items()}
    by_remainder = sorted(shares, key=lambda label: (-(shares[label] % 1), label))
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_by_class(
    rows: DataFrame,
    key: str,
    label: str,
    class_sizes: Mapping[int, int] | None = None,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign labelled rows to train or test in a ``sample_name`` column. Keys must be unique.

    Passing the exact ``class_sizes``, if they are known, saves a scan.
    """
    if class_sizes is None:
        goods, bads = rows.agg(*class_counts(label)).first()
        class_sizes = {0: goods, 1: bads}
    quotas = holdout_quotas(class_sizes, test_share)
    in_test = _within_quotas(rows, key, label, class_sizes, seed, quotas)
    return rows.withColumn(SAMPLE, F.when(in_test, TEST).otherwise(TRAIN))


def assign_stratified_folds(
    rows: DataFrame, key: str, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column to labelled rows. Keys must be unique.

    Within each class, fold sizes differ by at most one. Every fold must contain both classes.
    """
    class_sizes = dict(enumerate(rows.agg(*class_counts(label)).first()))
    if not 2 <= n_folds <= min(class_sizes.values()):
        goods, bads = class_sizes.values()
        raise InvalidInputError(
            f"{goods} goods and {bads} bads make no {n_folds} folds with both"
        )
    build_predicate = partial(_within_quotas, rows, key, label, class_sizes, seed)
    tasks = [
        partial(
            build_predicate,
            {c: size * fold // n_folds for c, size in class_sizes.items()},
        )
        for fold in range(1, n_folds)
    ]
    above_threshold_flags = [
        (~up_to_fold).cast("int")
        for up_to_fold in run_concurrently(rows.sparkSession, *tasks)
    ]
    return rows.withColumn(FOLD_COL, sum(above_threshold_flags, F.lit(1)))


def sample(rows: DataFrame, *names: str) -> DataFrame:
    """Filter rows to the named samples."""
    return rows.where(F.col(SAMPLE).isin(*names))


def require_samples(rows: DataFrame, *names: str) -> None:
    """Raise ``MissingInputError`` if any named sample is empty, listing all the empty ones."""
    missing = [name for name in names if sample(rows, name).isEmpty()]
    if missing:
        raise MissingInputError(f"Missing samples: {', '.join(missing)}")


def sample_sizes(df: DataFrame, label: str) -> DataFrame:
    """Return the row count and bad rate of each sample."""
    return df.groupBy(SAMPLE).agg(
        F.count("*").alias("n_rows"), F.avg(label).alias("bad_rate")
    )


def _within_quotas(
    rows: DataFrame,
    key: str,
    label: str,
    class_sizes: Mapping[int, int],
    seed: int,
    quotas: Mapping[int, int],
) -> Column:
    """Build a predicate that selects each class's quota of rows with the lowest hash values."""
    hash_value = F.xxhash64(F.lit(seed), key).cast("double") / 2.0**64 + 0.5
    predicate = F.lit(False)
    for cut in _find_quota_thresholds(
        rows, key, label, hash_value, class_sizes, quotas
    ):
        in_quota = (hash_value < cut.draw) | (
            (hash_value == cut.draw) & (F.col(key) <= cut.key)
        )
        predicate = predicate | ((F.col(label) == cut.label) & in_quota)
    return predicate


def _find_quota_thresholds(
    rows: DataFrame,
    key: str,
    label: str,
    hash_value: Column,
    class_sizes: Mapping[int, int],
    quotas: Mapping[int, int],
) -> list[Row]:
    """Return the ``label``, hash value (``draw``) and ``key`` of the last row in each class quota.

    The threshold lies in a narrow range with very high probability. Rows below the range are only
    counted; the roughly 9 * sqrt(m) of a class's m rows that fall inside it are ranked.
    """
    quotas = {c: quota for c, quota in quotas.items() if quota}
    if not quotas:
        return []
    expected = lookup({c: quotas[c] / class_sizes[c] for c in quotas}, label)
    margin = lookup(
        {c: _WINDOW_MARGIN / math.sqrt(class_sizes[c]) for c in quotas}, label
    )
    is_candidate = hash_value >= expected - margin
    rank_window = Window.partitionBy("label").orderBy(F.asc_nulls_first("draw"), "key")
    thresholds = (
        rows.where(hash_value <= expected + margin)
        .groupBy(
            F.col(label).alias("label"),
            F.when(is_candidate, hash_value).alias("draw"),
            F.when(is_candidate, F.col(key)).alias("key"),
        )
        .count()
        .withColumn("rank", F.sum("count").over(rank_window))
        .where((F.col("rank") == lookup(quotas, "label")) & F.col("key").isNotNull())
        .collect()
    )
    if len(thresholds) != len(quotas):
        raise InvalidInputError(
            f"Cannot fill the class quotas exactly: {key} must be unique"
        )
    return thresholds
