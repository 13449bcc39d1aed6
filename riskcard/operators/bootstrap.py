"""Bootstrap confidence intervals for AUC, Gini and KS, with all replicates computed in one pass.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each replicate gives every row a
Poisson(1) weight. Rows with the same label and probabilities are first grouped into one cell,
since the sum of m such draws is one Poisson(m) draw. A cell's draws depend only on a hash of the
cell and the seed, so they are deterministic across repartitioning and task retries, and all models
are evaluated on the same replicates.

The data is never exploded by replicate. Each task holds the replicates as matrix columns and emits
one summary per replicate.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial, reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, register_pickle_by_value, choose_num_partitions
from riskcard.operators.frames import count_rows
from riskcard.spec import SEED

register_pickle_by_value(__name__)

REPLICATES = 300
# Replicate 0 is the original sample, which gives the exact point estimates at no extra cost.
ORIGINAL_REPLICATE = 0

# Among tied scores, bads are visited both before and after the goods. AUC gives each visit half
# weight, the standard rule for ties, and KS counts only the second. Ties therefore need no special
# handling, and even one covering a third of the rows can be split across many tasks.
_BADS_BEFORE, _GOODS, _BADS_AFTER = 0, 1, 2

_MAX_LOOKUP_MEAN = 64
_TABLE_RESOLUTION = 2**16
_CELLS_PER_BLOCK = 1024
_SUMMARY_SCHEMA = (
    "replicate int, goods double, bads double, visits double, lost double, peak double"
)


def metric_intervals(
    scores: DataFrame,
    probability: str,
    label: str,
    replicates: int = REPLICATES,
    seed: int = SEED,
    weight: str | None = None,
) -> DataFrame:
    """Return the exact ``auc``, ``gini`` and ``ks`` with bootstrap means and 95% intervals."""
    metrics_df = replicate_metrics(
        scores, [probability], label, replicates, seed, weight
    )
    return _confidence_intervals(
        metrics_df.withColumn("gini", 2 * F.col("auc") - 1), ["auc", "gini", "ks"]
    )


def gain_intervals(
    scores: DataFrame,
    champion: str,
    challenger: str,
    label: str,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return the challenger's ``auc_gain`` and ``ks_gain`` with paired bootstrap 95% intervals."""
    sign = F.when(F.col("model") == 1, 1).otherwise(-1)
    gains_df = (
        replicate_metrics(scores, [champion, challenger], label, replicates, seed)
        .groupBy("replicate")
        .agg(
            *[F.sum(sign * F.col(name)).alias(f"{name}_gain") for name in ("auc", "ks")]
        )
    )
    return _confidence_intervals(gains_df, ["auc_gain", "ks_gain"])


def replicate_metrics(
    scores: DataFrame,
    probabilities: Sequence[str],
    label: str,
    replicates: int,
    seed: int,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``auc`` and ``ks`` per ``replicate`` and ``model`` (an index into ``probabilities``).

    Only rows scored by every model are used. A single-class replicate has null metrics.
    ``weight`` optionally names a column of frequency weights.
    """
    cells_df = checkpoint(
        scores.dropna(subset=[*probabilities, label])
        .groupBy(*probabilities, (F.col(label) == 1).alias("is_bad"))
        .agg(count_rows(weight).alias("n_rows"))
        .withColumn("hash", F.xxhash64(F.lit(seed), *probabilities, "is_bad"))
    )
    class_counts_df = (
        cells_df.select("is_bad", "n_rows", "hash")
        .mapInPandas(
            partial(_count_classes_by_replicate, replicates),
            "replicate int, goods double, bads double",
        )
        .groupBy("replicate")
        .sum("goods", "bads")
    )
    totals = np.zeros((2, replicates + 1))
    for replicate, goods, bads in class_counts_df.collect():
        totals[:, replicate] = goods, bads

    n_partitions = choose_num_partitions(
        scores.sparkSession, int(totals[:, ORIGINAL_REPLICATE].sum())
    )
    summaries_df = reduce(
        DataFrame.unionByName,
        [
            _range_partition_by_risk(cells_df, probability, n_partitions)
            .mapInPandas(partial(_summarise_partition, *totals), _SUMMARY_SCHEMA)
            .withColumns({"model": F.lit(model), "stretch": F.spark_partition_id()})
            for model, probability in enumerate(probabilities)
        ],
    )
    return _merge_partition_summaries(summaries_df)


class PoissonSampler:
    """Inverse transform sampler using 16-bit uniforms and lookup tables built once per task."""

    def weights(
        self, hashes: np.ndarray, means: np.ndarray, replicates: int
    ) -> np.ndarray:
        """Return one row per cell: its count, then ``replicates`` Poisson draws with that mean."""
        steps = np.arange(1, replicates // 4 + 2, dtype=np.uint64)
        bits = _splitmix64(hashes.view(np.uint64)[:, None], steps)
        uniform = bits.view("<u2")[:, : replicates + 1]
        use_lookup = means <= _MAX_LOOKUP_MEAN
        table_offsets = np.where(use_lookup, means - 1, 0) * _TABLE_RESOLUTION
        weights = self._poisson_quantiles.take(table_offsets[:, None] + uniform).astype(
            float
        )
        if not use_lookup.all():
            weights[~use_lookup] = self._large_quantiles(
                means[~use_lookup, None], uniform[~use_lookup]
            )
        weights[:, ORIGINAL_REPLICATE] = means
        return weights

    @cached_property
    def _poisson_quantiles(self) -> np.ndarray:
        """Concatenated quantile lookup tables for means from 1 to ``_MAX_LOOKUP_MEAN``."""
        means = np.arange(1, _MAX_LOOKUP_MEAN + 1)[:, None]
        outcomes = np.arange(2 * _MAX_LOOKUP_MEAN, dtype=np.uint8)
        pmf = np.cumprod(np.hstack([np.exp(-means), means / outcomes[1:]]), axis=1)
        scaled_cdf = np.rint(np.cumsum(pmf, axis=1) * _TABLE_RESOLUTION).astype(int)
        return np.repeat(
            np.tile(outcomes, len(means)), np.diff(scaled_cdf, prepend=0).ravel()
        )

    @cached_property
    def _normal_quantiles(self) -> np.ndarray:
        levels = (np.arange(_TABLE_RESOLUTION) + 0.5) / _TABLE_RESOLUTION
        return np.fromiter(map(NormalDist().inv_cdf, levels.tolist()), float)

    def _large_quantiles(self, means: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Approximate Poisson quantiles with a normal asymptotic expansion (Giles, 2016)."""
        z = self._normal_quantiles.take(uniform)
        std = np.sqrt(means)
        return np.floor(means + std * z + (z * z + 2) * (1 / 6 - z / (72 * std)))


def _splitmix64(state: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 (Steele, Lea and Flood, 2014) outputs at the given steps."""
    bits = state + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def _weighted_blocks(
    batches: Iterator[pd.DataFrame], column: str, replicates: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a column's values and their bootstrap weights, in blocks that fit the CPU cache."""
    sampler = PoissonSampler()
    for batch in batches:
        values, hashes, means = (
            batch[name].to_numpy() for name in (column, "hash", "n_rows")
        )
        for start in range(0, len(batch), _CELLS_PER_BLOCK):
            block = slice(start, start + _CELLS_PER_BLOCK)
            yield values[block], sampler.weights(
                hashes[block], means[block], replicates
            )


def _count_classes_by_replicate(
    replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    n_rows, bads = np.zeros((2, replicates + 1))
    for is_bad, weights in _weighted_blocks(batches, "is_bad", replicates):
        n_rows += weights.sum(axis=0)
        bads += weights[is_bad].sum(axis=0)
    yield pd.DataFrame(
        {"replicate": range(replicates + 1), "goods": n_rows - bads, "bads": bads}
    )


def _range_partition_by_risk(
    cells_df: DataFrame, probability: str, n_partitions: int
) -> DataFrame:
    """Explode cells into visits, then range-partition and sort them by descending probability."""
    visits = F.when(F.col("is_bad"), F.lit([_BADS_BEFORE, _BADS_AFTER])).otherwise(
        F.lit([_GOODS])
    )
    sort_keys = [F.desc(probability), "visit", "hash"]
    return (
        cells_df.select(probability, "n_rows", "hash", F.explode(visits).alias("visit"))
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _summarise_partition(
    all_goods: np.ndarray, all_bads: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute one sorted partition's partial aggregates per replicate, ignoring earlier partitions.

    ``lost`` counts discordant pairs: the goods ranked above each visit to a bad. ``peak`` is the
    largest gap between the true and false positive rates, scaled by ``all_goods * all_bads``.
    """
    goods, bads, visits, discordant_pairs, max_gap = np.zeros((5, len(all_goods)))
    for visit, weights in _weighted_blocks(batches, "visit", len(all_goods) - 1):
        is_bad = visit != _GOODS
        bad_weights = weights[is_bad]
        weights[is_bad] = 0
        running_goods = np.cumsum(weights, axis=0)
        goods_above = goods + running_goods[is_bad]
        second_visit_weights = bad_weights * (visit[is_bad] == _BADS_AFTER)[:, None]
        gaps = (
            bads + np.cumsum(second_visit_weights, axis=0)
        ) * all_goods - goods_above * all_bads

        max_gap = np.maximum(max_gap, gaps.max(axis=0, initial=0))
        discordant_pairs += (bad_weights * goods_above).sum(axis=0)
        visits += bad_weights.sum(axis=0)
        bads += second_visit_weights.sum(axis=0)
        goods += running_goods[-1]
    summary = {
        "goods": goods,
        "bads": bads,
        "visits": visits,
        "lost": discordant_pairs,
        "peak": max_gap,
    }
    yield pd.DataFrame({"replicate": range(len(all_goods)), **summary})


def _merge_partition_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates, in partition order, into AUC and KS per model and replicate."""
    replicate_window = Window.partitionBy("model", "replicate")
    cumulative_window = replicate_window.orderBy("stretch")
    offsets_df = summaries_df.withColumns(
        {
            "goods_above": F.sum("goods").over(cumulative_window) - F.col("goods"),
            "bads_above": F.sum("bads").over(cumulative_window) - F.col("bads"),
            "all_goods": F.sum("goods").over(replicate_window),
            "all_bads": F.sum("bads").over(replicate_window),
        }
    )
    goods_above = F.col("goods_above")
    total_pairs = F.sum("goods") * F.sum("bads")
    discordant_pairs = F.sum(F.col("lost") + F.col("visits") * goods_above) / 2
    gap_at_start = F.col("bads_above") * F.col("all_goods") - goods_above * F.col(
        "all_bads"
    )
    return offsets_df.groupBy("model", "replicate").agg(
        F.try_divide(total_pairs - discordant_pairs, total_pairs).alias("auc"),
        F.try_divide(F.max(gap_at_start + F.col("peak")), total_pairs).alias("ks"),
    )


def _confidence_intervals(metrics_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute percentile intervals from one row per replicate, ignoring null metrics."""
    is_original = F.col("replicate") == ORIGINAL_REPLICATE
    summaries = []
    for metric in metrics:
        resampled = F.when(~is_original, F.col(metric))
        summaries.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.max(F.when(is_original, F.col(metric))).alias("estimate"),
                F.avg(resampled).alias("mean"),
                F.percentile(resampled, 0.025).alias("lower_95"),
                F.percentile(resampled, 0.975).alias("upper_95"),
                F.count(resampled).cast("int").alias("n_replicates"),
            )
        )
    return metrics_df.agg(F.array(*summaries).alias("metrics")).select(
        F.inline("metrics")
    )
