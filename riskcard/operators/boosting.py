"""Histogram-based gradient-boosted trees for the logistic loss (Friedman, 2002).

Every level of every tree requires a full pass over the data, so each pass must be cheap. Features
are binned once and cached in blocks, at one byte per value. In a pass, each task aggregates row
counts and residuals by node, class and bin, and returns only these histograms. The sums are
integers and rows are sampled by hash, so the trees do not depend on partitioning or row order.

The loss, split criterion and step sizes match MLlib's ``GBTClassifier``, which is too slow on
large tables because it builds and caches several objects per row and tree.
"""

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskcard.cluster import (
    MIN_ROWS_PER_TASK,
    checkpoint,
    collect_bounded,
    register_pickle_by_value,
)
from riskcard.errors import FitError, InvalidInputError
from riskcard.functions.numbers import finite_or_null, ratio_or_zero
from riskcard.operators.frames import CLASS_COUNT_COLUMNS, class_counts
from riskcard.operators.histograms import class_histograms
from riskcard.spec import SEED

register_pickle_by_value(__name__)

GRID_DENSITY = 1024
MAX_ROWS_PER_TASK = 8_000_000
# With more tasks than this, histograms are merged on the executors before being collected.
MAX_SUMS_TO_COLLECT = 64
# Refresh the cached log-odds after this many trees. In between, each pass applies the newer trees.
TREES_PER_CACHE = 15
# Checkpoint the cache after this many trees, so that later refreshes need not reapply them.
TREES_PER_CHECKPOINT = 5 * TREES_PER_CACHE

# Each row adds _ROW_COUNT_INCREMENT plus its fixed-point residual to a single double. A block's
# total stays below 2**53, so both the row count and the residual sum can be unpacked exactly.
_ROWS_PER_BLOCK = 2**16
_RESIDUAL_SCALE = 2**20 - 2
_ROW_COUNT_INCREMENT = 2**36


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 300
    depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    split_candidates: int = 256
    seed: int = SEED

    def __post_init__(self):
        fractions = self.learning_rate, self.row_share, self.feature_share
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise InvalidInputError(
                f"The learning rate and the shares must lie in (0, 1]: {self}"
            )
        if self.trees < 1 or self.depth < 0 or self.split_candidates < 2:
            raise InvalidInputError(
                f"Too few trees, levels or split candidates: {self}"
            )


class Split(NamedTuple):
    """A row goes left if its feature at ``position`` is <= ``cut``, the upper edge of ``bin``."""

    position: int
    bin: int
    cut: float


class Tree(NamedTuple):
    """A decision tree, stored as its splits by level and each leaf's log-odds contribution.

    The children of node ``i`` are ``2 * i`` and ``2 * i + 1``. Without a split, all rows go left.
    """

    levels: list[list[Split | None]]
    leaves: np.ndarray


def fit_boosted_trees(
    df: DataFrame,
    key: str,
    label: str,
    columns: Sequence[str],
    settings: BoostingParams,
) -> list[Tree]:
    """Fit boosted trees on non-null double columns, using balanced class weights."""
    goods, bads, n_rows = df.agg(*class_counts(label), F.count("*")).first()
    if not goods or not bads:
        raise FitError(
            f"The challenger needs both classes: {goods} goods and {bads} bads"
        )
    if goods + bads < n_rows:
        raise InvalidInputError(
            f"{label} is not 0 or 1 in {n_rows - goods - bads} rows"
        )

    cuts = candidate_cuts(df, label, columns, settings.split_candidates)
    checkpointed = checkpoint(
        _build_binned_blocks(df, key, label, columns, cuts, n_rows)
    ).rdd.map(_deserialize_block)
    rng = np.random.default_rng(settings.seed % 2**64)
    trees = []
    n_checkpointed = 0
    while (n_cached := len(trees)) < settings.trees:
        blocks = checkpointed.map(partial(_update_log_odds, trees[n_checkpointed:]))
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if n_cached - n_checkpointed >= TREES_PER_CHECKPOINT:
            blocks.checkpoint()
            checkpointed, n_checkpointed = blocks, n_cached
        try:
            for _ in range(min(TREES_PER_CACHE, settings.trees - n_cached)):
                tree = _fit_tree(
                    blocks, trees[n_cached:], cuts, goods / bads, settings, rng
                )
                # The first tree is a full Newton step from zero log-odds. Later trees follow the
                # gradient of the deviance with respect to half the log-odds.
                step_size = 8 * settings.learning_rate if trees else 4
                trees.append(
                    Tree(tree.levels, (step_size * tree.leaves).astype(np.float32))
                )
        finally:
            blocks.unpersist()
    return trees


def candidate_cuts(
    df: DataFrame, label: str, columns: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return each column's candidate split thresholds in ascending order.

    Low-cardinality columns are cut between all distinct values, others at class-balanced quantiles.
    """
    finite_df = df.withColumns({name: finite_or_null(F.col(name)) for name in columns})
    histogram_df = class_histograms(
        finite_df, columns, label, GRID_DENSITY, 1 / max_bins
    )
    feature_window = Window.partitionBy("position")
    ordered_window = feature_window.orderBy("low")
    class_cdfs = [
        ratio_or_zero(F.sum(n).over(ordered_window), F.sum(n).over(feature_window))
        for n in CLASS_COUNT_COLUMNS
    ]
    quantile_idx = F.col("part")
    high = F.col("high")
    next_low = F.lead("low").over(ordered_window)
    midpoint = high / 2 + next_low / 2
    is_bin_boundary = (F.count("*").over(feature_window) <= max_bins) | (
        quantile_idx > F.lag(quantile_idx, 1, 0).over(ordered_window)
    )
    cut = F.when(midpoint < next_low, midpoint).when(next_low.isNotNull(), high)
    cuts_df = (
        histogram_df.where(F.isnotnull("low"))
        .withColumn("part", F.floor(sum(class_cdfs) / 2 * max_bins))
        .select("position", F.when(is_bin_boundary, cut).alias("cut"))
        .groupBy("position")
        .agg(F.collect_list("cut"))
    )
    cuts = dict(collect_bounded(cuts_df, "features"))
    return [np.sort(cuts.get(position, [])) for position in range(len(columns))]


def _build_binned_blocks(
    df: DataFrame,
    key: str,
    label: str,
    columns: Sequence[str],
    cuts: Sequence[np.ndarray],
    n_rows: int,
) -> DataFrame:
    """Bin the rows into blocks, evenly partitioned to keep all cores busy in every pass."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    n_partitions = min(1 + n_rows // MIN_ROWS_PER_TASK, n_waves * n_cores)
    row_hash = F.xxhash64(key, label, *columns)
    return (
        df.select(
            F.col(label).cast("byte").alias("_label"), row_hash.alias("_hash"), *columns
        )
        .repartition(n_partitions, "_hash")
        .mapInArrow(
            partial(_serialize_blocks, cuts),
            "bins binary, labels binary, hashes binary",
        )
    )


def _serialize_blocks(
    cuts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bin_dtype = np.min_scalar_type(max(map(len, cuts)))
    for table in _rebatch(batches):
        labels, hashes, *values = (column.to_numpy() for column in table.columns)
        bins = np.array([*map(np.searchsorted, cuts, values)], bin_dtype)
        block = {"bins": bins, "labels": labels, "hashes": hashes.astype(np.uint32)}
        yield pa.record_batch(
            {name: [_serialize_array(array)] for name, array in block.items()}
        )


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) > _ROWS_PER_BLOCK:
            yield table[:_ROWS_PER_BLOCK]
            table = table[_ROWS_PER_BLOCK:]
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _deserialize_block(stored: Row) -> tuple[np.ndarray, ...]:
    """Return a block's per-feature bins, labels, hashes and zero-initialised log-odds."""
    bins, labels, hashes = (np.load(io.BytesIO(array)) for array in stored)
    return bins, labels, hashes, np.zeros(len(labels), np.float32)


def _update_log_odds(
    trees: Sequence[Tree], block: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    bins, labels, hashes, log_odds = block
    return bins, labels, hashes, _add_trees(log_odds, bins, trees)


def _fit_tree(
    blocks: RDD,
    newer: Sequence[Tree],
    cuts: Sequence[np.ndarray],
    bad_weight: float,
    settings: BoostingParams,
    rng: np.random.Generator,
) -> Tree:
    """Fit a least-squares tree to the residuals, sampling rows per tree and features per node."""
    hash_coeffs = rng.integers(2**32, size=2, dtype=np.uint32) | np.uint32(1)
    bounds = np.cumsum([0, *(len(feature_cuts) + 1 for feature_cuts in cuts)])
    n_sampled_features = (
        math.ceil(settings.feature_share * len(cuts)) if settings.depth else 0
    )
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), MAX_SUMS_TO_COLLECT))
    )
    levels = []

    def aggregate_histograms(nodes: Sequence[int]) -> np.ndarray:
        accumulate = partial(
            _accumulate_histograms,
            newer,
            tuple(levels),
            nodes,
            bounds,
            hash_coeffs,
            settings.row_share,
        )
        return blocks.mapPartitions(accumulate).treeReduce(np.add, reduce_depth)

    node_sums = aggregate_histograms([0])
    while True:
        splits, leaves, smaller_children = [], [], []
        for node, ((goods, bads), (good_residuals, bad_residuals)) in enumerate(
            node_sums
        ):
            weighted_sums = [
                goods + bad_weight * bads,
                (bad_weight * bad_residuals - good_residuals) / _RESIDUAL_SCALE,
            ]
            histograms = np.split(
                np.array([goods + bads, *weighted_sums]), bounds[1:-1], axis=1
            )
            sampled_features = sorted(rng.permutation(len(cuts))[:n_sampled_features])
            split, counts, means = _best_split(histograms, cuts, sampled_features)
            splits.append(split)
            leaves.extend(means)
            smaller_children.append(2 * node + int(np.argmin(counts)))
        levels.append(splits)
        if len(levels) >= settings.depth:
            return Tree(levels, np.array(leaves))
        # Histogram subtraction: aggregate only the smaller child and derive its sibling's sums.
        child_sums = aggregate_histograms(smaller_children)
        node_sums = np.repeat(node_sums - child_sums, 2, axis=0)
        node_sums[smaller_children] = child_sums


def _best_split(
    histograms: Sequence[np.ndarray],
    cuts: Sequence[np.ndarray],
    sampled_features: Sequence[int],
) -> tuple[Split | None, Sequence[float], Sequence[float]]:
    """Return the split that minimises squared error, with each child's row count and mean residual.

    Each feature's histogram holds the row count, weight and weighted residual per bin.
    """
    count, weight, residual = histograms[0].sum(axis=1)
    best_gain = 0.0
    best = (None, [count, 0], [residual / weight if count else 0.0, 0.0])
    for position in sampled_features:
        left = histograms[position].cumsum(axis=1)
        counts, weights, residuals = np.stack([left, left[:, -1:] - left], axis=1)
        means = residuals / np.where(weights > 0, weights, 1)
        gains = weights[0] * weights[1] * (means[0] - means[1]) ** 2
        if gains[best_bin := int(gains.argmax())] > best_gain:
            split = Split(int(position), best_bin, float(cuts[position][best_bin]))
            best_gain = gains[best_bin]
            best = (split, counts[:, best_bin], means[:, best_bin])
    return best


def _accumulate_histograms(
    newer: Sequence[Tree],
    levels: Sequence[Sequence[Split | None]],
    wanted: Sequence[int],
    bounds: np.ndarray,
    draw: np.ndarray,
    row_share: float,
    blocks: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[np.ndarray]:
    """Yield the count and absolute residual sum of the sampled rows in each ``wanted`` node.

    ``wanted`` is either the root or one child of each node in the last level. Both sums are
    indexed by class and bin, with all features' bins concatenated at the offsets in ``bounds``.
    """
    sums = np.zeros((2, len(wanted), 2, bounds[-1]), np.int64)
    packed = np.empty_like(sums[0])
    max_bins = int(np.diff(bounds).max())
    n_cells = len(wanted) * 2 * max_bins
    for bins, labels, hashes, log_odds in blocks:
        nodes = _assign_nodes(bins, levels)
        is_sampled = hashes * draw[0] + draw[1] <= np.uint32(row_share * (2**32 - 1))
        row_indices = np.flatnonzero(
            is_sampled & reduce(np.logical_or, (nodes == n for n in wanted))
        )
        labels, log_odds, nodes, *bins = (
            _take_unchecked(a, row_indices) for a in (labels, log_odds, nodes, *bins)
        )

        encoded = _encode_residuals(
            _add_trees(log_odds, bins, newer) * (2 * labels - 1)
        )
        offsets = (nodes // 2 * 2 + labels).astype(
            np.min_scalar_type(n_cells)
        ) * max_bins
        for feature_bins, (start, end) in zip(bins, pairwise(bounds), strict=True):
            histogram = np.bincount(offsets + feature_bins, encoded, n_cells)
            packed[..., start:end] = histogram.reshape(-1, 2, max_bins)[
                ..., : end - start
            ]
        sums += np.divmod(packed, _ROW_COUNT_INCREMENT)
    yield sums.swapaxes(0, 1)


def _encode_residuals(margins: np.ndarray) -> np.ndarray:
    """Pack each row's count and absolute residual, reusing one array to stay in the CPU cache."""
    encoded = margins.astype(float)
    with np.errstate(over="ignore"):
        np.exp(encoded, out=encoded)
    encoded += 1
    np.rint(np.divide(_RESIDUAL_SCALE, encoded, out=encoded), out=encoded)
    encoded += _ROW_COUNT_INCREMENT
    return encoded


def _add_trees(
    log_odds: np.ndarray, bins: Sequence[np.ndarray], trees: Sequence[Tree]
) -> np.ndarray:
    log_odds = log_odds.copy()
    for levels, leaves in trees:
        log_odds += _take_unchecked(leaves, _assign_nodes(bins, levels))
    return log_odds


def _assign_nodes(
    bins: Sequence[np.ndarray], levels: Sequence[Sequence[Split | None]]
) -> np.ndarray:
    """Return the index of the node that each row reaches after applying all ``levels``."""
    nodes = np.zeros(len(bins[0]), np.min_scalar_type(2 ** (len(levels) + 1)))
    all_false = np.zeros(len(nodes), bool)
    decisions = []
    for splits in levels:
        goes_right = [
            bins[split.position] > split.bin if split else all_false for split in splits
        ]
        # Each earlier decision selects one of two siblings, like a branchless np.where.
        for decision in reversed(decisions):
            goes_right = [
                left ^ (decision & (left ^ right))
                for left, right in batched(goes_right, 2)
            ]
        decisions += goes_right
        nodes += nodes
        nodes += decisions[-1].view(np.uint8)
    return nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` about twice as fast. The indices must be in range."""
    return values.take(indices, mode="wrap")
