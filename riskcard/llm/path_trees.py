"""Chosen Path trees: randomised trees in which similar sets tend to share a node.

Each node samples a few MinHash signature positions and assigns its sets to children keyed by their
tokens at those positions. It samples just enough positions that two sets at the similarity
threshold share one child on average (Christiani, Pagh and Sivertsen, 2018). Splitting stops at a
small node, or at a dense one, whose sets are too similar for further splits to separate them.

Spark splits nodes level by level until each fits in a task, which then builds its subtree locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint
from riskcard.llm.row_streams import map_batches
from riskcard.llm.texts import sizes_to_offsets, runs

N_TOKENS = 128
# Depth assumed when choosing the initial number of trees. More are added if they turn out deeper.
EXPECTED_DEPTH = 12
# At shallower depths a dense node would still hold many unrelated sets that share a common shingle.
MIN_DENSE_DEPTH = 3
DENSITY_SAMPLE_SIZE = 4
# Larger candidate groups differ from tree to tree, so they are also treated as dense.
MAX_PARTNERS = 32


@dataclass(frozen=True)
class SearchConfig:
    """Tree parameters and the recall model for a pair of sets at the similarity threshold.

    Arrays are indexed by the number of tokens on which the pair agrees. A node is a leaf if its
    weight is at most ``leaf_weight``, and fits in a task if it is at most ``task_weight``.
    """

    similarity: float
    recall: float
    leaf_weight: int = 256
    task_weight: int = 16_384

    @property
    def agreement_odds(self) -> np.ndarray:
        n_matches = np.arange(N_TOKENS + 1)
        p_match = self.similarity
        binomial_coeffs = np.array([math.comb(N_TOKENS, n) for n in n_matches], float)
        return (
            binomial_coeffs
            * p_match**n_matches
            * (1 - p_match) ** (N_TOKENS - n_matches)
        )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds), (1 - self.recall) / 10)
        )

    def expected_recall(self, depths: list[int]) -> float:
        """Return the probability that the pair shares a leaf and meets ``min_agreement``.

        ``depths`` holds the depth of each tree.
        """
        n_matches = np.arange(N_TOKENS + 1)
        min_choices, p_extra_choice = divmod(1 / self.similarity, 1)
        p_miss = [np.zeros(N_TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            p_child_miss = 1 - n_matches / N_TOKENS * (1 - p_miss[-1])
            p_miss.append(
                p_child_miss**min_choices
                * (1 - p_extra_choice + p_extra_choice * p_child_miss)
            )
        p_found = 1 - math.prod(p_miss[depth] for depth in depths)
        return float(
            self.agreement_odds @ (p_found * (n_matches >= self.min_agreement))
        )

    def trees_to_add(self, depths: list[int]) -> int:
        """Return how many more trees the target recall needs, if each is as deep as any so far."""
        depth = max([EXPECTED_DEPTH, *depths])
        return next(
            n
            for n in count()
            if self.expected_recall(depths + [depth] * n) >= self.recall
        )


def build_forest(
    sets: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Find candidate groups and any dense regions from ``set_id``, ``weight`` and ``tokens``.

    Each candidate group is identified by ``tile``. A region is the union of the dense nodes that
    share the same most central set, its ``hub``. Every tree produces dense nodes for the same
    cluster, so merging them avoids repeated comparisons. Independent trees are added until the
    expected recall at their depths reaches the target.
    """
    depths, groups, regions = [], [], []
    while n_trees := search.trees_to_add(depths):
        roots = F.sequence(
            F.lit(len(depths)), F.lit(len(depths) + n_trees - 1).cast("long")
        )
        task_sized, oversized, top_depth = _build_top_levels(
            sets.withColumn("parents", roots), search
        )
        schema = (
            "depth int, hub long, members array<struct<set_id: long, weight: long>>"
        )
        leaves = checkpoint(
            map_batches(
                _group_node_members(task_sized, sets),
                partial(_build_subtrees, search),
                schema,
            )
        )
        depth, n_dense = leaves.agg(F.max("depth"), F.count("hub")).first()
        depths += [max(top_depth, depth or 0)] * n_trees
        groups.append(leaves.where(F.isnull("hub")).select("members"))
        if n_dense:
            by_hub = leaves.where(F.isnotnull("hub")).groupBy("hub")
            regions.append(
                by_hub.applyInArrow(
                    _merge_hub_nodes, "set_id long, weight long, hub long"
                )
            )
        if oversized:
            regions.append(_assign_hubs(reduce(DataFrame.union, oversized)))
    distinct_groups = reduce(DataFrame.union, groups).distinct()
    tiles = distinct_groups.select(
        F.xxhash64("members").alias("tile"), F.inline("members")
    ).drop("weight")
    return tiles, reduce(DataFrame.union, regions).distinct() if regions else None


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's lowest index."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
        labels = labels[labels]
    return labels


def _merge_hub_nodes(nodes: pa.Table) -> pa.Table:
    """Return the distinct members of one hub's nodes.

    The input is bounded: each node fits in a task, and there is at most one per path of the hub set.
    """
    members = pa.Table.from_struct_array(nodes["members"].combine_chunks().flatten())
    distinct_members = members.group_by(members.column_names).aggregate([])
    return distinct_members.append_column(
        "hub", pa.repeat(nodes["hub"][0], len(distinct_members))
    )


def _assign_hubs(oversized: DataFrame) -> DataFrame:
    """Assign each node too large for a task a hub: its member that occurs in the most such nodes."""
    sets = oversized.groupBy("set_id").agg(F.collect_set("node").alias("nodes"))
    hub = F.max(F.struct(F.size("nodes"), "set_id"))["set_id"].alias("hub")
    hubs = sets.withColumn("node", F.explode("nodes")).groupBy("node").agg(hub)
    return oversized.join(broadcast_if_small(hubs), "node").drop("node")


def _build_top_levels(
    frontier: DataFrame, search: SearchConfig
) -> tuple[DataFrame, list[DataFrame], int]:
    """Return the members of task-sized nodes, those of oversized dense nodes, and the depth reached.

    Nodes are only counted, with map-side partial aggregation, so a very large one causes no skew.
    """
    task_sized, dense = [], []
    for depth in count(1):
        members = _expand_frontier(frontier, search.similarity)
        is_similar = _mean_token_agreement() >= search.min_agreement
        is_dense = is_similar if depth >= MIN_DENSE_DEPTH else F.lit(False)
        oversized = checkpoint(
            members.groupBy("node")
            .agg(F.sum("weight").alias("weight"), is_dense.alias("dense"))
            .where(F.col("weight") > search.task_weight)
            .drop("weight")
        )
        n_oversized, n_dense = oversized.agg(F.count("*"), F.count_if("dense")).first()
        oversized = (
            F.broadcast(oversized) if n_oversized <= MAX_BROADCAST_ROWS else oversized
        )
        assignments = members.select("node", F.lit(depth).alias("depth"), "set_id")
        task_sized.append(
            assignments.join(oversized, "node", "left_anti")
            if n_oversized
            else assignments
        )
        if n_dense:
            member_weights = members.select("node", "set_id", "weight")
            dense.append(
                member_weights.join(oversized.where("dense"), "node", "left_semi")
            )
        if n_oversized == n_dense:
            return reduce(DataFrame.union, task_sized), dense, depth
        frontier = checkpoint(
            members.join(oversized.where("NOT dense"), "node", "left_semi")
            .groupBy("set_id", "weight")
            .agg(
                F.first("tokens").alias("tokens"),
                F.collect_set("node").alias("parents"),
            )
        )


def _expand_frontier(frontier: DataFrame, similarity: float) -> DataFrame:
    """Return one row per set and child ``node``. The parent's hash determines the sampled positions."""
    uniform = F.pmod(F.xxhash64("parent"), F.lit(1 << 30)) / (1 << 30)
    n_choices = F.floor(1 / similarity + uniform)
    position = F.pmod(F.xxhash64("parent", "choice"), F.lit(N_TOKENS)).cast("int")
    return (
        frontier.select(
            "set_id", "weight", "tokens", F.explode("parents").alias("parent")
        )
        .withColumn("choice", F.explode(F.sequence(F.lit(1), n_choices)))
        .withColumn("node", F.xxhash64("parent", "choice", F.get("tokens", position)))
    )


def _mean_token_agreement() -> Column:
    """Return an aggregate for the mean number of matching tokens between sampled sets of a node."""
    samples = [
        F.min_by("tokens", F.xxhash64("node", "set_id", F.lit(seed)))
        for seed in range(DENSITY_SAMPLE_SIZE)
    ]
    match_counts = [
        F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False))
        for left, right in pairwise(samples)
    ]
    return sum(match_counts) / len(match_counts)


def _group_node_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Collect each node into one row. Most are singletons and are dropped before joining tokens.

    Tokens are truncated to one byte for use within a task: collisions add comparisons but never
    lose any.
    """
    nodes = members.groupBy("node", "depth").agg(F.collect_list("set_id").alias("ids"))
    non_singletons = nodes.where(F.size("ids") > 1).withColumn(
        "set_id", F.explode("ids")
    )
    byte_tokens = F.transform(
        "tokens", lambda token: (token.bitwiseAND(255) - 128).cast("tinyint")
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("set_id", "weight", "tokens"))
    )
    with_tokens = non_singletons.join(sets.withColumn("tokens", byte_tokens), "set_id")
    return with_tokens.groupBy("node", "depth").agg(sorted_members.alias("members"))


def _build_subtrees(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each node's candidate groups and dense leaves, then a final row with the maximum depth."""
    max_depth = 0
    for batch in batches:
        ids, weights, tokens = batch["members"].flatten().flatten()
        ids, weights = ids.to_numpy(), weights.to_numpy()
        tokens = tokens.flatten().to_numpy().reshape(-1, N_TOKENS)
        bounds = pairwise(sizes_to_offsets(batch["members"].value_lengths().to_numpy()))
        for node, node_depth, span in zip(
            batch["node"].to_pylist(), batch["depth"].to_pylist(), bounds
        ):
            for rows, depth, is_dense in _iter_leaves(
                search, node, node_depth, np.arange(*span), weights, tokens
            ):
                max_depth = max(max_depth, depth)
                for group in (
                    [rows]
                    if is_dense
                    else _find_candidate_groups(search, rows, tokens[rows])
                ):
                    members = list(
                        zip(ids[group].tolist(), weights[group].tolist(), strict=True)
                    )
                    has_hub = is_dense or len(group) > MAX_PARTNERS
                    yield depth, (
                        ids[group[_medoid(tokens[group])]] if has_hub else None
                    ), members
    yield max_depth, None, []


def _medoid(tokens: np.ndarray) -> int:
    """Return the index of the row with the most token matches to the others, the first on a tie."""
    token_keys = tokens.view(np.uint8) + 256 * np.arange(N_TOKENS)
    return np.bincount(token_keys.ravel())[token_keys].sum(axis=1).argmax()


def _iter_leaves(
    search: SearchConfig,
    node: int,
    depth: int,
    rows: np.ndarray,
    weights: np.ndarray,
    tokens: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, bool]]:
    """Yield ``(rows, depth, is_dense)`` for each leaf under a node."""
    if weights[rows].sum() <= search.leaf_weight:
        yield rows, depth, False
        return
    rng = np.random.default_rng(abs(node))
    left, right = tokens[rng.choice(rows, (2, 8 * DENSITY_SAMPLE_SIZE))]
    if (
        depth >= MIN_DENSE_DEPTH
        and (left == right).sum(axis=1).mean() >= search.min_agreement
    ):
        yield rows, depth, True
        return
    for position in rng.integers(
        N_TOKENS, size=int(1 / search.similarity + rng.random())
    ):
        for child in _group_rows_by_key(rows, tokens[rows, position]):
            yield from _iter_leaves(
                search, int(rng.integers(1 << 62)), depth + 1, child, weights, tokens
            )


def _find_candidate_groups(
    search: SearchConfig, rows: np.ndarray, tokens: np.ndarray
) -> list[np.ndarray]:
    """Compare a small node's signatures pairwise and group the matches into connected components."""
    adjacency = (tokens[:, None] == tokens).sum(
        axis=2, dtype=np.uint8
    ) >= search.min_agreement
    return (
        _group_rows_by_key(rows, label_components(adjacency))
        if np.count_nonzero(adjacency) > len(rows)
        else []
    )


def _group_rows_by_key(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Group rows by key, dropping singletons and preserving the input order within each group."""
    order = np.argsort(keys, kind="stable")
    starts, ends = runs(np.diff(keys[order]) == 0)
    return [
        rows[order[start : end + 1]] for start, end in zip(starts, ends, strict=True)
    ]
