"""Population stability index (PSI) for measuring distribution drift from a baseline.

Rows are aggregated to per-bin counts on the map side. PSI is then computed from those counts
using only aggregations and equi-joins, so a variable may have any number of bins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.functions.divergence import floored_share, psi_band, psi_term
from riskcard.functions.lookups import value_at, step_function
from riskcard.functions.numbers import ratio_or_zero, sum_or_zero
from riskcard.operators.bands import inner_edges
from riskcard.operators.frames import (
    null_safe_join,
    create_local_df,
    name_positions,
    outer_join_by_key,
    stack,
)
from riskcard.operators.quantiles import evenly_spaced_levels, exact_quantiles
from riskcard.operators.scoring import woe_column
from riskcard.scorecard import Scorecard

PSI_BINS = 10


@dataclass(frozen=True)
class Distribution:
    """A variable's fixed bin edges and baseline row counts.

    Attributes:
        edges: Inner edges of the bins, which are numbered from 1. None if the baseline had at most
            one distinct value, in which case each distinct value is its own bin.
        counts: Baseline row count per bin. Missing values are counted under the key None.
        right_closed: Whether a value equal to an edge belongs to the bin below it.
    """

    edges: Sequence[float] | None
    counts: Mapping[float | None, int]
    right_closed: bool = True

    @classmethod
    def of_feature(cls, card: Scorecard, feature: str) -> "Distribution":
        """Build a distribution from a scorecard feature's bins and development counts."""
        binner = card.binners[feature]
        counts = dict(
            enumerate(map(sum, zip(binner.goods, binner.bads, strict=True)), 1)
        )
        counts[None] = binner.missing_goods + binner.missing_bads
        return cls(card.reachable_splits(feature), counts, right_closed=False)

    def bin_of(self, column: str) -> Column:
        if self.edges is None:
            return F.col(column)
        bin_numbers = [float(bin_no) for bin_no in range(1, len(self.edges) + 2)]
        return step_function(
            column, self.edges, bin_numbers, right_closed=self.right_closed
        )


Baseline = Mapping[str, Distribution]


def fit_baseline(
    expected_df: DataFrame, columns: Sequence[str], n_bins: int = PSI_BINS
) -> Baseline:
    """Fit exact quantile bins for each column, with unbounded first and last bins.

    A nearly constant column gets a single data bin, so only drift in its missing rate is
    detectable. Use ``Distribution.of_feature`` or custom edges for finer-grained monitoring.
    """
    baseline = {}
    for name, quantiles in exact_quantiles(
        expected_df, columns, evenly_spaced_levels(n_bins)
    ).items():
        values = quantiles.distinct(evenly_spaced_levels(n_bins))
        if len(values) < 2:
            edges = None
            counts = dict.fromkeys(values, quantiles.count)
        else:
            edges = inner_edges(quantiles, n_bins)
            ranks = [0, *map(quantiles.count_up_to, edges), quantiles.count]
            counts = dict(enumerate((high - low for low, high in pairwise(ranks)), 1))
        baseline[name] = Distribution(edges, counts | {None: quantiles.missing})
    return baseline


def assign_baseline_bins(actual_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Replace the value of each baseline variable with its bin."""
    return actual_df.withColumns(
        {name: dist.bin_of(name) for name, dist in baseline.items()}
    )


def count_baseline_bins(
    binned_df: DataFrame, baseline: Baseline, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``actual_rows`` per group, ``variable`` and ``bin``; additive across batches."""
    return (
        stack(binned_df, list(baseline), keep=by)
        .groupBy(*by, "position", F.col("value").alias("bin"))
        .agg(F.count("*").alias("actual_rows"))
        .transform(name_positions, list(baseline), "variable")
    )


def compare_to_baseline(
    counts_df: DataFrame, baseline: Baseline, by: Sequence[str] = ()
) -> DataFrame:
    """Align each group's ``count_baseline_bins`` with the baseline and compute ``psi_terms``."""
    counts_df = checkpoint(counts_df)
    expected_df = _baseline_table(counts_df.sparkSession, baseline)
    if by:
        groups_df = counts_df.select(*by, "variable").distinct()
        expected_df = groups_df.join(F.broadcast(expected_df), "variable")
    aligned_df = (
        expected_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*by, "variable", "bin")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("expected_rows", "actual_rows")
            ]
        )
    )
    return psi_terms(aligned_df, by)


def psi_terms(aligned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add floored shares and ``psi_term`` to bins with ``expected_rows`` and ``actual_rows``.

    Without groups there is just one total per variable, so the totals are safe to broadcast.
    """
    keys = [*by, "variable"]
    totals_df = aligned_df.groupBy(keys).agg(
        F.sum("expected_rows").alias("all_expected"),
        F.sum("actual_rows").alias("all_actual"),
    )
    expected_share = floored_share(F.col("expected_rows"), F.col("all_expected"))
    actual_share = floored_share(F.col("actual_rows"), F.col("all_actual"))
    return (
        null_safe_join(aligned_df, totals_df if by else F.broadcast(totals_df), keys)
        .withColumns({"expected_share": expected_share, "actual_share": actual_share})
        .withColumn(
            "psi_term", psi_term(F.col("expected_share"), F.col("actual_share"))
        )
        .drop("all_expected", "all_actual")
    )


def aggregate_psi(terms_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``psi`` and counts per group and variable. PSI is null if either side is empty."""
    n_missing = sum_or_zero(F.when(F.isnull("bin"), F.col("actual_rows")))
    is_non_empty = F.col("expected_rows") + F.col("actual_rows") > 0
    return terms_df.groupBy(*by, "variable").agg(
        F.sum("actual_rows").alias("n_rows"),
        n_missing.alias("n_missing"),
        ratio_or_zero(n_missing, F.sum("actual_rows")).alias("missing_share"),
        F.count_if(is_non_empty).cast("int").alias("n_bins"),
        F.sum("psi_term").alias("psi"),
        psi_band(F.sum("psi_term")).alias("interpretation"),
    )


def compute_psi(
    actual_df: DataFrame, baseline: Baseline, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the PSI of every baseline variable for each group in ``actual_df``."""
    counts_df = count_baseline_bins(
        assign_baseline_bins(actual_df, baseline), baseline, by
    )
    return aggregate_psi(compare_to_baseline(counts_df, baseline, by), by)


def psi_by_bin(expected_df: DataFrame, actual_df: DataFrame, column: str) -> DataFrame:
    """Return one column's per-bin PSI terms, with the bounds of each right-closed data bin.

    The result is empty if ``actual_df`` is empty or ``expected_df`` has too few values to bin.
    """
    baseline = fit_baseline(expected_df, [column])
    edges = baseline[column].edges
    bin_no = F.col("bin").cast("int")
    return (
        compare_to_baseline(
            count_baseline_bins(assign_baseline_bins(actual_df, baseline), baseline),
            baseline,
        )
        .where(F.lit(edges is not None) & F.isnotnull("bin") & F.isnotnull("psi_term"))
        .select(
            bin_no.alias("bin_no"),
            value_at(edges or [], bin_no - 2).cast("double").alias("lower_bound"),
            value_at(edges or [], bin_no - 1).cast("double").alias("upper_bound"),
            "expected_rows",
            "actual_rows",
            "expected_share",
            "actual_share",
            "psi_term",
        )
    )


def points_shift(
    encoded_df: DataFrame, card: Scorecard, by: Sequence[str]
) -> DataFrame:
    """Compare current and development mean points per group and selected feature.

    PSI shows that a feature drifted; this gives the direction and size in score points. A group's
    ``points_shift`` values sum to the change in its mean score.
    """
    entries = []
    for name in card.selected_names:
        development_points = card.points(name, card.binners[name].mean_woe)
        mean_points = card.points(name, F.avg(woe_column(name)))
        entries.append(F.struct(F.lit(name), F.lit(development_points), mean_points))
    entry_type = (
        "array<struct<feature string, development_points double, mean_points double>>"
    )
    return (
        encoded_df.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*entries).cast(entry_type).alias("entries"),
        )
        .select(*by, "n_rows", F.inline("entries"))
        .withColumn("points_shift", F.col("mean_points") - F.col("development_points"))
    )


def categorical_psi(
    df: DataFrame, columns: Sequence[str], is_actual: Column
) -> DataFrame:
    """Compute the PSI of string columns between the expected and actual subsets of ``df``.

    Each distinct value, including null, is a bin. Rows where ``is_actual`` is null are not counted.
    """
    aligned_df = (
        stack(df, columns, keep=[is_actual.alias("is_actual")])
        .groupBy("position", F.col("value").alias("bin"))
        .agg(
            F.count_if(~F.col("is_actual")).alias("expected_rows"),
            F.count_if("is_actual").alias("actual_rows"),
        )
    )
    psi_df = aggregate_psi(
        psi_terms(checkpoint(name_positions(aligned_df, columns, "variable")))
    )
    return outer_join_by_key("variable", columns, psi_df).fillna(
        0, ["n_rows", "n_missing", "n_bins"]
    )


def _baseline_table(spark: SparkSession, baseline: Baseline) -> DataFrame:
    rows = [
        (name, None if bin_no is None else float(bin_no), count)
        for name, distribution in baseline.items()
        for bin_no, count in distribution.counts.items()
    ]
    return create_local_df(
        spark, rows, "variable string, bin double, expected_rows long"
    )
