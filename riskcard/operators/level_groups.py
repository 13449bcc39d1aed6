"""Supervised grouping of categorical levels, with join-based encoding.

A field's cardinality is unbounded, so its levels are kept in a DataFrame. Joining to it maps each
level to its group number, which the rest of the library treats like any numeric feature.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, register_pickle_by_value
from riskcard.operators.bin_search import DEFAULT_BIN_RULES, BinRules, CumulativeCounts
from riskcard.operators.binning import MISSING_BIN
from riskcard.operators.evidence import compute_woe
from riskcard.operators.frames import (
    CLASS_COUNT_COLUMNS,
    class_counts,
    class_totals,
    create_local_df,
    name_positions,
    stack,
)
from riskcard.operators.joins import salted_join

register_pickle_by_value(__name__)

# Group for levels not seen in the development sample. It is empty, so its WoE is neutral.
UNSEEN_GROUP = 0

# Information Values are summed as integer multiples of this unit, so that ties compare exactly.
_IV_UNIT = 2.0**-46


def group_column(field: str) -> str:
    """Return the name of the column that holds a categorical field's group number."""
    return f"{field}_group"


def group_levels(
    df: DataFrame,
    fields: Sequence[str],
    label: str,
    rules: BinRules = DEFAULT_BIN_RULES,
) -> DataFrame:
    """Return the good and bad counts and group (``bin_order``) per ``feature`` and ``level``.

    Levels are compared bytewise and sorted by bad rate; levels with equal rates share a group.
    Adjacent levels are then merged to maximize Information Value, with every group meeting the
    minimum size and containing both classes. Ties prefer fewer cuts, then earlier cuts. Groups are
    numbered from 1, lowest risk first, and nulls go to the missing bin. Each task processes only
    a field's distinct bad rates, which are far fewer than its rows.
    """
    values = stack(
        df.where(F.isnotnull(label)), [F.col(n).cast("string") for n in fields], [label]
    )
    bad_rate = F.when(
        F.isnotnull("level"), F.col("bads") / (F.col("goods") + F.col("bads"))
    )
    levels = checkpoint(
        values.groupBy("position", F.col("value").alias("level"))
        .agg(*class_counts(label))
        .withColumn("rate", bad_rate)
        .transform(name_positions, fields, "feature")
    )

    def find_cuts(rates_pdf: pd.DataFrame) -> pd.DataFrame:
        non_missing = rates_pdf.dropna(subset="rate").sort_values("rate")
        missing_counts = rates_pdf.loc[
            rates_pdf["rate"].isna(), [*CLASS_COUNT_COLUMNS]
        ].sum()
        counts = CumulativeCounts(
            *non_missing[[*CLASS_COUNT_COLUMNS]].to_numpy().T, *missing_counts
        )
        cuts = non_missing["rate"].to_numpy()[find_best_grouping(counts, rules)]
        return rates_pdf[["feature"]].head(1).assign(cuts=[cuts])

    rates = levels.groupBy("feature", "rate").agg(*class_totals())
    cuts = rates.groupBy("feature").applyInPandas(
        find_cuts, "feature string, cuts array<double>"
    )
    group = 1 + F.size(F.filter("cuts", lambda cut: cut <= F.col("rate")))
    bin_order = (
        F.when(F.isnull("level"), MISSING_BIN).otherwise(group).alias("bin_order")
    )
    joined = levels.join(F.broadcast(cuts), "feature")
    return joined.select("feature", "level", bin_order, "goods", "bads")


def find_best_grouping(counts: CumulativeCounts, rules: BinRules) -> list[int]:
    """Return the cut indices that maximize Information Value for cells sorted by bad rate.

    The ascending order already satisfies any trend rule. Uses dynamic programming, working
    backwards to find the best grouping of each suffix of the cells.
    """
    min_rows = counts.rows_for(rules.min_bin_share)
    best_iv = np.full(counts.cells + 1, -np.inf)
    n_groups = np.zeros(counts.cells + 1, int)
    next_cut = np.full(counts.cells + 1, counts.cells)
    best_iv[-1] = 0
    for start in reversed(range(counts.cells)):
        goods = counts.goods - counts.goods[start]
        bads = counts.bads - counts.bads[start]
        is_valid_group = (goods > 0) & (bads > 0) & (goods + bads >= min_rows)
        if len(ends := np.flatnonzero(is_valid_group & np.isfinite(best_iv))):
            good_shares = goods[ends] / counts.all_goods
            bad_shares = bads[ends] / counts.all_bads
            ivs = (good_shares - bad_shares) * np.log(good_shares / bad_shares)
            total_ivs = np.rint(ivs / _IV_UNIT) + best_iv[ends]
            best_ends = ends[total_ivs == total_ivs.max()]
            next_cut[start] = end = best_ends[n_groups[best_ends].argmin()]
            best_iv[start], n_groups[start] = total_ivs.max(), n_groups[end] + 1
    cuts = [int(next_cut[0])]
    while cuts[-1] < counts.cells:
        cuts.append(int(next_cut[cuts[-1]]))
    return cuts[:-1]


def compute_group_woe(levels: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute WoE with one bin per group number, including the missing and unseen groups."""
    default_bins = [
        (name, order, 0, 0) for name in fields for order in (MISSING_BIN, UNSEEN_GROUP)
    ]
    schema = "feature string, bin_order int, goods long, bads long"
    counts = create_local_df(levels.sparkSession, default_bins, schema).unionByName(
        levels.drop("level")
    )
    groups = counts.groupBy("feature", "bin_order").agg(*class_totals())
    return compute_woe(groups).withColumn(
        "lower_bound", F.col("bin_order").cast("double")
    )


def assign_groups(df: DataFrame, levels: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each field's ``group_column``. Nulls stay null; unseen levels get ``UNSEEN_GROUP``."""
    for name in fields:
        field_levels = levels.where((F.col("feature") == name) & F.isnotnull("level"))
        keyed_df = df.withColumn("_level", F.col(name).cast("string"))
        lookup_df = field_levels.select(
            F.col("level").alias("_level"), F.col("bin_order").alias("_group")
        )
        group = F.when(
            F.isnotnull(name), F.coalesce("_group", F.lit(UNSEEN_GROUP))
        ).cast("double")
        joined = salted_join(keyed_df, lookup_df, ["_level"], "left")
        df = joined.withColumn(group_column(name), group).drop("_level", "_group")
    return df
