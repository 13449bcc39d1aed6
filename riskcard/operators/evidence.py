"""Weight of Evidence (WoE) and Information Value (IV), computed from per-bin class counts."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import collect_bounded
from riskcard.functions import divergence
from riskcard.functions.numbers import ratio_or_zero
from riskcard.operators.binning import MISSING_BIN
from riskcard.scorecard import Binner


def compute_woe(bins_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``n_rows``, ``share``, ``bad_rate``, ``woe``, ``iv`` and ``js`` to each bin.

    Shares are relative to all of the feature's rows in the group, including missing values. No
    smoothing is applied: a bin without both classes has zero WoE.
    """
    feature_window = Window.partitionBy(*group_cols, "feature")
    total_goods = F.sum("goods").over(feature_window)
    total_bads = F.sum("bads").over(feature_window)
    n_rows = F.col("goods") + F.col("bads")
    shares = F.col("good_share"), F.col("bad_share")
    return (
        bins_df.withColumns(
            {
                "n_rows": n_rows,
                "share": ratio_or_zero(n_rows, total_goods + total_bads),
                "bad_rate": ratio_or_zero("bads", n_rows),
                "good_share": ratio_or_zero("goods", total_goods),
                "bad_share": ratio_or_zero("bads", total_bads),
            }
        )
        .withColumns(
            {
                "woe": divergence.weight_of_evidence(*shares),
                "iv": divergence.information_value(*shares),
                "js": divergence.jensen_shannon(*shares),
            }
        )
        .drop("good_share", "bad_share")
    )


def rank_features_by_iv(woe_df: DataFrame) -> DataFrame:
    """Rank features by total IV, with a strength band and flags for selection and possible leakage."""
    iv = F.col("iv")
    totals_df = woe_df.groupBy("feature").agg(
        _deterministic_sum("iv").alias("iv"),
        F.count_if(F.col("bin_order") != MISSING_BIN).cast("int").alias("n_data_bins"),
        F.count_if((F.col("goods") > 0) != (F.col("bads") > 0))
        .cast("int")
        .alias("one_class_bins"),
    )
    return totals_df.select(
        "feature",
        "iv",
        F.rank().over(Window.orderBy(iv.desc())).alias("iv_rank"),
        divergence.iv_band(iv).alias("iv_band"),
        "n_data_bins",
        "one_class_bins",
        (iv >= divergence.MIN_USEFUL_IV).alias("selected_for_modeling"),
        (iv > divergence.SUSPICIOUS_IV).alias("review_flag"),
    )


def full_bin_table(woe_df: DataFrame) -> DataFrame:
    """Build the standard binning table: data bins, then ``special``, ``missing`` and ``total``.

    The special row is always empty, because cleaning turns special codes into missing values.
    """
    is_missing = F.col("bin_order") == MISSING_BIN
    last_data_bin = F.max("bin_order").over(Window.partitionBy("feature"))
    bin_kinds = F.when(is_missing, F.lit(["special", "missing", "total"])).otherwise(
        F.lit(["data", "total"])
    )
    bin_kind = F.col("bin_kind")
    bin_order = F.when(bin_kind == "data", F.col("bin_order")).otherwise(
        F.col("last_data_bin")
        + F.array_position(F.lit(["special", "missing", "total"]), bin_kind)
    )
    sum_exprs = [
        F.sum(F.when(bin_kind == "special", 0).otherwise(F.col(name))).alias(name)
        for name in ("n_rows", "share", "goods", "bads", "woe", "iv", "js")
    ]
    is_total = bin_kind == "total"
    return (
        woe_df.withColumn("last_data_bin", last_data_bin)
        .withColumn("bin_kind", F.explode(bin_kinds))
        .groupBy("feature", bin_order.cast("int").alias("bin_order"), "bin_kind")
        .agg(*sum_exprs)
        .select(
            "feature",
            "bin_order",
            "bin_kind",
            "n_rows",
            F.when(is_total, F.signum("n_rows"))
            .otherwise(F.col("share"))
            .alias("share"),
            "goods",
            "bads",
            ratio_or_zero("bads", "n_rows").alias("bad_rate"),
            F.when(~is_total, F.col("woe")).alias("woe"),
            "iv",
            "js",
        )
    )


def collect_binners(woe_df: DataFrame) -> dict[str, Binner]:
    """Collect each feature's WoE bins into a fitted ``Binner`` for encoding and scoring."""
    bins = sorted(
        collect_bounded(woe_df, "bins"), key=lambda row: (row.feature, row.bin_order)
    )
    binners = {}
    for feature, (missing_bin, *data_bins) in groupby(
        bins, key=lambda row: row.feature
    ):
        binners[feature] = Binner(
            splits=tuple(row.lower_bound for row in data_bins[1:]),
            woes=tuple(row.woe for row in data_bins),
            goods=tuple(row.goods for row in data_bins),
            bads=tuple(row.bads for row in data_bins),
            missing_woe=missing_bin.woe,
            missing_goods=missing_bin.goods,
            missing_bads=missing_bin.bads,
        )
    return binners


def _deterministic_sum(column: str) -> Column:
    """Sum over a feature's few bins in sorted order, so that identical features tie exactly."""
    return F.aggregate(
        F.sort_array(F.collect_list(column)), F.lit(0.0), lambda acc, x: acc + x
    )
