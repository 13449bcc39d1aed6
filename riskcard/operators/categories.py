"""Binning of categorical string columns of any cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.functions.numbers import sum_or_zero
from riskcard.operators.bin_search import DEFAULT_BIN_RULES, BinRules
from riskcard.operators.frames import class_counts, class_totals, name_positions, stack


def category_bins(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    rules: BinRules = DEFAULT_BIN_RULES,
) -> DataFrame:
    """Count goods and bads per ``feature`` and ``category``, for WoE as with numeric bins.

    Categories below the minimum bin size are grouped under ``bin_kind`` ``rare``, and nulls under
    ``missing``. This bounds the number of bins even for free-text features.
    """
    counts_df = checkpoint(
        stack(df, columns, keep=[label])
        .groupBy("position", "value")
        .agg(*class_counts(label))
    )
    frequency = F.col("goods") + F.col("bads")
    (n_rows,) = (
        counts_df.where(F.col("position") == 0).agg(sum_or_zero(frequency)).first()
    )
    is_frequent = frequency >= math.ceil(n_rows * rules.min_bin_share)
    bin_kind = (
        F.when(F.isnull("value"), "missing")
        .when(is_frequent, "category")
        .otherwise("rare")
    )
    category = F.when(is_frequent, F.col("value"))
    return (
        counts_df.groupBy(
            "position", bin_kind.alias("bin_kind"), category.alias("category")
        )
        .agg(*class_totals())
        .transform(name_positions, columns, "feature")
    )
