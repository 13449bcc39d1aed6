"""Running totals over groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, get_shuffle_partitions
from riskcard.operators.buckets import assign_buckets

RANGES_PER_TASK = 4


def add_descending_cumulative_sums(
    counts_df: DataFrame,
    value_col: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's cumulative sum in descending ``value_col`` order, and its group total.

    ``counts_df`` has one row per group and value; rows with a null value are dropped. For a
    measure ``m``, the new columns are ``m_so_far`` (including the current row) and ``all_m``.

    A window over a whole group would run in a single task. Instead, values are bucketed into
    ranges of roughly equal row count, and the window is partitioned by group and range. Each
    partition starts with an offset row holding the sums of the higher ranges, which avoids a join.
    """
    counts_df = checkpoint(counts_df).where(F.isnotnull(value_col))
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(counts_df.sparkSession)
    levels = [step / n_ranges for step in range(1, n_ranges)]
    splits = sorted(
        filter(
            math.isfinite,
            set(counts_df.approxQuantile(value_col, levels, 0.5 / n_ranges)),
        )
    )
    bucketed_df = assign_buckets(
        counts_df.withColumn("_range", F.col(value_col)), {"_range": splits}
    )

    group_window = Window.partitionBy(*by).orderBy(F.desc("_range"))
    higher_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "_range")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *by,
            "_range",
            *[F.sum(name).over(all_ranges).alias(f"all_{name}") for name in measures],
            *[F.sum(name).over(higher_ranges).alias(name) for name in measures],
        )
    )

    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(F.desc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in measures
    }
    group_totals = {
        f"all_{name}": F.first(f"all_{name}").over(running_window) for name in measures
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .where(F.col(value_col).isNotNull())
        .drop("_range")
    )
