"""Compact, mergeable summaries of numeric columns for profiling any range of periods.

Counts, min/max and sums merge exactly. Quantiles use a KLL sketch and distinct counts use a
HyperLogLog sketch; merging does not increase their error. Each summary stays under 70 kB.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import coalesce_to_parallelism
from riskcard.operators.frames import name_positions, stack
from riskcard.operators.joins import interval_join

# A KLL sketch of this size has a rank error below 0.15% at 99% confidence.
KLL_SIZE = 2000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
LEVELS = {"p01": 0.01, "median": 0.5, "p99": 0.99}


def build_period_summaries(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Build one summary per ``period_col`` date and ``feature`` in a single scan.

    Nulls count as missing. Sketches are built on the map side, so a skewed period shuffles no more
    data than the others.
    """
    value_hash = F.when(F.isnotnull("value"), F.xxhash64("value"))
    return (
        stack(coalesce_to_parallelism(df), columns, [period_col])
        .groupBy(period_col, "position")
        .agg(
            F.count("value").alias("non_null_count"),
            F.count_if(F.isnull("value")).alias("missing_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
            F.kll_sketch_agg_double("value", KLL_SIZE).alias("rank_sketch"),
            F.hll_sketch_agg(value_hash, HLL_LOG_REGISTERS).alias("distinct_sketch"),
        )
        .transform(name_positions, columns, "feature")
    )


def profile_ranges(
    summaries_df: DataFrame, ranges_df: DataFrame, period_col: str
) -> DataFrame:
    """Profile each feature over each date range, from ``first_day`` to ``last_day`` inclusive.

    A null endpoint is unbounded, and the other columns of ``ranges_df`` identify the range. Ranges
    without summaries are omitted. A feature with no values in a range has a distinct count of zero
    and null statistics.
    """
    range_keys = ranges_df.drop("first_day", "last_day").columns
    intervals_df = ranges_df.select(
        *range_keys,
        F.unix_date("first_day").alias("lower_bound"),
        (F.unix_date("last_day") + 1).alias("upper_bound"),
    )
    joined_df = interval_join(
        summaries_df.withColumn("_day", F.unix_date(period_col)),
        intervals_df,
        [],
        "_day",
    )
    n_values = F.sum("non_null_count")
    sketch = F.kll_merge_agg_double("rank_sketch", KLL_SIZE)
    p01, median, p99 = (
        F.when(
            n_values > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(level))
        ).alias(name)
        for name, level in LEVELS.items()
    )
    return joined_df.groupBy(*range_keys, "feature").agg(
        n_values.alias("non_null_count"),
        F.sum("missing_count").alias("missing_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("unique_count"),
        F.min("min_value").alias("min_value"),
        p01,
        median,
        F.try_divide(F.sum("total"), n_values).alias("mean"),
        p99,
        F.max("max_value").alias("max_value"),
    )
