"""Data quality statistics for a raw table. Each operator processes all its columns together."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, collect_bounded, coalesce_to_parallelism
from riskcard.functions.lookups import lookup, value_at, step_function
from riskcard.functions.sketches import sketch_distinct_count, sketch_quantiles
from riskcard.operators.cleaning import (
    apply_caps,
    parse_numeric_columns,
    require_binary_label,
)
from riskcard.operators.frames import (
    create_local_df,
    name_positions,
    outer_join_by_key,
    require_columns,
    stack,
)
from riskcard.operators.quantiles import exact_quantiles
from riskcard.spec import Dataset, Feature

PROFILE_LEVELS = {
    "p01": Fraction("0.01"),
    "median": Fraction("0.5"),
    "p99": Fraction("0.99"),
}
TAIL_LEVELS = {
    f"p{percent:02}": Fraction(percent, 100) for percent in (1, 5, 50, 95, 99)
}
PROFILE_STATISTICS = ("min_value", "p01", "median", "mean", "p99", "max_value")
HISTOGRAM_BINS = 50


class CountProfile(NamedTuple):
    """Count-based reports for a raw table. Reading them does not rescan the source."""

    labels: DataFrame
    sentinels: DataFrame
    findings: DataFrame


def compute_count_profile(
    raw_df: DataFrame, dataset: Dataset, rules: Mapping[str, Column]
) -> CountProfile:
    """Validate that the label is binary and count labels, sentinels and rule matches in one scan."""
    require_columns(raw_df, [dataset.label, *dataset.feature_names])
    label = F.col(dataset.label).try_cast("double")
    class_conditions = {None: F.isnull(dataset.label), 0: label == 0, 1: label == 1}
    counts_df = checkpoint(
        parse_numeric_columns(raw_df, dataset.feature_names).agg(
            F.array(*map(F.count_if, class_conditions.values())).alias("class_sizes"),
            _sentinel_counts(dataset.features).alias("sentinels"),
            F.struct(*_rule_counts(label, rules)).alias("findings"),
        )
    )
    n_rows, class_sizes = counts_df.select("findings.n_rows", "class_sizes").first()
    require_binary_label(n_rows - sum(class_sizes))
    label_rows = [
        (value, n, n / n_rows)
        for value, n in zip(class_conditions, class_sizes, strict=True)
        if n
    ]
    return CountProfile(
        create_local_df(
            raw_df.sparkSession,
            label_rows,
            f"`{dataset.label}` int, n_rows long, share double",
        ),
        counts_df.select(F.inline("sentinels")),
        counts_df.select("findings.*"),
    )


def add_tail_statistics(
    findings_df: DataFrame, profile_df: DataFrame, long_tailed: Sequence[str]
) -> DataFrame:
    """Add p99 and max from a ``column_profile`` to count findings, matching ``summary_findings``."""
    stats_by_column = {
        row.column_name: row for row in collect_bounded(profile_df, "profiled columns")
    }
    return findings_df.withColumns(
        {
            f"{name}_{suffix}": F.lit(stats_by_column[name][statistic]).cast("double")
            for name in long_tailed
            for suffix, statistic in {"p99": "p99", "max": "max_value"}.items()
        }
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type, null count, exact distinct count, range, mean and quantiles.

    For string columns, counts use the raw strings and statistics use only the numeric values.
    """
    dtypes = dict(df.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    other_cols = [name for name in columns if dtypes[name] != "string"]
    numeric_df = parse_numeric_columns(df, columns)
    profile_df = outer_join_by_key(
        "column_name",
        columns,
        *[
            _exact_counts(source_df, cols)
            for source_df, cols in [(df, string_cols), (numeric_df, other_cols)]
            if cols
        ],
        _quantile_table(numeric_df, columns, PROFILE_LEVELS),
    ).fillna(0, ["non_null_count", "missing_count", "unique_count"])
    total_count = F.col("non_null_count") + F.col("missing_count")
    return profile_df.select(
        "column_name",
        lookup({name: dtypes[name] for name in columns}, "column_name").alias(
            "data_type"
        ),
        "non_null_count",
        "missing_count",
        F.try_divide("missing_count", total_count).alias("missing_share"),
        "unique_count",
        *PROFILE_STATISTICS,
    )


def estimated_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in one scan, using sketches for distinct counts and quantiles."""
    approx_stats_df = _aggregate_per_column(
        coalesce_to_parallelism(parse_numeric_columns(df, columns)),
        columns,
        F.count("value").alias("non_null_count"),
        F.count_if(F.isnull("value")).alias("missing_count"),
        sketch_distinct_count("value").alias("unique_count"),
        sketch_quantiles("value", PROFILE_LEVELS.values()).alias("quantiles"),
        *_range_and_mean(),
    ).withColumns(
        {name: F.get("quantiles", i) for i, name in enumerate(PROFILE_LEVELS)}
    )
    count_cols = ["non_null_count", "missing_count", "unique_count"]
    profile_df = outer_join_by_key("column_name", columns, approx_stats_df).fillna(
        0, count_cols
    )
    return profile_df.select("column_name", *count_cols, *PROFILE_STATISTICS)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, range and exact percentiles."""
    numeric_df = parse_numeric_columns(df, columns)
    moments_df = _aggregate_per_column(
        numeric_df,
        columns,
        F.count("value").alias("n_values"),
        F.stddev_samp("value").alias("std_dev"),
        *_range_and_mean(),
    )
    percentiles_df = _quantile_table(numeric_df, columns, TAIL_LEVELS)
    summary_df = outer_join_by_key("column_name", columns, moments_df, percentiles_df)
    return summary_df.fillna(0, ["n_values"]).select(
        "column_name",
        "n_values",
        "mean",
        "std_dev",
        "min_value",
        *TAIL_LEVELS,
        "max_value",
    )


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the count and share of each label, treating null as a separate class."""
    counts_df = df.groupBy(label).agg(F.count("*").alias("n_rows"))
    return counts_df.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    )


def count_sentinels(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return the row count and share for each feature's sentinel values, including zero counts."""
    numeric_df = parse_numeric_columns(
        df, [feature.name for feature in features if feature.sentinels]
    )
    return numeric_df.agg(_sentinel_counts(features).alias("entries")).select(
        F.inline("entries")
    )


def rank_by_missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank the numeric columns that have missing values by descending missing count."""
    counts_df = _aggregate_per_column(
        parse_numeric_columns(df, columns),
        columns,
        F.count_if(F.isnull("value")).alias("missing_count"),
        F.avg(F.isnull("value").cast("int")).alias("missing_share"),
    )
    return counts_df.where(F.col("missing_count") > 0).withColumn(
        "missing_rank", F.rank().over(Window.orderBy(F.desc("missing_count")))
    )


def summary_findings(
    numeric_df: DataFrame,
    label: str,
    rules: Mapping[str, Column],
    long_tailed: Sequence[str],
) -> DataFrame:
    """Return one row with the row count, bad rate, rule match counts and tail statistics.

    Each rule adds the columns ``<rule>`` and ``<rule>_share``; each long-tailed column adds
    ``<column>_p99`` and ``<column>_max``.
    """
    agg_exprs = _rule_counts(F.col(label), rules)
    level = PROFILE_LEVELS["p99"]
    for name, quantiles in exact_quantiles(numeric_df, long_tailed, [level]).items():
        agg_exprs.append(F.lit(quantiles.at(level)).cast("double").alias(f"{name}_p99"))
        agg_exprs.append(F.max(name).alias(f"{name}_max"))
    return numeric_df.agg(*agg_exprs)


def capped_histogram(numeric_df: DataFrame, column: str, level: Fraction) -> DataFrame:
    """Build an equal-width histogram of a column after capping it at the ``level`` quantile."""
    quantiles = exact_quantiles(numeric_df, [column], [Fraction(0), level])[column]
    low = quantiles.at(Fraction(0))
    high = quantiles.at(level)
    return equal_width_histogram(
        apply_caps(numeric_df, {column: high}), column, low, high
    )


def density_histograms(
    numeric_df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Build a histogram per group on shared bins, each normalised to integrate to 1."""
    low, high = numeric_df.agg(F.min(column), F.max(column)).first()
    group_size = F.sum("n_rows").over(Window.partitionBy(*by))
    width = F.col("upper_bound") - F.col("lower_bound")
    histogram_df = equal_width_histogram(numeric_df, column, low, high, by)
    return histogram_df.withColumn(
        "density", F.try_divide("n_rows", group_size * width)
    )


def equal_width_histogram(
    numeric_df: DataFrame,
    column: str,
    low: float | None,
    high: float | None,
    by: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count values in equal-width, left-closed bins from ``low`` to ``high``, including empty bins.

    Out-of-range values fall into the first or last bin, and a zero-width range is extended by
    0.5 on each side. An empty or all-null column has no range and produces no rows.
    """
    if low is None:
        return equal_width_histogram(numeric_df, column, 0.0, 1.0, by, bins).limit(0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [low + step * width for step in range(bins)] + [high]
    bin_no = step_function(column, edges[1:-1], range(1, bins + 1))
    return (
        numeric_df.where(F.isnotnull(column))
        .groupBy(*by, bin_no.alias("bin_no"))
        .count()
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            *by,
            "bin_no",
            value_at(edges, F.col("bin_no") - 1).alias("lower_bound"),
            value_at(edges, "bin_no").alias("upper_bound"),
            F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0)).alias("n_rows"),
        )
    )


def _sentinel_counts(features: Sequence[Feature]) -> Column:
    """Build an array aggregate with one struct per feature and sentinel value."""
    entries = []
    for feature in features:
        for sentinel in feature.sentinels:
            match_count = F.count_if(F.col(feature.name) == sentinel)
            share = F.try_divide(match_count, F.count("*"))
            entries.append(
                F.struct(F.lit(feature.name), F.lit(sentinel), match_count, share)
            )
    entry_type = (
        "struct<column_name string, sentinel_value int, n_rows bigint, share double>"
    )
    return F.array(*entries).cast(f"array<{entry_type}>")


def _rule_counts(label: Column, rules: Mapping[str, Column]) -> list[Column]:
    agg_exprs = [F.count("*").alias("n_rows"), F.avg(label).alias("bad_rate")]
    for name, rule in rules.items():
        agg_exprs.append(F.count_if(rule).alias(name))
        agg_exprs.append(
            F.try_divide(F.count_if(rule), F.count("*")).alias(f"{name}_share")
        )
    return agg_exprs


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Unpivot columns of the same type and aggregate ``value`` for each one."""
    aggregated_df = stack(df, columns).groupBy("position").agg(*agg_exprs)
    return name_positions(aggregated_df, columns, "column_name")


def _range_and_mean() -> list[Column]:
    return [
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max_value"),
    ]


def _exact_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, range and mean for columns of the same type from their value counts."""
    number = F.col("number")
    frequency = F.col("count")
    value_counts_df = stack(df, columns).groupBy("position", "value").count()
    stats_df = (
        parse_numeric_columns(
            value_counts_df.withColumn("number", F.col("value")), ["number"]
        )
        .groupBy("position")
        .agg(
            F.sum(F.when(F.isnotnull("value"), frequency)).alias("non_null_count"),
            F.sum(F.when(F.isnull("value"), frequency)).alias("missing_count"),
            F.count("value").alias("unique_count"),
            F.min(number).alias("min_value"),
            (
                F.sum(number * frequency) / F.sum(F.when(number.isNotNull(), frequency))
            ).alias("mean"),
            F.max(number).alias("max_value"),
        )
    )
    return name_positions(stats_df, columns, "column_name")


def _quantile_table(
    numeric_df: DataFrame, columns: Sequence[str], levels: Mapping[str, Fraction]
) -> DataFrame:
    quantiles = exact_quantiles(numeric_df, columns, list(levels.values()))
    rows = [(name, *map(quantiles[name].at, levels.values())) for name in columns]
    schema = ", ".join(["column_name string", *(f"{name} double" for name in levels)])
    return create_local_df(numeric_df.sparkSession, rows, schema)
