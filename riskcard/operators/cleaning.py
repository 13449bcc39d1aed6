"""Fixed cleaning rules shared by development and scoring, and fitted outlier caps."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import coalesce_to_parallelism
from riskcard.errors import InvalidInputError
from riskcard.functions.numbers import clip, finite_or_null, parse_number
from riskcard.functions.sketches import sketch_quantiles
from riskcard.operators.frames import require_columns
from riskcard.operators.quantiles import exact_quantiles
from riskcard.spec import Dataset, Feature

CAP_QUANTILE = Fraction("0.995")


@dataclass(frozen=True)
class CleaningAudit:
    """Audit counts from applying the development cleaning rules to a raw table.

    Attributes:
        measures: Counts of input rows, rows dropped by each rule, retained rows, and values
            replaced in the retained rows.
        class_sizes: Number of retained rows per label.
        invalid_labels: Number of rows whose label is not null, 0 or 1.
    """

    measures: dict[str, int]
    class_sizes: dict[int, int]
    invalid_labels: int


def require_binary_label(n_invalid: int) -> None:
    """Raise ``InvalidInputError`` if any rows have a label other than null, 0 or 1."""
    if n_invalid:
        raise InvalidInputError(
            f"The label must be 0 or 1, but {n_invalid:,} rows hold something else"
        )


def parse_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or numeric columns to double. Unparseable and non-finite values become null."""
    require_columns(df, columns)
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: (parse_number if name in string_cols else finite_or_null)(df[name])
            for name in columns
        }
    )


def is_invalid(feature: Feature, value: Column) -> Column:
    """Return whether a value is one of the feature's sentinel codes or is out of range."""
    is_sentinel = value.isin(*feature.sentinels) if feature.sentinels else F.lit(False)
    return is_sentinel | (value <= 0) if feature.must_be_positive else is_sentinel


def has_impossible_value(features: Sequence[Feature]) -> Column:
    """Return whether a row violates a ``must_be_positive`` rule. Nulls are not violations."""
    violations = [
        F.col(feature.name) <= 0 for feature in features if feature.must_be_positive
    ]
    return reduce(operator.or_, violations, F.lit(False)).eqNullSafe(True)


def nullify_invalid_values(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Replace sentinel codes and out-of-range values with null."""
    constrained_features = [
        feature for feature in features if feature.sentinels or feature.must_be_positive
    ]
    return df.withColumns(
        {
            f.name: F.when(~is_invalid(f, df[f.name]), df[f.name])
            for f in constrained_features
        }
    )


def clean_for_scoring(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Parse the features as numbers and set invalid values to null. No rows are dropped."""
    parsed_df = parse_numeric_columns(df, [feature.name for feature in features])
    return nullify_invalid_values(parsed_df, features)


def clean_for_development(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop rows with a null label or an out-of-range value, and set sentinel codes to null."""
    require_columns(df, [dataset.label])
    label = F.col(dataset.label)
    valid_df = (
        parse_numeric_columns(df, dataset.feature_names)
        .where(label.isNotNull() & ~has_impossible_value(dataset.features))
        .withColumn(dataset.label, label.cast("double").cast("int"))
    )
    return nullify_invalid_values(valid_df, dataset.features)


def audit_measures(dataset: Dataset) -> dict[str, Column]:
    """Build aggregates that count the rows and values affected by ``clean_for_development``.

    They apply to parsed, uncleaned data. A dropped row counts under the first rule it violates.
    """
    is_retained = F.col(dataset.label).isNotNull()
    measures = {
        "raw_rows": F.count("*"),
        "dropped_null_label": F.count_if(~is_retained),
    }
    for feature in dataset.features:
        if feature.must_be_positive:
            is_out_of_range = has_impossible_value([feature])
            measures[f"dropped_invalid_{feature.name}"] = F.count_if(
                is_retained & is_out_of_range
            )
            is_retained = is_retained & ~is_out_of_range
    measures["kept_rows"] = F.count_if(is_retained)
    for feature in dataset.features:
        if feature.sentinels:
            is_sentinel = F.col(feature.name).isin(*feature.sentinels)
            measures[f"replaced_{feature.name}"] = F.count_if(is_retained & is_sentinel)
    return measures


def audit_table(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute ``audit_measures`` for a raw table, unpivoted to ``measure`` and ``n`` columns."""
    measures = audit_measures(dataset)
    return (
        parse_numeric_columns(df, dataset.feature_names)
        .agg(*[count.alias(name) for name, count in measures.items()])
        .unpivot([], list(measures), "measure", "n")
    )


def audit_cleaning(df: DataFrame, dataset: Dataset) -> CleaningAudit:
    """Compute the invalid label count, audit measures and class sizes in a single scan."""
    require_columns(df, [dataset.label, *dataset.feature_names])
    label = F.col(dataset.label).try_cast("double")
    is_in_range = ~has_impossible_value(dataset.features)
    measures = audit_measures(dataset)
    counts_df = parse_numeric_columns(df, dataset.feature_names).agg(
        F.count(dataset.label) - F.count_if(label.isin(0, 1)),
        F.count_if(is_in_range & (label == 0)),
        F.count_if(is_in_range & (label == 1)),
        *measures.values(),
    )
    n_invalid, goods, bads, *values = counts_df.first()
    return CleaningAudit(
        dict(zip(measures, values, strict=True)), {0: goods, 1: bads}, n_invalid
    )


def fit_caps(
    train: DataFrame, columns: Sequence[str], level: Fraction = CAP_QUANTILE
) -> dict[str, float]:
    """Return each column's exact ``level`` quantile as its cap. All-null columns get no cap."""
    quantiles = exact_quantiles(train, columns, [level])
    return {
        name: result.at(level) for name, result in quantiles.items() if result.count
    }


def estimate_caps(
    train: DataFrame, columns: Sequence[str], level: Fraction = CAP_QUANTILE
) -> dict[str, float]:
    """Approximate ``fit_caps`` in a single scan, using a quantile sketch per column."""
    sketches = [sketch_quantiles(name, [level])[0] for name in columns]
    caps = zip(
        columns, coalesce_to_parallelism(train).agg(*sketches).first(), strict=True
    )
    return {name: cap for name, cap in caps if cap is not None}


def apply_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Clip each column to its upper cap. Nulls are preserved."""
    return df.withColumns(
        {name: clip(df[name], high=cap) for name, cap in caps.items()}
    )


def cap_effects(
    df: DataFrame,
    columns: Sequence[str],
    caps: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Report the cap, clipped value count and mean before and after, per group and ``feature``."""
    effects = []
    for name in columns:
        value = F.col(name)
        cap = F.lit(caps.get(name)).cast("double")
        effects.append(
            F.struct(
                F.lit(name).alias("feature"),
                cap.alias("cap"),
                F.count(value).alias("n_values"),
                F.count_if(value > cap).alias("n_capped"),
                F.avg(value).alias("mean_before"),
                F.avg(F.when(value > cap, cap).otherwise(value)).alias("mean_after"),
            )
        )
    return (
        df.groupBy(*by).agg(F.array(*effects).alias("all")).select(*by, F.inline("all"))
    )
