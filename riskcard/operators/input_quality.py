"""Classify raw input values by how scoring handles them: used, capped or treated as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.functions.numbers import is_blank
from riskcard.operators.cleaning import is_invalid, parse_numeric_columns
from riskcard.operators.frames import name_positions, require_columns, stack
from riskcard.scorecard import Scorecard

# In order of precedence: a value is assigned to the first class it matches.
INPUT_CLASSES = ("blank", "unparseable", "invalid", "capped", "clean")


def classify_inputs(raw_df: DataFrame, card: Scorecard) -> DataFrame:
    """Replace each feature's raw string with the index of its class in ``INPUT_CLASSES``."""
    names = [feature.name for feature in card.features]
    require_columns(raw_df, names)
    blank_flags = {f"_blank_{name}": is_blank(raw_df[name]) for name in names}
    blank, unparseable, invalid, capped, clean = range(len(INPUT_CLASSES))
    class_exprs = {}
    for feature, flag_col in zip(card.features, blank_flags, strict=True):
        value = F.col(feature.name)
        class_exprs[feature.name] = (
            F.when(F.col(flag_col), blank)
            .when(value.isNull(), unparseable)
            .when(is_invalid(feature, value), invalid)
            .when(value > card.caps.get(feature.name), capped)
            .otherwise(clean)
        )
    return (
        parse_numeric_columns(raw_df.withColumns(blank_flags), names)
        .withColumns(class_exprs)
        .drop(*blank_flags)
    )


def count_input_classes(
    classified_df: DataFrame, feature_names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count total rows (``n_rows``) and rows in each input class, per group and ``feature``."""
    counts = [
        F.count_if(F.col("value") == code).alias(f"n_{name}")
        for code, name in enumerate(INPUT_CLASSES)
    ]
    return (
        stack(classified_df, feature_names, keep=by)
        .groupBy(*by, "position")
        .agg(F.count("*").alias("n_rows"), *counts)
        .transform(name_positions, feature_names, "feature")
    )
