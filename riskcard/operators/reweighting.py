"""Reject inference by reweighting (Banasik and Crook, 2007).

Outcomes are mostly observed for approved applications, so the labelled sample understates the
risk of the applicant population. To correct this selection bias, labelled cases are upweighted
to represent the unlabelled cases in the same stratum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.operators.frames import (
    CLASS_COUNT_COLUMNS,
    class_totals,
    materialize_small_df,
    null_safe_join,
)


def stratum_weights(counts_df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Compute case count, outcome count, bad rate and ``weight`` for a small number of strata.

    Each row of ``counts_df`` represents ``n_rows`` cases, of which ``goods`` and ``bads`` have an
    outcome. The weight is cases per observed outcome, and is null for a stratum with no outcomes.
    """
    n_outcomes = F.col("goods") + F.col("bads")
    weights_df = (
        counts_df.groupBy(*strata)
        .agg(F.sum("n_rows").alias("n_rows"), *class_totals())
        .select(
            *strata,
            "n_rows",
            n_outcomes.alias("n_outcomes"),
            F.try_divide("bads", n_outcomes).alias("bad_rate"),
            F.try_divide("n_rows", n_outcomes).alias("weight"),
        )
    )
    return materialize_small_df(weights_df, "strata")


def reweight(
    counts_df: DataFrame, weights_df: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Multiply each row's ``goods`` and ``bads`` by its weight from ``stratum_weights``."""
    joined_df = null_safe_join(
        counts_df, F.broadcast(weights_df.select(*strata, "weight")), strata
    )
    weighted_counts = {
        name: F.col(name) * F.col("weight") for name in CLASS_COUNT_COLUMNS
    }
    return joined_df.withColumns(weighted_counts).drop("weight")
