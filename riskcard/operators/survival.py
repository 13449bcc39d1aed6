"""Survival analysis of time to default, with right censoring.

A plain bad rate treats a censored account as permanently good. Here it counts only while observed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcard.functions.numbers import month_start

AGE_COL = "age_months"


def observed_spells(
    accounts_df: DataFrame,
    reports_df: DataFrame,
    key: str,
    opened_col: str,
    reported_col: str,
    label: str,
) -> DataFrame:
    """Return accounts that have a labelled report, adding ``age_months`` and ``defaulted``.

    A spell (observation period) ends at the first bad report, ignoring later reports, or else is
    censored at the latest good one. Age is in calendar months since ``opened_col``, floored at 0.
    """
    first_bad_date = F.min(F.when(F.col(label) == 1, F.col(reported_col)))
    outcomes_df = (
        reports_df.where(F.isnotnull(label))
        .groupBy(key)
        .agg(
            first_bad_date.isNotNull().alias("defaulted"),
            F.coalesce(first_bad_date, F.max(reported_col)).alias("_ended"),
        )
    )
    months = F.months_between(month_start("_ended"), month_start(opened_col)).cast(
        "int"
    )
    return (
        accounts_df.join(outcomes_df, key)
        .withColumn(AGE_COL, F.greatest(months, F.lit(0)))
        .drop("_ended")
    )


def kaplan_meier(spells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ``survival`` and Greenwood's ``std_error`` per group at each age where a spell ends.

    ``n_at_risk`` counts spells ending at that age or later, including those censored at that age.
    The standard error is null once survival reaches zero. Spells are aggregated first, so each
    window partition holds only one row per age.
    """
    window = Window.partitionBy(*by)
    defaults = F.col("n_defaults")
    at_risk = F.col("n_at_risk")
    survival = F.product((at_risk - defaults) / at_risk).over(window.orderBy(AGE_COL))
    greenwood_sum = F.sum(F.try_divide(defaults / at_risk, at_risk - defaults)).over(
        window.orderBy(AGE_COL)
    )
    risk_set_size = F.sum(defaults + F.col("n_censored")).over(
        window.orderBy(F.desc(AGE_COL))
    )
    return (
        spells_df.groupBy(*by, AGE_COL)
        .agg(
            F.count_if("defaulted").alias("n_defaults"),
            F.count_if(~F.col("defaulted")).alias("n_censored"),
        )
        .select(
            *by, AGE_COL, risk_set_size.alias("n_at_risk"), "n_defaults", "n_censored"
        )
        .withColumn("survival", survival)
        .withColumn(
            "std_error",
            F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(greenwood_sum)),
        )
    )
