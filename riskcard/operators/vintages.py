"""Vintage analysis: cumulative defaults by origination month and months on book."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.functions.numbers import month_start, sum_or_zero
from riskcard.operators.records import latest_label_aggregates

AGE_COL = "months_on_book"


def vintage_table(
    accounts_df: DataFrame,
    reports_df: DataFrame,
    key: str,
    opened_col: str,
    reported_col: str,
    label: str,
) -> DataFrame:
    """Count outcomes and bads per origination month, as of each ``months_on_book``.

    ``accounts_df`` has one row per key, with the first day of a month in ``opened_col``. At each
    age an account's latest report applies, with ties resolved to bad. Repeating a label has no
    effect, and a cure reduces the bad count from its age onward. Reports dated before origination
    count at age 0.

    Every age has a row, up to the latest report month of any account. Rates use all accounts in
    the vintage as the denominator.
    """
    monthly_df = (
        reports_df.where(F.isnotnull(label))
        .groupBy(key, month_start(reported_col).alias("report_month"))
        .agg(*latest_label_aggregates(reported_col, label))
    )
    previous_label = F.lag(label).over(Window.partitionBy(key).orderBy("report_month"))
    is_first = F.isnull("previous")
    changes_df = checkpoint(
        accounts_df.select(key, opened_col)
        .join(monthly_df, key, "left")
        .withColumn("previous", previous_label)
        .groupBy(opened_col, "report_month")
        .agg(
            F.count_if(is_first).alias("n_accounts"),
            F.count_if(is_first & F.isnotnull(label)).alias("n_outcomes"),
            (sum_or_zero(label) - sum_or_zero("previous")).alias("bads"),
        )
    )

    def months_on_book(month: Column) -> Column:
        return F.greatest(F.months_between(month, opened_col).cast("int"), F.lit(0))

    (last_month,) = changes_df.agg(F.max("report_month")).first()
    ages = F.sequence(F.lit(0), months_on_book(F.lit(last_month).cast("date")))
    age_spine_df = (
        changes_df.select(opened_col).distinct().withColumn(AGE_COL, F.explode(ages))
    )
    window = Window.partitionBy(opened_col)
    return (
        changes_df.withColumn(AGE_COL, months_on_book(F.col("report_month")))
        .unionByName(age_spine_df, allowMissingColumns=True)
        .groupBy(opened_col, AGE_COL)
        .agg(
            F.sum(sum_or_zero("n_accounts")).over(window).alias("n_accounts"),
            F.sum(sum_or_zero("n_outcomes"))
            .over(window.orderBy(AGE_COL))
            .alias("n_outcomes"),
            F.sum(sum_or_zero("bads")).over(window.orderBy(AGE_COL)).alias("bads"),
        )
        .withColumn("cumulative_bad_rate", F.col("bads") / F.col("n_accounts"))
    )
