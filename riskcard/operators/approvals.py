"""Cut-off and swap set analysis: approval rates and the bad rates of approved applicants."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.operators.frames import CLASS_COUNT_COLUMNS, class_counts
from riskcard.operators.quantiles import exact_quantiles
from riskcard.operators.running_totals import add_descending_cumulative_sums


def cutoff_table(scores_df: DataFrame, label_col: str, step: int) -> DataFrame:
    """Compute approval metrics for score cut-offs at multiples of ``step``.

    A cut-off approves scores at or above it. Cut-offs that approve the same rows appear once.
    """
    cutoff = F.floor(F.col("score") / step) * step
    counts_df = scores_df.groupBy(cutoff.alias("cutoff")).agg(*class_counts(label_col))
    n_approved = F.col("goods_so_far") + F.col("bads_so_far")
    return add_descending_cumulative_sums(
        counts_df, "cutoff", CLASS_COUNT_COLUMNS
    ).select(
        "cutoff",
        n_approved.alias("n_approved"),
        F.try_divide(n_approved, F.col("all_goods") + F.col("all_bads")).alias(
            "approval_rate"
        ),
        F.try_divide("bads_so_far", n_approved).alias("approved_bad_rate"),
        (1 - F.try_divide("bads_so_far", "all_bads")).alias("bads_declined_share"),
        (1 - F.try_divide("goods_so_far", "all_goods")).alias("goods_declined_share"),
    )


def swap_set_analysis(
    scores_df: DataFrame, champion_approved: Column, challenger_col: str, label_col: str
) -> DataFrame:
    """Compute a challenger's swap-in and swap-out sets at the champion's approval rate.

    ``champion_approved`` is the champion's decision. The challenger approves the rows with the
    lowest probabilities, including all ties at the threshold. Rows with a null challenger
    probability are excluded.
    """
    scores_df = scores_df.where(F.isnotnull(challenger_col))
    n_rows, n_approved = scores_df.agg(
        F.count("*"), F.count_if(champion_approved)
    ).first()
    challenger_approved = F.lit(False)
    if n_approved:
        level = Fraction(n_approved - 1, max(n_rows - 1, 1))
        threshold = exact_quantiles(scores_df, [challenger_col], [level])[
            challenger_col
        ].at(level)
        challenger_approved = F.col(challenger_col) <= threshold
    decisions = champion_approved.alias("champion_approves"), challenger_approved.alias(
        "challenger_approves"
    )
    return scores_df.groupBy(*decisions).agg(
        F.count("*").alias("n_rows"),
        F.try_divide(F.count("*"), F.lit(n_rows)).alias("share"),
        *class_counts(label_col),
        F.avg(label_col).alias("bad_rate"),
    )
