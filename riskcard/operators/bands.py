"""Quantile bands, and the rank-ordering and calibration tables built on them.

Bands are right-closed and numbered in ascending order from 1. Equal values always share a band, so
bands can differ in size, and a constant column has a single band. The optional ``weight`` column
holds frequency weights.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import coalesce_to_parallelism
from riskcard.functions.lookups import band_number
from riskcard.functions.sketches import sketch_quantiles
from riskcard.operators.frames import class_counts, count_rows, create_local_df, mean_of
from riskcard.operators.quantiles import (
    Quantiles,
    evenly_spaced_levels,
    exact_quantiles,
    exact_quantiles_by,
)

SCORE_BANDS = 8
PD_BANDS = 10


def inner_edges(quantiles: Quantiles, n_bands: int) -> list[float]:
    """Return the distinct quantiles at evenly spaced levels, excluding the minimum and maximum."""
    return quantiles.distinct(evenly_spaced_levels(n_bands))[1:-1]


def fit_band_edges(
    df: DataFrame, weight: str | None = None, **band_counts: int
) -> dict[str, list[float]]:
    """Compute exact band edges from ``column=n_bands`` arguments, reusable on later data."""
    levels = sorted(
        {
            level
            for n_bands in band_counts.values()
            for level in evenly_spaced_levels(n_bands)
        }
    )
    quantiles = exact_quantiles(df, list(band_counts), levels, weight)
    return {
        column: inner_edges(quantiles[column], n_bands)
        for column, n_bands in band_counts.items()
    }


def assign_bands_by_group(
    df: DataFrame, column: str, n_bands: int, by: str, output_col: str
) -> DataFrame:
    """Assign bands using per-group edges, without shuffling the rows. Assumes few groups."""
    band = F.when(F.isnull(column), F.lit(None).cast("int"))
    for (group,), quantiles in exact_quantiles_by(
        df, [column], evenly_spaced_levels(n_bands), [by]
    ).items():
        edges = inner_edges(quantiles[column], n_bands)
        band = band.when(F.col(by).eqNullSafe(group), band_number(column, edges))
    return df.withColumn(output_col, band)


def rank_ordering_table(
    scores_df: DataFrame,
    label_col: str,
    edges: Sequence[float] | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Aggregate counts, scores and bad rate per ``score_band``; band 1 is the riskiest.

    ``rank_monotonic`` is true if the bad rate is non-increasing across the group's bands.
    If ``edges`` is omitted, the edges are computed from the score quantiles.
    """
    if edges is None:
        edges = fit_band_edges(scores_df, weight, score=SCORE_BANDS)["score"]
    goods, bads = class_counts(label_col, weight)
    band_stats_df = scores_df.groupBy(
        *by, band_number("score", edges).alias("score_band")
    ).agg(
        count_rows(weight).alias("n_rows"),
        bads,
        goods,
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        mean_of("score", weight).alias("mean_score"),
        mean_of("pd", weight).alias("mean_pd"),
        mean_of(label_col, weight).alias("observed_bad_rate"),
    )
    group_window = Window.partitionBy(*by)
    bad_rate = F.col("observed_bad_rate")
    return (
        band_stats_df.withColumn(
            "rises", bad_rate > F.lag(bad_rate).over(group_window.orderBy("score_band"))
        )
        .withColumn("rank_monotonic", F.count_if("rises").over(group_window) == 0)
        .drop("rises")
    )


def estimated_rank_ordering_table(
    scores_df: DataFrame, label_col: str, n_bands: int = SCORE_BANDS
) -> DataFrame:
    """Build a rank-ordering table using approximate edges from a single-pass quantile sketch.

    Counts are exact, and empty bands are retained.
    """
    sketch = sketch_quantiles("score", evenly_spaced_levels(n_bands)[1:-1])
    edges = coalesce_to_parallelism(scores_df).agg(sketch).first()[0] or []
    band_rows = [
        (band + 1, edges[band] if band < len(edges) else None)
        for band in range(n_bands)
    ]
    return (
        create_local_df(
            scores_df.sparkSession, band_rows, "score_band int, upper_edge double"
        )
        .join(rank_ordering_table(scores_df, label_col, edges), "score_band", "left")
        .select(
            "score_band", "upper_edge", "n_rows", "bads", "mean_pd", "observed_bad_rate"
        )
        .fillna(0, ["n_rows", "bads"])
    )


def reliability_table(
    scores_df: DataFrame,
    label_col: str,
    edges: Sequence[float] | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compare predicted ``pd`` with the observed bad rate per ``pd_band``; band 1 is the safest.

    If ``edges`` is omitted, the edges are computed from the ``pd`` deciles.
    """
    if edges is None:
        edges = fit_band_edges(scores_df, weight, pd=PD_BANDS)["pd"]
    return _aggregate_reliability(
        scores_df.withColumn("pd_band", band_number("pd", edges)), label_col, by, weight
    )


def reliability_tables(
    scores_df: DataFrame, probability_cols: Mapping[str, str], label_col: str
) -> DataFrame:
    """Build a ``reliability_table`` for each named probability column, using shared scans."""
    quantiles = exact_quantiles(
        scores_df, list(probability_cols.values()), evenly_spaced_levels(PD_BANDS)
    )
    band_structs = [
        F.struct(
            F.lit(name).alias("probability"),
            F.col(column).alias("pd"),
            band_number(column, inner_edges(quantiles[column], PD_BANDS)).alias(
                "pd_band"
            ),
        )
        for name, column in probability_cols.items()
    ]
    return _aggregate_reliability(
        scores_df.select(label_col, F.inline(F.array(*band_structs))),
        label_col,
        ["probability"],
    )


def _aggregate_reliability(
    banded_df: DataFrame, label_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    return banded_df.groupBy(*by, "pd_band").agg(
        count_rows(weight).alias("n_rows"),
        mean_of("pd", weight).alias("mean_pd"),
        mean_of(label_col, weight).alias("observed_bad_rate"),
        F.min("pd").alias("min_pd"),
        F.max("pd").alias("max_pd"),
    )
