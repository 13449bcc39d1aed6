"""Export a scorecard as a points table, and score using externally published points tables."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskcard.cluster import collect_bounded
from riskcard.functions.lookups import step_function
from riskcard.functions.numbers import NUMBER_PATTERN, clip, ratio_or_zero
from riskcard.functions.risk import direction, score_to_pd, risk_band
from riskcard.operators.frames import create_local_df, name_positions, stack
from riskcard.scorecard import STANDARD_SCALING, Scaling, Scorecard
from riskcard.spec import Feature

MISSING_LABEL = "Missing"

# Matches bin labels such as (-inf, 0.15) or [28.00, 39.00); square brackets are inclusive.
_INTERVAL_PATTERN = (
    rf"\A([\[(]) *(-inf|{NUMBER_PATTERN}) *, *(inf|{NUMBER_PATTERN}) *([\])])\z"
)

_REASONS_SCHEMA = (
    "reason int, card_name string, position int, feature string, characteristic string, "
    "cap double, bin_label string, woe double, contribution double"
)


class PointsBin(NamedTuple):
    """One bin of a points card. ``contribution`` is the bin's term in the log-odds."""

    label: str
    woe: float
    contribution: float
    points: float


@dataclass(frozen=True)
class PointsLookup:
    """A feature's left-closed bins that are reachable after capping, plus its missing-value bin."""

    feature: str
    cap: float
    cuts: Sequence[float]
    bins: Sequence[PointsBin]
    missing: PointsBin

    def find(self, get_value: Callable[[PointsBin], float]) -> Column:
        """Return a column that maps each row to ``get_value`` of its bin."""
        values = [get_value(points_bin) for points_bin in self.bins]
        return step_function(self.feature, self.cuts, values, get_value(self.missing))


def points_table(spark: SparkSession, card: Scorecard) -> DataFrame:
    """Return the points for each bin of each selected feature. A score is the sum of bin points.

    The missing-value bin comes last, and is included only if the development sample had missing
    values. Bounds and labels keep full precision, so scoring from the table reproduces the
    scorecard's scores; rounded points are for display only.
    """
    rows = []
    for name in card.selected_names:
        binner = card.binners[name]
        edges = [None, *binner.splits, None]
        columns = edges[:-1], edges[1:], binner.goods, binner.bads, binner.woes
        bins = [(False, *values) for values in zip(*columns, strict=True)]
        if binner.missing_goods + binner.missing_bads > 0:
            counts = binner.missing_goods, binner.missing_bads
            bins.append((True, None, None, *counts, binner.missing_woe))
        metadata = name, card.coefficients[name], card.caps.get(name)
        for bin_order, (*values, woe) in enumerate(bins):
            rows.append((*metadata, bin_order, *values, woe, card.points(name, woe)))
    schema = (
        "feature string, coefficient double, upper_cap double, bin_order int, is_missing boolean, "
        "lower_bound double, upper_bound double, goods long, bads long, woe double, points double"
    )

    n_rows = F.col("goods") + F.col("bads")
    return create_local_df(spark, rows, schema).select(
        "feature",
        "bin_order",
        bin_label().alias("bin_label"),
        "is_missing",
        "lower_bound",
        "upper_bound",
        "upper_cap",
        n_rows.alias("n_rows"),
        ratio_or_zero(n_rows, F.sum(n_rows).over(Window.partitionBy("feature"))).alias(
            "share"
        ),
        ratio_or_zero("bads", n_rows).alias("bad_rate"),
        "woe",
        "coefficient",
        "points",
        F.bround("points").cast("int").alias("points_rounded"),
    )


def validate_points_cards(cards: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse the bounds from each ``bin_label`` and set ``reason`` on rows that invalidate a card.

    Each feature must have intervals that cover every number exactly once, and at most one
    ``Missing`` row. Empty intervals, which rounded bounds can produce, have ``covering`` false.
    """
    label = F.col("bin_label")
    lower = F.col("lower")
    upper = F.col("upper")
    left_bracket, low, high, right_bracket = (
        F.regexp_extract(label, _INTERVAL_PATTERN, i) for i in range(1, 5)
    )
    includes_lower = F.col("includes_lower")
    includes_upper = F.col("includes_upper")
    is_non_empty = (lower < upper) | (
        (lower == upper) & includes_lower & includes_upper
    )
    parsed = cards.withColumns(
        {
            "is_missing": label == MISSING_LABEL,
            "lower": low.try_cast("double"),
            "upper": high.try_cast("double"),
            "includes_lower": left_bracket == "[",
            "includes_upper": right_bracket == "]",
        }
    ).withColumn("covering", is_non_empty.eqNullSafe(True))

    feature_window = Window.partitionBy("card_name", "feature")
    bin_window = Window.partitionBy("card_name", "feature", "covering").orderBy(
        lower, ~includes_lower, upper
    )
    prev_upper = F.lag(upper).over(bin_window)
    prev_includes_upper = F.lag(includes_upper).over(bin_window)
    is_adjacent = prev_upper == lower
    overlap = (prev_upper > lower) | (
        is_adjacent & prev_includes_upper & includes_lower
    )
    gap_before = (F.coalesce(prev_upper, F.lit(-math.inf)) < lower) | (
        is_adjacent & ~prev_includes_upper & ~includes_lower
    )
    gap_after = F.lead(lower).over(bin_window).isNull() & (upper < math.inf)
    is_missing = F.col("is_missing")
    covering = F.col("covering")
    reason = (
        F.when(~F.col("feature").isin(*features), "unknown feature")
        .when(~is_missing & lower.isNull(), "malformed label")
        .when(
            is_missing & (F.count_if(is_missing).over(feature_window) > 1),
            "repeated Missing row",
        )
        .when(F.count_if(covering).over(feature_window) == 0, "no interval")
        .when(covering & overlap, "overlap")
        .when(covering & (gap_before | gap_after), "gap")
    )
    return parsed.withColumn("reason", reason)


def rejected_cards(validated_df: DataFrame) -> DataFrame:
    """Return the card, feature, bin and reason for each error from ``validate_points_cards``."""
    invalid_df = validated_df.where(F.isnotnull("reason"))
    return invalid_df.select("card_name", "feature", "bin_order", "bin_label", "reason")


def read_points_cards(
    validated_df: DataFrame, scaling: Scaling = STANDARD_SCALING
) -> dict[str, list[PointsLookup]]:
    """Build the feature lookups for each card that passed ``validate_points_cards``."""
    rows = collect_bounded(validated_df, "rows of points cards")
    invalid_cards = {row.card_name for row in rows if row.reason}
    bins = defaultdict(list)
    for row in rows:
        if row.card_name not in invalid_cards:
            bins[row.card_name, row.feature].append(row)
    cards = defaultdict(list)
    for card_name, feature in sorted(bins):
        cards[card_name].append(_build_lookup(bins[card_name, feature], scaling))
    return dict(cards)


def score_by_points(
    cleaned_df: DataFrame,
    cards: Mapping[str, Sequence[PointsLookup]],
    keep: Sequence[str],
    scaling: Scaling = STANDARD_SCALING,
) -> DataFrame:
    """Compute ``score``, ``pd`` and ``risk_band`` for every row and card in a single projection."""
    totals = [
        sum(lookup.find(attrgetter("points")) for lookup in lookups)
        for lookups in cards.values()
    ]
    score = F.col("value").cast("double")
    return name_positions(
        stack(cleaned_df, totals, keep), list(cards), "card_name"
    ).select(
        F.col("card_name").cast("string"),
        *keep,
        score.alias("score"),
        score_to_pd(score, scaling).alias("pd"),
        risk_band("value").alias("risk_band"),
    )


def reasons_by_points(
    cleaned_df: DataFrame,
    cards: Mapping[str, Sequence[PointsLookup]],
    features: Sequence[Feature],
    keep: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` contributions by absolute value per row and card, with their bins.

    A bin's contribution is constant, so all bins are ranked up front by descending absolute
    contribution, then by the order of ``features``. Each row only has to sort its bins' ranks.
    """
    positions = {feature.name: position for position, feature in enumerate(features)}
    ranked_bins = sorted(
        (
            -abs(points_bin.contribution),
            positions[lookup.feature],
            card_name,
            lookup.cap,
            points_bin,
        )
        for card_name, lookups in cards.items()
        for lookup in lookups
        for points_bin in [*lookup.bins, lookup.missing]
    )
    bin_ranks, reason_rows = defaultdict(dict), []
    for rank, (_, position, card_name, cap, points_bin) in enumerate(ranked_bins):
        feature = features[position]
        bin_ranks[card_name, feature.name][points_bin] = rank
        metadata = rank, card_name, position, feature.name, feature.characteristic, cap
        reason_rows.append(
            (*metadata, points_bin.label, points_bin.woe, points_bin.contribution)
        )

    rank_arrays = [
        F.array(
            *[
                lookup.find(bin_ranks[card_name, lookup.feature].get)
                for lookup in lookups
            ]
        )
        for card_name, lookups in cards.items()
    ]
    top_ranks = F.array(
        *[F.slice(F.sort_array(ranks), 1, top_n) for ranks in rank_arrays]
    )
    values = F.array(*positions).alias("values")
    return (
        cleaned_df.select(
            *keep,
            values,
            F.explode(top_ranks.cast("array<array<int>>")).alias("leading"),
        )
        .select(*keep, "values", F.posexplode("leading").alias("place", "reason"))
        .join(
            F.broadcast(
                create_local_df(cleaned_df.sparkSession, reason_rows, _REASONS_SCHEMA)
            ),
            "reason",
        )
        .select(
            "card_name",
            *keep,
            (F.col("place") + 1).alias("reason_rank"),
            "feature",
            "characteristic",
            clip(F.get("values", "position"), high=F.col("cap")).alias("feature_value"),
            "bin_label",
            "woe",
            "contribution",
            direction(F.col("contribution")).alias("direction"),
        )
    )


def _build_lookup(rows: Sequence[Row], scaling: Scaling) -> PointsLookup:
    """Build one feature's lookup, taking the cap and neutral (zero-WoE) points from its first bin."""

    def to_bin(row: Row) -> PointsBin:
        return PointsBin(row.bin_label, row.woe, row.coefficient * row.woe, row.points)

    first = min(rows, key=lambda row: row.bin_order)
    neutral_points = first.points + scaling.factor * first.coefficient * first.woe
    neutral_bin = PointsBin(MISSING_LABEL, 0.0, 0.0, neutral_points)
    cap = math.inf if first.upper_cap is None else first.upper_cap
    # An exclusive lower bound is equivalent to an inclusive bound at the next larger double.
    (_, lowest_bin), *higher_bins = sorted(
        (
            row.lower if row.includes_lower else math.nextafter(row.lower, math.inf),
            to_bin(row),
        )
        for row in rows
        if row.covering
    )
    reachable_bins = {
        start: points_bin for start, points_bin in higher_bins if start <= cap
    }
    return PointsLookup(
        first.feature,
        cap,
        cuts=list(reachable_bins),
        bins=[lowest_bin, *reachable_bins.values()],
        missing=next((to_bin(row) for row in rows if row.is_missing), neutral_bin),
    )


def bin_label() -> Column:
    """Format a bin's interval at full precision, or ``Missing`` for the missing-value bin."""
    lower = F.coalesce(
        F.concat(F.lit("["), F.col("lower_bound").cast("string")), F.lit("(-inf")
    )
    upper = F.coalesce(F.col("upper_bound").cast("string"), F.lit("inf"))
    interval = F.concat(lower, F.lit(", "), upper, F.lit(")"))
    return F.when(F.col("is_missing"), MISSING_LABEL).otherwise(interval)
