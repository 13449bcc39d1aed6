"""Exact quantiles for many columns at once, without sorting or shuffling the input rows.

Spark's ``percentile`` collects all distinct values of a column in one task, and its sketches
are neither exact nor deterministic. This module uses a histogram to locate the cells containing
the target ranks, then subdivides only those until each holds a single value. That takes two scans
for millions of rows and about four for a trillion. Only cells at the target ranks are collected.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskcard.cluster import collect_bounded
from riskcard.operators.frames import count_rows
from riskcard.operators.histograms import HistogramGrid

GRID_DENSITY = 1024
CELLS_PER_SCAN = 65_536
MIN_PARTS = 512
MAX_ROWS_TO_SEPARATE = 32_768

# Exceeds the number of representable doubles in a grid cell, so each distinct value is isolated.
_EXACT_GRID_DENSITY = 2**52


@dataclass
class Quantiles:
    """Order statistics for one column, covering only the requested quantile levels.

    Attributes:
        count: The number of non-null values.
        missing: The number of nulls.
        at_most: The inclusive cumulative count for each value at a target rank.
    """

    count: int = 0
    missing: int = 0
    at_most: dict[float, int] = field(default_factory=dict)

    def neighbours(self, level: Fraction) -> tuple[float, float]:
        """Return the sorted values at the floor and ceiling of position ``(count - 1) * level``."""
        position = (self.count - 1) * level
        return self._ranked(math.floor(position)), self._ranked(math.ceil(position))

    def at(self, level: Fraction) -> float | None:
        """Return the linearly interpolated quantile, or None if there are no values."""
        if self.count == 0:
            return None
        lower, upper = self.neighbours(level)
        if lower == upper:
            return lower
        return lower + (upper - lower) * float((self.count - 1) * level % 1)

    def distinct(self, levels: Sequence[Fraction]) -> list[float]:
        """Return the distinct quantiles at ``levels`` in ascending order."""
        return sorted({self.at(level) for level in levels}) if self.count else []

    def count_up_to(self, quantile: float) -> int:
        """Return the number of values at or below one of the computed quantiles."""
        return max(count for value, count in self.at_most.items() if value <= quantile)

    def _ranked(self, rank: int) -> float:
        return min(value for value, count in self.at_most.items() if count > rank)


def evenly_spaced_levels(parts: int) -> list[Fraction]:
    """Return the quantile levels 0, 1/parts, ..., 1."""
    return [Fraction(step, parts) for step in range(parts + 1)]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    weight: str | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles for each double column. Nulls are ignored; NaN must be removed first.

    If given, ``weight`` names a column of frequency weights.
    """
    return exact_quantiles_by(df, columns, levels, (), weight)[()]


def exact_quantiles_by(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    by: Sequence[str],
    weight: str | None = None,
) -> dict[tuple, dict[str, Quantiles]]:
    """Compute ``exact_quantiles`` per group, keyed by the values of low-cardinality ``by`` columns."""
    quantiles_by_group = defaultdict(
        lambda: {column: Quantiles() for column in columns}
    )
    if not columns:
        return quantiles_by_group
    projected_df = df.select(*by, *columns, *([weight] if weight else []))
    grid = HistogramGrid(
        projected_df, columns, by, [count_rows(weight).alias("size")], GRID_DENSITY
    )
    for cell in _cells_at_levels(grid, levels):
        quantiles = quantiles_by_group[tuple(cell[key] for key in by)][
            columns[cell.position]
        ]
        if cell.low is None:
            quantiles.missing = cell.size
        else:
            quantiles.count = cell.total
            quantiles.at_most[cell.low] = cell.before + cell.size
    return quantiles_by_group


def _cells_at_levels(grid: HistogramGrid, levels: Sequence[Fraction]) -> list[Row]:
    """Return the single-valued cells at the target ranks, plus the null cells."""
    size = F.col("size")
    is_target = F.col("low").isNull() | _contains_quantile_rank(levels)
    column_window = Window.partitionBy(*grid.keys)
    parent_window = Window.partitionBy(*grid.keys, "parent_low")

    cells_df = grid.cells().withColumns(
        {
            "total": F.sum(F.when(F.col("low").isNotNull(), size)).over(column_window),
            "before": F.sum(size).over(column_window.orderBy(F.asc_nulls_last("low")))
            - size,
        }
    )
    resolved = []
    while True:
        target_df = cells_df.where(is_target).drop("parent_low")
        target_cells = collect_bounded(target_df, "quantile positions")
        resolved += [cell for cell in target_cells if cell.low == cell.high]
        unresolved = [cell for cell in target_cells if cell.low != cell.high]
        if not unresolved:
            return resolved
        parts_per_cell = max(MIN_PARTS, CELLS_PER_SCAN // len(unresolved))
        parts = F.when(size > MAX_ROWS_TO_SEPARATE, parts_per_cell).otherwise(
            _EXACT_GRID_DENSITY
        )
        cells_df = grid.divide(unresolved, target_df.schema, parts).withColumn(
            "before",
            F.col("before") + F.sum(size).over(parent_window.orderBy("low")) - size,
        )


def _contains_quantile_rank(levels: Sequence[Fraction]) -> Column:
    """Build a predicate for cells whose rank range is within one of any quantile position.

    Each level is an integer number of steps of size 1/denominator. Most cells span no step
    boundary, so the check short-circuits without iterating over the levels.
    """
    denominator = math.lcm(*(level.denominator for level in levels))
    ranks_per_step = F.greatest(F.col("total") - 1, F.lit(1)) / float(denominator)
    start = (F.col("before") - 1) / ranks_per_step
    end = (F.col("before") + F.col("size")) / ranks_per_step
    steps = F.lit([float(level * denominator) for level in levels])
    return (F.ceil(start) <= end) & F.exists(
        steps, lambda step: step.between(start, end)
    )
