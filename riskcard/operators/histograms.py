"""Adaptive histograms that require no prior knowledge of the data distribution.

The first scan counts values on a logarithmic grid, which covers every double with a bounded
number of cells. Each cell records its minimum and maximum value. Later scans split selected
cells into equal-width sub-cells between those bounds. Every scan is a hash aggregation with
map-side combining, so shuffles are small, heavily skewed values add no cost, and the result
does not depend on how the input is partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskcard.cluster import checkpoint, collect_bounded
from riskcard.functions.lookups import value_at
from riskcard.functions.numbers import ratio_or_zero
from riskcard.operators.frames import (
    class_counts,
    null_safe_join,
    create_local_df,
    stack,
)

# Exclusive bounds on the natural logarithm of any positive, finite double.
_MIN_LOG = -746.0
_MAX_LOG = 710.0
_MISSING_CELL = 2**31 - 1


@dataclass(frozen=True)
class HistogramGrid:
    """Log-scale histogram grid over several double columns, for a small number of groups.

    Each cell is a row with the grouping columns, the column's ``position``, the ``cell`` index,
    ``low``, ``high`` and the measures. Missing values share one cell with null bounds.

    Attributes:
        rows: The input DataFrame.
        columns: The columns to build histograms for; must not contain NaN.
        by: The grouping columns.
        measures: Aggregate expressions to compute for each cell.
        density: The number of cells per factor of e.
    """

    rows: DataFrame
    columns: Sequence[str]
    by: Sequence[str]
    measures: Sequence[Column]
    density: int

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a single histogram."""
        return [*self.by, "position"]

    def cells(self) -> DataFrame:
        """Return all non-empty cells."""
        values = self._values(self.columns)
        return self._aggregate(values, *self.keys, "cell")

    def divide(
        self, cells: Sequence[Row], schema: StructType, parts: Column
    ) -> DataFrame:
        """Split a few collected cells into ``parts`` sub-cells, scanning only their source columns.

        Sub-cells inherit any extra columns, and their parent's ``low`` as ``parent_low``.
        """
        positions = sorted({cell.position for cell in cells})
        values = self._values([self.columns[position] for position in positions])
        values = values.withColumn(
            "position", F.coalesce(value_at(positions, "position"), F.lit(0))
        )
        measure_cols = values.agg(*self.measures).columns
        parents = (
            create_local_df(values.sparkSession, cells, schema)
            .withColumn("parts", parts)
            .withColumnsRenamed({"low": "parent_low", "high": "parent_high"})
            .drop(*measure_cols)
        )
        value = F.col("value")
        low = F.col("parent_low")
        high = F.col("parent_high")
        part = F.floor((value - low) / (high - low) * F.col("parts")).alias("part")
        joined = null_safe_join(values, F.broadcast(parents), [*self.keys, "cell"])
        subcells = self._aggregate(
            joined.where(value.between(low, high)), *parents.columns, part
        )
        return subcells.drop("parent_high", "parts", "part")

    def _values(self, columns: Sequence[str]) -> DataFrame:
        other_cols = [name for name in self.rows.columns if name not in self.columns]
        magnitude = F.least(F.log(F.abs("value")), F.lit(_MAX_LOG)) - _MIN_LOG
        cell = (F.signum("value") * magnitude * self.density).cast("int")
        values = stack(self.rows, columns, keep=other_cols)
        return values.withColumn("cell", F.coalesce(cell, F.lit(_MISSING_CELL)))

    def _aggregate(self, values: DataFrame, *keys: Column | str) -> DataFrame:
        bounds = F.min("value").alias("low"), F.max("value").alias("high")
        return values.groupBy(*keys).agg(*bounds, *self.measures)


def class_histograms(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    density: int,
    max_share: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build fine-grained histograms of good and bad counts.

    The result has the ``by`` columns, ``position``, ``low``, ``high``, ``goods`` and ``bads``.
    Unless a cell holds a single distinct value, its shares of the non-null goods and bads sum to
    at most ``max_share``, so at most ``2 / max_share`` cells per histogram need splitting.
    """
    grid = HistogramGrid(
        df.select(*by, label, *columns), columns, by, class_counts(label), density
    )
    window = Window.partitionBy(*grid.keys, F.isnull("low"))
    totals = {
        "all_goods": F.sum("goods").over(window),
        "all_bads": F.sum("bads").over(window),
    }
    share = ratio_or_zero("goods", "all_goods") + ratio_or_zero("bads", "all_bads")
    needs_split = (share > max_share) & ~F.col("low").eqNullSafe(F.col("high"))
    output_cols = [*grid.keys, "low", "high", "goods", "bads"]

    cells = checkpoint(grid.cells().withColumns(totals))
    histograms = cells.where(~needs_split).select(output_cols)
    while cells_to_split := collect_bounded(
        cells.where(needs_split), "crowded histogram cells"
    ):
        subcells = grid.divide(
            cells_to_split, cells.schema, parts=F.ceil(share * density + 1)
        )
        cells = checkpoint(subcells.drop("parent_low"))
        histograms = histograms.union(cells.where(~needs_split).select(output_cols))
    return histograms
