"""Small lookup tables inlined as column expressions to avoid joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def step_function(
    column: str,
    cuts: Sequence[float],
    values: Sequence[float],
    missing: float | None = None,
    right_closed: bool = False,
) -> Column:
    """Return ``values[i]`` where the column falls in the ``i``-th interval defined by ``cuts``.

    A value equal to a cut point goes to the upper interval, or the lower one if ``right_closed``.
    The expression is built as a SQL string, which takes one JVM call instead of several per
    interval.
    """
    quoted_name = "`" + column.replace("`", "``") + "`"
    comparison = "<=" if right_closed else "<"
    branches = " ".join(
        f"WHEN {quoted_name} {comparison} {_sql_literal(float(cut))} THEN {_sql_literal(value)}"
        for cut, value in zip(cuts, values[:-1], strict=True)
    )
    return F.expr(
        f"CASE WHEN {quoted_name} IS NULL THEN {_sql_literal(missing)} "
        f"{branches} ELSE {_sql_literal(values[-1])} END"
    )


def band_number(column: str, edges: Sequence[float]) -> Column:
    """Return a value's right-closed band number: 1 plus the count of edges strictly below it."""
    return step_function(column, edges, range(1, len(edges) + 2), right_closed=True)


def grade(value: Column, thresholds: Mapping[float, str], default: str) -> Column:
    """Return the label of the first threshold above ``value``, or ``default``; null stays null."""
    label_expr = F.when(value.isNull(), None)
    for threshold, label in thresholds.items():
        label_expr = label_expr.when(value < threshold, label)
    return label_expr.otherwise(default)


def value_at(values: Sequence, index: Column | str) -> Column:
    """Return ``values[index]``, using zero-based indexing."""
    return F.get(F.lit(list(values)), index)


def lookup(table: Mapping, key: Column | str) -> Column:
    """Return ``table[key]``, or null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(table)), F.lit([*table.values()])), key
    )


def _sql_literal(value: float | None) -> str:
    if value is None:
        return "NULL"
    return str(value) if isinstance(value, int) else f"{float(value)!r}D"
