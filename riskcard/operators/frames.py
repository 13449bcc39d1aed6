"""DataFrame reshaping, join and aggregation helpers shared by the other operators."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskcard.cluster import collect_bounded
from riskcard.errors import MissingInputError
from riskcard.functions.lookups import value_at
from riskcard.functions.numbers import sum_or_zero

CLASS_COUNT_COLUMNS = ("goods", "bads")


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingInputError`` listing all missing columns, if there are any."""
    existing_cols = set(rows.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise MissingInputError(f"Missing required columns: {', '.join(missing_cols)}")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def materialize_small_df(df: DataFrame, description: str) -> DataFrame:
    """Materialize a small result once. Its size is checked, so it is safe to broadcast."""
    return create_local_df(df.sparkSession, collect_bounded(df, description), df.schema)


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a month."""
    return [
        row[0]
        for row in collect_bounded(rows.select(column).distinct(), f"{column} values")
    ]


def stack(
    rows: DataFrame, columns: Sequence[Column | str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``position`` and ``value``, with one row per input row and column.

    This lets a single aggregation cover all the columns. They are identified by position because an
    integer is a cheaper grouping key than a name; ``name_positions`` restores the names afterwards.
    """
    return rows.select(
        *keep, F.posexplode(F.array(*columns)).alias("position", "value")
    )


def name_positions(rows: DataFrame, names: Sequence[str], into: str) -> DataFrame:
    """Replace the ``position`` column from ``stack`` with a column of the corresponding names."""
    return rows.withColumn("position", value_at(names, "position")).withColumnRenamed(
        "position", into
    )


def outer_join_by_key(key: str, names: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Outer join the DataFrames on ``key`` in a single shuffle, with a row for each of ``names``.

    Each DataFrame must have at most one row per key.
    """
    union_df = create_local_df(
        dfs[0].sparkSession, [(name,) for name in names], f"{key} string"
    )
    for df in dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df.groupBy(key).agg(
        *[F.max(name).alias(name) for name in union_df.columns[1:]]
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``join_keys``, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = []
    for key, alias in aliases.items():
        left_key, right_key = F.col(key), F.col(alias)
        conditions.append(
            left_key.eqNullSafe(right_key)
            if left_df.schema[key].nullable
            else left_key == right_key
        )
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def count_rows(weight: str | None = None, condition: Column | None = None) -> Column:
    """Build a row count aggregate, with an optional frequency ``weight`` and filter condition."""
    if weight is None:
        return F.count("*") if condition is None else F.count_if(condition)
    return sum_or_zero(
        weight if condition is None else F.when(condition, F.col(weight))
    )


def mean_of(column: str, weight: str | None = None) -> Column:
    """Build an aggregate for the mean of a column, with an optional frequency ``weight``."""
    if weight is None:
        return F.avg(column)
    weighted_sum = F.sum(F.col(column) * F.col(weight))
    return F.try_divide(weighted_sum, count_rows(weight, F.isnotnull(column)))


def class_counts(label_col: str, weight: str | None = None) -> list[Column]:
    """Build aggregates that count ``goods`` (label 0) and ``bads`` (label 1)."""
    return [
        count_rows(weight, F.col(label_col) == 0).alias("goods"),
        count_rows(weight, F.col(label_col) == 1).alias("bads"),
    ]


def class_totals() -> list[Column]:
    """Build aggregates that sum existing ``goods`` and ``bads`` counts."""
    return [F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS]
