"""Global order statistics and row numbers, computed without moving all rows to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import unique_column_names

PIVOTS_PER_ROUND = 32
# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def kth_smallest(
    df: DataFrame, key: Column, k: int, n_pivots: int = PIVOTS_PER_ROUND
) -> Column:
    """Return the ``k``-th smallest struct key (1-based) as a literal, by distributed quickselect.

    Each round samples random pivots from the remaining keys and counts exactly how many keys are
    less than and equal to each. Either a pivot is the answer, or the search narrows to the keys
    between two pivots. There is no global sort, and only pivots and counts are collected to the
    driver. Duplicate keys are counted individually. The input is scanned repeatedly, so it should
    be cached or checkpointed.
    """
    remaining = df.select(key.alias("key"))
    key_col = F.col("key")
    fields = remaining.schema["key"].dataType.fields

    def to_literal(row: Row) -> Column:
        return F.struct(
            *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in fields]
        )

    while sample := remaining.orderBy(F.rand(k)).limit(n_pivots).collect():
        pivots = [to_literal(row.key) for row in set(sample)]
        count_exprs = [
            F.array(F.count_if(key_col < pivot), F.count_if(key_col == pivot))
            for pivot in pivots
        ]
        ranked_pivots = sorted(
            zip(remaining.agg(*count_exprs).first(), pivots, strict=True),
            key=lambda p: p[0],
        )
        n_skipped = 0
        above_lower = F.lit(True)
        below_upper = F.lit(True)
        for (n_below, n_equal), pivot in ranked_pivots:
            if k <= n_below:
                below_upper = key_col < pivot
                break
            if k <= n_below + n_equal:
                return pivot
            n_skipped = n_below + n_equal
            above_lower = key_col > pivot
        remaining = remaining.where(above_lower & below_upper)
        k = k - n_skipped
    raise InvalidInputError("The wanted rank lies outside the rows")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row number in the given order. Ties are broken arbitrarily.

    Rows are range-partitioned and sorted in parallel, and rows with equal keys can span partitions.
    The sorted rows are checkpointed so that their numbers survive executor loss. An offsets table,
    which has one row per partition and so is safe to broadcast, then gives the number of rows
    before each partition.
    """
    row_id_col, partition_col, offset_col = unique_column_names(
        df, "serial", "part", "before"
    )
    sorted_df = checkpoint(
        df.withColumn(row_id_col, F.monotonically_increasing_id())
        .repartitionByRange(*order_by, row_id_col)
        .sortWithinPartitions(*order_by)
        .withColumn(row_id_col, F.monotonically_increasing_id())
    ).withColumn(partition_col, F.shiftright(row_id_col, _ROW_OFFSET_BITS))
    n_preceding = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets = (
        sorted_df.groupBy(partition_col)
        .count()
        .select(partition_col, n_preceding.alias(offset_col))
    )
    row_number = F.col(offset_col) + F.col(row_id_col) % (1 << _ROW_OFFSET_BITS)
    numbered_df = sorted_df.join(F.broadcast(offsets), partition_col).withColumn(
        output_col, row_number
    )
    return numbered_df.drop(row_id_col, partition_col, offset_col)
