"""Sharding that preserves the corpus's source mix, using proportional stratified interleaving.

Rows are ordered within their source by a seeded hash. The row of rank ``r`` in a source of ``n``
rows gets the fractional rank ``(r + phase) / n``, which spreads every source evenly from 0 to 1.
The phase is a hash of the source; without it, all single-row sources would cluster at the midpoint.
Any contiguous slice in fractional-rank order, and so each shard, then has the overall source mix.

Both rankings are exact, but each window partition covers only a narrow range of hashes or fractional
ranks: ranges are counted first, and a row's rank is its position in its range plus the range offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, get_shuffle_partitions
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import column, columns_except, unique_column_names
from riskcard.sources.folder import Folder

RANGES_PER_TASK = 16
# Limits the size of the range offset table, which is broadcast.
MAX_RANGES = 1 << 20


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the row's contiguous 0-based position in its shard.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on
    their partitioning. Null is treated as a separate source. Within a source, rows with the same
    id or a null id are adjacent and sorted by content hash. Duplicate rows each get a slot. Text
    columns pass through unchanged.
    """
    if n_shards < 1:
        raise InvalidInputError("There must be at least one shard")
    n_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    cell_col, hash_col, tiebreaker_col, span_col, fraction_col, band_col, offset_col = (
        unique_column_names(
            df, "cell", "draw", "tie", "span", "fraction", "band", "offset"
        )
    )
    source = column(source_col)
    hashed_df = df.withColumn(
        hash_col, _uniform_hash(F.lit(seed), column(id_col))
    ).withColumn(
        cell_col,
        F.struct(
            source.alias("source"), F.floor(F.col(hash_col) * n_ranges).alias("range")
        ),
    )
    spans_df = checkpoint(
        _compute_rank_spans(hashed_df.select(F.col(cell_col).alias("cell")), seed)
    )

    cell_window = Window.partitionBy(cell_col).orderBy(hash_col, tiebreaker_col)
    ranked_df = (
        hashed_df.withColumn(
            tiebreaker_col,
            F.xxhash64(F.struct(*map(column, df.columns)).cast("string")),
        )
        .join(spans_df.toDF(cell_col, span_col), cell_col)
        .withColumn(
            fraction_col,
            _fractional_rank(F.col(span_col), F.row_number().over(cell_window)),
        )
        .withColumn(band_col, F.floor(F.col(fraction_col) * n_ranges))
    )

    band_window = Window.partitionBy(band_col).orderBy(fraction_col, source)
    position = F.col(offset_col)["before"] + F.row_number().over(band_window) - 1
    total = F.col(offset_col)["total"]
    shard = _integer_divide(position * n_shards, total)
    shard_start = _integer_divide(shard * total + n_shards - 1, F.lit(n_shards))
    return ranked_df.join(
        F.broadcast(_band_offsets(spans_df, n_ranges).toDF(band_col, offset_col)),
        band_col,
    ).select(
        *columns_except(df, ["shard", "slot"]),
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, folder: Folder, name: str = "shards"
) -> DataFrame:
    """Write a new table partitioned by shard, with file names that sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return folder.create_table(name, sorted_df, partition_by=["shard"])


def _compute_rank_spans(cells_df: DataFrame, seed: int) -> DataFrame:
    """Compute the span of within-source ranks covered by each (source, hash range) cell."""
    source_window = Window.partitionBy("cell.source")
    span = F.struct(
        (
            F.sum("count").over(source_window.orderBy("cell.range")) - F.col("count")
        ).alias("before"),
        F.col("count").alias("size"),
        F.sum("count").over(source_window).alias("total"),
        _uniform_hash(F.lit(seed), F.lit("phase"), F.col("cell.source")).alias("phase"),
    )
    return cells_df.groupBy("cell").count().select("cell", span.alias("span"))


def count_by_band(spans_df: DataFrame, n_bands: int) -> DataFrame:
    """Count each span's ranks per band (range of fractional ranks) without enumerating them.

    A span's first position in each band is computed in closed form, then corrected to match the
    per-row rounding. Ranks are enumerated only for spans with fewer ranks than bands.
    """
    span, size = F.col("span"), F.col("span.size")

    def get_band(position: Column) -> Column:
        return F.floor(_fractional_rank(span, position) * n_bands)

    def get_band_start(band: Column) -> Column:
        estimate = (
            F.ceil(band / n_bands * span["total"] - span["phase"]) - span["before"] + 1
        )
        position = F.when(get_band(estimate - 1) >= band, estimate - 1).when(
            get_band(estimate) >= band, estimate
        )
        return F.greatest(position.otherwise(estimate + 1), F.lit(1))

    first_band = get_band(F.lit(1))
    last_band = get_band(size)
    band_starts = F.when(
        size <= last_band - first_band, F.sequence(F.lit(1), size)
    ).otherwise(F.transform(F.sequence(first_band, last_band), get_band_start))
    next_start = F.coalesce(F.get("entries", F.col("step") + 1), size + 1)
    return (
        spans_df.select(span, band_starts.alias("entries"))
        .select(span, "entries", F.posexplode("entries").alias("step", "place"))
        .select(
            get_band(F.col("place")).alias("band"),
            (next_start - F.col("place")).alias("count"),
        )
    )


def _band_offsets(spans_df: DataFrame, n_bands: int) -> DataFrame:
    """Count the rows before each band. Fractional ranks are derived from the counts alone."""
    ordered_window = Window.orderBy("band")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.struct(
        (F.sum("count").over(ordered_window) - F.col("count")).alias("before"),
        F.sum("count").over(unbounded_window).alias("total"),
    )
    band_counts_df = (
        count_by_band(spans_df, n_bands)
        .groupBy("band")
        .agg(F.sum("count").alias("count"))
    )
    return band_counts_df.select("band", offset.alias("offset"))


def _fractional_rank(span: Column, position: Column) -> Column:
    """Return the fractional rank of the row at a 1-based position in a span of ranks."""
    return (span["before"] + position - 1 + span["phase"]) / span["total"]


def _uniform_hash(*cols: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
