"""Joins that Spark does not provide: interval join, as-of join and a salted join for skewed keys.

In all of them, null keys never match and the two sides may only share the join key columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import (
    MAX_BROADCAST_ROWS,
    MAX_COLLECTED_ROWS,
    MIN_ROWS_PER_TASK,
    checkpoint,
    get_shuffle_partitions,
)
from riskcard.errors import InvalidInputError
from riskcard.operators.buckets import assign_buckets

# Keys with more than ROWS_PER_TASK rows are split across tasks. MAX_HOT_KEYS bounds the size of
# their broadcast; any key beyond that limit holds less than 1 / MAX_HOT_KEYS of the rows.
ROWS_PER_TASK, MAX_HOT_KEYS = 1_000_000, 2_000
# Each value is compared with about INTERVALS_PER_RANGE intervals, unless that would replicate the
# intervals more than MAX_COPIES times on average.
INTERVALS_PER_RANGE = 32
MAX_COPIES = 4
MAX_RANGES = 4096
# A hot key's timeline is split into at most 2 ** SLICE_BITS slices.
SLICE_BITS = 10
# Number of hash buckets per shuffle task used to detect skewed keys.
BUCKETS_PER_TASK = 16


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Inner or left join to a narrow lookup table of any size, handling heavily skewed keys.

    A small lookup table is broadcast. Otherwise the rows of each hot key are salted by row hash,
    and the lookup rows for that key are replicated for each salt.
    """
    _require_distinct_names(df, lookup_df, on)
    output_cols = [*df.columns, *lookup_df.drop(*on).columns]
    lookup_df, keys = checkpoint(lookup_df), [*on]
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        lookup_df = F.broadcast(lookup_df)
    else:
        hot_keys = _find_hot_keys(df, on)
        n_salts = F.coalesce("_n_tasks", F.lit(1))
        row_hash = F.xxhash64(*df.columns)
        salts = F.sequence(F.lit(0), n_salts - 1)
        salt = F.when(_has_null_key(on), row_hash).otherwise(F.pmod(row_hash, n_salts))
        df = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
        lookup_df = (
            lookup_df.join(hot_keys, keys, "left")
            .withColumn("_salt", F.explode(salts))
            .drop("_n_tasks")
        )
        keys.append("_salt")
    key_aliases = {key: f"_their_{i}" for i, key in enumerate(keys)}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    predicates += [] if condition is None else [condition]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), predicates, how).select(
        output_cols
    )


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    value: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every interval with the same key that contains its numeric ``value``.

    Intervals are ``[lower_bound, upper_bound)``, where a null bound means unbounded. The optional
    ``includes_lower`` and ``includes_upper`` columns override which bounds are inclusive. Intervals
    may overlap or have gaps, and never match null or NaN. ``on`` may be empty.

    If a key has many intervals, values are bucketed into ranges, the range is added to the join
    key, and each interval is replicated to every range it overlaps. The plan is therefore always
    an equi-join, never a nested loop join.
    """
    value_col = F.col(value)
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    includes_lower, includes_upper = (
        F.col(name) if name in intervals.columns else F.lit(default)
        for name, default in {"includes_lower": True, "includes_upper": False}.items()
    )
    within_lower = (
        lower.isNull() | (value_col > lower) | ((value_col == lower) & includes_lower)
    )
    within_upper = (
        upper.isNull() | (value_col < upper) | ((value_col == upper) & includes_upper)
    )

    intervals = checkpoint(intervals)
    cuts = _range_cuts(intervals, on)
    replicated = _assign_range_buckets(intervals, cuts).select(
        *intervals.columns, F.explode(F.sequence("_first", "_last")).alias("_range")
    )
    normalized = df.withColumn("_range", F.nanvl(value_col.cast("double"), F.lit(None)))
    bucketed = assign_buckets(normalized, {"_range": cuts})
    in_interval = within_lower & within_upper
    return salted_join(bucketed, replicated, [*on, "_range"], how, in_interval).drop(
        "_range"
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    known_at: str,
    version: str | None = None,
    one_row_per_key: bool = False,
) -> DataFrame:
    """Left join each row to the history entry in effect for its key at its ``time``.

    The match is the entry with the highest ``version`` among those with ``known_at <= time``, or
    the latest one if no version is given. Ties are broken by the later ``known_at``, then by the
    greater values in column order. A null time never matches. Duplicate history entries count
    once, while duplicate input rows are preserved.

    Both sides are unioned into one timeline, and a running maximum forward-fills the entry in
    effect. A hot key's timeline is split into slices, each seeded with the preceding state. If
    there are no hot keys, input already partitioned by key is not reshuffled, and the result is
    also partitioned by key. With ``one_row_per_key``, only the history is checked for hot keys.
    """
    _require_distinct_names(df, history, on)
    history_cols = history.drop(*on).columns
    keys = [*on] or [F.lit(0)]
    entry = F.struct(
        *dict.fromkeys([version or known_at, known_at, *history_cols])
    ).alias("_entry")
    entry_values = [F.col("_entry")[name].alias(name) for name in history_cols]
    query_time = F.col(time).alias("_time")
    entry_time = F.col(known_at).alias("_time")
    history = history.dropna(subset=[*on, known_at])

    key_times = history.select(*on, entry_time)
    if not one_row_per_key:
        key_times = key_times.union(df.select(*on, query_time))
    is_skewed = _in_skewed_bucket(key_times, keys)
    hot_keys = _find_hot_keys(key_times.where(is_skewed), on)
    # Deduplicating by key and time costs an extra shuffle, which only pays off for skewed keys.
    deduplicated = (
        history.where(is_skewed)
        .groupBy(*on, known_at)
        .agg(F.max(entry).alias("_entry"))
    )
    history = history.where(~is_skewed).unionByName(
        deduplicated.select(*on, *entry_values)
    )

    def build_timeline(df: DataFrame, history: DataFrame) -> DataFrame:
        queries = df.select(*on, query_time, F.struct(*df.columns).alias("_row"))
        entries = history.select(*on, entry_time, entry)
        return queries.unionByName(entries, allowMissingColumns=True)

    is_unmatchable = _has_null_key([*on, "_time"])
    if hot_keys.isEmpty():
        # A union of co-partitioned inputs keeps their partitioning, so the window needs no shuffle.
        timeline = build_timeline(df.repartition(*keys), history.repartition(*keys))
        partition_window = Window.partitionBy(*keys)
    else:
        salt = F.when(is_unmatchable, F.xxhash64("_row")).otherwise(0)
        salted = build_timeline(df, history).withColumns(
            {"_slice": F.lit(0), "_salt": salt}
        )
        timeline = _slice_hot_keys(salted, key_times.join(hot_keys, [*on]), on)
        partition_window = Window.partitionBy(*on, "_slice", "_salt")
    ordered_window = partition_window.orderBy(
        F.asc_nulls_first("_time"), F.isnotnull("_row")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark would lose track of the partitioning if the keys were read from the struct.
    row_values = [
        (F.col(name).cast(dtype) if name in on else F.col("_row")[name]).alias(name)
        for name, dtype in df.dtypes
    ]
    return (
        timeline.withColumn(
            "_entry", F.when(~is_unmatchable, F.max("_entry").over(running_window))
        )
        .where(F.isnotnull("_row"))
        .select(*row_values, *entry_values)
    )


def _require_distinct_names(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    if shared_cols := set(left.columns) & set(right.columns) - set(on):
        raise InvalidInputError(
            f"Both sides of the join have {', '.join(sorted(shared_cols))}"
        )


def _has_null_key(key_cols: Sequence[str]) -> Column:
    """Return whether any key is null. Such rows never match, so they need not be co-located."""
    return F.greatest(F.lit(False), *map(F.isnull, key_cols))


def _in_skewed_bucket(df: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Return whether a key's hash bucket exceeds twice the mean size or is too large for one task.

    This is true for every hot key, and needs far less shuffling than a per-key count.
    """
    n_buckets = min(
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_COLLECTED_ROWS
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    sizes = dict(df.groupBy(bucket).count().collect())
    threshold = min(
        max(2 * sum(sizes.values()) / n_buckets, MIN_ROWS_PER_TASK), ROWS_PER_TASK
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in sizes.items() if size > threshold]
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the ``_n_tasks`` each needs."""
    task_counts = df.groupBy(*on).agg(
        F.ceil(F.count("*") / ROWS_PER_TASK).alias("_n_tasks")
    )
    hot_keys = (
        task_counts.where(F.col("_n_tasks") > 1)
        .orderBy(F.desc("_n_tasks"))
        .limit(MAX_HOT_KEYS)
    )
    return F.broadcast(checkpoint(hot_keys))


def _range_cuts(intervals: DataFrame, on: Sequence[str]) -> list[float]:
    """Choose range boundaries from the quantiles of the lower bounds.

    Their number is sized for the key with the most intervals, then reduced to meet ``MAX_COPIES``.
    """
    key_counts = intervals.groupBy(*on).count()
    max_per_key, n_intervals = key_counts.agg(F.max("count"), F.sum("count")).first()
    n_ranges = min((max_per_key or 0) // INTERVALS_PER_RANGE, MAX_RANGES)
    if n_ranges < 2:
        return []
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = intervals.approxQuantile("lower_bound", probabilities, 0.5 / n_ranges)
    cuts = sorted(filter(math.isfinite, set(quantiles)))

    shifts = range(len(cuts).bit_length() + 1)
    copy_exprs = [
        F.sum(F.shiftright("_last", n) - F.shiftright("_first", n) + 1) for n in shifts
    ]
    n_copies = _assign_range_buckets(intervals, cuts).agg(*copy_exprs).first()
    stride = next(
        1 << n for n in shifts if (n_copies[n] or 0) <= MAX_COPIES * n_intervals
    )
    return cuts[stride - 1 :: stride]


def _assign_range_buckets(intervals: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Add each interval's ``_first`` and ``_last`` range, dropping rows where they are inverted."""
    bounds = {
        "_first": F.coalesce("lower_bound", F.lit(-math.inf)),
        "_last": F.coalesce("upper_bound", F.lit(math.inf)),
    }
    bucketed = assign_buckets(
        intervals.withColumns(bounds), dict.fromkeys(bounds, cuts)
    )
    return bucketed.where(F.col("_first") <= F.col("_last"))


def _slice_hot_keys(
    timeline: DataFrame, hot_key_times: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Split each hot key's timeline at time quantiles and seed each slice with the prior state.

    A history entry exactly on a cut belongs to the preceding slice, so input rows on a cut only
    need the seed row. Those rows are salted, because any very frequent timestamp becomes a cut.
    """
    probabilities = [i / (1 << SLICE_BITS) for i in range(1, 1 << SLICE_BITS)]
    quantiles = F.array_distinct(F.percentile_approx("_time", probabilities)).alias(
        "_cuts"
    )
    cuts = F.broadcast(
        checkpoint(hot_key_times.groupBy(*on, "_n_tasks").agg(quantiles))
    )

    def binary_search_step(offset: Column, step: Column) -> Column:
        is_after_cut = F.get("_cuts", offset + step - 1) < F.col("_time")
        return F.when(is_after_cut, offset + step).otherwise(offset)

    steps = F.lit([1 << bit for bit in reversed(range(SLICE_BITS))])
    slice_index = F.when(F.isnull("_cuts"), 0).otherwise(
        F.reduce(steps, F.lit(0), binary_search_step)
    )
    at_cut = F.isnotnull("_row") & (
        F.get("_cuts", "_slice") == F.col("_time")
    ).eqNullSafe(True)
    salt = F.when(at_cut, F.pmod(F.xxhash64("_row"), "_n_tasks")).otherwise(
        F.col("_salt")
    )
    sliced = (
        timeline.join(cuts, [*on], "left")
        .withColumn("_slice", slice_index)
        .withColumns({"_slice": F.col("_slice") + at_cut.cast("int"), "_salt": salt})
    )
    prior_slices = (
        Window.partitionBy(*on)
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.where(F.isnotnull("_cuts") & F.isnotnull("_time"))
        .groupBy(*on, "_slice", "_salt")
        .agg(F.max("_entry").alias("_entry"))
        .withColumn("_entry", F.max("_entry").over(prior_slices))
    )
    return sliced.drop("_cuts", "_n_tasks").unionByName(
        seed_rows, allowMissingColumns=True
    )
