"""DataFrame helpers for column names, document keys and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import (
    MAX_BROADCAST_ROWS,
    MIN_ROWS_PER_TASK,
    checkpoint,
    get_shuffle_partitions,
)

SALTS_PER_TASK = 4


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in rows.columns if name.lower() not in excluded]


def unique_column_names(rows: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any existing column."""
    prefix = "_"
    while any(name.startswith(prefix) for name in rows.columns):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def document_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies and sorts documents: the id (nulls last), then a text hash."""
    return F.struct(
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        F.xxhash64(column(text_col)).alias("version"),
    )


def deduplicate_by_key(
    docs: DataFrame, key: Column, all_keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Keep one row per key in ``keys_to_keep`` and drop the rest. ``all_keys`` has every row's key.

    Keys to drop or deduplicate are found from the keys alone. If there are few, they are broadcast
    to avoid shuffling text. Only rows with duplicate keys are compared, using a content hash, and
    they are reduced map-side first.
    """
    key_col, row_number_col = unique_column_names(docs, "key", "copy")
    tagged_keys = all_keys.withColumn("wanted", F.lit(False)).union(
        keys_to_keep.withColumn("wanted", F.lit(True))
    )
    affected_keys = checkpoint(
        tagged_keys.toDF(key_col, "wanted")
        .groupBy(key_col)
        .agg(
            F.bool_or("wanted").alias("repeated"),
            F.count_if(~F.col("wanted")).alias("n_rows"),
        )
        .where(~F.col("repeated") | (F.col("n_rows") > 1))
    )
    n_affected, n_duplicate_keys = affected_keys.agg(
        F.count("*"), F.count_if("repeated")
    ).first()
    affected_keys = (
        F.broadcast(affected_keys)
        if n_affected <= MAX_BROADCAST_ROWS
        else affected_keys
    )
    keyed = docs.withColumn(key_col, key)
    deduplicated = keyed.join(affected_keys, key_col, "left_anti")
    if n_duplicate_keys:
        content_hash = F.xxhash64(F.struct(*map(column, docs.columns)).cast("string"))
        deduplicated = deduplicated.union(
            keyed.join(affected_keys.where("repeated"), key_col, "left_semi")
            .withColumn(
                row_number_col,
                F.row_number().over(Window.partitionBy(key_col).orderBy(content_hash)),
            )
            .where(F.col(row_number_col) == 1)
            .drop(row_number_col)
        )
    return deduplicated.drop(key_col)


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left-join skewed ``rows`` to a lookup ``table`` of any size that has one row per key.

    Rows are salted by a hash of ``spread_by``. Each lookup row is replicated only for the salts
    that occur with its key, so a rare key costs one copy and a hot key is spread over all tasks.
    """
    (salt_col,) = unique_column_names(rows, "salt")
    n_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    replicated = salted.select(key, salt_col).distinct().join(table, key)
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)


def find_hot_keys(keys: DataFrame) -> list:
    """Return the values of a one-column DataFrame that fill over half an average shuffle partition.

    The result has fewer entries than twice the number of shuffle partitions. Nulls and keys with
    at most ``MIN_ROWS_PER_TASK`` rows, which are too rare to overload a task, are excluded.
    """
    max_keys = 2 * get_shuffle_partitions(keys.sparkSession)
    counts = keys.toDF("key").dropna().rollup("key").count()
    top_counts = counts.where(F.col("count") > MIN_ROWS_PER_TASK).orderBy(
        F.desc("count")
    )
    key_counts = dict(top_counts.take(max_keys))
    total = key_counts.pop(None, 0)
    return [key for key, count in key_counts.items() if count * max_keys > total]


def look_up_evenly(
    rows: DataFrame, table: DataFrame, key: str, hot: Sequence
) -> DataFrame:
    """Like ``salted_left_join``, but in a single join, for distinct rows with known ``hot`` keys.

    Only the hot keys (see ``find_hot_keys``) are salted, and only their lookup rows are replicated.
    """
    (salt_col,) = unique_column_names(rows, "salt")
    n_salts = F.when(
        F.col(key).isin(list(hot)),
        SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
    ).otherwise(1)
    salted = rows.withColumn(
        salt_col, F.pmod(F.hash(*map(column, rows.columns)), n_salts)
    )
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)


def lookup_trie_path(
    rows: DataFrame, name: str, path: Sequence[Column], trie: DataFrame
) -> DataFrame:
    """For each distinct value of column ``name``, look up the trie nodes along a path of keys.

    The trie has the columns ``key`` and ``node``. The result has ``name`` and ``nodes``, a map
    from each step of the path to its node, or to null if the key is not in the trie.
    """
    steps = rows.select(name).distinct().select(name, F.posexplode(F.array(*path)))
    joined = salted_left_join(steps.toDF(name, "step", "key"), trie, "key", F.col(name))
    nodes = F.map_from_entries(F.collect_list(F.struct("step", "node")))
    return joined.groupBy(name).agg(nodes.alias("nodes"))


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the largest counts ``n``, without sorting the rows.

    Counts are bucketed by bit length, and each bucket is kept or dropped as a whole.
    """
    bit_length = F.length(F.bin("n"))
    running_total, min_bit_length = 0, 64
    for bits, n_rows in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_rows) > limit:
            break
        min_bit_length = bits
    return counts.where(bit_length >= min_bit_length)
