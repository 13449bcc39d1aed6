"""Deduplicate feeds containing duplicates, revisions and corrections to the latest row per key.

These operators use aggregations instead of windows, so duplicates are combined map-side and a
key delivered millions of times is shuffled only once per task. Each column is aggregated
separately, which lets Spark push column pruning down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys have one or two numeric columns, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def latest_by(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return the highest-version row per key. Rows with equal key and version must be identical."""
    non_key_cols = [name for name in rows.columns if name != key]
    return rows.groupBy(key).agg(
        *[F.max_by(name, version).alias(name) for name in non_key_cols]
    )


def get_latest_labels(
    reports_df: DataFrame, key: str, time_col: str, label: str
) -> DataFrame:
    """Return the key, time and label of each key's latest labelled report. Ties resolve to bad (1).

    This can run incrementally: applying it to a previous result plus new reports is equivalent
    to a single run over all reports.
    """
    labelled_df = reports_df.where(F.isnotnull(label))
    return labelled_df.groupBy(key).agg(*latest_label_aggregates(time_col, label))


def latest_label_aggregates(time_col: str, label: str) -> list[Column]:
    """Return the aggregates used by ``get_latest_labels``; both are null for an unlabelled key."""
    latest_time = F.max(F.when(F.isnotnull(label), F.col(time_col)))
    latest_bad_time = F.max(F.when(F.col(label) == 1, F.col(time_col)))
    latest_label = F.when(
        latest_time.isNotNull(), latest_bad_time.eqNullSafe(latest_time).cast("int")
    )
    return [latest_time.alias(time_col), latest_label.alias(label)]


def filter_by_keys(
    history_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large history table with materialised updates on numeric join keys.

    A range filter on the first key lets the scan skip irrelevant data. For small updates, as in
    most streaming micro-batches, the keys are broadcast to avoid shuffling the history.
    """
    n_rows, min_key, max_key = updates_df.agg(
        F.count("*"), F.min(keys[0]), F.max(keys[0])
    ).first()
    keys_df = updates_df.select(*keys)
    if n_rows <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return history_df.where(F.col(keys[0]).between(min_key, max_key)).join(
        keys_df, [*keys], "left_semi"
    )
