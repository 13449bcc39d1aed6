"""Parallel parsing of CSV files with multiline quoted fields, for files of any size.

Spark's reader assigns such a file to a single task, because a task that starts mid-file cannot
know whether it is inside quotes. There are only two possible start states, so every split is
scanned under both. A table with one row per split then resolves the actual state, and the lines
are grouped into records.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small, checkpoint

# An unclosed quote would turn the rest of its file into one record. To bound the size, records
# are split at the first line that starts at or after each multiple of this many bytes.
MAX_RECORD_BYTES = 64 << 20

# A quote only opens a quoted field at the field's start. Elsewhere, as in 5" disk, it is literal.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)
# Array indices of the two start states: a range of lines starts outside or inside quotes.
_OUTSIDE, _WITHIN = _CASES = (0, 1)
_SPLIT_KEYS = ["split_start", "file"]

# Writes a DataFrame to storage that survives executor loss, and returns it read back from there.
Materializer = Callable[[DataFrame], DataFrame]


def read_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines as ``value``, ``file``, ``split_start`` and the per-file sort key ``place``."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    sort_key = F.struct(split_start, F.monotonically_increasing_id()).alias("place")
    lines = spark.read.text(paths, lineSep="\n")
    return lines.select(
        F.col("_metadata.file_path").alias("file"), split_start, sort_key, "value"
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES)


def parse_records(
    lines: DataFrame,
    schema: str,
    options: Mapping[str, str],
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Run ``join_lines``, drop headers and blank lines, and add a ``parsed`` struct per record."""
    record = F.col("record")
    is_header_or_blank = (F.col("start") == 0) | record.rlike(r"\A[\x00-\x20]*\z")
    parsed = F.from_csv(record, schema, {**options, "multiLine": "true"})
    records = join_lines(lines, materialize).where(
        ~(F.col("whole") & is_header_or_blank)
    )
    return records.withColumn("parsed", parsed)


def join_lines(lines: DataFrame, materialize: Materializer = checkpoint) -> DataFrame:
    """Group ``read_file_lines`` output into each ``record``, its ``file`` and ``start`` offset.

    ``whole`` is false if a record has an unclosed quote or exceeds the size limit. Such a record is
    returned in chunks, so no line is lost. If a file's first line ends in a carriage return, the
    file is treated as having CRLF line endings.
    """
    states_df = materialize(_with_quote_states(lines))
    line = F.col("value")
    start_state = F.col("case")
    line_bytes = _line_bytes(line)
    stripped = F.when(F.col("returns"), F.regexp_replace(line, r"\r\z", "")).otherwise(
        line
    )
    offsets_df = states_df.join(
        broadcast_if_small(_resolve_split_start_states(states_df)), _SPLIT_KEYS
    ).select(
        "file",
        stripped.alias("value"),
        (F.col("base") + F.col("end") - line_bytes).alias("offset"),
        F.coalesce(
            F.col("base") + F.col("last_closed")[start_state], "open_since"
        ).alias("start"),
        (~F.col("ends_within")[start_state]).alias("closes"),
    )
    is_first = F.col("offset") == F.col("start")
    is_single_line = is_first & F.col("closes")
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", "value")))["value"]
    multiline_df = (
        offsets_df.where(~is_single_line)
        .groupBy(
            "file",
            "start",
            F.floor((F.col("offset") - F.col("start")) / MAX_RECORD_BYTES),
        )
        .agg(
            F.array_join(sorted_lines, "\n").alias("record"),
            (F.bool_or(is_first) & F.bool_or("closes")).alias("whole"),
        )
        .select("file", "start", "record", "whole")
    )
    return multiline_df.union(
        offsets_df.where(is_single_line).select("file", "start", "value", "closes")
    )


def _line_bytes(line: Column) -> Column:
    return F.octet_length(line) + 1


def _so_far(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _record_end_offset(start_state: int) -> Column:
    """Return the line's end offset if it ends a record given the split's start state, else null."""
    return F.when(~F.col("ends_within")[start_state], F.col("end"))


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's ``end`` offset in its split and its cumulative quote state per start state.

    The ``is_last`` row therefore summarizes its split, including whether the split's first line
    ends in a carriage return.
    """
    line = F.col("value")
    order = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    stays_in_quotes = ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
        _ENDS_IN_QUOTES
    )
    ends_in_quotes = F.array(has_unclosed_quote(line), stays_in_quotes)
    last_record_end = F.array(
        *[
            F.max(_record_end_offset(state)).over(_preceding_rows(order))
            for state in _CASES
        ]
    )
    return (
        _accumulate_quote_states(lines.withColumn("ends_within", ends_in_quotes), order)
        .withColumn("end", F.sum(_line_bytes(line)).over(_so_far(order)))
        .select(
            *_SPLIT_KEYS,
            "value",
            "end",
            "ends_within",
            last_record_end.alias("last_closed"),
            F.first(line.endswith("\r")).over(_so_far(order)).alias("first_returns"),
            F.lead("end").over(order).isNull().alias("is_last"),
        )
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's start state, byte offset, open record offset and line ending style."""
    order = Window.partitionBy("file").orderBy("split_start")
    record_ends = [
        F.coalesce(_record_end_offset(state), F.col("last_closed")[state])
        for state in _CASES
    ]
    splits = lines.where("is_last").select(
        *_SPLIT_KEYS,
        F.col("end").alias("size"),
        F.col("first_returns").alias("returns"),
        "ends_within",
        F.array(*record_ends).alias("last_closed"),
    )
    last_record_end = F.col("base") + F.col("last_closed")[F.col("case")]
    return (
        _accumulate_quote_states(splits, order)
        .withColumn(
            "case",
            F.lag(F.col("ends_within")[_OUTSIDE], 1, False).over(order).cast("int"),
        )
        .withColumn("base", F.sum("size").over(order) - F.col("size"))
        .withColumn(
            "open_since",
            F.coalesce(F.max(last_record_end).over(_preceding_rows(order)), F.lit(0)),
        )
        .withColumn("returns", F.first("returns").over(order))
        .select(*_SPLIT_KEYS, "case", "base", "open_since", "returns")
    )


def _accumulate_quote_states(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Convert ``ends_within`` from a per-row state transition to the cumulative quote state.

    A transition preserves the state, flips it, or resets it to a fixed value. The result therefore
    depends only on the last reset and the number of flips since.
    """
    from_outside, from_inside = (F.col("ends_within")[state] for state in _CASES)
    flips = F.col("flips")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside.cast("int") + flips),
        ignorenulls=True,
    )
    end_states = [
        (F.coalesce("settled", F.lit(state)) + flips) % 2 == 1 for state in _CASES
    ]
    return (
        transitions.withColumn(
            "flips", F.count_if(from_outside & ~from_inside).over(_so_far(order))
        )
        .withColumn("settled", last_reset.over(_so_far(order)))
        .withColumn("ends_within", F.array(*end_states))
        .drop("flips", "settled")
    )
