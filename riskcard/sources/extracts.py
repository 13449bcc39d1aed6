"""Parse and validate the lines of CSV and ARFF extracts, using each file's own header.

Spark's CSV reader assumes one column order for a whole folder and cannot report which line was
malformed. Instead, the headers are parsed into a small layout table that is joined to the lines.
ARFF data must be dense, and quoted fields must not contain commas or quotes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small
from riskcard.functions.lookups import lookup
from riskcard.functions.numbers import parse_number

LINES_PER_CHUNK = 1_000_000

# The column that routes each parsed line, and its two possible values.
DESTINATION = "destination"
RAW, QUARANTINE = "raw", "quarantine"

# The strings that represent null in each format.
CSV_NULL_MARKERS = ["", "NA"]
ARFF_NULL_MARKERS = ["?"]

_ATTRIBUTE = r"""(?i)\A\s*@attribute\s+(?:'([^']*)'|"([^"]*)"|([^\s{]+)).*"""
_DATA_MARKER = r"(?i)\A\s*@data\s*\z"


@dataclass(frozen=True)
class ExtractColumns:
    """The columns to select from each extract. Any others, such as row numbers, are dropped.

    Attributes:
        features: The numeric feature columns.
        label: The 0/1 label column in CSV files and in the output. It is nullable.
        nominal_label: The label column in ARFF files. It must not be null.
        nominal_values: Maps each nominal label value to 0 or 1.
    """

    features: Sequence[str]
    label: str
    nominal_label: str
    nominal_values: Mapping[str, int] = field(
        default_factory=lambda: {"No": 0, "Yes": 1}
    )


def parse_extracts(lines: DataFrame, columns: ExtractColumns) -> DataFrame:
    """Parse each data line into its file, line number, label, features and rejection ``reason``.

    Rejected rows also keep their ``line_text``, and ``DESTINATION`` separates them from accepted
    rows. Headers, comments and blank lines are skipped. The input is scanned twice, first to read
    the headers.
    """
    label_text = _get_field(F.col("label_at"))
    feature_texts = [
        _get_field(F.col("features_at")[i]) for i in range(len(columns.features))
    ]
    # One parse expression per feature would make the generated method too long to JIT-compile.
    feature_values = F.transform(
        "features_at", lambda index: parse_number(_get_field(index))
    )
    invalid_features = [
        F.when(F.col("numbers")[i].isNull() & ~_is_null_marker(feature_texts[i]), name)
        for i, name in enumerate(columns.features)
    ]
    reason = (
        F.when(F.isnull("header_end"), "missing header")
        .when(F.col("absent") != "", F.concat(F.lit("missing column: "), "absent"))
        .when(F.size("fields") != F.col("width"), "wrong field count")
        .when(
            F.isnull("label") & (_is_arff() | ~_is_null_marker(label_text)),
            "invalid label",
        )
        .otherwise(F.concat(F.lit("not a number: "), F.coalesce(*invalid_features)))
    )
    return (
        _get_data_lines(lines, _resolve_layouts(lines, columns))
        .withColumns({"label": _label(label_text, columns), "numbers": feature_values})
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            F.col("label").alias(columns.label),
            *[
                F.get("numbers", i).alias(name)
                for i, name in enumerate(columns.features)
            ],
            "reason",
            F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
            F.when(F.isnull("reason"), RAW).otherwise(QUARANTINE).alias(DESTINATION),
        )
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the file, line number, label and features of rows that passed validation."""
    return parsed_df.where(F.col(DESTINATION) == RAW).drop(
        "reason", "line_text", DESTINATION
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file, line number, reason and text of rows that failed validation."""
    rejected_df = parsed_df.where(F.col(DESTINATION) == QUARANTINE)
    return rejected_df.select("file_name", "line_no", "reason", "line_text")


def count_rejections(parsed_df: DataFrame) -> DataFrame:
    """Count rejections by file and reason, with their share of the file's rows and first line."""
    file_row_count = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return (
        parsed_df.groupBy("file_name", "reason")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .withColumn("share", F.col("n_lines") / file_row_count)
        .where(F.isnotnull("reason"))
    )


def check_labels(lines: DataFrame, columns: ExtractColumns) -> DataFrame:
    """Check each file for the label column and count labels on lines with the right field count.

    A file passes if it has the column and every non-null label is 0 or 1.
    """
    layouts = _resolve_layouts(lines, columns)
    has_target = F.col("label_at") >= 0
    text = F.col("text")
    label = F.col("label")
    labels = (
        _get_data_lines(lines, layouts)
        .withColumn(
            "text",
            F.when(F.size("fields") == F.col("width"), _get_field(F.col("label_at"))),
        )
        .withColumns({"unknown": _is_null_marker(text), "label": _label(text, columns)})
        .select("file_name", "unknown", "label")
    )
    return (
        layouts.select("file_name", has_target.alias("has_target"))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("has_target").alias("has_target"),
            F.count_if(label == 0).alias("goods"),
            F.count_if(label == 1).alias("bads"),
            F.count_if("unknown").alias("null_labels"),
            F.count_if(~F.col("unknown") & label.isNull()).alias("invalid_labels"),
        )
        .withColumn("passes", F.col("has_target") & (F.col("invalid_labels") == 0))
    )


def _resolve_layouts(lines: DataFrame, columns: ExtractColumns) -> DataFrame:
    """Return each file's column layout, replicated for each chunk of its lines.

    ``label_at`` and ``features_at`` are the indices of the requested columns, and ``absent`` lists
    any that are missing. The chunk salts the join key, which spreads a huge file across tasks if
    the layouts are too large to broadcast.
    """
    label = F.when(_is_arff(), columns.nominal_label).otherwise(columns.label)
    features = F.lit(list(columns.features))
    missing_columns = F.array_except(F.array_prepend(features, label), "names")
    null_markers = F.when(_is_arff(), F.lit(ARFF_NULL_MARKERS)).otherwise(
        F.lit(CSV_NULL_MARKERS)
    )

    def get_column_index(name: Column) -> Column:
        return F.array_position("names", name).cast("int") - 1

    layouts = _parse_headers(lines).select(
        "file_name",
        F.explode(F.sequence(F.lit(0), _chunk_id("last_line"))).alias("chunk"),
        "header_end",
        F.size("names").alias("width"),
        get_column_index(label).alias("label_at"),
        F.transform(features, get_column_index).alias("features_at"),
        F.array_join(missing_columns, ", ").alias("absent"),
        null_markers.alias("unknown_marks"),
    )
    return broadcast_if_small(layouts)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``last_line``, ``header_end`` and column ``names`` in a single scan.

    An ARFF header ends at the first ``@data``. Attributes declared after it are ignored.
    """
    text = F.col("line_text")
    declarations = F.col("declared")
    is_directive = _is_arff() & text.contains("@")
    is_csv_header = ~_is_arff() & (F.col("line_no") == 1)
    is_header_end = is_csv_header | (is_directive & text.rlike(_DATA_MARKER))
    declaration = F.when(is_csv_header, text).when(
        is_directive & text.rlike(_ATTRIBUTE),
        F.regexp_replace(text, _ATTRIBUTE, "$1$2$3"),
    )
    entry = F.when(F.isnotnull("text"), F.struct("line_no", "text"))
    attributes = F.filter(declarations, lambda x: x["line_no"] < F.col("header_end"))[
        "text"
    ]
    names = F.when(_is_arff(), attributes).otherwise(
        _split_fields(F.get(declarations, 0)["text"])
    )
    return (
        lines.groupBy(
            "file_name", is_header_end.alias("ends_header"), declaration.alias("text")
        )
        .agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line"))
        .groupBy("file_name")
        .agg(
            F.max("last_line").alias("last_line"),
            F.min(F.when(F.col("ends_header"), F.col("line_no"))).alias("header_end"),
            F.sort_array(F.collect_list(entry)).alias("declared"),
        )
        .select("file_name", "last_line", "header_end", names.alias("names"))
    )


def _get_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the data lines, joined to their file's layout and split into ``fields``."""
    text = F.trim("line_text")
    return (
        lines.where((text != "") & ~(_is_arff() & text.startswith("%")))
        .withColumn("chunk", _chunk_id("line_no"))
        .join(layouts, ["file_name", "chunk"])
        .where(F.col("line_no") > F.coalesce("header_end", F.lit(0)))
        .withColumn("fields", _split_fields(F.col("line_text")))
    )


def _split_fields(text: Column) -> Column:
    """Split a line into fields, stripping surrounding spaces and then the format's quotes."""

    def strip_fields(quote: str) -> Column:
        field_pattern = rf" *+(?:{quote}([^,]*){quote}|((?:[^,]*[^, ])?)) *+(,|\z)"
        needs_strip = text.contains(" ") | text.contains(quote)
        return F.when(
            needs_strip, F.regexp_replace(text, field_pattern, "$1$2$3")
        ).otherwise(text)

    return F.split(
        F.when(_is_arff(), strip_fields("'")).otherwise(strip_fields('"')), ","
    )


def _get_field(index: Column) -> Column:
    """Return the field at ``index``, or null if it is missing from the file or the line."""
    return F.get("fields", index)


def _is_null_marker(text: Column) -> Column:
    return F.array_contains("unknown_marks", text)


def _label(text: Column, columns: ExtractColumns) -> Column:
    """Parse label text to 0 or 1, or null if it is not a valid label."""
    return F.when(_is_arff(), lookup(columns.nominal_values, text)).otherwise(
        lookup({0.0: 0, 1.0: 1}, parse_number(text))
    )


def _is_arff() -> Column:
    return F.col("file_name").endswith(".arff")


def _chunk_id(line_no_col: str) -> Column:
    return F.floor(F.col(line_no_col) / LINES_PER_CHUNK)
