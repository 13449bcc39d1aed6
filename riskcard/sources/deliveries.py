"""Read and write CSV and ARFF files with arbitrary numeric, categorical and free-text columns.

A delivery is a file, or a folder of files, named like ``loans.csv``. Every file has its own header.
Files with matching headers are read together using Spark's built-in readers.
"""

import csv
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from riskcard.cluster import collect_bounded
from riskcard.errors import InvalidInputError
from riskcard.functions.numbers import NUMBER_PATTERN
from riskcard.sources import arff
from riskcard.sources.csv_records import (
    read_file_lines,
    has_unclosed_quote,
    parse_records,
)
from riskcard.sources.folder import Folder
from riskcard.sources.text_files import url_decode_path

# Null markers for numeric, boolean and date CSV columns. String columns keep them as literals.
CSV_NULL_MARKERS = ("", "NA")
# Candidate types for CSV schema inference, narrowest first, with the regex each must match.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": rf"{NUMBER_PATTERN}|NaN|[+-]?Infinity",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
}
# Lossy casts: a code such as 007 loses its zeros, and a long integer loses precision as a double.
_LEADING_ZERO = r"\A *[+-]?0\d"
_LONG_WHOLE = r"\A *[+-]?\d{16,} *\z"
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class Attribute:
    """A source column with its declared or inferred ``kind`` and the Spark type it is loaded as."""

    name: str
    kind: str
    data_type: str
    levels: Sequence[str] | None = None
    date_format: str | None = None

    @property
    def zero(self) -> str:
        """The default value used when a sparse record omits this attribute."""
        if self.levels:
            return self.levels[0]
        return "" if self.data_type == "string" else "0"

    def value(self, text: Column) -> Column:
        """The typed value; null if the text is null, not of the type, or an undeclared level."""
        if self.levels is not None:
            return F.when(text.isin(list(self.levels)), text)
        if self.date_format:
            return F.try_to_timestamp(text, F.lit(self.date_format))
        return text if self.data_type == "string" else _try_parse(text, self.data_type)

    def checked_value(self, text: Column) -> Column:
        """Like ``value``, but skip validation for text already known to be null or valid."""
        return self.value(text) if self.date_format else text.try_cast(self.data_type)


@dataclass(frozen=True)
class RecordGroup:
    """The records from all files that share a header.

    Each record has a ``file`` and a ``texts`` array with one raw value per attribute. A record that
    cannot be split into that many fields has null ``texts`` and its raw text in ``record``.
    ``fault`` is the index of the first invalid value, or null if there is none.
    """

    files: Sequence[str]
    attributes: Sequence[Attribute]
    records: DataFrame


def read_csv(
    source: Folder, scratch: Folder, text_columns: Collection[str] = ()
) -> Iterator[RecordGroup]:
    """Parse the folder's CSV deliveries once into ``scratch`` and infer types from all values.

    Quoted fields may span lines, and large files are still split across tasks. An unquoted empty
    field is null, while a quoted one is an empty string. ``text_columns`` are loaded as strings
    regardless of their inferred type.
    """
    header_info = F.struct(
        F.min_by("value", "place"), F.bool_or(has_unclosed_quote(F.col("value")))
    )
    lines = read_file_lines(source.spark, source.glob_of("*.csv"))
    headers = lines.groupBy("file").agg(header_info.alias("header"))

    for group_id, ((header, is_multiline), files) in enumerate(
        _group_files_by_header(headers)
    ):
        paths, names = _escape_paths(source, files), _parse_column_names(
            header, files[0]
        )
        fields = [f"_{i}" for i in range(len(names))]
        if is_multiline:
            parsed = _parse_multiline_csv(paths, fields, scratch / f"lines-{group_id}")
        else:
            parsed = _parse_single_line_csv(
                source.spark, paths, fields, header.endswith("\r")
            )
        raw_values = F.when(F.isnull("record"), F.array(*fields)).alias("texts")
        records = scratch.create_table(
            f"csv-{group_id}", parsed.select("file", raw_values, "record")
        )

        column_types = zip(names, _infer_column_types(records, len(names)), strict=True)
        attributes = [
            Attribute(n, kind, "string" if n in text_columns else kind)
            for n, kind in column_types
        ]
        # An inferred type matches every value in its column, so no value can be invalid.
        records = records.withColumn("fault", F.lit(None).cast("int"))
        yield RecordGroup(files, attributes, _replace_null_markers(records, attributes))


def read_arff(source: Folder, scratch: Folder) -> Iterator[RecordGroup]:
    """Parse the folder's ARFF deliveries once into ``scratch``, using their declared types.

    Each record is one line, so large files are split across tasks. A missing or invalid header
    raises an error.
    """
    line = F.col("value")
    entry = F.when(arff.is_declaration(line), F.struct("place", "value"))
    declarations = F.filter("entries", lambda x: x["place"] < F.col("data_from"))[
        "value"
    ]
    headers = (
        read_file_lines(source.spark, source.glob_of("*.arff"))
        .groupBy(
            "file",
            F.when(arff.is_declaration(line) | arff.is_data_marker(line), line).alias(
                "value"
            ),
        )
        .agg(F.min("place").alias("place"))
        .groupBy("file")
        .agg(
            F.min(F.when(arff.is_data_marker(line), F.col("place"))).alias("data_from"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .withColumn("header", F.transform(declarations, arff.declaration))
    )

    for group_id, (header, files) in enumerate(_group_files_by_header(headers)):
        attributes = _parse_arff_attributes(header, files[0])
        sparse_defaults = [attribute.zero for attribute in attributes]
        is_well_formed = F.size("fields").eqNullSafe(len(attributes))
        raw_values = [
            arff.decode_field(F.get("fields", i)) for i in range(len(attributes))
        ]
        parsed = (
            source.spark.read.text(_escape_paths(source, files))
            .where(arff.is_record(line))
            .select(
                _file_path_column(),
                line,
                arff.parse_record_fields(line, sparse_defaults).alias("fields"),
            )
            .select(
                "file",
                F.when(is_well_formed, F.array(*raw_values)).alias("texts"),
                F.when(~is_well_formed, line).alias("record"),
            )
            .withColumn("fault", _first_invalid_index(attributes))
        )
        yield RecordGroup(
            files, attributes, scratch.create_table(f"arff-{group_id}", parsed)
        )


def write_csv(df: DataFrame, target: Folder) -> None:
    """Write a new CSV delivery, one file with a header per partition.

    Nulls and empty strings remain distinguishable.
    """

    def quote(text: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    _write(df, target, header, quote, unknown="")


def write_arff(
    df: DataFrame,
    target: Folder,
    relation: str,
    nominal_levels: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Write a new ARFF delivery, one file with a header per partition.

    ``nominal_levels`` maps each nominal column to its levels.
    """
    arff_types = {IntegralType: "integer", FractionalType: "numeric", object: "string"}
    column_types = {
        field.name: next(
            arff_types[cls] for cls in arff_types if isinstance(field.dataType, cls)
        )
        for field in df.schema
    }
    header = arff.header(
        relation, list((column_types | dict(nominal_levels or {})).items())
    )
    _write(df, target, header, arff.quoted, arff.NULL_MARKER)


def _write(df: DataFrame, target: Folder, header: str, quote, unknown: str) -> None:
    renamed_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    fields = []
    for field in renamed_df.schema:
        text = F.col(field.name).cast("string")
        formatted = text if isinstance(field.dataType, NumericType) else quote(text)
        fields.append(F.coalesce(formatted, F.lit(unknown)))
    # The low 33 bits of this ID are the row number within the partition.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    line = F.concat_ws("\n", F.when(is_first_row, header), F.concat_ws(",", *fields))
    renamed_df.select(line).write.option("maxRecordsPerFile", 0).text(target.path)
    if not target.size():
        target.write_text("header", header + "\n")


def _file_path_column() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _csv_schema_and_options(fields: Sequence[str]) -> tuple[str, dict[str, str]]:
    """Return an all-string schema and reader options that capture corrupt rows in ``record``."""
    schema = ", ".join(f"{name} string" for name in [*fields, "record"])
    # The parser reads empty strings as null by default, so set nullValue to a unique sentinel.
    return schema, _QUOTE_OPTIONS | {
        "columnNameOfCorruptRecord": "record",
        "nullValue": uuid.uuid4().hex,
    }


def _parse_single_line_csv(
    spark: SparkSession, paths: list[str], fields: Sequence[str], uses_crlf: bool
) -> DataFrame:
    """Parse CSV files that have one record per line."""
    schema, options = _csv_schema_and_options(fields)
    options |= {} if uses_crlf else {"lineSep": "\n"}
    return spark.read.csv(paths, schema, header=True, **options).select(
        _file_path_column(), "*"
    )


def _parse_multiline_csv(
    paths: list[str], fields: Sequence[str], scratch: Folder
) -> DataFrame:
    """Parse CSV files in which some records span multiple lines."""
    lines = read_file_lines(scratch.spark, paths)
    parsed = F.col("parsed")
    records = parse_records(
        lines, *_csv_schema_and_options(fields), partial(scratch.create_table, "read")
    )
    corrupt_record = F.when(F.col("whole"), parsed["record"]).otherwise(F.col("record"))
    return records.withColumn(
        "parsed", parsed.withField("record", corrupt_record)
    ).select("file", "parsed.*")


def _group_files_by_header(headers: DataFrame) -> list[tuple]:
    """Collect each distinct header with its files, which Spark has already listed on the driver."""
    files = F.sort_array(F.collect_list(url_decode_path(F.col("file")))).alias("files")
    groups = collect_bounded(headers.groupBy("header").agg(files), "different headers")
    return sorted(groups, key=lambda group: group.files)


def _escape_paths(source: Folder, files: Sequence[str]) -> list[str]:
    path_parts = (file.rpartition("/") for file in files)
    return [
        Folder(source.spark, parent).source_of(name) for parent, _, name in path_parts
    ]


def _parse_column_names(header: str, file: str) -> list[str]:
    """Parse column names from a CSV header. Blank names become ``_c<index>``, as in Spark."""
    (names,) = csv.reader([header.removesuffix("\r")])
    names = [name or f"_c{i}" for i, name in enumerate(names)]
    if (
        not names
        or header.count('"') % 2
        or len({name.lower() for name in names}) < len(names)
    ):
        raise InvalidInputError(
            f"The first line of {file} must hold distinct column names"
        )
    return names


def _try_parse(text: Column, data_type: str) -> Column:
    matches_pattern = text.rlike(rf"\A *(?:{TYPE_PATTERNS[data_type]}) *\z")
    return F.when(matches_pattern, text.try_cast(data_type))


def _infer_column_types(records: DataFrame, num_columns: int) -> list[str]:
    """Infer each column's narrowest lossless type, falling back to string, also if all null."""
    text = F.col("text")
    lossy_patterns = {
        "bigint": _LEADING_ZERO,
        "double": f"{_LEADING_ZERO}|{_LONG_WHOLE}",
    }
    candidates = []
    for data_type in TYPE_PATTERNS:
        is_valid = _try_parse(text, data_type).isNotNull()
        is_valid &= (
            ~text.rlike(lossy_patterns[data_type])
            if data_type in lossy_patterns
            else F.lit(True)
        )
        candidates.append(F.when(F.bool_and(is_valid), data_type))
    values_df = records.select(F.posexplode("texts").alias("place", "text"))
    non_null_df = values_df.where(~F.trim(text).isin(*CSV_NULL_MARKERS))
    inferred_types = dict(
        non_null_df.groupBy("place").agg(F.coalesce(*candidates)).collect()
    )
    return [inferred_types.get(i) or "string" for i in range(num_columns)]


def _replace_null_markers(
    records: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    raw_values = [F.get("texts", i) for i in range(len(attributes))]
    cleaned_values = [
        (
            text
            if attribute.data_type == "string"
            else F.when(~F.trim(text).isin(*CSV_NULL_MARKERS), text)
        )
        for attribute, text in zip(attributes, raw_values, strict=True)
    ]
    return records.withColumn(
        "texts", F.when(F.isnotnull("texts"), F.array(*cleaned_values))
    )


def _first_invalid_index(attributes: Sequence[Attribute]) -> Column:
    """Return the index of the first non-null value that fails to parse, or null if none does."""
    invalid_indices = []
    for i, attribute in enumerate(attributes):
        text = F.get("texts", i)
        invalid_indices.append(
            F.when(text.isNotNull() & attribute.value(text).isNull(), i)
        )
    return F.coalesce(*invalid_indices)


def _parse_arff_attributes(header: Sequence, file: str) -> list[Attribute]:
    attributes = []
    for name, kind, levels, date_format in header:
        if levels is None and kind not in arff.SPARK_TYPES:
            raise InvalidInputError(
                f"Cannot read the type of attribute {name!r} in {file}"
            )
        date_format = (
            (date_format or arff.DEFAULT_DATE_FORMAT) if kind == "date" else None
        )
        attributes.append(
            Attribute(
                name, kind, arff.SPARK_TYPES.get(kind, "string"), levels, date_format
            )
        )
    if not attributes or len({attr.name.lower() for attr in attributes}) < len(
        attributes
    ):
        raise InvalidInputError(
            f"{file} needs attributes with distinct names, and then @data"
        )
    return attributes
