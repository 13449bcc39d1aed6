"""Column expressions for parsing and writing ARFF: declarations, quoted fields and escapes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "?"
# Maps ARFF attribute types to Spark types.
SPARK_TYPES = {
    "numeric": "double",
    "real": "double",
    "integer": "bigint",
    "string": "string",
    "date": "timestamp",
}
DEFAULT_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Maps each character that must be escaped in a quoted value to the code after the backslash.
_ESCAPES = {"\\": "\\", "'": "'", "\n": "n", "\r": "r", "\t": "t"}
# Possessive quantifiers prevent a stack overflow in the regex engine on long values.
_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
_FIELD = rf"""[ \t]*+({_QUOTED}|(?:[ \t]*+[^,'"{{}}% \t]++)*+)[ \t]*+"""
_DECLARATION = rf"(?is)\A\s*@attribute\s+({_QUOTED}|[^\s{{]+)\s*(?:\{{(.*)\}}|(\w+)\s*({_QUOTED}|))"


def is_declaration(line: Column) -> Column:
    return line.rlike(r"(?i)\A\s*@attribute\s")


def is_data_marker(line: Column) -> Column:
    return line.rlike(r"(?i)\A\s*@data\s*(?:%|\z)")


def is_record(line: Column) -> Column:
    """Check that a line is not blank, a comment or part of a header."""
    return ~line.rlike(r"(?i)\A\s*+(?:\z|%|@(?:relation|attribute|data)(?:\s|\z))")


def declaration(line: Column) -> Column:
    """Parse an attribute into its ``name``, ``kind``, nominal ``levels`` and ``date_format``."""
    name, levels, attr_type, date_format = (
        F.regexp_extract(line, _DECLARATION, i) for i in range(1, 5)
    )
    return F.struct(
        _unquote(name).alias("name"),
        F.when(attr_type == "", "nominal").otherwise(F.lower(attr_type)).alias("kind"),
        F.when(levels != "", F.transform(_split_fields(levels), _unquote)).alias(
            "levels"
        ),
        _unquote(date_format).alias("date_format"),
    )


def parse_record_fields(line: Column, sparse_defaults: Sequence[str]) -> Column:
    """Parse a record into an array of still-quoted fields, or null if the line is malformed.

    A sparse record like ``{0 7, 3 'x'}`` lists values by index; omitted fields are filled from
    ``sparse_defaults``.
    """
    entry_pattern = rf"[ \t]*+(\d{{1,9}})[ \t]{_FIELD}"
    is_sparse = line.rlike(
        rf"(?s)\A\s*+\{{(?:{entry_pattern}(?:,{entry_pattern})*+|\s*+)\}}\s*+(?:%|\z)"
    )
    indices, values = (
        F.regexp_extract_all(line, F.lit(rf"(?s)\G\s*+[{{,]{entry_pattern}"), group)
        for group in (1, 2)
    )
    indices = indices.cast("array<int>")
    all_indices = F.lit(list(range(len(sparse_defaults))))
    n_valid_indices = F.size(F.array_intersect(indices, all_indices))
    default_map = F.map_from_arrays(
        all_indices, F.lit(list(map(_quote, sparse_defaults)))
    )
    value_map = F.map_from_arrays(indices, values)
    dense_fields = F.map_values(
        F.map_zip_with(
            default_map, value_map, lambda _, default, value: F.nvl(value, default)
        )
    )
    return F.when(
        is_sparse & (n_valid_indices == F.size(indices)), dense_fields
    ).otherwise(_split_fields(line))


def decode_field(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted ``?`` is null, but a quoted one is literal text."""
    return F.when(field != NULL_MARKER, _unquote(field))


def quoted(text: Column) -> Column:
    """Escape and quote a string as a single-line ARFF field."""
    for char, escape_code in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + escape_code))
    return F.concat(F.lit("'"), text, F.lit("'"))


def header(relation: str, attributes: Sequence[tuple[str, str | Sequence[str]]]) -> str:
    """Build an ARFF header from ``(name, type)`` or ``(name, nominal levels)`` pairs."""
    lines = [f"@relation {_quote(relation)}"]
    for name, attr_type in attributes:
        type_spec = (
            attr_type
            if isinstance(attr_type, str)
            else "{" + ",".join(map(_quote, attr_type)) + "}"
        )
        lines.append(f"@attribute {_quote(name)} {type_spec}")
    return "\n".join([*lines, "@data"])


def _split_fields(line: Column) -> Column:
    """Split a dense record into still-quoted fields, ignoring any trailing comment.

    Returns null if the line is not a valid dense record.
    """
    is_valid = line.rlike(rf"(?s)\A{_FIELD}(?:,{_FIELD})*+(?:%|\z)")
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"(?s)\G,{_FIELD}"), 1
    )
    return F.when(is_valid, fields)


def _quote(text: str) -> str:
    return (
        "'"
        + re.sub(r"[\\'\n\r\t]", lambda match: "\\" + _ESCAPES[match[0]], text)
        + "'"
    )


def _unquote(field: Column) -> Column:
    def unescape(part: Column) -> Column:
        for char in "\n\r\t":
            part = F.replace(part, F.lit("\\" + _ESCAPES[char]), F.lit(char))
        return F.replace(part, F.lit("\\"), F.lit(""))

    inner = field.substr(F.lit(2), F.length(field) - 2)
    # Split on escaped backslashes first, so every remaining backslash starts an escape sequence.
    unescaped = F.array_join(F.transform(F.split(inner, r"\\\\"), unescape), "\\")
    is_unquoted = ~field.startswith("'") & ~field.startswith('"')
    return (
        F.when(is_unquoted, field)
        .when(field.contains("\\"), unescaped)
        .otherwise(inner)
    )
