"""Load files with arbitrary schemas into typed tables, quarantining invalid records."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import run_concurrently
from riskcard.errors import MissingInputError
from riskcard.operators.frames import create_local_df
from riskcard.sources.deliveries import RecordGroup, read_arff, read_csv
from riskcard.sources.folder import Folder
from riskcard.sources.text_files import check_no_hidden_extracts, url_decode_path

_COLUMN_TYPES_SCHEMA = (
    "file_format string, first_file string, n_files int, position int, column_name string, "
    "kind string, data_type string"
)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading all files of one format.

    Attributes:
        rows: The accepted records, with the union of all files' columns.
        quarantine: The rejected records: ``file``, ``reason``, the first invalid ``column_name``
            and its ``value``, and either ``fields`` (a map of column name to raw text) or, if
            malformed, the raw ``record``.
        column_types: Per header and column, the declared or inferred ``kind`` and the loaded type.
    """

    rows: DataFrame
    quarantine: DataFrame
    column_types: DataFrame


def load_files(
    source: Folder, out: Folder, text_columns: Collection[str] = ()
) -> dict[str, LoadResult]:
    """Load a folder's CSV and ARFF files, writing each format to a subfolder of ``out``.

    A record is rejected if it has the wrong number of fields, a value that does not match its
    declared type, or a nominal value not listed in its file's header (matching is case- and
    whitespace-sensitive). Columns whose type differs between files are loaded as strings to avoid
    data loss.
    """
    if not source.has():
        raise MissingInputError(
            f"The folder of deliveries does not exist: {source.path}"
        )
    check_no_hidden_extracts(source)
    readers = {"csv": partial(read_csv, text_columns=text_columns), "arff": read_arff}
    formats = [name for name in readers if source.matching(f"*.{name}")]

    def load(file_format: str) -> LoadResult | None:
        with Folder.temporary(source.spark, "records") as temp_folder:
            layouts = list(readers[file_format](source, temp_folder))
            return (
                _load_format(layouts, file_format, out / file_format)
                if layouts
                else None
            )

    results = run_concurrently(source.spark, *[partial(load, name) for name in formats])
    if not any(results):
        raise MissingInputError(
            f"There is no .csv or .arff file with a header in {source.path}"
        )
    return {
        name: result for name, result in zip(formats, results, strict=True) if result
    }


def _load_format(
    layouts: Sequence[RecordGroup], file_format: str, out: Folder
) -> LoadResult:
    observed_types = defaultdict(set)
    for attribute in (attr for layout in layouts for attr in layout.attributes):
        observed_types[attribute.name.lower()].add(attribute.data_type)
    resolved_types = {
        name: min(types) if len(types) == 1 else "string"
        for name, types in observed_types.items()
    }
    column_type_rows = [
        (
            file_format,
            layout.files[0],
            len(layout.files),
            position,
            attr.name,
            attr.kind,
            resolved_types[attr.name.lower()],
        )
        for layout in layouts
        for position, attr in enumerate(layout.attributes)
    ]
    column_types = create_local_df(out.spark, column_type_rows, _COLUMN_TYPES_SCHEMA)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    accepted_df = reduce(
        union_by_name,
        [_get_accepted_rows(layout, resolved_types) for layout in layouts],
    )
    rows, quarantine, _ = run_concurrently(
        out.spark,
        lambda: out.create_table("rows", accepted_df),
        lambda: out.create_table(
            "quarantine", reduce(union_by_name, map(_get_rejected_rows, layouts))
        ),
        lambda: out.write_report(
            "column_types", column_types, "first_file", "position"
        ),
    )
    return LoadResult(rows, quarantine, column_types)


def _is_rejected() -> Column:
    """Match rejected records, testing only stored columns to allow predicate pushdown."""
    return F.isnotnull("record") | F.isnotnull("fault")


def _get_accepted_rows(
    layout: RecordGroup, resolved_types: dict[str, str]
) -> DataFrame:
    columns = []
    for position, attribute in enumerate(layout.attributes):
        text = F.get("texts", position)
        type_matches = resolved_types[attribute.name.lower()] == attribute.data_type
        columns.append(
            (attribute.checked_value(text) if type_matches else text).alias(
                attribute.name
            )
        )
    return layout.records.where(~_is_rejected()).select(columns)


def _get_rejected_rows(layout: RecordGroup) -> DataFrame:
    column_names = F.lit([attr.name for attr in layout.attributes])
    reasons = [
        f"not of type {attr.kind}" if attr.levels is None else "undeclared level"
        for attr in layout.attributes
    ]
    reason = F.coalesce(F.get(F.lit(reasons), "fault"), F.lit("malformed record"))
    return layout.records.where(_is_rejected()).select(
        url_decode_path(F.col("file")).alias("file"),
        reason.alias("reason"),
        F.get(column_names, "fault").alias("column_name"),
        F.get("texts", "fault").alias("value"),
        F.map_from_arrays(column_names, "texts").alias("fields"),
        "record",
    )
