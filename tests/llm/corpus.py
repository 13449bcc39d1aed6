"""Helpers for building and checking small test corpora with edge cases. All text is synthetic."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ba", "do", "é", "fi", "gu", "ka", "lo", "mi", "ñe", "or", "su", "th")


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded text with random sentence and line lengths and few repeated word n-grams."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=n_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators, strict=True)).rstrip(
            " ,.\n"
        )
        + "."
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, duplicates, ties, special characters and one huge text."""
    return [
        *((doc_id, generate_text(doc_id, 25 + 9 * doc_id)) for doc_id in range(12)),
        (3, generate_text(3, 52)),
        (3, generate_text(103, 40)),
        (None, generate_text(104, 45)),
        (None, generate_text(5, 70)),
        (None, None),
        (-7, None),
        (20, ""),
        (21, " \t\r\n\x0b\x0c"),
        (22, "One"),
        (23, "TWO Words"),
        (
            24,
            "İSTANBUL ÉTÉ Straße\u00a0nbsp\u2028line \U0001f600 \x00nul \x1cfile \x85next",
        ),
        (25, "#1 <b>&amp;</b> 100% | $5 *\r\nsame\nsame\n\nsame \nsame"),
        (2**62, generate_text(105, 220_000)),
    ]


def to_documents_table(rows: list[tuple]) -> pa.Table:
    """Convert (doc_id, text) rows to a documents table whose other columns also contain nulls."""
    records = [
        (
            doc_id,
            text,
            "en" if index % 3 else None,
            [None, "a", "b", "b"][index % 4],
            None,
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    return pa.Table.from_struct_array(pa.array(records, pa.struct(DOCUMENTS_SCHEMA)))


def write_tables(
    data_dir: Path, documents: list[tuple], benchmark: list[tuple] = ()
) -> str:
    items = pa.array(
        list(benchmark), pa.struct({"item_id": pa.int64(), "text": pa.string()})
    )
    pq.write_table(to_documents_table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_struct_array(items), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_pairs(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a Parquet table as (id, text) pairs."""
    ids, texts, *_ = (
        pq.read_table(Path(data_dir) / f"{table}.parquet").to_pydict().values()
    )
    return list(zip(ids, texts, strict=True))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) into a Counter for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


# Column names that could collide with an operator's temporary columns or that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "__key",
    "_salt",
    "_row",
    "_cell",
    "row",
    "count",
    "others",
    "a.b",
    "`",
)


def assert_preserves_other_columns(
    operator, df: DataFrame, *output_columns: str
) -> None:
    """Assert that extra columns pass through without affecting results and outputs are overwritten."""
    wide_df = df.select(
        "*",
        *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS + output_columns],
    )
    expected_df = operator(df)
    result_df = operator(wide_df)
    assert sorted(result_df.columns) == sorted(
        [*expected_df.columns, *CONFLICTING_COLUMNS]
    )
    rows = [row.asDict() for row in result_df.collect()]
    assert rows and {row.pop(name) for row in rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
    actual = [repr([row[name] for name in expected_df.columns]) for row in rows]
    assert sorted(actual) == sorted(repr(list(row)) for row in expected_df.collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
