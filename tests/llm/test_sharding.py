"""Test stratified shard interleaving against a reference sort."""

import math
import zlib
from collections import Counter

import pandas as pd
import pytest

from riskcard.llm import jobs
from riskcard.llm.sharding import count_by_band, interleave_shards, write_shards
from riskcard.sources.folder import Folder
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    get_executed_plan,
    read_pairs,
)
from tests.support import settings


@pytest.fixture
def mixture(spark):
    """Return skewed data: one source has a third of the rows, one is null, many have one row."""
    source = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN id ELSE nullif(id % 7, 0) END"
    return spark.range(3001).selectExpr("id AS doc_id", f"string({source}) AS source")


def test_manifest_assigns_all_rows_to_balanced_shards_with_contiguous_slots(
    spark, any_corpus
):
    manifest = jobs.shard_manifest(spark, any_corpus).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_pairs(any_corpus)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert Counter(row[:4] for row in manifest) == Counter(expected)
    slots = [
        sorted(row.slot for row in manifest if row.shard == shard) for shard in range(8)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(texts)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_rows_are_ordered_by_fractional_rank(spark, mixture, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        sharded = interleave_shards(mixture.repartition(int(partitions)), 5, seed=1)
        pdf = sharded.selectExpr(
            "*",
            "shiftrightunsigned(xxhash64(1, doc_id), 11) AS draw",
            "shiftrightunsigned(xxhash64(1, 'phase', source), 11) / pow(2, 53) AS phase",
        ).toPandas()
    by_source = pdf.groupby("source", dropna=False).draw
    pdf["fraction"] = (by_source.rank() - 1 + pdf.phase) / by_source.transform("size")
    ordered_ids = pdf.sort_values(["shard", "slot"]).doc_id.tolist()
    assert ordered_ids == pdf.sort_values("fraction").doc_id.tolist()

    counts = pd.crosstab(pdf.source.fillna("none"), pdf.shard)
    assert (counts.sub(counts.mean(axis=1), axis=0).abs() <= 3).all(axis=None)


def test_seed_changes_shard_assignment_and_plan_has_no_python_udfs(mixture):
    first, second = (interleave_shards(mixture, 5, seed=seed) for seed in (1, 2))
    assert (
        sum(
            (
                to_multiset(first, "doc_id", "shard")
                & to_multiset(second, "doc_id", "shard")
            ).values()
        )
        < 800
    )
    assert "Python" not in get_executed_plan(
        first
    ) and "Arrow" not in get_executed_plan(first)


def test_breaks_ties_by_content_and_allows_more_shards_than_rows(spark):
    rows = [
        (None, "a", "x"),
        (None, "a", "y"),
        (1, "a", "x"),
        (1, "a", "z"),
        (1, "a", "z"),
    ]
    schema = "doc_id long, source string, text string"
    results = [
        interleave_shards(spark.createDataFrame(r, schema), 9)
        for r in (rows, rows[::-1])
    ]
    assert to_multiset(results[0]) == to_multiset(results[1])
    assert len(to_multiset(results[0], "shard")) == 5 and set(
        to_multiset(results[0], "slot")
    ) == {(0,)}


def test_written_files_are_sorted_by_slot(spark, mixture, tmp_path):
    write_shards(interleave_shards(mixture, 2), Folder(spark, str(tmp_path)))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert pd.concat(map(pd.read_parquet, files)).slot.tolist() == list(range(1500))


def test_preserves_other_columns(few_documents):
    assert_preserves_other_columns(
        lambda df: interleave_shards(df, 3), few_documents, "SLOT"
    )


def test_count_by_band_does_not_materialize_ranks(spark):
    def collect_band_counts(spans: list[tuple]) -> list:
        schema = "span struct<before: long, size: long, total: long, phase: double>"
        df = spark.createDataFrame([(span,) for span in spans], schema)
        return count_by_band(df, 48).collect()

    spans = [
        (offset, size, total, phase)
        for total in (1, 7, 48, 96, 147, 1000)
        for offset, size in [
            (0, total),
            (total // 3, 1),
            (total // 2, total - total // 2),
        ]
        for phase in (0.0, 0.5, 1 - 2**-53)
    ]
    actual = Counter()
    for band, n_ranks in collect_band_counts(spans):
        actual[band] += n_ranks
    assert actual == Counter(
        math.floor((rank + phase) / total * 48)
        for offset, size, total, phase in spans
        for rank in range(offset, offset + size)
    )
    assert collect_band_counts([(0, 48 * 10**12, 48 * 10**12, 0.5)]) == [
        (band, 10**12) for band in range(48)
    ]


def test_written_shards_match_manifest(spark, tiny, tmp_path):
    sizes = jobs.sharded_corpus(spark, tiny, tmp_path).collect()
    written = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "shard", "slot")
    assert to_multiset(written, *columns) == to_multiset(
        jobs.shard_manifest(spark, tiny), *columns
    )
    assert (
        sum(row["count"] for row in sizes) == written.count()
        and "text" in written.columns
    )
