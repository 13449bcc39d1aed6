"""Test SimHash fingerprints, fuzzy keys and connected components against all-pairs comparisons."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from riskcard.llm import golay, jobs
from riskcard.llm.components import connected_components
from riskcard.llm.frames import find_hot_keys, look_up_evenly
from riskcard.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    lowered,
    generate_text,
    read_pairs,
    split_on_whitespace,
)
from tests.support import settings


def fingerprint(text: str | None, size: int = 3) -> int:
    words = split_on_whitespace(lowered(text))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
        for i in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def reference_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def brute_force_groups(fingerprints, max_distance: int = 3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints, [p for p in pairs if (p[0] ^ p[1]).bit_count() <= max_distance]
    )


def compute_linked_groups(spark, fingerprints, **options) -> dict:
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), **options
    )
    return reference_components(
        fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges.collect()]
    )


def test_job_groups_match_brute_force(spark, any_corpus):
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in read_pairs(any_corpus)
    ]
    roots = brute_force_groups([fp for _, fp in fingerprints])

    def get_min_doc_id(fp: int) -> int | None:
        members = [
            i
            for i, other in fingerprints
            if roots[other] == roots[fp] and i is not None
        ]
        return min(members, default=None)

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints
    ]
    assert to_multiset(jobs.near_duplicates(spark, any_corpus)) == Counter(expected)


def test_words_at_hamming_distance_one_share_a_fuzzy_key(spark):
    words = spark.range(2048 * 23).selectExpr(
        "shiftleft(pmod(xxhash64(id), 4096), 11) + id % 2048 AS word",
        "word ^ shiftleft(1L, int(id DIV 2048)) AS flipped",
    )
    keys = golay.fuzzy_keys(F.col("word"))
    flipped_keys = golay.fuzzy_keys(F.col("flipped"))
    summary = words.agg(
        F.bool_and(F.arrays_overlap(keys, flipped_keys)), F.max(F.size(keys))
    )
    assert summary.first() == (True, 6)


def test_finds_pairs_with_three_bit_flips_in_any_segments(spark):
    rng, expected = random.Random(1), {}
    # The first and last bits of every half segment.
    for bits in combinations([0, 10, 11, 21, 22, 31, 32, 42, 43, 52, 53, 63], 3):
        for _ in range(8):
            original = rng.getrandbits(64)
            flipped = original ^ sum(1 << bit for bit in bits)
            expected |= dict.fromkeys([original, flipped], min(original, flipped))
    assert compute_linked_groups(spark, expected) == expected


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 1024), (3, 24), (1, 24)])
def test_splitting_oversized_buckets_preserves_groups(spark, max_distance, bucket_size):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(variable_bits, i % 9))
        for i in range(900)
    }
    expected = brute_force_groups(fingerprints, max_distance)
    assert 50 < len(set(expected.values())) < len(fingerprints) - 50
    options = {"max_distance": max_distance, "bucket_size": bucket_size}
    assert compute_linked_groups(spark, fingerprints, **options) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:], strict=False)) + [
        (999, leaf) for leaf in range(300, 600)
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)] + [
        (7, 7)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(actual) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_connected_components_with_hubs_at_min_and_max_node_ids(spark):
    edges = spark.range(1, 30_001).selectExpr("id", "IF(id % 2 = 0, 0L, 99999L)")
    expected = [(node, node % 2) for node in [*range(2, 30_001), 99_999]]
    assert to_multiset(connected_components(edges.toDF("a", "b"))) == Counter(expected)


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    edges = spark.range(60_000).selectExpr(
        "id AS node", "IF(id % 3 = 0, 7, id) AS target"
    )
    parents = spark.range(50_000).selectExpr("id AS target", "-id AS onward")
    hot_keys = find_hot_keys(edges.select("target"))
    assert hot_keys == [7] and find_hot_keys(edges.select("node")) == []
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined = look_up_evenly(edges, parents, "target", hot_keys)
        assert to_multiset(joined) == to_multiset(edges.join(parents, "target", "left"))
        partition_sizes = to_multiset(joined.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < 60_000 / 4


def test_keeps_exactly_one_row_per_group(documents):
    original = generate_text(1, 3000)
    other = generate_text(2, 300)
    rows = [(doc_id, original) for doc_id in range(10, 300)] + [(None, original)]
    rows += [(8, original.upper().replace("É", "é").replace("Ñ", "ñ") + " extra")]
    rows += [
        (4, other),
        (4, other),
        (4, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (6, None),
        (7, " "),
    ]
    deduplicated = drop_near_duplicates(documents(rows))
    expected = [
        rows[291],
        (4, other),
        (4, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (6, None),
    ]
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(expected)
    assert deduplicated.columns == documents([]).columns


def test_shingle_size_is_configurable(documents):
    texts = ["a b c d e f", "f e d c b a", "a b"]
    groups = find_near_duplicate_groups(
        documents(enumerate(texts)), shingle_words=1, max_distance=0
    )
    actual = {
        row.doc_id: (row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    }
    assert actual == {i: (fingerprint(texts[i], 1), [0, 0, 2][i]) for i in range(3)}


def test_preserves_other_columns(few_documents):
    assert_preserves_other_columns(drop_near_duplicates, few_documents)
