"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits,
either one segment is equal and another differs in at most one bit, or each differs in exactly one,
so that half of the second and half of the third are equal. In both cases they share a bucket keyed
on one segment's Golay key, which tolerates a one-bit error, and about 21 exact bits from the others.

Only distinct fingerprints are bucketed, and Hamming distances are verified within each bucket. Exact
duplicates therefore add no comparisons, and each bucket emits a spanning forest, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import permutations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import MAX_BROADCAST_ROWS, checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm import golay
from riskcard.llm.components import connected_components
from riskcard.llm.frames import (
    column,
    document_key,
    salted_left_join,
    deduplicate_by_key,
)
from riskcard.llm.texts import (
    NOT_SPACE,
    Texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_by_budget,
    with_text_fields,
)

HASH_SEED = 42
MAX_DISTANCE = 3
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
# Buckets with more fingerprints than this are split recursively. Splitting loses no matches.
MAX_BUCKET_SIZE = 1024
FINGERPRINTS_PER_PASS = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and groups are
    the connected components of those matches. Null texts and texts without words get fingerprint
    0, which is matched like any other. Duplicate rows are preserved. Rows with a null id are still
    grouped, and ``component_id`` is null only if every id in the group is null.
    """
    fingerprints_df = checkpoint(
        _compute_fingerprints(docs, shingle_words, id_col, text_col)
    )
    clustered_df = checkpoint(_cluster_fingerprints(fingerprints_df, max_distance))
    representatives_df = checkpoint(
        clustered_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    lookup_df = clustered_df.join(representatives_df, "root").select(
        "fingerprint", "leader"
    )
    return salted_left_join(
        fingerprints_df, lookup_df, "fingerprint", spread_by=F.col("key")
    ).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per ``find_near_duplicate_groups`` group.

    Ties between rows with equal or null ids are broken by content hash.
    """
    fingerprints_df = checkpoint(
        _compute_fingerprints(docs, shingle_words, id_col, text_col)
    )
    representatives_df = (
        _cluster_fingerprints(fingerprints_df, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("key"))
    )
    key = document_key(id_col, text_col)
    return deduplicate_by_key(
        docs, key, fingerprints_df.select("key"), representatives_df.select("key")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connectivity as all matching pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE or bucket_size < 1 << MAX_DISTANCE:
        raise InvalidInputError(
            f"The distance must be 0 to {MAX_DISTANCE}, and a bucket hold {1 << MAX_DISTANCE}"
        )
    members_df = _split_oversized_buckets(
        _assign_buckets(fingerprints_df), max_distance + 1, bucket_size
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.where(F.size("members") > 1).select("members")
    return candidates_df.mapInArrow(
        partial(_verify_candidates, max_distance), "one long, other long"
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise InvalidInputError("A shingle must have at least one word")
    keyed_df = docs.select(
        document_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    compute_simhash = partial(_simhash, shingle_words)
    return with_text_fields(keyed_df, "text", "fingerprint long", compute_simhash).drop(
        "text"
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document key and component ``root``."""
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    clustered_df = distinct_df.join(components_df, "fingerprint", "left")
    return clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(shingle_words: int, texts: Texts) -> dict:
    """Compute fingerprints by per-bit majority vote over shingle XXH64 hashes, including duplicates.

    Words are split on whitespace and ASCII-lowercased. A text with at least one word but fewer
    than ``shingle_words`` produces a single shingle.
    """
    words = texts.lowered().words(NOT_SPACE)
    text_ids = offsets_to_segment_ids(words.bounds)
    starts = np.arange(len(words))
    text_ends = words.bounds[text_ids + 1]
    is_shingle_start = (starts + shingle_words <= text_ends) | (
        starts == words.bounds[text_ids]
    )
    ends = np.minimum(starts + shingle_words, text_ends)
    shingles = words.phrases(starts[is_shingle_start], ends[is_shingle_start])
    text_ids = text_ids[is_shingle_start]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_ids)
    )

    n_shingles = np.bincount(text_ids, minlength=len(texts))
    has_words = n_shingles > 0
    shingle_offsets = sizes_to_offsets(n_shingles)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte, values in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            votes = np.add.reduceat(values >> bit & 1, shingle_offsets, dtype=np.int32)
            majority = votes > n_shingles[has_words] // 2
            fingerprints[has_words] |= majority.astype(np.uint64) << np.uint64(
                8 * byte + bit
            )
    return {"fingerprint": fingerprints.view(np.int64)}


def _assign_buckets(fingerprints_df: DataFrame) -> DataFrame:
    """Return one row per fingerprint and ``bucket``. Hash collisions harmlessly merge buckets."""
    halves = [(bits[: len(bits) // 2], bits[len(bits) // 2 :]) for bits in SEGMENTS]
    tables = [(fuzzy, [SEGMENTS[exact]]) for fuzzy, exact in permutations(range(3), 2)]
    tables += [(0, exact) for exact in product(halves[1], halves[2])]

    keys = F.array(*[golay.fuzzy_keys(_extract_bits(segment)) for segment in SEGMENTS])
    keyed_df = fingerprints_df.select(
        "fingerprint", F.posexplode(keys).alias("segment", "keys")
    )
    buckets_by_segment = [
        F.when(
            F.col("segment") == segment,
            F.array(
                *[
                    F.xxhash64(F.lit(table_id), "key", *map(_extract_bits, exact))
                    for table_id, (fuzzy, exact) in enumerate(tables)
                    if fuzzy == segment
                ]
            ),
        )
        for segment in range(len(SEGMENTS))
    ]
    return keyed_df.withColumn("key", F.explode("keys")).select(
        "fingerprint", F.explode(F.coalesce(*buckets_by_segment)).alias("bucket")
    )


def _extract_bits(places: range) -> Column:
    return F.shiftrightunsigned("fingerprint", places.start).bitwiseAND(
        (1 << len(places)) - 1
    )


def _split_oversized_buckets(
    members_df: DataFrame, n_blocks: int, bucket_size: int
) -> DataFrame:
    """Recursively split buckets until none exceeds ``bucket_size``.

    The bits that vary within a bucket are assigned round-robin to ``n_blocks`` blocks, one more
    than the maximum Hamming distance. By the pigeonhole principle, matching fingerprints agree on
    at least one whole block and so still share a bucket.
    """
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_block_mask(block: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return F.reduce(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    oversized_df = checkpoint(
        members_df.groupBy("bucket")
        .agg(F.count("*").alias("n"), varying_mask.alias("varying"))
        .where(F.col("n") > bucket_size)
        .select(
            "bucket", F.array(*map(build_block_mask, range(n_blocks))).alias("masks")
        )
    )
    n_oversized = oversized_df.count()
    if not n_oversized:
        return members_df
    oversized_df = (
        F.broadcast(oversized_df) if n_oversized <= MAX_BROADCAST_ROWS else oversized_df
    )
    sub_bucket = F.xxhash64(
        "bucket", "mask", F.col("mask").bitwiseAND(F.col("fingerprint"))
    )
    split_df = checkpoint(
        members_df.join(oversized_df, "bucket")
        .withColumn("mask", F.explode("masks"))
        .select("fingerprint", sub_bucket.alias("bucket"))
    )
    within_limit_df = members_df.join(oversized_df, "bucket", "left_anti")
    return within_limit_df.unionByName(
        _split_oversized_buckets(split_df, n_blocks, bucket_size)
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch.column(0)
        for chunk in slice_by_budget(
            buckets.value_lengths().to_numpy(), FINGERPRINTS_PER_PASS
        ):
            yield _find_spanning_edges(buckets[chunk], max_distance)


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches, comparing all buckets at once, one offset at a time."""
    members = buckets.flatten().to_numpy()
    bounds = sizes_to_offsets(buckets.value_lengths().to_numpy())
    bucket_ends = bounds[offsets_to_segment_ids(bounds) + 1]
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    indices = np.arange(len(members))
    unsigned = members.view(np.uint64)
    for offset in range(1, np.diff(bounds).max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset])
            <= max_distance
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src`` and ``dst`` pair of nodes and return every node's root."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
