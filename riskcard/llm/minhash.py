"""Near-duplicate detection by Jaccard similarity, using a chosen-path set similarity join.

Documents with identical shingle sets are first collapsed into one set. The distinct sets are
recursively split into ``path_trees``, whose small nodes are searched by brute force for candidate
pairs. Each distinct group of candidates forms a tile. All pairs in a tile are verified on the full
sets, and the tile emits a spanning forest of its edges rather than every matching pair.

A dense node may contain a large part of the corpus. It is randomly partitioned into tiles that each
include its most central set (the hub), which connects most of the node in linear time. Each
unmatched set is then compared with all the others, so no edge is lost. The run time is quadratic
only when very many sets are similar to each other but below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small, checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm.components import connected_components
from riskcard.llm.frames import (
    column,
    document_key,
    salted_left_join,
    deduplicate_by_key,
)
from riskcard.llm.path_trees import (
    N_TOKENS,
    SearchConfig,
    label_components,
    build_forest,
)
from riskcard.llm.row_streams import map_batches
from riskcard.llm.shingles import ShingleSets
from riskcard.llm.texts import Texts, sizes_to_offsets, utf8_bytes, with_text_fields

# Shingles per unit of set weight, so that large sets count for more when sizing nodes and tiles.
SHINGLES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and target recall for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of a matching pair, as a percentage.
        recall: Minimum probability of finding a pair exactly at the threshold. More similar pairs
            are found with higher probability.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999


DEFAULT_SIMILARITY = SimilarityConfig()


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    **node_sizes: int,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its component.

    Words are split on whitespace and ASCII-lowercased. A text shorter than the shingle size forms a
    single shingle. Null texts and texts without words have no shingles and match nothing. Duplicate
    rows are preserved, and rows that share an id are compared by their own texts. Rows with a null
    id are still grouped, and ``component_id`` is null only if every id in the group is null.
    ``node_sizes`` overrides the node size defaults of ``SearchConfig``.
    """
    signatures, components = _cluster_documents(
        docs, similarity, id_col, text_col, **node_sizes
    )
    min_ids = components.groupBy("root").agg(F.min("key.id").alias("leader"))
    min_id_by_digest = salted_left_join(
        components, min_ids, "root", F.col("digest")
    ).select("digest", "leader")
    return salted_left_join(
        signatures.drop("tokens"), min_id_by_digest, "digest", F.col("key")
    ).select(
        F.col("key.id").alias(id_col),
        "n_shingles",
        F.coalesce("leader", "key.id").alias("component_id"),
    )


def drop_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop near duplicates, keeping the row with the minimum id per ``find_similar_groups`` group.

    All columns are preserved. Ties between equal or null ids are broken by a content hash.
    """
    signatures, components = _cluster_documents(docs, similarity, id_col, text_col)
    representative_keys = (
        components.groupBy("root").agg(F.min("key").alias("key")).select("key")
    )
    empty_doc_keys = signatures.where(F.col("n_shingles") == 0).select("key")
    key = document_key(id_col, text_col)
    return deduplicate_by_key(
        docs, key, signatures.select("key"), representative_keys.union(empty_doc_keys)
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    **node_sizes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return row signatures, and each distinct set's ``digest``, minimum ``key`` and ``root``."""
    if similarity.shingle_words < 1 or not 0 < similarity.min_percent <= 100:
        raise InvalidInputError(
            "A shingle needs a word, and the threshold 1 to 100 percent"
        )
    if not 0 < similarity.recall <= 1 - 1e-12:
        raise InvalidInputError("The recall must lie between 0 and 1")
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    schema = "n_shingles long, digest binary, tokens array<int>"
    signature_fn = partial(_compute_signatures, similarity)
    signatures = checkpoint(
        with_text_fields(texts, "text", schema, signature_fn).drop("text")
    )
    sets = checkpoint(
        signatures.where(F.col("n_shingles") > 0)
        .groupBy(
            "digest", F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight")
        )
        .agg(F.min("key").alias("key"), F.first("tokens").alias("tokens"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    search_config = SearchConfig(
        similarity.min_percent / 100, similarity.recall, **node_sizes
    )
    tiles, regions = build_forest(sets, search_config)
    tiles = checkpoint(tiles.withColumn("hub", F.lit(None).cast("long")))
    if regions is None:
        edges = _verify_candidates(
            tiles, _fetch_candidate_texts(texts, sets, tiles), similarity
        )
    else:
        regions = checkpoint(regions)
        regions = regions.join(
            _count_blocks(regions, search_config.leaf_weight, "n_blocks"), "hub"
        )
        tiles = tiles.unionByName(_build_hub_tiles(regions))
        candidate_texts = checkpoint(_fetch_candidate_texts(texts, sets, tiles))
        edges = checkpoint(_verify_candidates(tiles, candidate_texts, similarity))
        edges = edges.union(
            _verify_candidates(
                _build_unmatched_tiles(regions, edges, search_config),
                candidate_texts,
                similarity,
            )
        )

    roots = connected_components(edges.drop("hub")).toDF("set_id", "root")
    root = F.coalesce("root", "set_id").alias("root")
    return signatures, checkpoint(
        sets.join(roots, "set_id", "left").select("digest", "key", root)
    )


def _count_blocks(regions: DataFrame, block_weight: int, output_col: str) -> DataFrame:
    n_blocks = F.ceil(F.sum("weight") / block_weight).alias(output_col)
    return broadcast_if_small(regions.groupBy("hub").agg(n_blocks))


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _build_hub_tiles(regions: DataFrame) -> DataFrame:
    """Build one tile per block of a region, replicating the region's hub into each tile."""
    is_hub = F.col("set_id") == F.col("hub")
    block_ids = F.when(is_hub, _all_block_ids("n_blocks")).otherwise(
        F.array(_block_id("n_blocks"))
    )
    assignments = regions.withColumn("block", F.explode(block_ids))
    return assignments.select(F.xxhash64("hub", "block").alias("tile"), "set_id", "hub")


def _build_unmatched_tiles(
    regions: DataFrame, edges: DataFrame, search_config: SearchConfig
) -> DataFrame:
    """Build tiles that pair the sets not connected to their hub with every block of the region."""
    unmatched = checkpoint(regions.join(edges, ["hub", "set_id"], "left_anti"))
    unmatched_block_counts = _count_blocks(
        unmatched, search_config.leaf_weight, "n_parties"
    )
    region_side = regions.join(unmatched_block_counts, "hub").select(
        "hub", "set_id", _block_id("n_blocks"), F.explode(_all_block_ids("n_parties"))
    )
    unmatched_side = unmatched.join(unmatched_block_counts, "hub").select(
        "hub", "set_id", F.explode(_all_block_ids("n_blocks")), _block_id("n_parties")
    )
    assignments = region_side.union(unmatched_side).toDF(
        "hub", "set_id", "block", "party"
    )
    return assignments.select(
        F.xxhash64("hub", "block", "party").alias("tile"), "set_id", "hub"
    )


def _fetch_candidate_texts(
    texts: DataFrame, sets: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Fetch one text per candidate set, broadcasting small key sets to avoid shuffling the rest."""
    candidate_keys = sets.select("set_id", "key").join(tiles, "set_id", "left_semi")
    candidate_texts = texts.join(broadcast_if_small(candidate_keys), "key")
    return candidate_texts.groupBy("set_id").agg(
        F.first(utf8_bytes("text")).alias("text")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each set to the ``first`` set of its component within a tile.

    ``hub`` is null unless the set is connected to the tile's hub.
    """
    members = F.sort_array(F.collect_list(F.struct("set_id", "text"))).alias("members")
    grouped = tiles.join(texts, "set_id").groupBy("tile", "hub").agg(members)
    return map_batches(
        grouped,
        partial(_compare_tile_members, similarity),
        "set_id long, first long, hub long",
    )


def _compute_signatures(similarity: SimilarityConfig, texts: Texts) -> dict:
    sets = ShingleSets.of(texts, similarity.shingle_words)
    offsets = sizes_to_offsets([N_TOKENS] * len(texts))
    tokens = sets.minwise_tokens(N_TOKENS).ravel()
    tokens = pa.ListArray.from_arrays(offsets, tokens)
    return {"n_shingles": sets.sizes, "digest": sets.digests(), "tokens": tokens}


def _compare_tile_members(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for hub, members in zip(
            batch["hub"].to_pylist(), batch["members"], strict=True
        ):
            ids, texts = (values.to_pylist() for values in members.values.flatten())
            sets = ShingleSets.of(Texts(texts), similarity.shingle_words)
            intersection_sizes = sets.overlaps()
            union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
            root_indices = label_components(
                100 * intersection_sizes >= similarity.min_percent * union_sizes
            )
            root_by_id = {
                set_id: ids[index]
                for set_id, index in zip(ids, root_indices, strict=True)
            }
            for set_id, root_id in root_by_id.items():
                if (
                    is_connected_to_hub := root_id == root_by_id.get(hub)
                ) or root_id != set_id:
                    yield set_id, root_id, hub if is_connected_to_hub else None
