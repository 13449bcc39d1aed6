"""Word shingle sets for texts, with MinHash signatures and exact intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from riskcard.llm.texts import (
    HASH_MULTIPLIER,
    NOT_SPACE,
    Texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

# Approximate number of incidence matrix cells processed at a time when counting intersections.
CELLS_PER_PASS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes. Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from whitespace-separated, ASCII-lowercased words.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        words = texts.lowered().words(NOT_SPACE)
        encoded = words.array().dictionary_encode()
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), "u8"
        )
        word_hashes = np.pad(
            vocabulary_hashes[encoded.indices.to_numpy()], (0, shingle_words)
        )
        words_remaining = words.bounds[
            offsets_to_segment_ids(words.bounds) + 1
        ] - np.arange(len(words))
        hashes = np.zeros(len(words), np.uint64)
        for offset in range(shingle_words):
            hashes += word_hashes[offset : offset + len(words)] * (
                words_remaining > offset
            )
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        shingle_sets = [
            _sorted_distinct(
                hashes[start : min(end, max(start, end - shingle_words) + 1)]
            )
            for start, end in pairwise(words.bounds.tolist())
        ]
        return cls(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest identifying each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    def minwise_tokens(self, n_tokens: int) -> np.ndarray:
        """Return one MinHash signature per set: its minimum under ``n_tokens`` fixed permutations.

        Two sets match on a token with probability equal to their Jaccard similarity.
        """
        tokens = np.zeros((n_tokens, len(self.sizes)), np.uint32)
        is_nonempty = self.sizes > 0
        low = self.hashes.astype(np.uint32)
        high = (self.hashes >> np.uint64(32)).astype(np.uint32)
        for seed, min_hashes in enumerate(tokens):
            permuted = low * np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)
            permuted += high
            min_hashes[is_nonempty] = np.minimum.reduceat(
                permuted, self.bounds[:-1][is_nonempty]
            )
        return np.ascontiguousarray(tokens.T).view(np.int32)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
        order = np.argsort(self.hashes, kind="stable")
        hashes = self.hashes[order]
        rows = offsets_to_segment_ids(self.bounds)[order]
        equals_previous = np.zeros(len(hashes) + 1, bool)
        equals_previous[1:-1] = hashes[1:] == hashes[:-1]
        is_shared = equals_previous[:-1] | equals_previous[1:]
        rows = rows[is_shared]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

        n_sets = len(self.sizes)
        n_columns = columns.max(initial=-1) + 1
        counts = np.zeros((n_sets, n_sets), np.int64)
        chunk_width = max(1, CELLS_PER_PASS // n_sets)
        for start in range(0, n_columns, chunk_width):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            incidence = np.zeros(
                (n_sets, min(chunk_width, n_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
        return counts


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
