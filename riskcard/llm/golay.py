"""Fuzzy keys from the binary Golay code, as column expressions.

The code is perfect: each word of 23 bits lies within three bits of exactly one of 4,096 codewords,
whose first 12 bits are its index. Two words that differ in one bit either decode alike, or lie on
the rims of two neighbouring codewords, and a word on a rim has just five such neighbours.
"""

import json
from functools import cache, reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS, CHECK_BITS, RADIUS = 23, 11, 3
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def fuzzy_keys(word: Column) -> Column:
    """One to six codeword indices, of which words that differ in at most one bit share one.

    They are the index of the word's own codeword and the smaller ones among its neighbours. The
    larger are not needed, as a word that decodes to one of those has this index among its keys.
    """
    parities = [
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, place)
        for place, mask in enumerate(_parity_masks())
    ]
    table = F.from_json(F.lit(json.dumps(_index_corrections())), "array<array<int>>")
    corrections = table[reduce(Column.bitwiseOR, parities)]
    leading = F.shiftright(word, CHECK_BITS)
    indices = F.transform(
        corrections, lambda correction: leading.bitwiseXOR(correction)
    )
    # Passing the indices through an array of one element works them out only once.
    keys = F.transform(
        F.array(indices), lambda found: F.filter(found, lambda key: key <= found[0])
    )
    return keys[0]


def syndrome(word: int) -> int:
    """The remainder of a word by the generator, which is 0 for a codeword."""
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


def _parity_masks() -> list[int]:
    """For each bit of the syndrome, the bits of the word whose parity it is."""
    return [
        sum((syndrome(1 << bit) >> place & 1) << bit for bit in range(WORD_BITS))
        for place in range(CHECK_BITS)
    ]


@cache
def _index_corrections() -> list[list[int]]:
    """By syndrome, what turns a word's first 12 bits into its codeword's, then its neighbours'."""
    corrections = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(RADIUS + 2):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            corrections[syndrome(error)].append(error >> CHECK_BITS)
    return corrections
