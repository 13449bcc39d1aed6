"""Test that sequence packing preserves all token IDs and satisfies the size class invariants."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskcard.llm import jobs
from riskcard.llm.packing import MIXED_SIZE_CLASS, PackingConfig, pack_documents
from riskcard.llm.texts import Texts
from riskcard.llm.tokenizing import CachingEncoder, as_bytes
from tests.llm.corpus import to_multiset, get_executed_plan, generate_text, read_pairs

FRAGMENTS = [
    *" \n\t\r.,'!a1é×\u00a0\u2003\x1c\x85\U0001f600",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@cache
def encoder(name: str = jobs.TOKENIZER_FILENAME) -> CachingEncoder:
    return CachingEncoder(
        (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
    )


def encode_texts(texts: list[str | None], tokenizer: Tokenizer) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILENAME, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer(name, texts):
    encoded = encoder(name).encode(Texts([text.encode() for text in texts]))
    assert encoded == list(map(as_bytes, encode_texts(texts, encoder(name).tokenizer)))
    assert encoder(name).by_word == (name == jobs.TOKENIZER_FILENAME)


def test_caching_encoder_matches_tokenizer_for_one_and_two_byte_characters():
    texts = ["".join(f" a{chr(code)}b {chr(code)}." for code in range(0x800))]
    (ids,) = encode_texts(texts, encoder().tokenizer)
    assert encoder().encode(Texts([texts[0].encode()])) == [as_bytes(ids)]


def test_every_token_belongs_to_exactly_one_piece(spark, any_corpus):
    docs, expected = read_pairs(any_corpus), Counter()
    for doc_id, text in docs:
        ids = encode_texts([text], encoder().tokenizer)[0] + [1]
        start = 0
        for length in PackingConfig().cut(len(ids)):
            checksum = zlib.crc32(as_bytes(ids[start : start + length]))
            expected[doc_id, start, length, checksum, len(ids)] += 1
            start += length
        assert start == len(ids)

    pieces = (
        jobs.packing_manifest(spark, any_corpus)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert Counter(piece[:5] for piece in pieces) == expected
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= 2048 for length in sequence_lengths.values())
    assert sequence_lengths.total() >= 0.96 * 2048 * len(sequence_lengths)


def test_sequences_match_reference_harmonic_packer(spark, tiny):
    pieces_by_class = defaultdict(list)
    for doc_id, text in sorted(read_pairs(tiny)):
        start = 0
        end = len(encode_texts([text], encoder().tokenizer)[0]) + 1
        while start < end:
            length = min(end - start, 2048)
            if length > 64 and 2048 % length > 102:
                length = 2048 // (2048 // length + 1)
            pieces_by_class[min(2048 // length, 32)].append((doc_id, start, length))
            start += length

    def has_capacity(sequence: list, piece: tuple) -> bool:
        return sum(length for *_, length in [*sequence, piece]) <= 2048

    expected, mixed = [[]], []
    for piece in pieces_by_class.pop(32):
        expected += [] if has_capacity(expected[-1], piece) else [[]]
        expected[-1].append(piece)
    remaining = expected.pop()
    for size_class, pieces in sorted(pieces_by_class.items()):
        expected += [
            batch for batch in batched(pieces, size_class) if len(batch) == size_class
        ]
        remaining += pieces[len(pieces) // size_class * size_class :]
    for piece in sorted(remaining, key=lambda piece: -piece[2]):
        mixed += (
            [] if any(has_capacity(sequence, piece) for sequence in mixed) else [[]]
        )
        next(sequence for sequence in mixed if has_capacity(sequence, piece)).append(
            piece
        )

    actual = defaultdict(list)
    for piece in jobs.packing_manifest(spark, tiny).orderBy("offset").collect():
        actual[piece.sequence_id].append(piece[:3])
    assert sorted(actual.values()) == sorted(map(list, expected + mixed))


def test_piece_count_matches_size_class(spark, small):
    config = PackingConfig(capacity=600, n_classes=6, max_waste=0.5, pad_id=7)
    docs = jobs.read_table(spark, small, "documents").repartition(3, "doc_id")
    sequences = pack_documents(docs, jobs.default_tokenizer_path(), config).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert {row.size_class for row in sequences} == set(range(7))
    assert (
        sum(row.size_class == MIXED_SIZE_CLASS for row in sequences)
        <= 3 * config.n_classes
    )
    for row in sequences:
        ids, lengths = np.frombuffer(row.token_ids, "<u4"), [
            piece.length for piece in row.pieces
        ]
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 600)
        assert sum(lengths) == row.n_tokens and set(ids[row.n_tokens :]) <= {7}
        assert all(piece.start % 600 == 0 for piece in row.pieces)
        if MIXED_SIZE_CLASS < row.size_class < config.n_classes:
            assert [600 // length for length in lengths] == [
                row.size_class
            ] * row.size_class


def test_cut_limits_piece_count_and_wasted_capacity():
    for n_tokens in range(1, 2049):
        lengths = list(PackingConfig().cut(n_tokens))
        assert sum(lengths) == n_tokens and len(lengths) <= 4
        assert all(2048 // length * length >= 0.95 * 2048 for length in lengths)


def test_packing_is_deterministic_and_avoids_shuffle(documents):
    rows = [(doc_id % 20, generate_text(doc_id, 10 * doc_id)) for doc_id in range(40)]
    conflicting_columns = dict.fromkeys(
        ["partition", "sequence_id", "pieces"], F.lit("mine")
    )
    first, second = (
        pack_documents(docs.coalesce(1), jobs.default_tokenizer_path())
        for docs in (
            documents(rows),
            documents(rows[::-1]).withColumns(conflicting_columns),
        )
    )
    assert to_multiset(first, "sequence_id", "token_ids") == to_multiset(
        second, "sequence_id", "token_ids"
    )
    assert "Exchange" not in get_executed_plan(first)
