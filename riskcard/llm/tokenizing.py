"""Encode blocks of text as token ids, using a tokenizer in the ``tokenizers`` JSON format."""

import codecs
import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskcard.llm.texts import Texts, byte_class, to_binary_array, sizes_to_offsets

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32
# The word cache is scanned once per block, so large blocks amortize that cost.
BLOCK_BYTES = 2 << 20

_PRINTABLE = byte_class(rb"[!-~]")
_WORD = byte_class(rb"[0-9A-Za-z]")
_COMMA_OR_PERIOD = byte_class(rb"[,.]")
# Latin and Cyrillic words, which the pre-tokenizer never splits, and most of their UTF-8 bytes.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
_LETTER_LEAD_BYTE = byte_class(rb"[\xC3-\xC8\xD0\xD1]")
_LETTER_CONTINUATION_BYTE = byte_class(rb"(?![\x97\xB7])[\x80-\xBF]")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def as_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids to their storage format."""
    return np.array(ids, ID_TYPE).tobytes()


class CachingEncoder:
    """Produces the same ids as the tokenizer, but caches the encoding of recurring words.

    A byte-level tokenizer pre-tokenizes with a fixed regex that has no lookbehind. A text can
    therefore be split wherever that regex is guaranteed to split, and the chunks encoded
    independently. All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = _uses_byte_level_split_only(json.loads(tokenizer_json))
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: Texts) -> list[bytes]:
        """Return the serialized token ids of each text, without adding special tokens."""
        splits = (
            _find_safe_splits(texts) if self.by_word else np.zeros(len(texts.raw), bool)
        )
        starts = texts.bounds[:-1]
        ends = texts.bounds[1:] - 1
        splits[starts] = splits[ends] = True
        chunk_offsets = np.append(np.flatnonzero(splits), len(texts.raw))

        chunks = to_binary_array(chunk_offsets, texts.data).dictionary_encode()
        encoded = self._encode_distinct(chunks.dictionary).take(chunks.indices)
        id_offsets = sizes_to_offsets(pc.binary_length(encoded).to_numpy())
        ids = encoded.buffers()[2]
        id_starts, id_ends = id_offsets[
            np.searchsorted(chunk_offsets, [starts, ends])
        ].tolist()
        return [
            ids[start:end].to_pybytes()
            for start, end in zip(id_starts, id_ends, strict=True)
        ]

    def _encode_distinct(self, chunks: pa.Array) -> pa.Array:
        hit_positions = pc.index_in(self._words, value_set=chunks)
        cached_ids = self._ids.filter(hit_positions.is_valid())
        take_indices = np.full(len(chunks), -1)
        take_indices[hit_positions.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = chunks.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(misses))
        new_ids = self._ask_tokenizer(misses)

        cacheable = np.flatnonzero(
            pc.binary_length(misses).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        if len(to_cache := cacheable[: MAX_CACHED_WORDS - len(self._words)]):
            self._words = pa.concat_arrays([self._words, misses.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _ask_tokenizer(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, passing plain words directly to the model, which is 4x as fast."""
        model = self.tokenizer.model
        ids = []
        offsets = [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            text = chunk.decode(errors="replace")
            if self.by_word and _PLAIN_WORD_PATTERN.fullmatch(text):
                symbols, _ = codecs.charmap_decode(
                    chunk, "strict", _BYTE_LEVEL_ALPHABET
                )
                ids += [token.id for token in model.tokenize(symbols)]
            else:
                ids += self.tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids) * ID_BYTES)
        return to_binary_array(np.array(offsets, np.int64), np.array(ids, ID_TYPE))


def _uses_byte_level_split_only(config: dict) -> bool:
    """Check that only the byte-level regex splits texts and that no added token interferes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(map(_is_cache_safe_token, config.get("added_tokens", ())))
    )


def _is_cache_safe_token(added_token: dict) -> bool:
    """Check that a token is context-independent, spans no safe split and is not a plain word."""
    content = added_token["content"]
    uses_context = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return not (
        uses_context
        or re.search(r"[ \n,.]", content)
        or _PLAIN_WORD_PATTERN.fullmatch(content)
    )


def _find_safe_splits(texts: Texts) -> np.ndarray:
    """Return a mask of bytes before which the pre-tokenizer is guaranteed to split.

    The mask is not exhaustive: it marks where whitespace, a comma or a period borders a word.
    """
    printable = texts.flags(_PRINTABLE).copy()
    in_word = texts.flags(_WORD).copy()
    two_byte_letters = (
        texts.flags(_LETTER_LEAD_BYTE)[:-1] & texts.flags(_LETTER_CONTINUATION_BYTE)[1:]
    )
    for mask in printable, in_word:
        mask[:-1] |= two_byte_letters
        mask[1:] |= two_byte_letters
    spaces = texts.data == ord(" ")
    newlines = texts.data == ord("\n")
    splits = np.append(spaces[:-1] & printable[1:], False)
    splits[1:] |= printable[:-1] & (spaces | newlines)[1:]
    splits[2:] |= printable[:-2] & newlines[1:-1] & printable[2:]
    splits[1:] |= in_word[:-1] & texts.flags(_COMMA_OR_PERIOD)[1:]
    return splits
