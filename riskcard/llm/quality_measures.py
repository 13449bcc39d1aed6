"""Text measures used by the quality rules: word, character, line and repetition counts."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskcard.llm.texts import (
    HASH_MULTIPLIER,
    NOT_SPACE,
    Texts,
    byte_class,
    ranges_to_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    with_text_fields,
)

WINDOW_WORDS = 8
MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_letters": "letters of any script",
    "n_upper": "such letters in upper case",
    "n_letter_words": "words with a letter, or any character outside ASCII",
    "n_listed_words": "words of the blocklist, in any case of A to Z, plural or amid punctuation",
    "n_listed_kinds": "different words of the blocklist",
    "n_repeat_words": "words in windows of eight that the text has twice, the first included",
    "n_echo_words": "words that equal the one before",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_cut_off_lines": "such lines that end in an ellipsis",
}

# Common English insults. Most also have harmless uses, so only their density is a useful signal.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())
# ASCII punctuation and common typographic marks. The regex matches bytes, so the multi-byte marks
# need alternation rather than a character class.
_PUNCTUATION = "(?:[[:punct:]]|" + "|".join("“”„‘’«»¡¿…–—") + ")+"

_CHAR_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
}
_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_ASCII_LETTER = byte_class(rb"[A-Za-z]")
_ASCII_CAPITAL = byte_class(rb"[A-Z]")


def compute_text_measures(
    docs: DataFrame, blocklist: Sequence[str] = INSULTS, text_col: str = "text"
) -> DataFrame:
    """Add a column for each of ``MEASURES``. All are 0 for a null or empty text."""
    listed_forms = [
        word.encode().lower() + suffix for word in blocklist for suffix in (b"", b"s")
    ]
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return with_text_fields(
        docs, text_col, schema, partial(_compute_measures, listed_forms)
    )


def with_normalized_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each text's ``words`` as bytes, normalised the same way as for blocklist matching."""
    return with_text_fields(
        docs, text_col, "words array<binary>", _extract_normalized_words
    )


def _extract_normalized_words(texts: Texts) -> dict:
    words = texts.words(NOT_SPACE)
    encoded = words.array().dictionary_encode()
    normalized = _normalize_words(encoded.dictionary).take(encoded.indices)
    return {"words": pa.ListArray.from_arrays(words.bounds, normalized)}


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and strip leading and trailing punctuation."""
    lowered = pc.ascii_lower(words.view(pa.large_string())).cast(pa.binary())
    return pc.replace_substring_regex(lowered, f"^{_PUNCTUATION}|{_PUNCTUATION}$", "")


def _compute_measures(listed_forms: list[bytes], texts: Texts) -> dict:
    words = texts.words(NOT_SPACE)
    encoded = words.array().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    row_ids = offsets_to_segment_ids(words.bounds)
    repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(row_ids, prepend=-1) == 0
    )
    form_ids = pc.index_in(
        _normalize_words(encoded.dictionary), pa.array(listed_forms, pa.binary())
    )
    blocklist_ids = (form_ids.fill_null(-1).to_numpy() // 2)[word_ids]
    match_rows, _ = np.unique(
        [row_ids[blocklist_ids >= 0], blocklist_ids[blocklist_ids >= 0]], axis=1
    )
    n_letters, n_upper = _count_letters(texts)
    line_counts = np.array([_count_lines(text) for text in texts.each]).T
    return {
        "n_words": words.count(),
        "n_letter_words": words.count(
            np.logical_or.reduceat(texts.flags(_LETTER), words.starts)
        ),
        "n_letters": n_letters,
        "n_upper": n_upper,
        "n_listed_words": words.count(blocklist_ids >= 0),
        "n_listed_kinds": np.bincount(match_rows, minlength=len(texts)),
        "n_repeat_words": words.count(_repeated_window_mask(word_ids, row_ids)),
        "n_echo_words": words.count(repeats_previous),
        "n_lines": line_counts[0],
        "n_dup_lines": line_counts[1],
        "n_bullet_lines": line_counts[2],
        "n_cut_off_lines": line_counts[3],
    } | {name: texts.count(char_class) for name, char_class in _CHAR_CLASSES.items()}


def _count_letters(texts: Texts) -> list[np.ndarray]:
    """Count the letters and the uppercase letters in each text.

    ASCII is counted bytewise. Each distinct non-ASCII character is decoded once per block.
    """
    starts = np.flatnonzero(texts.data >= 0xC0)
    char_bytes = texts.data.take(starts[:, None] + np.arange(4), mode="clip")
    char_bytes[:, 2:] *= char_bytes[:, :1] >= [0xE0, 0xF0]
    encoded = pa.array(char_bytes.view("<u4").ravel()).dictionary_encode()
    characters = [
        raw.decode(errors="ignore") for raw in encoded.dictionary.to_numpy().view("S4")
    ]
    is_letter = np.fromiter(map(str.isalpha, characters), bool)
    is_upper = is_letter & np.fromiter(map(str.isupper, characters), bool)
    bounds = np.searchsorted(starts, texts.bounds)
    char_ids = encoded.indices.to_numpy()
    return [
        texts.count(ascii_class) + np.diff(sizes_to_offsets(flags[char_ids])[bounds])
        for ascii_class, flags in [
            (_ASCII_LETTER, is_letter),
            (_ASCII_CAPITAL, is_upper),
        ]
    ]


def _count_lines(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.lstrip().startswith(_BULLETS) for line in lines),
        sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )


def _repeated_window_mask(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text.

    Hashing narrows the search to a few candidate windows, which are then compared exactly.
    """
    n_windows = max(0, len(word_ids) - WINDOW_WORDS + 1)
    word_ids_u64 = word_ids.astype(np.uint64)
    hashes = row_ids[:n_windows].astype(np.uint64)
    for offset in range(WINDOW_WORDS):
        hashes *= HASH_MULTIPLIER
        hashes += word_ids_u64[offset : offset + n_windows]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    is_candidate = pc.is_in(hashes, pa.array(duplicate_hashes)).to_numpy(
        zero_copy_only=False
    )
    starts = np.flatnonzero(
        is_candidate & (row_ids[:n_windows] == row_ids[WINDOW_WORDS - 1 :])
    )

    windows = np.column_stack(
        [row_ids[starts], word_ids[starts[:, None] + np.arange(WINDOW_WORDS)]]
    )
    window_bytes = windows.view(f"V{windows.itemsize * (WINDOW_WORDS + 1)}").ravel()
    _, inverse, counts = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    starts = starts[counts[inverse] > 1]
    return ranges_to_mask(starts, starts + WINDOW_WORDS, len(word_ids))
