"""License detection by template matching.

All templates are compiled into one word-level automaton that is serialized with the tasks. It runs
only from positions where two consecutive words can start a template. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError
from riskcard.llm.license_templates import KEY_PHRASES, NOTICES, Template
from riskcard.llm.texts import ALPHANUMERIC, Texts, with_text_fields

START, ANY_WORD = 0, -1
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(r"var;name=[^;]*;match=(.*)", re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KEY_PHRASES + NOTICES,
    text_col: str = "text",
) -> DataFrame:
    """Find every span of a text that contains all of a template's required words, in order.

    Words are alphanumeric runs, compared ASCII case-insensitively. Adds the columns ``n_words``;
    ``matches``, each with its template, label and zero-based word range; ``labels``, distinct and
    sorted; and ``coverage``, the fraction of words inside a match, which distinguishes a license
    file from a text that only includes a notice.

    Optional regions are matched greedily, and matches of different templates may overlap. A null
    or empty text has no matches and a coverage of 0. Rows are processed independently, so
    duplicate rows are preserved.
    """
    schema = """n_words long, coverage double,
        matches array<struct<template: string, label: string, start: long, end: long>>"""
    scanned = with_text_fields(
        docs, text_col, schema, partial(_match_licenses, compile_templates(templates))
    )
    return scanned.withColumn("labels", F.array_sort(F.array_distinct("matches.label")))


@dataclass(frozen=True)
class TokenAutomaton:
    """An acyclic nondeterministic finite automaton (NFA) over vocabulary token ids."""

    vocabulary: pa.Array
    edges: list[dict[int, list[int]]]
    accepted: dict[int, Template]

    def openings(self, tokens: np.ndarray) -> np.ndarray:
        """Return the candidate start positions for a match, using a two-token prefix filter."""
        radix = len(self.vocabulary) + 1
        unigrams, bigrams = set(), set()
        for first, states in self.edges[START].items():
            for state in states:
                if state in self.accepted or ANY_WORD in self.edges[state]:
                    unigrams.add(first)
                else:
                    bigrams.update(
                        first * radix + second for second in self.edges[state]
                    )
        positions = np.flatnonzero(np.isin(tokens, list(self.edges[START])))
        first_tokens = tokens[positions]
        second_tokens = tokens.take(positions + 1, mode="clip")
        return positions[
            np.isin(first_tokens, list(unigrams))
            | np.isin(first_tokens * radix + second_tokens, list(bigrams))
        ]

    def longest_matches(self, tokens: np.ndarray) -> dict[Template, int]:
        """Return the longest match length for each template that matches a prefix of ``tokens``."""
        active_states, lengths = {START}, {}
        for length, token in enumerate(map(int, tokens), 1):
            active_states = {
                target
                for state in active_states
                for symbol in (token, ANY_WORD)
                for target in self.edges[state].get(symbol, ())
            }
            if not active_states:
                break
            lengths |= {
                self.accepted[state]: length
                for state in active_states & self.accepted.keys()
            }
        return lengths


def compile_templates(templates: Sequence[Template]) -> TokenAutomaton:
    """Compile the templates into one automaton with a state per word position in each template."""
    vocabulary: dict[bytes, int] = {}
    edges: list[dict[int, list[int]]] = [{}]

    def add_token(frontier: set[int], token: int) -> set[int]:
        for state in frontier:
            edges[state].setdefault(token, []).append(len(edges))
        edges.append({})
        return {len(edges) - 1}

    def add_phrase(frontier: set[int], phrase: str) -> set[int]:
        for word in (
            Texts([phrase.encode()]).lowered().words(ALPHANUMERIC).array().to_pylist()
        ):
            frontier = add_token(frontier, vocabulary.setdefault(word, len(vocabulary)))
        return frontier

    def add_variable(frontier: set[int], pattern: str) -> Iterator[int]:
        if wildcard_match := _WILDCARD_PATTERN.fullmatch(pattern):
            for n_words in range(int(wildcard_match[2]) + 1):
                frontier = add_token(frontier, ANY_WORD) if n_words else frontier
                if n_words >= int(wildcard_match[1]):
                    yield from frontier
        else:
            for phrase in pattern.split("|"):
                yield from add_phrase(frontier, phrase)

    accepting_states = {}
    for template in templates:
        prefix, *rest = _TAG_PATTERN.split(template.markup)
        frontier, optional_stack = add_phrase({START}, prefix), []
        for tag, phrase in zip(rest[::2], rest[1::2], strict=True):
            if tag == "beginOptional":
                optional_stack.append(frontier)
            elif tag == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif variable_match := _VARIABLE_PATTERN.fullmatch(tag):
                frontier = set(add_variable(frontier, variable_match[1]))
            else:
                raise InvalidInputError(
                    f"Unexpected <<{tag}>> in template {template.name}"
                )
            frontier = add_phrase(frontier, phrase)
        if optional_stack:
            raise InvalidInputError(
                f"Template {template.name} leaves an optional region open"
            )
        if START in frontier or ANY_WORD in edges[START]:
            raise InvalidInputError(
                f"Template {template.name} must open with fixed wording"
            )
        accepting_states |= dict.fromkeys(frontier, template)
    return TokenAutomaton(
        pa.array(list(vocabulary), pa.large_binary()), edges, accepting_states
    )


def _match_licenses(automaton: TokenAutomaton, texts: Texts) -> dict:
    words = texts.lowered().words(ALPHANUMERIC)
    tokens = words.numbered_by(automaton.vocabulary)
    starts = automaton.openings(tokens)
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    matches = [[] for _ in texts.each]
    is_matched = np.zeros(len(words), bool)
    last_match_end: dict[Template, int] = {}
    for start, row in zip(starts.tolist(), rows.tolist(), strict=True):
        text_start, text_end = words.bounds[row : row + 2].tolist()
        for template, length in automaton.longest_matches(
            tokens[start:text_end]
        ).items():
            # Skip nested matches, or a notice would match again without its optional prefix.
            if start + length > last_match_end.get(template, 0):
                last_match_end[template] = start + length
                is_matched[start : start + length] = True
                offset = start - text_start
                matches[row].append(
                    (template.name, template.label, offset, offset + length)
                )
    return {
        "n_words": words.count(),
        "coverage": words.count(is_matched) / np.maximum(words.count(), 1),
        "matches": matches,
    }
