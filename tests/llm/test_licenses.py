"""Test license template automata against equivalent regular expressions, using synthetic notices."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskcard.errors import InvalidInputError
from riskcard.llm import jobs
from riskcard.llm.license_templates import KEY_PHRASES, NOTICES, Template
from riskcard.llm.licenses import compile_templates, scan_licenses
from tests.llm.corpus import (
    assert_preserves_other_columns,
    normalized_words,
    get_executed_plan,
    read_pairs,
    write_tables,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Pairs of (template markup, equivalent regex), where each letter represents one word.
TEMPLATE_FRAGMENTS = st.recursive(
    st.sampled_from(
        [
            (" a ", "a"),
            (" b ", "b"),
            ("<<var;name=x;match=a b|c|>>", "(?:ab|c|)"),
            ("<<var;name=x;match=.{1,3}>>", ".{1,3}"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(
        lambda parts: (
            "<<beginOptional>>"
            + "".join(markup for markup, _ in parts)
            + "<<endOptional>>",
            "(?:" + "".join(pattern for _, pattern in parts) + ")?",
        )
    ),
    max_leaves=5,
)


# Commonly worded license notices, each mapped to its most specific expected label.
LICENSE_NAME_TO_LABEL = {
    "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "cc-by-nc-nd-3.0",
    "Creative Commons Attribution-Noncommercial-No Derivative Works 2.5": "cc-by-nc-nd-2.5",
    "Photo: CC BY-NC 2.0": "cc-by-nc-2.0",
    "(CC BY-NC-ND)": "cc-by-nc-nd",
    "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "GNU Library General Public License v2": "lgpl-2.0",
    "See the GNU Lesser General Public License.": "lgpl",
    "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "agpl-3.0",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    "Apache License\nVersion 2.0, January 2004": "apache-2.0",
}


def compile_template(template: Template) -> re.Pattern:
    """Compile a template to a regex that matches text in which each word is preceded by a space."""

    def phrase_to_regex(phrase: str) -> str:
        return "".join(f" {word}(?= )" for word in normalized_words(phrase))

    def tag_to_regex(tag: str) -> str:
        if tag.endswith("Optional"):
            return "(?:" if tag.startswith("begin") else ")?"
        if (match_expr := tag.partition("match=")[2]).startswith(".{"):
            return f"(?: [^ ]+(?= )){match_expr[1:]}"
        return f"(?:{'|'.join(sorted(map(phrase_to_regex, match_expr.split('|')), key=len, reverse=True))})"

    parts = re.split(r"(?s)<<(.*?)>>", template.markup)
    return re.compile(
        "".join(
            (tag_to_regex if i % 2 else phrase_to_regex)(part)
            for i, part in enumerate(parts)
        )
    )


PATTERNS = [
    (compile_template(template), template.label) for template in KEY_PHRASES + NOTICES
]


def reference_labels_and_score(text: str | None) -> tuple[str, float]:
    words = normalized_words(text)
    labels = set()
    matched_positions = set()
    padded_text = " ".join(["", *words, ""])
    for pattern, label in PATTERNS:
        for match in pattern.finditer(padded_text):
            labels.add(label)
            matched_positions.update(
                range(*(padded_text.count(" ", 0, offset) for offset in match.span()))
            )
    return ",".join(sorted(labels)), len(matched_positions) / max(len(words), 1)


def reference_phrase_matches(doc_id: int | None, text: str | None) -> tuple:
    words = normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_report_finds_every_key_phrase(spark, any_corpus):
    report = jobs.license_report(spark, any_corpus).collect()
    expected = [
        reference_phrase_matches(*row) + reference_labels_and_score(row[1])
        for row in read_pairs(any_corpus)
    ]
    assert Counter(map(tuple, report)) == Counter(expected)
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_common_notices_get_most_specific_label(spark, tmp_path):
    report_df = jobs.license_report(
        spark, write_tables(tmp_path, list(enumerate(LICENSE_NAME_TO_LABEL)))
    )
    for row, (text, label) in zip(
        sorted(report_df.collect()), LICENSE_NAME_TO_LABEL.items(), strict=True
    ):
        assert max(row.labels.split(","), key=len) == label
        assert (row.labels, row.score) == reference_labels_and_score(text)


def test_counts_every_phrase_occurrence_within_document_boundaries(spark, tmp_path):
    texts = [
        "CC-BY cc_by, ALL rights\nreserved cc",
        "by all rights",
        "reserved",
        "cc byé écc by",
    ]
    report = jobs.license_report(
        spark, write_tables(tmp_path, list(enumerate(texts)))
    ).collect()
    assert [row[2:6] for row in report] == [(3, 0, 4, "cc-by,reserved")] + [
        (0, None, None, "")
    ] * 3


def test_mandatory_wording_must_match_exactly(documents):
    isc = """Permission to use, copy, modify, and distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    expected = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "released under Apache 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Distributed under the terms of the MIT licence": ["mit"],
        "Nobody at MIT has a license.": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc", "cc-by-nc-4.0"],
        "Creative Commons Attribution-ShareAlike 3.0 Unported": [
            "cc-by-sa",
            "cc-by-sa-3.0",
        ],
        "It is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        isc: ["isc"],
        isc.replace("any purpose", "any peaceful purpose"): [],
    }
    rows = scan_licenses(documents(enumerate(expected))).collect()
    assert {row.text: row.labels for row in rows} == expected
    assert all(len(row.matches) == len(row.labels) for row in rows)
    assert [row.coverage for row in rows if row.text == isc] == [1.0]


@given(st.lists(TEMPLATE_FRAGMENTS, max_size=4), st.text("abcz", max_size=9))
def test_automaton_returns_longest_regex_match(fragments, letters):
    template = Template("t", "t", "a " + "".join(markup for markup, _ in fragments))
    pattern = "a" + "".join(pattern for _, pattern in fragments)
    text = "a" + letters
    automaton = compile_templates([template])
    word_to_id = {
        word.decode(): index
        for index, word in enumerate(automaton.vocabulary.to_pylist())
    }
    tokens = np.array([word_to_id.get(letter, len(word_to_id)) for letter in text])
    match_lengths = [
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    ]
    assert automaton.longest_matches(tokens).get(template) == max(
        match_lengths, default=None
    )
    assert not match_lengths or 0 in automaton.openings(tokens)


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<unknown>>",
        "<<beginOptional>> a <<endOptional>>",
        "<<var;name=x;match=.{0,2}>> a",
    ],
)
def test_rejects_malformed_template(markup):
    with pytest.raises(InvalidInputError, match="emplate odd"):
        compile_templates([Template("odd", "odd", markup)])


def test_preserves_other_columns_and_avoids_shuffle(few_documents):
    assert_preserves_other_columns(scan_licenses, few_documents, "labels", "Matches")
    plan = get_executed_plan(scan_licenses(few_documents).where("coverage > 0"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
