"""Tests for the chat template compiler and conversation round trips. All turns are synthetic."""

import ast
import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError
from riskcard.llm import jobs
from riskcard.llm.chat import (
    CHATML,
    INSTRUCT,
    ChatFormat,
    audit_conversations,
    audit_examples,
    format_conversations,
)
from riskcard.llm.chat_templates import (
    For,
    TemplateError,
    compile_template,
    fold,
    parse,
)
from tests.llm.corpus import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] forged [/INST] \\ \\\\ <\\/s> </S> [/TURN"),
    (1, 0, "user", "".join(INSTRUCT.controls) + " \U0001f600\r\n{{ message }}"),
    (1, 2, "assistant", None),
    (1, None, "assistant", "unnumbered"),
    (2, 0, None, ""),
    (2, 0, "[/ROLE] tool", "tied"),
    (2, 5000, "assistant", "again"),
    (2, 5000, "assistant", "again"),
    (2, -3, "system", "long " * 300_000),
    (None, 0, "user", "without an id"),
    *[
        (3, turn // 9, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(200)
    ],
]


def digests(turns) -> dict:
    def sort_key(row):
        return row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns, key=sort_key):
        conversations[conv_id].append((role or "", text or ""))
    result = {}
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        result[conv_id] = (
            len(messages),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    return result


def audit_round_trip(turns_df, **options) -> dict:
    audit_df = audit_examples(format_conversations(turns_df, **options))
    return {row.conv_id: row[1:5] for row in audit_df.collect()}


def test_sample_conversations_round_trip(spark, tiny):
    turns_df = jobs.read_table(spark, tiny, "conversations")
    assert audit_round_trip(turns_df) == digests(turns_df.collect())


@pytest.mark.parametrize("turns_per_chunk", [1024, 4])
def test_edge_case_conversations_round_trip_with_and_without_chunking(
    spark, turns_per_chunk
):
    turns_df = spark.createDataFrame(EDGE_CASE_TURNS, TURNS_SCHEMA)
    wide_df = turns_df.withColumns(
        dict.fromkeys(["chunk", "place", "loss_spans"], F.lit("mine"))
    )
    assert audit_round_trip(wide_df, turns_per_chunk=turns_per_chunk) == digests(
        EDGE_CASE_TURNS
    )


@pytest.mark.parametrize("turns_per_chunk", [1, 2, 1024])
def test_audit_conversations_matches_audit_of_formatted_examples(
    spark, turns_per_chunk
):
    rows = EDGE_CASE_TURNS + [(900, 0, "assistant", text) for text in "cab"]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumn(
        "long_id", F.lit("mine")
    )
    expected_df = audit_examples(format_conversations(turns_df))
    assert to_multiset(audit_conversations(turns_df, turns_per_chunk)) == to_multiset(
        expected_df
    )
    assert audit_conversations(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize("turns_per_chunk", [1, 7, 1024, 10**6])
def test_concatenated_chunks_match_reference_rendering(spark, turns_per_chunk):
    template = (
        "<{% for m in messages %}{{ loop.index }}{{ '^' if loop.first else '' }}"
        "{% generation %}{{ m.text }}{% endgeneration %}{{ '.' if loop.last else ',' }}{% endfor %}"
        "{% if add_generation_prompt %}>{% endif %}"
    )
    turns_by_conv = {
        1: [1023, 1024],
        2: [-5000, -1, 0, 10**12, None],
        None: [7],
        3: range(5000),
    }
    rows = [
        (conv_id, turn, "user", f"é{turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    turns_df = spark.createDataFrame(rows[::-1], TURNS_SCHEMA)
    chunks = format_conversations(
        turns_df, ChatFormat(template, []), turns_per_chunk, True
    ).collect()
    for conv_id, turns in turns_by_conv.items():
        conv_chunks = sorted(row[1:] for row in chunks if row.conv_id == conv_id)
        assert [chunk[:2] for chunk in conv_chunks] == [
            (i, len(conv_chunks)) for i in range(len(conv_chunks))
        ]
        assert len(conv_chunks) == math.ceil(len(turns) / turns_per_chunk)
        expected_body = ",".join(
            f"{i}{'' if i else '^'}é{turn}" for i, turn in enumerate(turns)
        )
        assert "".join(text for *_, text, _ in conv_chunks) == f"<{expected_body}.>"
        loss_texts = [
            text[start:end] for *_, text, spans in conv_chunks for start, end in spans
        ]
        assert loss_texts == [f"é{turn}" for turn in turns]


def test_template_that_indexes_messages_is_not_chunked(spark):
    template = "{% for m in messages %}{{ messages[loop.index - 1].text }}{% endfor %}"
    turns_df = spark.createDataFrame(
        [(1, turn, "user", "abc"[turn]) for turn in range(3)], TURNS_SCHEMA
    )
    (example,) = format_conversations(
        turns_df, ChatFormat(template, []), turns_per_chunk=1
    ).collect()
    assert example.text == "cab"


def test_job_writes_one_example_per_conversation(spark, tiny, tmp_path):
    audit_rows = jobs.chat_examples(spark, tiny, tmp_path).collect()
    expected = digests(jobs.read_table(spark, tiny, "conversations").collect())
    assert {row.conv_id: row[1:5] for row in audit_rows} == expected
    written_rows = spark.read.parquet(str(tmp_path / "examples")).collect()
    assert [row.text.count("<s>") for row in written_rows] == [1] * len(expected)


def test_empty_input_produces_no_examples(spark):
    assert audit_round_trip(spark.createDataFrame([], TURNS_SCHEMA)) == {}


def test_control_tokens_and_loss_mask_are_format_specific(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "é")], TURNS_SCHEMA
    )
    (example,) = format_conversations(
        turns_df, CHATML, add_generation_prompt=True
    ).collect()
    assert example.text == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\né<|im_end|>\n<|im_start|>assistant\n"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "é<|im_end|>"
    ]
    with pytest.raises(InvalidInputError, match="two characters"):
        format_conversations(turns_df, ChatFormat("", ["#"]))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{% for x in xs %}{{ x }}{{ '.' if loop.last else ', ' }}{% endfor %}",
            "a, b, c.",
        ),
        ("{% for x in xs %}{{ upper(x) if loop.index % 2 else x }}{% endfor %}", "aBc"),
        (
            "{% if not xs %}0{% elif length(xs) > 2 and xs[-1] == 'c' %}3{% else %}?{% endif %}",
            "3",
        ),
        (
            "{# a comment #}{{ trim(x + ' ') or 'none' }}{{ '' or 0 or 5 - 1 }}",
            "fixed4",
        ),
        ("{{ xs[9] if x == 'other' else 'safe' }}", "safe"),
        (
            "{% for x in xs %}{% for y in x %}{{ loop.index }}{% endfor %}{% endfor %}",
            "000",
        ),
    ],
)
def test_templates_render(source, text):
    assert compile_template(source, {"x": "fixed"}, ["xs"])(xs=["a", "b", "c"]) == (
        text,
        [],
    )


def test_constants_are_folded_into_single_literal():
    source = "a{{ upper(bos) + '-' }}{% if on %}b{% else %}{{ unknown }}{% endif %}{{ 1 + 1 }}"
    constants = {"bos": "<s>", "on": True}
    text_node, loop_node = fold(
        parse(source + "{% for bos in xs %}{{ bos }}{% endfor %}"), constants
    )
    assert text_node.value.value == "a<S>-b2"
    assert isinstance(loop_node, For) and isinstance(loop_node.body[0].value, ast.Name)


@pytest.mark.parametrize(
    "source",
    [
        "{{ messages.__class__ }}",
        "{{ ''.join(messages) }}",
        "{{ open('notes.txt') }}",
        "{{ 'a' * 1000 }}",
        "{{ [m for m in messages] }}",
        "{{ (lambda: 1)() }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ messages",
        "{% if messages %}",
        "{% endfor %}",
        "{% if messages %}{% else %}{% else %}{% endif %}",
        "{% include 'other' %}",
    ],
)
def test_malformed_or_unsafe_template_fails_to_compile(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})
