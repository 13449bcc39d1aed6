"""Render conversations as training examples with loss masks, using a compiled chat template."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small
from riskcard.errors import InvalidInputError
from riskcard.llm.chat_templates import (
    ListChunk,
    compile_chunked_template,
    compile_template,
)
from riskcard.llm.frames import column
from riskcard.llm.ranking import with_row_number
from riskcard.llm.row_streams import map_rows
from riskcard.llm.texts import SPANS_TYPE

# Longer conversations are split across tasks; the rendered output is the same.
TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages`` (each with ``role`` and ``text``) and its control strings.

    ``controls`` are the reserved strings that delimit the output. Messages are escaped before
    rendering, so their content cannot inject a control string.
    """

    template: str
    controls: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)


INSTRUCT = ChatFormat(
    template=(
        "{{ bos }}{% for message in messages %}"
        "{% if message.role == 'user' %}[INST] {{ message.text }} [/INST]"
        "{% elif message.role == 'assistant' %}"
        "[ANSWER] {% generation %}{{ message.text }}{% endgeneration %}{{ eos }}"
        "{% else %}[ROLE]{{ message.role }}[/ROLE] {{ message.text }}[/TURN]"
        "{% endif %}{% endfor %}"
        "{% if add_generation_prompt %}[ANSWER] {% endif %}"
    ),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
    constants={"bos": "<s>", "eos": "</s>"},
)
_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ANSWER\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)\[/TURN\]",
    re.DOTALL,
)

# The loss mask in this format includes the end marker, so the model learns to stop.
CHATML = ChatFormat(
    template=(
        "{% for message in messages %}<|im_start|>{{ message.role }}\n"
        "{% if message.role == 'assistant' %}"
        "{% generation %}{{ message.text }}<|im_end|>{% endgeneration %}"
        "{% else %}{{ message.text }}<|im_end|>{% endif %}\n{% endfor %}"
        "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
    ),
    controls=("<|im_start|>", "<|im_end|>"),
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    turns_per_chunk: int = TURNS_PER_CHUNK,
    add_generation_prompt: bool = False,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Render each conversation as one example; ``columns`` names the id, turn, role and text.

    The result has ``conv_id``, ``chunk``, ``n_chunks``, ``text`` and ``loss_spans``, the code point
    ranges of ``text`` that the template marks as generated. Conversations with more than
    ``turns_per_chunk`` rows are split into chunks. Chunks are not standalone examples: concatenate
    them in order to get the full text and loss mask. Templates that reference ``messages`` outside
    their loop cannot be chunked, so each conversation is then rendered in a single task.

    A null role or text is treated as empty, and rows with a null id form one conversation. Turn
    numbers are used only for ordering, with nulls last and ties broken by role and text. Duplicate
    rows are all rendered, long texts are never truncated, and other columns are ignored.
    """
    short_df, long_df = _render_conversations(
        turns, chat_format, turns_per_chunk, add_generation_prompt, columns
    )
    return short_df if long_df is None else short_df.union(long_df)


def unescape(text: str) -> str:
    """Restore the original value of an escaped role or text from a rendered example.

    Escaping doubles every backslash and inserts one after the first character of a control string.
    """
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse ``INSTRUCT`` examples and compute checksums of each conversation's training content.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is sequential, so all
    chunks of a conversation stream through one task, with only one chunk in memory at a time.
    """
    return _compute_audit_digests(
        examples.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    )


def audit_conversations(
    turns: DataFrame, turns_per_chunk: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Format turns as ``INSTRUCT`` and audit them like ``audit_examples``, with less shuffling.

    Single-chunk conversations are parsed in the task that formats them. Nulls, empty texts, ties
    and duplicates are audited exactly as formatted, and an empty input returns no rows.
    """
    short_df, long_df = _render_conversations(
        turns, INSTRUCT, turns_per_chunk, False, ("conv_id", "turn", "role", "text")
    )
    return (
        _compute_audit_digests(short_df)
        if long_df is None
        else _compute_audit_digests(short_df).union(audit_examples(long_df))
    )


def _render_conversations(
    turns: DataFrame,
    chat_format: ChatFormat,
    turns_per_chunk: int,
    add_generation_prompt: bool,
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-chunk examples and the chunks of longer conversations (or ``None``)."""
    if turns_per_chunk < 1:
        raise InvalidInputError("A chunk must have room for a turn")
    constants = {
        **chat_format.constants,
        "add_generation_prompt": add_generation_prompt,
    }
    render_full = compile_template(chat_format.template, constants)
    render_chunk = compile_chunked_template(chat_format.template, constants)
    escape_pattern = _build_escape_pattern(chat_format.controls)
    escaped_cols = [
        F.regexp_replace(name, escape_pattern, r"$0\\").alias(name)
        for name in ("role", "text")
    ]

    conv_id, turn, role, text = map(column, columns)
    turns = turns.select(
        conv_id, turn, F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    )
    turns = turns.toDF("conv_id", "turn", "role", "text")
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    schema = f"{_conv_id_ddl(turns)}, chunk long, n_chunks long, text string, loss_spans {SPANS_TYPE}"

    def to_messages(rows: Iterable[tuple]) -> list[dict]:
        return [{"role": role, "text": text} for *_, role, text in rows]

    def render_examples(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation_id, group in groupby(rows, itemgetter(0)):
            yield conversation_id, 0, 1, *render_full(messages=to_messages(group))

    def render_chunks(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conversation_id, chunk, n_turns), group in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            message_chunk = ListChunk(
                to_messages(group), chunk * turns_per_chunk, n_turns
            )
            yield conversation_id, chunk, -(-n_turns // turns_per_chunk), *render_chunk(
                message_chunk
            )

    chunks = None
    if render_chunk:
        turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
        long_ids = broadcast_if_small(
            turn_counts.where(F.col("count") > turns_per_chunk)
        )
        if not long_ids.isEmpty():
            is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
            long_turns, turns = (
                turns.join(long_ids, is_long, how) for how in ("left_semi", "left_anti")
            )
            long_turns = _group_into_chunks(
                with_row_number(long_turns, sort_keys, "place"), turns_per_chunk
            )
            chunks = map_rows(
                long_turns.select("conv_id", "chunk", "n_turns", *escaped_cols),
                render_chunks,
                schema,
            )
    sorted_turns = (
        turns.repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
        .select("conv_id", *escaped_cols)
    )
    return map_rows(sorted_turns, render_examples, schema), chunks


def _group_into_chunks(numbered_turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add ``chunk`` and ``n_turns`` to turns numbered by ``place``, then repartition by chunk."""
    conv_stats = numbered_turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.min("place").alias("first"), F.count("*").alias("n_turns")
    )
    chunk = F.call_function(
        "div", F.col("place") - F.col("first"), F.lit(turns_per_chunk)
    )
    return (
        numbered_turns.join(
            broadcast_if_small(conv_stats),
            F.col("conv_id").eqNullSafe(F.col("long_id")),
        )
        .withColumn("chunk", chunk)
        .repartition("conv_id", "chunk")
        .sortWithinPartitions("place")
    )


def _compute_audit_digests(examples: DataFrame) -> DataFrame:
    """Compute audit digests. Each conversation's chunks must be contiguous and in order."""

    def digest_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, chunks in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, text, loss_spans in chunks:
                for turn in _INSTRUCT_TURN_PATTERN.finditer(text):
                    role = (
                        turn.lastgroup
                        if turn["role"] is None
                        else unescape(turn["role"])
                    )
                    turns_hash.update(
                        f"{role}\n{unescape(turn[turn.lastgroup])}\n".encode()
                    )
                    n_turns += 1
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in loss_spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                n_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    input_df = examples.select("conv_id", "text", "loss_spans")
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    return map_rows(
        input_df,
        digest_partition,
        f"{_conv_id_ddl(examples)}, {fields}, formatted_chars long",
    )


def _build_escape_pattern(controls: Sequence[str]) -> str:
    """Build a case-insensitive regex matching a backslash or a control string's first character."""
    if any(len(control) < 2 or "\\" in control for control in controls):
        raise InvalidInputError(
            "A control string needs two characters, and no backslash"
        )
    alternatives = "".join(rf"|(?=\Q{control}\E)." for control in controls)
    return rf"(?ius)\\{alternatives}"


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"
