"""Apply chat templates to conversations and compute loss mask spans for training."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.tasks import slice_batches
from holdfast.llm.templates import CompiledTemplate, RenderedOutput

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | quote ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""
CHATML_TURN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

SECTION_TURNS = 1024
PART_CHARS = 1 << 22
BATCH_ROWS = 1024
PART_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, complete boolean, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


class ControlTokenEscaper:
    """Reversibly escapes control tokens by inserting a backslash after their first character.

    An already escaped token gets an additional backslash. All other text is unchanged.
    """

    def __init__(self, control_tokens: Sequence[str]):
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "A control string needs two characters and cannot hold a backslash"
            )
        if any(
            token[0] in other[1:]
            for token in control_tokens
            for other in control_tokens
        ):
            raise ValueError(
                "The first character of a control string cannot recur inside one"
            )
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in control_tokens
        )
        pattern = "|".join(patterns) or "(?!)"
        self._plain = re.compile(f"({pattern})")
        self._broken = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        """Escape every control token in the text."""
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``, restoring the original text."""
        return self._broken.sub(r"\1", text)


def compile_chat_template(
    source: str,
    control_tokens: Sequence[str] = (),
    constants: Mapping[str, Any] | None = None,
) -> CompiledTemplate:
    """Compile a template with an ``escape`` filter for content and a ``quote`` filter for roles."""
    filters = {
        "escape": ControlTokenEscaper(control_tokens).escape,
        "quote": lambda role: quote(role, safe=" "),
    }
    return CompiledTemplate(source, constants, filters)


def compile_chatml_template(add_generation_prompt: bool = False) -> CompiledTemplate:
    """Compile the ChatML template, with the loss mask covering assistant messages."""
    constants = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "add_generation_prompt": add_generation_prompt,
    }
    return compile_chat_template(CHATML, (TURN_START, TURN_END), constants)


def format_conversations(
    turns_df: DataFrame,
    template: CompiledTemplate,
    *,
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template.

    Each output row has ``text`` and ``loss_spans``, given as code point offsets into that text. A
    row holds a ``complete`` conversation unless the conversation exceeds ``part_chars`` or spans
    multiple sections of ``section_turns`` turn numbers, which are rendered by separate tasks. In
    that case, concatenate its rows in ``first_turn`` order to rebuild it. Turns are never split.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    messages_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn div {int(section_turns)}").alias("section"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("section"))
    )
    # Each section starts with a header row holding its offset and the conversation's turn count.
    headers_df = (
        messages_df.groupBy("conv_id", "section")
        .count()
        .withColumn("start", running_count - F.col("count"))
        .withColumn("length", F.sum("count").over(conv_window))
        .drop("count")
    )
    sort_cols = [
        F.asc_nulls_last(name) for name in ("start", "turn", "role", "content")
    ]
    sorted_df = (
        messages_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *sort_cols)
    )
    schema = to_arrow_schema(StructType.fromDDL(PART_SCHEMA))

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(
            _iter_records(batches, "content"), itemgetter("conv_id", "section")
        )
        parts = (
            part
            for _, rows in sections
            for part in _render_section(rows, template, part_chars)
        )
        return _to_record_batches(parts, schema)

    return sorted_df.mapInArrow(render_partition, PART_SCHEMA)


def compute_chatml_digests(parts_df: DataFrame) -> DataFrame:
    """Parse rendered ChatML and return counts and SHA-256 digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text under the loss mask. They verify that formatting was lossless and
    that no message injected a turn. A digest must be computed sequentially, so the parts of a
    multi-part conversation are streamed through a single task, one at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))
    escaper = ControlTokenEscaper((TURN_START, TURN_END))

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_records(batches, "text"), itemgetter("conv_id"))
        return _to_record_batches(
            (_digest_conversation(key, rows, escaper) for key, rows in conversations),
            schema,
        )

    multipart_df = parts_df.where("NOT complete").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "first_turn")
    single_part_digests_df = parts_df.where("complete").mapInArrow(
        digest_partition, DIGEST_SCHEMA
    )
    return single_part_digests_df.union(
        sorted_df.mapInArrow(digest_partition, DIGEST_SCHEMA)
    )


def _iter_records(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[dict]:
    for batch in slice_batches(batches, text_column):
        yield from batch.to_pylist()


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for record in records:
        buffer.append(record)
        buffered_chars += len(record.get("text", ""))
        if len(buffer) >= BATCH_ROWS or buffered_chars >= PART_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _render_section(
    section: Iterator[dict], template: CompiledTemplate, part_chars: int
) -> Iterator[dict]:
    header = next(section)
    first_turn = turn_index = header["start"]
    output = RenderedOutput()

    def build_part() -> dict:
        return {
            "conv_id": header["conv_id"],
            "first_turn": first_turn,
            "n_turns": turn_index - first_turn,
            "complete": turn_index - first_turn == header["length"],
            "text": "".join(output.pieces),
            "loss_spans": output.spans,
        }

    for row in section:
        if output.length >= part_chars:
            yield build_part()
            first_turn, output = turn_index, RenderedOutput()
        message = {"role": row["role"], "content": row["content"]}
        template.render(message, turn_index, header["length"], output)
        turn_index += 1
    yield build_part()


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], escaper: ControlTokenEscaper
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in CHATML_TURN.findall(part["text"]):
            turns_hash.update(f"{unquote(role)}\n{escaper.unescape(text)}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
