"""Format chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadcast.llm.tables import valid_text
from roadcast.llm.templates import ChatTemplate, Turn, unescape

CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]")
INSTRUCT_TEMPLATE_SOURCE = """
{{- begin -}}
{%- for message in messages -%}
    {%- if message.role == "user" -%}
        [INST]{{ message.text | escape }}[/INST]
    {%- elif message.role == "assistant" -%}
        [REPLY]{% generation %}{{ message.text | escape }}{% endgeneration %}{{ end }}
    {%- else -%}
        [ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}{{ end }}
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[REPLY]{% endif -%}
"""
_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[(INST|REPLY|ROLE\](.*?)\[/ROLE)\](.*?)(?:\[/INST\]|</s>)", re.DOTALL
)
_ROLE_BY_MARKER = {"INST": "user", "REPLY": "assistant"}
_ROWS_PER_BATCH = 256


def instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Return the standard chat template. Any role and text round-trips, and the loss mask covers assistant messages."""
    constants = {
        "begin": "<s>",
        "end": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(INSTRUCT_TEMPLATE_SOURCE, CONTROL_STRINGS, **constants)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template.

    Returns ``conv_id``, ``first_turn`` (the number of preceding turns), ``is_whole``, ``text`` and ``loss_spans``
    (code point offsets). Each conversation produces one row, unless its turn numbers cross a multiple of
    ``turns_per_part`` or its turn count exceeds it. In that case it is rendered in parts across tasks, and
    concatenating the parts in ``first_turn`` order gives the full text.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, text length is unlimited, and empty input produces empty output.
    """
    turn_number = col("turn").cast("long").alias("turn")
    part = floor(turn_number / turns_per_part).alias("part")
    turn_rows = turns.select(
        col("conv_id").cast("long"), part, turn_number, valid_text("role"), valid_text()
    )

    # Prepend a header row with the turn offset and total to each part, to avoid joining the texts to the counts.
    conv_window = Window.partitionBy("conv_id")
    turn_offset = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("part"))
    ) - col("count")
    part_sizes = turn_rows.groupBy("conv_id", "part").count()
    headers = part_sizes.select(
        "conv_id",
        "part",
        turn_offset.alias("before"),
        F.sum("count").over(conv_window).alias("total"),
    )
    sorted_rows = (
        turn_rows.unionByName(headers, allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id",
            "part",
            asc_nulls_last("total"),
            asc_nulls_last("turn"),
            "role",
            "text",
        )
    )

    def render_partition(records: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, _), group in groupby(records, itemgetter("conv_id", "part")):
            offset, total = itemgetter("before", "total")(next(group))
            indexed_turns = (
                Turn(row["role"], row["text"], index, total)
                for index, row in enumerate(group, offset)
            )
            while chunk := list(islice(indexed_turns, turns_per_part)):
                yield conv_id, chunk[0].place, len(chunk) == total, *template.render(
                    chunk
                )

    spans_ddl = "loss_spans array<struct<start: long, end: long>>"
    return _map_records(
        sorted_rows,
        render_partition,
        f"conv_id long, first_turn long, is_whole boolean, text string, {spans_ddl}",
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations in the standard format and compute counts and checksums to reconcile against the source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text in the loss spans. SHA-256 is sequential, so the parts of a long conversation are streamed
    through a single task. Single-part conversations are audited before that shuffle.
    """
    metrics_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def audit_single_part(parts: Iterator[dict]) -> Iterator[tuple]:
        for part in parts:
            yield (
                (part["conv_id"], _audit_conversation([part]), None)
                if part["is_whole"]
                else (part["conv_id"], None, part)
            )

    def audit_multi_part(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, audit), group in groupby(rows, itemgetter("conv_id", "audit")):
            yield conv_id, (
                tuple(audit.values())
                if audit
                else _audit_conversation(row["part"] for row in group)
            )

    audit_schema = f"conv_id long, audit struct<{metrics_ddl}>"
    partial_audits = _map_records(
        formatted,
        audit_single_part,
        f"{audit_schema}, part {formatted.schema.simpleString()}",
    )
    sorted_rows = partial_audits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part.first_turn"
    )
    return _map_records(sorted_rows, audit_multi_part, audit_schema).select(
        "conv_id", "audit.*"
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text in the standard format into ``(role, text)`` pairs."""
    matches = _INSTRUCT_TURN_PATTERN.findall(text)
    return [
        (_ROLE_BY_MARKER.get(marker) or unescape(role), unescape(content))
        for marker, role, content in matches
    ]


def _audit_conversation(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator function, using Arrow batches for input and output."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(record for chunk in chunks for record in chunk.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)

    return df.mapInArrow(apply, schema_ddl)
