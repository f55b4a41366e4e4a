"""Write conversations in a chat template that can be read back exactly.

A turn is ``<|im_start|>role``, a new line, the text and ``<|im_end|>``. Each rendered conversation is
parsed again and compared with its turns. Where a text contains something that the grammar would
read otherwise, it is escaped by a backslash inside the control string, and the result is parsed again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = re.compile(r"<(\\*)\|im_(start|end)\|>")
ESCAPED = re.compile(r"<\\(\\*)\|im_(start|end)\|>")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(r"<\1\\|im_\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|im_\2|>", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where the texts of the assistant stand in it."""
    parts, at, spans = [], 0, []
    for k, (role, text) in enumerate(turns):
        head = f"{START}{escape_role(role) if k in escaped else role}\n"
        text = escape(text) if k in escaped else text
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation, or None where the text doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END[:-1], line + 1)
        if not formatted.startswith(START, at) or line < 0 or end < 0 or not formatted.startswith(END, end):
            return None
        turns.append((unescape_role(formatted[at + len(START) : line]), unescape(formatted[line + 1 : end])))
        at = end + len(END)
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render turns, escaping those that a parser wouldn't give back, until all come back identical."""
    escaped: set[int] = set()
    while True:
        formatted, spans = render(turns, escaped)
        if parse(formatted) == turns:
            return formatted, spans
        conflicts = {k for k, turn in enumerate(turns) if k not in escaped and parse(render([turn], set())[0]) != [turn]}
        if not conflicts:
            raise ValueError("a conversation can't be written in this template")
        escaped |= conflicts


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text per conversation, from rows of conv_id, turn, role and text.

    Result: conv_id, formatted and loss_spans, the places (code points, end exclusive) on which to
    train. Rows stand by turn, a null turn first, then by role and text; repeated rows are repeated
    turns. A null role or text is empty. Rows without conv_id are one conversation. A conversation is one
    row, so it has to fit in memory.
    """
    turns = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turns)).alias("turns"))
    grouped = grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns(list(zip(r.as_py(), t.as_py(), strict=True))) for r, t in zip(batch.column("roles"), batch.column("texts"), strict=True)]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("conv_id"), pa.array([f for f, _ in done], pa.string()), pa.array(spans, kind)], ["conv_id", "formatted", "loss_spans"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(write, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, taken from the formatted texts alone.

    Result: conv_id, n_turns, turns_sha256 (of role, new line, text, new line for each turn),
    loss_chars and loss_sha256 (of the texts to train on, without escapes) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse(row["formatted"])
                loss = "".join(unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"])
                rows.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), digest(loss), len(row["formatted"])))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.record_batch([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
