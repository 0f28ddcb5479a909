"""Conversations as training windows of bounded length.

Running sums of the turns' token counts cut a conversation into spans of whole
turns that fit a budget.  Every window repeats the system turn and a limited
stretch of the turns before its span as context.  The loss mask covers each
assistant text once, in the window whose span holds it; repeated turns are
never trained on again.

A turn is written ``<|turn|>role`` + line break + text + ``<|end|>``.  In roles
and texts a backslash becomes ``\\\\`` and ``<|`` becomes ``\\l|`` (a line break
in a role ``\\n``), so no text can end a turn or begin one, and reading a
window back gives the texts unchanged."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN, END = "<|turn|>", "<|end|>"
BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256
WINDOW_FIELDS = "window int, text string, new_from int, loss_spans array<struct<start: int, end: int>>, n_tokens long, n_turns int"
ESCAPED = {"\\": "\\", "l": "<", "n": "\n"}


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "\\l|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\ln])", lambda m: ESCAPED[m[1]], text)


def estimated_tokens(text: str) -> int:
    """About one token for four bytes, and the turn's own marks."""
    return len(text.encode()) // 4 + 4


def render(role: str, text: str) -> tuple[str, int, int]:
    """A written turn and where its text begins and ends in it."""
    head = TURN + escape(role).replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse(written: str) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns in a written window."""
    at = 0
    while at < len(written):
        line = written.index("\n", at)
        end = written.index(END, line)
        yield unescape(written[at + len(TURN) : line]), unescape(written[line + 1 : end])
        at = end + len(END)


def cut_windows(turns: Iterator[tuple[str, str]], budget: int, history: int, count: Callable[[str], int]) -> Iterator[tuple]:
    """The windows of one conversation, made while its turns stream past."""
    system: list[tuple[str, str, int]] = []
    recent: deque[tuple[str, str, int]] = deque()
    span: list[tuple[str, str, int]] = []
    context: list[tuple[str, str, int]] = []
    total = span_from = recent_tokens = number = 0

    def window() -> tuple:
        parts, spans, length = [], [], 0
        for role, text, _ in context:
            parts.append(render(role, text)[0])
            length += len(parts[-1])
        new_from = length
        for role, text, _ in span:
            turn, start, end = render(role, text)
            if role == "assistant":
                spans.append({"start": length + start, "end": length + end})
            parts.append(turn)
            length += len(turn)
        return number, "".join(parts), new_from, spans, sum(t[2] for t in context) + total - span_from, len(span)

    for role, text in turns:
        tokens = count(text)
        held = sum(t[2] for t in context)
        if span and held + total - span_from + tokens > budget:
            yield window()
            number += 1
            span_from, span = total, []
            kept = sum(t[2] for t in system) + tokens
            while recent and (recent_tokens > history or kept + recent_tokens > budget):
                recent_tokens -= recent.popleft()[2]
            context = [*system, *recent]
        turn = (role, text, tokens)
        span.append(turn)
        total += tokens
        if role == "system" and not system and total == tokens:
            system.append(turn)
            continue
        recent.append(turn)
        recent_tokens += tokens
        while len(recent) > 1 and recent_tokens > history:
            recent_tokens -= recent.popleft()[2]
    if span:
        yield window()


def _together(rows: DataFrame, key: str, *order: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key, *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def chat_windows(
    conversations: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    count: Callable[[str], int] = estimated_tokens,
) -> DataFrame:
    """Windows of all conversations: (key, window, text, new_from,
    loss_spans, n_tokens, n_turns).  ``new_from`` is where the repeated context
    ends; ``loss_spans`` are character ranges of ``text``; ``n_turns`` counts
    the turns after the context.

    Rows are turns.  Null roles and texts count as empty, turns with equal
    numbers (and repeated rows) all stay, ordered by role and text, and turns
    without a conversation form one.  A turn longer than the budget gets a
    window of its own.  Conversations stream through their task, so one of any
    length takes the memory of a window.  Other columns are not read."""
    kind = conversations.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, {WINDOW_FIELDS}"
    turns = conversations.selectExpr(f"`{key}`", f"`{turn}` AS turn", f"coalesce(`{role}`, '') AS role", f"coalesce(`{text}`, '') AS text")
    ordered = _together(turns, key, "turn", "role", "text")
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            (conversation, *window)
            for conversation, rows in itertools.groupby(_rows(batches), key=lambda row: row[0])
            for window in cut_windows(((r[2], r[3]) for r in rows), budget, history, count)
        )
        yield from _batches(found, arrow)

    return ordered.mapInArrow(run, schema)


def read_back(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, read from its windows alone: the number of turns, a
    digest of all turns (role, text, each with a line break), the length and
    digest of the text under the loss mask, and the length of all windows."""
    kind = windows.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = _together(windows.select(key, "window", "text", "new_from", "loss_spans"), key, "window")

    def summary(conversation: object, rows: Iterator[tuple]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = length = 0
        for _, _, text, new_from, spans in rows:
            length += len(text)
            for role, said in parse(text[new_from:]):
                n_turns += 1
                turns.update(f"{role}\n{said}\n".encode())
            for span in spans:
                said = unescape(text[span["start"] : span["end"]])
                loss_chars += len(said)
                loss.update(said.encode())
        return conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), length

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches((summary(c, rows) for c, rows in groups), arrow)

    return ordered.mapInArrow(run, schema)
