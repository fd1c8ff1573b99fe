"""Conversations rebuilt from event logs and rendered as training text.

A log holds one event per row: a whole message, a streamed piece of one, an
edit or the start of a regeneration. Spark brings each conversation's events
together in order, and one pass folds them into final messages and renders
those. A task holds one message at a time, so long conversations need no more
memory than short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
ROWS_PER_BATCH = 5_000
#: What an event does to the message of its turn.
EVENTS = ("message", "delta", "edit", "regenerate")


def escape(text: str) -> str:
    """``text`` without any ``<|``, the start of every control string.

    One more backslash goes between ``<`` and ``|``, after those already there.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render_turn(role: str, text: str) -> str:
    return f"{START}{_escape_role(role)}\n{escape(text)}{END}\n"


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Role and text of each rendered turn: the inverse of :func:`render_turn`."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(rendered)]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Fold ordered events into (conversation, role, text) of each message."""
    place, role, pieces = None, "", []
    for batch in batches:
        for conv, turn, event, who, text in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "turn", "event", "role", "text"))):
            if place != (conv, turn) or event == "message":
                if place is not None:
                    yield place[0], role, "".join(pieces)
                place, role, pieces = (conv, turn), who or "", []
            elif who is not None:
                role = who
            if event in ("edit", "regenerate"):
                pieces = []
            pieces.append(text or "")
    if place is not None:
        yield place[0], role, "".join(pieces)


def format_chats(events: DataFrame) -> DataFrame:
    """Final messages of every conversation, rendered.

    ``events`` has ``conv_id``, ``turn`` (the message an event belongs to), ``seq`` (order of
    events within it), ``event``, ``role`` and ``text``. ``message`` starts a message of its
    own, also where its turn already has one; ``delta`` adds text; ``edit`` replaces the
    text; ``regenerate`` drops it, and later deltas write it anew. Any other event counts as a
    delta. NULL roles and texts read as empty, and events without a turn come first. Events with equal
    ``seq`` are taken by role and text.

    One row per message: ``conv_id``, ``position`` (from 0), ``rendered`` (a conversation is
    its rendered messages joined in order) and ``trained`` (true for the assistant's text, between
    the role line and the end mark, which is what a model learns to write).
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()),
                        ("rendered", pa.string()), ("trained", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            last, position = None, 0
            for conv, role, text in _messages(batches):
                position = position + 1 if last == (conv,) else 0
                last = (conv,)
                yield conv, position, render_turn(role, text), role == "assistant"
        return _batches(rows(), schema)

    return (events.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "seq", "event",
                          "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
            .mapInArrow(run, "conv_id bigint, position bigint, rendered string, trained boolean"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its rendered text.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text
    and newline per turn), ``loss_chars`` and ``loss_sha256`` (of the text a model learns
    from) and ``formatted_chars``. Two copies of a corpus agree if these do.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            last = None
            for batch in batches:
                for conv, rendered, trained in zip(*(batch[c].to_pylist() for c in (
                        "conv_id", "rendered", "trained"))):
                    if last != (conv,):
                        if last:
                            yield (*last, turns, seen.hexdigest(), chars, loss.hexdigest(), total)
                        last, turns, seen, chars, loss, total = (conv,), 0, sha256(), 0, sha256(), 0
                    total += len(rendered)
                    for role, text in parse_turns(rendered):
                        turns += 1
                        seen.update(f"{role}\n{text}\n".encode())
                        if trained:
                            chars += len(text)
                            loss.update(text.encode())
            if last:
                yield (*last, turns, seen.hexdigest(), chars, loss.hexdigest(), total)
        return _batches(rows(), schema)

    return (formatted.select("conv_id", "position", "rendered", "trained")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                             "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
