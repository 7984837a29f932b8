"""Chat transcripts as training text, checked by reading them back.

Grammar of the rendered text, one segment per turn::

    system     <<SYS>> text <</SYS>>          (no spaces are added)
    user       [INST] text [/INST]
    assistant  text </s>
    any other  <s> role <s> text </s>

A turn is first rendered as it stands and parsed again. If the parser does not give back
the same role and text, because the text holds control strings, those are escaped (a
backslash goes in after their opening bracket, one more where some stand already) and the
turn is rendered again, until it reads back identical.

Segments are rows of their own, so a conversation of any length is never held in one piece.
Joined in order they are its training text. The loss mask of a segment covers the text of
an assistant turn, without the end marker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM, USER, ASSISTANT = "system", "user", "assistant"
BRACKETS = {SYSTEM: ("<<SYS>>", "<</SYS>>"), USER: ("[INST]", "[/INST]")}
CONTROL = re.compile(r"<</?SYS>>|\[/?INST\]|</?s>")
# Control strings with any number of backslashes after the opening bracket.
LOOKALIKE = re.compile(r"(<<|<|\[)(\\*)(/?SYS>>|/?INST\]|/?s>)")
ESCAPED = re.compile(r"(<<|<|\[)\\(\\*)(/?SYS>>|/?INST\]|/?s>)")


def escape(text: str) -> str:
    return LOOKALIKE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of rendered segments; raises ValueError where the grammar is broken."""
    turns, at = [], 0

    def until(*wanted: str) -> tuple[str, str]:
        nonlocal at
        found = CONTROL.search(text, at)
        if not found or found[0] not in wanted:
            raise ValueError(f"expected {' or '.join(wanted)} after character {at}")
        part, at = text[at : found.start()], found.end()
        return unescape(part), found[0]

    while at < len(text):
        for role, (opening, closing) in BRACKETS.items():
            if text.startswith(opening, at):
                at += len(opening)
                turns.append((role, until(closing)[0]))
                break
        else:
            if text.startswith("<s>", at):
                at += 3
                role = until("<s>")[0]
                turns.append((role, until("</s>")[0]))
            else:
                turns.append((ASSISTANT, until("</s>")[0]))
    return turns


def render(role: str | None, text: str | None) -> tuple[str, int, int]:
    """(segment, start and end of its loss mask) for one turn; null counts as empty. No loss: both are 0."""
    role, text = role or "", text or ""
    name, body = role, text
    while True:
        if role == ASSISTANT:
            segment, mask = f"{body}</s>", (0, len(body))
        elif role in BRACKETS:
            segment, mask = body.join(BRACKETS[role]), (0, 0)
        else:
            segment, mask = f"<s>{name}<s>{body}</s>", (0, 0)
        try:
            if parse(segment) == [(role, text)]:
                return segment, *mask
        except ValueError:
            pass
        if (escape(name), escape(body)) == (name, body):
            raise ValueError("a turn without control strings does not read back")
        name, body = escape(name), escape(body)


def format_turns(df: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Replaces role and text by ``segment``, ``mask_start`` and ``mask_end`` (code points within the segment)."""
    added = ("segment", "mask_start", "mask_end")
    others = [c for c in df.columns if c not in (role, text, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [render(r.as_py(), t.as_py()) for r, t in zip(batch.column(len(others)), batch.column(len(others) + 1))]
            columns = [pa.array([t[i] for t in turns], pa.int64() if i else pa.string()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], [*others, *added])

    types = [F.lit(None).cast("long" if i else "string").alias(n) for i, n in enumerate(added)]
    return df.select(*others, role, text).mapInArrow(run, df.select(*others, *types).schema)


class _Conversation:
    """Running digests of one conversation."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, start: int, end: int) -> None:
        for role, text in parse(segment):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        masked = unescape(segment[start:end])
        self.loss.update(masked.encode())
        self.loss_chars += len(masked)
        self.chars += len(segment)

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(segments: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation with digests of what its segments parse to.

    Segments stream through in order and only running digests are kept, whatever a conversation's
    length. Turns with the same number go by their text; rows with a null key form one conversation.
    """
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = ["long", "string", "long", "string", "long"]
    schema = segments.select(key, *[F.lit(None).cast(t).alias(n) for n, t in zip(names[1:], kinds)]).schema
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = (
        segments.select(key, order, "segment", "mask_start", "mask_end")
        .repartition(F.col(key))
        .sortWithinPartitions(key, order, "segment")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *types])], names)

        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            keys = batch.column(0).to_pylist()
            for k, segment, start, end in zip(keys, *(batch.column(i).to_pylist() for i in (2, 3, 4))):
                if state is None or k != current:
                    if state:
                        done.append((current, *state.row()))
                    current, state = k, _Conversation()
                state.add(segment, start, end)
            if done:
                yield table(done)
        if state:
            yield table([(current, *state.row())])

    return ordered.mapInArrow(run, schema)
