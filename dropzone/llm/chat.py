"""Chat transcripts as training text: checked turn order, marked turns, and a loss mask.

A template declares the marks around each role's text, which roles may follow
which, and whose text is trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.session import ship_package


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    ``open`` starts a turn and is followed by its role and ``role_end``;
    ``close`` ends it.  ``escape`` precedes each control string that a text
    holds, and each ``escape`` itself, so texts can be read back exactly.
    ``follows`` is the state machine: the roles that may come after each role,
    "" standing for the start.
    """

    open: str = "<|turn|>"
    role_end: str = "<|text|>"
    close: str = "</s>"
    escape: str = "\\"
    controls: tuple[str, ...] = ("[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def pattern(self) -> re.Pattern:
        strings = {self.open, self.role_end, self.close, self.escape, *self.controls}
        return re.compile("|".join(map(re.escape, sorted(strings, key=len, reverse=True))))


def escape_text(text: str, template: ChatTemplate) -> str:
    """Put the escape into each control string, after its first character, and double each escape."""
    e = template.escape
    return template.pattern().sub(lambda m: e + e if m[0] == e else m[0][0] + e + m[0][1:], text)


def unescape_text(text: str, template: ChatTemplate) -> str:
    e = re.escape(template.escape)
    return re.sub(f"{e}({e})?", lambda m: m[1] or "", text)


SEGMENTS = "conv_id long, turn_no long, part int, segment string, loss boolean, valid boolean"


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Text segments of all conversations, which joined in order give the formatted text.

    ``conversations`` needs conv_id, turn, role and text.  Each turn gives
    three segments: its opening marks with the role (``part`` 0), its escaped
    text (1), and its closing mark (2).  ``turn_no`` counts a conversation's
    rows from 0.  ``loss`` is true for text of trained roles and for the mark
    that ends it.  ``valid`` is false from the first turn on whose role may not
    follow the one before; no turn is left out.

    Rows are in order of turn; rows that share one are all kept, by role and
    text.  Null roles and texts are written as empty, null turns come first,
    and rows without a conv_id form one conversation.  Partitions hold whole
    conversations in order.  A turn at a time is in memory, so one very long
    conversation is no burden.
    """
    ship_package(conversations.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("part", pa.int32()), ("segment", pa.string()), ("loss", pa.bool_()), ("valid", pa.bool_())])
        current, turn_no, state, valid = object(), 0, "", True
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, turn_no, state, valid = conv_id, 0, "", True
                valid = valid and role in template.follows.get(state, ())
                trained = role in template.trained
                opening = template.open + escape_text(role, template) + template.role_end
                out += [
                    (conv_id, turn_no, 0, opening, False, valid),
                    (conv_id, turn_no, 1, escape_text(text, template), trained, valid),
                    (conv_id, turn_no, 2, template.close, trained, valid),
                ]
                turn_no, state = turn_no + 1, role
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    rows = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENTS)


def read_turns(segments: DataFrame, summarise, schema: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back, one at a time.

    ``segments`` are those of ``format_chats``, still in its order.
    ``summarise()`` gives an object for each conversation.  Its
    ``turn(role, text, formatted, loss)`` gets each turn, unescaped, with the
    formatted text that held it and the text under the loss mask; its
    ``row()`` gives the values that follow conv_id in ``schema``.
    """

    names, kinds = zip(*(c.split() for c in schema.split(",")))
    types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[k] for k in kinds]

    def parse(formatted: str) -> tuple[str, str]:
        role, text = formatted[len(template.open) :].split(template.role_end, 1)
        return unescape_text(role, template), unescape_text(text[: -len(template.close)], template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, parts, masked = object(), None, [], ""

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for segments_in in batches:
            out = []
            for conv_id, part, segment, loss in zip(*(segments_in.column(c).to_pylist() for c in ("conv_id", "part", "segment", "loss"))):
                if conv_id != current:
                    if summary:
                        out.append((current, *summary.row()))
                    current, summary = conv_id, summarise()
                parts = [segment] if part == 0 else [*parts, segment]
                masked = segment if part == 1 and loss else "" if part < 2 else masked
                if part == 2:
                    formatted = "".join(parts)
                    summary.turn(*parse(formatted), formatted, unescape_text(masked, template))
            if out:
                yield batch(out)
        if summary:
            yield batch([(current, *summary.row())])

    return segments.mapInArrow(run, schema)
