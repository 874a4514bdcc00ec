"""Formatting conversations for training, with typed content parts.

A message holds parts of four kinds.  A visitor writes text as it is and replaces images, audio
and documents by placeholders in order, recording what each refers to and how many tokens it
will take.  The template is::

    <turn role>text<part image 0></turn>

Where a text holds a control string itself, a backslash goes in behind its ``<``, one more than it
has already, so that reading a formatted conversation gives back the very texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens per unit: an image's tiles, a recording's seconds, a document's pages.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 800.0}
PART = "struct<kind: string, text: string, reference: string, units: double>"
_CONTROL = re.compile(r"<(\\*/?(?:turn|part))")
_ESCAPED = re.compile(r"<\\(\\*/?(?:turn|part))")
_TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.S)
_PLACEHOLDER = re.compile(r"<part [a-z]+ \d+>")


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


class PartVisitor:
    """Flattens the parts of one message."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []
        self._written: list[str] = []
        self._texts: list[str] = []  # neighbouring texts, which are escaped as one

    def visit(self, part: dict) -> None:
        visit = getattr(self, f"visit_{part['kind']}", None)
        if visit is None:
            raise ValueError(f"unknown kind of content part: {part['kind']!r}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        self._texts.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        kind = part["kind"]
        units = 1.0 if part["units"] is None else part["units"]
        self._end_texts()
        self._written.append(f"<part {kind} {len(self.attachments)}>")
        self.attachments.append({"kind": kind, "reference": part["reference"], "tokens": ceil(units * TOKENS_PER_UNIT[kind])})

    visit_audio = visit_document = visit_image

    def _end_texts(self) -> None:
        self._written.append(escape("".join(self._texts)))
        self._texts = []

    def content(self) -> str:
        self._end_texts()
        return "".join(self._written)


_FORMATTED = "formatted string, loss_start int, loss_end int, attachments array<struct<kind: string, reference: string, tokens: long>>"


def text_parts(text: Column) -> Column:
    """A message's parts where it has nothing but a text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("units")).cast(PART))


def format_messages(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Each message in the template: conv_id, turn, formatted, loss_start, loss_end, attachments.

    ``messages`` has conv_id, turn, role and parts (an array of ``PART``).  A conversation's text
    is its messages' ``formatted`` in order of turn.  Training loss is taken on ``formatted`` from
    loss_start to loss_end, in characters: the content of messages whose role is ``learn_from``,
    without the marks around it; both are 0 for others.  Attachments are in order of their
    placeholders, with the tokens that each will take.

    Null parts or texts are empty, a null role is an empty one, and a part without units counts
    as one unit.  Repeated rows get a row each, and other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())]))
        for batch in batches:
            formatted, starts, ends, attachments = [], [], [], []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                visitor = PartVisitor()
                for part in parts or []:
                    visitor.visit(part)
                begin, content = f"<turn {quote(role or '', safe='')}>", visitor.content()
                learn = role == learn_from
                formatted.append(f"{begin}{content}</turn>\n")
                starts.append(len(begin) if learn else 0)
                ends.append(len(begin) + len(content) if learn else 0)
                attachments.append(visitor.attachments)
            columns = [batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(attachments, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return messages.select("conv_id", "turn", "role", "parts").mapInArrow(write, f"conv_id long, turn long, {_FORMATTED}")


def read_text(content: str) -> str:
    """The texts of a formatted content, as they were, without its placeholders."""
    return "".join(unescape(piece) for piece in _PLACEHOLDER.split(content))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each conversation that ``format_messages`` wrote.

    Returned per conversation: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    of each turn), loss_chars and loss_sha256 (of the texts that loss is taken on), and
    formatted_chars.  Messages of the same turn are taken in the order of their formatted text.
    Turns are read one by one, so a conversation of any length fits in memory.
    """
    columns = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, turns, loss, sums = None, None, None, [0, 0, 0]
        done: list[tuple] = []
        for batch in batches:
            for conversation, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is None or conversation != here:
                    if turns is not None:
                        done.append((here, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]))
                    here, turns, loss, sums = conversation, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, content in _TURN.findall(text):
                    turns.update(f"{unquote(role)}\n{read_text(content)}\n".encode())
                    sums[0] += 1
                learnt = read_text(text[start:end])
                loss.update(learnt.encode())
                sums[1] += len(learnt)
                sums[2] += len(text)
            yield as_batch(done)
            done = []
        if turns is not None:
            yield as_batch([(here, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2])])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(columns.values())], list(columns))

    together = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return together.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
