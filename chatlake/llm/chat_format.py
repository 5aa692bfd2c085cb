"""Write conversations of typed content parts as marked-up training text.

Every turn becomes one piece of text; a conversation is its pieces in order.
Control strings inside texts are escaped so that they can be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.llm import rolling

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
PARTS = "array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
FORMATTED = "formatted string, loss_start int, loss_end int, attachments array<struct<place: int, kind: string, uri: string, tokens: long>>, attachment_tokens long"
ATTACHMENTS = pa.list_(pa.struct([("place", pa.int32()), ("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more into what looks escaped already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Flattener:
    """Visits the parts of one turn in order and collects its text and attachments."""

    patch, frames, page = 28, 25, 1024
    """Pixels along one token of an image, tokens for a second of sound, tokens for a page."""

    def __init__(self):
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * self.frames))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.page)

    def visit_other(self, part: dict) -> None:
        raise ValueError(f"unknown content part {part['kind']!r}")

    def attach(self, part: dict, tokens: int) -> None:
        """Leave a placeholder in the text; an attachment of unknown size counts as one token."""
        self.text.append(f"<|{part['kind']}|>")
        self.attachments.append({"place": len(self.attachments), "kind": part["kind"], "uri": part["uri"], "tokens": max(1, tokens)})


def text_part(text: str) -> Column:
    """A text column as the parts of a turn."""
    names = T.StructType.fromDDL(f"x {PARTS}")[0].dataType.elementType
    return F.array(F.struct(*((F.lit("text") if f.name == "kind" else F.col(text) if f.name == "text" else F.lit(None)).cast(f.dataType).alias(f.name) for f in names)))


def format_turns(turns: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """The rows of turns with their parts written out as ``formatted``.

    Images, sounds and documents leave a placeholder there and stand in
    ``attachments`` in the same order, with the tokens they expand to.
    ``loss_start`` and ``loss_end`` enclose the characters of ``formatted`` to
    learn from: all that an assistant says, nothing of other roles. A null
    role, list of parts, part or text counts as empty. An input column named
    as an added one is replaced.
    """
    new = T.StructType.fromDDL(FORMATTED)
    kept = [f for f in turns.schema if f.name not in (*new.names, parts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for who, content in zip(batch.column(role).to_pylist(), batch.column(parts).to_pylist(), strict=True):
                flat = Flattener()
                for part in content or ():
                    flat.visit(part)
                head, said = f"{START}{escape(who or '').replace('\n', LINE)}\n", "".join(flat.text)
                rows.append((f"{head}{said}{END}\n", len(head), len(head) + (len(said) if who == "assistant" else 0), flat.attachments, sum(x["tokens"] for x in flat.attachments)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.string(), pa.int32(), pa.int32(), ATTACHMENTS, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True))], [*(f.name for f in kept), *new.names])

    return turns.mapInArrow(run, T.StructType([*kept, *new]))


class Reader:
    """Reads the running text of one conversation back into turns, by its markers alone."""

    def __init__(self):
        self.rest = ""

    def feed(self, text: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn that ends within the text so far."""
        self.rest, lo = self.rest + text if self.rest else text, 0
        while (end := self.rest.find(f"{END}\n", lo)) >= 0:
            line = self.rest.find("\n", lo, end)
            if line < 0 or not self.rest.startswith(START, lo) or self.rest.find(START, lo + 1, end) >= 0:
                raise ValueError("markers out of place")
            yield unescape(self.rest[lo + len(START) : line].replace(LINE, "\n")), unescape(self.rest[line + 1 : end])
            lo = end + len(END) + 1
        self.rest = self.rest[lo:]

    def close(self) -> None:
        if self.rest:
            raise ValueError("the last turn has no end")


def digests(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What each formatted conversation says when it is read back.

    A conversation is its turns in order (equal ones by their text). It is read
    as one running text, of which only the turn at hand is held. Columns: the conversation,
    ``n_turns``, ``turns_sha256`` (of role and text, each with a line break),
    ``loss_chars`` and ``loss_sha256`` (of all text to learn from) and
    ``formatted_chars``.
    """
    schema = T.StructType([T.StructField(conversation, formatted.schema[conversation].dataType), *T.StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader, done = None, Reader(), []
        for batch in (part for whole in batches for part in rolling.by_size(whole, "formatted")):
            for key, piece, lo, hi in zip(*(batch.column(c).to_pylist() for c in (conversation, "formatted", "loss_start", "loss_end")), strict=True):
                if current is None or current[0] != key:
                    reader.close()
                    done += [current] if current else []
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in reader.feed(piece):
                    current[1] += 1
                    for said in (role, text):
                        current[2].update(said.encode())
                        current[2].update(b"\n")
                learned = unescape(piece[lo:hi])
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(piece)
            yield rows(done)
            done = []
        reader.close()
        yield rows([current] if current else [])

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*done, strict=True)] or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], schema.names)

    key_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(formatted.dtypes)[conversation]]
    ordered = formatted.select(conversation, turn, "formatted", "loss_start", "loss_end").repartition(conversation).sortWithinPartitions(conversation, turn, "formatted")
    return ordered.mapInArrow(read, schema)
