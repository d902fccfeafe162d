"""Chat formatting with typed content parts.

A message holds parts: text, image, audio or document.  A visitor flattens them
in order into one text, with a numbered placeholder for each attachment, and
records what each placeholder refers to and how many tokens it will expand to.

The template opens a turn with ``### Role: `` and closes it with `` </turn>``.
These strings, the start of a placeholder and the backslash are escaped inside
texts by a backslash, so a conversation can be read back exactly.  The loss mask
covers what the assistant says.

Null texts count as empty.  Turns are ordered by number, then by role and text,
so equal numbers have a fixed order; repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE, PLACEHOLDER = "### ", ": ", " </turn>\n", "<|"
_SPECIAL = re.compile(r"\\|###|</turn>|<\|")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_SPECIAL = re.compile(r"[\\:]")
_END_OF_ROLE = re.compile(r"(?:[^\\:]|\\.)*", re.DOTALL)
TRAINED_ROLE = "assistant"
PATCH, SOUND_SECONDS, PAGE_TOKENS = 14, 0.04, 800


def escape(text: str) -> str:
    """``text`` with a backslash before every string that has a meaning in the template."""
    return _SPECIAL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Flattened:
    """One message as text, with the attachments its placeholders refer to."""

    text: str = ""
    attachments: list[dict] = field(default_factory=list)


class PartVisitor:
    """Turns parts into text; one method per type of part, chosen by its ``type``."""

    def __init__(self, first: int = 1):
        self.number, self.out = first, Flattened()

    def visit(self, part: dict) -> None:
        method = getattr(self, f"visit_{part.get('type') or 'text'}", None)
        if method is None:
            raise ValueError(f"unknown type of content part: {part.get('type')!r}")
        method(part)

    def visit_text(self, part: dict) -> None:
        self.out.text += escape(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        self.attach("image", part, math.ceil((part.get("width") or 0) / PATCH) * math.ceil((part.get("height") or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part.get("seconds") or 0) / SOUND_SECONDS))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, PAGE_TOKENS * (part.get("pages") or 0))

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.out.text += f"{PLACEHOLDER}{kind}:{self.number}|>"
        self.out.attachments.append({"number": self.number, "kind": kind, "uri": part.get("uri"), "tokens": max(1, tokens)})
        self.number += 1


def flatten(parts: list[dict] | None, first: int = 1) -> Flattened:
    """All parts of a message in order; ``first`` numbers its first attachment."""
    visitor = PartVisitor(first)
    for part in parts or []:
        visitor.visit(part)
    return visitor.out


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """A turn as text, with the range of characters that the loss covers."""
    flat = flatten(parts)
    head = OPEN + _ROLE_SPECIAL.sub(lambda m: "\\" + m[0], role or "") + BETWEEN
    end = len(head) + len(flat.text)
    return {"formatted": head + flat.text + CLOSE, "loss_start": len(head) if role == TRAINED_ROLE else end,
            "loss_end": end, "attachments": flat.attachments}


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if not (formatted.startswith(OPEN) and formatted.endswith(CLOSE)):
        raise ValueError("not a formatted turn")
    role = _END_OF_ROLE.match(formatted, len(OPEN))[0]
    return unescape(role), unescape(formatted[len(OPEN) + len(role) + len(BETWEEN):-len(CLOSE)])


PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN = ("formatted string, loss_start int, loss_end int, "
        "attachments array<struct<number: int, kind: string, uri: string, tokens: long>>")
_TURN = pa.struct([("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()), (
    "attachments", pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("uri", pa.string()),
                                       ("tokens", pa.int64())])))])


def text_parts(text: str = "text") -> F.Column:
    """A plain text column as a message with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text")))


def format_turns(turns: DataFrame, parts: str = "parts") -> DataFrame:
    """Format each row of (conv_id, turn, role, parts) on its own; the conversation is their text in order."""

    def form(roles: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array([format_turn(r, p) for r, p in zip(roles.to_pylist(), contents.to_pylist())], _TURN)

    formed = turns.select("conv_id", "turn", F.arrow_udf(form, TURN)("role", parts).alias("t"))
    return formed.select("conv_id", "turn", "t.*")


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, from its formatted turns and loss mask alone.

    Turns stream through in order, so a conversation of any length needs no more memory than a turn.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        current, done = None, []

        def close() -> None:
            if current:
                conv_id, n, turns, chars, loss, size = current
                done.append(dict(zip(names, (conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), size))))

        kinds = pa.schema([(n, pa.string() if n.endswith("256") else pa.int64()) for n in names])
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]
            for conv_id, text, start, end in zip(*columns):
                if current is None or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                learned = unescape(text[start:end])
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                current[3] += len(learned)
                current[4].update(learned.encode("utf-8", "surrogatepass"))
                current[5] += len(text)
            yield pa.RecordBatch.from_pylist(done, kinds)
            done.clear()
        close()
        yield pa.RecordBatch.from_pylist(done, kinds)

    return (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").drop("turn").mapInArrow(read, DIGESTS))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) and return what can be read back, one row per conversation."""
    return read_back(format_turns(conversations.withColumn("parts", text_parts())))
