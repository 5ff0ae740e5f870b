"""Chat turns of typed content parts as one training string, and back.

A visitor turns each part into text: text parts are escaped, and image, audio
and document parts become placeholders, whose references are recorded in order
together with the number of tokens that each stands for. Turns are wrapped in
control strings. Inside texts these are escaped by a backslash after their first
character, so the string reads back exactly and no text can end a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

OPEN, CLOSE = "<s>", "</s>"
LINE = "<br>"  # a line feed within a role
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
# Also instruction marks of other templates, so that texts cannot fake those either.
CONTROL = (OPEN, CLOSE, LINE, *PLACEHOLDERS.values(), "[INST]", "[/INST]")
_CONTROL = re.compile("|".join(f"({re.escape(c[0])})(\\\\*)({re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(f"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}", re.DOTALL)

PART_TYPE = "struct<kind: string, text: string, reference: string, amount: double>"
FORMATTED_TYPE = (
    "formatted string, loss_spans array<struct<start: int, stop: int>>, "
    "attachments array<struct<kind: string, reference: string, position: int, tokens: int>>, extra_tokens bigint"
)


def _changed(text: str, backslashes: int) -> str:
    def swap(match: re.Match) -> str:
        first, slashes, rest = (g for g in match.groups() if g is not None)
        return first + "\\" * max(0, len(slashes) + backslashes) + rest

    return _CONTROL.sub(swap, text)


def escaped(text: str) -> str:
    return _changed(text, 1)


def unescaped(text: str) -> str:
    return _changed(text, -1)


@dataclass
class PartVisitor:
    """Flattens content parts in order. ``amount`` of a part: image megapixels, audio seconds, document pages."""

    tokens_per_megapixel: float = 576.0
    tokens_per_second: float = 25.0
    tokens_per_page: float = 800.0
    text: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        """Add one part. A null part, or one of an unknown kind, counts as text."""
        part = part or {}
        {"image": self.image, "audio": self.audio, "document": self.document}.get(part.get("kind"), self.words)(part)

    def words(self, part: dict) -> None:
        self.raw(escaped(part.get("text") or ""))

    def image(self, part: dict) -> None:
        self.attach(part, self.tokens_per_megapixel)

    def audio(self, part: dict) -> None:
        self.attach(part, self.tokens_per_second)

    def document(self, part: dict) -> None:
        self.attach(part, self.tokens_per_page)

    def attach(self, part: dict, rate: float) -> None:
        tokens = max(1, ceil((part.get("amount") or 0) * rate))
        kind = part["kind"]
        self.attachments.append({"kind": kind, "reference": part.get("reference"), "position": self.length, "tokens": tokens})
        self.raw(PLACEHOLDERS[kind])

    def raw(self, text: str) -> None:
        self.text.append(text)
        self.length += len(text)


def format_turns(turns: list[dict], learn: str = "assistant") -> dict:
    """One conversation of ``{role, parts}`` turns; loss spans cover the content of turns whose role is ``learn``."""
    visitor, spans = PartVisitor(), []
    for turn in turns:
        role = turn["role"] or ""
        visitor.raw(OPEN + escaped(role).replace("\n", LINE) + "\n")
        start = visitor.length
        for part in turn["parts"] or []:
            visitor.visit(part)
        if role == learn:
            spans.append({"start": start, "stop": visitor.length})
        visitor.raw(CLOSE)
    extra = sum(a["tokens"] for a in visitor.attachments)
    return {"formatted": "".join(visitor.text), "loss_spans": spans, "attachments": visitor.attachments, "extra_tokens": extra}


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a formatted string; attachments stay in the text as placeholders."""
    for match in _TURN.finditer(formatted):
        yield unescaped(match[1].replace(LINE, "\n")), unescaped(match[2])


def _rows(compute: Callable[[dict], dict], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = [compute(row) for row in batch.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def text_turns(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column in the form of turns with content parts."""
    null = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), null.alias("reference"), null.alias("amount"))
    return turns.withColumn("parts", F.array(part.cast(PART_TYPE))).drop("text")


def format_conversations(turns: DataFrame, *, id_column: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """(id, formatted, loss_spans, attachments, extra_tokens) per conversation.

    ``turns`` has columns id, turn, role and parts (an array of typed parts); turns
    are ordered by ``turn``, then role and parts, so ties and repeated rows have a
    fixed place. A null role is an empty role and null content is empty content.
    """
    ordered = turns.groupBy(F.col(id_column).alias("id")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))), lambda t: F.struct(t["role"], t["parts"])
        ).alias("turns")
    )
    id_type = ordered.schema["id"].dataType
    schema = f"id {id_type.simpleString()}, {FORMATTED_TYPE}"
    arrow = pa.schema(
        [
            ("id", to_arrow_type(id_type)),
            ("formatted", pa.string()),
            ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
            (
                "attachments",
                pa.list_(
                    pa.struct(
                        [("kind", pa.string()), ("reference", pa.string()), ("position", pa.int32()), ("tokens", pa.int32())]
                    )
                ),
            ),
            ("extra_tokens", pa.int64()),
        ]
    )
    compute = _rows(lambda row: {"id": row["id"], **format_turns(row["turns"], learn)}, arrow)
    return ordered.mapInArrow(compute, schema).withColumnRenamed("id", id_column)


def conversation_digest(formatted: DataFrame, *, id_column: str = "conv_id") -> DataFrame:
    """What the formatted strings say, read back from them.

    (id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the first
    digest covers role, line feed, text, line feed of each turn, the second the
    unescaped text under the loss spans.
    """

    def compute(row: dict) -> dict:
        text = row["formatted"]
        turns = list(read_turns(text))
        learned = "".join(unescaped(text[s["start"] : s["stop"]]) for s in row["loss_spans"])
        return {
            "id": row["id"],
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            "loss_chars": len(learned),
            "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
            "formatted_chars": len(text),
        }

    rows = formatted.select(F.col(id_column).alias("id"), "formatted", "loss_spans")
    id_type = rows.schema["id"].dataType
    arrow = pa.schema(
        [("id", to_arrow_type(id_type)), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    schema = f"id {id_type.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return rows.mapInArrow(_rows(compute, arrow), schema).withColumnRenamed("id", id_column)
