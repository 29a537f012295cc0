"""Chat formatting: records of different layouts to canonical turns, and turns to training text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>\n"
#: Names that other layouts give to the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields of a type; ``[]`` marks the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path.lower()]


def fingerprint(paths: list[str]) -> str:
    """A hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def _said(role: str | Column, text: str | Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(role.alias("role"), (F.col(text) if isinstance(text, str) else text).alias("text"))


def _from_list(column: str, role: str, text: str) -> Callable[[], Column]:
    def canonical(name: Column) -> Column:
        for other, own in ROLES.items():
            name = F.when(name == other, own).otherwise(name)
        return name

    return lambda: F.transform(column, lambda m: _said(canonical(m[role]), m[text]))


@dataclass(frozen=True)
class Layout:
    """How records with these field paths become turns."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]

    @property
    def fingerprint(self) -> str:
        return fingerprint(list(self.paths))


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), _from_list("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _from_list("conversations", "from", "value")),
    Layout(
        ("instruction", "input", "output"),
        lambda: F.array(_said("user", F.concat_ws("\n\n", "instruction", "input")), _said("assistant", "output")),
    ),
    Layout(("instruction", "output"), lambda: F.array(_said("user", "instruction"), _said("assistant", "output"))),
    Layout(("prompt", "completion"), lambda: F.array(_said("user", "prompt"), _said("assistant", "completion"))),
    Layout(("prompt", "response"), lambda: F.array(_said("user", "prompt"), _said("assistant", "response"))),
    Layout(("question", "answer"), lambda: F.array(_said("user", "question"), _said("assistant", "answer"))),
)
#: Tables with a row per turn.
ROWS = Layout(("role", "text", "turn"), lambda: _said(F.col("role"), "text"))


def canonical_turns(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turn conversations of any known layout into ``<id_col>`` and ``turns`` (role, text).

    The layout is looked up by the hash of the field paths. In a table with a row per turn
    (``turn``, ``role``, ``text``) the rows of an id are put in the order of ``turn`` (nulls first,
    then by role and text), repeated rows included: a conversation is one training example and has
    to fit one row. In other tables each row is a conversation, and layouts may be mixed: a row has
    the fields that are not null in it. Fields that belong to no layout are ignored. Where the fields of a row belong to
    several layouts, the first one of :data:`LAYOUTS` that is complete counts. A text in a field ``system`` becomes
    the first turn. A row of no known layout has null turns.
    """
    present = set(field_paths(records.schema))
    if fingerprint([p for p in ROWS.paths if p in present]) == ROWS.fingerprint:
        rows = records.select(F.col(id_col).alias("id"), F.struct("turn", *(F.col(c).cast("string").alias(c) for c in ("role", "text"))).alias("t"))
        ordered = F.sort_array(F.collect_list("t"))
        return rows.groupBy("id").agg(F.transform(ordered, lambda t: _said(t["role"], t["text"])).alias("turns")).withColumnRenamed("id", id_col)
    usable = [x for x in LAYOUTS if present.issuperset(x.paths)]
    paths = sorted({p for x in usable for p in x.paths})
    filled = [F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in paths]
    seen = F.sha2(F.array_join(F.array_compact(F.array(F.lit(None).cast("string"), *filled)), "\n"), 256)
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(usable):
        complete = reduce(and_, [F.col(p.split("[]")[0]).isNotNull() for p in layout.paths])
        turns = F.when(complete, layout.turns().cast(TURNS)).otherwise(turns)
    for layout in usable:
        turns = F.when(F.col("layout") == layout.fingerprint, layout.turns().cast(TURNS)).otherwise(turns)
    if dict(records.dtypes).get("system") == "string":
        turns = F.when(F.col("system").isNotNull(), F.concat(F.array(_said("system", "system")).cast(TURNS), turns)).otherwise(turns)
    return records.withColumn("layout", seen).select(F.col(id_col), turns.cast(TURNS).alias("turns"))


def escaped(text: Column) -> Column:
    """A text in which ``<|`` cannot occur: one backslash more between the two, however many there are."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_format(conversations: DataFrame, id_col: str = "conv_id", learned: str = "assistant") -> DataFrame:
    """Write turns as training text with marks around each, and say which parts are learned.

    Takes the result of :func:`canonical_turns`. Returns ``<id_col>``, ``formatted`` and
    ``segments``: the same text in pieces, each with ``loss``, true for the texts of the role
    ``learned`` and nothing else. Marks spelled out in a text are escaped, and role names are
    URL-encoded, so :func:`read_turns` gives back exactly what went in. Null texts and roles count
    as empty; null turns give an empty text.
    """

    def pieces(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        piece = lambda what, loss: F.struct(what.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")), F.lit(False)),
            piece(escaped(text), role == learned),
            piece(F.lit(END), F.lit(False)),
        )

    turns = F.coalesce("turns", F.array().cast(TURNS))
    segments = conversations.select(id_col, F.flatten(F.transform(turns, pieces)).alias("segments"))
    return segments.select(id_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        text = F.substring(part, line + 1, F.length(part) - line - len(END))
        return F.struct(F.url_decode(F.substring(part, F.lit(1), line - 1)).alias("role"), unescaped(text).alias("text"))

    return F.transform(parts, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
