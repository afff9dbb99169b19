"""Format conversations as training text, with a loss flag for every piece of it.

A declarative template says how turns are marked, which roles are learned, and which role may
follow which.  A finite-state machine over the roles checks the order of turns; its state is the
role of the turn before.  Control strings within texts are escaped so that they can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """``opening`` + role + ``after_role`` + text + ``closing`` is a turn."""

    opening: str = "<|"
    after_role: str = "|>\n"
    closing: str = "</s>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self) -> list[str]:
        return [self.opening, self.after_role.strip(), self.closing.strip()]


def escape(text: Column, template: Template) -> Column:
    """Break up each control string with a backslash after its first character; backslashes are doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.controls():
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Pieces of formatted text in order: conv_id, position (of the turn), piece, text, learned, in_order.

    ``turns`` holds conv_id, turn, role and text; null roles and texts count as empty.  Turns are
    ordered by ``turn`` (null last), ties by role and text.  ``in_order`` is false for a turn
    whose role may not follow the one before; it is formatted all the same.  A turn has three
    pieces, of which only the text of a learned role is marked ``learned``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    role, before = F.coalesce("role", F.lit("")), F.coalesce(F.lag(F.coalesce("role", F.lit("?"))).over(order), F.lit(START))
    allowed = [F.concat(F.lit(a), F.lit("\n"), F.lit(b)) for a, after in template.follows.items() for b in after]

    def piece(number: int, text: Column, learned: Column) -> Column:
        return F.struct(F.lit(number).alias("piece"), text.alias("text"), learned.alias("learned"))

    marked = turns.select("conv_id", F.row_number().over(order).alias("position"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                          F.concat(before, F.lit("\n"), role).isin(*allowed).alias("in_order"))
    pieces = F.array(
        piece(0, F.concat(F.lit(template.opening), escape(F.col("role"), template), F.lit(template.after_role)), F.lit(False)),
        piece(1, escape(F.col("text"), template), F.col("role").isin(*template.learned)),
        piece(2, F.lit(template.closing), F.lit(False)))
    return marked.select("conv_id", "position", "in_order", F.explode(pieces).alias("p")).select("conv_id", "position", "p.*", "in_order")


class _Digest:
    """What is read back of one conversation, piece by piece."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.chars, self.loss_chars, self.in_order = conv_id, 0, 0, 0, True
        self.all, self.loss, self.open = hashlib.sha256(), hashlib.sha256(), ""

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.in_order)


def _read_back(template: Template):
    turn = re.compile(re.escape(template.opening) + "(.*?)" + re.escape(template.after_role) + "(.*?)" + re.escape(template.closing), re.S)

    def restore(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Digest | None = None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        for batch in batches:
            done = []
            for conv, text, learned, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "learned", "in_order")), strict=True):
                if now is None or now.conv_id != conv:
                    if now is not None:
                        done.append(now.row())
                    now = _Digest(conv)
                now.chars += len(text)
                now.in_order &= in_order
                if learned:
                    now.loss_chars += len(plain := restore(text))
                    now.loss.update(plain.encode())
                now.open += text
                if found := turn.fullmatch(now.open):
                    now.turns += 1
                    now.all.update(f"{restore(found[1])}\n{restore(found[2])}\n".encode())
                    now.open = ""
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True) if done else [[]] * 7, kinds, strict=True)], names)
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(now.row(), kinds, strict=True)], names)
    return read


def read_back(pieces: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted text and say what it holds, one row for each conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (all text under the loss mask, unescaped), formatted_chars and
    in_order (whether all turns are).  Conversations are read as streams, one turn at a time.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "position", "piece").mapInArrow(_read_back(template), schema))
