"""Chat formatting: conversations as marked-up text with a loss mask.

A template, given as data, says how turns are marked, which roles are trained on
and which role may follow which. A state machine over the roles checks the order.
Control strings inside texts are escaped, so nothing a speaker writes can open or
close a turn, and ``read_back`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import map_batches

_CONTROL = re.compile(r"[\\<>]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_PLAIN = r"((?:[^\\<>]++|\\.)*+)"  # gives nothing back, so a long text needs no memory to match


@dataclass(frozen=True)
class Template:
    """``follows`` lists the roles that each role may come after; "" is the start.

    Marks are told from text by their unescaped angle brackets: a closing mark must have some.
    """

    open: str = "<turn {role}>"
    close: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)}
    )

    def turn(self) -> re.Pattern:
        """Matches one formatted turn; its groups are the escaped role and text."""
        opened = map(re.escape, self.open.split("{role}"))
        return re.compile(_PLAIN.join(opened) + _PLAIN + re.escape(self.close), re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments (conv_id, turn_no, text, loss, in_order) of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    go by ``turn``, nulls first, ties by role and text, repeated rows kept. A null
    role or text counts as empty. Each turn gives three segments: its opening
    mark, its text and its closing mark; ``loss`` holds for the texts of trained
    roles. ``in_order`` is false where a role may not follow the one before it.
    A conversation's segments lie together and in order in one partition. They
    are streamed, so a very long conversation takes no more memory than a batch.
    """

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        conv, before, number = object(), "", 0
        for b in batches:
            out = {k: [] for k in ("conv_id", "turn_no", "text", "loss", "in_order")}
            for c, role, text in zip(b["conv_id"], b["role"], b["text"], strict=True):
                if c != conv:
                    conv, before, number = c, "", 0
                fits = before in template.follows.get(role, ())
                parts = (template.open.format(role=escape(role)), escape(text), template.close)
                for part, loss in zip(parts, (False, role in template.trained, False), strict=True):
                    for k, v in zip(out, (c, number, part, loss, fits), strict=True):
                        out[k].append(v)
                before, number = role, number + 1
            yield out

    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(ordered, run, "conv_id bigint, turn_no int, text string, loss boolean, in_order boolean")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, read from the formatted text alone.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (of the unescaped text under the loss
    mask), formatted_chars and in_order. ``segments`` comes straight from
    ``format_conversations``. A turn that can't be read raises an error.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order")

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        now, conv = None, object()
        for b in batches:
            done = []
            for c, part, loss, fits in zip(b["conv_id"], b["text"], b["loss"], b["in_order"], strict=True):
                if c != conv:
                    done += [now] if now else []
                    conv, now = c, _Reader(c, template)
                now.take(part, loss, fits)
            if done:
                yield dict(zip(names, map(list, zip(*[d.row() for d in done], strict=True)), strict=True))
        if now:
            yield {k: [v] for k, v in zip(names, now.row(), strict=True)}

    return map_batches(
        segments, run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, in_order boolean",
    )


class _Reader:
    """What has been read of one conversation; holds one turn's text at a time."""

    def __init__(self, conv: int | None, template: Template):
        self.close, self.turn = template.close, template.turn()
        self.conv, self.turns, self.chars, self.formatted, self.fits = conv, 0, 0, 0, True
        self.all, self.loss, self.open = hashlib.sha256(), hashlib.sha256(), []

    def take(self, part: str, loss: bool, fits: bool) -> None:
        self.formatted += len(part)
        self.fits &= fits
        if loss:
            text = unescape(part)
            self.chars += len(text)
            self.loss.update(text.encode())
        self.open.append(part)
        if part.endswith(self.close):
            role, text = map(unescape, self.turn.fullmatch("".join(self.open)).groups())
            self.all.update(f"{role}\n{text}\n".encode())
            self.turns, self.open = self.turns + 1, []

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.chars, self.loss.hexdigest(), self.formatted, self.fits
