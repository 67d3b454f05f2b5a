"""Conversations mended at the least cost until their turns alternate as they should.

After at most one system turn, user and assistant take turns, and an assistant has the
last word. The cheapest edits come from aligning a conversation's roles with each
length of that pattern (Wagner and Fischer). All lengths end alike, so one table serves
them all: its cell for turn i and length r is the cost to turn the rest from i on into the last r
roles. A quick repair gives a first cost to beat, and cells that would take more edits than that
are left out (Ukkonen's band). The edits read back from the table make a string, and among
equally cheap ones the first in ASCII order counts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import map_batches

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
FINE, CUT, GONE = "-", "t", "d"  # a turn that may stay, one that is cut off, one that has to go
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40


class _Table:
    """Costs of aligning a conversation with every length of the pattern.

    Row i holds lengths around the number of turns that may still stay: ``down`` fewer, ``up`` more.
    """

    def __init__(self, initials: str, faults: str):
        self.initials, self.faults, self.n = initials, faults, len(initials)
        cut, stay = faults.count(CUT), self.n - faults.count(GONE)
        spare = min(self._quick_repair(), DELETE * stay - TRUNCATED * cut)
        self.down, self.up = min(cut, spare) + max(0, spare - cut) // DELETE, spare // INSERT
        self.ramp = np.arange(self.down + self.up + 1)
        self.ahead = [0] * (self.n + 1)
        for i in reversed(range(self.n)):
            self.ahead[i] = self.ahead[i + 1] + (faults[i] != GONE)
        self.block = math.isqrt(self.n) + 1

    def _quick_repair(self) -> int:
        """What it costs, beyond faults, to insert each missing turn and to rerole each foreign one."""
        cost, due = 0, "u"
        for role, fault in zip(self.initials, self.faults, strict=True):
            if fault == GONE:
                continue
            cost += INSERT * (role != due)
            if role == due or role not in ROLES:
                due = "a" if due == "u" else "u"
        return cost + INSERT * (due == "a")

    def lengths(self, i: int) -> np.ndarray:
        return self.ramp + (self.ahead[i] - self.down)

    def last(self) -> np.ndarray:
        lengths = self.lengths(self.n)
        return np.where(lengths < 0, _NEVER, INSERT * lengths)

    def deleted(self, i: int, below: np.ndarray) -> np.ndarray:
        """Costs if turn i is deleted, from the row below."""
        return DELETE + (below if self.faults[i] == GONE else np.append(below[1:], _NEVER))

    def matched(self, i: int, below: np.ndarray, roles: str = "ua") -> np.ndarray:
        """Costs if turn i takes the first of the last r roles, which must be one of ``roles``; kept if it has that role."""
        lengths = self.lengths(i)
        cost = np.where(lengths % 2 == 0, *[REROLE * (self.initials[i] != r) if r in roles else _NEVER for r in "ua"])
        return np.where((lengths > 0) & (self.faults[i] != GONE), cost + TRUNCATED * (self.faults[i] == CUT) + below, _NEVER)

    def above(self, i: int, below: np.ndarray) -> np.ndarray:
        """Row i from row i + 1."""
        cost = np.minimum(self.deleted(i, below), self.matched(i, below))
        return np.minimum.accumulate(cost - INSERT * self.ramp) + INSERT * self.ramp

    def after_system(self, i: int, below: np.ndarray) -> tuple[int, np.ndarray]:
        """The cost if turn i stays as the system turn, and where in the row below it goes on."""
        if self.initials[i] != "s" or self.faults[i] == GONE:
            return _NEVER, np.zeros(len(below), bool)
        lengths = self.lengths(i + 1)
        rest = np.where((lengths >= 2) & (lengths % 2 == 0), below, _NEVER)
        return int(rest.min()) + TRUNCATED * (self.faults[i] == CUT), rest == rest.min()


@lru_cache(1 << 12)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The least cost and the edits K(eep), R(erole), D(elete) and I(nsert) that mend a conversation.

    ``initials`` has the first letter of each turn's role, ``faults`` one of FINE, CUT and
    GONE for each. Memory grows with the square root of the turns times the band, as rows are
    kept at intervals and worked out again when the edits are read back.
    """
    t = _Table(initials, faults)
    row, saved, system = t.last(), {}, [_NEVER] * (t.n + 1)  # system: costs while the system turn is still to come
    for i in reversed(range(t.n)):
        if (i + 1) % t.block == 0 or i + 1 == t.n:
            saved[i + 1] = row
        system[i] = min(DELETE + system[i + 1], t.after_system(i, row)[0])
        row = t.above(i, row)
    start = np.where(t.lengths(0) % 2 == 0, row, _NEVER)
    cost = min(int(start.min()), system[0])
    # All the cheapest alignments are followed at once, by the places in the row that they pass through.
    here, waiting, edits, rows = start == cost, system[0] == cost, [], {0: row}
    i = 0
    while True:
        if i < t.n and i + 1 not in rows:
            at = min(k for k in saved if k > i)
            rows = {i: rows[i], at: saved[at]}
            for k in range(at - 1, i, -1):
                rows[k] = t.above(k, rows[k + 1])
        row = rows[i]
        if i < t.n:
            below = rows[i + 1]
            gone = here & (row == t.deleted(i, below))
            wait = waiting and system[i] == DELETE + system[i + 1]
            if gone.any() or wait:
                here = gone if t.faults[i] == GONE else np.append(False, gone[:-1])
                waiting, i = wait, i + 1
                edits.append("D")
                continue
        grown = here[1:] & (row[1:] == INSERT + row[:-1]) & (t.lengths(i)[1:] > 0)
        if grown.any():
            here, waiting = np.append(grown, False), False
            edits.append("I")
            continue
        if i == t.n:
            return cost, "".join(edits)
        kept = here & (row == t.matched(i, below, t.initials[i]))
        system_cost, after = t.after_system(i, below)
        if waiting and system[i] == system_cost:
            here, edit = kept | after, "K"
        elif kept.any():
            here, edit = kept, "K"
        else:
            here, edit = here & (row == t.matched(i, below)), "R"
        waiting, i = False, i + 1
        edits.append(edit)


class _Audit:
    """What is wrong with one conversation; remembers a hash of every turn but no text."""

    def __init__(self, conv: int | None):
        self.conv, self.turns, self.first, self.before = conv, 0, None, None
        self.initials, self.faults, self.seen, self.counts = [], [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}

    def take(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.before:
            self.first, self.before, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if said in self.seen else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        self.seen.add(said)
        self.initials.append(role[:1] or " ")
        self.faults.append(CUT if fault == "truncated" else GONE if fault else FINE)

    def row(self) -> tuple:
        initials = "".join(self.initials)
        gaps = self.before - self.first + 1 - self.turns if self.turns else 0
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:], strict=False)))
        return self.conv, gaps, *self.counts.values(), illegal, *cheapest_edits(initials, "".join(self.faults))


AUDIT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    order = [F.col("conv_id"), *[F.col(c).asc_nulls_last() for c in first], F.col("turn"), F.col("role"), F.col("text")]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("bigint"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns go by
    ``turn``, nulls first, ties by role and text; a null role or text counts as a space.
    A turn is blank without a visible character, else a duplicate if its role and text came before,
    else truncated if it doesn't end in ``.``, ``!`` or ``?``. gaps counts the
    turn numbers missing between the first and the last; illegal counts neighbours whose roles can't
    follow each other. A null conv_id is a conversation too. One task streams a conversation and
    keeps 16 bytes and some flags of each turn.
    """
    names = [f.split()[0] for f in AUDIT.split(", ")]

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        now = None
        for b in batches:
            done = []
            for conv, turn, role, text in zip(b["conv_id"], b["turn"], b["role"], b["text"], strict=True):
                if now is None or now.conv != conv:
                    done += [now.row()] if now else []
                    now = _Audit(conv)
                now.take(turn, role, text)
            if done:
                yield dict(zip(names, map(list, zip(*done, strict=True)), strict=True))
        if now:
            yield {k: [v] for k, v in zip(names, now.row(), strict=True)}

    return map_batches(_ordered(_turns(turns)), run, AUDIT)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended turns (conv_id, turn_no, role, text), by the edits that ``audit_conversations`` found.

    Inserted turns have an empty text. A conversation's turns lie together and in order
    in one partition; they are streamed.
    """
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    none = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "bigint"), ("role", "string"), ("text", "string"))]
    rows = rows.union(audits.select("conv_id", *none, "audit"))

    def run(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        conv, edits, at, place, system = None, "", 0, 0, 0
        for b in batches:
            out = {k: [] for k in ("conv_id", "turn_no", "role", "text")}

            def emit(role: str | None, text: str) -> None:
                nonlocal place
                due = "user" if (place - system) % 2 == 0 else "assistant"
                for k, v in zip(out, (conv, place, role or due, text), strict=True):
                    out[k].append(v)
                place += 1

            def insert() -> None:
                nonlocal at
                while edits[at : at + 1] == "I":
                    emit(None, "")
                    at += 1

            for c, role, text, audit in zip(b["conv_id"], b["role"], b["text"], b["audit"], strict=True):
                if audit is not None:
                    conv, edits, at, place = c, audit, 0, 0
                    system = (len(edits) - edits.count("D")) % 2  # only with a system turn is the length odd
                else:
                    if edits[at] != "D":
                        emit(role if edits[at] == "K" else None, text)
                    at += 1
                insert()
            yield out

    return map_batches(_ordered(rows, "audit"), run, "conv_id bigint, turn_no bigint, role string, text string")
