"""Conversation repair against all repairs of short conversations. All turns are made up for the tests."""

import hashlib
import random
import re

from driftwatch.llm import queries, repair

TURNS = "conv_id bigint, turn int, role string, text string, audit string"


def cheapest(rows):
    """(cost, audit, repaired turns) of ``rows`` (role, text, fault), by trying every edit everywhere."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}

    def go(i, last, spare):
        found = [(0, "", [])] if i == len(rows) and last in ("", "a") else []
        for r in follows[last]:
            if r in full and spare:
                found.append(add(3, "I", [f"{full[r]}:"], go(i, r, spare - 1)))
        if i < len(rows):
            role, text, fault = rows[i]
            found.append(add(4, "D", [], go(i + 1, last, 2)))
            for r in follows[last] if fault in (None, "truncated") else "":
                cut = 3 * (fault == "truncated")
                if role[:1] == r:
                    found.append(add(cut, "K", [f"{role}:{text}"], go(i + 1, r, 2)))
                elif r in full:
                    found.append(add(3 + cut, "R", [f"{full[r]}:{text}"], go(i + 1, r, 2)))
        return min(found, default=(10**6, "", []))

    def add(cost, edit, turns, rest):
        return cost + rest[0], edit + rest[1], turns + rest[2]

    return go(0, "", 2)


def faults(turns):
    seen = set()
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        yield "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))


def test_repairs_are_the_cheapest(spark, table):
    rng = random.Random(4)
    convs = {
        c: [
            (rng.choice([None, t, t, t, t]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(["Yes.", "No!", "cut off", "why?", " \n", "", None, f"Number {t}."]), None)
            for t in sorted(rng.sample(range(9), rng.randint(1, 6)))
        ]
        for c in [None, *range(60)]
    }
    rows = [(c, *t) for c, turns in convs.items() for t in turns]
    asked = table([(c,) for c in [*convs, 777]], "conv_id bigint")
    got = {r.conv_id: r for r in queries.repaired_conversations(table(rows, TURNS), asked).collect()}
    assert set(got) == {*convs, 777}
    for c, given in convs.items():
        turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x, _ in given]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        numbers = [t for t, _, _ in turns if t is not None]
        found = list(faults([t[1:] for t in turns]))
        cost, audit, repaired = cheapest([(r, x, f) for (_, r, x), f in zip(turns, found, strict=True)])
        row = got[c]
        assert (row.cost, row.audit) == (cost, audit), (turns, row)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = zip(turns, turns[1:], strict=False)
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in pairs)
    assert got[777].audit == "" and got[777].cost == 0 and got[777].repaired_sha256 == hashlib.sha256().hexdigest()


def test_no_conversations(table):
    assert queries.repaired_conversations(table([], TURNS), table([], "conv_id bigint")).collect() == []


def test_long_conversations():
    """Rows are worked out again block by block; the edits must add up to the cost and give the pattern."""
    rng = random.Random(8)
    roles = "".join(rng.choice("us") if rng.random() < 0.1 else "ua"[i % 2] for i in range(2000) if rng.random() > 0.05)
    marks = "".join(rng.choice("----------td") for _ in roles)
    cost, audit = repair.cheapest_edits(roles, marks)
    at, spent, out = 0, 0, ""
    length = len(audit) - audit.count("D")
    for edit in audit:
        due = "s" if length % 2 and not out else "ua"[(len(out) - length % 2) % 2]
        spent += {"D": 4, "I": 3, "R": 3, "K": 0}[edit]
        if edit in "KR":
            assert marks[at] != "d" and (edit == "R" or roles[at] == due)
            spent += 3 * (marks[at] == "t")
        out += "" if edit == "D" else due
        at += edit != "I"
    assert at == len(roles) and spent == cost and re.fullmatch("(s?(ua)+)?", out)
