"""The filter audit against applying the filters one after another in every order."""

import random
import re
from collections import defaultdict
from itertools import permutations

from driftwatch.llm import filters

DOCS = "doc_id bigint, text string, lang string, fails string"


def failures(docs):
    for i, text, _, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _, _ in docs),
        }


def test_every_order(table):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünter", "BIG", "#x", "\x1fy"]
    texts = [None, "", " \n", *[" ".join(rng.choices(vocabulary[: rng.choice([20, 404])], k=rng.choice([3, 199, 200, 260]))) for _ in range(50)]]
    texts += ["plain " + " ".join(vocabulary[:250])] * 4
    docs = [(i, t, rng.choice(["en", "de", None, ""]), "x") for i, t in enumerate(texts)]
    docs += docs[:9] + [(i + 100, *rng.choice(docs)[1:]) for i in range(20)] + [(None, *docs[5][1:])]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in [*range(0, 120, 2), 4, 4, None]]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))

    marked = filters.mark_labelled(
        filters.find_failures(table(docs, DOCS)), table(labels, "doc_id bigint, quality int, toxic int"), good="quality", toxic="toxic"
    )
    got = filters.audit_filters(marked, "ABCDE", weights={"good_lost": "good", "toxic_lost": "toxic"}).collect()
    found, want, shapley = list(failures(docs)), {}, defaultdict(int)
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], f) for d, f in zip(docs, found, strict=True) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                lost, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                fails = [f for _, f in rows if f[name]]
                want[part, order, step] = (
                    len(left), len(lost), len(fails) - len(lost), sum(sum(f.values()) == 1 for f in fails),
                    sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost),
                )
                shapley[part, name] += len(lost)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)


def test_no_documents_and_chosen_orders(table):
    none = filters.find_failures(table([], DOCS))
    assert filters.audit_filters(none, "ABCDE").collect() == []
    one = table([("p", "A"), ("p", ""), ("p", "AB")], "part string, fails string")
    got = filters.audit_filters(one, "AB", [("B", "A")]).collect()
    assert [(r.step, r.kept, r.removed, r.shapley) for r in sorted(got, key=lambda r: r.step)] == [(1, 2, 1, 1), (2, 1, 1, 3)]
