"""Shared lines against plain counting, and an index that forgets documents again."""

import random
from collections import Counter

import numpy as np

from driftwatch.llm import lines


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def expected(indexed, texts, least):
    known = Counter(k for t in indexed for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for text in texts:
        given = (text or "").split("\n")
        stay = [x for x in given if known[key(x)] < least]
        out.append((len(given), len(given) - len(stay), "\n".join(stay)))
    return out


def clean(index, table, texts):
    docs = table([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_lines string")
    got = lines.drop_shared_lines(index, docs, ["doc_id"])
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    return [tuple(r[1:]) for r in sorted(got.collect())]


def test_lines_come_and_go(spark, table):
    rng = random.Random(2)
    words = ["Menu", " menu\t", "Ünder", "ünder", "footer", "a b", "", "  ", "\x0bFOOTER\r", *[f"line {i}" for i in range(30)]]
    texts = [None, "", "\n\n", "menu\n" * 3, *["\n".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(60)]]
    texts += [texts[10]] * 5
    docs = lambda given: table([(t,) for t in given], "text string")
    index = lines.add_documents(lines.empty_index(spark, 4, shards=3), docs(texts[:40]))
    assert clean(index, table, texts) == expected(texts[:40], texts, 4)
    more = lines.add_documents(index, docs(texts[40:]))
    assert clean(more, table, texts) == expected(texts, texts, 4)
    fewer = lines.remove_documents(more, docs(texts[:40]))
    assert clean(fewer, table, texts) == expected(texts[40:], texts, 4)
    assert clean(lines.open_index(spark, index.folder, 4, 3), table, texts) == expected(texts[:40], texts, 4)
    back = lines.remove_documents(index, docs(texts[:40]))
    assert back.counts.count() == 0 and clean(back, table, texts) == expected([], texts, 4)


def test_empty_tables(spark, table):
    index = lines.add_documents(lines.empty_index(spark), table([], "text string"))
    assert clean(index, table, []) == [] and clean(index, table, ["a\nb"]) == [(2, 0, "a\nb")]


def test_a_long_text(spark, table):
    """Time in proportion to the text, though most of its lines go."""
    text = "\n".join(str(i) for i in range(300_000))
    index = lines.add_documents(lines.empty_index(spark, 2), table([(text,), (text,), ("x",)], "text string"))
    assert clean(index, table, [text + "\nown"]) == [(300_001, 300_000, "own")]


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(-(2**62), 2**62, 50_000))
    held = lines.CuckooFilter.sized(len(hashes))
    assert held.add(hashes) and held.find(hashes).all()
    assert held.find(rng.integers(-(2**62), 2**62, 50_000)).mean() < 0.001
    held.remove(hashes[:20_000])
    assert held.find(hashes[20_000:]).all() and held.find(hashes[:20_000]).mean() < 0.001
    held.remove(hashes[20_000:])
    assert not held.cells.any()
    assert not lines.CuckooFilter.sized(3).add(hashes[:100])
