"""Hybrid search against plain Python over made-up passages."""

import math
import random
import re

import numpy as np
import pytest

from driftwatch.operators.search import hybrid_search


@pytest.mark.parametrize(("k", "c"), [(10, 60), (2, 1), (3, 5)])
def test_fused_ranks_match_brute_force(spark, k, c):
    rng = random.Random(8)
    words = "seal vent gas Pump öl filter flow 42 valve".split()
    text = lambda n: " - ".join(rng.choices(words, k=n))
    vector = lambda: [rng.randint(-8, 8) / 8 for _ in range(4)]
    chunks = [(i, "m", i, text(rng.randint(1, 9)), vector()) for i in range(80)]
    chunks += [(80, "m", None, None, vector()), (81, "m", 1, "", None), (82, None, 1, "seal", [0.0] * 4), (83, "m", 2, *chunks[3][3:]), (84, "m", 1, "x", [1.0])]
    queries = [(1, "SEAL vent, seal", vector()), (2, None, vector()), (3, "pump?", None), (4, "nothing", None), (5, "öl", [None, 1.0, 0.0, 0.0])]
    got = hybrid_search(
        spark.createDataFrame(chunks, "chunk_id long, manual string, page int, text string, vector array<float>"),
        spark.createDataFrame(queries, "query_id long, text string, vector array<float>"), k, c,
    ).collect()

    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    texts = {c[0]: split(c[3]) for c in chunks if c[3] is not None}
    mean = np.mean([len(w) for w in texts.values()])
    expected = {}
    for query, asked, v in queries:
        by_word, by_vector = {}, {}
        for w in set(split(asked)):
            n = sum(w in t for t in texts.values())
            for x, t in texts.items():
                if w in t:
                    tf = t.count(w)
                    idf = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
                    by_word[x] = by_word.get(x, 0) + idf * 2.2 * tf / (tf + 0.3 + 0.9 * len(t) / mean)
        for x, *_, u in chunks:
            if v and u and None not in v and len(u) == len(v) and any(u) and any(v):
                by_vector[x] = np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v)
        ranks = [{c: i + 1 for i, c in enumerate(sorted(s, key=lambda c, s=s: (-round(s[c], 12), c)))} for s in (by_word, by_vector)]
        fused = {x: sum(1 / (c + r[x]) for r in ranks if x in r) for x in {*ranks[0], *ranks[1]}}
        for i, x in enumerate(sorted(fused, key=lambda x: (-round(fused[x], 12), x))[:k]):
            expected[query, i + 1] = (x, ranks[0].get(x), ranks[1].get(x), pytest.approx(fused[x]))
    assert {(r.query_id, r["rank"]): (r.chunk_id, r.keyword_rank, r.vector_rank, r.fused_score) for r in got} == expected
