"""The compact results of the text queries against plain Python, on a small folder of made-up tables."""

import hashlib
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from driftwatch.llm import queries

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SOUNDS = {"en": ["th", "er", "ing", "on", "ed"], "fr": ["eau", "ou", "ée", "qu", "le"]}
# Made-up credentials in the forms that the patterns look for.
SECRETS = ['password = "hunter2hunter2"', "api-key: x", "API_KEY:abcdefABCDEF123", "AKIA" + "Q" * 16, "AKIAQ", "deadbeef" * 4, "é token='Zz9/+=._-Zz9'", "secret=short"]


def fold(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts


def documents():
    rng = random.Random(9)
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "fr"])
        words = ["".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(rng.choice([20, 60]))]
        good = i % 3 > 0
        text = (" " if good else " | ").join(words) + "."
        if i % 7 == 0:
            text = f"{rng.choice(SECRETS)} {text}\n{rng.choice(SECRETS)}"
        rows.append([i, text, lang, rng.choice("aaab"), int(good)])
    return rows + [[400, None, "en", None, 1], [401, "", None, "a", 0], [402, "½ 12 !", "fr", "b", 0]]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    """Writes the tables; held-out rows get other labels with ``lie``."""

    def write(lie=False):
        path = str(tmp_path_factory.mktemp("tables"))
        held = lambda i, parts, fold_of: lie and fold(i, parts) == fold_of
        docs = [(i, t, "en" if held(i, 4, 2) else k, s, 1) for i, t, k, s, _ in documents()]
        table(docs, DOCS).write.parquet(f"{path}/documents.parquet")
        labels = [(i, 1 - good if held(i, 5, 0) else good, 0) for i, *_, good in documents()]
        table(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        return path

    return write


def test_languages_and_quality_never_see_the_held_out_fold(spark, folder):
    honest, lying = folder(), folder(lie=True)
    truth = {i: (k, good) for i, _, k, _, good in documents()}
    for query, parts, fold_of in ((queries.document_languages, 4, 2), (queries.document_quality, 5, 0)):
        got = {r.doc_id: r for r in query(spark, honest).collect()}
        assert got == {r.doc_id: r for r in query(spark, lying).collect()}
        assert set(got) == set(truth) and all(r.held_out == (fold(i, parts) == fold_of) and 0 <= r.score <= 1 for i, r in got.items())
        held = [r for i, r in got.items() if r.held_out and i < 400]
        if "lang_pred" in held[0]:
            assert all(r.lang_pred == truth[r.doc_id][0] for r in held)
            assert [got[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3
        else:
            assert all(r.predicted == int(r.score >= 0.3) for r in got.values())
            order = [truth[r.doc_id][1] for r in sorted(held, key=lambda r: r.score)]
            assert order == sorted(order)  # every good text scores above every bad one


def test_shards_hold_equal_numbers_of_rows(spark, folder):
    got = queries.document_shards(spark, folder()).collect()
    texts = {i: (t or "").encode() for i, t, *_ in documents()}
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(i, len(t) + 1, crc32(t)) for i, t in texts.items()}
    counts = Counter(r.shard for r in got)
    assert sorted(counts) == list(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert {(r.law, r.grown_shard) for r in got} == {("rows", None)}


def test_secrets_by_every_pattern(spark, folder):
    named = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder()).collect()}
    seen = Counter()
    for i, text, *_ in documents():
        text = text or ""
        base = [(m.start(), 0, m.end()) for m in named.finditer(text) if len(m[2]) >= 12]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(base))
        kinds = Counter(k for _, k, _ in base)
        seen += kinds
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == (kinds[0], kinds[1], kinds[2])
        assert got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(spans.split(",")) - {""} <= set(got[i].spans.split(","))
    assert all(seen[k] for k in range(3))


def test_page_texts(spark, table, tmp_path):
    rng = random.Random(2)
    article = lambda: [" ".join(rng.choices(["one", "two &amp; three", "vier", "é"], k=8)) for _ in range(3)]
    rows, want = [], {}
    for i in range(30):
        parts = article()
        body = "".join(f"<p>{p}</p>\n" for p in parts)
        rows.append((i, f"http://h{i % 3}/a/{i}", f"<html><head><title>x</title></head><body><nav>Home</nav><article>{body}</article><footer>End</footer></body></html>"))
        want[i] = " ".join(parts).replace("&amp;", "&")
    table([*rows, (99, None, None)], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in queries.page_texts(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == want | {99: ""}
    assert all(r.n_chars == len(r.text) for r in got.values())
