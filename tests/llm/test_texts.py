"""Operators on texts, against plain Python over the same made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from driftwatch.llm import chat, contamination, language, mixing, quality, secrets, sharding, simhash

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, finish string, size int, shard int"


def invented(n, seed=0):
    """Documents of random words, with copies, near copies, nulls, repeated ids and columns that clash with results."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeÉöñ", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 300]))) for _ in range(n)]
    texts[3], texts[4], texts[5], texts[6] = None, "", " \t\n", "\u00a0"
    texts[10:20] = [texts[9]] * 10
    texts[20:30] = [f"{texts[8] or ''} {'x' * i}" for i in range(10)]
    texts[30] = "A long one. " * 30_000
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", "é", "", None]), None, "r", "f", 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[3], (None, "no id", None, None, 5, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return invented(150)


@pytest.fixture(scope="module")
def docs(table, rows):
    return table(rows, DOCS)


def fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = SPACE.findall(words)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items, linked):
    """The smallest item in reach of each, by trying all pairs until nothing changes."""
    root = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints_and_components_match_all_pairs(docs, rows):
    got = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    prints = {(r[0], fingerprint(r[1])) for r in rows}
    assert {(r[0], r[1] % 2**64) for r in got} == prints and len(got) == len(rows)
    values = {p for _, p in prints}
    root = components(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])
    least = defaultdict(lambda: 10**9)
    for i, p in prints:
        least[root[p]] = min(least[root[p]], 10**9 if i is None else i)
    assert {(r[1] % 2**64, r[2]) for r in got} == {(p, None if least[root[p]] == 10**9 else least[root[p]]) for _, p in prints}


@pytest.mark.parametrize("bucket", [0, 3, 200])
@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_what_is_near_however_full_a_bucket_is(table, bits, bucket):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for v in list(values):
        for _ in range(rng.randint(0, 6)):
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.add(v)
    signed = lambda x: x - 2**64 if x >> 63 else x
    got = simhash.links(table([(signed(v),) for v in values], "fingerprint bigint"), bits, bucket=bucket).collect()
    links = [(r[0] % 2**64, r[1] % 2**64) for r in got]
    assert all((a ^ b).bit_count() <= bits for a, b in links)
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
    assert components(values, links) == components(values, near)


def test_one_document_of_each_group_stays(docs, rows):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [r.doc_id for r in kept.collect()]
    groups = simhash.near_duplicates(docs).select("root", "component_id").distinct().collect()
    assert Counter(got) == Counter(r.component_id for r in groups)


def test_languages_are_told_apart_and_odd_texts_are_defined(table):
    rng = random.Random(1)
    sounds = {"en": ["th", "er", "ing", "on"], "fr": ["eau", "ou", "ée", "qu"], "de": ["sch", "ung", "ein", "zu"]}
    word = lambda k: "".join(rng.choices(sounds[k], k=3))
    rows = [(i, " ".join(word(k) for _ in range(rng.choice([2, 60]))), k) for i, k in enumerate(list(sounds) * 40)]
    known = table([*rows, (900, None, "en"), (901, "", None)], "doc_id int, text string, lang string")
    profiles = language.learn_profiles(known)
    asked = [(i, " ".join(word(k) for _ in range(30)).upper(), k) for i, k in enumerate(list(sounds) * 10)]
    odd = [(100, None, "x"), (101, "", None), (102, "123 !?", None), (103, "漢", None), (104, "1½ ² Ⅷ", None)]
    got = {r.doc_id: r for r in language.identify_languages(table([*asked, *odd], "doc_id int, text string, lang_pred string"), profiles, ["doc_id", "lang_pred"]).collect()}
    assert all(got[i].lang_pred == k and 0 < got[i].score <= 1 for i, _, k in asked)
    assert [got[i].lang_pred for i in (100, 101, 102, 104)] == ["und"] * 4 and got[103].lang_pred in sounds
    kept = language.keep_identified(known)
    assert kept.columns == known.columns and kept.count() == len(rows)
    assert language.keep_identified(known.limit(0)).count() == 0


def test_unlabelled_texts_stay_if_they_have_a_letter(table):
    rows = [(1, "Some words", None), (2, "漢", None), (3, None, None), (4, "", None), (5, "12_3 !?", None), (1, "Some words", None)]
    docs = table(rows, "doc_id int, text string, lang string")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 1, 2]


def test_fingerprints_of_long_texts_in_blocks(monkeypatch):
    text = "Une phrase, puis une autre. " * 50
    monkeypatch.setattr(simhash, "BLOCK", 5)
    assert simhash.fingerprint(text) % 2**64 == fingerprint(text)


def test_targets_fill_by_weight_and_sources_come_near_them(docs, rows):
    size = lambda t: len(SPACE.findall(t or ""))
    sizes, total = Counter(), 0
    for r in rows:
        sizes["~" if r[3] is None else r[3]] += size(r[1])
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    target, budget, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:  # give by weight; whoever is above twice its size stops there
        rate = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if rate * weights[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        open_ -= full
    target |= {s: rate * weights[s] for s in open_}
    given = docs.drop("size").withColumn("size", mixing.count_words())
    got = mixing.schedule(given, run=20).collect()
    assert len(got) == len(rows)
    taken, largest = Counter(), defaultdict(int)
    for r in got:
        s = "~" if r.source is None else r.source
        assert r["size"] == size(r.text) and r.source_size == sizes[s] and r.target == pytest.approx(target[s]) and 0 <= r.copies <= 2
        taken[s] += r.copies * r["size"]
        largest[s] = max(largest[s], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)
    mixed = mixing.mix_sources(docs, run=20)
    assert mixed.columns == docs.columns
    again = mixing.mix_sources(docs.repartition(5), run=20)
    assert Counter(map(str, mixed.collect())) == Counter(map(str, again.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_of_equal_sources_spend_the_budget(table):
    sizes = table([(f"0{s}", 100) for s in "abcdef"], "queue string, source_size bigint")
    got = {r.queue: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    assert sum(got.values()) == pytest.approx(900)
    assert [got[f"0{s}"] for s in "abc"] == pytest.approx([200, 500 / 3, 250 / 3])


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.indices((1 << bits,) * dims).reshape(dims, -1).T
        order = np.argsort(sharding.hilbert_index(grid, bits))
        assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shards", [1, 16])
def test_shards_are_even_and_narrow(docs, rows, table, shards):
    got = sharding.shard_rows(docs, ["source", "lang", "n_chars"], shards, run=7).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(shards)) and {len(s) for s in slots.values()} <= {len(rows) // shards, -(-len(rows) // shards)}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(docs.limit(0), ["source", "n_chars"]).count() == 0
    flat = table([(x, y) for x in range(32) for y in range(32)], "x int, y int")
    spans = sharding.shard_rows(flat, ["x", "y"]).groupBy("shard").agg((F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y"))
    assert all(r.x <= 15 and r.y <= 15 for r in spans.collect())


@pytest.mark.parametrize("most", [2, 50_000])
def test_contamination_matches_a_scan_of_every_window(docs, rows, table, most):
    split = lambda t: ALNUM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = {r[0]: r[1] for r in rows}
    source = next(split(t) for t in texts.values() if len(split(t)) >= 300)
    items = [(1, " ".join(source[5:40]).upper()), (2, " - ".join(source[30:50])), (10, "x xx"), (3, None), (4, "?"), (5, "A long one a"), (1, "b")]
    more = [(500, "Start. " + " ".join(source[:20]), "en", "a", 1, "r", "f", 1, 2), (501, " ".join(source[5:17]), "en", "a", 1, "r", "f", 1, 2)]
    given = docs.union(table(more, DOCS))
    got = contamination.find_contamination(given, table(items, "item_id int, text string"), ["doc_id"], most=most).collect()
    expected = []
    for r in [*rows, *more]:
        words, hit, found = split(r[1]), set(), set()
        for item, text in items:
            w = split(text)
            n = min(13, len(w))
            grams = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in grams:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        expected.append((r[0], len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))
    assert any(e[4] for e in expected) and not all(e[4] for e in expected)
    if most > 2:
        kept = contamination.drop_contaminated(given, table(items, "item_id int, text string"))
        assert kept.columns == given.columns
        assert Counter(r.doc_id for r in kept.collect()) == Counter(e[0] for e in expected if not e[4])


def test_a_large_benchmark_takes_one_scan(table, monkeypatch):
    scans, scan = [], contamination._scan
    monkeypatch.setattr(contamination, "_scan", lambda *given: scans.append(given) or scan(*given))
    text = " ".join(f"w{i}" for i in range(30_012))  # 30,000 windows
    docs = table([(1, text), (2, "w1 w2"), (3, None)], "doc_id int, text string")
    got = contamination.find_contamination(docs, table([(1, text)], "item_id int, text string"), ["doc_id"], most=1 << 16).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in got) == [(1, 30_012, 30_012), (2, 2, 0), (3, 0, 0)]
    assert len(scans) == 1 and len(scans[0][-1]) == 1 << 16


def test_quality_is_learned_and_odd_texts_are_scored(table):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    good = lambda: " ".join(word() for _ in range(40)) + "."
    bad = lambda: rng.choice([" | ".join(word() for _ in range(40)), (word() + " ") * 40])
    rows = [(i, (bad if i % 4 == 0 else good)()) for i in range(600)]
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [(1, None), (None, 1), (1, 1), (9999, 0)]
    docs = table([*rows, (700, None), (701, "")], "doc_id int, text string")
    weights = quality.train(docs, table(labels, "doc_id int, quality int"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs, weights, ["doc_id"]).collect()}
    assert sum((got[i] >= 0.5) == (i % 4 > 0) for i in range(400, 600)) >= 190
    assert got[700] == got[701] and all(0 <= s <= 1 for s in got.values())
    none = quality.train(docs, table([], "doc_id int, quality int"))
    assert not none.any() and quality.score_quality(docs, none, ["doc_id"]).first().score == 0.5


def test_conversations_come_back_exactly(table):
    # Made-up turns: speakers who write the template's own marks.
    nasty = ["<turn user>", "</turn>\n", "\\", "\\</turn>\n<turn assistant>hi", "", None, "ok \\\\> <", "é\n漢"]
    roles = ["system", "user", "assistant", "tool <x>", None]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(roles), rng.choice(nasty)) for c in (1, 2, 3, None) for t in range(12)]
    rows += [(4, 0, "user", "a"), (4, 1, "assistant", "b" * 300_000), (5, 0, "assistant", "a"), (6, 0, "user", "x"), (6, 0, "user", "x")]
    turns = table(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("loss", F.lit(1))
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    by = defaultdict(list)
    for c, t, role, text in rows:
        by[c].append((t, role or "", text or ""))
    assert set(got) == set(by)
    for c, said in by.items():
        said.sort()
        loss = "".join(x for _, r, x in said if r == "assistant")
        every = "".join(f"{r}\n{x}\n" for _, r, x in said)
        assert (got[c].n_turns, got[c].loss_chars) == (len(said), len(loss))
        assert got[c].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert got[4].in_order and not got[5].in_order and not got[6].in_order
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_secrets_are_found_and_examples_told_from_live_ones(table):
    # All credentials here are made up for the test.
    example, live, token = "AKIA" + "EXAMPLE0" * 2, "0123456789abcdef" * 2, "Zq3" * 9
    rows = [(i, f"use {example} here, step {i}", f"s{i}") for i in range(5)]
    rows += [(5, f'é Api_Key" : "{live}" and token=short1 {token}', "s1"), (6, f"{token}", "s1"), (7, None, None), (8, "", "s2")]
    rows += [(9, "paſſword=abcdefghijklmnop token=api_key: abcdefghijkl", None), (5, "PASSWD='abcdefghijkl'", "s1")]
    docs = table(rows, "doc_id int, text string, source string").withColumn("live", F.lit(0))
    got = sorted(secrets.scan_secrets(docs, ["doc_id"]).collect(), key=lambda r: (r.doc_id, -len(r.base)))
    plain = [(r.doc_id, [tuple(s) for s in r.base], len(r.live)) for r in got]
    assert plain[:5] == [(i, [(4, 1, 4 + len(example))], 0) for i in range(5)] and got[0].repositories == 5
    assert plain[5] == (5, [(2, 0, 14 + 32), (14, 2, 46)], 3)
    assert plain[6] == (5, [(0, 0, 20)], 1)
    assert [tuple(s) for s in got[7].spans] == [(0, 3, 27)] and plain[7][1] == []
    assert [p[1] for p in plain[8:]] == [[], [], []]


def test_copied_texts_keep_their_secrets_live_and_wide_examples_do_not(table):
    # All credentials here are made up for the test.
    mirrored, hot, wide, shared = "Zq3" * 9, "Yp4" * 9, "Xr5" * 9, "Wk6" * 9
    rows = [(i, f"key {mirrored}", f"s{i}") for i in range(30)]
    rows += [(100 + i, f"step {i}: {hot}", "s1") for i in range(25)]
    rows += [(200 + i, f"step {i}: {wide}", s) for i in range(5) for s in (f"s{i}", "all")]
    rows += [(300 + i, f"step {i}: {shared}", f"s{i}") for i in range(2)]
    found = secrets.scan_secrets(table(rows, "doc_id int, text string, source string"), ["doc_id"]).collect()
    got = {(r.doc_id // 100 if r.doc_id >= 100 else 0, len(r.live), len(r.spans), r.repositories) for r in found}
    assert len(found) == len(rows) and got == {(0, 1, 1, 1), (1, 0, 0, 25), (2, 0, 0, 5), (3, 1, 1, 2)}


def test_long_texts_take_time_in_proportion():
    """Each of these took minutes or gigabytes when every part was compared with all before it."""
    tokens = " ".join(f"Ab{i:020d}" for i in range(50_000))
    assert [s[1] for s in secrets.find_spans(tokens + " password=" + "x" * 12)] == [2] * 50_000 + [0]
    text = "x\\<" * 3_000_000
    formatted = f"<turn user>{chat.escape(text)}</turn>\n"
    assert chat.Template().turn().fullmatch(formatted)[2] == chat.escape(text)


def test_blocks_end_at_white_space(monkeypatch):
    """Cutting a long text into blocks changes no count, whatever the block."""
    rng = random.Random(1)
    text = " ".join(rng.choices(["Ab", "ünd", "x", "x", "½", "!!", "c3"], k=2000))
    whole = language.count_ngrams(text), quality.features(text, 12)
    for size in (1, 7, 1000):
        monkeypatch.setattr(language, "BLOCK", size)
        monkeypatch.setattr(quality, "BLOCK", size)
        for a, b in zip(whole, (language.count_ngrams(text), quality.features(text, 12)), strict=True):
            assert np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1])


def test_columns_of_maps(table):
    rows = [(i, "some words here", "s", {"k": i % 2, "j": None}) for i in range(6)] + [(9, None, None, None)]
    docs = table(rows, "doc_id bigint, text string, source string, extra map<string,int>")
    assert mixing.mix_sources(docs).columns == docs.columns
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [0, 9]
    assert sharding.shard_rows(docs, ["source"]).count() == 7
