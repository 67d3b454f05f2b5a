"""The whole pipeline over made-up documents: what each stage decides shows in the shards."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_every_stage_takes_effect(spark, table, tmp_path):
    rng = random.Random(5)
    sounds = {"en": ["th", "er", "ing", "on", "ed"], "fr": ["eau", "ou", "ée", "qu", "le"]}
    text = lambda k, n: " ".join("".join(rng.choices(sounds[k], k=rng.randint(1, 3))) for _ in range(n))
    docs = [(i, text(k, rng.randint(40, 300)), k, rng.choice("aaab")) for i, k in enumerate(["en", "fr"] * 150)]
    item = text("en", 30)
    docs += [(1000 + i, docs[i][1], "en", "b") for i in range(50)]  # copies
    docs += [(2000, f"{text('en', 20)} {item} {text('en', 20)}", "en", "a"), (2001, None, "en", "a"), (2002, "12 34", "en", "a")]
    docs += [(2003 + i, "".join(rng.choices("жшщыюя ", k=300)), "en", "a") for i in range(3)]  # a language nobody has labelled
    docs += [(2010, text("fr", 200), None, None)]
    table([(*d, len(d[1] or "")) for d in docs], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    table([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    rows = shards.withColumn("file", F.input_file_name()).collect()
    assert {r.doc_id for r in rows} <= {*range(300), 2010} and len({r.doc_id for r in rows}) > 150
    assert {r.doc_id: r.lang for r in rows} == {r.doc_id: "fr" if r.doc_id == 2010 else docs[r.doc_id][2] for r in rows}
    slots, files = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        files[r.file].add(r.shard)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(files) == 16 and all(len(s) == 1 for s in files.values())
