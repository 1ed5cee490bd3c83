from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import decontaminate, find_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, size):
    """Per text: covered word count and the items found, by comparing every window."""
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            windows = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if p else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_matches_brute_force(spark, make_docs, block_chars):
    rng = random.Random(5)
    pool = ["alpha", "Beta", "gamma", "dé", "x1", "über"]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([0, 1, 3, 4, 7, 20])))) for i in range(30)] + [(31, None), (3, "x1 dé")]
    texts = [" , ".join(rng.choices([*pool, "rare", "odd"], k=rng.randint(0, 60))) for _ in range(80)] + [None, "", "--- !!"]
    got = find_overlaps(make_docs(texts), spark.createDataFrame(items, "item_id long, text string"), 4, block_chars)
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, items, 4)


def test_removes_spans_or_documents(spark, make_docs):
    bench = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = make_docs(["Start. One, two; THREE four! End.", "nothing here", None, "one two three"]).withColumn("n_hit", F.lit("own"))
    cut = {r.doc_id: r for r in decontaminate(docs, bench, "spans", 4).collect()}
    assert [cut[i].text for i in range(4)] == ["Start. ! End.", "nothing here", None, "one two three"]
    assert cut[0].n_hit == "own"
    left = decontaminate(docs, bench, "documents", 4)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 3]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_overlaps(make_docs(["a b"]), none).first().n_hit == 0
    assert find_overlaps(make_docs([]), none).count() == 0
