from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.importance_resampling import importance_scores, resample, run_checksums, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Texts made up for the test.
ODD = [None, "", " \n\t", "A", "Ünder_score École ÉCOLE", "zero\x000 \x7f x", "z" * 200_000, "word " * 50_000]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def features_of(text, longest):
    words = WORD.findall(lower(text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, buckets, longest, percent, min_words):
    """Counts, weights and ranks in plain Python: {doc_id: (n_features, weight, score, rank)}."""

    def count(texts):
        n = [0] * buckets
        for t in texts:
            for f in features_of(t, longest)[1]:
                n[zlib.crc32(f.encode()) % buckets] += 1
        return n

    s, t = count(docs.values()), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    rows, able = {}, []
    for i, text in docs.items():
        words, found = features_of(text, longest)
        weight = math.floor(sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        able += [i] * (len(words) >= min_words)
    for rank, i in enumerate(sorted(able, key=lambda i: (-rows[i][2], i))[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_words_and_checksums():
    for text in ODD:
        words, runs = features_of(text[:2000] if text else text, 3)
        found = split_words((text[:2000] if text else "").encode())
        assert [w.decode() for w in found] == words
        assert sorted(run_checksums(found, 3)) == sorted(zlib.crc32(r.encode()) for r in runs)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_brute_force(spark, make_docs, longest):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    target = [" ".join(rng.choices(vocabulary[:15], k=30)) for _ in range(20)] + [None]
    texts = ODD + [" ".join(rng.choices(vocabulary[rng.randrange(30) :], k=rng.choice([3, 19, 20, 60]))) for _ in range(400)]
    texts += [texts[-1]] * 60
    docs = make_docs(texts).repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, 50, longest)
    expected = brute_force(dict(enumerate(texts)), target, 50, longest, 30, 20)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got.collect()} == expected
    assert got.count() == len(texts)


def test_sample_resembles_the_target(spark, make_docs):
    texts = [("red green blue " if i % 4 == 0 else "one two three ") * 10 for i in range(2000)]
    got = resample(make_docs(texts), spark.createDataFrame([("red green blue " * 4000,)], "text string"), percent=10).where("rank is not null")
    assert got.count() == 200
    assert got.where(F.col("doc_id") % 4 == 0).count() > 190


def test_missing_ids_clashing_columns_and_empty_tables(spark):
    long = "some words " * 20
    rows = [(None, long, 7), (1, long, 7), (1, long, 7), (2, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    target = spark.createDataFrame([], "text string")
    got = sorted(resample(docs, target, percent=100).select("doc_id", "score", "rank").collect(), key=lambda r: (r.doc_id or 0, r.rank or 0))
    assert [(r.doc_id, r.rank) for r in got] == [(None, None), (1, 1), (1, 2), (2, None)]
    assert got[0].score is None and got[1].score == got[2].score
    assert resample(docs.limit(0), target).count() == 0
    assert dict(importance_scores(docs, target).dtypes)["score"] == "bigint"
