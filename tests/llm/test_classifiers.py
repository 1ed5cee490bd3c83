"""Held-out accuracy of the classifiers on texts that the tests make up, insults included."""

from __future__ import annotations

import random
from math import isclose, log

from pyspark.sql import functions as F

from ledgerline.llm.labelled import held_out, labelled_sample
from ledgerline.llm.quality_neighbours import score_quality
from ledgerline.llm.toxicity import DISCOUNT, MIN_TEXTS, ORDER, PRIOR_TEXTS, SpellingModels, score_toxicity, spelling_models

LABELS = "doc_id long, quality int, toxic int"
SYLLABLES = "ba de fi go lu ma ne po ri su ta vo".split()


def corpus(spark, make_docs, n=500):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 150))]
        toxic, poor = rng.random() < 0.2, rng.random() < 0.3
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["dumbhead", "dumbheads", "wretch", "wretched"])
        texts.append(" ".join(w + "***" if poor else w for w in words) + ".")
        labels.append((i, int(not poor), int(toxic)))
    texts += [None, "", "bade"]
    return make_docs(texts), spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], LABELS)


def accuracy(scored, labels, label):
    rows = scored.join(labels.where("quality is not null"), "doc_id").where(held_out(4, 2)).select("predicted", label).collect()
    assert len(rows) > 50
    return sum(a == b for a, b in rows) / len(rows)


def test_toxicity_on_held_out_documents(spark, make_docs):
    docs, labels = corpus(spark, make_docs)
    scored = score_toxicity(docs, labels.where(~held_out(4, 2)))
    assert accuracy(scored, labels, "toxic") >= 0.95
    assert all(0 <= r.score <= 0.3 for r in scored.where("doc_id >= 500").collect())


def word_beginnings(texts, labels):
    padded = [(f" {w} ".encode(), y) for text, y in zip(texts, labels, strict=True) for w in {t.decode() for t in text}]
    return [(w[:end], y) for w, y in padded for end in range(2, len(w) + 1)]


def plain_kneser_ney(ends, everything):
    """Log-likelihood ratios of all expressions, each count taken anew; ``everything`` is what backoff counts."""
    longest = [(w[-ORDER:], y) for w, y in ends]
    letters = {w[-1:] for w, _ in everything}

    def discounted(count, context, letter, backoff, prior=0.0):
        counts = {x: count(context + x) for x in letters}
        total = sum(counts.values()) + prior
        free = DISCOUNT * sum(n > 0 for n in counts.values()) + prior
        return (max(counts[letter] - DISCOUNT, 0) + free * backoff) / total

    def followed(x):
        return len({w[-len(x) - 1] for w, _ in everything if len(w) > len(x) and w.endswith(x)})

    def shorter(x):
        return discounted(followed, x[:-1], x[-1:], shorter(x[1:])) if x else 1 / 256

    ratios = {}
    for x in {x for x, _ in longest}:
        if sum(x == other for other, _ in longest) >= MIN_TEXTS:
            shared = discounted(lambda e: sum(e == o for o, _ in longest), x[:-1], x[-1:], shorter(x[1:]))
            chance = [discounted(lambda e, y=y: longest.count((e, y)), x[:-1], x[-1:], shared, PRIOR_TEXTS) for y in (0, 1)]
            ratios[x] = log(chance[1] / chance[0])
    return ratios


def test_spelling_models_equal_counts_taken_one_by_one(spark):
    rng = random.Random(4)
    texts = [["".join(rng.choices("abc", k=rng.choice([1, 2, 3, 12]))).encode() for _ in range(4)] for _ in range(16)]
    # Made-up insults: a long word counts to its last letter.
    texts += [[b"ab" * 30 + b"c", b"ba"]] * 6
    labels = [i % 3 == 0 for i in range(16)] + [1] * 6
    everything = word_beginnings(texts, labels)
    expected = plain_kneser_ney(everything, everything)
    rows = [(b" ".join(text).decode(), int(label), i % 2) for i, (text, label) in enumerate(zip(texts, labels, strict=True))]
    first, _, models = spelling_models(spark.createDataFrame(rows, "text string, label int, half int"))
    assert len(expected) >= 20 and models.ratio.keys() == expected.keys()
    assert all(isclose(models.ratio[x], r, rel_tol=1e-9, abs_tol=1e-12) for x, r in expected.items())
    half = plain_kneser_ney(word_beginnings(texts[::2], labels[::2]), everything)
    assert first.ratio.keys() == half.keys() and all(isclose(first.ratio[x], r, abs_tol=1e-9) for x, r in half.items())
    usual = [models.of_word(w) for text, label in zip(texts, labels, strict=True) if not label for w in set(text)]
    assert isclose(models.usual, sum(usual) / len(usual), abs_tol=1e-9)
    assert models.of_word(b"ab" * 30 + b"c") != models.of_word(b"ab" * 30 + b"b")


def test_quality_on_held_out_documents(spark, make_docs):
    docs, labels = corpus(spark, make_docs)
    scored = score_quality(docs, labels.where(~held_out(4, 2)))
    assert accuracy(scored, labels, "quality") >= 0.97
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_without_labels_or_rows(spark, make_docs):
    none = spark.createDataFrame([], LABELS)
    for score in (score_toxicity, score_quality):
        assert [r.predicted for r in score(make_docs(["a b", None]), none).collect()] == [0, 0]
        assert score(make_docs([]), none).count() == 0


def test_sample_is_bounded_by_rows_and_characters(spark, make_docs):
    docs, labels = corpus(spark, make_docs, 100)
    assert {r["label"]: r["count"] for r in labelled_sample(docs, labels, "toxic", 7).groupBy("label").count().collect()} == {0: 7, 1: 7}
    sample = labelled_sample(docs, labels, "toxic", 50, 4000)
    assert 0 < sample.agg(F.sum(F.length("text"))).first()[0] <= 4000


def test_bounded_sample_keeps_long_texts(spark, make_docs):
    docs = make_docs(["x" * (100 if i % 2 else 1000) for i in range(400)])
    labels = spark.createDataFrame([(i, i // 2 % 2) for i in range(400)], "doc_id long, toxic int")
    sizes = [len(r.text) for r in labelled_sample(docs, labels, "toxic", 200, 60_000).collect()]
    assert 50_000 < sum(sizes) <= 60_000
    assert 0.3 < sizes.count(1000) / len(sizes) < 0.7


def test_known_words_are_not_walked_through_for_each_text():
    class Ratios(dict):
        def keys(self):
            raise AssertionError("all known words were asked for")

        __iter__ = keys

    known = Ratios({b"ba": 1.0})
    assert SpellingModels({b" f": 2.0}).features([b"ba", b"fi"], known).tolist() == [0.3, 0.3]
    assert len(known) == 2
