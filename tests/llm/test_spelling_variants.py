from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm.spelling_variants import minimal_acceptor, near_words, one_edit_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def random_words(rng, n, letters="abé", lengths=range(1, 8)):
    return sorted({"".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(n)})


def test_composition_accepts_each_pair_once():
    rng = random.Random(2)
    for _ in range(60):
        words = random_words(rng, 40)
        pairs = [tuple(sorted(p)) for p in one_edit_pairs(minimal_acceptor(words))]
        assert sorted(pairs) == sorted((a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b))


def test_acceptor_shares_equal_endings():
    initial = minimal_acceptor(["aing", "bing", "cing"])
    assert initial["a"] is initial["b"] is initial["c"]


def brute_force(texts, min_length, min_count):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("min_length", [2, 5])
def test_equals_brute_force(make_docs, min_length):
    rng = random.Random(8)
    words = random_words(rng, 500, "abcÉé÷", range(1, 10))
    weights = [2 ** rng.randrange(9) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=200)) for _ in range(60)]
    # Texts made up for the test: no words, letters beyond Latin-1, very long words, repeated rows.
    texts += [None, "", "123 ,.", "naïve_Naïve NAÏVE", "straßeŁódźstraße", *["y" * 30_000 + " " + "y" * 30_001] * 3, *[texts[0]] * 9]
    rows = spelling_variants(make_docs(texts).repartition(4), min_length).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == brute_force(texts, min_length, 3)
    assert len(rows) == len({r.word for r in rows})


def test_chains_of_forms_lead_to_the_last(make_docs):
    chain = ["abcdefgh", "abcdefg", "abcdef", "abcde", "abcd"]
    texts = [" ".join([w] * (3 * 2**i)) for i, w in enumerate(chain)]
    got = {r.word: r.root for r in spelling_variants(make_docs(texts), min_length=4).collect()}
    assert got == dict.fromkeys(chain, "abcd")


def test_partition_of_very_many_words(spark):
    """All words share their first half, as those of a frequent prefix do."""
    words = ["prefix" + "".join(p) for p in {tuple(random.Random(i).choices("abcdef", k=6)) for i in range(3000)}]
    near = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    known = set(words)
    expected = sum(w[:i] + c + w[i + 1 :] in known for w in words for i in range(6, 12) for c in "abcdef" if c != w[i])
    assert near.count() == near.distinct().count() == expected


def test_no_documents_and_other_columns(spark):
    docs = spark.createDataFrame([("other words", "others other others", 1)] * 3, "word string, text string, n int")
    assert {(r.word, r.form, r.n) for r in spelling_variants(docs).collect()} == {("other", "others", 3), ("others", None, 6)}
    assert spelling_variants(docs.limit(0)).count() == 0
