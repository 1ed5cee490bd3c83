from __future__ import annotations

import random

import pytest

from ledgerline.llm import near_duplicates
from ledgerline.llm.near_duplicates import connected, drop_near_duplicates, near_duplicate_groups, with_signatures


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(texts, percent):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def corpus(rng, families, members):
    """Texts made up for the test: families that drift apart by one changed word at a time."""
    texts = [None, "", "  \n", "one two", "One  two", "one two three"]
    for _ in range(families):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(members):
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("block", "few"), [(500_000, 1_000_000), (2_000, 10)])
def test_groups_match_brute_force(make_docs, monkeypatch, block, few):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", few)
    texts = corpus(random.Random(block), 12, 14)
    rows = {r.doc_id: r for r in near_duplicate_groups(make_docs(texts), 85).collect()}
    expected = brute_force(texts, 85)
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == expected
    assert all(rows[i].kept == (c == i) for i, (_, c) in enumerate(expected))


def test_odd_rows(spark, make_docs):
    docs = make_docs(["a b c d e f", "x"]).union(spark.createDataFrame([(None, "a b c d e f", None, None, None)], make_docs([]).schema))
    rows = near_duplicate_groups(docs.union(docs)).collect()
    assert len(rows) == 6 and all(r.kept for r in rows)
    assert near_duplicate_groups(make_docs([])).count() == 0
    kept = drop_near_duplicates(make_docs(["a b c d e f", "A B c d  e f", None]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_connected_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98)]
    rows = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert rows == {i: 0 for i in range(41)} | {98: 98, 99: 98, 100: 98}


def test_pairs_at_the_threshold_share_a_key(make_docs):
    # 44 common words and 5 of its own for each text: 40 of 50 shingles are shared.
    texts = [" ".join([f"w{pair}-{i}" for i in range(44)] + [f"{side}{pair}-{i}" for i in range(5)]) for pair in range(3000) for side in "ab"]
    rows = {r.doc_id: r for r in with_signatures(make_docs(texts)).collect()}
    missed = sum(
        not all(set(rows[i][side]) & set(rows[i + 1][side]) for side in ("left_bands", "right_bands")) for i in range(0, len(texts), 2)
    )
    assert missed <= 6
