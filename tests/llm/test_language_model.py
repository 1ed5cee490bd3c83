from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import language_model
from ledgerline.llm.labelled import held_out
from ledgerline.llm.language_model import HiddenMarkov, score_texts


def test_forward_recursion_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(language_model, "STATES", 3)
    model = HiddenMarkov.guess(np.array([3.0, 1.0, 2.0, 5.0]))
    texts = [np.array(t) for t in ([0], [3, 1, 0], [2, 2, 3, 1, 0], [1, 0])]
    expected = [
        math.log10(
            sum(
                model.start[path[0]]
                * math.prod(model.move[a, b] for a, b in itertools.pairwise(path))
                * math.prod(model.emit[o, k] for o, k in zip(text, path, strict=True))
                for path in itertools.product(range(3), repeat=len(text))
            )
        )
        for text in texts
    ]
    assert model.log10_likelihoods(texts) == pytest.approx(expected, abs=1e-4)


def test_scores_against_plain_counts(make_docs, monkeypatch):
    monkeypatch.setattr(language_model, "ALPHABET", 20)
    monkeypatch.setattr(language_model, "HELD_COUNTS", 40)
    rng = random.Random(6)
    kinds = [[f"{p}{i}" for i in range(60)] for p in ("a", "b")]
    texts = [" ".join(rng.choices(rng.choice(kinds), weights=[1 / (i + 1) for i in range(60)], k=rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", "New  A0\tb1\n", "only news here"]
    rows = {r.doc_id: r for r in score_texts(make_docs(texts), ~held_out(10, 0)).withColumn("out", held_out(10, 0)).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if not rows[i].out for w in t)
    total = counts.total()
    for i, t in enumerate(tokens):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert r.base_score == pytest.approx(base)
    out = [r for r in rows.values() if r.out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out) + 0.1 * sum(r.n_tokens for r in out)


def test_empty_tables(make_docs):
    assert score_texts(make_docs([]), ~held_out(10, 0)).count() == 0
    row = score_texts(make_docs(["a b"]), held_out(1, 1)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isfinite(row.score)
