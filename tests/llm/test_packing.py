from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.packing import ByteLevelEncoder, cut_pieces, default_tokenizer, fullest_combination, pack, training_sequences, with_token_ids
from ledgerline.session import materialize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")

# Texts made up for the test, with runs of unusual white space and a special token's name.
ODD = [None, "", " ", "\n\n a", "a  b \n c", "x\t y \n z", "é" * 50, "it's 5<|endoftext|> end", "tab\t\n q \x1c .\x1c,", "  lead", "trail \n"]


def test_ids_equal_whole_text_encoding(make_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in with_token_ids(make_docs(ODD)).collect()}
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(ODD)}


def test_texts_that_the_fast_encoder_refuses(monkeypatch):
    def refuse(*_, **__):
        raise ValueError("Max stack size exceeded for backtracking")

    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = ByteLevelEncoder(f.read())
    fast = encoder.encode("two  words\n")
    monkeypatch.setattr(encoder.fast, "encode_to_numpy", refuse)
    assert encoder.encode("two  words\n") == fast


def test_combination_is_the_fullest():
    rng = random.Random(3)
    for _ in range(200):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        longest = max(pieces)
        rest = sorted(pieces)[:-1]
        sums = {sum(n for i, n in enumerate(rest) if bits >> i & 1) for bits in range(1 << len(rest))}
        best = longest + max(s for s in sums if s <= 30 - longest)
        chosen = fullest_combination({n: pieces.count(n) for n in pieces}, 30)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= pieces.count(n) for n, k in chosen.items())


def test_pieces_fill_sequences_without_gaps(spark, make_docs):
    rng = random.Random(1)
    texts = [*ODD, *[" ".join(rng.choices(["to", "be", "idea"], k=rng.choice([3, 9, 31, 32, 33, 200]))) for _ in range(300)]]
    pieces = materialize(cut_pieces(with_token_ids(make_docs(texts)), 32), "pieces")
    rows = pack(pieces, 32).collect()
    assert len(rows) == pieces.count()
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 32
    assert len(filled) <= math.ceil(sum(r.length for r in rows) / 32) + 1
    long = sorted((r for r in rows if r.doc_id == rows[0].doc_id), key=lambda r: r.piece)
    assert all(r.length == 32 for r in long[1:])


def test_sequences_hold_the_documents_ids(make_docs):
    docs = make_docs([*ODD, "a b c " * 3000])
    whole = {r.doc_id: r.ids for r in with_token_ids(docs).collect()}
    found = {}
    for r in training_sequences(docs).collect():
        at = 0
        for doc, n in zip(r.doc_ids, r.lengths, strict=True):
            found.setdefault(doc, []).append(bytes(r.ids[4 * at : 4 * (at + n)]))
            at += n
        assert at == r.n_tokens == len(r.ids) / 4
    assert {d: sum(map(len, p)) for d, p in found.items()} == {d: len(i) for d, i in whole.items()}
    assert all(p == [bytes(whole[d])] for d, p in found.items() if len(p) == 1)


def test_checksum_and_empty_table(make_docs):
    row = cut_pieces(with_token_ids(make_docs(["a"]))).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(row.ids)
    assert training_sequences(make_docs([])).count() == 0
