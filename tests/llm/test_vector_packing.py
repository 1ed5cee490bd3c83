from __future__ import annotations

import os
import random

import numpy as np
import pytest

from ledgerline.llm.vector_packing import TOKENIZER_FILE, Example, Limits, WordEncoder, encode_examples, fill_sequences, pack_examples

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")

# Texts made up for the test, with unusual white space, combining marks and a special token's name.
ODD = [
    None, "", " ", "\n\n A", "It's  5<|endoftext|> END 'T don't", "é ́ x́y", "ΟΔΟΣ İ ı ǅ", "a\x00b \x00", "\x1c.\x85b\xa0c　d",
    "".join(map(chr, range(1, 0x300))), " ".join(map(chr, range(0x21, 0x300))), "z" * 5000, "🙂🙂 100% [x]_y", "word " * 20_000,
]


def test_ids_equal_whole_text_encoding(make_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.loss) for r in encode_examples(make_docs(ODD)).collect()}
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[i] == (ids, b"\1" * len(ids)), text


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr("ledgerline.llm.vector_packing.CACHED_WORDS", 2)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    text = "one two three four one two"
    assert encoder.encode(text) == b"".join(encoder.encode(w) for w in text.split())
    assert len(encoder) <= 2


def check_sequences(rows, limits, cut):
    """Offsets have no gaps, all limits hold, every id is placed once; returns the sequences' lengths."""
    sequences, examples = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        examples.setdefault(r.doc_id, []).append(r)
    lengths = []
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        lengths.append(sum(r.length for r in parts))
        assert lengths[-1] <= limits.tokens and len(parts) <= limits.segments
        assert sum(sum(r.loss) for r in parts) <= limits.loss_tokens
        assert not cut or lengths[-1] == limits.tokens or lengths[-1].bit_count() == 1
    for parts in examples.values():
        parts.sort(key=lambda r: r.start)
        assert [r.start for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert sum(r.length for r in parts) == parts[0].doc_tokens
    return lengths


@pytest.mark.parametrize("cut", [True, False])
@pytest.mark.parametrize("limits", [Limits(64, 8, 64), Limits(48, 3, 20)])
def test_all_limits_hold(spark, limits, cut):
    rng = random.Random(5)
    rows = [(i, "ask " * rng.choice([0, 3, 30]), "say " * rng.choice([0, 1, 5, 17, 40, 300])) for i in range(600)]
    examples = encode_examples(spark.createDataFrame(rows, "doc_id long, prompt string, text string"))
    whole = {r.doc_id: bytes(r.ids) for r in examples.collect()}
    placed = pack_examples(examples.repartition(3), limits, cut).collect()
    check_sequences(placed, limits, cut)
    found = {}
    for r in sorted(placed, key=lambda r: r.start):
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    assert found == whole
    if not cut:
        small = [r for r in placed if r.doc_tokens <= min(limits.tokens, limits.loss_tokens)]
        assert all(r.length == r.doc_tokens for r in small)


def test_packs_tighter_than_in_order():
    """Prompts without loss and answers with nothing else share sequences, though they come apart."""
    sizes = [(60, 0)] * 100 + [(40, 40)] * 100
    examples = (Example(i, bytes(4 * n), b"\1" * loss + bytes(n - loss)) for i, (n, loss) in enumerate(sizes))
    assert len(list(fill_sequences(examples, Limits(100, 4, 40), cut=False))) == 100


def test_repeated_rows_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (7, "a b", 1), (7, "a b", 1)], "doc_id int, text string, offset int")
    placed = pack_examples(encode_examples(docs.coalesce(1)))
    assert sorted((r.doc_id or 0, r.length) for r in placed.collect())[0][0] == 0
    assert sum(r.length for r in placed.collect()) == 9
    assert dict(placed.dtypes)["doc_id"] == "int"
    assert pack_examples(encode_examples(docs.limit(0))).count() == 0
