from __future__ import annotations

import random
import re

from ledgerline.llm.quality_rules import apply_quality_rules

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [w[i : i + 5] for i in range(len(w) - 4)]
    covered = {i + j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), dup, len(covered)


def test_counts_match_brute_force(make_docs):
    rng = random.Random(2)
    pool = ["a", "bé", "#x", "日本", " ", "c|", "\n", "\n\n", " \t", "\x0b"]
    texts = [None, "", " \n ", "a a a a a a a", *[" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(150)]]
    rows = {r.doc_id: r for r in apply_quality_rules(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == brute_force(text), text
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])


def test_bad_lines_go_and_good_documents_stay(make_docs):
    prose = "The committee met on Monday and agreed on the plan for the coming year."
    other = "Its members will publish a longer report once the figures are complete."
    texts = [
        f"{prose}\nHome | News | Sport | About us | Contact\n{other}\n© 2020 Example. All rights reserved.\nFigures follow.\nFigures follow.",
        "Home | News | Sport | About | Contact | Jobs\n" + prose[:30],
        "BUY!! NOW!! THE!! BEST!! PILLS!! ARE!! HERE!! FOR!! YOU!! TODAY!! ONLY!!",
        f"{prose}\n\n{other}",
    ]
    rows = {r.doc_id: r for r in apply_quality_rules(make_docs(texts)).collect()}
    assert [rows[i].kept for i in range(4)] == [True, False, False, True]
    assert rows[0].clean_text == f"{prose}\n{other}\nFigures follow."
    assert rows[3].clean_text == texts[3]


def test_empty_table(make_docs):
    assert apply_quality_rules(make_docs([])).count() == 0
