"""Line-first cleaning: judge every line, remove the bad ones, then judge what is left.

A line fails when punctuation marks crowd its words, when it is a navigation
menu, when it is page boilerplate, or when it repeats an earlier line. A
document is rejected when its failed lines hold more than
``MAX_LOST_SHARE`` of its words. Two rules on the whole text come first: very
short texts and texts made of repeated passages are rejected outright.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.batches import byte_values, map_texts

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
MAX_LOST_SHARE = 0.5
# Marks per word from which a line of at least MIN_MARKED_WORDS words fails.
MAX_MARKS_PER_WORD = 0.6
MIN_MARKED_WORDS = 3
# A menu has at least this many entries, of at most this many words on average.
MENU_ENTRIES = 4
MENU_ENTRY_WORDS = 3

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARKS = SYMBOLS + b"!?=~^_+@\\{}[]"
_MENU_SEPARATOR = re.compile("[|»›•·]| > ".encode())
# Phrases of page furniture; they fail a line of at most BOILERPLATE_WORDS words.
BOILERPLATE_WORDS = 30
_BOILERPLATE = re.compile(
    rb"all rights reserved|privacy policy|cookie policy|terms of (use|service)|accept (all )?cookies|uses cookies"
    rb"|enable javascript|click here|sign up for|subscribe to|log in to|share on|follow us|powered by",
    re.IGNORECASE,
)


def count_of(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``size`` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = np.flatnonzero([counts[w] > 1 for w in windows])
    return len(np.unique(starts[:, None] + np.arange(size)))


def line_fails(line: bytes, n_words: int) -> bool:
    """Whether punctuation, navigation or boilerplate rules refuse a line that has words."""
    if n_words >= MIN_MARKED_WORDS and count_of(line, MARKS) > MAX_MARKS_PER_WORD * n_words:
        return True
    entries = len(_MENU_SEPARATOR.findall(line)) + 1
    if entries >= MENU_ENTRIES and n_words <= (MENU_ENTRY_WORDS + 1) * entries:
        return True
    return n_words <= BOILERPLATE_WORDS and bool(_BOILERPLATE.search(line))


def judge(text: bytes) -> tuple[int, int, int, bytes]:
    """Words, repeated lines, words in failed lines, and the text without its failed lines."""
    seen: set[bytes] = set()
    total = repeats = lost = 0
    kept = []
    for line in text.split(b"\n"):
        n = len(line.split())
        if n:
            total += n
            again = line in seen
            repeats += again
            seen.add(line)
            if again or line_fails(line, n):
                lost += n
                continue
        kept.append(line)
    return total, repeats, lost, b"\n".join(kept)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document; all input columns stay, except those named like an added one.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    five-word windows that occur again), base_failed, kept and clean_text (the
    text without its failed lines). Words are separated by ASCII white space.
    A NULL or empty text has no words and is not kept; its clean_text is empty.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, clean_text string"
    )

    def judge_batch(batch):
        texts = byte_values(batch["text"])
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()
        judged = [judge(t) for t in texts]
        repeated = [repeated_words(t.split()) for t in texts]
        failed = [n < MIN_WORDS or 100 * r > MAX_REPEATED_PERCENT * n for (n, *_), r in zip(judged, repeated, strict=True)]
        return {
            "n_words": [j[0] for j in judged],
            "word_chars": [n - count_of(t, SPACES) for n, t in zip(lengths, texts, strict=True)],
            "n_symbols": [count_of(t, SYMBOLS) for t in texts],
            "n_dup_lines": [j[1] for j in judged],
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": [not f and j[2] <= MAX_LOST_SHARE * j[0] for f, j in zip(failed, judged, strict=True)],
            "clean_text": [j[3].decode() for j in judged],
        }

    return map_texts(docs, judge_batch, schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text", "clean_text")
