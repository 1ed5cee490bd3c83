"""Benchmark decontamination: find passages of test items in training texts and remove them.

Every test item is cut into windows of consecutive normalised words. The
windows' hashes are broadcast, each training text is scanned once, and every
hash hit is verified word by word. Broadcasts are bounded: a benchmark larger
than ``BLOCK_CHARS`` is scanned in several blocks, one after another, and the
hits of all blocks are united.
"""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, map_texts, text_apart, whole_row
from ledgerline.session import materialize

WINDOW_WORDS = 10
# Characters of benchmark text in one broadcast block.
BLOCK_CHARS = 20_000_000

# Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


class WindowIndex:
    """The distinct word windows of a set of test items, findable by hash."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        owners: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for owner, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normalised_words(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                found = owners.setdefault(size, {}).setdefault(tuple(words[start : start + size]), [])
                if not found or found[-1] != owner:
                    found.append(owner)
        self.by_length = {size: self._table(size, windows) for size, windows in owners.items()}

    @staticmethod
    def _table(size: int, windows: dict):
        """Multipliers, sorted hashes, word ids and owners; multipliers are redrawn until no two windows collide."""
        ids, owners = np.array(list(windows), dtype=np.uint64), list(windows.values())
        for seed in range(100):
            factors = np.random.default_rng(seed).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            hashes = (ids * factors).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            if (np.diff(hashes[order]) > 0).all():
                return factors, hashes[order], ids[order], [owners[i] for i in order]
        raise ValueError("no collision-free hash found")

    def scan(self, words: np.ndarray) -> list[tuple[np.ndarray, int, list[list[int]]]]:
        """Per window length: start positions of verified hits, the length and each hit's owners."""
        found = []
        known = np.concatenate([[0], np.cumsum(words > 0)])
        for size, (factors, hashes, ids, owners) in self.by_length.items():
            if len(words) < size:
                continue
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            key = np.zeros(len(at), dtype=np.uint64)
            for j in range(size):
                key += words[at + j] * factors[j]
            place = np.minimum(np.searchsorted(hashes, key), len(hashes) - 1)
            hit = hashes[place] == key
            at, place = at[hit], place[hit]
            same = (words[at[:, None] + np.arange(size)] == ids[place]).all(axis=1)
            found.append((at[same], size, [owners[p] for p in place[same]]))
        return found


def _scan_batch(index: WindowIndex, texts: list[bytes]):
    """Per text: number of words, flat [start, end) word spans that windows cover, and owners' ids."""
    tokens = [normalised_words(t) for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in tokens])]).astype(np.int64)
    words = np.zeros(starts[-1], dtype=np.uint64)  # a 0 between texts keeps windows inside one text
    for start, t in zip(starts, tokens, strict=False):
        words[start : start + len(t)] = np.fromiter(map(index.vocabulary.get, t, repeat(0)), np.uint64, len(t))
    edges, items = np.zeros(len(words) + 1, dtype=np.int64), [set() for _ in texts]
    for at, size, owners in index.scan(words):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
        for text, found in zip(np.searchsorted(starts, at, side="right") - 1, owners, strict=True):
            items[text].update(found)
    covered = np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)
    change = np.flatnonzero(np.diff(covered))
    spans: list[list[int]] = [[] for _ in texts]
    for begin, end in zip(change[::2], change[1::2], strict=True):
        text = int(np.searchsorted(starts, begin, side="right")) - 1
        spans[text] += [int(begin - starts[text]), int(end - starts[text])]
    return [len(t) for t in tokens], spans, [sorted({index.items[i] for i in s}) for s in items]


def _united(a: list[int], b: list[int]) -> list[int]:
    """The union of two flat lists of [start, end) spans."""
    out: list[int] = []
    for begin, end in sorted([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)]):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def without_spans(text: bytes, spans: list[int]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text.translate(_TABLE))]
    kept, last = [], 0
    for begin, end in zip(spans[::2], spans[1::2], strict=True):
        kept.append(text[last : places[begin][0]])
        last = places[end - 1][1]
    return b"".join([*kept, text[last:]])


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every document with what it shares with the benchmark.

    Adds n_words, spans (flat [start, end) word positions inside an occurrence
    of a window), n_hit (words in spans), items (ids of the items found, as
    strings in order) and clean_text (the text without its spans) to the
    columns of ``docs``; an input column of such a name is replaced. An item
    of fewer than ``window`` words is one window. Items and documents without
    words, NULL included, match nothing; a NULL text stays NULL. Repeated
    rows are each returned.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).where("item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    found = docs.withColumns({"spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(WindowIndex([(r[0], r[1].encode()) for r in rows], window))

        def scan(batch, index=index):
            texts = byte_values(batch["text"])
            n_words, spans, items = _scan_batch(index.value, texts)
            spans = [_united(a, b) if a else b for a, b in zip(batch["spans"].to_pylist(), spans, strict=True)]
            return {
                "n_words": n_words,
                "n_hit": [sum(s[1::2]) - sum(s[::2]) for s in spans],
                "spans": spans,
                "items": [sorted({*a, *b}) for a, b in zip(batch["items"].to_pylist(), items, strict=True)],
                "clean_text": [
                    without_spans(x, s).decode() if s else t.as_py()
                    for t, x, s in zip(batch["text"], texts, spans, strict=True)
                ],
            }

        added = "n_words long, n_hit long, spans array<int>, items array<string>, clean_text string"
        found = map_texts(found, scan, added)
        if block < blocks - 1:
            found = materialize(found, "overlaps")
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "spans", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove benchmark passages from a corpus; returns the columns of ``docs``.

    ``remove="documents"`` drops each document that holds a window;
    ``remove="spans"`` keeps every document and cuts the covered words out of
    its text.
    """
    wrapped = docs.select(text_apart(docs), F.col("text").cast("string").alias("text"))
    found = find_overlaps(wrapped, benchmark, window)
    if remove == "documents":
        return found.where("n_hit = 0").select(whole_row(docs)).select("row.*")
    if remove == "spans":
        return found.select(whole_row(docs), "clean_text").select(F.col("row").withField("text", F.col("clean_text")).alias("row")).select("row.*")
    raise ValueError("remove is 'spans' or 'documents'")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found and a digest of their ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
