"""Quality by nearest-neighbour voting among labelled documents.

Each text becomes a vector of how its characters and repetitions are
distributed, reduced to its main directions (latent semantic analysis). The
labelled vectors are a bounded sample that every task receives; each document
is compared with all of them in exact blocked cosine products, and its nearest
neighbours vote with their similarity.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, map_texts
from ledgerline.llm.labelled import held_out, labelled_sample

# Labelled documents per class in the broadcast sample, and votes per document.
SAMPLE_PER_CLASS = 2500
NEIGHBOURS = 15
DIMENSIONS = 48
THRESHOLD = 0.3
# Documents compared with the sample at once.
BLOCK_ROWS = 256

# Characters by kind: small letter, capital, digit, white space, line end; others stand for themselves.
_KINDS = bytes(
    97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 10 if b == 10 else 32 if b <= 32 else b
    for b in range(256)
)
SHAPES = 1 << 11
REPEATS = 4


def text_terms(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed character shapes, then of four kinds of repetition."""
    out = np.zeros(SHAPES + REPEATS, dtype=np.float32)
    if not text:
        return out
    b = np.frombuffer(b"\n" + text.translate(_KINDS) + b"\n\n", dtype=np.uint8).astype(np.uint32)
    key = (b[:-2] * np.uint32(16384) + b[1:-1] * np.uint32(128) + b[2:]) * np.uint32(2654435769) >> np.uint32(21)
    out[:SHAPES] = np.bincount(key, minlength=SHAPES) / len(key)
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n = max(1, len(words))
    passages = Counter(zip(words, words[1:], words[2:], words[3:], strict=False))
    out[SHAPES:] = (
        sum(map(bytes.__eq__, words, words[1:])) / n,
        (sum(passages.values()) - len(passages)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        1 / n,
    )
    return np.sqrt(out)


class NeighbourVote:
    """Latent vectors of a labelled sample, and the vote of those nearest to a text."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        self.weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = terms * self.weights
        values, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.directions = np.ascontiguousarray(vectors[:, np.argsort(values)[::-1][:DIMENSIONS]], dtype=np.float32)
        self.sample, self.labels = self.place(terms), labels.astype(np.float32)

    def place(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Shares of label 1 among the neighbours; neighbours count the more, the closer they are to the nearest."""
        nearness = self.place(terms) @ self.sample.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(nearness, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(nearness, nearest, axis=1), 1e-6)
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every document; adds score (0 to 1) and predicted (1 from ``THRESHOLD`` on).

    ``labels`` (doc_id, quality) must leave out held-out documents. NULL and
    empty texts are equally far from all neighbours and get the score of an
    arbitrary but fixed few of them. Without any labels every score is 0.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)

    def terms(batch):
        return {"terms": [text_terms(t).tobytes() for t in byte_values(batch["text"])]}

    rows = map_texts(sample, terms, "terms binary", keep=["doc_id", "label"]).orderBy("doc_id").collect()
    vote = None
    if rows:
        vote = NeighbourVote(np.stack([np.frombuffer(r["terms"], np.float32) for r in rows]), np.array([r["label"] for r in rows]))
    vote = docs.sparkSession.sparkContext.broadcast(vote)

    def score(batch):
        texts, scores = byte_values(batch["text"]), []
        for start in range(0, len(texts), BLOCK_ROWS):
            block = np.stack([text_terms(t) for t in texts[start : start + BLOCK_ROWS]])
            scores += vote.value.scores(block).astype(float).tolist() if vote.value else [0.0] * len(block)
        return {"score": scores, "predicted": [int(s >= THRESHOLD) for s in scores]}

    return map_texts(docs, score, "score double, predicted int")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the corpus is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    return score_quality(docs, labels).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
