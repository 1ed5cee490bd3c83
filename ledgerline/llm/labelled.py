"""Bounded samples of labelled documents, for classifiers that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of text that a sample may hold in all.
SAMPLE_CHARS = 24_000_000


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that no label is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, chars: int = SAMPLE_CHARS) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class: doc_id, text and label.

    Documents are taken whole and in the order of a hash of their doc_id, so
    that a bounded sample has long and short texts as the corpus has them. The
    texts of a class fill half of ``chars``; one that no longer fits is left
    out. ``labels`` should hold no held-out documents. NULL labels and
    ids do not count; of repeated labels one is taken.
    """
    named = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    ids = [named.where(F.col("label") == c).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(ids[0].union(ids[1])), "doc_id")
    sizes = chosen.select("doc_id", "label", F.coalesce(F.length("text"), F.lit(0)).alias("size"), F.xxhash64("doc_id").alias("place")).collect()
    room, kept = {0: chars // 2, 1: chars // 2}, []
    for row in sorted(sizes, key=lambda r: (r["place"], r["doc_id"])):
        if row["size"] <= room[row["label"]]:
            room[row["label"]] -= row["size"]
            kept.append(row["doc_id"])
    return chosen.where(F.col("doc_id").isin(kept)) if len(kept) < len(sizes) else chosen
