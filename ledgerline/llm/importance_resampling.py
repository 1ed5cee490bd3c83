"""Importance resampling: draw the documents that look most like a target collection.

Texts become bags of hashed word runs. How much likelier a hash bucket is in
the target than in the corpus gives the bucket's gain; a document's weight is
the mean gain of its features. Random Gumbel noise, fixed by the document's id,
turns the highest scores into a sample without replacement in which documents
are drawn in proportion to their weights.

Words are read from UTF-8 bytes: a table of 256 bytes lower-cases A-Z and blanks
all ASCII characters but letters and digits, and splitting yields the words. The
checksum of a run of words is carried on to the next longer run.
"""

from __future__ import annotations

from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, in_groups, map_texts
from ledgerline.session import materialize

BUCKETS = 10_000
# Features are runs of 1 to this many words.
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_TABLE).split()


def run_checksums(words: list[bytes], longest: int = LONGEST_RUN) -> list[int]:
    """The CRC-32 of every run of 1 to ``longest`` words, joined by single spaces."""
    runs = list(map(crc32, words))
    found = list(runs)
    for n in range(1, min(longest, len(words))):
        runs = [crc32(word, crc32(b" ", run)) for word, run in zip(words[n:], runs, strict=False)]
        found += runs
    return found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> dict[int, int]:
    """How many features of all texts fall into each bucket; buckets without any are left out."""

    def count(batches):
        totals = Counter()
        for group in in_groups(batches, "text"):
            for text in byte_values(group["text"]):
                for checksum, n in Counter(run_checksums(split_words(text), longest)).items():
                    totals[checksum % buckets] += n
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(totals.keys(), pa.int32()), "n": pa.array(totals.values(), pa.int64())})

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket int, n long")
    return {r[0]: r[1] for r in counted.groupBy("bucket").agg(F.sum("n")).collect()}


def bucket_gains(target: dict[int, int], corpus: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, floored.

    Every bucket counts once more than seen, so that none is impossible.
    """
    all_target, all_corpus = sum(target.values()), sum(corpus.values())

    def gain(b: int) -> int:
        ratio = (target.get(b, 0) + 1) * (all_corpus + buckets) / ((corpus.get(b, 0) + 1) * (all_target + buckets))
        return floor(1000 * log(ratio))

    return np.array([gain(b) for b in range(buckets)], dtype=np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Add n_words, n_features, weight and score (weight plus noise) to every document.

    NULL and empty texts have no features and weigh 0. The noise depends on the
    seed and doc_id only; a row without a doc_id has none and its score is NULL.
    Equal rows get equal scores. Columns named like an added one are replaced.
    """
    gains = bucket_gains(bucket_counts(target, buckets, longest), bucket_counts(docs, buckets, longest), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batch):
        made = {"n_words": [], "n_features": [], "weight": []}
        for text in byte_values(batch["text"]):
            words = split_words(text)
            features = np.array(run_checksums(words, longest), dtype=np.int64)
            made["n_words"].append(len(words))
            made["n_features"].append(len(features))
            made["weight"].append(int(gains.value[features % buckets].sum()) // max(1, len(features)))
        return made

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    return map_texts(docs, weigh, "n_words long, n_features long, weight long").withColumn("score", F.col("weight") + noise)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """Rank the ``percent`` of documents with the highest scores; rank is NULL for all others.

    Documents of fewer than ``min_words`` words are neither counted nor drawn,
    nor are rows without a doc_id. Equal scores go by doc_id. All columns but
    ``text`` stay, and those of ``importance_scores`` are added.

    Scores are whole numbers within some ten thousands, so a histogram of them
    tells where the sample ends and at which rank each score begins; only drawn
    documents are shuffled, by score.
    """
    spark = docs.sparkSession
    scored = materialize(importance_scores(docs, target, buckets, longest, seed).drop("text", "rank"), "importance-scores")
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    histogram = sorted(((r[0], r[1]) for r in scored.where(able).groupBy("score").count().collect()), reverse=True)
    drawn = percent * sum(n for _, n in histogram) // 100
    starts, before = [], 0
    for score, n in histogram:
        if before >= drawn:
            break
        starts.append((score, before))
        before += n
    sample = able & (F.col("score") >= starts[-1][0]) if starts else F.lit(False)
    starts = spark.createDataFrame(starts, "score long, _before long")

    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(sample).withColumn("_place", place).join(F.broadcast(starts), "score")
    rank = (F.col("_before") + F.col("_place")).cast("long")
    ranked = ranked.withColumn("rank", F.when(rank <= drawn, rank)).select(*scored.columns, "rank")
    rest = scored.where(~F.coalesce(sample, F.lit(False)))
    return ranked.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn to resemble the benchmark, among all documents with their weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("text")
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
