"""Language identification by Bayesian fusion of text, markup and address evidence.

Four kinds of evidence vote on each document: letter sequences of its text,
the language that its markup declares, the suffix of its address, and what
else its host publishes. All counts come from grouped aggregations over the
whole corpus, with the declared languages as noisy labels: they cannot drown
the text, as wrong declarations are rare within a language. Host priors are
smoothed towards their address suffix, and those towards the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, map_texts, text_apart, whole_row
from ledgerline.llm.language_codes import language_code
from ledgerline.session import materialize

# Hashed sequences of three bytes; the size of one language's profile.
BUCKETS = 1 << 14
# How often a declared language is right, and the documents that a prior weighs.
DECLARED_RIGHT = 0.9
PRIOR_WEIGHT = 10.0
# Overlapping sequences repeat each other's evidence.
OVERLAP = 3.0
MIN_POSTERIOR = 0.5
UNKNOWN = "und"

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def sequence_buckets(text: bytes) -> np.ndarray:
    """Hash buckets of the three-byte sequences of a text's words; none for a text without letters."""
    words = text.translate(_LETTERS).split()
    if not words:
        return np.empty(0, dtype=np.int64)
    b = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    key = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435769)
    return (key >> np.uint32(18)).astype(np.int64)


def language_profiles(docs: DataFrame) -> DataFrame:
    """Counts of hashed letter sequences per declared language: declared, bucket, n."""

    def count(batches):
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["declared"].to_pylist(), byte_values(batch["text"]), strict=True):
                totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                totals[language] += np.bincount(sequence_buckets(text), minlength=BUCKETS)
        for language, n in totals.items():
            filled = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"declared": [language] * len(filled), "bucket": filled, "n": n[filled]})

    labelled = docs.where("declared is not null").select("declared", "text")
    return labelled.mapInArrow(count, "declared string, bucket long, n long").groupBy("declared", "bucket").agg(F.sum("n").alias("n"))


def host_counts(docs: DataFrame) -> DataFrame:
    """Documents per declared language of each host and of its address suffix: host, host_n, suffix_n (maps)."""

    def as_map(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("declared", "n"))).alias(name))

    counts = docs.where("declared is not null and host is not null").groupBy("host", "declared").agg(F.count("*").alias("n"))
    counts = materialize(counts.withColumn("suffix", F.substring_index("host", ".", -1)), "host_counts")
    suffixes = counts.where("suffix <> host").groupBy("suffix", "declared").agg(F.sum("n").alias("n"))
    hosts = as_map(counts, "host", "host_n").withColumn("suffix", F.substring_index("host", ".", -1))
    return hosts.join(as_map(suffixes, "suffix", "suffix_n"), "suffix", "left").drop("suffix")


def identify_languages(docs: DataFrame, declared: Column, host: Column, text: Column | None = None) -> DataFrame:
    """Find the language of every row of ``docs``.

    ``declared`` is the language that markup or metadata state, ``host`` the
    address's host or any other name of the source; both may be NULL. Returns
    ``row`` (a struct with the input columns), language and confidence (its
    posterior). Without letters, or below ``MIN_POSTERIOR``, the language is
    "und". In a corpus that declares no language at all there is nothing to
    judge by: all are "und", and texts with letters have NULL as confidence.
    """
    # The text column travels beside the row; a text made from other columns needs the whole row.
    row = text_apart(docs) if text is None else F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found_text = (F.col("text") if text is None else text).cast("string").alias("text")
    rows = docs.select(row, found_text, language_code(declared).alias("declared"), F.lower(host).alias("host"))
    # As many as there are language codes at most, whatever the size of the corpus.
    total = {r[0]: r[1] for r in rows.where("declared is not null").groupBy("declared").count().collect()}
    languages = sorted(total)
    place = {language: i for i, language in enumerate(languages)}
    profile = np.full((BUCKETS, len(languages)), 0.5, dtype=np.float32)
    for language, buckets, n in language_profiles(rows).groupBy("declared").agg(F.collect_list("bucket"), F.collect_list("n")).toLocalIterator():
        profile[buckets, place[language]] += n
    everywhere = np.array([total[x] + 1.0 for x in languages])
    everywhere /= everywhere.sum()
    model = docs.sparkSession.sparkContext.broadcast(np.log(profile / profile.sum(axis=0)) / OVERLAP)
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)

    def smoothed(counts: list | None, prior: np.ndarray) -> np.ndarray:
        own = PRIOR_WEIGHT * prior
        for language, n in counts or []:
            own[place[language]] += n
        return own / own.sum()

    def identify(batch):
        found, sure = [], []
        priors: dict[str | None, np.ndarray] = {}
        hosts, stated = batch["host"].to_pylist(), batch["declared"].to_pylist()
        for i, value in enumerate(byte_values(batch["text"])):
            buckets = sequence_buckets(value)
            if not len(buckets) or not languages:
                found.append(UNKNOWN)
                sure.append(None if len(buckets) else 0.0)
                continue
            if hosts[i] not in priors:
                priors[hosts[i]] = np.log(smoothed(batch["host_n"][i].as_py(), smoothed(batch["suffix_n"][i].as_py(), everywhere)))
            score = np.bincount(buckets, minlength=BUCKETS) @ model.value + priors[hosts[i]]
            if stated[i] is not None:
                score = score + np.log(np.where(np.arange(len(languages)) == place[stated[i]], DECLARED_RIGHT, wrong + 1e-9))
            chance = np.exp(score - score.max())
            best = int(chance.argmax())
            sure.append(float(chance[best] / chance.sum()))
            found.append(languages[best] if sure[-1] >= MIN_POSTERIOR else UNKNOWN)
        return {"language": found, "confidence": sure}

    # Written out, so that its size is known: a small table is broadcast, a large one joined with skewed hosts split.
    hosts = materialize(host_counts(rows), "hosts")
    keep = ["row", "text"] if text is None else ["row"]
    found = map_texts(rows.join(hosts, "host", "left"), identify, "language string, confidence double", keep=keep)
    return found.select(whole_row(docs) if text is None else "row", "language", "confidence")


def _kept() -> Column:
    return (F.col("language") != UNKNOWN) | F.col("confidence").isNull()


def known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents whose language cannot be told and correct ``lang`` in the others; all columns stay.

    If the corpus declares no language, all documents with letters stay as they are.
    """
    found = identify_languages(docs, F.col("lang"), F.col("source")).where(_kept())
    lang = F.when(F.col("confidence").isNull(), F.col("row.lang")).otherwise(F.col("language"))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether the corpus keeps it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    found = identify_languages(docs, F.col("lang"), F.col("source"))
    return found.select("row.doc_id", "language", "confidence", _kept().alias("kept"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its visible text, declared language and address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([A-Za-z_-]+)", 1)
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    host = F.nullif(F.regexp_extract("url", r"(?i)^\w+://([^/:?#]+)", 1), F.lit(""))
    return identify_languages(pages, declared, host, visible).select("row.page_id", "language", "confidence")
