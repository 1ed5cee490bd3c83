"""A hidden Markov language model of a corpus, and the exact likelihood of texts under it.

The model's alphabet holds the most frequent words and, for all others, classes
by word ending. Baum-Welch counts are summed over all training texts: a first
guess comes from a bounded sample, and full passes over the corpus then make
the model. Texts are scored by the scaled forward recursion over all their
tokens. A word inside a class has its share of the class's own counts; those
of rare words are joined, not broadcast, so the vocabulary may grow freely.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, in_groups, map_texts
from ledgerline.llm.labelled import held_out
from ledgerline.session import materialize

STATES = 12
# Words with an emission of their own, and words whose counts every task holds.
ALPHABET, HELD_COUNTS = 1 << 14, 1 << 17
ENDINGS = 64
# Texts of the sample for the first guess, its rounds, and full passes over the corpus.
SAMPLE_TEXTS, SAMPLE_ROUNDS, PASSES = 400, 15, 2
# Training cuts the corpus into windows of this many tokens, which run side by side.
WINDOW = 64
SMOOTHING, DISCOUNT = 0.1, 0.75
# Distinct words that a counting task gathers before it hands them on.
GATHERED = 300_000


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts: word, n."""

    def count(batches):
        def rows():
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for group in in_groups(batches, "text"):
            for text in byte_values(group["text"]):
                seen.update(words(text))
            if len(seen) > GATHERED:
                yield rows()
                seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """The most frequent words, at most ``most`` of them, down to a count that takes in all words above it.

    The count comes from a small histogram, so no task sends words that the driver would drop.
    """
    level = F.floor(F.log2("n") * 32)
    least, taken = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > most:
            break
        least = row["level"]
    if least is None:
        return []
    found = counts.where(level >= least).collect()
    return sorted(((r["word"], r["n"]) for r in found), key=lambda r: (-r[1], r[0]))


class Lexicon:
    """Symbols and counts of the frequent words. Symbol 0 ends a text, endings follow, then words."""

    def __init__(self, frequent: list[tuple[str, int]]):
        self.place = {w.encode(): i for i, (w, _) in enumerate(frequent)}
        self.counts = np.array([n for _, n in frequent] + [0], dtype=np.int64)
        own = [1 + ENDINGS + i if i < ALPHABET else 1 + ending(w.encode()) for i, (w, _) in enumerate(frequent)]
        self.symbols = np.array(own + [0], dtype=np.int32)
        self.size = 1 + ENDINGS + min(ALPHABET, len(frequent))

    def encode(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the tokens and the text's end, and each token's place in the lexicon (-1: rare)."""
        place = np.fromiter((self.place.get(t, -1) for t in tokens), np.int64, len(tokens))
        symbols = np.append(self.symbols[place], np.int32(0))
        for i in np.flatnonzero(place < 0):
            symbols[i] = 1 + ending(tokens[i])
        return symbols, place


class HiddenMarkov:
    """Start, transition and emission chances of a hidden Markov model (emission: symbols x states)."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = (x.astype(np.float32) for x in (start, move, emit))

    @classmethod
    def guess(cls, counts: np.ndarray) -> HiddenMarkov:
        rng = np.random.default_rng(1)
        emit = (counts[:, None] + SMOOTHING) * rng.uniform(0.5, 1.5, (len(counts), STATES))
        move = rng.uniform(0.5, 1.5, (STATES, STATES)) + 4 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkov:
        start, move, emit = start + 0.01, move + 0.01, emit + SMOOTHING / STATES
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def expected_counts(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of start states, moves and emissions in a stream of symbols, window by window."""
        starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((len(self.emit), STATES))
        full = len(symbols) // WINDOW * WINDOW
        for part in (symbols[:full].reshape(-1, WINDOW), symbols[full:].reshape(1, -1)):
            for rows in np.array_split(part, len(part) // 4096 + 1) if part.size else []:
                chance = self.emit[rows.T]
                forward = np.empty_like(chance)
                scale = np.empty(chance.shape[:2] + (1,), np.float32)
                for t in range(len(chance)):
                    now = (forward[t - 1] @ self.move if t else self.start) * chance[t]
                    scale[t] = np.maximum(now.sum(axis=1, keepdims=True), 1e-30)
                    forward[t] = now / scale[t]
                backward = np.ones_like(forward[0])
                for t in range(len(chance) - 1, 0, -1):
                    ahead = chance[t] * backward / scale[t]
                    forward[t] *= backward
                    moves += forward[t - 1].T @ ahead * self.move
                    backward = ahead @ self.move.T
                forward[0] *= backward
                starts += forward[0].sum(axis=0)
                flat = rows.T.ravel()
                for k in range(STATES):
                    emits[:, k] += np.bincount(flat, forward[:, :, k].ravel(), len(emits))
        return starts, moves, emits

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log-likelihood of each whole symbol sequence, by the scaled forward recursion."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        flat = np.concatenate([texts[i] for i in order])
        total = np.zeros(len(texts))
        live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        state = None
        for t, n in enumerate(live):
            now = (state[:n] @ self.move if t else self.start) * self.emit[flat[firsts[:n] + t]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            state = now / scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def train(docs: DataFrame, lexicon, counts: np.ndarray) -> HiddenMarkov:
    """Fit the model to all texts of ``docs``; ``lexicon`` is a broadcast Lexicon, ``counts`` its symbols' counts."""
    sample = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).select("text").collect()
    stream = [lexicon.value.encode(words((r[0] or "").encode()))[0] for r in sample]
    model = HiddenMarkov.guess(counts)
    for _ in range(SAMPLE_ROUNDS if stream else 0):
        model = HiddenMarkov.from_counts(*model.expected_counts(np.concatenate(stream)))
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches, shared=shared):
            total = None
            for group in in_groups(batches, "text"):
                stream = [lexicon.value.encode(words(t))[0] for t in byte_values(group["text"])]
                found = shared.value.expected_counts(np.concatenate(stream))
                total = found if total is None else tuple(a + b for a, b in zip(total, found, strict=True))
            if total is not None:
                table = np.vstack([total[0], total[1], total[2]])
                used = np.flatnonzero(table.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)], ["line", *columns])

        schema = "line long, " + ", ".join(f"{c} double" for c in columns)
        sums = docs.select("text").mapInArrow(expect, schema).groupBy("line").agg(*[F.sum(c).alias(c) for c in columns])
        table = np.zeros((1 + STATES + lexicon.value.size, STATES))
        for row in sums.collect():
            table[row[0]] = row[1:]
        model = HiddenMarkov.from_counts(table[0], table[1 : 1 + STATES], table[1 + STATES :])
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur
    in the training texts), train_tokens, base_score (log10 probability under
    smoothed word counts) and score (under the hidden Markov model). All words
    that training texts lack count as one more word, in both scores. A NULL
    text is empty and consists of its end.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), training.alias("training"))
    learned = docs.where("training")
    counts = materialize(count_words(learned), "word_counts")
    n_texts = learned.count()
    n_words, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts, HELD_COUNTS)
    lexicon = spark.sparkContext.broadcast(Lexicon(frequent))
    total = n_words + n_texts
    size = total + SMOOTHING * (n_kinds + (n_texts > 0) + 1)

    # Tokens and different words per ending, without the words that have an emission of their own.
    class_of = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % ENDINGS
    in_class, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy(class_of.alias("c")).agg(F.sum("n"), F.count("*")).collect():
        in_class[row[0]], kinds[row[0]] = row[1:]
    for word, n in frequent[:ALPHABET]:
        in_class[ending(word.encode())] -= n
        kinds[ending(word.encode())] -= 1
    own = [n for _, n in frequent[:ALPHABET]]
    model = spark.sparkContext.broadcast(train(learned, lexicon, np.array([n_texts, *in_class, *own], dtype=float)))
    of_class = np.maximum(in_class, 1e-9)
    new_word = np.where(in_class > 0, np.log10(np.maximum(DISCOUNT * kinds, 1e-9) / of_class), 0.0)

    def score(batch):
        encoded, rare, classes, base, known, inside = [], [], [], [], [], []
        held = lexicon.value.counts
        for text in byte_values(batch["text"]):
            tokens = words(text)
            symbols, place = lexicon.value.encode(tokens)
            encoded.append(symbols)
            here = place >= 0
            n = np.append(held[place[here]], n_texts)
            base.append(np.log10((n + SMOOTHING) / size).sum())
            known.append(int(here.sum()) + (n_texts > 0))
            member = place >= ALPHABET
            inside.append(np.log10((held[place[member]] - DISCOUNT) / of_class[symbols[:-1][member] - 1]).sum())
            at = np.flatnonzero(~here)
            rare.append([tokens[i].decode() for i in at])
            classes.append(symbols[at] - 1)
        return {
            "n_tokens": [len(s) for s in encoded],
            "known": known,
            "base": base,
            "model": model.value.log10_likelihoods(encoded) + inside,
            "rare": rare,
            "classes": classes,
        }

    added = "n_tokens long, known long, base double, model double, rare array<string>, classes array<int>"
    scored = map_texts(docs, score, added, keep=["doc_id"]).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scored")
    each = scored.select("row", F.explode(F.arrays_zip("rare", "classes")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.classes")
    each = each.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))

    def constant(values: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("classes") + 1)

    seen = F.log10(F.greatest(F.col("n") - DISCOUNT, F.lit(1e-9))) - constant(np.log10(of_class))
    rest = each.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"),
        F.sum(F.log10((F.col("n") + SMOOTHING) / size)).alias("more_base"),
        F.sum(F.when(F.col("n") > 0, seen).otherwise(constant(new_word))).alias("more_model"),
    )
    zero = F.lit(0.0)
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("model") + F.coalesce("more_model", zero)).alias("score"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document; a tenth of the corpus is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, ~held_out(10, 0)).withColumn("held_out", held_out(10, 0))
