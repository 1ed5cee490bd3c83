"""Spelling variants: link the words of a corpus that one edit turns into each other.

The vocabulary is an acceptor, a finite-state machine whose paths spell its
words. Composed with a transducer that inserts, deletes or replaces one code
point, and with the acceptor again, it accepts exactly the pairs of words that
are one edit apart.

Of two such words, one half at least is the same in both. The composition is
therefore split by the paths that leave its initial state: all words with a
common half form a partition, whose acceptor holds only their other halves. The
partitions are spread over the cluster; no machine holds the whole vocabulary,
and a partition has at most as many words as their other half can be spelled in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, in_groups
from ledgerline.session import materialize

# Letters of the Latin-1 range, with the two signs that lie among them.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
# A word is a variant of a near word that is at least this many times as frequent.
DOMINANCE = 2
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000


def lower_words(text: bytes) -> list[str]:
    """The runs of letters in a UTF-8 text; only A-Z are lower-cased."""
    return LETTERS.findall(text.lower().decode())


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with at least ``min_length`` code points and ``min_count`` occurrences: word and n."""

    def to_batch(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_length]
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})

    def count(batches):
        counts = Counter()
        for group in in_groups(batches, "text"):
            for text in byte_values(group["text"]):
                counts.update(lower_words(text))
            if len(counts) > COUNTED_WORDS:
                yield to_batch(counts)
                counts.clear()
        yield to_batch(counts)

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# A state maps the next code point to the next state; "" marks the end of a word.
State = dict


def minimal_acceptor(words: list[str]) -> State:
    """The initial state of the smallest acceptor of ``words``, which must be sorted and distinct."""
    initial, register, path, previous = {}, {}, [], ""

    def share_from(depth: int) -> None:
        """States that no later word can change are replaced by equal ones seen before."""
        while len(path) > depth:
            before, label, state = path.pop()
            before[label] = register.setdefault(tuple((c, id(s)) for c, s in state.items()), state)

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(previous, word, strict=False)) if a != b), min(len(previous), len(word)))
        share_from(common)
        state = path[-1][2] if path else initial
        for label in word[common:]:
            state[label] = after = {}
            path.append((state, label, after))
            state = after
        state[""] = None
        previous = word
    share_from(0)
    return initial


def common_endings(left: State, right: State, barred: str | None = None) -> list[str]:
    """The strings that lead from both states to the end of a word and do not begin with ``barred``."""
    found, todo = [], [({c: s for c, s in left.items() if c != barred}, right, "")]
    while todo:
        left, right, ending = todo.pop()
        for label, after in left.items():
            if label in right:
                if label:
                    todo.append((after, right[label], ending + label))
                else:
                    found.append(ending)
    return found


def one_edit_pairs(initial: State) -> Iterator[tuple[str, str]]:
    """Pairs accepted by acceptor, one-edit transducer and acceptor: each once, a shorter word first.

    Up to the edit both words follow the same path, so a composed state is one
    state of the acceptor; after it, it is a pair of them, whose endings are
    found once for all paths that lead there.
    """
    endings = {}

    def after_edit(left: State, right: State, barred: str | None = None) -> list[str]:
        key = id(left), id(right), barred
        if key not in endings:
            endings[key] = common_endings(left, right, barred)
        return endings[key]

    todo = [(initial, "")]
    while todo:
        state, path = todo.pop()
        steps = [(label, after) for label, after in state.items() if label]
        for i, (label, after) in enumerate(steps):
            todo.append((after, path + label))
            for other, elsewhere in steps[:i]:
                for ending in after_edit(elsewhere, after):
                    yield path + other + ending, path + label + ending
            # A code point inserted into a run of its like counts as the last of them.
            for ending in after_edit(state, after, label):
                yield path + ending, path + label + ending


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Words one edit apart: word, near and near_n (how often ``near`` occurs), in both directions.

    ``words`` has word (distinct, at least ``min_length`` code points) and n.
    """
    size = F.length("word")

    def halves(shorter):
        """The word as part of a pair whose shorter word has this many code points."""
        half = F.floor(shorter / 2).cast("int")
        rest = shorter - half
        first = F.struct(
            F.lit(True).alias("starts"), shorter.alias("shorter"), F.substring("word", F.lit(1), half).alias("half"),
            F.substring("word", half + 1, size).alias("other"),
        )
        last = F.struct(
            F.lit(False).alias("starts"), shorter.alias("shorter"), F.substring("word", size - rest + 1, rest).alias("half"),
            F.substring("word", F.lit(1), size - rest).alias("other"),
        )
        return F.array(first, last)

    parts = F.concat(halves(size), F.when(size > min_length, halves(size - 1)).otherwise(F.array()))
    partitions = (
        words.select("n", F.inline(parts))
        .groupBy("starts", "shorter", "half")
        .agg(F.collect_list(F.struct("other", "n")).alias("members"))
        .where(F.size("members") > 1)
    )

    def enumerate_pairs(batches):
        for batch in batches:
            members = batch["members"]
            others, counts = members.flatten().field("other").to_pylist(), members.flatten().field("n").to_pylist()
            ends = np.cumsum(members.value_lengths()).tolist()
            made, begin = ([], [], []), 0
            for starts, shorter, half, end in zip(*(batch[c].to_pylist() for c in ("starts", "shorter", "half")), ends, strict=True):
                n = dict(zip(others[begin:end], counts[begin:end], strict=True))
                begin = end
                for a, b in one_edit_pairs(minimal_acceptor(sorted(n))):
                    # Two longer words meet where they are the shorter ones; equal first halves meet there.
                    if len(a) + len(half) > shorter or not starts and b.startswith(a):
                        continue
                    left, right = (half + a, half + b) if starts else (a + half, b + half)
                    for column, values in zip(made, ((left, right), (right, left), (n[b], n[a])), strict=True):
                        column.extend(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[0], pa.string()), pa.array(made[1], pa.string()), pa.array(made[2], pa.int64())], names=["word", "near", "near_n"]
            )

    return partitions.mapInArrow(enumerate_pairs, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; ``forms`` has word and form, the result word and root.

    Each round doubles the steps taken, and forms grow in frequency, so the
    rounds are few. They are written out, so lost executors cost little.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        seen = Observation()
        moved = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        reached = materialize(moved, "forms", seen, F.count("further").alias("moved")).select("word", "root")
        if not seen.get["moved"]:
            return reached


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent enough word of the texts with the form that it is a variant of.

    Returns word, form (the most frequent word one edit away, the first in
    code-point order among equals, if it is at least twice as frequent; else
    NULL), root (the last form that forms lead to, or the word itself), n
    (occurrences), n_near (words one edit away) and form_n. NULL and empty texts
    hold no words; repeated rows count as often as they occur. Only ``text`` is read.
    """
    words = materialize(word_counts(docs, min_length, min_count), "words")
    near = near_words(words, min_length).select("word", F.lit(None).cast("long").alias("n"), F.struct(-F.col("near_n"), F.col("near")).alias("near"))
    own = words.select("word", "n", F.lit(None).cast(near.schema["near"].dataType).alias("near"))
    # A word's own row and its near words meet in one shuffle.
    found = own.union(near).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("best"))
    best_n, best = -F.col("best").getField("col1"), F.col("best").getField("near")
    dominated = best_n >= DOMINANCE * F.col("n")
    found = materialize(
        found.select("word", F.when(dominated, best).alias("form"), "n", "n_near", F.when(dominated, best_n).alias("form_n")), "variants"
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
