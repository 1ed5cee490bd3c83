"""Near-duplicate detection by MinHash with tensored banding.

Two small collections of bands are computed for each text, and every pair of a
band from the one and a band from the other forms a table key: 256 tables
from 32 bands. Texts that share a key become candidates, and each
group of candidates is compared on full shingle sets, so every reported link
is exact. Texts with equal sets are compared once, whatever their number, and
groups too large for one task are split into blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, map_texts
from ledgerline.session import materialize

SHINGLE_WORDS = 5
# Two texts are near duplicates if their shared shingles are this percentage of all their shingles.
MIN_PERCENT = 80
# Bands in each of the two collections, and minimum hashes in a band. Two texts that share
# 80 % (85 %) of their shingles have a common table key with a probability of 0.9996 (0.99998).
BANDS, BAND_HASHES = 16, 4
# Shingles that one comparing task takes on.
BLOCK_SHINGLES = 200_000
# Rows of ids that are sent to every executor, some 60 MB; more are shuffled, together with the texts.
BROADCAST_ROWS = 1_000_000

_RANDOM = np.random.default_rng(20).integers(1, 2**63, 2 * BANDS * BAND_HASHES + 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS, _MIX, _HASH_FACTORS = _RANDOM[:14], _RANDOM[14], _RANDOM[16:]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct hashed word shingles of each text; a shorter text is one shingle, one without words none."""
    words = [t.lower().split() for t in texts]
    flat = np.empty(sum(map(len, words)), dtype=object)
    flat[:] = [w for one in words for w in one]
    hashes = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
    sets, at = [], 0
    for n in map(len, words):
        own, at = hashes[at : at + n], at + n
        size = min(n, SHINGLE_WORDS)
        if not n:
            sets.append(own)
            continue
        total = np.full(n - size + 1, size, dtype=np.uint64)
        for j in range(size):
            total += own[j : n - size + 1 + j] * _WORD_FACTORS[j]
        sets.append(np.unique(_mixed(total)))
    return sets


def with_signatures(docs: DataFrame) -> DataFrame:
    """Add n_shingles, set_hash (equal for equal shingle sets) and the two band collections."""

    def sign(batch):
        sets = shingle_sets(byte_values(batch["text"]))
        sizes = np.array([len(s) for s in sets])
        filled = np.flatnonzero(sizes)
        bands = np.zeros((len(sets), 2 * BANDS), dtype=np.uint64)
        if len(filled):
            flat = np.concatenate([sets[i] for i in filled])
            starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
            for i, factor in enumerate(_HASH_FACTORS):
                least = np.minimum.reduceat(flat * factor >> np.uint64(8), starts)
                bands[filled, i // BAND_HASHES] += least * _WORD_FACTORS[i % BAND_HASHES]
        bands = _mixed(bands).view(np.int64)
        with np.errstate(over="ignore"):
            digest = [f"{len(s)}-{int(s.sum(dtype=np.uint64)):x}-{int(_mixed(s).sum(dtype=np.uint64)):x}" for s in sets]
        return {
            "n_shingles": sizes,
            "set_hash": digest,
            "left_bands": list(bands[:, :BANDS]),
            "right_bands": list(bands[:, BANDS:]),
        }

    added = "n_shingles long, set_hash string, left_bands array<long>, right_bands array<long>"
    return map_texts(docs, sign, added, keep=[c for c in docs.columns if c != "text"])


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a, b); returns node, component.

    Each round gives every node the smallest label around it and then that
    label's own label. Rounds are written out, so lost executors cost little.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        least = around.union(labels).groupBy("node").agg(F.min("component").alias("near"))
        # A label is a node, too, and what that node has found by now is at most as large.
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        old = labels.select(F.col("node"), F.col("component").alias("old"))
        new = least.join(onward, "near").join(old, "node").select("node", F.least("near", "far").alias("component"), "old")
        seen = Observation()
        new = materialize(new, "labels", seen, F.count_if(F.col("component") != F.col("old")).alias("changed"))
        labels = new.select("node", "component")
        if not seen.get["changed"]:
            return labels


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all texts of a group which near-duplicate links connect, found on full sets.

    A text that no earlier one is linked to is compared with all others at
    once, so copies of one text cost a single comparison each. What then lies
    outside the largest set of connected texts is compared with all as well.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    parent = list(range(len(sets)))
    links, seen, asked = [], np.zeros(len(sets), dtype=bool), np.zeros(len(sets), dtype=bool)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def link(i: int) -> None:
        mine = np.zeros(len(shingles), dtype=np.int32)
        mine[codes[starts[i] : starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(mine[codes], starts)
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        seen[near], asked[i] = True, True
        for j in near.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                links.append((ids[i], ids[j]))

    for i in range(len(sets)):
        if not seen[i]:
            link(i)
    largest = np.bincount([root(i) for i in range(len(sets))]).argmax()
    for i in np.flatnonzero(~asked).tolist():
        if root(i) != root(int(largest)):
            link(i)
    return links


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all texts sharing a table key; ``classes`` has first_id and bands l and r.

    Most texts share no band with another, so only bands that occur in two
    texts are combined into keys. Each text is linked to the smallest of the
    leaders of its keys, and that one to the other leaders.
    """
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One number stands for a band and its place; the last bit tells the collection.
    numbers = F.transform(F.concat("l", "r"), lambda band, i: F.shiftleft(F.xxhash64(i, band), 1) + (i >= BANDS).cast("long"))
    bands = classes.select("first_id", F.explode(numbers).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    right = F.pmod("band", F.lit(2)) == 1
    # What is shared grows with the corpus, so it is merged in and never broadcast.
    sides = bands.join(shared.hint("merge"), "band").groupBy("first_id").agg(
        F.collect_list(F.when(~right, F.col("band"))).alias("l"), F.collect_list(F.when(right, F.col("band"))).alias("r")
    )
    sides = materialize(sides.where("size(l) > 0 and size(r) > 0").repartition(parts, "first_id"), "shared-bands")

    keys = F.flatten(F.transform("l", lambda a: F.transform("r", lambda b: F.xxhash64(a, b))))
    keyed = sides.select("first_id", F.explode(keys).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("first_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    led = keyed.join(leaders.hint("merge"), "key").groupBy("first_id").agg(F.collect_set("leader").alias("leaders"))
    ends = F.explode(F.array_append("leaders", F.col("first_id")))
    return led.select(ends.alias("a"), F.array_min("leaders").alias("b")).where("a <> b").distinct()


def by_doc_id(docs: DataFrame, rows: DataFrame, label: str, how: str = "inner") -> DataFrame:
    """Join documents with ``rows`` of numbers, and leave the texts where they are while the rows are few."""
    seen = Observation()
    rows = materialize(rows, label, seen, F.count("*").alias("n"))
    return docs.join(F.broadcast(rows) if seen.get["n"] <= BROADCAST_ROWS else rows.hint("merge"), "doc_id", how)


def confirmed_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between near duplicates among candidates, found on the full shingle sets of their texts.

    ``members`` has doc_id, size (shingles) and component (the group's smallest
    doc_id). Large groups are split into blocks that all hold the group's first
    text, and its near duplicates are done with. Only if others are left are
    these, in blocks, compared with every block of the group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        sets = shingle_sets([v for column in group["text"].chunks for v in byte_values(column)])
        rows = [(i, s) for i, s in zip(group["doc_id"].to_pylist(), sets, strict=True) if len(s)]
        links = link_sets([i for i, _ in rows], [s for _, s in rows], percent) if len(rows) > 1 else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    def block(blocks):
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")

    def every(blocks):
        return F.sequence(F.lit(0), F.col(blocks) - 1)

    def blocks_of(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias(name))

    members = materialize(members.join(blocks_of(members, "blocks"), "component"), "candidates")
    first = F.when(F.col("doc_id") == F.col("component"), every("blocks")).otherwise(F.array(block("blocks")))
    placed = by_doc_id(texts, members.select("doc_id", "component", F.explode(first).alias("block")), "placed")
    links = materialize(placed.groupBy("component", "block").applyInArrow(compare, "a long, b long"), "confirmed")

    split = members.where("blocks > 1")
    if split.isEmpty():
        return links
    done = connected(links).where("node <> component").select(F.col("node").alias("doc_id"), "component")
    left = split.where("doc_id <> component").join(done, ["doc_id", "component"], "left_anti")
    left = materialize(left.join(blocks_of(left, "rests"), "component"), "left-over")
    rests = left.select("component", "rests").distinct()
    pairs = left.select("doc_id", "component", block("rests").alias("rest"), F.explode(every("blocks")).alias("block")).union(
        split.join(rests, "component").select("doc_id", "component", F.explode(every("rests")).alias("rest"), block("blocks").alias("block"))
    )
    again = by_doc_id(texts, pairs.distinct(), "placed-again").groupBy("component", "rest", "block")
    return links.union(again.applyInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Link documents with near-equal sets of word shingles and name the groups that links connect.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable,
    the document's own included) and kept (whether doc_id is component_id).
    Texts without words, NULL included, link with nothing. Rows without a
    doc_id link with nothing and are kept; rows that repeat a doc_id stay.
    """
    signed = materialize(with_signatures(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n"), F.first("left_bands").alias("l"), F.first("right_bands").alias("r"), F.first("n_shingles").alias("size")
    )
    classes = materialize(classes, "classes")

    groups = connected(candidate_links(classes))
    members = groups.join(classes.select(F.col("first_id").alias("node"), "size"), "node").withColumnRenamed("node", "doc_id")
    found = connected(confirmed_links(docs, members, percent))

    copies = materialize(classes.where("n > 1").select("set_hash", "first_id"), "copies")
    found = found.select(F.col("node").alias("first_id"), "component")
    placed = signed.select("doc_id", "n_shingles", "set_hash").join(copies, "set_hash", "left")
    placed = placed.withColumn("first_id", F.coalesce("first_id", "doc_id")).join(found, "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id"))
    return placed.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group; all columns stay."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct()
    return by_doc_id(docs, dropped, "dropped", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, for texts that share 85 % of their shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 85)
