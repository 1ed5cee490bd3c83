"""Best-fit packing: fill fixed-length training sequences with whole documents.

Documents become token ids once, in parallel. What is packed is the histogram
of piece lengths, whose size is bounded by the sequence length and not by the
data: for each sequence a subset-sum bitset finds the fullest combination of
the lengths still available, and the same combination is repeated for as long
as the counts allow. Each piece then finds its place by its rank among the
pieces of its length, computed in salted groups, so no step gathers the corpus.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_texts
from ledgerline.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE tokenizers cut a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Encodes with a byte-level BPE tokenizer file, at several times the speed of its own library.

    The file's vocabulary, in which an id is also a merge's rank, is handed to
    ``tiktoken``. Texts that its pattern engine refuses, such as a million
    spaces in a row, go through ``tokenizers``; both give the same ids.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        # The file writes each byte as a visible character: itself, or one from 256 on.
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        hidden = [b for b in range(256) if b not in visible]
        to_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(to_byte.get, t)): i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.fast = Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> ByteLevelEncoder:
    """One encoder per Python worker, whatever the number of tasks that run there."""
    return ByteLevelEncoder(definition)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_token_ids(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID, keep=None) -> DataFrame:
    """Add ``ids``: the text's token ids and ``end_id``, as little-endian unsigned 32-bit numbers.

    A NULL text counts as empty and gives ``end_id`` alone. An input column
    named ``ids`` is replaced. ``keep`` names the columns to carry along, all
    by default.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    end = np.array([end_id], "<u4").tobytes()

    def encode(batch):
        encoder = shared_encoder(definition.value)
        return {"ids": [encoder.encode(t or "") + end for t in batch["text"].to_pylist()]}

    return map_texts(docs, encode, "ids binary", keep=keep)


def cut_pieces(tokens: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents longer than a sequence into full pieces; the first piece takes the remainder.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length and ids.
    """
    total = (F.octet_length("ids") / 4).cast("long")
    first = F.when(total % capacity == 0, capacity).otherwise(total % capacity)

    def piece(i):
        start = F.when(i == 0, 0).otherwise(first + (i - 1) * capacity).cast("long")
        length = F.when(i == 0, first).otherwise(capacity).cast("long")
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(i.cast("int").alias("piece"), start.alias("start"), length.alias("length"), ids.alias("ids"))

    count = F.ceil(total / capacity).cast("long")
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), count - 1), piece)
    return tokens.select("doc_id", F.explode(pieces).alias("p")).select("doc_id", "p.*")


def fullest_combination(available: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest piece included.

    ``available`` counts the pieces per length. Bit s of ``reached`` says that
    some combination of the lengths seen so far adds up to s.
    """
    longest = max(available)
    room = capacity - longest
    steps, reached = [], 1
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, take = min(available[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & mask
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, end rank, first sequence, pieces per sequence, offset)."""
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for length, k in chosen.items():
            places.append((length, used[length], used[length] + k * times, sequence, k, offset))
            used[length] += k * times
            offset += k * length
            left[length] -= k * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence_id and its offset there; all columns stay.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``) and should be
    a written table, as it is read three times. Offsets within a sequence
    have no gaps. Equal rows each get a place of their own.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c, kind in pieces.dtypes if not kind.startswith("map")]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    groups = groups.select("length", "_salt", before.alias("_before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        plan_sequences(counts, capacity), "_length long, _from long, _to long, _sequence long, _each long, _at long"
    )
    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1
    ranked = salted.withColumn("_rank", rank).join(groups, ["length", "_salt"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    mine = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    nth = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(places), mine).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_at") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def training_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packed training sequences of a corpus: one row per sequence.

    Returns sequence_id, n_tokens, doc_ids (of its pieces, in order), lengths
    (of those pieces) and ids (little-endian unsigned 32-bit numbers).
    """
    tokens = with_token_ids(docs.select("doc_id", "text"), tokenizer_path, keep=["doc_id"])
    pieces = materialize(cut_pieces(tokens, capacity), "pieces")
    # A full piece is a sequence by itself and stays where it is; these sequences count down from -1.
    full = pieces.where(F.col("length") == capacity).select(
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.col("length").alias("n_tokens"),
        F.array("doc_id").alias("doc_ids"),
        F.array("length").alias("lengths"),
        "ids",
    )
    placed = pack(pieces.where(F.col("length") < capacity), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    shared = placed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id",
        F.aggregate("p.length", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.length").alias("lengths"),
        F.aggregate("p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
    )
    return full.union(shared)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = cut_pieces(with_token_ids(docs, keep=["doc_id"])).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(materialize(pieces, "pieces"))
