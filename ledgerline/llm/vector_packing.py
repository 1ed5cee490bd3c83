"""Vector bin packing: fill training sequences under several limits at once.

An example takes up tokens, a segment of the attention mask and tokens that
bear loss, and a sequence has a limit for each. Of the examples at hand, the one
whose sizes point in the direction of the room that is left, by the dot product
of the two, goes next. So long answers are joined with prompts and short
examples with long ones, and no limit is used up long before the others.

Each task packs the examples of its own partition from a pool of fixed size,
which is refilled as examples leave it. Nothing is shuffled or gathered.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.batches import in_groups, map_texts, per_task

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# How the tokenizer cuts lower-cased text before merging bytes.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Encoded words that a Python worker remembers, and the longest that it hands to the fast encoder.
CACHED_WORDS, LONG_WORD = 300_000, 300
# Examples that a task chooses from.
POOL = 1024
# Pieces handed back to Spark at once.
PIECES_PER_BATCH = 1000


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class WordEncoder(dict):
    """Ids of words between white space, as encoded by a BPE tokenizer file with word ends.

    No token spans white space, so a text's ids are those of its words. The
    file's vocabulary, in which an id is also a merge's rank, is handed to
    ``tiktoken`` with NUL as the sign of a word's end. Words that it could read
    in another way go through ``tokenizers``; both give the same ids.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The file writes each byte as a visible character: itself, or one from 256 on.
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        hidden = [b for b in range(256) if b not in visible]
        to_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}

        def merged(token: str) -> bytes:
            inner = token.removesuffix("</w>")
            return bytes(map(to_byte.get, inner)) + b"\0" * (inner != token)

        ranks = {merged(t): i for t, i in self.tokenizer.get_vocab().items() if t not in self.special}
        self.fast = Encoding("word-ends", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        # Below U+0300 no characters combine, and lower-casing is the same everywhere.
        plain = len(text) <= LONG_WORD and max(text) < "\u0300" and "\0" not in text
        if plain and not any(s in text for s in self.special):
            ids = self.fast.encode_ordinary("\0".join(WORD_PATTERN.findall(text.lower())) + "\0")
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = np.asarray(ids, "<u4").tobytes()
        if len(text) <= LONG_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, whatever the number of tasks that run there."""
    return WordEncoder(definition)


def encode_examples(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Turn texts into examples: doc_id, ids and loss.

    ``ids`` are the text's ids and ``end_id`` as little-endian unsigned 32-bit
    numbers; ``loss`` has a byte for each, 1 where it bears loss. If ``docs`` has
    a column ``prompt``, its ids come before the text's and bear no loss. NULL
    counts as empty; other columns are dropped. The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    prompted = "prompt" in docs.columns

    def start():
        encoder = shared_encoder(definition.value)

        def encode(batch):
            made = {"ids": [], "loss": []}
            prompts = batch["prompt"].to_pylist() if prompted else [""] * batch.num_rows
            for prompt, text in zip(prompts, batch["text"].to_pylist(), strict=True):
                before, after = encoder.encode(prompt or ""), encoder.encode(text or "") + end
                made["ids"].append(before + after)
                made["loss"].append(bytes(len(before) // 4) + b"\1" * (len(after) // 4))
            return made

        return encode

    texts = docs.select("doc_id", *[F.col(c).cast("string").alias(c) for c in ["text", "prompt"][: 1 + prompted]])
    return map_texts(texts, per_task(start), "ids binary, loss binary", keep=["doc_id"])


class Example:
    """An example, of which the ids from ``start`` on are still to be placed."""

    __slots__ = ("ids", "key", "loss", "start")

    def __init__(self, key, ids: bytes, loss: bytes):
        self.key, self.ids, self.loss, self.start = key, ids, np.frombuffer(loss, np.uint8), 0

    def head(self, tokens: int, loss_tokens: int) -> tuple[int, int, int]:
        """Tokens, segments and loss tokens of the longest next piece within two limits."""
        bearing = np.flatnonzero(self.loss[self.start : self.start + tokens])
        if len(bearing) > loss_tokens:
            return int(bearing[loss_tokens]), 1, loss_tokens
        return min(tokens, len(self.loss) - self.start), 1, len(bearing)


Piece = tuple[Example, int, int]


def fill_sequences(examples: Iterator[Example], limits: Limits = Limits(), cut: bool = True, pool: int = POOL) -> Iterator[list[Piece]]:
    """Sequences of pieces (example, start, length) that hold all ids of ``examples`` within the limits.

    Examples too large for a sequence are always cut. With ``cut``, the last gap
    of a sequence is filled with the start of the longest example at hand.
    """
    whole = np.array(limits)
    slots: list[Example | None] = [None] * pool
    # The next piece of each example, and its tokens in all; an empty slot never fits.
    sizes, left = np.tile(whole + 1, (pool, 1)), np.zeros(pool, dtype=np.int64)

    def offer(slot: int) -> None:
        example = slots[slot]
        if example is None or example.start == len(example.loss):
            example = slots[slot] = next(examples, None)
        left[slot] = len(example.loss) - example.start if example else 0
        sizes[slot] = example.head(limits.tokens, limits.loss_tokens) if example else whole + 1

    for slot in range(pool):
        offer(slot)
    while left.any():
        room, pieces = whole.copy(), []
        while room[0] and room[1]:
            match = np.where((sizes <= room).all(axis=1), sizes @ (room / whole**2), -1.0)
            slot = int(match.argmax())
            size = sizes[slot].copy()
            if match[slot] < 0:
                slot = int(left.argmax())
                if not cut or not left[slot]:
                    break
                size = np.array(slots[slot].head(int(room[0]), int(room[2])))
                if not size[0]:
                    break
            example, length = slots[slot], int(size[0])
            pieces.append((example, example.start, length))
            example.start += length
            room -= size
            offer(slot)
        yield pieces


def power_lengths(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Cut a sequence that is not full into sequences whose lengths are powers of two."""
    total = sum(length for _, _, length in pieces)
    if total == capacity:
        yield pieces
        return
    pieces = pieces[::-1]
    while total:
        room, part = 1 << total.bit_length() - 1, []
        total -= room
        while room:
            example, start, length = pieces.pop()
            if length > room:
                pieces.append((example, start + room, length - room))
                length = room
            part.append((example, start, length))
            room -= length
        yield part


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = True) -> DataFrame:
    """Place examples (doc_id, ids, loss) in sequences within all ``limits``; one row per piece.

    Returns doc_id, start (the example's ids before the piece), length, ids and
    loss of the piece, doc_tokens (ids of the whole example), sequence_id and
    offset (without gaps, from 0). With ``cut``, examples may be cut anywhere and
    no sequence needs padding: its length is the limit or a power of two. Without
    it, only examples beyond a limit are cut, and sequences end where nothing fits.
    Examples without ids give no rows; repeated ones are placed each.
    """
    key = examples.schema["doc_id"]
    schema = StructType([key, *StructType.fromDDL(
        "start long, length long, ids binary, loss binary, doc_tokens long, sequence_id long, offset long"
    )])
    types = to_arrow_schema(schema)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        for group in in_groups(batches, "ids"):
            for row in zip(*(group[c].to_pylist() for c in ("doc_id", "ids", "loss")), strict=True):
                if row[1]:
                    yield Example(*row)

    def rows(pieces: list[Piece], sequence: int) -> Iterator[tuple]:
        offset = 0
        for example, start, length in pieces:
            ids, loss = example.ids[4 * start : 4 * (start + length)], example.loss[start : start + length].tobytes()
            yield example.key, start, length, ids, loss, len(example.loss), sequence, offset
            offset += length

    def to_batch(made: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*made, strict=True), types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=types)

    def run(batches):
        sequence, made = TaskContext.get().partitionId() << 33, []
        for filled in fill_sequences(read(batches), limits, cut):
            for pieces in power_lengths(filled, limits.tokens) if cut else [filled]:
                made += rows(pieces, sequence)
                sequence += 1
            if len(made) >= PIECES_PER_BATCH:
                yield to_batch(made)
                made = []
        if made:
            yield to_batch(made)

    return examples.select("doc_id", "ids", "loss").mapInArrow(run, schema)


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences without padding, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    placed = pack_examples(encode_examples(docs))
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
