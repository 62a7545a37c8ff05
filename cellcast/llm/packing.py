"""Best-fit packing of tokenized documents into sequences of bounded length.

Only documents longer than a sequence are cut. Pieces are packed best-fit decreasing: from the
longest to the shortest, each goes into the open sequence with the least room that is enough, found
in a segment tree over remaining capacities. Pieces of one length are interchangeable, so the tree
is walked once for each run of equal pieces that land in equally full sequences: the plan for a
corpus of any size comes from its length histogram, and Spark then places every piece by its rank
among those of its length.

A null or empty text is one piece with the end mark alone. Rows that repeat an id are packed like
any others.
"""

from __future__ import annotations

import functools
import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellcast.llm.components import settled
from cellcast.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2_048
END = np.zeros(1, "<u4").tobytes()

# Texts whose pieces are passed on together.
GROUP_TEXTS = 500

# Words up to this length are remembered with their ids, in about so many bytes for each worker. A
# word takes some 200 bytes besides its letters and ids.
KNOWN_LENGTH = 40
KNOWN_BYTES = 128 << 20
WORD_BYTES = 200

# Pieces that are ranked in one group.
RANK_GROUP = 500_000

PIECE = "doc_id long, piece int, start long, length long, ids binary"


# How byte-level tokenizers write bytes: printable ones as the character of that number, the others
# in order as the characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = dict(zip(sorted(set(range(256)) - PRINTABLE), range(256, 512)))
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder(dict):
    """Token ids of texts by a byte-level tokenizer that lower-cases and drops white space. No token
    spans white space, so each word is encoded once and remembered.

    Words of Latin letters, also before punctuation, go straight to the merges. All others take the
    tokenizer's whole way. What is remembered is bounded: when half of the room is full, the words
    not seen since the last time go."""

    def __init__(self, path: str, known_bytes: int = KNOWN_BYTES):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merges = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.generation = self.room = known_bytes // 2

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.ids_of(word)
        if len(word) <= KNOWN_LENGTH:
            self.room -= WORD_BYTES + len(word) + len(found)
            if self.room < 0:
                self.older, self.room = dict(self), self.generation
                self.clear()
            self[word] = found
        return found

    def ids_of(self, word: str) -> bytes:
        plain = word.rstrip(PUNCTUATION)
        lower = plain.lower()
        if lower.isalpha() and max(lower) < "\u0300":
            if not lower.isascii():
                lower = lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [token.id for token in self.merges.tokenize(lower)]
            found = struct.pack(f"<{len(ids)}I", *ids)
            if len(plain) < len(word):
                found += self[word[len(plain):]]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.cache
def word_encoder(path: str, known_bytes: int) -> WordEncoder:
    """One encoder for each Python worker, which keeps the words of its earlier tasks."""
    return WordEncoder(path, known_bytes)


def tokenize(path: str, capacity: int = CAPACITY, known_bytes: int = KNOWN_BYTES) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Token ids of each document with the end mark, cut into pieces of at most ``capacity``."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path, known_bytes)
        for batch in batches:
            for start in range(0, len(batch), GROUP_TEXTS):
                group = batch.iloc[start:start + GROUP_TEXTS]
                rows = []
                for doc_id, text in zip(group["doc_id"], group["text"]):
                    ids = encoder.encode(text) + END
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[first:first + 4 * capacity]
                        rows.append((doc_id, piece, first // 4, len(part) // 4, part))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
    return pieces


class RoomTree:
    """Segment tree over remaining capacities that finds the tightest one with open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.size
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = length + self.size
        while not self.open[node]:
            while node % 2:  # a right child: what lies to its right hangs higher up
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the right end of a level
                return None
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.size


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Packs ``counts[length]`` pieces of each length, best-fit decreasing.

    Returns runs (length, first rank, end rank, first sequence, pieces a sequence, offset): the
    pieces with these ranks fill the sequences from the first one on, so many in each."""
    tree, waiting, runs, sequences = RoomTree(capacity), defaultdict(list), [], 0

    def put(room: int, first: int, number: int) -> None:
        if number and room:
            waiting[room].append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            room = tree.tightest(length)
            if room is None:
                room, first, number = capacity, sequences, -(-(end - rank) // (capacity // length))
                sequences += number
            else:
                first, number = waiting[room].pop()
                tree.set(room, bool(waiting[room]))
            each = room // length
            taken = min(end - rank, number * each)
            full, over = divmod(taken, each)
            put(room - each * length, first, full)
            put(room - over * length, first + full, int(over > 0))
            used = full + (over > 0)
            put(room, first + used, number - used)
            runs.append((length, rank, rank + taken, first, each, capacity - room))
            rank += taken
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``. The rows
    must come from a stored table, since they are read several times."""
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    planned = plan(counts, capacity)
    groups = 1 + sum(counts.values()) // RANK_GROUP
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (grouped.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (grouped.withColumn("place", F.row_number().over(within) - 1).join(bases, ["length", "part"])
              .withColumn("rank", F.col("base") + F.col("place")))
    # At most some ten runs for each possible length. As an Arrow table they need no Python workers.
    columns = ["length", "low", "high", "first", "each", "from"]
    runs = spark.createDataFrame(pa.table({name: pa.array([run[i] for run in planned], pa.int64()) for i, name in enumerate(columns)}))
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= low and rank < high")
    return placed.select(
        *[F.col(c) for c in pieces.columns], F.expr("first + (rank - low) div each").alias("sequence_id"),
        F.expr("from + (rank - low) % each * length").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, known_bytes: int = KNOWN_BYTES) -> DataFrame:
    """Tokenizes and packs documents: one row for each piece, with a checksum of its ids. Each worker
    remembers words in up to ``known_bytes``: fewer take more time."""
    pieces = docs.select("doc_id", "text").mapInPandas(tokenize(tokenizer_file, capacity, known_bytes), PIECE)
    return pack(settled(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))), capacity)


def packing_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents into training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
