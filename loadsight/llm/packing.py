"""Packing of tokenised documents into training sequences of fixed length, by best-fit decreasing."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadsight.llm.common import read_documents, slices, stored

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECES_PER_TASK = 100_000  # pieces that one task packs among each other
CACHED_WORDS = 300_000

# How this kind of vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for single bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class WordCache:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word once.

    No token reaches from a word into the space after it, so a text cut before
    single spaces has the ids of its words. Texts with other white space
    around a cut are encoded whole.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, self.special = _byte_letters(), {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in x): i for x, i in content["model"]["vocab"].items() if x not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.apart = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.known: dict[str, bytes | None] = {}

    def _word(self, word: str) -> bytes | None:
        """Ids of a space and ``word``, as 32-bit integers; None if the text must be encoded whole."""
        if not word or word != word.strip() or self.apart.search(word):
            return None
        return array("I", self.words.encode_ordinary(" " + word)).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit integers; null counts as empty."""
        out = []
        for text in texts:
            # The leading word has no space before it; it is encoded by itself.
            first, *rest = (text or "").split(" ")
            known = self.known
            for word in rest:
                if word not in known:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                        known.update({x: self._word(x) for x in set(rest)})
                    known[word] = self._word(word)
            ids = [known[word] for word in rest]
            if None in ids or first != first.strip() or not first or self.apart.search(first):
                out.append(array("I", self.whole.encode(text or "", add_special_tokens=False).ids).tobytes())
            else:
                out.append(array("I", self.words.encode_ordinary(first)).tobytes() + b"".join(ids))
        return out


@cache
def _encoder(path: str) -> WordCache:
    return WordCache(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, add ``end_id``, and cut what is longer than ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` of each piece. The first piece takes the remainder, so all
    others are full. A null or empty text is one piece of the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = array("I", [end_id]).tobytes()
        for part in slices(batches, "text"):
            rows, columns = [], ([], [], [], [])
            for row, ids in enumerate(_encoder(tokenizer_file).encode(part["text"].to_pylist())):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    for column, value in zip(columns, (piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))):
                        column.append(value)
            arrays = [pa.array(columns[0], pa.int32()), *(pa.array(x, pa.int64()) for x in columns[1:])]
            yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(rows)), *arrays],
                                             names=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")
            .withColumnRenamed("id", id_column))


class OpenBins:
    """Open sequences by room left, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open sequences below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, room: int, number: int) -> None:
        if room:
            self.bins[room].append(number)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the sequence with the least room of ``length`` or more."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must not increase."""
    bins, count = OpenBins(capacity), 0
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = bins.take(length)
        if found is None:
            found, count = (capacity, count), count + 1
        room, numbers[i] = found
        offsets[i] = capacity - room
        bins.put(room - length, found[1])
    return numbers, offsets


def pack(pieces: DataFrame, id_column: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to token pieces of at most ``capacity`` tokens.

    Full pieces and remainders are dealt evenly over tasks of about 100,000
    pieces; each task packs its own, so a sequence never spans two tasks and
    at most a few sequences per task stay open. The result depends only on
    the rows. An empty table gives an empty result.
    """
    held = stored(pieces, "token-pieces")
    tasks = held.count() // PIECES_PER_TASK + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [x for x in batches if x.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            table = table.sort_by([("length", "descending"), (id_column, "ascending"), ("piece", "ascending"),
                                   ("ids_crc32", "ascending")])
            numbers, offsets = best_fit(table["length"].to_numpy(), capacity)
            numbers += TaskContext.get().partitionId() << 33
            table = table.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))
            yield from table.combine_chunks().to_batches(max_chunksize=10_000)

    kind = held.schema[id_column].dataType.simpleString()
    return (held.repartition(tasks, id_column, "piece", "ids_crc32")
            .mapInArrow(run, f"`{id_column}` {kind}, {PIECES}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All stored documents, tokenised and packed; the vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return pack_texts(read_documents(spark, tables_dir), tokenizer_dir)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into as few sequences of 1024 tokens as best fit finds."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(token_pieces(docs, os.path.join(folder, "byte_bpe_50k.json")))
