"""SentencePiece BPE encoding with numpy: all distinct words of a slice are merged together, round by round."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache, cached_property
from heapq import heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import ragged_range, read_documents, slices

SPACE_MARK = "▁"  # stands for a space in pieces
NO_RANK = np.int64(1) << 40
LONG_WORD = 100  # letters from which a word's rounds visit only the places that change


class PieceModel:
    """Merge table of a SentencePiece BPE model with byte fallback and no text normalisation.

    Every piece holds the space mark at its start only, so words (a run of
    marks with what follows) never merge with each other and are encoded
    once each.
    """

    def __init__(self, path: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        special = {i for i in range(count) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in range(count) if i not in special}
        odd = any(model.is_unused(i) for i in range(count)) or any(SPACE_MARK in x.lstrip(SPACE_MARK) for x in pieces)
        if odd or sum(map(model.is_byte, range(count))) != 256 or model.normalize(" ﬁ ") != f"{SPACE_MARK * 2}ﬁ{SPACE_MARK}":
            raise ValueError("this kind of model is not supported")
        self.end_id, self.count = model.eos_id(), count
        self.bytes = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)], np.int32)

        # Letters without a piece of their own get numbers from count on.
        self.letter = np.arange(0x110000, dtype=np.int64) + count
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.letter[ord(piece)] = i

        def symbol(part: str) -> int | None:
            return int(self.letter[ord(part)]) if len(part) == 1 else pieces.get(part)

        rank = {x: r for r, x in enumerate(sorted({-model.get_score(i) for i in pieces.values()}))}
        rows = [(a, b, i, rank[-model.get_score(i)]) for piece, i in pieces.items() for cut in range(1, len(piece))
                if (a := symbol(piece[:cut])) is not None and (b := symbol(piece[cut:])) is not None]
        left, right, merged, ranks = np.array(sorted(rows), np.int64).T
        self.pairs, self.merged, self.ranks = left << 21 | right, merged, ranks
        # A merge may be done at all its places at once if no merge with its result comes before it.
        first_use = np.full(count, NO_RANK)
        for part in (left, right):
            known = part < count
            np.minimum.at(first_use, part[known], ranks[known])
        own, uses = np.full(count, -1, np.int64), np.bincount(np.unique(np.stack([ranks, merged]), axis=1)[0])
        own[merged] = ranks
        self.at_once = (first_use > own) & (uses[own] == 1)
        self.decimals = np.array([f"{i} " for i in range(count)], "S")
        self.decimal_sizes = np.char.str_len(self.decimals)

    def _pairs_at(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair of neighbours."""
        pair = left << 21 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK), self.merged[at]

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))

    def merge_long(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``merge`` for words of many letters, such as texts without spaces.

        Scanning such a word again for every merge would take time by the square
        of its length. Here the places of each rank are kept together; the
        ranks are taken in order, and after a merge only the two pairs that it
        made are looked at.
        """
        lengths = np.array([len(x) for x in words], np.int64)
        symbols = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        ends = np.cumsum(lengths)
        after[ends - 1] = before[ends - lengths] = -1
        alive = np.ones(len(symbols), bool)
        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def wait(places: np.ndarray) -> None:
            """Put the pairs that start at ``places`` with those of their rank."""
            places = places[places >= 0]
            places = places[after[places] >= 0]
            ranks, _ = self._pairs_at(symbols[places], symbols[after[places]])
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.r_[0, cuts]].tolist() if len(ranks) else (), np.split(places, cuts)):
                if rank < NO_RANK:
                    if rank not in waiting:
                        heappush(queue, rank)
                    waiting.setdefault(rank, []).append(group)

        def join(place: int, result: int) -> None:
            gone = after[place]
            symbols[place], after[place], alive[gone] = result, after[gone], False
            if after[place] >= 0:
                before[after[place]] = place

        def one_by_one(places: list[int], rank: int) -> np.ndarray:
            """Merge from the left, each time with all merges that come before the next place; returns the places touched."""
            touched = []
            for place in places:
                near = [(rank, place)]
                while near:
                    wanted, at = heappop(near)
                    if not alive[at] or after[at] < 0:
                        continue
                    found = self._by_pair.get(int(symbols[at]) << 21 | int(symbols[after[at]]))
                    if found is None or found[0] != wanted:
                        continue
                    join(at, found[1])
                    touched += (x := int(before[at])), at
                    for start in (x, at):
                        if start >= 0 and after[start] >= 0:
                            new = self._by_pair.get(int(symbols[start]) << 21 | int(symbols[after[start]]))
                            if new is not None and new[0] <= rank:
                                heappush(near, (new[0], start))
            return np.unique(np.array(touched, np.int64))

        wait(np.arange(len(symbols)))
        while queue:
            rank = heappop(queue)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[alive[places] & (after[places] >= 0)]
            ranks, results = self._pairs_at(symbols[places], symbols[after[places]])
            places, results = places[ranks == rank], results[ranks == rank]
            if not len(places):
                continue
            if not self.at_once[results].all():
                touched = one_by_one(places.tolist(), rank)
                wait(touched[alive[touched] & (touched >= 0)])
                continue
            # In a run of overlapping places, every other one counts from the left.
            run_start = np.r_[True, after[places[:-1]] != places[1:]]
            offset = np.arange(len(places)) - np.maximum.accumulate(np.where(run_start, np.arange(len(places)), 0))
            places, results = places[offset % 2 == 0], results[offset % 2 == 0]
            gone = after[places]
            symbols[places], after[places], alive[gone] = results, after[gone], False
            followed = after[places] >= 0
            before[after[places[followed]]] = places[followed]
            wait(np.unique(np.r_[before[places], places]))
        owner = np.repeat(np.arange(len(words)), lengths)[alive]
        return self._with_bytes(symbols[alive], owner, len(words))

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and where those of each word but the first start.

        In each round every word merges the pair that ranks first in it, at
        its leftmost place or at all its places where that is the same; words
        without a pair leave the arrays.
        """
        lengths = np.array([len(x) for x in words], np.int64)
        text = "".join(words)
        symbols = self.letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owner = [], []
        rank, merged = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        changed = np.arange(len(symbols))
        while len(symbols):
            # Only pairs that hold a new symbol have a new rank; the last symbol of a word starts no pair.
            inner = changed[changed < len(symbols) - 1]
            inner = inner[owner[inner] == owner[inner + 1]]
            rank[changed] = NO_RANK
            rank[inner], merged[inner] = self._pairs_at(symbols[inner], symbols[inner + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            chosen = np.flatnonzero((rank == best) & (best < NO_RANK))
            first = np.r_[True, owner[chosen][1:] != owner[chosen][:-1]][:len(chosen)]
            # In a run of overlapping places, every other one counts from the left.
            run_start = np.r_[True, np.diff(chosen) != 1][:len(chosen)]
            offset = np.arange(len(chosen)) - np.maximum.accumulate(np.where(run_start, np.arange(len(chosen)), 0))
            chosen = chosen[first | (self.at_once[merged[chosen]] & (offset % 2 == 0))]
            symbols[chosen] = merged[chosen]
            finished = best == NO_RANK
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            stays = ~finished
            stays[chosen + 1] = False
            new = np.zeros(len(symbols), bool)
            new[chosen] = new[np.maximum(chosen - 1, 0)] = True
            symbols, owner, rank, merged = symbols[stays], owner[stays], rank[stays], merged[stays]
            changed = np.flatnonzero(new[stays])
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        symbols, owner = np.concatenate(done_symbols)[order], owner[order]
        return self._with_bytes(symbols, owner, len(words))

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters without a piece by the ids of their UTF-8 bytes; also where each word but the first starts."""
        lone = np.flatnonzero(symbols >= self.count)
        if len(lone):
            spelled = [chr(x).encode() for x in (symbols[lone] - self.count).tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[lone] = [len(x) for x in spelled]
            places = ragged_range((np.cumsum(sizes) - sizes)[lone], sizes[lone])
            symbols, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
            symbols[places] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols.astype(np.int32), np.searchsorted(owner, np.arange(1, words))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """For each text its ids with the end id: as 32-bit integers, and as decimal numbers joined by spaces."""
        split: list[list[str]] = []
        for text in texts:
            marked = (text or "").replace(" ", SPACE_MARK)
            words = marked.split(SPACE_MARK) if marked else []
            if "" in words:  # the first mark of a word is left out of its key
                words = [x[1:] for x in re.findall(f"{SPACE_MARK}+[^{SPACE_MARK}]*", SPACE_MARK + marked)]
            split.append(words)
        distinct = dict.fromkeys(chain.from_iterable(split))
        groups = [x for x in distinct if len(x) < LONG_WORD], [x for x in distinct if len(x) >= LONG_WORD]
        found, sizes = [np.array([self.end_id], np.int32)], [np.ones(1, np.int64)]
        for merge, group in zip((self.merge, self.merge_long), groups):
            if group:
                ids, cuts = merge([SPACE_MARK + x for x in group])
                found.append(ids)
                sizes.append(np.diff(np.r_[0, cuts, len(ids)]))
        # Each text is a row of word numbers; the end id is word 0.
        number = dict(zip(chain(*groups), count(1)))
        counts = np.array([len(x) for x in split], np.int64)
        ends = np.cumsum(counts + 1)
        words = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
        inside = np.ones(len(words), bool)
        inside[ends - 1] = False
        words[inside] = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        size = np.concatenate(sizes)
        ids = np.concatenate(found)[ragged_range((np.cumsum(size) - size)[words], size[words])]
        id_ends = np.cumsum(size[words])[ends - 1]

        letters = self.decimals[ids].view(np.uint8)
        letter_ends = np.cumsum(self.decimal_sizes[ids])[id_ends - 1]
        packed, spelled = ids.tobytes(), letters[letters != 0].tobytes()
        return [(packed[4 * a:4 * b], spelled[x:y - 1]) for a, b, x, y in zip(
            [0, *id_ends[:-1].tolist()], id_ends.tolist(), [0, *letter_ends[:-1].tolist()], letter_ends.tolist())]


@cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _per_text(docs: DataFrame, id_column: str, value_column: str, work, kinds: str) -> DataFrame:
    """Apply ``work`` (a column of values -> arrays by name) to slices of the rows, and keep the id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "value") if text else batches:
            found = work(part["value"])
            yield pa.RecordBatch.from_arrays([part["id"], *found.values()], names=["id", *found])

    rows = docs.select(F.col(id_column).alias("id"), F.col(value_column).alias("value"))
    text = rows.schema["value"].dataType.simpleString() == "string"
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {kinds}")
            .withColumnRenamed("id", id_column))


def encode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``ids`` of each whole text, with the end id last; a null text has only the end id."""
    def work(texts: pa.Array) -> dict[str, pa.Array]:
        ids = [np.frombuffer(x, np.int32) for x, _ in _model(model_file).encode(texts.to_pylist())]
        return {"ids": pa.array(ids, pa.list_(pa.int32()))}

    return _per_text(docs, id_column, text_column, work, "ids array<int>")


def decode(tokens: DataFrame, model_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The id column and ``text`` that the model's library makes of each list of ids; null gives an empty text."""
    def work(ids: pa.Array) -> dict[str, pa.Array]:
        decoder = _model(model_file).library
        return {"text": pa.array([decoder.decode(x or []) for x in ids.to_pylist()], pa.string())}

    return _per_text(tokens, id_column, ids_column, work, "text string")


def round_trip_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text within one task: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    def work(texts: pa.Array) -> dict[str, pa.Array]:
        model = _model(model_file)
        counts, ids_digests, text_digests = [], [], []
        for ids, decimals in model.encode(texts.to_pylist()):
            counts.append(len(ids) // 4)
            ids_digests.append(hashlib.sha256(decimals).hexdigest())
            text = model.library.decode(np.frombuffer(ids, np.int32).tolist())
            text_digests.append(hashlib.sha256(text.encode()).hexdigest())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_digests, pa.string()),
                "decoded_sha256": pa.array(text_digests, pa.string())}

    return _per_text(docs, id_column, text_column, work, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every stored document; the model lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_documents(spark, tables_dir), os.path.join(folder, "piece_bpe_32k.model"))
