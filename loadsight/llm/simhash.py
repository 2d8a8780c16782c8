"""Near-duplicate detection: 64-bit SimHash fingerprints linked through Golay-code keys.

A fingerprint is cut into three segments of at most 23 bits. The binary Golay
code maps every 23-bit word to one codeword at distance three or less, and so
to one of 4096 codeword indices. A segment is decoded together with all words
one bit away from it, which gives one to six indices. Two segments that differ
in one bit then share the index that either decodes to, and two that differ in
two bits share the index of a word between them.

With at most four differing bits over three segments, one of these holds:

* one segment is equal, and another differs in two bits at most: the keys are
  the equal segment with an index of the other;
* two segments differ in one bit each and the third in two at most, so that
  one of its three parts is equal: the keys are an index of either of the two
  segments with that part.

Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import ragged_range, read_documents, slices, stored, whole_groups
from loadsight.llm.components import smallest_reachable

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
BLOCK = 2048  # members of one key that are compared in one piece
NEIGHBOURS = 12  # groups up to this size are compared by shifting, larger ones member by member

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash of every whole text: the id column and ``fingerprint`` (a long holding 64 bits).

    ASCII capitals are lowered; words are separated by ASCII white space. A
    bit is set when it is set in over half of the shingles' XXH64 hashes. A
    text with fewer words than a shingle is one shingle; a null or wordless
    text has fingerprint zero. Repeated rows give repeated rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = _simhash(part["text"].to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column)


def _simhash(texts: list[str | None], width: int) -> np.ndarray:
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or "").encode().translate(LOWER).split()
        if len(words) > width:
            own = [digest(b" ".join(x), HASH_SEED) for x in zip(*(words[i:] for i in range(width)))]
            hashes += own
            counts.append(len(own))
        elif words:
            hashes.append(digest(b" ".join(words), HASH_SEED))
            counts.append(1)
        else:
            counts.append(0)
    out, counts = np.zeros(len(texts), np.uint64), np.array(counts, np.int64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    hashes, counts = np.array(hashes, np.uint64), counts[filled]
    # Eight bits at a time are summed as the eight bytes of one integer, over runs short enough for a byte.
    runs = -(-counts // 255)
    starts = np.repeat(np.cumsum(counts) - counts, runs) + 255 * ragged_range(np.zeros_like(runs), runs)
    first_run = np.cumsum(runs) - runs
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums, first_run, axis=0, dtype=np.int64)
        for byte in range(8):
            out[filled] |= (2 * totals[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


@cache
def _codeword_index() -> np.ndarray:
    """For every 23-bit word, the index (top 12 bits) of the codeword at distance three or less."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    of_bit = [remainder(1 << i) for i in range(23)]
    syndrome, words = np.zeros(1 << 23, np.uint16), np.arange(1 << 23, dtype=np.uint32)
    for i, value in enumerate(of_bit):
        syndrome[(words >> np.uint32(i)) & np.uint32(1) == 1] ^= np.uint16(value)
    error = np.zeros(1 << 11, np.uint32)
    for size in (1, 2, 3):
        for places in combinations(range(23), size):
            value = 0
            for i in places:
                value ^= of_bit[i]
            error[value] = sum(1 << i for i in places)
    return ((words ^ error[syndrome]) >> np.uint32(11)).astype(np.uint16)


def _nearby(segment: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codeword indices of the words up to one bit away, as (row, index) in flat arrays."""
    flips = np.array([0, *(1 << i for i in range(width))], np.uint32)
    found = np.sort(_codeword_index()[segment[:, None] ^ flips], axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new].astype(np.int64)


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as (row, key); fingerprints up to four bits apart share one at least."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.uint32) for at, width in SEGMENTS]
    own = [_codeword_index()[x].astype(np.int64) for x in parts]
    near = [_nearby(x, width) for x, (_, width) in zip(parts, SEGMENTS)]
    rows, keys = [], []
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        at, index = near[j]
        rows.append(at)
        keys.append(kind << 40 | parts[i][at].astype(np.int64) << 12 | index)
    for i, j, third in ((0, 1, 2), (0, 2, 1), (1, 2, 0)):
        at, index = near[i]
        other, other_index = near[j]
        new = other_index != own[j][other]  # the pair of both own indices is there already
        pair = np.r_[index << 12 | own[j][at], own[i][other[new]] << 12 | other_index[new]]
        at = np.r_[at, other[new]]
        for cut, (start, bits) in enumerate(((0, 7), (7, 7), (14, 8))):
            equal = (parts[third][at].astype(np.int64) >> start) & ((1 << bits) - 1)
            rows.append(at)
            keys.append((8 + 3 * third + cut) << 40 | pair << 8 | equal)
    return np.concatenate(rows), np.concatenate(keys)


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``max_distance`` bits apart.

    Not every close pair of a group gets a row, but enough of them that the
    same fingerprints stay connected. ``prints`` has one column
    ``fingerprint`` without repeats. A key with many members is compared in
    pairs of blocks, so no task holds more than two blocks of one key.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the keys cover distances from 0 to 4")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                own = batch["fingerprint"].slice(start, 10_000).to_numpy().view(np.uint64)
                rows, keys = golay_keys(own)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows].view(np.int64))],
                                                 names=["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ("key", "low", "high")):
            own = table["fingerprint"].to_numpy().view(np.uint64)
            new = np.zeros(len(own), bool)
            for name in ("key", "low", "high"):
                values = table[name].to_numpy()
                new[1:] |= values[1:] != values[:-1]
            a, b = _links(own, np.cumsum(new), max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    # About a hundred keys come from each fingerprint, so the few files of these are dealt to all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = prints.repartition(tasks, "fingerprint").mapInArrow(expand, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / F.lit(BLOCK)).cast("int")
    # Spark takes the keys to be as few as the fingerprints and would send them to every executor, so the join is named.
    dealt = (keys.hint("merge").join(shared, "key").withColumn("blocks", blocks)
             .withColumn("own", F.expr("pmod(xxhash64(fingerprint), blocks)").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"))
    return (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(compare, "a long, b long").distinct())


def _links(prints: np.ndarray, group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs within each group of ``prints`` (groups are runs of equal ``group``)."""
    sizes = np.bincount(group)
    small = (sizes <= NEIGHBOURS)[group]
    left, right = [], []
    for step in range(1, NEIGHBOURS):
        if step >= len(prints):
            break
        near = small[step:] & (group[step:] == group[:-step])
        near &= np.bitwise_count(prints[step:] ^ prints[:-step]) <= most
        at = np.flatnonzero(near)
        left.append(prints[at])
        right.append(prints[at + step])
    starts = np.cumsum(sizes) - sizes
    for which in np.flatnonzero(sizes > NEIGHBOURS):
        rest = prints[starts[which]:starts[which] + sizes[which]]
        waiting: list[np.uint64] = []
        while len(rest):  # walk through each connected set; every member is reached once
            if not waiting:
                waiting, rest = [rest[0]], rest[1:]
            here = waiting.pop()
            near = np.bitwise_count(rest ^ here) <= most
            reached, rest = rest[near], rest[~near]
            left.append(np.full(len(reached), here, np.uint64))
            right.append(reached)
            waiting.extend(reached)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_distance`` bits apart; a document without links
    is its own component. Rows with a null id take part in links, but a null
    id is a component's id only if it has no other. An empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    rows = stored(fingerprints(docs, id_column, text_column, shingle_words)
                  .select(F.col(id_column).alias("id"), "fingerprint"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(close_pairs(prints.select("fingerprint"), max_distance))
    # What is joined here grows with the documents, so no side is gathered on the driver to be broadcast.
    rooted = (prints.hint("merge").join(roots, prints.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.select("fingerprint", "root").hint("merge").join(firsts, "root").select("fingerprint", "component_id")
    return (rows.hint("merge").join(components, "fingerprint")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every stored document."""
    return near_duplicates(read_documents(spark, tables_dir))
