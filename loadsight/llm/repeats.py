"""Finding every stretch of a corpus that also stands elsewhere, down to a minimum length.

A window is ``length`` consecutive units (words or bytes) of one document. Each
window has an anchor: of the short grams in it, the one with the smallest hash.
Equal windows have the same anchor at the same place, so it is enough to
compare windows that share an anchor. Neighbouring windows mostly share theirs
and are handled as one run; the units that a run spans are its context.

1. Runs are found document by document, and sorted by anchor and context.
   Runs with equal contexts are repeated as a whole.
2. Where one anchor has different contexts, these are fetched from the texts and
   handed to a matcher, which finds the windows that they have in common.
3. The repeated windows of a document are put together and cut from its text.

A document is known by its id and a hash of its text, so repeated ids do no harm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsight.llm.common import slices, stored, whole_groups

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = 31  # of a hash, which make room for the position in a slice
SHARD_BYTES = 2 << 20  # contexts that a matcher gets at once
CROWD = 5_000  # different contexts of one anchor from which on its windows are compared by their hashes


class Units(NamedTuple):
    """How texts are cut into units, and how long a repeated stretch must be."""

    length: int  # units in a window
    gram: int  # units in an anchor, a power of two
    split: Callable[[str], tuple[np.ndarray, Callable[[int, int], bytes]]]  # codes, and the bytes of units a .. b - 1
    match: Callable[[list[bytes], int], list[np.ndarray]]  # contexts, length -> first units of their common windows
    join: Callable[[str, np.ndarray], bytes]  # the text's units where the mask is true


def find_runs(codes: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, the first window's start, and the number of windows.

    ``codes`` holds the units of several documents, which end at ``ends``.
    """
    empty = np.zeros(0, np.int64)
    if len(codes) < length:
        return empty.view(np.uint64), empty, empty
    hashes, width = codes, 1
    factor = MULTIPLIER
    while width < gram:
        hashes = hashes[:-width] * factor + hashes[width:]
        with np.errstate(over="ignore"):
            factor = factor * factor
        width *= 2
    hashes = (hashes ^ hashes >> np.uint64(31)) * MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    places = np.uint64((1 << PLACE_BITS) - 1)
    least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - gram + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    anchor = (least & places).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return empty.view(np.uint64), empty, empty
    at = anchor[starts]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(starts) != 1)])
    return hashes[at[new]], starts[new], np.diff(np.r_[new, len(starts)])


def _runs(docs: DataFrame, units: Units) -> DataFrame:
    """Runs of all documents. ``copies`` is 1, 2 for a context found twice in a slice, and 0 for its further copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            pieces = [units.split(x or "") for x in part["text"].to_pylist()]
            ends = np.cumsum([len(codes) for codes, _ in pieces])
            anchors, starts, windows = find_runs(np.concatenate([x for x, _ in pieces]), ends, units.length, units.gram)
            rows = np.searchsorted(ends, starts, side="right")
            starts = starts - np.r_[0, ends][rows]
            digest = xxhash.xxh3_64_intdigest
            contexts = np.array([digest(pieces[row][1](a, b)) for row, a, b in zip(
                rows.tolist(), starts.tolist(), (starts + windows + units.length - 1).tolist())], np.uint64)
            _, first, which, count = np.unique(contexts, return_index=True, return_inverse=True, return_counts=True)
            copies = np.where(count[which] > 1, 0, 1)
            copies[first[count > 1]] = 2
            rows = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(rows), part["text_key"].take(rows), pa.array(starts.astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(contexts.view(np.int64)),
                 pa.array(copies.astype(np.int8))],
                names=["id", "text_key", "start", "windows", "anchor", "context", "copies"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, text_key long, start int, windows int, "
                                "anchor long, context long, copies byte")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare runs sorted by anchor and context with their neighbours.

    ``repeated``: the context occurs again. ``open``: the anchor has other
    contexts too (told for the last run of each context). Only one row and the
    first context of the current anchor are carried along, whatever the size
    of a group.
    """
    held, first = None, (None, None)
    for batch in _with_end(batches):
        table = pa.Table.from_batches([x for x in (held, batch) if x is not None])
        last = batch is None
        if not table.num_rows:
            continue
        anchor, context = table["anchor"].to_numpy(), table["context"].to_numpy()
        same_anchor = anchor[1:] == anchor[:-1]
        same = same_anchor & (context[1:] == context[:-1])
        group = np.maximum.accumulate(np.where(np.r_[True, ~same_anchor], np.arange(len(anchor)), 0))
        opening = context[group]
        if first[0] == anchor[0]:
            opening[group == 0] = first[1]
        before, after = np.r_[False, same], np.r_[same, False]
        repeated = before | after | (table["copies"].to_numpy() == 2) | table["repeated"].to_numpy(zero_copy_only=False)
        is_open = ~after & ((opening != context) | np.r_[same_anchor & ~same, False])
        done = len(anchor) if last else len(anchor) - 1
        result = table.slice(0, done).drop_columns(["repeated"])
        yield from result.append_column("repeated", pa.array(repeated[:done])).append_column(
            "open", pa.array(is_open[:done])).combine_chunks().to_batches()
        if not last:
            first = int(anchor[-1]), int(opening[-1])
            at = table.schema.get_field_index("repeated")
            row = table.slice(done).combine_chunks()
            held = row.set_column(at, table.schema.field(at), pa.array([bool(before[-1])])).to_batches()[0]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    some = False
    for batch in batches:
        if batch.num_rows:
            some = True
            yield batch
    if some:
        yield None


def _compared(runs: DataFrame) -> DataFrame:
    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in runs.schema)
    return (runs.withColumn("repeated", F.lit(False)).repartition("anchor").sortWithinPartitions("anchor", "context")
            .mapInArrow(_judge, f"{kinds}, repeated boolean, open boolean"))


def _fetch(docs: DataFrame, wanted: DataFrame, units: Units) -> DataFrame:
    """The contexts of ``wanted`` runs as bytes; those of crowded anchors window by window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            columns: list[list] = [[] for _ in range(8)]
            for i, (text, runs) in enumerate(zip(part["text"].to_pylist(), part["runs"].to_pylist())):
                piece = units.split(text or "")[1]
                for x in runs:
                    a, n = x["start"], x["windows"]
                    if x["crowded"]:
                        for start in range(a, a + n):
                            # The halves of one 128-bit hash: windows count as equal only if both are.
                            high, low = divmod(xxhash.xxh3_128_intdigest(piece(start, start + units.length)), 1 << 64)
                            rows = i, start, 1, high - (1 << 63), low - (1 << 63), 2 if x["repeated"] else 1, None, True
                            for column, value in zip(columns, rows):
                                column.append(value)
                    else:
                        rows = i, a, n, x["anchor"], 0, 2 if x["repeated"] else 1, piece(a, a + n + units.length - 1), False
                        for column, value in zip(columns, rows):
                            column.append(value)
            rows = pa.array(columns[0], pa.int64())
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int8(), pa.binary(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(rows), part["text_key"].take(rows), *(pa.array(x, k) for x, k in zip(columns[1:], kinds))],
                names=["id", "text_key", "start", "windows", "anchor", "context", "copies", "content", "crowded"])

    crowds = wanted.groupBy("anchor").agg(F.count("*").alias("runs")).where(F.col("runs") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    lists = (wanted.join(crowds, "anchor", "left")
             .groupBy(F.col("id").alias("run_id"), F.col("text_key").alias("run_key"))
             .agg(F.collect_list(F.struct("start", "windows", "anchor", "repeated",
                                          F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("runs")))
    kind = docs.schema["id"].dataType.simpleString()
    return (docs.join(lists, docs.id.eqNullSafe(lists.run_id) & (docs.text_key == lists.run_key))
            .select("id", "text_key", "text", "runs")
            .mapInArrow(run, f"id {kind}, text_key long, start int, windows int, anchor long, context long, copies byte, "
                             "content binary, crowded boolean"))


def _matched(contexts: DataFrame, units: Units) -> DataFrame:
    """Windows that different contexts of an anchor have in common, as stretches start .. end - 1."""
    def shard(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(tables)
        found = units.match(table["content"].to_pylist(), units.length)
        counts = np.array([len(x) for x in found], np.int64)
        if counts.sum():
            rows = np.repeat(np.arange(len(found)), counts)
            starts = np.concatenate(found) + table["start"].to_numpy()[rows]
            new = np.r_[True, (rows[1:] != rows[:-1]) | (np.diff(starts) != 1)]
            lasts = starts[np.r_[new[1:], True]]
            table = table.select(["id", "text_key"]).take(pa.array(rows[new]))
            table = table.append_column("start", pa.array(starts[new].astype(np.int32)))
            yield from table.append_column("end", pa.array((lasts + units.length).astype(np.int32))).combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for table in whole_groups(batches, ["anchor"]):
            waiting.append(table)
            size += table["content"].nbytes
            if size > SHARD_BYTES:
                yield from shard(waiting)
                waiting, size = [], 0
        if waiting:
            yield from shard(waiting)

    kind = contexts.schema["id"].dataType.simpleString()
    return (contexts.select("id", "text_key", "start", "anchor", "content").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, f"id {kind}, text_key long, start int, end int"))


def remove_repeats(docs: DataFrame, units: Units, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every window that also starts elsewhere, in the same document or another.

    Returns the id column, ``n_units``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept`` (binary). All windows are judged on the input, so
    no copy of a repeated stretch stays. Null texts count as empty; repeated
    rows repeat each other; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    runs = stored(_runs(rows, units), "runs")
    compared = stored(_compared(runs.where("copies > 0")).where("repeated or open"), "compared-runs")
    contexts = stored(_fetch(rows, compared.where("open"), units), "contexts")
    crowded = _compared(contexts.where("crowded").drop("content", "crowded"))
    whole = (runs.where("copies != 1").select("id", "text_key", "start", "windows")
             .unionAll(compared.where("repeated").select("id", "text_key", "start", "windows"))
             .unionAll(crowded.where("repeated").select("id", "text_key", "start", "windows")))
    spans = (whole.select("id", "text_key", "start", (F.col("start") + F.col("windows") + (units.length - 1)).alias("end"))
             .unionAll(_matched(contexts.where("not crowded"), units)))
    lists = (spans.groupBy(F.col("id").alias("span_id"), F.col("text_key").alias("span_key"))
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [_cut(text, starts, ends, units) for text, starts, ends in zip(
                part["text"].to_pylist(), part["starts"].to_pylist(), part["ends"].to_pylist())]
            columns = zip(*found)
            arrays = [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([part["id"], *arrays], names=["id", "n_units", "n_removed", "n_spans", "kept"])

    return (rows.join(lists, rows.id.eqNullSafe(lists.span_id) & (rows.text_key == lists.span_key), "left")
            .select("id", "text", "starts", "ends")
            .mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, n_units long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))


def _cut(text: str, starts: list[int] | None, ends: list[int] | None, units: Units) -> tuple[int, int, int, bytes]:
    size = len(units.split(text)[0])
    change = np.zeros(size + 1, np.int64)
    if starts:
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
    stays = np.cumsum(change)[:size] == 0
    spans = int(np.count_nonzero(~stays & np.r_[True, stays[:-1]][:size]))
    return size, size - int(stays.sum()), spans, units.join(text, stays)
