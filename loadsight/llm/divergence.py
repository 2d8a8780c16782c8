"""How much the sources of a language differ in their use of words.

Terms are runs of letters (ASCII letters in lower case, and all characters
beyond ASCII). They are counted in numpy: terms of up to 8 or 16 bytes become
one or two 64-bit numbers, which are radix-sorted and counted by runs; longer
ones are sorted as bytes. All shares and distances are whole numbers, so the
results don't depend on how the texts are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsight.llm.common import read_documents, slices, stored

LEAST_DOCUMENTS = 3  # documents of a language that must hold a term
TOP_TERMS = 200
UNIT = 1_000_000_000  # shares are counted in parts of this
BLOCK_TERMS = 1024  # terms of a language that are compared in one go

LETTERS = np.zeros(256, bool)
LETTERS[0x80:] = LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def radix_order(words: Sequence[np.ndarray]) -> np.ndarray:
    """The stable order by several 64-bit words, the most significant one first; 16 bits are sorted at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and np.any(digit != digit[0]):
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(words: Sequence[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of equal words starts, its length, and the number of texts in it (``text`` ascends within a run)."""
    fresh = np.ones(len(text), bool)
    fresh[1:] = np.any([x[1:] != x[:-1] for x in words], axis=0)
    starts = np.flatnonzero(fresh)
    fresh[1:] |= text[1:] != text[:-1]
    return starts, np.diff(np.r_[starts, len(text)]), np.add.reduceat(fresh, starts, dtype=np.int64)


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Per bucket of lengths: group, term, occurrences and number of texts for each term of each group."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
    size = int(ends[-1]) if len(ends) else 0
    if not size:
        return
    letters = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + size]
    data = np.zeros(size + 16, np.uint8)
    data[:size] = LOWER[letters]
    inside = LETTERS[letters]
    edge = np.zeros(size + 1, bool)
    edge[0] = edge[ends] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    stops = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    lengths, text = stops - starts, np.searchsorted(ends, starts, side="right")
    eight = np.ndarray(size + 8, ">u8", data.data, strides=(1,))  # the eight bytes from any place on

    for width in (1, 2):
        chosen = np.flatnonzero((lengths > 8 * width - 8) & (lengths <= 8 * width))
        if len(chosen):
            words = [eight[starts[chosen] + 8 * i].astype(np.uint64) for i in range(width)]
            unused = (64 * width - 8 * lengths[chosen]).astype(np.uint64)
            words[-1] = words[-1] >> unused << unused
            keys = [groups[text[chosen]].astype(np.uint64), *words]
            order = radix_order(keys)
            keys = [x[order] for x in keys]
            at, counts, holders = _runs(keys, text[chosen][order])
            packed = np.stack([x[at] for x in keys[1:]], axis=1).astype(">u8").view(f"S{8 * width}")[:, 0]
            yield keys[0][at].astype(np.int64), pa.array(packed.tolist(), pa.binary()).cast(pa.string()), counts, holders

    rest = np.flatnonzero(lengths > 16)
    if len(rest):
        whole = data.tobytes()
        long = sorted((int(groups[t]), whole[a:b], t) for a, b, t in
                      zip(starts[rest].tolist(), stops[rest].tolist(), text[rest].tolist()))
        found = [(*key, len(same := [x[2] for x in run]), len(set(same))) for key, run in groupby(long, lambda x: x[:2])]
        group, terms, counts, holders = zip(*found)
        yield np.array(group), pa.array(terms, pa.binary()).cast(pa.string()), np.array(counts), np.array(holders)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", 8 << 20):
        names = pc.struct_field(part["name"], 0), pc.struct_field(part["name"], 1)
        pairs = pa.table({"lang": names[0], "source": names[1]})
        known = pairs.group_by(["lang", "source"]).aggregate([])
        places = {pair: i for i, pair in enumerate(zip(known["lang"].to_pylist(), known["source"].to_pylist()))}
        groups = np.array([places[pair] for pair in zip(names[0].to_pylist(), names[1].to_pylist())])
        for group, terms, counts, holders in count_terms(part["text"], groups):
            own = known.take(pa.array(group)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [own["lang"].combine_chunks(), own["source"].combine_chunks(), terms, pa.array(counts, pa.int64()),
                 pa.array(holders, pa.int64())], names=["lang", "source", "term", "count", "documents"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), without overflow."""
    part = (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", part, (total + terms).cast("decimal(19,0)"))


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays; ``totals`` includes the number of terms."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):  # three decimal digits at a time stay within 64 bits
        rest = rest * 1000
        share, rest = share * 1000 + rest // totals, rest % totals
    return 1 + share


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between all sources of a language, summed over one block of its terms."""
    sources = groups["source"].combine_chunks()
    totals = (groups["total"].to_numpy() + groups["terms"].to_numpy())[:, None]
    counts = np.zeros((len(sources), terms.num_rows), np.int64)
    if terms.num_rows:
        held = terms["held"].combine_chunks()
        entries = held.flatten()
        column = np.repeat(np.arange(terms.num_rows), pc.list_value_length(held).to_numpy())
        counts[pc.index_in(entries.field("source"), value_set=sources).to_numpy(), column] = entries.field("count").to_numpy()
        shares = _shares(counts, totals)
    else:
        shares = counts + 1
    sums = np.array([np.sum((own - shares) ** 2 // shares, axis=1) for own in shares])
    own, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(own), pa.string()), "source": sources.take(pa.array(own)),
                     "item": sources.take(pa.array(other)), "value": pa.array(sums[own, other], pa.int64())})


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between sources of a language, and the terms that mark each of them.

    A language keeps the terms in at least ``least_documents`` of its
    documents. A source's share of a term is smoothed by one occurrence. Rows
    with part ``pair`` give, for every two sources of a language, the squared
    difference of their shares relative to the other's, summed over all kept
    terms; rows with part ``term`` give the ``top_terms`` terms that a source
    uses most beyond the whole language's share. ``rank`` goes by falling
    value, then by name. Nulls count as empty text; a source without terms is
    compared like any other. An empty table gives an empty result.

    The result has a row for every pair of sources, and a task holds that many
    numbers for one language.
    """
    rows = docs.select(F.coalesce(F.col(lang_column), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_column), F.lit("")).alias("source"), F.col(text_column).alias("text"))
    found = rows.select(F.struct("lang", "source").alias("name"), "text").mapInArrow(
        _count_batches, "lang string, source string, term string, count long, documents long")
    used = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    kept = stored(used.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"),
        F.collect_list(F.struct("source", "count")).alias("held")).where(F.col("documents") >= least_documents), "terms")
    held = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("held"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .fillna(0, ["total", "terms", "lang_total"]), "sources")

    shares = {"p": _share(F.col("count"), F.col("total"), F.col("terms")),
              "q": _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))}
    marks = (held.join(groups, ["lang", "source"]).withColumns(shares).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(p - q) * (p - q) div q").alias("value")))

    blocks = stored(groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count("*").alias("sources")).select(
        "lang", (F.lit(1) + F.expr(f"terms div greatest({BLOCK_TERMS}, sources)")).alias("blocks")), "blocks")
    keys = ["lang", "block"]
    dealt = kept.join(blocks, "lang").select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "held")
    spread = groups.join(blocks, "lang").select(
        "lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = (dealt.groupBy(*keys).cogroup(spread.groupBy(*keys))
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit_sources(read_documents(spark, tables_dir))
