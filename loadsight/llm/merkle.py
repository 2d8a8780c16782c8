"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Every document is a leaf. The leaves of a source, in order of their ids, form a
tree in which runs of three nodes are hashed together until one is left; the
source trees' roots form the dataset's tree in the same way.

A tree is built in aligned blocks of 3**6 leaves, each by one task, whose roots
are the leaves of the next pass. A builder appends each node to the block's log
when it is complete, so children stand before their parent and the root last.
The place of any node in that log follows from its level and index alone, which
is how a proof finds the siblings that it needs.

A manifest is a folder with the tables ``leaves`` (each document's digest and
place), ``log-0``, ``log-1``, ... (one row per block) and ``trees`` (one row per
source).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsight.llm.common import stored
from loadsight.operators.ordering import running_totals

FAN = 3
LEVELS = 6  # levels that one block completes
BLOCK = FAN**LEVELS
LOG = "tree string, block long, n long, nodes binary"
PROOF = "tree string, id string, claimed string, leaf string, proof_sha256 string, folded_root string"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 (hex) over the columns: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def _key(column: str) -> Column:
    """A value as text that is never null and sorts null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def _hash(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left, within one block."""
    height = 0
    while height < LEVELS and FAN**height < leaves:
        height += 1
    return height


def append_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """All nodes of a block in the order in which they are completed."""
    log, waiting = [], [[] for _ in range(height + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < height and len(waiting[level]) == FAN:
            complete(level + 1, close(level))

    def close(level: int) -> str:
        digest = _hash(waiting[level])
        waiting[level] = []
        return digest

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if waiting[level]:
            log.append(close(level))
            waiting[level + 1].append(log[-1])
    return log


@lru_cache(maxsize=BLOCK)
def node_places(leaves: int, height: int) -> list[np.ndarray]:
    """For each level, where its nodes stand in the log of a block with ``leaves`` leaves."""
    sizes, places = FAN ** np.arange(height + 1), []
    whole = int(np.sum(leaves // sizes))
    for level in range(height + 1):
        last = np.minimum(np.arange(1, -(-leaves // FAN**level) + 1) * FAN**level, leaves)[:, None]
        # Up to its last leaf, a node follows all nodes of lower levels and those that ended before on higher ones.
        place = np.sum(last // sizes[:level + 1], axis=1) + np.sum((last - 1) // sizes[level + 1:], axis=1) - 1
        if leaves % FAN**level:  # the last node is a run cut short: it is completed after all whole ones
            place[-1] = whole + np.count_nonzero(leaves % sizes[:level])
        places.append(place)
    return places


def sibling_paths(nodes: Sequence[str], leaves: int, height: int, above: str) -> list[str]:
    """The path of each leaf of a block to the root of the whole dataset.

    A path has one step per level, each ended by ``/``: the digests of the run
    that the node belongs to, with ``*`` in place of its own. ``above`` is the
    path of the block's root.
    """
    places, paths = node_places(leaves, height), [above]
    for level in range(height - 1, -1, -1):
        row = [nodes[i] for i in places[level].tolist()]
        paths = ["".join(row[i - i % FAN:i]) + "*" + "".join(row[i + 1:i - i % FAN + FAN]) + "/" + paths[i // FAN]
                 for i in range(len(row))]
    return paths


def fold(digest: str, path: str) -> str:
    """The root that follows from a leaf's digest and its path."""
    for step in path.split("/")[:-1]:
        digest = sha256(step.replace("*", digest).encode()).hexdigest()
    return digest


def _unpacked(nodes: bytes) -> list[str]:
    text = nodes.hex()
    return [text[i:i + 64] for i in range(0, len(text), 64)]


def _build_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("at")
    leaves, n = rows["digest"].to_pylist(), rows["n"][0].as_py()
    log = append_nodes(leaves, _height(n))
    return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "n": rows["n"][:1],
                     "nodes": pa.array([bytes.fromhex("".join(log))], pa.binary())})


def _block_size(n: int, block: int) -> int:
    return min(BLOCK, n - block * BLOCK)


def _leaf_paths(batches):
    """From blocks with their own path to one row per leaf of theirs."""
    for batch in batches:
        for row in batch.to_pylist():
            size = _block_size(row["n"], row["block"])
            paths = sibling_paths(_unpacked(row["nodes"]), size, _height(row["n"]), row["path"])
            first = row["block"] * BLOCK
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * size, pa.string()), pa.array(range(first, first + size), pa.int64()),
                 pa.array(paths, pa.string())], names=["tree", "block", "path"])


def _write_logs(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Build the trees over ``leaves`` (tree, at, digest, n: leaves of the tree), one log table per pass."""
    spark, logs = leaves.sparkSession, []
    while not logs or not leaves.isEmpty():
        path = f"{folder}/log-{len(logs)}"
        # Dealt by block even where the rows already lie by tree, so that a large tree takes many tasks.
        (leaves.withColumn("block", F.expr(f"at div {BLOCK}")).repartition("tree", "block").groupBy("tree", "block")
         .applyInArrow(_build_block, LOG).write.parquet(path))
        logs.append(spark.read.schema(LOG).parquet(path))
        leaves = logs[-1].where(F.col("n") > BLOCK).select(
            "tree", F.col("block").alias("at"), _last_node().alias("digest"), F.ceil(F.col("n") / BLOCK).alias("n"))
    return logs


def _last_node() -> Column:
    return F.lower(F.hex(F.substring("nodes", -32, 32)))


def _roots(logs: Sequence[DataFrame]) -> DataFrame:
    """tree and digest of every finished tree."""
    found = [x.where(F.col("n") <= BLOCK).select("tree", _last_node().alias("digest")) for x in logs]
    for other in found[1:]:
        found[0] = found[0].union(other)
    return found[0]


def _with_paths(logs: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """The blocks of the first pass with the paths of their roots; ``tops`` has those of whole trees (tree, path)."""
    below = None
    for log in reversed(logs):
        paths = log.where(F.col("n") <= BLOCK).select("tree", "block").join(tops.select("tree", "path"), "tree")
        if below is not None:
            paths = paths.unionByName(below)
        blocks = log.join(paths, ["tree", "block"])
        below = blocks.mapInArrow(_leaf_paths, "tree string, block long, path string")
    return blocks


def write_manifest(docs: DataFrame, folder: str, columns: Sequence[str], id_column: str = "doc_id",
                   source_column: str = "source") -> str | None:
    """Write the manifest of ``docs`` over ``columns`` to the new ``folder``; returns the root (null without rows).

    Null ids come first in their source, and rows that share an id are ordered
    by digest. A null source is a source of its own, before all others.
    """
    spark = docs.sparkSession
    # Equal rows are interchangeable; a number of their own lets them lie in different partitions.
    rows = stored(docs.select(_key(source_column).alias("tree"), F.col(id_column).alias("id"),
                              row_digest(columns).alias("digest"), F.monotonically_increasing_id().alias("copy")), "leaves")
    placed = running_totals(rows, ["tree"], ["id", "digest", "copy"], {"ordinal": F.lit(1)})
    placed.select("tree", _key("id").alias("id"), "digest", (F.col("ordinal") - 1).alias("at")).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    sizes = stored(leaves.groupBy("tree").agg(F.count("*").alias("n")), "tree-sizes")
    logs = _write_logs(leaves.join(sizes, "tree"), folder)

    subroots = running_totals(_roots(logs).withColumn("all", F.lit("all")), ["all"], ["tree", "digest"], {"ordinal": F.lit(1)})
    subroots = stored(subroots.select("tree", "digest", (F.col("ordinal") - 1).alias("at")), "subroots")
    over = _write_logs(subroots.select(F.lit("all").alias("tree"), "at", "digest", F.lit(subroots.count()).cast("long").alias("n")),
                       f"{folder}/sources")
    top = _roots(over).first()
    tops = _with_paths(over, spark.range(1).select(F.lit("all").alias("tree"), F.lit("").alias("path")))
    paths = tops.mapInArrow(_leaf_paths, "tree string, block long, path string").select(F.col("block").alias("at"), "path")
    (subroots.join(paths, "at").select("tree", F.col("digest").alias("subroot"), F.lit(top and top.digest).alias("root"), "path")
     .write.parquet(f"{folder}/trees"))
    return top and top.digest


def _prove(claims: pa.Table, blocks: pa.Table) -> pa.Table:
    """Proof and folded root of each claimed digest of one block."""
    block = blocks.to_pylist()[0]
    paths = sibling_paths(_unpacked(block["nodes"]), _block_size(block["n"], block["block"]), _height(block["n"]), block["path"])
    own = [paths[i % BLOCK] for i in claims["at"].to_pylist()]
    proofs = [_hash([x.replace("*", "").replace("/", "")]) for x in own]
    folded = [fold(x, path) for x, path in zip(claims["claimed"].to_pylist(), own)]
    return pa.table({"tree": claims["tree"], "id": claims["id"], "claimed": claims["claimed"], "leaf": claims["leaf"],
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def check_documents(docs: DataFrame, folder: str, columns: Sequence[str], id_column: str = "doc_id",
                    source_column: str = "source") -> DataFrame:
    """Check ``docs`` against the manifest in ``folder``, by the proof of each document's own leaf.

    Returns one row per row of ``docs``: the id column, ``leaf``, ``subroot``
    and ``root`` as the manifest has them, ``proof_sha256`` (over the siblings
    from the leaf to the root), ``folded_root`` (what the document's present
    content and those siblings give) and ``verified``. A row is checked
    against the leaf with its source and id; if several leaves share them,
    against one that equals it, else the first. Rows whose source and id the
    manifest lacks are not verified and have nulls.
    """
    spark = docs.sparkSession
    claims = stored(docs.select(F.col(id_column).alias("given_id"), _key(source_column).alias("tree"),
                                _key(id_column).alias("id"), row_digest(columns).alias("claimed")), "claims")
    leaves = spark.read.parquet(f"{folder}/leaves").withColumnRenamed("digest", "leaf")
    listed = leaves.groupBy("tree", "id").agg(F.min(F.struct("at", "leaf")).alias("first"), F.count("*").alias("leaves"))
    first = claims.select("tree", "id", "claimed").distinct().join(listed, ["tree", "id"])
    # Only rows with an id that several leaves share need to look for an equal one.
    equal = leaves.groupBy("tree", "id", F.col("leaf").alias("claimed")).agg(F.min("at").alias("equal_at"))
    several = first.where("leaves > 1").join(equal, ["tree", "id", "claimed"], "left").select(
        "tree", "id", "claimed", F.coalesce("equal_at", "first.at").alias("at"),
        F.when(F.col("equal_at").isNull(), F.col("first.leaf")).otherwise(F.col("claimed")).alias("leaf"))
    matched = (first.where("leaves = 1").select("tree", "id", "claimed", "first.at", "first.leaf").union(several)
               .withColumn("block", F.expr(f"at div {BLOCK}")))

    trees = spark.read.parquet(f"{folder}/trees")
    size, passes = leaves.agg(F.max("at")).first()[0] or 0, 1
    while size >= BLOCK:
        size, passes = size // BLOCK, passes + 1
    keys = ["tree", "block"]
    blocks = _with_paths([spark.read.schema(LOG).parquet(f"{folder}/log-{i}") for i in range(passes)], trees)
    blocks = blocks.join(matched.select(keys).distinct(), keys, "left_semi")
    proven = matched.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(_prove, PROOF)
    return (claims.join(proven.join(trees.select("tree", "subroot", "root"), "tree"), ["tree", "id", "claimed"], "left")
            .select(F.col("given_id").alias(id_column), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
