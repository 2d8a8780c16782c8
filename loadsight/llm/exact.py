"""Exact deduplication against a lasting digest index, with DataFrame operations only.

The index is a Parquet table bucketed and sorted by digest. A new batch is
compared with it by a sort-merge anti-join that reads the index without
shuffling it, and digests that were not there yet are appended. Each digest
carries the name of the batch that brought it, so a batch that was stopped or is
repeated finds its own digests and keeps its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import SPACE, new_folder, read_documents, stored


def attach_index(spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int | None = None) -> str:
    """Open the digest index in ``folder``, or start an empty one; returns its table name.

    ``buckets`` must be the same each time a folder is attached; it defaults
    to the session's number of shuffle partitions.
    """
    table = f"digest_index_{uuid.uuid4().hex}"
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE {table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {count} BUCKETS LOCATION '{folder}'")
    return table


def text_digest(text: F.Column | str) -> F.Column:
    """SHA-256 (binary) of a text whose runs of ASCII white space are replaced by one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", " "), 256))


def deduplicate(docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text",
                batch: str | None = None) -> DataFrame:
    """Compare ``docs`` with the index, add what is new, and tell for each row whether it stays.

    Returns the id column, ``keep_id`` (the id that holds this text: the one
    in the index, else the smallest of the batch), ``group_size`` (rows of the
    batch with this text), ``kept`` and ``text_sha256``. ``batch`` names the
    batch; by default the name follows from its ids and texts, so the same rows
    are the same batch. Null texts equal empty ones. Of rows that repeat the
    kept id with the same text, one is kept; a null id is kept only if the text
    has no other. An empty batch leaves the index as it is. Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    digests = stored(docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    place = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    groups = stored(digests.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("group_size")), "digest-groups")
    if batch is None:
        content = F.xxhash64("digest", "first.id", "group_size").cast("decimal(38,0)")
        batch = "{0.rows}-{0.content}".format(groups.agg(F.count("*").alias("rows"), F.sum(content).alias("content")).first())
    own = F.col("batch") == F.lit(batch)
    known = spark.table(index)
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    fresh = stored(groups.join(known.hint("merge"), "digest", "left_anti").select("digest", "first.id", F.lit(batch).alias("batch")),
                   "new-digests")
    fresh.repartition(buckets, "digest").write.insertInto(index)
    verdicts = stored(groups.hint("merge").join(spark.table(index), "digest").select("digest", "keep_id", "group_size", "first.row", own.alias("added"))
                      .withColumnRenamed("row", "first_row"), "digest-verdicts")
    return digests.hint("merge").join(verdicts, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        (F.col("added") & (F.col("row") == F.col("first_row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the document that holds its text, judged against a new index."""
    docs = read_documents(spark, tables_dir)
    return deduplicate(docs, attach_index(spark, new_folder(spark, "digest-index")))
