"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and returns them
with the same columns; the last one returns the packed pieces. Between stages
the documents are written to the shared folder, so a lost executor costs a
read and not a stage. Stages join documents with verdicts by shuffle: both grow
with the corpus, and a broadcast would gather one of them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm import exact, packing, quality, secret_scan, simhash
from loadsight.llm.common import WORD, new_folder, read_documents, stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` renewed after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the lines common on a host from the others."""
    return _measured(quality.good_documents(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str, index_dir: str | None = None) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id, once.

    ``index_dir`` holds the digests of earlier batches (default: a new index);
    texts that they brought are dropped too.
    """
    index = exact.attach_index(spark, index_dir or new_folder(spark, "digest-index"))
    kept = exact.deduplicate(docs, index).where("kept")
    # Repeated ids may have other texts, so a row is known by both.
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")
    keyed = docs.select("*", id_key, F.lower(F.hex(exact.text_digest(F.col("text")))).alias("text_sha256"))
    keys = ["id_key", "text_sha256"]
    return keyed.hint("merge").join(kept.select(id_key, "text_sha256"), keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = simhash.near_duplicates(docs).where(first).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.hint("merge").join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by the name of their kind."""
    return _measured(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def _kept_by_stage(spark: SparkSession, sf_dir: str, index_dir: str | None = None) -> Iterator[tuple[str, DataFrame]]:
    """The documents that each stage returns, as written to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"index_dir": index_dir} if stage is drop_exact_copies else {}
        docs = stored(stage(spark, docs, sf_dir, **options), name.replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, sf_dir: str, index_dir: str | None = None) -> DataFrame:
    """All stages over the stored documents of ``sf_dir``; ``index_dir`` keeps the digests of what was seen between runs."""
    for _, docs in _kept_by_stage(spark, sf_dir, index_dir):
        pass
    return docs


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per source and stage: how many documents and words the stage was given, and how many of them it removed."""
    def sizes(docs: DataFrame, number: int, stage: str) -> DataFrame:
        words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        return docs.groupBy("source").agg(F.count("*").alias("documents"), F.sum(words).alias("words")).withColumns(
            {"number": F.lit(number), "stage": F.lit(stage)})

    kept = sizes(read_documents(spark, sf_dir), 0, "")
    for number, (name, docs) in enumerate(_kept_by_stage(spark, sf_dir), 1):
        if "text" in docs.columns:  # the last stage returns tokens
            kept = kept.unionByName(sizes(docs, number, name))
    kept = stored(kept, "stage-sizes")
    given = kept.select(F.col("source").alias("given_to"), (F.col("number") + 1).alias("next"), F.col("documents").alias("documents_in"),
                        F.col("words").alias("words_in"))
    stages = kept.where("number > 0").select("number", "stage").distinct()
    left = kept.select("source", F.col("number").alias("at"), "documents", "words")
    return (given.join(stages, F.col("next") == F.col("number"))
            .join(left, F.col("given_to").eqNullSafe(F.col("source")) & (F.col("at") == F.col("next")), "left")
            .select(F.col("given_to").alias("source"), "number", "stage", "documents_in", "words_in",
                    (F.col("documents_in") - F.coalesce("documents", F.lit(0))).alias("documents_removed"),
                    (F.col("words_in") - F.coalesce("words", F.lit(0))).alias("words_removed")))
