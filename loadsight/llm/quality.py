"""Quality rules for documents: counts within a text, and lines that too many documents of a host share.

Menus, notices and other page furniture repeat over the documents of a host.
Such lines are found by counting, for each host and normalised line, the
distinct texts that hold it. They are taken out of the texts, and a document
that consists of little else is rejected. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import SPACE, read_documents, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
LINE_SHARE = 0.05  # a line is common when more than this share of the host's texts hold it ...
LINE_TEXTS = 20  # ... and more than this many
LEAST_LEFT = 0.2  # share of words that must remain without the common lines


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def _plain(line: Column) -> Column:
    return F.regexp_replace(F.btrim(line, F.lit(" \t\x0b\f\r")), f"[{SPACE}]+", " ")


def _line_hash(line: Column) -> Column:
    """A line's hash, apart from case and spacing."""
    return F.xxhash64(F.lower(_plain(line)))


def _line(line: Column) -> Column:
    """A line's hash with its number of words."""
    plain = _plain(line)
    return F.struct(_line_hash(line).alias("hash"),
                    (F.length(plain) - F.length(F.replace(plain, F.lit(" "))) + 1).alias("words"))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of one text to ``docs`` (id, host, text), and its lines as (hash, words); drops the text.

    ``n_repeat_words`` counts the words inside windows of eight words that
    stand in the text twice or more. Window hashes are sorted only where a
    window repeats at all.
    """
    size = WINDOW_WORDS
    step = (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("terms", _words(F.col("text")))
            .withColumn("filled", F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]")))
            .withColumn("codes", F.transform("terms", lambda x: F.xxhash64(x)))
            .withColumn("n_words", F.size("terms").cast("long")))
    step = step.withColumn("windows", F.when(
        F.col("n_words") >= size,
        F.transform(F.sequence(F.lit(1), F.size("codes") - (size - 1)), lambda i: F.xxhash64(F.slice("codes", i, size)))))
    step = step.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
    step = step.withColumn("repeats", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: (x.hash == F.get("ordered", i - 1).hash).eqNullSafe(True)
                 | (x.hash == F.get("ordered", i + 1).hash).eqNullSafe(True)), lambda x: x["at"])))
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a.total + at + size - F.greatest(a.end, at)).alias("total"), (at + size).alias("end")),
        lambda a: a.total)
    return step.select(
        "id", "host", F.xxhash64("text").alias("text_key"), "n_words",
        F.length(F.array_join("terms", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("filled", _line).alias("lines"))


def common_words(counted: DataFrame) -> DataFrame:
    """Lines of each text that are common on its host: id, host, text_key, n_common_words, common_lines (hashes).

    Exact copies of a text count once. Of the documents that pass the rules for
    single texts, the one with the smallest id keeps a common line, so that one
    of a group of like documents stays whole. ``common_lines`` spares exact
    copies of that document too, so that they stay equal to it.
    """
    texts = counted.groupBy("host", "text_key").agg(F.min("id").alias("id"), F.first("lines").alias("lines"),
                                                     F.first("base_failed").alias("base_failed"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    lines = (texts.select("host", "text_key", F.when(~F.col("base_failed"), F.col("id")).alias("good_id"),
                          F.explode(F.array_distinct("lines.hash")).alias("hash"))
             .groupBy("host", "hash").agg(F.count("*").alias("holders"), F.min("good_id").alias("first_id"),
                                          F.min_by("text_key", "good_id").alias("first_key"))
             .where(F.col("holders") > LINE_TEXTS))
    common = (lines.join(hosts, lines.host.eqNullSafe(hosts.host)).where(F.col("holders") > LINE_SHARE * F.col("texts"))
              .select(lines.host.alias("line_host"), F.col("hash").alias("line_hash"), "first_id", "first_key"))
    held = (counted.dropDuplicates(["id", "host", "text_key"])
            .select("id", "host", "text_key", F.inline("lines"))
            .groupBy("id", "host", "text_key", "hash").agg(F.sum("words").alias("words")))
    return (held.join(common, F.col("host").eqNullSafe(F.col("line_host")) & (F.col("hash") == F.col("line_hash")))
            .where(~F.col("id").eqNullSafe(F.col("first_id")))
            .groupBy("id", "host", "text_key")
            .agg(F.sum("words").alias("n_common_words"),
                 F.collect_list(F.when(~F.col("text_key").eqNullSafe(F.col("first_key")), F.col("hash"))).alias("common_lines")))


def _judged(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """For each row of ``docs``: id, host, text_key, the counts, ``base_failed``, ``kept`` and the common lines."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = stored(text_counts(rows), "text-counts").withColumn("base_failed", failed)
    lost = common_words(counted).select(F.col("id").alias("lost_id"), F.col("host").alias("lost_host"),
                                        F.col("text_key").alias("lost_key"), "n_common_words", "common_lines")
    same = (F.col("id").eqNullSafe(F.col("lost_id")) & F.col("host").eqNullSafe(F.col("lost_host"))
            & (F.col("text_key") == F.col("lost_key")))
    left = F.col("n_words") - F.col("n_common_words")
    return (counted.drop("lines").hint("merge").join(lost, same, "left")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_LEFT * F.col("n_words")) & (left >= MIN_WORDS)))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source") -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in
    repeated windows. Such documents go, and so do those with fewer than 20
    words, or less than a fifth of their words, outside lines common on their
    host. Null texts count
    as empty, null hosts as one host, repeated rows are judged alike, and an
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    return _judged(docs, id_column, text_column, host_column).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "n_common_words")


def good_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, their texts without the lines common on their host.

    All other columns, and texts without such lines, stay as they are.
    """
    good = (_judged(docs, id_column, text_column, host_column).where("kept")
            .select("id", "host", "text_key", "common_lines").dropDuplicates(["id", "host", "text_key"]))
    text, common = docs[text_column], good["common_lines"]
    own = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(common, _line_hash(x))), "\n")
    same = (docs[id_column].eqNullSafe(good["id"]) & docs[host_column].eqNullSafe(good["host"])
            & (F.xxhash64(F.coalesce(text, F.lit(""))) == good["text_key"]))
    return docs.hint("merge").join(good, same).select(
        *(F.when(F.size(common) > 0, own).otherwise(text).alias(c) if c == text_column else docs[c] for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every stored document; its source is the host."""
    return quality_verdicts(read_documents(spark, tables_dir))
