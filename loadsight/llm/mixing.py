"""Mix sources to target weights, without repeating any source too often.

Each source gets a share of the mix by its weight. A source too small for its
share stops at a number of epochs, and the others take over the excess by their
weights, until no source is above its limit. Its documents are then repeated
whole as often as they fit, and a seeded sample of them once more. Sizes are
counted in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import SPACE, WORD, read_documents, stored
from loadsight.operators.ordering import running_totals

MAX_EPOCHS = 3
SEED = 42
POSITION_WEIGHTS = (5, 2, 1)


def _sized(docs: DataFrame, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Each row as a struct, with its id, text and source, the size of its text and its place in the seeded order."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(source_column).alias("source")).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "order": F.xxhash64(F.lit(seed), "id", "text")})


def fill_targets(sources: DataFrame, words: int, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): shares of ``words`` by weight, at most ``max_epochs`` sizes.

    Each round clamps the sources above their limit and deals what they leave
    to the others; only one row of sums leaves Spark per round. If all sources
    are clamped, the targets add up to less than ``words``.
    """
    limit, level = max_epochs * F.col("source_size"), 0.0
    while True:
        clamped = limit <= level * F.col("weight")
        sums = sources.agg(F.sum(F.when(clamped, limit)).alias("clamped"),
                           F.sum(F.when(~clamped, F.col("weight"))).alias("weight")).first()
        above = level
        if sums.weight:
            level = (words - (sums.clamped or 0)) / sums.weight
        if level <= above:
            return sources.withColumn("target", F.least(limit.cast("double"), above * F.col("weight")))


def plan_mix(docs: DataFrame, weights: DataFrame, words: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What the mix takes of each source: source, source_size, target, and where the sample ends.

    ``weights`` has one row per source (source, weight); sources without a
    weight get nothing. ``words`` is the size of the mix, by default that of
    ``docs``. ``epochs`` whole repetitions of every document are taken, and one
    more of those up to ``last_order`` in the seeded order; of the last one
    only ``last_words`` words, so that the source meets its target exactly.
    """
    rows = stored(_sized(docs, seed, id_column, text_column, source_column).select("source", "order", "size"), "sizes")
    # Equal rows have equal places, and are sampled as one.
    places = rows.groupBy("source", "order").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    sizes = places.groupBy(F.col("source").alias("own")).agg(F.sum("size").alias("source_size"))
    shares = stored(sizes.join(weights, F.col("own").eqNullSafe(F.col("source")), "left").select(
        F.col("own").alias("source"), "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "shares")
    if words is None:
        words = shares.agg(F.sum("source_size")).first()[0] or 0
    goal = F.floor("target")
    # Joins and groups below use a source's name beside a flag for null.
    named = {"none": F.col("source").isNull(), "name": F.coalesce("source", F.lit(""))}
    plan = stored(fill_targets(shares, words, max_epochs)
                  .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(F.lit(0)))
                  .withColumns(named | {"sample": goal - F.col("epochs") * F.col("source_size")}), "targets")
    reached = running_totals(places.withColumns(named), ["none", "name"], ["order", "size", "copies"], {"reached": F.col("size")})
    before = F.col("reached") - F.col("size")
    ends = (reached.join(plan.select("none", "name", "sample"), ["none", "name"])
            .where((F.col("reached") >= F.col("sample")) & (before < F.col("sample")))
            .select("none", "name", F.col("order").alias("last_order"),
                    F.floor((F.col("sample") - before) / F.col("copies")).alias("last_words")))
    return plan.join(ends, ["none", "name"], "left").select(
        "source", "source_size", "target", "epochs", "last_order", "last_words")


def _taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source")
    more = (F.when(F.col("order") < F.col("last_order"), F.col("size"))
            .when(F.col("order") == F.col("last_order"), F.col("last_words")).otherwise(F.lit(0)))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("taken", F.col("epochs") * F.col("size") + more))


def taken_words(docs: DataFrame, plan: DataFrame, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """One row per document: the id column, size, source_size, target and ``taken``.

    ``taken`` is the number of words that the mix takes, repetitions counted.
    """
    return _taken(_sized(docs, seed, id_column, text_column, source_column), plan).select(
        F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def _first_words(text: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"([{SPACE}]*{WORD})")), F.lit(1), words), "")


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, a last partial repetition cut after its words.

    ``repetition`` counts from 1. Documents without words are left out.
    """
    rows = _taken(_sized(docs, seed, id_column, text_column, source_column), plan).where("taken > 0")
    repeated = rows.select("*", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).alias("repetition"))
    left = (F.col("taken") - (F.col("repetition") - 1) * F.col("size")).cast("int")
    text = F.when(left < F.col("size"), _first_words(F.col("text"), left)).otherwise(F.col("text"))
    return repeated.select(*(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns),
                           F.col("repetition").cast("int"))


def weights_by_position(docs: DataFrame, source_column: str = "source", weights: tuple[int, ...] = POSITION_WEIGHTS) -> DataFrame:
    """One row per source: the sources in order of their names, a null one last, get ``weights`` in turn."""
    names = docs.select(F.lit(1).alias("all"), F.col(source_column).isNull().alias("none"), F.col(source_column).alias("source"))
    placed = running_totals(names.distinct(), ["all"], ["none", "source"], {"place": F.lit(1)})
    return placed.select("source", F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
                         .alias("weight"))


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all stored documents takes of each; sources weigh 5, 2 and 1 in turn, three epochs at most."""
    docs = read_documents(spark, tables_dir)
    plan = plan_mix(docs, weights_by_position(docs))
    return taken_words(docs, plan)
