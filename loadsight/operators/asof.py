"""As-of joins: for each row, the state that earlier events of its key left behind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsight.session import written_once


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, state: str) -> DataFrame:
    """Add ``state`` to ``rows``: the greatest ``state`` among the events of the same keys up to the row's time.

    ``state`` is a struct whose first field ranks the events; an event at the
    very time of a row counts. Rows and events are merged in order of time,
    over as many partitions as the session has, and what a partition's events
    leave behind is carried into the later ones, so a key with most of the rows
    takes many tasks. Keys and times must not be null.
    """
    keys, kind = list(keys), events.schema[state].dataType
    merged = events.select(*keys, time, state, F.lit(None).cast(rows.schema).alias("row")).unionByName(
        rows.select(*keys, time, F.lit(None).cast(kind).alias(state), F.struct(*rows.columns).alias("row")))
    order = [F.col(time), F.col("row").isNotNull(), F.col("spread")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = written_once(merged.withColumn("spread", F.monotonically_increasing_id()), "merged-events")
    ranged = written_once(merged.repartitionByRange(parts, *map(F.col, keys), *order)
                          .withColumn("part", F.spark_partition_id()), "events-in-order")
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(*keys, "part").agg(F.max(state).alias("left"))
               .select(*keys, "part", F.max("left").over(earlier).alias("carried")))
    within = Window.partitionBy("part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = ranged.withColumn("own", F.max(state).over(within)).where(F.col("row").isNotNull())
    return seen.join(carried, [*keys, "part"]).select("row.*", F.greatest("own", "carried").alias(state))
