"""Ordinals, running sums and exact quantiles inside groups, without one task per group.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one task;
when one area or endpoint holds a third of all rows that task becomes the job.
Here the rows are range-partitioned on ``(group, order)`` so a hot group is
spread over many partitions, each partition computes its local running sums,
and a small table of per-(partition, group) totals supplies the offset that
earlier partitions contribute. The result is exact and every task stays
bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.session import written_once

_PID = "_part"


def _ranged(df: DataFrame, group_cols: list[str], order_names: list[str], sums: dict[str, Column],
            partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows dealt to partitions by (group, order), and per (partition, group) what the sums reach there.

    The second table holds, for each sum, ``_t_`` (inside the partition), ``_o_``
    (in all partitions before it) and ``_a_`` (in the whole group).
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df.select(*group_cols, *order_names, *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    ranged = written_once(staged.repartitionByRange(n_parts, *[F.col(c) for c in [*group_cols, *order_names]])
                          .withColumn(_PID, F.spark_partition_id()), "ranked-rows")
    totals = ranged.groupBy(_PID, *group_cols).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    whole = Window.partitionBy(*group_cols)
    before = whole.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return ranged, totals.select("*", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums],
                                 *[F.sum(f"_t_{n}").over(whole).alias(f"_a_{n}") for n in sums])


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   sums: dict[str, Column], partitions: int | None = None, with_whole: bool = False) -> DataFrame:
    """Add running sums of ``sums`` (inclusive, row by row) ordered by ``order_cols`` within groups.

    Rows that tie on the order columns still get distinct consecutive running
    values (the frame is ROWS, not RANGE), so ``{"ordinal": lit(1)}`` numbers
    rows 1..n in each group. The result has the group and order columns and
    one column per sum; ``with_whole`` adds each sum over the whole group as
    ``<name>_whole``. The range-partitioned rows are written to the shared
    folder once: the per-partition totals and the row-level window must see
    the same range bounds, and the input is computed a single time.
    """
    group_cols = list(group_cols)
    order_names = [c for c in order_cols]
    if not all(isinstance(c, str) for c in order_names):
        raise TypeError("order columns are given by name")
    ranged, reached = _ranged(df, group_cols, order_names, sums, partitions)
    local = Window.partitionBy(_PID, *group_cols).orderBy(*order_names).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.select("*", *[F.sum(f"_v_{n}").over(local).alias(f"_l_{n}") for n in sums])
    whole = [F.col(f"_a_{n}").alias(f"{n}_whole") for n in sums] if with_whole else []
    return ranked.join(reached, [_PID, *group_cols]).select(
        *group_cols, *order_names, *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in sums], *whole)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    quantiles: dict[str, float], copies: Column | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation (position q*(n-1) of the sorted values).

    Nulls are ignored. Returns one row per group with ``n`` and one column per
    entry of ``quantiles``. A row counts ``copies`` times (default: once). Only
    partitions that hold a wanted position are sorted, and only the smallest
    value at or after each position leaves them.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).alias("_x"), (F.lit(1) if copies is None else copies).alias("_n"))
    ranged, reached = _ranged(vals.where(F.col("_x").isNotNull() & (F.col("_n") > 0)), group_cols, ["_x"],
                              {"i": F.col("_n")}, None)
    place = {name: F.lit(float(q)) * (F.col("_a_i") - 1) for name, q in quantiles.items()}
    ends = {name: (F.floor(p) + 1, F.ceil(p) + 1) for name, p in place.items()}
    holds = [(F.col("_o_i") < high) & (F.col("_o_i") + F.col("_t_i") >= low) for low, high in ends.values()]
    local = Window.partitionBy(_PID, *group_cols).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.join(reached.where(reduce(or_, holds)), [_PID, *group_cols]).withColumn(
        "_i", F.col("_o_i") + F.sum("_v_i").over(local))
    found = ranked.groupBy(*group_cols, F.col("_a_i")).agg(*[
        F.min(F.when(F.col("_i") >= end, F.col("_x"))).alias(f"_{side}_{name}")
        for name, both in ends.items() for side, end in zip(("low", "high"), both)])
    return found.select(*group_cols, F.col("_a_i").alias("n"), *[
        (F.col(f"_low_{name}") + (p - F.floor(p)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name, p in place.items()])
