"""Helpers shared by the corpus operators: reading texts, bounded Arrow slices, tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loadsight.session import work_root
from loadsight.sources.tables import table_path

# ASCII white space, the separators between words.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the folder that the whole cluster shares."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage, so that a lost executor costs one read
    and not the work before it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``column`` (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup batches of rows sorted by ``keys`` so that no group is cut between two tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        changed = np.zeros(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            if held:
                changed[0] |= held[-1][key][-1].as_py() != values[0].item()
        starts = np.flatnonzero(changed)
        if len(starts):
            last = int(starts[-1])
            yield pa.concat_tables([*held, table.slice(0, last)])
            held = [table.slice(last)]
        else:
            held.append(table)
    if held:
        yield pa.concat_tables(held)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - firsts, lengths)
