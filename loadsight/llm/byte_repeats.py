"""Removal of byte strings that repeat, found by interval expansion on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import ragged_range, read_documents
from loadsight.llm.repeats import Units, remove_repeats

WINDOW_BYTES = 200
ANCHOR_BYTES = 32
PACKED = 7  # symbols of nine bits in one sorting key


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``symbols`` sorted by their first ``depth`` symbols or more, by prefix doubling.

    Only rotations that are still tied are sorted again.
    """
    size = len(symbols)
    key = np.zeros(size, np.int64)
    for i in range(PACKED):
        key = key << 9 | np.roll(symbols, -i)
    order = np.argsort(key, kind="stable")
    first = np.r_[True, np.diff(key[order]) != 0]  # of the rotations that are equal so far
    rank, reach = np.empty(size, np.int64), PACKED
    while reach < depth:
        tied = np.flatnonzero(~first | ~np.r_[first[1:], True])
        if not len(tied):
            break
        rank[order] = np.maximum.accumulate(np.where(first, np.arange(size), 0))
        rows = order[tied]
        key = rank[rows] * size + rank[(rows + reach) % size]
        by_key = np.argsort(key, kind="stable")
        order[tied] = rows[by_key]
        first[tied] = np.r_[True, np.diff(key[by_key]) != 0]
        reach *= 2
    return order


def long_prefixes(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where in ``order`` a rotation shares ``length`` symbols or more with the one before it.

    Starts from the interval of the empty string and extends all intervals
    backwards by one symbol at a time. The end of a new interval is a place
    where the common prefix is as long as the string before its extension; each
    place is set once, by increasing value, and only intervals that set one go
    on. Places that are still open at ``length`` have a longer common prefix.
    """
    size = len(symbols)
    last = symbols[order - 1]  # the transform: the symbol before each rotation
    by_symbol = np.argsort(last, kind="stable")
    step = np.empty(size, np.int64)  # where the rotation that starts one symbol earlier stands
    step[by_symbol] = np.arange(size)
    following, previous = np.full(size, size, np.int64), np.full(size, -1, np.int64)
    equal = last[by_symbol][1:] == last[by_symbol][:-1]
    following[by_symbol[:-1][equal]] = by_symbol[1:][equal]
    previous[by_symbol[1:][equal]] = by_symbol[:-1][equal]
    is_open = np.ones(size + 1, bool)
    is_open[[0, size]] = False
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        if not len(low):
            break
        width = high - low
        places = ragged_range(low, width)
        owner = np.repeat(np.arange(len(low)), width)
        firsts = previous[places] < low[owner]
        lasts = following[places] >= high[owner]
        # Both lists hold one place for each interval and symbol; ordering by the new place pairs them.
        starts, ends = step[places[firsts]], step[places[lasts]] + 1
        new_low = starts[np.lexsort((starts, owner[firsts]))]
        new_high = ends[np.lexsort((ends, owner[lasts]))]
        fresh = is_open[new_high]
        low, high = new_low[fresh], new_high[fresh]
        _, once = np.unique(high, return_index=True)
        low, high = low[once], high[once]
        is_open[high] = False
    return is_open[:size]


def common_windows(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """First bytes of the windows that each context shares with another."""
    sizes = np.array([len(x) for x in contexts], np.int64)
    joined = np.frombuffer(b"\0".join([*contexts, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1)
    joined[ends - 1] = 0  # separators
    order = suffix_order(joined, length)
    long = long_prefixes(joined, order, length)
    repeated = np.zeros(len(joined), bool)
    repeated[order[long]] = True
    repeated[order[np.flatnonzero(long) - 1]] = True
    starts = ends - sizes - 1
    # A window that holds a separator is none.
    return [np.flatnonzero(repeated[a:max(a, a + n - length + 1)]) for a, n in zip(starts.tolist(), sizes.tolist())]


# A fixed 64-bit code for every byte value.
CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, dtype=np.uint64)


def _split(text: str):
    data = text.encode()
    return CODES[np.frombuffer(data, np.uint8)], lambda a, b: data[a:b]


def _join(text: str, stays: np.ndarray) -> bytes:
    return np.frombuffer(text.encode(), np.uint8)[stays].tobytes()


BYTES = Units(WINDOW_BYTES, ANCHOR_BYTES, _split, common_windows, _join)


def document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document without the strings of 200 bytes or more that also stand elsewhere."""
    kept = remove_repeats(read_documents(spark, tables_dir), BYTES)
    return kept.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
