"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from loadsight.llm import byte_repeats, repeats, word_repeats


def brute(texts: dict, length: int, split, join) -> dict:
    units = {i: split(t) for i, t in texts.items()}
    seen = Counter(tuple(u[a:a + length]) for u in units.values() for a in range(len(u) - length + 1))
    out = {}
    for i, u in units.items():
        gone = set()
        for a in range(len(u) - length + 1):
            if seen[tuple(u[a:a + length])] > 1:
                gone.update(range(a, a + length))
        spans = sum(1 for x in gone if x - 1 not in gone)
        out[i] = (len(u), len(gone), spans, join([x for a, x in enumerate(u) if a not in gone]))
    return out


def texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(1, 5)))

    passage = [word() for _ in range(60)]
    out: list[str | None] = [None, "", " ", "a " * 120, "a b " * 60, " ".join(passage), " ".join(passage)]
    for _ in range(40):
        words = [word() for _ in range(rng.randrange(150))]
        at, size = rng.randrange(len(words) + 1), rng.choice([10, 34, 35, 36, 60])
        start = rng.randrange(61 - size)
        out.append(" ".join(words[:at] + passage[start:start + size] + words[at:]))
    return dict(enumerate(out))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_words_equal_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, start string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if crowd == 2 else 10_000)
    try:
        found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, word_repeats.WORDS).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = brute(rows, 35, lambda t: (t or "").encode().split(), b" ".join)
    assert {i: (*x[:3], bytes(x[3])) for i, x in found.items()} == wanted


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_bytes_equal_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = texts(2)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(3)
    units = byte_repeats.BYTES._replace(length=60, gram=16)
    found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, units).collect()}
    wanted = brute(rows, 60, lambda t: (t or "").encode(), bytes)
    assert {i: (*x[:3], bytes(x[3])) for i, x in found.items()} == wanted


def test_matchers_find_common_windows():
    rng = np.random.default_rng(3)
    for matcher, sep in ((word_repeats.common_windows, b" "), (byte_repeats.common_windows, b"")):
        contexts = [sep.join(bytes([x]) for x in rng.integers(97, 99, rng.integers(5, 40)).tolist()) for _ in range(30)]
        split = (lambda c: c.split(b" ")) if sep else list
        seen = Counter(tuple(split(c)[a:a + 9]) for c in contexts for a in range(len(split(c)) - 8))
        for context, found in zip(contexts, matcher(contexts, 9)):
            own = split(context)
            wanted = [a for a in range(len(own) - 8) if seen[tuple(own[a:a + 9])] > 1]
            if sep:  # repeats within one context have anchors of their own and are found before
                assert set(found.tolist()) <= set(wanted)
            else:
                assert found.tolist() == wanted


def test_empty_tables_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    long = " ".join(f"w{i}" for i in range(60))
    assert repeats.remove_repeats(spark.createDataFrame([], schema), word_repeats.WORDS).count() == 0
    docs = spark.createDataFrame([(1, long), (1, long), (1, "short"), (None, "x " + long), (None, None)], schema)
    rows = sorted((r.n_units, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs, word_repeats.WORDS).collect())
    assert rows == [(0, 0, b""), (1, 0, b"short"), (60, 60, b""), (60, 60, b""), (61, 60, b"x")]
