"""SimHash components against a comparison of all pairs, and the Golay keys' coverage."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from loadsight.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(texts: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[b] > root[a]:
                    root[b], changed = root[a], True
    return {i: (f"{prints[i]:016x}", root[i]) for i in texts}


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(5)
    for distance in (1, 2, 3, 4):
        left = rng.integers(0, 1 << 64, 2000, dtype=np.uint64)
        flips = [sum(1 << int(b) for b in rng.choice(64, distance, replace=False)) for _ in left]
        right = left ^ np.array(flips, np.uint64)
        sets = []
        for prints in (left, right):
            rows, keys = simhash.golay_keys(prints)
            own: list[set] = [set() for _ in prints]
            for row, key in zip(rows, keys):
                own[row].add(int(key))
            assert len(rows) == sum(map(len, own))
            sets.append(own)
        assert all(a & b for a, b in zip(*sets))


def test_components_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "One", 4: "one", 5: "a b c d", 6: "a  b\nc\x0bd", 7: "é È é   x"}
    for base in range(12):
        words = list(rng.choice(vocabulary, 300 + 40 * base))
        for copy in range(1 + 3 * base):
            changed = list(words)
            for _ in range(copy % 4):
                changed[int(rng.integers(len(changed)))] = "new"
            texts[len(texts)] = " ".join(changed)
    rows = [(i, "other", t) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint string, text string")
    for block in (simhash.BLOCK, 5):
        monkeypatch.setattr(simhash, "BLOCK", block)
        found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
        assert found == brute_components(texts)


def test_keys_are_never_sent_whole_to_every_task(spark, capsys):
    # Each fingerprint has about a hundred keys, which Spark's estimate of their size does not count.
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    simhash.close_pairs(prints).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_long_texts_empty_tables_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = "Some long text of words " * 20000
    rows = simhash.near_duplicates(spark.createDataFrame([(None, text), (7, text), (7, text)], schema)).collect()
    assert [r.component_id for r in rows] == [7, 7, 7]
    assert {r.fingerprint for r in rows} == {f"{brute_fingerprint(text):016x}"}
