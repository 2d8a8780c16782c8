"""Mixing weights against a plain water-filling, and the documents taken."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from loadsight.llm import mixing


def plain_targets(sizes: dict, weights: dict, words: float, epochs: int) -> dict:
    """Clamp the worst offender again and again until no source is above its limit."""
    targets, clamped = {}, set()
    while True:
        free = [s for s in sizes if s not in clamped]
        left = words - sum(epochs * sizes[s] for s in clamped)
        total = sum(weights[s] for s in free)
        targets = {s: epochs * sizes[s] if s in clamped else left * weights[s] / total for s in sizes}
        above = [s for s in free if targets[s] > epochs * sizes[s]]
        if not above:
            return targets
        clamped.add(max(above, key=lambda s: targets[s] / max(sizes[s], 1)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = [(i, rng.choice(["big"] * 12 + ["a", "b", "é", "Z", None, "~"]), "\n ".join("w" * rng.randint(1, 9)
             for _ in range(rng.randint(0, 40)))) for i in range(600)]
    rows += [(1000, "a", None), (1001, "empty", ""), (1002, "one", "x " * 5000), (1003, "b", "twin twin")] + [(1004, "b", "twin")] * 5
    return rows


def test_targets_and_words_taken(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, target int, size int")
    weights = mixing.weights_by_position(docs)
    names = sorted({r[1] for r in rows}, key=lambda x: (x is None, (x or "").encode()))
    own = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    assert {r.source: r.weight for r in weights.collect()} == own

    plan = mixing.plan_mix(docs, weights)
    found = mixing.taken_words(docs, plan).collect()
    sizes, taken, sources = defaultdict(int), defaultdict(int), {r[0]: r[1] for r in rows}
    for _, source, text in rows:
        sizes[source] += len(re.findall(r"\S+", text or ""))
    targets = plain_targets(sizes, own, sum(sizes.values()), 3)
    assert len(found) == len(rows)
    for r in found:
        source = sources[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 6 for s in sizes)  # five equal rows share one place


def test_the_mix_holds_the_words_taken(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.plan_mix(docs, mixing.weights_by_position(docs), max_epochs=2)
    taken, mixed, texts = defaultdict(int), defaultdict(int), {r[0]: r[2] for r in rows}
    for r in mixing.taken_words(docs, plan).collect():
        taken[r.doc_id] += r.taken
    for r in mixing.mixed_documents(docs, plan).collect():
        assert texts[r.doc_id].startswith(r.text) and 1 <= r.repetition <= 2
        mixed[r.doc_id] += len(r.text.split())
    assert {k: v for k, v in taken.items() if v} == dict(mixed)


def test_seed_and_reruns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")

    def run(seed: int, part: int) -> list:
        shuffled = docs.repartition(part)
        plan = mixing.plan_mix(shuffled, mixing.weights_by_position(docs), seed=seed)
        return sorted((r.doc_id, r.taken) for r in mixing.taken_words(shuffled, plan, seed=seed).collect())

    assert run(1, 3) == run(1, 5) != run(2, 3)


def test_empty_table_and_missing_weights(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.taken_words(docs, mixing.plan_mix(docs, mixing.weights_by_position(docs))).count() == 0
    docs = spark.createDataFrame([(1, "a", "x y"), (2, "b", "z")], docs.schema)
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    found = {r.doc_id: r.taken for r in mixing.taken_words(docs, mixing.plan_mix(docs, weights)).collect()}
    assert found == {1: 3, 2: 0}
