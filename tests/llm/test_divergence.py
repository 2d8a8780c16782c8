"""Source distances against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from loadsight.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_audit(rows, least: int, top: int) -> set[tuple]:
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [x.translate(LOWER) for x in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        shares = {s: share(counts[lang, s]) for s in sources}
        every = share(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in shares.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in shares.items() if o != s]
            marks = [(t, (p[t] - every[t]) ** 2 // every[t]) for t in kept if counts[lang, s][t] and p[t] > every[t]]
            for part, items in (("pair", pairs), ("term", marks)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items) if part == "pair" or i < top}
    return out


def odd_rows() -> list[tuple]:
    rng = random.Random(8)
    vocabulary = ["a", "B", "Word", "eightchr", "ninechars", "sixteencharacter", "seventeencharact", "x" * 17, "Y" * 300, "é", "中文字",
                  "naïve", "ÀB", "don't", "a1b", "\x00", "_", "ſ", "İ"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s1", "s1", "S2", "é", None]),
             rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary[:rng.randint(2, 19)], k=rng.randint(0, 60)))) for _ in range(300)]
    return rows + [("fr", "only", "seul"), ("fr", "none", None), ("xx", "alone", ""), ("en", "s1", "tail" * 5000), ("en", "new", "")]


def test_audit_equals_plain_python(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, count int, term string")
    for least, top in ((3, 200), (1, 2)):
        found = divergence.audit_sources(docs.repartition(5), least_documents=least, top_terms=top).collect()
        assert len(found) == len(set(map(tuple, found)))
        assert set(map(tuple, found)) == plain_audit(rows, least, top)


def test_blocks_of_terms_add_up(spark, monkeypatch):
    rows = odd_rows()
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 2)
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert set(map(tuple, divergence.audit_sources(docs).collect())) == plain_audit(rows, 3, 200)


def test_shares_of_very_frequent_terms_are_exact(spark):
    count, total = 8 * 10**12 + 7, 9 * 10**12 + 1
    exact = 1 + 10**9 * (count + 1) // (total + 3)
    assert divergence._shares(np.array([count]), np.array([total + 3]))[0] == exact
    row = spark.range(1).select(divergence._share(F.lit(count), F.lit(total), F.lit(3)).alias("p")).first()
    assert row.p == exact


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(docs).count() == 0
