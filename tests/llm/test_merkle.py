"""Merkle manifests against a plain Python tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from loadsight.llm import merkle
from loadsight.llm.common import new_folder

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, tree string"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3])


def tree_of(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the siblings on its way there."""
    siblings, owners, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(row) > 1:
        for i, owned in enumerate(owners):
            run = range(i - i % 3, min(i - i % 3 + 3, len(row)))
            for leaf in owned:
                siblings[leaf] += [row[j] for j in run if j != i]
        owners = [sum(owners[i:i + 3], []) for i in range(0, len(row), 3)]
        row = [digest(row[i:i + 3]) for i in range(0, len(row), 3)]
    return row[0], siblings


def manifest_of(rows) -> tuple[str, dict]:
    """Root, and subroot and proof by leaf digest."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(((row[0] is not None, row[0] or 0), leaf_of(row)))
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree_of([x for _, x in sorted(sources[name])]) for name in names]
    root, above = tree_of([x for x, _ in trees])
    return root, {leaf: (subroot, digest(own + over)) for name, (subroot, siblings), over in zip(names, trees, above)
                  for (_, leaf), own in zip(sorted(sources[name]), siblings)}


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 8, 9, 10, 26, 28, 82, 700, 729])
@pytest.mark.parametrize("cut_from_taller_tree", [False, True])
def test_places_of_nodes_in_the_log(leaves, cut_from_taller_tree):
    height = merkle.LEVELS if cut_from_taller_tree else merkle._height(leaves)
    row = [digest([str(i)]) for i in range(leaves)]
    log = merkle.append_nodes(row, height)
    places = merkle.node_places(leaves, height)
    for level in range(height + 1):
        assert [log[i] for i in places[level]] == row
        row = [digest(row[i:i + 3]) for i in range(0, len(row), 3)]
    assert sorted(i for x in places for i in x) == list(range(len(log)))


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i * 7 % 3001, "big", f"text {i}") for i in range(3000)]  # more than one block
    rows += [(i, s, None if i % 5 else "é\n") for s in (None, "", "small", "-") for i in range(4)]
    rows += [(5000, "lone", ""), (None, "lone", "no id"), (None, None, None)]
    docs = spark.createDataFrame([(*x, "a", "b") for x in rows], SCHEMA)
    folder = new_folder(spark, "manifest")
    root, proofs = manifest_of(rows)
    assert merkle.write_manifest(docs, folder, COLUMNS) == root
    found = merkle.check_documents(docs, folder, COLUMNS).collect()
    assert len(found) == len(rows) and all(r.verified and r.root == r.folded_root == root for r in found)
    assert {r.leaf: (r.subroot, r.proof_sha256) for r in found} == proofs


def test_changed_and_unknown_rows_are_not_verified(spark):
    rows = [(i, "s", f"line {i}\n") for i in range(20)]
    folder = new_folder(spark, "manifest")
    merkle.write_manifest(spark.createDataFrame([(*x, "", "") for x in rows], SCHEMA), folder, COLUMNS)
    changed = [(i, s, t.strip() if i % 2 else t) for i, s, t in rows] + [(99, "s", "new"), (1, "other", "line 1\n"), (None, "s", "")]
    found = merkle.check_documents(spark.createDataFrame([(*x, "", "") for x in changed], SCHEMA), folder, COLUMNS).collect()
    assert len(found) == 23 and sorted(r.doc_id for r in found if r.verified) == list(range(0, 20, 2))
    assert {r.leaf for r in found if r.doc_id is not None and r.doc_id < 20} - {None} == {leaf_of(x) for x in rows}
    assert sum(r.leaf is None for r in found) == 3


def test_repeated_rows_and_ids(spark):
    rows = [(1, "s", "same")] * 800 + [(1, "s", "other"), (2, "s", "x")]
    docs = spark.createDataFrame([(*x, "", "") for x in rows], SCHEMA)
    folder = new_folder(spark, "manifest")
    merkle.write_manifest(docs, folder, COLUMNS)
    assert merkle.check_documents(docs, folder, COLUMNS).where("verified").count() == 802


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    folder = new_folder(spark, "manifest")
    assert merkle.write_manifest(docs, folder, COLUMNS) is None
    assert merkle.check_documents(docs, folder, COLUMNS).count() == 0
    late = spark.createDataFrame([(1, "s", "x", "", "")], SCHEMA)
    assert [r.verified for r in merkle.check_documents(late, folder, COLUMNS).collect()] == [False]
