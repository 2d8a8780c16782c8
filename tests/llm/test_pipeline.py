"""The corpus pipeline over odd documents: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from loadsight.llm.common import stored


def words(seed: int, count: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))


def test_stages(spark, tmp_path):
    secret = " password = hunter2hunter2 "  # made up for the test
    long = words(5, 1000)
    rows = [(1, words(1)), (2, words(1)), (3, words(2) + secret + words(3)), (4, None), (5, "short"), (6, "same words " * 50),
            (7, long), (8, long + " end"), (None, words(9))]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 3, 7, 8, None}, {1, 3, 7, 8, None}, {1, 3, 7, None}, {1, 3, 7, None}]
    masked = docs.where("doc_id = 3").first()
    assert "hunter2" not in masked.text and "[assign]" in masked.text and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 3, 7, None}
    stages = {r.number: r for r in corpus_pipeline.report(spark, str(tmp_path)).collect()}
    assert [(stages[i].documents_in, stages[i].documents_removed) for i in (1, 2, 3, 4)] == [(9, 3), (6, 1), (5, 1), (4, 0)]
    assert stages[2].words_removed == 120 and stages[3].words_removed == 1001
    index = str(tmp_path / "digests")
    packed = corpus_pipeline.run(spark, str(tmp_path), index)
    assert packed.count() == corpus_pipeline.run(spark, str(tmp_path), index).count() > 0  # a repeated run loses nothing
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_documents_and_verdicts_are_not_gathered_for_a_broadcast(spark, tmp_path, capsys):
    rows = [(i, words(i % 7), "en", "s", 839) for i in range(20)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), "docs")
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        capsys.readouterr()
        stage(spark, docs, str(tmp_path)).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan
        # The lines that are common on a host are few, and may be sent to all tasks.
        assert plan.count("BroadcastHashJoin") <= 2 * (stage is corpus_pipeline.keep_good_documents)


def test_repeated_and_null_ids_keep_one_row_of_each_text(spark, tmp_path):
    rows = [(1, words(1)), (1, words(1)), (1, words(2)), (None, words(3)), (None, words(3)), (2, words(3))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, words(1)), (1, words(2)), (2, words(3))])
