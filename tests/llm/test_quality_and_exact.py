"""Quality counts and exact copies against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from loadsight.llm import exact, quality
from loadsight.llm.common import new_folder

SPACE = r"[\x20\x09-\x0D]+"


def brute_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            failed)


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a b", " é\x0b#* \n\n x \r\n x ", "one two three four five six seven eight " * 5,
             "same " * 30, " nbsp counts as a word   character", "\nx\n\nx\nx "]
    for size in (7, 8, 9, 40, 300):
        for _ in range(6):
            words = [rng.choice(["a", "b", "cc", "d|d", "é"]) if rng.random() < 0.5 else f"w{rng.random()}" for _ in range(size)]
            if size > 20 and rng.random() < 0.7:
                words[-12:] = words[:12]
            texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words))
    return texts


def test_counts_equal_plain_python(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, "h", t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, source string, text string, host string")
    found = {r.doc_id: tuple(r)[1:7] for r in quality.quality_verdicts(docs).collect()}
    assert found == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_documents_of_common_lines_are_rejected(spark):
    menu = " ".join(f"menu{i}" for i in range(25))
    rows = [(i, "shop", menu + f"\nprice {i}") for i in range(40)]
    own = [(100 + i, "shop", menu.upper() + "\n" + " ".join(f"own{i}x{j}" for j in range(30))) for i in range(40)]
    copies = [(200 + i, None, " ".join(f"copied{j}" for j in range(30))) for i in range(60)]
    docs = spark.createDataFrame(rows + own + copies, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == {0} | {r[0] for r in own + copies}
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_a_rejected_document_does_not_stand_for_its_group(spark):
    notice = "\n".join(" ".join(f"notice{i}x{j}" for j in range(10)) for i in range(4))
    rows = [(0, "shop", notice + "\n" + notice), (1, "shop", notice.split("\n")[0])]  # repeats itself; too short
    rows += [(i, "shop", notice + f"\nnumber {i}") for i in range(2, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert [r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()] == [2]


def test_common_lines_leave_the_texts(spark):
    def own(i: int) -> str:
        return " ".join(f"own{i}x{j}" for j in range(30))

    rows = [(i, "shop", f"Home | Cart\n\n{own(i)}\n  HOME |  cart\r\nend {i}", i) for i in range(30)]
    rows += [(50, "shop", rows[0][2], 50), (51, "other", rows[1][2], 51), (52, "shop", "Home | Cart", 52), (None, None, own(52), 53)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, id long")
    clean = quality.good_documents(docs)
    assert clean.columns == docs.columns
    found = {r.id: r.text for r in clean.collect()}
    whole = {0, 50, 51, 53}  # the first holder and its copy, another host, no host
    assert found == {i: text if i in whole else f"\n{own(i)}\nend {i}" for _, _, text, i in rows if i != 52}


def test_copies_equal_plain_python_and_index_lasts(spark):
    texts = odd_texts() * 2 + ["a\tb", "a  b", " a b"]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    norm = {i: re.sub(SPACE, " ", t or "") for i, t in rows}
    folder = new_folder(spark, "index-test")
    index = exact.attach_index(spark, folder, buckets=3)
    found = {r.doc_id: tuple(r)[1:] for r in exact.deduplicate(docs, index).collect()}
    for i, text in norm.items():
        same = [j for j in norm if norm[j] == text]
        assert found[i] == (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())
    again = exact.attach_index(spark, folder, buckets=3)  # as another session would
    more = spark.createDataFrame([(-1, "a b"), (-2, "unseen"), (-3, "unseen"), (None, None)], "doc_id long, text string")
    kept = {r.doc_id: (r.keep_id, r.kept) for r in exact.deduplicate(more, again).collect()}
    first = min(i for i in norm if norm[i] == "a b")
    empty = min(i for i in norm if norm[i] == "")
    assert kept == {-1: (first, False), -2: (-3, False), -3: (-3, True), None: (empty, False)}
    assert exact.deduplicate(more.limit(0), again).count() == 0
    assert spark.table(again).count() == len(set(norm.values())) + 1


def test_a_repeated_batch_keeps_its_rows(spark):
    schema = "doc_id long, text string, digest string, row string"
    rows = [(1, "a b", "", ""), (2, "a  b", "", ""), (3, "c", "", ""), (3, "c", "", ""), (None, "d", "", ""), (None, "d", "", ""), (None, "c", "", "")]
    index = exact.attach_index(spark, new_folder(spark, "digest-index"))
    docs = spark.createDataFrame(rows, schema)

    def kept(found) -> list:
        return sorted(((r.doc_id, r.text_sha256) for r in found.where("kept").collect()), key=str)

    first = kept(exact.deduplicate(docs, index))
    assert sorted(x for x, _ in first if x) == [1, 3] and len(first) == 3  # one row per text, also of repeated and null ids
    assert kept(exact.deduplicate(docs.repartition(3), index)) == first
    later = spark.createDataFrame([(0, "a b", "", ""), (9, "new", "", "")], schema)
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact.deduplicate(later, index).collect()}
    assert found == {0: (1, False), 9: (9, True)}
    assert kept(exact.deduplicate(docs, index)) == first


def test_no_stumps_are_left(spark):
    menu = " ".join(f"menu{i}" for i in range(16))
    rows = [(i, "shop", menu + f"\nonly four own{i} words") for i in range(60)]
    rows += [(100 + i, "shop", menu + "\n" + " ".join(f"own{i}x{j}" for j in range(20))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    good = quality.good_documents(docs).collect()
    assert {r.doc_id for r in good} == {0} | set(range(100, 160)) and all(len(r.text.split()) >= 20 for r in good)
