"""Secret spans against plain scans, packing against the tokenizer; all credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadsight.llm import packing, secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)

# Made up for the test.
SECRETS = ["password = hunter2hunter2", "Api_Key:'abcdefgh'", "secret=short", "token=api_key: abcdefghijk", "PASSWD==12345678",
           "AKIA" + "Q7" * 8, "AKIAAKIA12", "deadbeef" * 4, "deadbeef" * 3, "xdeadbeef" + "0" * 40, "ghp_" + "a1B2" * 9,
           "-----BEGIN RSA PRIVATE KEY-----", "https://me:pass123@host/x", "ſecret=abcdefghij", "toKen=abcdefghij"]


def brute_base(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def secret_texts() -> list[str | None]:
    rng = random.Random(2)
    texts = [None, "", "ab", "plain words only", *SECRETS]
    for _ in range(40):
        texts.append(rng.choice(["", " ", "é\n"]).join(rng.choices([*SECRETS, "é words", "x" * 50], k=6)))
    return texts


def test_every_base_span_is_found(spark):
    texts = secret_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in secret_scan.find_secrets(docs).collect():
        base = [(s.start, s.kind, s.end) for s in row.spans if s.kind in ("assign", "access", "hex")]
        assert base == [(s, k, e) for s, _, k, e in brute_base(texts[row.doc_id] or "")]
    kinds = {s.kind for r in secret_scan.find_secrets(docs).collect() for s in r.spans}
    assert {"github", "private_key", "url_password"} <= kinds


def test_redacted_texts_hold_no_secret(spark):
    texts = secret_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    clean = secret_scan.redact_secrets(docs)
    assert clean.schema == docs.schema
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert rows[0] is None and rows[3] == "plain words only" and rows[4] == "[assign]"
    assert not any(brute_base(t or "") for t in rows.values())
    assert secret_scan.redact_secrets(docs.limit(0)).count() == 0


def test_private_keys_go_with_their_body(spark):
    rng = random.Random(3)  # the keys are made up for the test
    lines = ["".join(rng.choices("ABCxyz019+/", k=64)) for _ in range(5)] + ["Qx9/abc="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    keys = [gap.join([begin, *more, *lines, *last]) for gap in ("\n", "\r\n", "\\n", "\n> ", " ", "\n    ")
            for more in ([], headers) for last in ([end], [])]
    keys += ["".join([begin, *lines]), "\n".join([begin.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"), "Version: GnuPG v2", "", *lines])]
    texts = [f"Before it.\n{key}\nAfter it, more prose." for key in keys]
    texts += [f"A file with {begin} at its start is a key.", f"{begin}\n{lines[0]}\n\nProse between.\n{begin}\n{lines[1]}\n{end}\nAfter."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    assert clean[:-2] == ["Before it.\n[private_key]\nAfter it, more prose."] * len(keys)
    assert clean[-2:] == ["A file with [private_key] at its start is a key.", "[private_key]\n\nProse between.\n[private_key]\nAfter."]


def test_url_passwords_of_any_length():
    texts = [f"see https://{user}:{'p4' * size}@host/x" for user in ("", "me", "u" * 300) for size in (2, 51, 5000)]  # made up
    assert [[x[0] for x in found if x[0] == "url_password"] for found in secret_scan.Scanner().spans(texts)] == [["url_password"]] * 9


def test_trigram_queries():
    assert secret_scan._leaves(secret_scan.trigram_query("[0-9a-f]{32,}")) == set()
    assert secret_scan._leaves(secret_scan.trigram_query("AKI[AB]x*")) == {b"aki", b"kia", b"kib"}
    scanner = secret_scan.Scanner((secret_scan.Rule("x", "(?:abcd|efg)+[0-9]zz?y"),))
    assert scanner.trigrams == [b"abc", b"bcd", b"efg"]
    assert [len(x) for x in scanner.spans(["abcd1zy", "ABCD1ZY", "efg2zzy efg2zy", None])] == [1, 0, 2, 0]


def packing_texts() -> list[str | None]:
    rng = random.Random(6)
    texts = [None, "", " ", "a", " a", "a ", "a  b", "a\nb", "a \nb", "a\n b", "\n", "it's 'tis x", "a<|endoftext|> b", "<|endoftext|>",
             "x y z", "éÈ中文 \U0001f600 ok", "long " * 3000, "y" * 3000]
    for _ in range(60):
        texts.append("".join(rng.choice(["the", "Reinor,", "12", "!?", "n't", "ü"]) + rng.choice([" "] * 9 + ["\n", "  "])
                             for _ in range(rng.randrange(900))))
    return texts


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_hold_the_tokenizers_ids(spark, vocabulary):
    texts = packing_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = packing.pack_texts(docs).collect()
    tokenizer, total = Tokenizer.from_file(vocabulary), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [p for p, *_ in own] == list(range(len(own))) and len(own) == -(-len(ids) // 1024)
        assert sum(n for _, _, n, _ in own) == len(ids) and own[0][1] == 0
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for _, s, n, c in own)
        assert all(n == 1024 for _, _, n, _ in own[1:])
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert len(sequences) <= total / 1024 + 2
    assert packing.pack_texts(docs.limit(0)).count() == 0


def test_tightest_open_bin_is_taken():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 51, 500))[::-1]
    numbers, offsets = packing.best_fit(lengths, 50)
    rooms: list[int] = []
    for n, number, offset in zip(lengths, numbers, offsets):
        fits = [r for r in rooms if r >= n]
        if fits:
            assert rooms[number] == min(fits)
        else:
            assert number == len(rooms)
            rooms.append(50)
        assert offset == 50 - rooms[number]
        rooms[number] -= n


def test_digest_of_no_spans(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(1, None), (2, "AKIA" + "Z" * 20)], "doc_id long, text string").write.parquet(path)
    rows = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert rows[1].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[1].spans == ""
    assert rows[2].base_sha256 == hashlib.sha256(b"access:0:24").hexdigest() and rows[2].n_access == 1
