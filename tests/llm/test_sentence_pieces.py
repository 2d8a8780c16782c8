"""Merge rounds against the sentencepiece library."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loadsight.llm import sentence_pieces


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b   c    ", "▁x▁ y", "tab\there\r\n\n", "\x00\x01", "<s></s><0x0A>",
             "中文字符 \U0001f600\U0001f9ea é ñ ß", "aaaaaaaaaaaaaaa", "=" * 1000, "ab" * 5000, "-" * 33 + " " * 33 + "_"]
    for _ in range(200):
        texts.append("".join(rng.choices("aabeehilnorsttuz  .,\nÉñ中", k=rng.randrange(200))))
    return texts


def test_ids_and_texts_equal_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokens = sentence_pieces.encode(docs, model_file)
    found = {r.doc_id: r.ids for r in tokens.collect()}
    assert found == {i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    back = {r.doc_id: r.text for r in sentence_pieces.decode(tokens, model_file).collect()}
    assert back == {i: library.decode(found[i]) for i in found}
    assert sentence_pieces.encode(docs.limit(0), model_file).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_any_text(model_file, texts):
    model = sentence_pieces._model(model_file)
    for text, (ids, decimals) in zip(texts, model.encode(texts)):
        wanted = model.library.encode(text, add_eos=True)
        assert np.frombuffer(ids, np.int32).tolist() == wanted
        assert decimals.decode() == " ".join(map(str, wanted))


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(["ab", "the", "ing", "aeinst", "_-=", "erst", "é中a"]), st.integers(100, 400), st.randoms(use_true_random=False))
def test_long_words_equal_the_library(model_file, letters, size, rng):
    model = sentence_pieces._model(model_file)
    texts = ["".join(rng.choices(letters, k=size)), "".join(rng.choices(letters, k=size)) + " x " + letters * 50]
    for text, (ids, _) in zip(texts, model.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == model.library.encode(text, add_eos=True)


def test_a_million_letters_without_spaces(model_file):
    model = sentence_pieces._model(model_file)
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    start = time.perf_counter()
    (ids, _), = model.encode([text])
    assert time.perf_counter() - start < 30  # some seconds; by the square of the length it would be hours
    assert np.frombuffer(ids, np.int32).tolist() == model.library.encode(text, add_eos=True)
