"""Encoding in pieces against the tokenizer library's encoding of whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailyard.llm import subwords

ODD = (
    None, "", " \n\t", "Hello  World's   best,non-stop...", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ﬁn", "é ́x", "中文字符 и русский", "a\x1cb\x85c d​e", "x" * 70_000, "qzxj" * 9_000,
    "word " * 20_000, "word " * 20_000, "\U0001f600\U0001f468‍\U0001f469", "12,345.67€ don't we'll",
)


def _library_results(texts):
    whole = Tokenizer.from_file(subwords.vocabulary_path())
    for text in texts:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        yield ids, whole.decode(ids, skip_special_tokens=False)


def test_odd_texts_equal_the_library(spark):
    table = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(ODD)], "doc_id long, text string, ids binary")
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in subwords.encoded_documents(table).collect()}
    assert [got[i] for i in range(len(ODD))] == list(_library_results(ODD))
    assert subwords.encoded_documents(table.limit(0)).count() == 0
    again = subwords.encoded_documents(table).select("decoded", subwords.decoded(F.col("ids")).alias("again"))
    assert again.where("decoded = again").count() == len(ODD)


@pytest.mark.parametrize("alphabet", ["etaoin shrdlu", "aàá'.,19 \n", "".join(map(chr, range(32, 1400)))])
def test_random_texts_equal_the_library(alphabet):
    rng = random.Random(5)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(2_000)]
    one = subwords.codec(subwords.vocabulary_path())
    got = [(np.frombuffer(one.encode(t), "<u4").tolist(), one.decode(one.encode(t))) for t in texts]
    assert got == list(_library_results(texts))


def test_words_are_cut_where_no_token_reaches_over():
    one = subwords.codec(subwords.vocabulary_path())
    assert one.pieces("there") == ["there"]
    pieces = one.pieces("qzxjqzxj")
    assert len(pieces) > 1 and "".join(pieces) == "qzxjqzxj"
