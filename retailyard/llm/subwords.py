"""Byte pair encoding and decoding with the vocabulary of a tokenizer file.

Texts are cut before any merging: at white space, at the borders of words, and inside
a word between any two bytes that no token of the vocabulary holds side by side. No
token can reach over such a place, so each piece is encoded by itself. Pieces are short and
come back often, which lets a task look most of them up instead of merging them again.

The file describes a tokenizer of words with an end mark (a byte-level BPE model with
``end_of_word_suffix``). Its path is a parameter, by default ``word_bpe_49k.json`` in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from retailyard.llm.texts import on_text, read

#: White space by Unicode, without the four separator controls that Python's own split takes for it.
CHUNKS = re.compile(r"(?:\S|[\x1c-\x1f])+")
#: Chunks that a task keeps, and how long they may be.
KNOWN_CHUNKS, LONGEST_CHUNK = 300_000, 32


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Codec:
    """Encodes texts to packed ids (little-endian, 32 bits each) and decodes them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.tokenizer = Tokenizer.from_file(path)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # The last piece of a word carries the end mark, the pieces before it don't.
        self.inner = models.BPE(model["vocab"], merges)
        self.last = models.BPE(model["vocab"], merges, end_of_word_suffix=self.end)
        self.neighbours = {pair for token in model["vocab"] for pair in self._pairs(token)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.specials = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.tokens = {i: token for token, i in model["vocab"].items()} | {i: text for text, i in special.items()}
        self.known: dict[str, bytes] = {}

    def _pairs(self, token: str) -> Iterator[str]:
        """Neighbouring bytes in a token; an end mark belongs to the byte before it."""
        ends = len(token) > len(self.end) and token.endswith(self.end)
        symbols = list(token[: -len(self.end)] if ends else token)
        if ends:
            symbols[-1] += self.end
        return (a + b for a, b in zip(symbols, symbols[1:]))

    def pieces(self, word: str) -> list[str]:
        """A word (one character for each byte) cut wherever no token can hold both neighbours."""
        pairs = [a + b for a, b in zip(word, word[1:])]
        if pairs:
            pairs[-1] += self.end
        if self.neighbours.issuperset(pairs):
            return [word]
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _ids(self, words: list[str]) -> bytes:
        ids: list[int] = []
        for word in words:
            *inner, last = self.pieces(word)
            for piece in inner:
                ids += [token.id for token in self.inner.tokenize(piece)]
            ids += [token.id for token in self.last.tokenize(last)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each chunk with its ids. All go through the tokenizer's preparation in one call."""
        text = self.tokenizer.normalizer.normalize_str(" ".join(chunks))
        words = iter(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        word, (start, _) = next(words)
        end = -1
        for chunk, prepared in zip(chunks, text.split(" "), strict=True):
            end += 1 + len(prepared)
            own = []
            while start < end:
                own.append(word)
                word, (start, _) = next(words, ("", (len(text), 0)))
            yield chunk, self._ids(own)

    def _marked(self, chunk: str) -> bytes:
        """Ids of a chunk that holds special tokens."""
        out, at = [], 0
        for found in self.specials.finditer(chunk):
            out += [self.encode(chunk[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return b"".join([*out, self.encode(chunk[at:])])

    def encode(self, text: str) -> bytes:
        chunks = CHUNKS.findall(text)
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        new = set(chunks).difference(self.known)
        marked = {chunk: self._marked(chunk) for chunk in new if self.specials.search(chunk)}
        if plain := [chunk for chunk in new if chunk not in marked]:
            self.known.update(self._plain(plain))
        self.known.update(marked)
        ids = b"".join(map(self.known.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST_CHUNK:
                del self.known[chunk]
        return ids

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, read once for each Python worker."""
    return Codec(path)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The text that packed ids stand for: their tokens with a blank between. Null ids give an empty text."""
    path = path or vocabulary_path()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_text = codec(path).decode
        for packed in batches:
            yield pd.Series([to_text(p) if p is not None else "" for p in packed], dtype=object)

    return decode(ids)


def encoded_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every row: token ids as binary, four little-endian bytes
    each, and the text that they decode to.

    Null, empty and blank texts have no ids. Texts of any length are encoded whole, and
    equal texts get equal ids. Special tokens written out in a text count as such. Other
    columns don't matter.
    """
    path = path or vocabulary_path()

    def make() -> Callable[[str], tuple[bytes, str]]:
        one = codec(path)

        def both(text: str) -> tuple[bytes, str]:
            ids = one.encode(text)
            return ids, one.decode(ids)

        return both

    return docs.select("doc_id", on_text(make, "ids binary, decoded string").alias("t")).select("doc_id", "t.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of both results."""
    return encoded_documents(read(spark, data_dir, "documents")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
