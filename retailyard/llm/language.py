"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is its three letter
vectors, each rotated by its place, multiplied together; a text is the sum of its
trigrams, and a language the sum of its documents. Texts go to the language whose
vector has the largest cosine with theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.texts import on_text, read

UNDETERMINED = "und"
DIMENSIONS = 512
LETTER_KINDS = 251
SCALE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """The letter number of every code point (0: not a letter), and the rotated letter vectors."""
    number = np.array([1 + c % LETTER_KINDS if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8)
    base = np.random.default_rng(7).integers(0, 2, (LETTER_KINDS + 1, DIMENSIONS), np.int8) * 2 - 1
    return number, np.stack([np.roll(base, 2 - place, axis=1) for place in range(3)])


def profile(text: str, block: int = 1 << 20) -> np.ndarray | None:
    """The text's bundled trigram vector at unit length; None if it has no letter.

    Anything between letters counts as one gap, and gaps take part in trigrams, so a
    single letter has a profile too.
    """
    number, vectors = _letters()
    total = np.zeros(DIMENSIONS, np.float64)
    for at in range(0, len(text), block):  # a very long text is bundled block by block
        part = f" {text[at : at + block].lower()} ".encode("utf-32-le", "surrogatepass")
        letters = number[np.frombuffer(part, np.uint32)].astype(np.int32)
        letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))]
        if len(letters) < 3:
            continue
        grams, counts = np.unique(letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:], return_counts=True)
        for i in range(0, len(grams), 8192):
            g = grams[i : i + 8192]
            bound = vectors[0][g >> 16] * vectors[1][g >> 8 & 255] * vectors[2][g & 255]
            total += counts[i : i + 8192].astype(np.float32) @ bound.astype(np.float32)
    size = np.sqrt(total @ total)
    return total / size if size else None


def language_vectors(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` (text, lang), sorted, and one unit vector each.

    All documents with text and language count alike, however long. Every task adds
    its documents up first, so one language may hold most of the rows.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                vector = profile(text)
                if vector is not None:
                    whole = np.rint(vector * SCALE).astype(np.int64)  # whole numbers add up alike in any order
                    sums[lang] = sums.get(lang, 0) + whole
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": range(DIMENSIONS), "value": vector})

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    sums = (
        known.mapInPandas(bundle, "lang string, dimension int, value long")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    table = sums.pivot(index="lang", columns="dimension", values="value").sort_index()
    vectors = table.to_numpy(np.float64).reshape(-1, DIMENSIONS)
    return list(table.index), vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)


def predicted_language(languages: list[str], vectors: np.ndarray, text: str = "text") -> Column:
    """A struct (lang_pred, score): the closest language and its cosine, not below 0.

    ``und`` with score 0 if the text is null or has no letter, or if no language was
    learned. Equal cosines go to the language that sorts first.
    """

    def make() -> Callable[[str], tuple[str, float]]:
        def one(value: str) -> tuple[str, float]:
            vector = profile(value) if languages else None
            if vector is None:
                return UNDETERMINED, 0.0
            cosines = vectors @ vector
            best = int(np.argmax(cosines))
            return languages[best], float(min(1.0, max(0.0, cosines[best])))

        return one

    return on_text(make, "lang_pred string, score double", text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those whose crc32(doc_id) mod 3 is not 1."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    guess = predicted_language(*language_vectors(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("g")).select("doc_id", "held_out", "g.*")
