"""Toxicity scores that see through disguised spelling.

A disguised word is read as a noisy channel's output: each character may stand for a
letter it resembles, repeat the one before, or be a separator put between letters.
The Viterbi search over these readings takes the word that a character model of the
corpus finds most likely. The restored text is then scored by a lexicon of words and
word beginnings learned from labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.llm.texts import on_text, read

#: Letters that a digit or sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
#: Log costs of a reading, besides what the character model says.
LOOKS_LIKE, REPEATS, SEPARATES = -1.0, -0.5, -0.5
SIGN = f"[{re.escape(punctuation)}]"
SPACED = re.compile(rf"(?<!\S){SIGN}*\S(?:[^\S\r\n]+\S){{2,}}{SIGN}*(?!\S)")
DOUBLED = re.compile(r"(.)\1")
#: Signs at a word's edge that may be letters of it; those further out are punctuation.
EDGE = re.compile(f"[{re.escape(''.join(c for c in LOOKALIKES if not c.isalnum()))}]{{1,3}}")
#: A word in so many of the sampled clean documents is no disguise.
COMMON = 5
LETTERS = 32
GRAM = 4
MIN_SUPPORT = 3
MIN_SHARE = 0.7
#: A beginning also stands for words never seen, so hardly any other document may have it.
BEGINNING_SHARE = 0.95
PREFIXES = range(3, 7)
#: The share of learned marks that may be there by chance.
FALSE_MARKS = 0.001


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """1 to 26 for a-z, 27 to 31 for other letters, 0 for the rest."""
    return np.array(
        [c - 96 if 97 <= c <= 122 else 27 + c % 5 if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8
    )


def _grams(text: str) -> np.ndarray:
    """The number of each letter with the three before it in its word, and of each word end."""
    code = _letter_numbers()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int32)
    code = np.concatenate((np.zeros(GRAM - 1, np.int32), code, [0]))
    past = [code[i : len(code) - GRAM + 1 + i] for i in range(GRAM)]
    c = past[2]
    b = np.where(c > 0, past[1], 0)
    a = np.where(b > 0, past[0], 0)
    return ((a * LETTERS + b) * LETTERS + c) * LETTERS + past[3]


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter after three others, from the counts of all texts.

    The table has 32^4 entries whatever the corpus; every task counts its own texts first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS**GRAM, np.int64)
        for batch in batches:
            for value in batch[text]:
                for at in range(0, len(value), 1 << 18):
                    grams, counts = np.unique(_grams(value[at : at + (1 << 18)]), return_counts=True)
                    total[grams] += counts
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "seen": total[seen]})

    counted = (
        docs.select(text).where(F.col(text).isNotNull())
        .mapInPandas(count, "gram int, seen long").groupBy("gram").agg(F.sum("seen").alias("seen")).toPandas()
    )
    counts = np.zeros(LETTERS**GRAM)
    counts[counted["gram"].to_numpy(int)] = counted["seen"].to_numpy(float)
    by_past = counts.reshape(LETTERS, LETTERS, LETTERS, LETTERS)
    guess = np.full(LETTERS, 1 / LETTERS)
    for axes in ((0, 1, 2), (0, 1), (0,), ()):  # shorter pasts smooth longer ones
        part = by_past.sum(axis=axes) if axes else by_past
        guess = (part + 5 * guess) / (part.sum(axis=-1, keepdims=True) + 5)
    return np.log(guess).astype(np.float32).ravel()


def restore(token: str, model: np.ndarray) -> str:
    """The most likely reading of a disguised word; a blank in it parts words.

    Signs before its first and after its last letter or digit stand for letters if they can.
    """
    numbers = _letter_numbers()
    # From the last three letters' numbers to the best score and its reading (a chain of letters).
    states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    mask = LETTERS ** (GRAM - 1)
    before = ""
    inside = [i for i, char in enumerate(token) if char.isalnum()] or [0]
    for i, char in enumerate(token):
        following: dict[int, tuple[float, tuple | None]] = {}
        letters = [(char, 0.0)] if char.isalpha() else [(c, LOOKS_LIKE) for c in LOOKALIKES.get(char, "")]
        edge = not inside[0] <= i <= inside[-1]
        silent = REPEATS if char == before else None if char.isalnum() or edge and letters else SEPARATES
        for past, (score, chain) in states.items():
            for letter, cost in letters:
                gram = past * LETTERS + int(numbers[ord(letter)])
                new = score + cost + float(model[gram])
                if new > following.get(gram % mask, (-np.inf,))[0]:
                    following[gram % mask] = (new, (letter, chain))
            if silent is not None or not letters:
                new = score + (SEPARATES if silent is None else silent)
                if new > following.get(past, (-np.inf,))[0]:
                    following[past] = (new, chain)
            if char.isspace() and past:
                new = score + float(model[past * LETTERS])
                if new > following.get(0, (-np.inf,))[0]:
                    following[0] = (new, (" ", chain))
        states, before = following, char
    chain = max(states.items(), key=lambda s: s[1][0] + float(model[s[0] * LETTERS]))[1][1]
    out = []
    while chain:
        out.append(chain[0])
        chain = chain[1]
    return "".join(reversed(out))


def _words(token: str, model: np.ndarray, common: frozenset[str] = frozenset()) -> list[str]:
    """The words that a lower-case token, or a spaced-out word, may stand for.

    A common word stands for itself. Signs at the edges are tried as punctuation and as letters.
    """
    start = token.lstrip(punctuation)
    bare = start.rstrip(punctuation)
    if not bare or bare.isdigit():
        return []
    if bare in common:
        return [bare]
    left = EDGE.match(token[: len(token) - len(start)][::-1])
    right = EDGE.match(start[len(bare) :])
    words = {bare} if bare.isalpha() else set()
    for before in {"", left[0][::-1] if left else ""}:
        for after in {"", *(right[0][:n] for n in range(1, len(right[0]) + 1))} if right else {""}:
            whole = before + bare + after
            if not whole.isalpha() or DOUBLED.search(whole):
                words.update(restore(whole, model).split())
    return sorted(words)


def _marks(word: str) -> list[int]:
    """Numbers of the word (even) and of its beginnings (odd)."""
    return [zlib.crc32(f"{word}$".encode()) & ~1] + [zlib.crc32(word[:n].encode()) | 1 for n in PREFIXES if len(word) >= n]


def _marker(
    model: np.ndarray, common: frozenset[str], weigh: Callable[[list[int]], object]
) -> Callable[[str], set]:
    """A function from a text to the set of what ``weigh`` makes of its words' marks."""
    known: dict[str, tuple] = {}

    def of(token: str) -> tuple:
        found = known.get(token)
        if found is None:
            if len(known) > 300_000:  # the cache starts anew; results don't depend on it
                known.clear()
            found = known[token] = tuple(x for word in _words(token, model, common) for x in weigh(_marks(word)))
        return found

    def one(text: str) -> set:
        low = text.lower()
        marks = {x for token in set(low.split()) for x in of(token)}
        for run in SPACED.finditer(low):
            marks.update(x for word in _words(run[0], model) for x in weigh(_marks(word)))
        return marks

    return one


def common_words(labelled: DataFrame) -> frozenset[str]:
    """Words that several clean documents of a bounded sample (text, toxic) have in plain spelling."""
    tokens = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("token")
    words = labelled.where("toxic = 0").select("text").distinct().select(tokens)
    counted = words.groupBy(F.btrim("token", F.lit(punctuation)).alias("word")).count()
    return frozenset(r.word for r in counted.where(F.col("count") >= COMMON).collect())


def _telling(found: np.ndarray, everywhere: np.ndarray, rate: float) -> np.ndarray:
    """Which marks occur in toxic documents too often for chance.

    ``found`` of a mark's ``everywhere`` documents are toxic, and ``rate`` of all are. The
    chance is bounded by Chernoff's inequality, and the limit on it (Benjamini and
    Hochberg's) holds false marks to a share of FALSE_MARKS, however many are tried.
    """
    share = found / everywhere
    with np.errstate(divide="ignore", invalid="ignore"):
        excess = share * np.log(share / rate) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - rate)), 0)
    chance = np.where(share > rate, np.exp(-everywhere * excess), 1.0)
    ranked = np.sort(chance)
    passed = ranked[ranked <= FALSE_MARKS * np.arange(1, len(ranked) + 1) / len(ranked)]
    return chance <= (passed[-1] if len(passed) else -1.0)


def learn_lexicon(
    labelled: DataFrame, model: np.ndarray, common: frozenset[str] = frozenset()
) -> tuple[dict[int, float], float]:
    """Marks that give toxic documents away, each with its share of toxic documents, and the share without any.

    ``labelled`` (text, toxic) must be a bounded sample. Every mark is judged on all
    distinct texts, so a word that mostly stands beside another toxic one is learned
    too, and a text counts once however many copies it has.
    """

    def make() -> Callable[[str], tuple[bytes]]:
        marks = _marker(model, common, lambda found: found)
        return lambda text: (np.array(sorted(marks(text)), np.uint32).tobytes(),)

    texts = labelled.select("toxic", "text").distinct()
    rows = texts.select("toxic", on_text(make, "marks binary").alias("m")).select("toxic", "m.marks").toPandas()
    toxic = rows["toxic"].to_numpy(float) > 0
    if not toxic.any():
        return {}, 0.0
    each = [np.frombuffer(m, np.uint32) for m in rows["marks"]]
    marks, everywhere = np.unique(np.concatenate(each), return_counts=True)
    marks, everywhere = marks[everywhere >= MIN_SUPPORT], everywhere[everywhere >= MIN_SUPPORT]
    in_toxic = [np.flatnonzero(np.isin(marks, m)) for m, t in zip(each, toxic, strict=True) if t]
    found = np.bincount(np.concatenate(in_toxic), minlength=len(marks))
    share = found / (everywhere + 1)
    chosen = (found >= MIN_SUPPORT) & (share > MIN_SHARE) & _telling(found, everywhere, toxic.mean())
    chosen &= (marks % 2 == 0) | (found >= BEGINNING_SHARE * everywhere)
    left = sum(not chosen[m].any() for m in in_toxic)
    lexicon = dict(zip(marks[chosen].tolist(), share[chosen].tolist(), strict=True))
    return lexicon, left / (left + (~toxic).sum() + 1)


def toxicity(
    model: np.ndarray, lexicon: dict[int, float], base: float, text: str = "text", common: frozenset[str] = frozenset()
) -> Column:
    """A struct (score): how likely the text is toxic, from 0 to 1.

    Every lexicon mark found in the restored text is independent evidence. Empty and
    null texts, and texts without a mark, get ``base``. Words in ``common`` are taken as they are.
    """

    def make() -> Callable[[str], tuple[float]]:
        marks = _marker(model, common, lambda found: [m for m in found if m in lexicon])

        def one(value: str) -> tuple[float]:
            return (float(1 - (1 - min(base, 0.49)) * np.prod([1 - lexicon[m] for m in marks(value)])),)

        return one

    return on_text(make, "score double", text)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` toxic and ``size`` other labelled documents, the same on every run."""
    known = labels.where("toxic is not null and doc_id is not null").select(
        "doc_id", "toxic", F.xxhash64("doc_id").alias("hash")
    )
    # The task that ranks a class only gets the rows whose hashes are low enough to be chosen.
    share = F.lit(2.0 * size + 100) / F.col("count")
    likely = known.join(F.broadcast(known.groupBy("toxic").count()), "toxic").where(
        F.col("hash") <= share * 2.0**64 - 2.0**63
    )
    order = Window.partitionBy("toxic").orderBy("hash", "doc_id")
    chosen = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * size rows of two numbers


def document_toxicity(spark: SparkSession, data_dir: str, sample: int = 4_000) -> DataFrame:
    """The toxicity of every document.

    Labels are learned from at most ``sample`` documents of each class whose
    crc32(doc_id) mod 5 is not 0; the character model counts all documents.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = character_model(docs)
    known = labelled_sample(docs, labels.where(~held_out), sample)
    common = common_words(known)
    lexicon, base = learn_lexicon(known, model, common)
    score = toxicity(model, lexicon, base, common=common)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("t"))
    return scored.select(
        "doc_id", "held_out", "t.score", F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
