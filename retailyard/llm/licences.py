"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases and tags in a single pass over
the text's words. The licence expression behind a tag is parsed with a shunting
yard and evaluated: ``or`` leaves the choice, ``and`` binds to both, ``with`` adds
an exception.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.texts import on_text, read

#: Phrases that every scan reports by place.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, reported by label only.
MORE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "cc by 4 0": "cc-by",
    "cc by 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution license": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely a text may be used, by the start of the licence's name.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
    "cc-by-sa": 0.6, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.5
BINDS = {"or": 1, "and": 2, "with": 3}
#: Everything but ASCII digits, letters and bytes of other characters parts words.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
TAGGED = re.compile(r"spdx[^a-z0-9]+license[^a-z0-9]+identifier[ \t]*:?[ \t]*([^\n\r]*)", re.IGNORECASE)
EXPRESSION_PART = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")


def freedom(name: str) -> float:
    known = [start for start in FREEDOM if name.startswith(start)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[float, set[str]]:
    """The freedom and licence names of the longest well-formed start of an expression."""
    values: list[tuple[float, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        (right, more), (left, names) = values.pop(), values.pop()
        operator = waiting.pop()
        if operator == "with":  # an exception loosens its licence and is none itself
            values.append((max(left, 0.6), names))
        else:
            values.append(((max if operator == "or" else min)(left, right), names | more))

    at, name_next = 0, True
    while part := EXPRESSION_PART.match(expression, at):
        word = part[1].lower()
        if name_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in BINDS:
                break
            else:
                values.append((freedom(word), {word}))
                name_next = False
        elif word in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                apply()
            waiting.append(word)
            name_next = True
        elif word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
        at = part.end()
    while waiting and name_next:  # brackets and an operator that nothing follows
        name_next = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        elif len(values) > 1:
            apply()
        else:
            waiting.pop()
    return values[0] if values else (UNKNOWN, set())


def licence_scanner() -> Callable[[str], tuple]:
    """A function from a text to (n_words, n_base, first_word, last_word, base_labels, labels, score)."""
    phrases = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()

    def scan(text: str) -> tuple:
        words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = f" {b' '.join(words).decode('latin-1')} "
        places, names, tagged = [], set(), False
        for end, phrase in phrases.iter(line):
            if phrase in BASE_PHRASES:
                places.append((end - len(phrase) - 1, BASE_PHRASES[phrase]))
            elif phrase in MORE_PHRASES:
                names.add(MORE_PHRASES[phrase])
            else:
                tagged = True
        base = {label for _, label in places}
        names |= base
        levels = [freedom(name) for name in names]
        for tag in TAGGED.finditer(text) if tagged else ():
            level, found = evaluate(tag[1])
            levels.append(level)
            names |= found
        first, last = (line.count(" ", 0, at) for at in (places[0][0], places[-1][0])) if places else (None, None)
        return (
            len(words), len(places), first, last,
            ",".join(sorted(base)), ",".join(sorted(names)), min(levels, default=UNKNOWN),
        )

    return scan


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licence findings of every row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``first_word`` and ``last_word`` are where the first and the last base phrase start,
    null without one. ``score`` says how freely the text may be used: the strictest of
    its notices, 0.5 without a known one. Null texts count as empty.
    """
    schema = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return docs.select("doc_id", on_text(licence_scanner, schema, text).alias("s")).select("doc_id", "s.*")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence findings of all documents."""
    return scan_licences(read(spark, data_dir, "documents"))
