"""Personal data in texts: fixed formats, and further spans that boosted trees accept.

Emails, IP addresses, payment cards and international phone numbers follow fixed
rules. Beyond them, generous patterns propose spans such as phone numbers without a
country code or spelled-out emails; trees judge each by its format and context, and
a threshold calibrated on held-out candidates decides. The trees learn from the
whole corpus and from common formats. What the rules confirm is positive once it is
written the way they miss; numbers that can't be phone numbers are negative. Candidates
that could be either teach nothing.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.boosting import Tree, fit, predict
from retailyard.llm.texts import on_text, read

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[0-9]+")
NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
SPELLED_EMAIL = re.compile(
    r"\b(?:[A-Za-z0-9_%+-]{1,64}[ (\[]{1,3}(?:dot|DOT)[ )\]]{1,3}){0,8}[A-Za-z0-9._%+-]{1,64}[ (\[]{1,3}(?:at|AT)[ )\]]{1,3}[A-Za-z0-9-]{1,63}(?:[ (\[]{1,3}(?:dot|DOT)[ )\]]{1,3}[A-Za-z0-9-]{2,63})+\b"
)
CUE = re.compile(r"(?:tel|phone|call|mobile|fax|card|visa|contact|mail)\W{0,3}\w{0,8}\W{0,3}$", re.IGNORECASE)
ENDING = re.compile(
    r"\b(?:com|org|net|edu|gov|mil|int|info|biz|io|co|ai|dev|app|example|eu|us|ca|uk|ie|de|at|ch|fr|be|nl|es|pt|it|pl|se|no|dk|fi|"
    r"cz|ru|jp|cn|kr|in|au|nz|br|mx|ar|za)$", re.IGNORECASE
)
DATE = re.compile(r"(?:19|20)[0-9]{2}[-. ]?(?:0[1-9]|1[0-2])[-. ]?(?:0[1-9]|[12][0-9]|3[01])(?![0-9])|(?:19|20)[0-9]{2}-(?:19|20)[0-9]{2}$")
PROSE = re.compile(r"[^\W\d_]+")
PRECISION = 0.95
PARTS = 4
LONGEST_PHONE = 15
#: Features count up to here, as more says nothing new.
MOST = 20
#: Common formats, # standing for any digit, so that a small corpus can be judged too.
FORMATS = (
    "call +1 (###) ###-####", "reach me on +1 ###-###-####", "or +44 20 #### ####", "dial +33 1 ## ## ## ##", "+49 (30) ######",
    "fax +1 ###.###.####", "write to user##@mail.example.com", "ask jane.doe@example.org now", "key a#######f", "id_########",
    "on 2019-0#-1# we", "paid #### #### #### ####1", "sum ################", "code b##########c", "Sales rose in most towns",
)

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    """Leftmost non-overlapping emails, found from their @ signs, so a long word costs its length once."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            spans.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return spans


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) of all spans that the fixed rules confirm, by kind and place."""
    if not TELLING.search(text):
        return []
    spans = _emails(text)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data, by generous patterns."""
    found = [("phone", *m.span()) for m in NUMBER.finditer(text)] if TELLING.search(text) else []
    if "dot" in text or "DOT" in text:
        found += [("email", *m.span()) for m in SPELLED_EMAIL.finditer(text)]
    return found


def features(text: str, span: Span) -> tuple[float, ...]:
    """Format and context of a candidate. A leading + isn't among them, as the rules need it."""
    kind, start, end = span
    value = text[start:end]
    groups = DIGITS.findall(value)
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    few = lambda n: float(min(n, MOST))
    return (
        float(kind == "email"), few(sum(map(len, groups))), few(len(groups)), few(max(map(len, groups), default=0)),
        float("(" in value), few(value.count(".")), float(any(c.isalnum() or c in "_=\"'" for c in around)),
        float(len(set("".join(groups)))), float(bool(CUE.search(text[max(0, start - 24) : start]))),
        float(bool(ENDING.search(value))),
    )


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def _no_phone(text: str, start: int, end: int) -> bool:
    """Whether a number can't be a phone number: part of a code, too long, or a date."""
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    return (
        any(c.isalnum() or c == "_" for c in around)
        or len(_digits(text[start:end])) > LONGEST_PHONE
        or bool(DATE.match(text, start, end))
    )


def examples(text: str) -> list[tuple[float, ...]]:
    """Features and label (1: personal data) of what the text teaches about candidates."""
    rows = []

    def add(start: int, value: str, end: int, kind: str, label: float) -> None:
        """Learn ``value`` in the place of the text from ``start`` to ``end``."""
        before = text[max(0, start - 24) : start]
        rows.append((*features(before + value + text[end : end + 1], (kind, len(before), len(before) + len(value))), label))

    sure = rule_spans(text)
    for kind, start, end in sure:
        value = text[start:end]
        if kind == "email":
            name, domain = value.split("@")
            add(start, f"{name} at {domain.replace('.', ' dot ')}", end, kind, 1.0)
        elif kind == "phone":
            national = re.sub(r"^\+[0-9]{1,3}[ .-]*(?=[ (.-])|^\+", "", value).lstrip(" .-")
            for shorter in {value[1:], national}:
                if NUMBER.fullmatch(shorter):
                    add(start, shorter, end, kind, 1.0)
    confirmed = [s for s in sure if s[0] in ("phone", "email")]
    for m in NUMBER.finditer(text) if TELLING.search(text) else ():
        if not _overlaps(("phone", *m.span()), confirmed) and _no_phone(text, *m.span()):
            add(m.start(), m[0], m.end(), "phone", 0.0)
    words = PROSE.findall(text[:200])[:3]
    if len(words) == 3:  # ordinary words around "at" and "dot" are no email
        add(0, "{} at {} dot {}".format(*words), 0, "email", 0.0)
    return rows


def _packed(text: str) -> list[bytes]:
    return [np.array(row, np.float32).tobytes() for row in examples(text)]


def _common_examples() -> list[list[bytes]]:
    """Examples from texts in common formats, packed."""
    digits = random.Random(5)
    return [_packed(re.sub("#", lambda _: str(digits.randint(0, 9)), f)) for _ in range(12) for f in FORMATS]


def example_counts(docs: DataFrame) -> DataFrame:
    """(row, part, times): how many texts teach each packed example, over all documents and common formats.

    Texts are dealt into parts; those that teach the same count once, so no text has a copy in another part.
    """
    taught = docs.select(on_text(lambda: lambda text: (_packed(text),), "rows array<binary>").alias("r")).select("r.rows")
    common = docs.sparkSession.createDataFrame([(rows,) for rows in _common_examples()], "rows array<binary>")
    texts = taught.union(common).where(F.size("rows") > 0).distinct()
    part = F.pmod(F.xxhash64("rows"), F.lit(PARTS))
    return texts.select(part.alias("part"), F.explode("rows").alias("row")).groupBy("row", "part").agg(F.count(F.lit(1)).alias("times"))


def learn_trees(docs: DataFrame) -> tuple[list[Tree], float]:
    """Boosted trees and their threshold, from all documents and common formats.

    Each part of the texts is judged by trees that learned from the others. The threshold is
    the lowest at which examples are then accepted with a precision of at least 0.95.
    Features are small whole numbers, so there are few different examples.
    """
    counts = example_counts(docs).toPandas().sort_values(["row", "part"])  # row order must not matter
    table = np.frombuffer(b"".join(map(bytes, counts["row"])), np.float32).reshape(len(counts), -1)
    x, label, part, times = table[:, :-1], table[:, -1], counts["part"].to_numpy(int), counts["times"].to_numpy(float)
    chance = np.zeros(len(x))
    for p in range(PARTS):
        held = part == p
        others = fit(x[~held], label[~held], times[~held])
        chance[held] = [predict(others, row) for row in x[held]]
    trees = fit(x, label, times)
    for threshold in np.unique(np.round(chance[chance > 0.5], 3)):
        accepted = chance >= threshold
        if accepted.any() and np.average(label[accepted], weights=times[accepted]) >= PRECISION:
            return trees, float(threshold)
    return trees, 1.1


def find_spans(trees: list[Tree], threshold: float) -> Callable[[str], tuple[list[Span], list[Span]]]:
    """A function from a text to its rule spans, and to these and the accepted candidates."""

    def one(text: str) -> tuple[list[Span], list[Span]]:
        base = rule_spans(text)
        spans = list(base)
        possible = [s for s in candidates(text) if not _overlaps(s, base) and (s[0] != "phone" or not _no_phone(text, *s[1:]))]
        scored = [(predict(trees, features(text, span)), span) for span in possible] if trees else []
        for chance, span in sorted(scored, key=lambda s: (-s[0], s[1])):  # of overlapping spans the likeliest
            if chance >= threshold and not _overlaps(span, spans):
                spans.append(span)
        return base, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))

    return one


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_spans(trees: list[Tree], threshold: float, text: str = "text") -> Column:
    """A struct of the text's spans: n_email, n_ip, n_card and n_phone count what the rules
    confirm, ``base`` lists these as kind:start:end, ``spans`` all. Null texts count as empty."""

    def make() -> Callable[[str], tuple]:
        find = find_spans(trees, threshold)

        def one(value: str) -> tuple:
            base, spans = find(value)
            return *(sum(s[0] == kind for s in base) for kind in KINDS), _listed(base), _listed(spans)

        return one

    return on_text(make, "n_email long, n_ip long, n_card long, n_phone long, base string, spans string", text)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join(out) + text[free:]


def redacted(trees: list[Tree], threshold: float, text: str = "text") -> Column:
    """The text column with all personal data replaced; null stays null."""

    def make() -> Callable[[str], tuple[str]]:
        find = find_spans(trees, threshold)
        return lambda value: (redact(value, find(value)[1]),)

    return F.when(F.col(text).isNotNull(), on_text(make, "text string", text)["text"])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document, with a digest of what the fixed rules confirm."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_spans(*learn_trees(docs)).alias("p")).select("doc_id", "p.*")
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"
    )
