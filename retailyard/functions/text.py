"""Column expressions for the shop's text rules.

All of these are built-in Spark expressions (regular expressions, string and
date functions), so they run inside whole-stage code generation with no Python
worker.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers trim it: ASCII space characters, every Unicode
# separator and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"

# Closed reasoning blocks of a model reply, any case, spanning lines, shortest match.
THINK_BLOCK = r"(?is)<think>.*?</think>"

# Lines that begin with a reasoning phrase (case ignored): let me, i need to,
# i should, i'll, i will, okay then so/let, alright, thinking, first then i.
REASONING_LINE = r"(?im)^(?:let me|i need to|i should|i'll|i will|okay,?\s*(?:so|let)|alright|thinking|first,?\s*i)[^\n]*"

# A shopper's budget in free text: optional '$', digits, optionally a comma and
# more digits, optionally '.' and one or two digits.
BUDGET_NUMBER = r"\$?(\d+(?:,\d+)?(?:\.\d{1,2})?)"

# Product tags in assistant replies, e.g. [ID:42]; case-sensitive.
PRODUCT_TAG = r"\[ID:(\d+)\]"

# Topics for routing staff questions, in output order, each with the keywords
# (regular expressions over lower-cased text) that select it.
TOPIC_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("tasks", r"task|in.?progress|todo|due|assign"),
    ("orders", r"order|ship|deliver"),
    ("inventory", r"inventor|stock|warehouse"),
    ("customers", r"customer|client|buyer"),
    ("returns", r"return|refund|complaint"),
    ("products", r"product|catalog|item|sku|category"),
    ("summary", r"report|revenue|sales|analytics|performance|summary|total"),
)
TOPICS = tuple(t for t, _ in TOPIC_KEYWORDS)

# Product category families, in priority order; the first one contained in the
# lower-cased category wins.
CATEGORY_FAMILIES = (
    "Electronics", "Furniture", "Clothing", "Books", "Sports", "Toys",
    "Home", "Kitchen", "Beauty", "Automotive", "Garden", "Music",
)
DEFAULT_FAMILY = "Other"


def js_trim(col: Column) -> Column:
    """Trim white space at both ends, Unicode spaces included."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def strip_think_blocks(col: Column) -> Column:
    """Remove every closed think block, then trim."""
    return js_trim(F.regexp_replace(col, THINK_BLOCK, ""))


_SPACES = "\t\n\v\f\r\ufeff" + "".join(c for c in map(chr, range(0x3001)) if unicodedata.category(c)[0] == "Z")


def without_think_blocks(text: str) -> str:
    """``strip_think_blocks`` of a plain string, for code that talks to a model."""
    return re.sub(THINK_BLOCK, "", text, flags=re.ASCII).strip(_SPACES)


def clean_reply(col: Column, mode: str = "full") -> Column:
    """Clean a model reply.

    ``blocks``: remove closed think blocks and trim. ``full``: also blank every
    reasoning line, trim, squeeze three or more newlines to two, trim again.
    An unclosed think block stays.
    """
    out = strip_think_blocks(col)
    if mode == "blocks":
        return out
    if mode != "full":
        raise ValueError(f"unknown clean mode {mode!r}")
    out = js_trim(F.regexp_replace(out, REASONING_LINE, ""))
    return js_trim(F.regexp_replace(out, r"\n{3,}", "\n\n"))


def title_from(col: Column, width: int = 60) -> Column:
    """First ``width`` characters, plus '...' only when the text is longer."""
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width), F.lit("..."))).otherwise(col)


def contains_text(col: Column, q: str) -> Column:
    """Literal, case-insensitive substring test that reads NULL as ''."""
    return F.lower(F.coalesce(col, F.lit(""))).contains(q.lower())


def search_any(cols: list[Column], q: str | None) -> Column:
    """OR of ``contains_text`` over columns; an absent or empty query keeps everything."""
    if not q:
        return F.lit(True)
    cond = F.lit(False)
    for c in cols:
        cond = cond | contains_text(c, q)
    return cond


def budget_from_text(col: Column) -> Column:
    """First number in a message as a budget; 0 or no number gives NULL."""
    raw = F.regexp_extract(col, BUDGET_NUMBER, 1)
    # A match holds at most one comma, so removing every comma removes the first.
    value = F.regexp_replace(raw, ",", "").try_cast("decimal(12,2)")
    return F.when((raw != "") & (value != 0), value)


def topics_of(col: Column) -> Column:
    """Array of routed topics, in fixed order, for a message."""
    low = F.lower(F.coalesce(col, F.lit("")))
    return F.filter(
        F.array(*[F.when(low.rlike(rx), F.lit(t)) for t, rx in TOPIC_KEYWORDS]),
        lambda x: x.isNotNull(),
    )


def category_family(col: Column) -> Column:
    low = F.lower(F.coalesce(col, F.lit("")))
    expr = F.lit(DEFAULT_FAMILY)
    for fam in reversed(CATEGORY_FAMILIES):
        expr = F.when(low.contains(fam.lower()), F.lit(fam)).otherwise(expr)
    return expr


def status_label(col: Column) -> Column:
    """First letter upper-cased and the first '_' replaced by a space."""
    cap = F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))
    return F.regexp_replace(cap, "^([^_]*)_", "$1 ")


def money_text(col: Column) -> Column:
    """'$' plus thousands commas and two decimals; NULL reads as 0."""
    return F.concat(F.lit("$"), F.format_number(F.coalesce(col, F.lit(0)).cast("decimal(20,2)"), 2))


def age_text(ts: Column, as_of: Column) -> Column:
    """'just now' under a minute, then floored minutes, hours or days ago."""
    micros = F.unix_micros(as_of) - F.unix_micros(ts)

    def ago(unit_micros: int, suffix: str) -> Column:
        return F.concat(F.floor(micros / F.lit(unit_micros)).cast("bigint").cast("string"), F.lit(suffix))

    return (
        F.when(micros < 60_000_000, F.lit("just now"))
        .when(micros < 3_600_000_000, ago(60_000_000, "m ago"))
        .when(micros < 86_400_000_000, ago(3_600_000_000, "h ago"))
        .otherwise(ago(86_400_000_000, "d ago"))
    )


def whole_json(text: Column) -> Column:
    """The text as a VARIANT if all of it is one JSON value, else NULL.

    The parser ignores what follows a complete value. Put inside a list and inside an
    object, such an ending breaks at least one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(keyed.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))
