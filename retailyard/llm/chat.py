"""One chat format for records of many layouts, with a loss mask, in built-in functions only.

A record is a VARIANT (for JSON text: ``parse_json``). Which of the known field paths
it has is hashed to a fingerprint, and the fingerprint selects a mapping to turns.
Other fields don't matter. To read a further layout, add it to LAYOUTS.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Layouts by name. Lists of turns: path, role field, text field. Single exchanges: the
#: role and the paths of each turn; paths in brackets may be missing.
LISTS = {
    "messages": ("$.messages", "role", "content"),
    "conversations": ("$.conversations", "from", "value"),
}
EXCHANGES = {
    "instruction": (("system", ("[$.system]",)), ("user", ("$.instruction", "[$.input]")), ("assistant", ("$.output",))),
    "completion": (("system", ("[$.system]",)), ("user", ("$.prompt",)), ("assistant", ("$.completion",))),
    "response": (("system", ("[$.system]",)), ("user", ("$.prompt",)), ("assistant", ("$.response",))),
    "answer": (("user", ("$.question",)), ("assistant", ("$.answer",))),
}
#: Names that some layouts use for the usual roles.
ROLES = {"human": "user", "gpt": "assistant"}
TURNS = "array<struct<role string, text string>>"


def _known_paths() -> list[str]:
    lists = {p for path, role, text in LISTS.values() for p in (path, f"{path}[0].{role}", f"{path}[0].{text}")}
    return sorted(lists | {p.strip("[]") for turns in EXCHANGES.values() for _, paths in turns for p in paths})


def _hash(paths: set[str]) -> Column:
    return F.xxhash64(F.lit("|".join(sorted(paths))))


def fingerprint(record: Column) -> Column:
    """Hash of the known field paths that the record has, null values included."""
    present = [F.when(F.try_variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in _known_paths()]
    return F.xxhash64(F.concat_ws("|", *present))


def _renamed(fields: Column, role: str, text: str) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(fields, lambda t: F.struct(
        F.coalesce(names[t[role]], t[role], F.lit("user")).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")
    ))


def canonical_turns(record: Column) -> Column:
    """The record's turns as (role, text); null if its fields match no layout or several.

    Null texts become empty, null roles ``user``. An empty list has no turns.
    """
    mark, turns = fingerprint(record), F.lit(None).cast(TURNS)
    for path, role, text in LISTS.values():
        fields = F.try_variant_get(record, path, f"array<struct<`{role}` string, `{text}` string>>")
        mapped = _renamed(fields, role, text)
        first = {f"{path}[0].{role}", f"{path}[0].{text}"}
        known = [_hash({path} | {p for p, has in zip(sorted(first), chosen, strict=True) if has})
                 for chosen in product((True, False), repeat=2)]
        turns = F.when(mark.isin(*known), mapped).otherwise(turns)
    for exchange in EXCHANGES.values():
        paths = [p for _, part in exchange for p in part]
        optional = [p.strip("[]") for p in paths if p[0] == "["]
        needed = {p for p in paths if p[0] != "["}
        known = [_hash(needed | {p for p, has in zip(optional, chosen, strict=True) if has})
                 for chosen in product((True, False), repeat=len(optional))]
        each = []
        for role, part in exchange:
            texts = [F.try_variant_get(record, p.strip("[]"), "string") for p in part]
            text = F.array_join(F.filter(F.array(*texts), lambda t: t.isNotNull() & (t != "")), "\n")
            turn = F.struct(F.lit(role).alias("role"), text.alias("text"))
            each.append(turn if part[0][0] != "[" else F.when(text != "", turn))
        turns = F.when(mark.isin(*known), F.filter(F.array(*each), lambda t: t.isNotNull())).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """Text in which no control string can occur: a backslash parts every < from a | after it.

    Backslashes already there get one more, so ``unescape`` restores the text exactly.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Replace the record column by ``segments`` and ``formatted``.

    ``formatted`` is the chat as one string. ``segments`` are its parts in order, each
    (text, learn); the loss mask is true for the parts to learn, the assistant's texts.
    Both are null for records of unknown layout. All other columns stay. Records are
    formatted row by row, so size and order of the table don't matter.
    """
    segments = F.flatten(F.transform(canonical_turns(F.col(record)), lambda t: F.array(
        F.struct(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")),
    )))
    others = [c for c in records.columns if c not in (record, "segments", "formatted")]
    return records.select(*(F.col(f"`{c}`") for c in others), segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), "")
    )


def parse_chat(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    head = len(START) + 1
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring(F.substring_index(p, "\n", 1), head, 1 << 30)).alias("role"),
        unescape(p.substr(F.locate("\n", p) + 1, F.lit((1 << 31) - 1))).alias("text"),
    ))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def chat_records(turns: DataFrame) -> DataFrame:
    """(conv_id, record) from a table with one row per turn (conv_id, turn, role, text).

    A conversation becomes one record and so has to fit into one row.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    message = lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("content"))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.to_variant_object(F.struct(F.transform("turns", message).alias("messages"))).alias("record")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe them by what the output gives back."""
    chats = format_chats(chat_records(turns)).withColumn("back", parse_chat(F.col("formatted")))
    lines = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = learned_text(F.col("segments"))
    return chats.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
