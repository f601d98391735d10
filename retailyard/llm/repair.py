"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Every turn can be kept, given another role or
deleted, and empty turns can be inserted; each edit has a cost. The cheapest edits come
from Hirschberg's method: the costs of reaching each of four states from the front and
from the back meet in the middle, the best crossing is fixed, and both halves are solved
by themselves, so memory stays in proportion to the turns.

Long conversations are cut into blocks. A block is summed up by its costs between all
states, the crossings between blocks are found from these sums alone, and then every
block is solved independently, wherever it lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailyard.operators.ranking import with_positions
from retailyard.workspace import ensure_checkpoint_dir

BLOCK_TURNS = 4_096
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: Empty turns that bring a conversation to its end from each state.
ENDINGS = ("", "IuIa", "Ia", "")
IMPOSSIBLE = 1 << 40

FAULTS = ("", "truncated", "blank", "duplicate")
#: Kinds of turns, a letter each: first letter of the role (o for any other) and fault.
KINDS = dict(zip("abcdefghijklmnop", product("suao", FAULTS), strict=True))


def _moves(initial: str, fault: str) -> list[list[tuple[int, str] | None]]:
    """Cheapest edits of one turn between each two states, and their cost. An edit is its
    letter and the role it gives; of equally cheap ones the first letters in order win."""
    table = [[None] * 4 for _ in STATES]
    for start in STATES:
        state, spent, edits = start, 0, ""
        for _ in range(3):  # three inserted turns lead back to where one does
            options = [(spent + DELETE, edits + "D-", state)]
            if fault in ("", "truncated"):
                extra = spent + (TRUNCATED if fault else 0)
                options += [(extra + KEEP, edits + "K-", NEXT.get((state, initial)))]
                options += [(extra + REROLE, edits + "R" + role, NEXT.get((state, role))) for role in "ua"]
            for cost, text, end in options:
                if end is not None:
                    known = table[start][end]
                    if known is None or (cost, text[::2]) < (known[0], known[1][::2]):
                        table[start][end] = cost, text
            role = "a" if state == 2 else "u"
            state, spent, edits = NEXT[state, role], spent + INSERT, edits + "I" + role
    return table


def _ranked(texts: list[str | None]) -> list[int]:
    order = sorted(text[::2] for text in texts if text is not None)
    return [order.index(text[::2]) if text is not None else 4 for text in texts]


MOVES = {kind: _moves(*of) for kind, of in KINDS.items()}
#: A step of the search: costs between all states, and for each start the order of the edits by end state.
STEPS = {
    kind: ([[m[0] if m else IMPOSSIBLE for m in row] for row in table], [_ranked([m and m[1] for m in row]) for row in table])
    for kind, table in MOVES.items()
}


def forward(steps: Sequence, start: int) -> tuple[list[int], list[int]]:
    """Cost of reaching each state from ``start``, and the order of the edits that do.

    Edits of equally many turns that end with a turn's own edit are never each other's
    beginnings, so earlier differences decide and the order can be carried along.
    """
    costs, order = [IMPOSSIBLE] * 4, [0] * 4
    costs[start] = 0
    for between, ranks in steps:
        best = [
            min((costs[s] + between[s][end], order[s], ranks[s][end]) for s in STATES if costs[s] < IMPOSSIBLE)
            for end in STATES
        ]
        costs = [b[0] for b in best]
        places = sorted(b[1:] for b in best)
        order = [places.index(b[1:]) for b in best]
    return costs, order


def backward(steps: Sequence, end: int) -> list[int]:
    """Cost of reaching ``end`` from each state."""
    costs = [IMPOSSIBLE] * 4
    costs[end] = 0
    for between, _ in reversed(steps):
        costs = [min(between[s][t] + costs[t] for t in STATES) for s in STATES]
    return costs


def crossings(steps: Sequence, start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``end``."""
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    costs, order = forward(steps[:middle], start)
    rest = backward(steps[middle:], end)
    meet = min(STATES, key=lambda s: (costs[s] + rest[s], order[s]))
    return crossings(steps[:middle], start, meet) + crossings(steps[middle:], meet, end)


def best_end(steps: Sequence) -> int:
    costs, order = forward(steps, 0)
    return min(STATES, key=lambda s: (costs[s] + INSERT * len(ENDINGS[s]) // 2, order[s]))


def edits_between(kinds: str, start: int, end: int) -> list[str]:
    """The edits of each turn, given the states before and after them all."""
    states = [start, *crossings([STEPS[k] for k in kinds], start, end)]
    return [MOVES[kind][a][b][1] for kind, a, b in zip(kinds, states, states[1:])]


# ---------------------------------------------------------------- on tables

@F.pandas_udf(T.ArrayType(T.LongType()))
def _summed_up(kinds: pd.Series) -> pd.Series:
    """A block as one step: 16 costs, then 16 places in the order."""
    sums = [[forward([STEPS[k] for k in block], start) for start in STATES] for block in kinds]
    return pd.Series([[x for part in zip(*block) for row in part for x in row] for block in sums])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states_between(sums: pd.Series) -> pd.Series:
    """The states before the first block of a conversation and after each of its blocks."""

    def states(blocks) -> list[int]:
        steps = [np.reshape(block, (2, 4, 4)).tolist() for block in blocks]
        return [0, *crossings(steps, 0, best_end(steps))]

    return sums.map(states)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(kinds: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    out = []
    for block, before, after, is_last in zip(kinds, start, end, last):
        edits = edits_between(block, before, after)
        if is_last:
            edits[-1] += ENDINGS[after]
        out.append(edits)
    return pd.Series(out)


def _same(*keys: str) -> Column:
    """Join condition on keys that may be null; the right side has them as ``_<key>``."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])


def _kinds_in_blocks(rows: DataFrame) -> DataFrame:
    """(conv_id, block, kinds): the kinds of up to BLOCK_TURNS turns in a row, as a string."""
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    narrow = rows.select(
        "conv_id", "position", "digest", F.substring("old_role", 1, 1).alias("initial"),
        F.when(end == "", 2).when(end.isin(".", "!", "?"), 0).otherwise(1).alias("fault"),
    )
    firsts = narrow.groupBy(F.col("conv_id").alias("_conv_id"), F.col("digest").alias("_digest")).agg(
        F.min("position").alias("first")
    )
    repeated = (F.col("position") > F.col("first")) & (F.col("fault") != 2)
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    kind = role * len(FAULTS) + F.when(repeated, 3).otherwise(F.col("fault"))
    return (
        narrow.join(firsts, _same("conv_id", "digest"))
        .select(
            "conv_id", F.floor((F.col("position") - 1) / BLOCK_TURNS).cast("int").alias("block"),
            F.struct("position", F.lit("".join(KINDS)).substr(kind + 1, F.lit(1)).alias("kind")).alias("turn"),
        )
        .groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", "block", F.array_join("turns.kind", "").alias("kinds"))
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row for each edit: conv_id, position, step, turn, fault, edit, old_role, role, text.

    Ordered by position and step, the edits are: K (keep), R (another role), D (delete) and
    I (insert an empty turn); the rows that aren't deleted are the repaired conversation.
    ``fault`` is blank, duplicate (role and text came before), truncated (no ``.!?`` at the
    end) or empty, and null for inserted turns. Of equally cheap repairs the one whose
    letters come first in the alphabet is taken.

    ``turns`` has conv_id, turn, role and text; other columns don't matter. Turns are read
    in order of turn, nulls first, then role and text. A null role or text counts as one
    blank, and rows with a null conv_id as a conversation. Texts may have any length, and
    conversations too: no task holds more than a block of one.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("old_role"), F.coalesce("text", F.lit(" ")).alias("text"),
        # Parts equal rows, so that they needn't all go to one task.
        F.monotonically_increasing_id().alias("copy"),
    ).withColumn("digest", F.sha2(F.concat_ws("\n", F.length("old_role").cast("string"), "old_role", "text"), 256))
    rows = with_positions(
        rows, [F.col("turn").asc_nulls_first(), F.col("old_role"), F.col("digest"), F.col("copy")], ["conv_id"]
    )
    blocks = _kinds_in_blocks(rows).checkpoint()
    # A block comes down to a few numbers, so those of a whole conversation fit together.
    sums = blocks.select("conv_id", F.struct("block", _summed_up("kinds").alias("sum")).alias("block"))
    between = sums.groupBy(F.col("conv_id").alias("_conv_id")).agg(F.sort_array(F.collect_list("block")).alias("blocks")).select(
        "_conv_id", _states_between(F.col("blocks.sum")).alias("states")
    )
    solved = blocks.join(between, _same("conv_id")).select(
        F.col("conv_id").alias("_conv_id"), "block", "kinds", _edits(
            "kinds", F.get("states", F.col("block")), F.get("states", F.col("block") + 1),
            F.col("block") == F.size("states") - 2,
        ).alias("edits"),
    )
    edits = solved.select("_conv_id", "block", "kinds", F.posexplode("edits").alias("at", "edits")).select(
        "_conv_id", (F.col("block").cast("long") * BLOCK_TURNS + F.col("at") + 1).alias("_position"), "edits",
        F.get(F.array(*map(F.lit, FAULTS)), (F.ascii(F.col("kinds").substr(F.col("at") + 1, F.lit(1))) - ord("a")) % len(FAULTS))
        .alias("fault"),
    )
    steps = rows.join(edits, _same("conv_id", "position")).select(
        "conv_id", "position", "turn", "fault", "old_role", "text",
        F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), 1)).alias("step", "edit"),
    )
    inserted, given = F.col("edit").startswith("I"), F.substring("edit", 2, 1)
    return steps.select(
        "conv_id", "position", "step", F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("fault")).alias("fault"), F.substring("edit", 1, 1).alias("edit"),
        F.when(~inserted, F.col("old_role")).alias("old_role"),
        F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("old_role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


class _Report:
    """What one conversation looked like and what its repair did, from its edits in order."""

    COLUMNS = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string"
    )
    COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def __init__(self, conv_id):
        self.conv_id, self.first, self.turn, self.turns, self.before = conv_id, None, None, 0, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit, self.hash, self.kept = [], hashlib.sha256(), 0

    def add(self, turn, fault, edit: str, old_role, role: str, text: str) -> None:
        self.audit.append(edit)
        self.counts["cost"] += self.COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.hash.update((("\n" if self.kept else "") + f"{role}:{text}").encode())
            self.kept += 1
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = old_role[:1]
        if turn == turn and turn is not None and turn != self.turn:
            self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = int(self.turn - self.first + 1 - self.turns) if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), "".join(self.audit), self.hash.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``: missing turn numbers (gaps), faults,
    neighbouring roles out of order (illegal), the cost and letters of the edits, and the
    SHA-256 of the repaired conversation as lines of role and text.

    Each conversation passes through one task, as its hash needs, but turn by turn."""

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in _Report.COLUMNS.split(", ")]
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in batch.itertuples(index=False, name=None):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*edit)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    ordered = edits.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    return ordered.select("conv_id", "turn", "fault", "edit", "old_role", "role", "text").mapInPandas(report, _Report.COLUMNS)


def conversation_reports(original: DataFrame, turns: DataFrame) -> DataFrame:
    """``repair_reports`` of ``turns`` for every conversation of ``original``, also those without any turn left."""
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    reports = repair_reports(repaired_turns(turns))
    zeros = {c: 0 for c in reports.columns if c not in ("conv_id", *empty)}
    return original.select("conv_id").distinct().join(reports, "conv_id", "left").fillna(zeros | empty)
