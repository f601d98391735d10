"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

Rows are stored in blocks, one array per dimension. An anchor reads a block's dimensions
in the order of its own largest magnitudes. After every few of them, the least and most
that the remaining ones can still add bound each row's final score, and rows that can no
longer matter leave the scan. First this finds the anchor's positives, then the rows of
other labels whose scores lie in the window that each positive's score opens.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.operators.ranking import top_per_group
from retailyard.workspace import ensure_checkpoint_dir

BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 512
#: Dimensions read between two looks at the bounds.
STRIDE = 8
BLOCK = "ids binary, labels binary, columns binary, width int, first_label long, last_label long"


def _packed(part: pd.DataFrame) -> dict:
    width = max(map(len, part["vector"]))
    columns = np.zeros((width, len(part)), np.int64)
    for row, vector in enumerate(part["vector"]):
        columns[: len(vector), row] = vector
    labels = part["label"].to_numpy(np.int64)
    return {
        "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "labels": labels.tobytes(), "columns": columns.tobytes(),
        "width": width, "first_label": int(labels.min()), "last_label": int(labels.max()),
    }


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` rows of neighbouring labels, one row each."""
    tasks = max(1, -(-rows.count() // size))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at : at + size]
                extra = {c: [list(part[c])] for c in ("low", "high") if c in part}
                yield pd.DataFrame({**{k: [v] for k, v in _packed(part).items()}, **extra})

    windows = ", low array<array<long>>, high array<array<long>>" if "low" in rows.columns else ""
    # Blocks are paired with each other, so their number must follow the rows, not the shuffle partitions.
    ordered = rows.repartitionByRange(tasks, "label", F.xxhash64("vec_id")).sortWithinPartitions("label").coalesce(tasks)
    return ordered.mapInPandas(pack, BLOCK + windows).checkpoint()


class Scan:
    """Partial scores of one anchor with a block's rows, and the bounds of what is still unread."""

    def __init__(self, anchor: np.ndarray, columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, rows: np.ndarray):
        self.order = np.argsort(-np.abs(anchor), kind="stable")
        self.anchor, self.columns, self.rows = anchor, columns, rows
        ends = np.sort([anchor * lows, anchor * highs], axis=0)[:, self.order]
        # What the dimensions from each place of the order on can add at least and at most.
        self.least, self.most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
        self.scores = np.zeros(len(rows), columns.dtype)

    def run(self, useful) -> tuple[np.ndarray, np.ndarray]:
        """Rows that stayed and their scores. ``useful`` tells from least and most scores which rows may matter."""
        for at in range(0, len(self.order), STRIDE):
            read = self.order[at : at + STRIDE]
            whole = len(self.rows) == self.columns.shape[1]
            part = self.columns[read] if whole else self.columns[np.ix_(read, self.rows)]
            self.scores = self.scores + self.anchor[read] @ part
            left = at + len(read)
            keep = useful(self.scores + self.least[left], self.scores + self.most[left])
            if not keep.all():
                self.rows, self.scores = self.rows[keep], self.scores[keep]
            if not len(self.rows):
                break
        return self.rows, self.scores


def _reach_best(k: int):
    """Rows that can be among the k highest scores."""

    def useful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= k:
            return np.ones(len(least), bool)
        return most >= np.partition(least, len(least) - k)[len(least) - k]

    return useful


def _reach_windows(lows: np.ndarray, highs: np.ndarray, k: int):
    """Rows that can be among the k highest scores of a window from ``lows`` to ``highs``."""

    def useful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for low, high in zip(lows, highs, strict=True):
            inside = least[(least >= low) & (most <= high)]
            floor = np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) > k else low
            keep |= (most >= max(floor, low)) & (least <= high)
        return keep

    return useful


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _scans(pairs: Iterator[pd.DataFrame], same_label: bool) -> Iterator[tuple]:
    """(pair of blocks, place of the anchor, its id, ids of the block, scan) for all anchors of all pairs."""
    for batch in pairs:
        for pair in batch.itertuples(index=False):
            anchor_ids, ids = np.frombuffer(pair.a_ids, np.int64), np.frombuffer(pair.ids, np.int64)
            anchor_labels, labels = np.frombuffer(pair.a_labels, np.int64), np.frombuffer(pair.labels, np.int64)
            anchors = np.frombuffer(pair.a_columns, np.int64).reshape(pair.a_width, len(anchor_ids))
            columns = np.frombuffer(pair.columns, np.int64).reshape(pair.width, len(ids))
            # Missing dimensions count as zeros, so only those that both sides have matter.
            width = min(pair.a_width, pair.width)
            anchors, columns = anchors[:width], columns[:width]
            largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(columns).max(initial=0)) * width
            if largest < 2**53:  # floats are fast, and exact up to here
                anchors, columns = anchors.astype(np.float64), columns.astype(np.float64)
            lows, highs = columns.min(axis=1), columns.max(axis=1)
            for place, (anchor_id, label) in enumerate(zip(anchor_ids, anchor_labels, strict=True)):
                rows = np.flatnonzero((labels == label) & (ids != anchor_id) if same_label else labels != label)
                if len(rows):
                    yield pair, place, anchor_id, ids, Scan(anchors[:, place], columns, lows, highs, rows)


def _positives(k: int, pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, _, anchor, ids, scan in _scans(pairs, same_label=True):
        rows, scores = scan.run(_reach_best(k))
        best = _highest(scores, ids[rows], k)
        yield pd.DataFrame({"anchor_id": anchor, "positive_id": ids[rows][best], "positive_score": scores[best].astype(np.int64)})


def _negatives(k: int, pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pair, place, anchor, ids, scan in _scans(pairs, same_label=False):
        lows, highs = np.array(pair.a_low[place]), np.array(pair.a_high[place])
        rows, scores = scan.run(_reach_windows(lows, highs, k))
        found = []
        for low, high in zip(lows, highs, strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[_highest(scores[inside], ids[rows][inside], k)]
            found.append(pd.DataFrame({
                "anchor_id": anchor, "low": low, "high": high, "negative_id": ids[rows][best],
                "negative_score": scores[best].astype(np.int64),
            }))
        yield pd.concat(found)


def _as_anchors(blocks: DataFrame) -> DataFrame:
    return blocks.select(*(F.col(c).alias(f"a_{c}") for c in blocks.columns))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and vector, an array of whole numbers; ``is_anchor`` marks
    the anchors among them. An anchor's positives are the rows of its label with the highest
    inner products; a positive's negatives are the highest-scoring rows of other labels between
    ``least_percent`` and ``most_percent`` of its score. Equal scores go to the smaller id.

    Rows with a null id, label or vector take no part; of rows with the same id, the one with
    the smallest label and vector does. A shorter vector counts as filled up with zeros.
    Scores have to fit into 64 bits. Blocks of anchors meet blocks of rows; both have a
    bounded number of rows, so a label or vector that many rows share doesn't pile up.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = (
        vectors.where("vec_id is not null and label is not null and vector is not null")
        .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"), is_anchor.alias("is_anchor"))
        .groupBy("vec_id", "is_anchor").agg(F.min("row").alias("row")).select("vec_id", "row.*", "is_anchor")
    )
    rows = _blocks(usable.select("vec_id", "label", "vector"), BLOCK_ROWS)
    anchors = usable.where("is_anchor").select("vec_id", "label", "vector")
    pairs = _as_anchors(_blocks(anchors, BLOCK_ANCHORS)).join(
        rows, (F.col("a_first_label") <= F.col("last_label")) & (F.col("first_label") <= F.col("a_last_label"))
    )
    found = pairs.mapInPandas(lambda p: _positives(positives, p), "anchor_id long, positive_id long, positive_score long")
    score = F.col("positive_score").cast("decimal(20,0)")
    best = top_per_group(found, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives, "place").select(
        "anchor_id", "positive_id", "positive_score",
        F.ceil(score * F.lit(Decimal(least_percent) / 100)).cast("long").alias("low"),
        F.floor(score * F.lit(Decimal(most_percent) / 100)).cast("long").alias("high"),
    ).checkpoint()
    # Only whole scores count, so a window is the whole numbers from low to high; positives may share one.
    windows = best.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.struct("low", "high")).alias("windows")
    ).select("vec_id", "windows.low", "windows.high")
    # A block of rows of a single label has nothing for anchors that all have the same one.
    pairs = _as_anchors(_blocks(anchors.join(windows, "vec_id"), BLOCK_ANCHORS)).join(
        rows, ~((F.col("a_first_label") == F.col("last_label")) & (F.col("first_label") == F.col("a_last_label")))
    )
    found = pairs.mapInPandas(
        lambda p: _negatives(negatives, p), "anchor_id long, low long, high long, negative_id long, negative_score long"
    )
    hard = top_per_group(
        found, ["anchor_id", "low", "high"], [F.desc("negative_score"), F.col("negative_id")], negatives, "rank"
    )
    return best.join(hard, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """A vector in whole steps of 1/``steps``; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))
