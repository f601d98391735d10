"""Batches of similar length: the best length buckets, then batches under a token budget.

A batch is padded to its bucket's length. The bucket boundaries are the ones that
minimise padding over the whole table, found by dynamic programming over the
histogram of lengths, which has at most ``context`` entries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailyard.llm.texts import read
from retailyard.llm.tokens import token_lengths
from retailyard.workspace import ensure_checkpoint_dir

ROWS_PER_NUMBERING = 100_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` boundaries, the last the greatest length, with the least total padding.

    ``lengths`` ascend. With equal padding, the later cut is taken.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate(([0], np.cumsum(counts)))
    # Padded tokens of the first i lengths in k buckets; padding differs from it by a constant.
    padded = np.concatenate(([0.0], np.full(n, np.inf)))
    cuts = []
    for _ in range(min(buckets, n)):
        last = np.zeros(n + 1, int)
        following = padded.copy()
        for i in range(1, n + 1):
            cost = padded[:i] + float(lengths[i - 1]) * (before[i] - before[:i])
            last[i] = i - 1 - int(np.argmin(cost[::-1]))
            following[i] = cost[last[i]]
        padded = following
        cuts.append(last)
    boundaries, i = [], n
    for last in reversed(cuts):
        if i:
            boundaries.append(int(lengths[i - 1]))
            i = int(last[i])
    return boundaries[::-1]


def pack(
    lengths: DataFrame, context: int = 4096, buckets: int = 16, batch_tokens: int = 65_536, apart: tuple[str, ...] = ()
) -> DataFrame:
    """Deal documents (doc_id, n_tokens) into padded batches of at most ``batch_tokens``.

    Each document takes one more token, for its end, so an empty one has length 1; a
    null length counts as 0. A document longer than ``context`` is cut into pieces of
    that length and a rest, so no token is dropped. Returns one row per piece: doc_id,
    piece, start_token, n_tokens, bucket_length, and the batch's number in its bucket.
    Documents that differ in a column of ``apart``, which has no nulls, share no batch; these
    columns are returned too, and batches are numbered for each of their values.
    Repeated rows are separate documents; an empty table gives no batches.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    whole = F.coalesce(F.col("n_tokens"), F.lit(0)) + 1
    pieces = (
        lengths.select("doc_id", *apart, whole.alias("whole"))
        .select("doc_id", *apart, "whole", F.explode(F.sequence(F.lit(0), F.expr(f"cast((whole - 1) div {context} as int)"))).alias("piece"))
        .select(
            "doc_id", *apart, "piece",
            (F.col("piece").cast("long") * context).alias("start_token"),
            F.least(F.col("whole") - F.col("piece").cast("long") * context, F.lit(context)).alias("n_tokens"),
        )
        .checkpoint()
    )
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    boundaries = best_boundaries(histogram["n_tokens"].to_numpy(int), histogram["count"].to_numpy(float), buckets)
    groups = max(1, int(histogram["count"].sum()) // ROWS_PER_NUMBERING)
    bucket = F.element_at(F.filter(F.lit(boundaries or [0]), lambda b: b >= F.col("n_tokens")), 1)
    placed = pieces.withColumn("bucket_length", bucket.cast("long")).withColumn(
        "dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    )
    # Rows are numbered in groups of bounded size, which then follow each other.
    earlier = Window.partitionBy(*apart, "bucket_length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(*apart, "bucket_length", "dealt").count()
        .select(*apart, "bucket_length", "dealt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy(*apart, "bucket_length", "dealt").orderBy("doc_id", "piece")
    position = F.col("start") + F.col("number") - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return (
        placed.withColumn("number", F.row_number().over(within))
        .join(starts, [*apart, "bucket_length", "dealt"])
        .select("doc_id", "piece", "start_token", "n_tokens", "bucket_length", F.floor(position / rows).alias("batch"), *apart)
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded training batches of all documents."""
    return pack(token_lengths(read(spark, data_dir, "documents")))
