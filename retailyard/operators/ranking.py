"""Positions and new ids that stay balanced when one group is huge.

A window ``row_number()`` over ``partitionBy(g)`` sends every row of a group to
one task, and one without ``partitionBy`` sends the whole table to one task.
Here the rows are range-partitioned on (group, order) instead, so a hot group
is spread over many partitions; each partition numbers its rows locally and a
small table of per-partition counts (at most one row per partition and group)
supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailyard.workspace import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over the session's shuffle partitions when it
    arrives in fewer partitions than that, so heavy per-row work (parsing,
    n-grams) uses every task; larger inputs are left as they are."""
    parts = _partitions(df)
    if df.rdd.getNumPartitions() >= parts:
        return df
    return df.repartition(parts, *keys)


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based position by ``order`` (which must be a total order), globally
    or within each ``group``.

    The range-partitioned, locally sorted rows are tagged with their partition
    and a partition-local counter, then checkpointed so that the counts and
    the rows come from one materialisation.
    """
    group = list(group)
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = (
        df.repartitionByRange(_partitions(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    starts = tagged.groupBy("_pid", *group).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    if not group:
        # At most one row per partition: a proven bound, safe to broadcast.
        w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = starts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
        joined = tagged.join(F.broadcast(offsets.drop("_cnt")), "_pid")
    else:
        w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        renamed = {g: f"_g{i}" for i, g in enumerate(group)}
        offsets = starts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
        for g, r in renamed.items():
            offsets = offsets.withColumnRenamed(g, r)
        offsets = offsets.withColumnRenamed("_pid", "_opid")
        cond = [tagged["_pid"] == offsets["_opid"]] + [
            tagged[g].eqNullSafe(offsets[r]) for g, r in renamed.items()
        ]
        joined = tagged.join(offsets, cond).drop("_opid", *renamed.values())
    return joined.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + 1).drop(
        "_pid", "_mid", "_first", "_off"
    )


def next_ids(
    new_rows: DataFrame, key: Column, existing: DataFrame, name: str = "id", existing_col: str = "id"
) -> DataFrame:
    """New ids above every existing id: ``max(existing) + key``.

    ``key`` must be a positive integer unique among the new rows (the
    request's seq, or seq combined with a position); ids then follow key order
    and need no shuffle at all. The maximum is a scalar subquery.
    """
    start = existing.agg(F.coalesce(F.max(existing_col), F.lit(0)).cast("bigint")).scalar()
    return new_rows.withColumn(name, (start + key).cast("bigint"))


def assign_ids(
    new_rows: DataFrame,
    order: Sequence[Column],
    existing: DataFrame,
    name: str = "id",
    existing_col: str = "id",
) -> DataFrame:
    """Dense new ids above every existing id, increasing in ``order``, for rows
    without a unique integer key. The numbering is ``with_positions``, so no
    single task sees all new rows."""
    start = existing.agg(F.coalesce(F.max(existing_col), F.lit(0)).cast("bigint")).scalar()
    numbered = with_positions(new_rows, order, name="_newpos")
    return numbered.withColumn(name, (start + F.col("_newpos")).cast("bigint")).drop("_newpos")


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number`` under a ``<= k`` filter is planned with a partial group
    limit before the shuffle, so each group ships at most ``k`` rows per map
    task however large it is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def blocked_running_sum(
    df: DataFrame, group: Sequence[str], seq: str, values: dict[str, str], block: int = 1 << 20
) -> DataFrame:
    """Running sums per group in ``seq`` order, inclusive of the row; ``values``
    maps each input column to its output column.

    Rows are cut into blocks of ``block`` consecutive seq values. A window
    numbers rows within (group, block), so no window partition holds more than
    one block of one group; block totals (a small table with one row per group
    and block) give each block its offset. Requires unique seq per group.
    """
    blk = F.floor(F.col(seq) / F.lit(block)).cast("bigint")
    staged = df.withColumn("_blk", blk)
    local = Window.partitionBy(*group, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    for i, v in enumerate(values):
        staged = staged.withColumn(f"_local{i}", F.sum(v).over(local))
    totals = staged.groupBy(*group, "_blk").agg(*[F.sum(v).alias(f"_bt{i}") for i, v in enumerate(values)])
    across = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_blk",
        *[F.coalesce(F.sum(f"_bt{i}").over(across), F.lit(0)).alias(f"_boff{i}") for i in range(len(values))],
    )
    out = staged.join(offsets, [*group, "_blk"])
    for i, target in enumerate(values.values()):
        out = out.withColumn(target, F.col(f"_boff{i}") + F.col(f"_local{i}"))
    return out.drop("_blk", *[f"_local{i}" for i in range(len(values))], *[f"_boff{i}" for i in range(len(values))])


def blocked_min_prefix(df: DataFrame, group: Sequence[str], seq: str, value: str, block: int = 1 << 20) -> DataFrame:
    """Per group: the total of ``value`` and the minimum over its running sums
    (in seq order), computed block-wise like ``blocked_running_sum``."""
    blk = F.floor(F.col(seq) / F.lit(block)).cast("bigint")
    local = Window.partitionBy(*group, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn("_blk", blk).withColumn("_local", F.sum(value).over(local))
    per_block = staged.groupBy(*group, "_blk").agg(
        F.sum(value).alias("_bt"), F.min("_local").alias("_bmin")
    )
    across = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    with_off = per_block.withColumn("_boff", F.coalesce(F.sum("_bt").over(across), F.lit(0)))
    return with_off.groupBy(*group).agg(
        F.sum("_bt").alias("total"), F.min(F.col("_boff") + F.col("_bmin")).alias("min_prefix")
    )
