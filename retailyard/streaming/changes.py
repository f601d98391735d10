"""The change feed as a stream: drop redelivered copies, triage, and write
typed valid requests per kind plus a quarantine of rejects, in one table
partitioned by kind.

A seq that an earlier micro-batch stored is dropped, however long ago that was, so
neither late requests nor late copies make a difference. Stored seqs lie in folders by
range; a micro-batch reads those of its own ranges, so its cost stays the same as the
history grows. Each micro-batch is written
with ``foreachBatch`` into folders keyed by the batch id and overwritten on replay, so
a restart after a failure repeats no rows and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.schema import FEEDS
from retailyard.sources.changes import KIND_FIELDS, parse_kind_columns, triage


#: Seqs for which one folder keeps what was seen.
SEEN_RANGE = 1 << 22


def _unseen(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Rows of a micro-batch whose seq no earlier one stored; their seqs are stored too."""
    spark, part = batch.sparkSession, F.floor(F.col("seq") / SEEN_RANGE)
    # Seqs are handed out in order, so a micro-batch lies in few ranges.
    ranges = sorted(r.part for r in batch.select(part.alias("part")).distinct().collect())
    folders = [f"{out}/seen/range={r}" for r in ranges]
    for folder in folders:  # an empty first part, so that there is something to read
        spark.createDataFrame([], "seq long").write.mode("ignore").parquet(f"{folder}/batch=-1")
    earlier = spark.read.option("basePath", f"{out}/seen").parquet(*folders).where(F.col("batch") < batch_id).select("seq")
    new = batch.join(earlier, "seq", "left_anti")
    for r, folder in zip(ranges, folders, strict=True):
        new.where(part == r).select("seq").distinct().write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return new


def typed_requests(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Valid requests of one kind written by ``triage_stream``, as typed columns."""
    rows = spark.read.parquet(f"{out}/requests").filter((F.col("kind") == kind) & F.col("valid"))
    return rows.select("seq", "ts", f"{kind}.*")


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected requests written by ``triage_stream``, with their raw body and reason."""
    return spark.read.parquet(f"{out}/requests").filter(~F.col("valid")).select("seq", "kind", "ts", "body", "reason")


def triage_stream(
    spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the triage of the feed into ``out``; started again, it resumes there."""
    reader = spark.readStream.schema(FEEDS["change_requests"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One write per micro-batch: every row keeps its verdict; rejects keep
        # the raw body; valid rows carry their typed fields in the struct
        # column named after their kind. Replays overwrite the same folder.
        if batch.isEmpty():
            return
        checked = triage(_unseen(batch, batch_id, out))
        valid = F.col("valid")
        typed = [
            F.when(valid & (F.col("kind") == kind), F.struct(*parse_kind_columns(kind))).alias(kind)
            for kind in KIND_FIELDS
        ]
        checked.select(
            "seq", "kind", "ts", "valid", "reason", F.when(~valid, F.col("body")).alias("body"), *typed
        ).write.mode("overwrite").partitionBy("kind").parquet(f"{out}/requests/batch={batch_id}")

    writer = reader.parquet(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
