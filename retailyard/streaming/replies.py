"""Structured Streaming over the model reply log.

Lines of many replies arrive interleaved, sometimes twice, out of order or long
after others. No line is dropped for being late: neither result depends on the order
of arrival, on how the log is split into micro-batches, or on a restart.

* ``store_turns``: one stored turn per finished reply. Each micro-batch appends its
  parsed lines to a table and assembles the replies it touched anew from there.
* ``visible_stream``: the live view. Tokens are passed on in seq order, without the
  text of think blocks, as soon as it is clear that they aren't part of a tag.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from retailyard.functions.text import strip_think_blocks
from retailyard.schema import FEEDS
from retailyard.sources.replies import assembled, parsed_columns, reply_tokens

THINK_TAGS = {False: "<think>", True: "</think>"}
DAY_MS = 86_400_000


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEEDS["reply_log"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


# ---------------------------------------------------------------- live view

def visible_text(text: str, inside: bool, last: bool = False) -> tuple[str, str, bool]:
    """What to show of ``text``, what to hold until more arrives, and whether a think block is open.

    Held back is an ending that may turn out to be the start of a tag; ``last`` says
    that nothing follows. Tags match in any case.
    """
    shown = []
    while found := re.search(THINK_TAGS[inside], text, re.IGNORECASE):
        shown.append("" if inside else text[: found.start()])
        text, inside = text[found.end() :], not inside
    tag = THINK_TAGS[inside]
    starts = [n for n in range(1, len(tag)) if text[-n:].lower() == tag[:n]]
    held = text[-max(starts) :] if starts and not last else ""
    shown.append("" if inside else text[: len(text) - len(held)])
    return "".join(shown), held, inside


def _show(idle_ms: int):
    def step(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        upcoming, waiting, held, inside = state.get if state.exists else (0, "{}", "", False)
        waiting = json.loads(waiting)
        for batch in batches:
            for seq, token, done in zip(batch["seq"], batch["token"], batch["done"], strict=True):
                if seq >= upcoming:
                    waiting.setdefault(str(seq), [token if isinstance(token, str) else "", bool(done)])
        rows = []
        while str(upcoming) in waiting:
            token, done = waiting.pop(str(upcoming))
            text, held, inside = visible_text(held + token, inside, last=done)
            if text:
                rows.append((key[0], upcoming, text))
            upcoming += 1
        state.update((upcoming, json.dumps(waiting), held, inside))
        state.setTimeoutDuration(idle_ms)
        yield pd.DataFrame(rows, columns=["request_id", "seq", "text"])

    return step


def visible_stream(log: DataFrame, idle_ms: int = 30 * DAY_MS) -> DataFrame:
    """Streaming DataFrame of visible text: request_id, seq of the line that completed it, text.

    The state of a reply (its place and the lines that came too early) goes when no
    line of it has arrived for ``idle_ms`` of processing time.
    """
    # The stateful operator shuffles by request_id anyway; doing it before the
    # JSON parse lets every task parse its share of the lines.
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = log.repartition(parts, "request_id").select(
        "request_id", F.col("seq").cast("long").alias("seq"), *parsed_columns(F.col("line"))
    )
    return lines.groupBy("request_id").applyInPandasWithState(
        _show(idle_ms), "request_id long, seq long, text string",
        "upcoming long, waiting string, held string, inside boolean", "append", GroupStateTimeout.ProcessingTimeTimeout,
    )


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start a stream into a Parquet sink with a checkpoint; with ``available_now``
    process what is there and stop."""
    spark, setting = stream.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled"
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    before = spark.conf.get(setting)
    # State with a processing-time timeout asks for another micro-batch forever, so the
    # stream would never count as caught up. The query keeps the value it starts with.
    spark.conf.set(setting, "false")
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start(sink)
    finally:
        spark.conf.set(setting, before)


# ---------------------------------------------------------------- stored turns

def store_turns(log: DataFrame, out: str, keep_days: int = 30, available_now: bool = True):
    """Start the stream that stores finished replies under ``out``; started again, it resumes there.

    Lines that landed over ``keep_days`` ago are no longer read, so replies that never
    finish stop costing anything. A replayed micro-batch replaces its own output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        reply_tokens(batch).withColumn("landed", F.current_date()).write.mode("overwrite").parquet(
            f"{out}/lines/batch={batch_id}"
        )
        lines = spark.read.parquet(f"{out}/lines")
        touched = lines.where(F.col("batch") == batch_id).select("request_id").distinct()
        recent = lines.where(F.col("landed") >= F.date_sub(F.current_date(), keep_days))
        known = recent.join(touched, "request_id", "left_semi").dropDuplicates(["request_id", "seq"])
        assembled(known).select("request_id", strip_think_blocks(F.col("raw")).alias("content"), "token_count").write.mode(
            "overwrite"
        ).parquet(f"{out}/turns/batch={batch_id}")

    writer = log.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_turns(spark: SparkSession, out: str) -> DataFrame:
    """request_id, content, token_count: the fullest version of each turn that ``store_turns`` wrote.

    A line that is delivered again after its reply's other lines are no longer read makes a
    version of that line alone; it never replaces the whole turn.
    """
    fullest = spark.read.parquet(f"{out}/turns").groupBy("request_id").agg(
        F.max_by(F.struct("content", "token_count"), F.struct("token_count", "batch")).alias("turn")
    )
    return fullest.select("request_id", "turn.*")
