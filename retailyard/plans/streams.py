"""Streaming jobs: the change feed and the model reply log, read as streams.

Each job runs its stream with an available-now trigger and returns what the stream
has written so far. ``out`` names the folder for results and progress: given again, the
job takes up what has arrived since. Without it, a fresh folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailyard.sources.changes import triage
from retailyard.sources.tables import load_table, stream_path
from retailyard.streaming import replies as RS
from retailyard.streaming.changes import triage_stream
from retailyard.workspace import new_output_dir


def reply_stream_to_turns(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, out: str | None = None
) -> DataFrame:
    """One cleaned assistant turn per finished reply, from the reply log as a stream."""
    out = out or new_output_dir(spark, "reply_stream_to_turns")
    log = RS.read_log_stream(spark, stream_path(data_dir, "reply_log"), files_per_trigger)
    RS.store_turns(log, out).awaitTermination()
    return RS.stored_turns(spark, out)


def visible_tokens(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, out: str | None = None
) -> DataFrame:
    """The live view of every reply: visible text in seq order."""
    out = out or new_output_dir(spark, "visible_tokens")
    log = RS.read_log_stream(spark, stream_path(data_dir, "reply_log"), files_per_trigger)
    RS.run_to_parquet(RS.visible_stream(log), f"{out}/pieces", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/pieces")


def change_triage(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None, out: str | None = None
) -> DataFrame:
    """Redelivered copies dropped, bodies parsed by kind, valid requests split
    from rejects; run as a stream that writes typed requests per kind and a
    quarantine table. Returns seq, kind, ts, valid, reason per distinct seq."""
    out = out or new_output_dir(spark, "change_triage")
    query = triage_stream(spark, stream_path(data_dir, "change_requests"), out, files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/requests").select("seq", "kind", "ts", "valid", "reason")


def change_triage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same triage as one batch query over the whole feed."""
    return triage(load_table(spark, data_dir, "change_requests")).select("seq", "kind", "ts", "valid", "reason")

