"""Streams: same output for any split into micro-batches, after a restart, and as the batch form."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from retailyard.plans import streams
from retailyard.schema import FEEDS
from retailyard.streaming import changes
from retailyard.streaming import replies as RS
from retailyard.streaming.changes import triage_stream
from retailyard.streaming.replies import visible_text
from tests.conftest import sf_dir
from tests.shop import START


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _split(src_dir: str, name: str, parts: int, order) -> str:
    """A folder that holds a feed as several files, cut after sorting by ``order``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    out = tempfile.mkdtemp(prefix="retailyard-log-")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_a_line_repeated_much_later_changes_nothing(spark):
    # A made-up reply; without days to keep lines, earlier ones are forgotten at once.
    line = lambda text, done: json.dumps({"message": {"role": "assistant", "content": text}, "done": done})
    rows = [(1, 0, START, line("Hello ", False)), (1, 1, START, line("there", True))]
    log, out = tempfile.mkdtemp(prefix="retailyard-log-"), tempfile.mkdtemp(prefix="retailyard-sink-")
    for part in (rows, rows[1:]):
        spark.createDataFrame(part, FEEDS["reply_log"]).coalesce(1).write.mode("append").parquet(log)
        RS.store_turns(RS.read_log_stream(spark, log), out).awaitTermination()
        lines = spark.read.parquet(f"{out}/lines")
        assert [tuple(r) for r in RS.stored_turns(spark, out).collect()] == [(1, "Hello there", 2)]
        aged = lines.withColumn("landed", F.date_sub("landed", 40)).checkpoint()
        aged.write.mode("overwrite").partitionBy("batch").parquet(f"{out}/lines")


def test_copies_are_known_over_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(changes, "SEEN_RANGE", 100)
    folder = _split(sf_dir("0.001"), "change_requests", 3, [("seq", "ascending")])
    shutil.copy(os.path.join(folder, "part-000.parquet"), os.path.join(folder, "part-009.parquet"))
    out = tempfile.mkdtemp(prefix="retailyard-triage-")
    triage_stream(spark, folder, out, files_per_trigger=1).awaitTermination()
    cols = ["seq", "kind", "valid", "reason"]
    assert _rows(spark.read.parquet(f"{out}/requests"), cols) == _rows(streams.change_triage_batch(spark, sf_dir("0.001")), cols)


def _shown(tokens):
    held, inside, out = "", False, []
    for i, token in enumerate(tokens):
        text, held, inside = visible_text(held + token, inside, last=i == len(tokens) - 1)
        out.append(text)
    return out


def test_think_blocks_stay_hidden_however_their_tags_are_split():
    # Made-up reply texts.
    assert _shown(["A<think>x", "</thi", "nk>B", ""]) == ["A", "", "B", ""]
    assert _shown(["a <thi", "NK>x</THINK", ">B<", "b", ""]) == ["a ", "", "B", "<b", ""]
    assert _shown(["1 <", "th"]) == ["1 ", "<th"]
    reply = "x<think>one</think>y<Think>two</THINK>z <t"
    for size in range(1, 9):
        assert "".join(_shown([reply[i : i + size] for i in range(0, len(reply), size)])) == "xyz <t"


def test_change_triage_stream_matches_batch(spark):
    d = sf_dir("0.01")
    cols = ["seq", "kind", "valid", "reason"]
    assert _rows(streams.change_triage(spark, d), cols) == _rows(streams.change_triage_batch(spark, d), cols)


def test_live_view_independent_of_batches(spark):
    folder = _split(sf_dir("0.01"), "reply_log", 4, [("request_id", "descending")])
    out = tempfile.mkdtemp(prefix="retailyard-live-")
    RS.run_to_parquet(
        RS.visible_stream(RS.read_log_stream(spark, folder, files_per_trigger=1)), f"{out}/b", f"{out}/cb"
    ).awaitTermination()
    cols = ["request_id", "seq", "text"]
    got = _rows(spark.read.parquet(f"{out}/b"), cols)
    assert got == _rows(streams.visible_tokens(spark, sf_dir("0.01")), cols)
    texts = {}
    for request, _, text in got:
        texts[request] = texts.get(request, "") + text
    assert texts and not any("think>" in t.lower() for t in texts.values())


def test_triage_keeps_every_request_whatever_the_file_order(spark):
    folder = _split(sf_dir("0.01"), "change_requests", 4, [("ts", "descending")])
    out = tempfile.mkdtemp(prefix="retailyard-triage-")
    triage_stream(spark, folder, out, files_per_trigger=1).awaitTermination()
    cols = ["seq", "kind", "valid", "reason"]
    got = _rows(spark.read.parquet(f"{out}/requests"), cols)
    assert got == _rows(streams.change_triage_batch(spark, sf_dir("0.01")), cols)


def test_change_triage_resumes_after_stop(spark):
    table = pq.read_table(os.path.join(sf_dir("0.01"), "change_requests.parquet")).sort_by("ts")
    feed = tempfile.mkdtemp(prefix="retailyard-feed-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(feed, "part-0.parquet"))
    out = tempfile.mkdtemp(prefix="retailyard-triage-")
    triage_stream(spark, feed, out).awaitTermination()
    # More of the feed lands while the job is stopped; the restart picks up only that.
    staged = os.path.join(tempfile.mkdtemp(prefix="retailyard-stage-"), "part-1.parquet")
    pq.write_table(table.slice(half), staged)
    shutil.move(staged, os.path.join(feed, "part-1.parquet"))
    triage_stream(spark, feed, out).awaitTermination()
    got = spark.read.parquet(f"{out}/requests")
    assert got.count() == got.select("seq").distinct().count()
    cols = ["seq", "kind", "valid", "reason"]
    assert _rows(got, cols) == _rows(streams.change_triage_batch(spark, sf_dir("0.01")), cols)
