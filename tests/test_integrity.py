"""Integrity checks, the typed snapshot and JSON exports."""

from __future__ import annotations

import glob
import json
import os

import pytest

from retailyard.plans import integrity
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

DIRS = ["0.01", "odd"]


def _dir(sf: str) -> str:
    return sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


PAIRS = [
    (integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    (integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
    (integrity.check_references, integrity.CHECK_REFERENCES_SQL),
]


@pytest.mark.parametrize("sf", DIRS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, job, sql, sf):
    assert assert_same(job(spark, _dir(sf)), duck(_dir(sf)), sql) > 0


def test_snapshot_counts_every_row(spark):
    d = _dir("odd")
    counts = {r.table_name: r for r in integrity.load_snapshot(spark, d).collect()}
    con = duck(d)
    for name, row in counts.items():
        assert row.rows_read == con.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert row.rows_kept == row.rows_read - row.rows_bad
    assert len(counts) == 10


def test_dashboard_json_keeps_nulls(spark):
    spark_row = integrity.dashboard_export(spark, _dir("0.01")).collect()
    assert len(spark_row) == 1
    out = spark.conf.get("retailyard.output.dir")
    files = glob.glob(os.path.join(out, "retailyard", "dashboard_export", "*", "summary", "part-*.json"))
    assert files and json.loads(open(files[0]).readline())["total_orders"] == spark_row[0].total_orders


def test_exported_documents_are_written_once_and_compressed(spark):
    before = set(glob.glob(os.path.join(spark.conf.get("retailyard.output.dir"), "retailyard", "export_json", "*")))
    docs = integrity.export_json(spark, sf_dir("0.001"))
    length = sum(len(r.document.encode()) for r in docs.collect())
    (folder,) = set(glob.glob(os.path.join(spark.conf.get("retailyard.output.dir"), "retailyard", "export_json", "*"))) - before
    written = sum(os.path.getsize(f) for f in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    assert 0 < written < length / 3
    assert sorted(r.value for r in spark.read.text(f"{folder}/documents").collect()) == sorted(r.document for r in docs.collect())


def test_delete_rows_cascades_sets_null_and_restricts(spark):
    from retailyard.operators.integrity import delete_rows
    from retailyard.schema import TABLES

    def table(name, rows):
        return spark.createDataFrame(rows, TABLES[name].schema)

    # Made-up rows: staff 1 created a task (restricts), staff 2 is only assigned (set null)
    # and owns a conversation (cascades).
    tables = {
        "staff": table("staff", [(1, "Ann", "a@x", "admin", None), (2, "Bo", "b@x", "support", None), (3, "Cy", "c@x", None, None)]),
        "staff_tasks": table("staff_tasks", [(10, "t", None, 2, 1, "todo", "low", None, None)]),
        "assistant_messages": table("assistant_messages", [(20, 5, "staff", 2, None, "user", "hi", None),
                                                           (21, 6, "shop", None, 9, "user", "yo", None)]),
    }
    keys = spark.createDataFrame([(1,), (2,), (4,)], "id long")
    out, blocked = delete_rows(tables, "staff", keys)
    assert [r.id for r in blocked.collect()] == [1]
    assert sorted(r.id for r in out["staff"].collect()) == [1, 3]
    assert [(r.id, r.assigned_to, r.created_by) for r in out["staff_tasks"].collect()] == [(10, None, 1)]
    assert [r.id for r in out["assistant_messages"].collect()] == [21]
