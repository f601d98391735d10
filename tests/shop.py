"""A small made-up shop in Parquet files, for jobs that read whole tables."""

from __future__ import annotations

import datetime as dt
import json

from retailyard.schema import FEEDS, TABLES
from retailyard.sources.tables import table_path

START = dt.datetime(2027, 1, 1)


def write_shop(spark, folder: str, requests: list[tuple[str, dict | str]] = (), **tables: list[tuple]) -> str:
    """Write all entity tables (empty unless given) and the requests (kind, body), numbered from 1."""
    for name, spec in TABLES.items():
        spark.createDataFrame(tables.get(name, []), spec.schema).write.parquet(table_path(folder, name))
    feed = [
        (seq, START + dt.timedelta(minutes=seq), kind, body if isinstance(body, str) else json.dumps(body))
        for seq, (kind, body) in enumerate(requests, 1)
    ]
    spark.createDataFrame(feed, FEEDS["change_requests"]).write.parquet(table_path(folder, "change_requests"))
    return folder
