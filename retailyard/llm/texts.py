"""Shared helpers for operators that read one text column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def on_text(make: Callable[[], Callable[[str], tuple]], schema: str, text: str = "text") -> Column:
    """A struct column computed from the text column alone.

    ``make`` runs once per task and returns the function for one text, so caches
    and models live as long as the task. A null text is treated as empty. Only
    the text travels to Python, so other columns keep their names and nulls.
    """
    names = [part.split()[0] for part in schema.split(",")]

    @F.pandas_udf(schema)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = make()
        for texts in batches:
            rows = [one(t if isinstance(t, str) else "") for t in texts]
            yield pd.DataFrame({name: [row[i] for row in rows] for i, name in enumerate(names)})

    # Deterministic functions are computed again for each filter and projection that uses them.
    return scan.asNondeterministic()(F.col(text))


def id_sample(ids: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` distinct keys, the same ones on every run: those with the smallest hashes."""
    return ids.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(size)
