"""Relational database source and sink for the entity tables.

Reads are split on ``id`` so each partition pulls one id range over its own
connection; the bounds come from one ``min``/``max`` query pushed to the
database unless the caller gives them. Writes append in batches over a
bounded number of connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """(min id, max id) of a table, computed by the database."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(
    spark: SparkSession, url: str, table: str, bounds: tuple[int, int] | None = None,
    num_partitions: int = 64, properties: dict | None = None, fetch_size: int = 10_000,
) -> DataFrame:
    """A table read in ``num_partitions`` id ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, props)
    return spark.read.jdbc(
        url, table, column="id", lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props
    )


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
    connections: int = 16, batch_size: int = 5_000,
) -> None:
    """Append (or overwrite) rows over at most ``connections`` connections."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.coalesce(connections).write.jdbc(url, table, mode=mode, properties=props)
