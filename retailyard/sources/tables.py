"""Typed scans of the shop's tables (Parquet, one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailyard.schema import FEEDS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream source can watch for a table stored either as one
    Parquet file or as a folder of them: a glob that matches exactly the table."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so types never depend on the files.

    Column pruning and filters reach the Parquet scan as usual.
    """
    if name in TABLES:
        schema = TABLES[name].schema
    elif name in FEEDS:
        schema = FEEDS[name]
    else:
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).shop_orders`` scans on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        # Stored times carry no zone and mean UTC; dates and day boundaries
        # are computed in the session time zone, so it is pinned to UTC.
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or list(TABLES)
    return {n: load_table(spark, data_dir, n) for n in names}


def save_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as Parquet under a new folder; refuses to overwrite."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
