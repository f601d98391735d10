"""Typed scans and saves of the shop's tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException

from retailyard.schema import TABLES
from retailyard.sources.tables import load_tables, save_tables
from tests.conftest import sf_dir


def test_round_trip_keeps_types_and_rows(spark):
    tables = load_tables(spark, sf_dir("0.001"), ["products", "shop_orders"])
    out = tempfile.mkdtemp(prefix="retailyard-save-") + "/snap"
    save_tables(tables, out)
    again = load_tables(spark, out, ["products", "shop_orders"])
    for name, df in tables.items():
        assert again[name].schema == TABLES[name].schema
        assert again[name].exceptAll(df).count() == 0 and df.exceptAll(again[name]).count() == 0
    with pytest.raises(AnalysisException):
        save_tables(tables, out)
