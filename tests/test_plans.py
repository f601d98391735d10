"""Physical plans: built-in expressions only, filters and pruning at the scan."""

from __future__ import annotations

import inspect

import pytest

from retailyard.plans import  reports, search
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that call the model, and the ones that write and return what they wrote.
SKIP = {"generate_replies", "staff_chat_job", "shopper_advice_job"}


def test_filters_and_columns_reach_the_scan(spark):
    plan = reports.daily_sales(spark, sf_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), IsNotNull(created_at), Not(EqualTo(status,cancelled))" in plan
    assert "ReadSchema: struct<status:string,total:decimal(10,2),created_at:timestamp>" in plan
