"""Skew-safe positions and running sums against plain windows and loops."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailyard.operators.ranking import blocked_min_prefix, blocked_running_sum, with_positions

# Made-up rows: group keys drawn so one key (1) is hot, with NULL groups and tied order values.
rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3, None]), st.integers(-5, 5)), min_size=1, max_size=60
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_positions_match_row_number(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_positions(df, order, ["g"]).select("id", "position").collect()
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    got = with_positions(df, order).select("id", "position").collect()
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("position")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


@SETTINGS
@given(rows=rows_strategy, block=st.sampled_from([1, 3, 1 << 20]))
def test_running_sums_and_floor(spark, rows, block):
    data = [(i, g if g is not None else 0, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, g long, v long")
    got = blocked_running_sum(df, ["g"], "seq", {"v": "run"}, block=block).select("seq", "run").collect()
    totals, want = {}, {}
    for seq, g, v in data:
        totals[g] = totals.get(g, 0) + v
        want[seq] = totals[g]
    assert dict(map(tuple, got)) == want
    folded = {r.g: (r.total, r.min_prefix) for r in blocked_min_prefix(df, ["g"], "seq", "v", block=block).collect()}
    for g in totals:
        run, low = 0, None
        for seq, gg, v in data:
            if gg == g:
                run += v
                low = run if low is None else min(low, run)
        assert folded[g] == (run, low)
