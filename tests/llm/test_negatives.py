"""Hard negatives against a plain loop over all pairs, on small made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retailyard.llm import negatives

SCHEMA = "vec_id long, label int, vector array<long>, low double, rank string"


def _expected(rows, is_anchor):
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-product(vector, v), i, own) for i, own, v in rows if i != anchor)
        for negated, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 50 * -negated <= 100 * -s[0] <= 95 * -negated][:3]
            out |= {(anchor, positive, rank, i, -negated, -score) for rank, (score, i, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block", [7, 8_192])
@pytest.mark.parametrize(("spread", "dims"), [(3, 4), (200, 20), (2**28, 12)])
def test_equals_the_plain_loop(spark, monkeypatch, block, spread, dims):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    rng = random.Random(dims)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), [rng.randint(-spread // 3, spread) for _ in range(dims)]) for i in range(90)]
    table = spark.createDataFrame([(*r, 0.5, "x") for r in rows], SCHEMA)
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _expected(rows, lambda i: i % 5 == 0)


def test_odd_rows(spark):
    good = [(0, 1, [4, 4]), (1, 1, [4, 4]), (2, 2, [3, 3]), (3, 2, [3, 3]), (4, 1, [4, 4, 9])]
    odd = [(5, None, [3, 3]), (6, 2, None), (None, 2, [3, 3]), (2, 2, [3, 3]), (2, 3, [9, 9])]
    table = spark.createDataFrame([(*r, 0.5, "x") for r in good + odd], SCHEMA)
    got = {tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") == 0).collect()}
    assert got == {(0, 1, 1, 2, 32, 24), (0, 1, 2, 3, 32, 24), (0, 4, 1, 2, 32, 24), (0, 4, 2, 3, 32, 24)}
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_that_are_not_finite_have_no_steps(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    steps = spark.createDataFrame(rows, "v array<float>").select(negatives.whole_steps(F.col("v")).alias("s"))
    assert [r.s for r in steps.collect()] == [[128, -1], None, None, None, None, []]
