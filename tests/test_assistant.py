"""Assistant text jobs: SQL statements over the tables, and small made-up cases."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from retailyard.functions.text import budget_from_text, clean_reply, title_from, topics_of
from retailyard.plans import assistant
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

DIRS = ["0.01", "odd"]


def _dir(sf: str) -> str:
    return sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


PAIRS = [
    (assistant.route_topics, assistant.ROUTE_TOPICS_SQL),
    (assistant.extract_budget, assistant.EXTRACT_BUDGET_SQL),
    (assistant.budget_candidates, assistant.BUDGET_CANDIDATES_SQL),
    (assistant.conversation_titles, assistant.CONVERSATION_TITLES_SQL),
    (assistant.clean_replies, assistant.CLEAN_REPLIES_SQL),
    (assistant.product_mentions, assistant.PRODUCT_MENTIONS_SQL),
    (assistant.reply_tokens, assistant.REPLY_TOKENS_SQL),
]


@pytest.mark.parametrize("sf", DIRS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_matches_sql(spark, job, sql, sf):
    assert assert_same(job(spark, _dir(sf)), duck(_dir(sf)), sql) > 0


def _texts(spark, values):
    # Made-up message texts for the test.
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, t string")


def test_budget_cases(spark):
    cases = {
        "under $500": decimal.Decimal("500.00"), "$1,200.50": decimal.Decimal("1200.50"),
        "32GB RAM": decimal.Decimal("32.00"), "$1,200,000": decimal.Decimal("1200.00"),
        "19.999": decimal.Decimal("19.99"), "0 dollars": None, "no number": None,
    }
    df = _texts(spark, list(cases)).select("t", budget_from_text(F.col("t")).alias("b"))
    assert {r.t: r.b for r in df.collect()} == cases


def test_topic_cases(spark):
    cases = {
        "products low on stock": ["inventory", "products"], "membership": ["orders"], "hello": [],
        "Tasks IN PROGRESS and total revenue": ["tasks", "summary"],
    }
    df = _texts(spark, list(cases)).select("t", topics_of(F.col("t")).alias("x"))
    assert {r.t: r.x for r in df.collect()} == cases


def test_clean_cases(spark):
    cases = {
        "<THINK>a\nb</THINK>\nHi": ("Hi", "Hi"),
        "<think>open": ("<think>open", "<think>open"),
        "A\n\nI will refund you.\n\nB": ("A\n\nI will refund you.\n\nB", "A\n\nB"),
        " Okay, so first\nDone\n\n\n\nEnd ": ("Okay, so first\nDone\n\n\n\nEnd", "Done\n\nEnd"),
    }
    df = _texts(spark, list(cases)).select(
        "t", clean_reply(F.col("t"), "blocks").alias("b"), clean_reply(F.col("t"), "full").alias("f")
    )
    assert {r.t: (r.b, r.f) for r in df.collect()} == cases


def test_title_cases(spark):
    sixty, sixty_one = "x" * 60, "y" * 61
    df = _texts(spark, [sixty, sixty_one, "é" * 61]).select("t", title_from(F.col("t")).alias("x"))
    got = {r.t: r.x for r in df.collect()}
    assert got[sixty] == sixty and got[sixty_one] == "y" * 60 + "..." and got["é" * 61] == "é" * 60 + "..."
