"""Merging shopper accounts, on made-up rows and against SQL."""

from __future__ import annotations

from datetime import datetime

import pytest

from retailyard.operators.accounts import accounts_to_merge, merge_saved, move_to_kept
from retailyard.plans import changes
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

DAY = [datetime(2027, 1, day) for day in range(1, 8)]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_merged_accounts_match_sql(spark, sf):
    path = sf_dir(sf) if sf != "odd" else sf_dir("0.01").replace("sf0.01", "odd")
    assert assert_same(changes.merge_shoppers(spark, path), duck(path), changes.MERGE_SHOPPERS_SQL) > 0


def test_emails_match_without_outer_space_and_case(spark):
    emails = ["a@x.example", " A@x.example ", " a@X.example\n", "b@x.example", "", " ", None, None, "a @x.example"]
    shoppers = spark.createDataFrame(list(enumerate(emails, 1)), "id long, email string")
    assert {tuple(r) for r in accounts_to_merge(shoppers).collect()} == {(2, 1), (3, 1)}


def test_saved_products_are_combined_only_for_merged_accounts(spark):
    merged = spark.createDataFrame([(2, 1), (3, 1)], "id long, kept_id long")
    saved = spark.createDataFrame(
        [
            (10, "cart", 1, 7, 2, DAY[3]), (11, "cart", 2, 7, None, DAY[1]), (12, "cart", 3, 7, 4, None),
            (13, "cart", 3, 8, None, DAY[2]), (14, "wishlist", 2, 7, None, DAY[5]), (15, "wishlist", 3, 7, None, DAY[4]),
            (16, "cart", 9, 7, 1, DAY[0]), (17, "cart", 9, 7, 1, DAY[0]),
            (18, "cart", 1, 9, 2_000_000_000, DAY[0]), (19, "cart", 2, 9, 2_000_000_000, DAY[0]),
        ],
        "id long, list string, customer_id long, product_id long, quantity int, created_at timestamp",
    )
    assert sorted(tuple(r) for r in merge_saved(saved, merged).collect()) == [
        (10, "cart", 1, 7, 7, DAY[1]), (13, "cart", 1, 8, None, DAY[2]), (14, "wishlist", 1, 7, None, DAY[4]),
        (16, "cart", 9, 7, 1, DAY[0]), (17, "cart", 9, 7, 1, DAY[0]), (18, "cart", 1, 9, 2_147_483_647, DAY[0]),
    ]


def test_no_row_is_lost_when_its_owner_is_merged(spark):
    merged = spark.createDataFrame([(2, 1)], "id long, kept_id long")
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None), (5, 8)], "id long, customer_id long")
    assert sorted(tuple(r) for r in move_to_kept(rows, merged).collect()) == [(1, 1), (2, 1), (3, 1), (4, None), (5, 8)]
