"""Search and filter parameters: each filter removes rows, and the laws hold."""

from __future__ import annotations

from retailyard.plans import reports, search
from tests.conftest import sf_dir

D = sf_dir("0.01")


def _ids(df):
    return {r.id for r in df.select("id").collect()}


def test_product_search_laws(spark):
    everything = _ids(search.filter_products(spark, D))
    short = _ids(search.filter_products(spark, D, q="lea"))
    assert short and short < everything
    assert _ids(search.filter_products(spark, D, q="LEA")) == short
    assert _ids(search.filter_products(spark, D, q="leat")) <= short
    assert _ids(search.filter_products(spark, D, category="Electronics")) < everything


def test_catalog_search_filters_and_sorts(spark):
    everything = search.catalog_search(spark, D)
    cheap = search.catalog_search(spark, D, max_price="20", sort="price_desc")
    rows = sorted(cheap.collect(), key=lambda r: r.position)
    assert rows and len(rows) < everything.count()
    assert all(r.price <= 20 for r in rows)
    assert [r.price for r in rows] == sorted((r.price for r in rows), reverse=True)
    assert _ids(search.catalog_search(spark, D, category="electronics")) == _ids(
        search.catalog_search(spark, D, category="ELECTRONICS")
    )
    # Literal by default: '%' matches nothing literal; as a wildcard it matches everything.
    assert search.catalog_search(spark, D, q="%").count() < everything.count()
    assert search.catalog_search(spark, D, q="%", wildcards=True).count() == everything.count()


def test_order_and_shopper_filters(spark):
    everything = _ids(search.filter_orders(spark, D))
    delivered = _ids(search.filter_orders(spark, D, status="delivered"))
    assert delivered and delivered < everything
    by_name_staff = _ids(search.filter_orders(spark, D, q="a"))
    by_number_only = _ids(search.filter_orders(spark, D, q="a", fields="shopper"))
    assert by_number_only <= by_name_staff
    assert _ids(search.filter_customers(spark, D, q="example")) <= _ids(search.filter_customers(spark, D))
    assert search.filter_customers(spark, D, q="no such text at all").count() == 0


def test_status_filters(spark):
    both = search.filter_returns_tasks(spark, D)
    narrowed = search.filter_returns_tasks(spark, D, return_status="pending", task_status="todo", task_priority="high")
    assert 0 < narrowed.count() < both.count()
    board = {r.status: r.task_count for r in reports.task_board(spark, D, priority="urgent").collect()}
    full = {r.status: r.task_count for r in reports.task_board(spark, D).collect()}
    assert set(board) == {"todo", "in_progress", "done"} and all(board[s] <= full[s] for s in board)
