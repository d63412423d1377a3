"""Approximate distinct counts stay within their error bounds of the exact counts."""

from __future__ import annotations

import os

import pytest

from eventide.plans import reference_sql, sales, search
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {request.param}")
    return path


def check_bounds(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = []
    for key, (est, n_est) in estimates.items():
        true, n_true = exact[key]
        assert n_est == n_true, key
        if true <= 100:
            assert est == true, (key, est, true)
        err = abs(est - true) / true if true else 0.0
        assert err <= 0.15, (key, est, true)
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_users_per_word_and_day(spark, data_dir):
    got = search.search_distinct_users_approx(spark, data_dir).collect()
    estimates = {(r.day, r.word): (r.approx_users, r.searches) for r in got}
    sql = f"""SELECT CAST(search_time AT TIME ZONE 'UTC' AS DATE) AS day, word, count(DISTINCT user_id), count(*)
              FROM ({reference_sql.PARSED_SEARCHES}) GROUP BY ALL"""
    exact = {(d, w): (u, n) for d, w, u, n in duck(data_dir).execute(sql).fetchall()}
    check_bounds(estimates, exact)


def test_distinct_products_per_category(spark, data_dir):
    got = sales.category_distinct_products_approx(spark, data_dir).collect()
    estimates = {r.category: (r.approx_products, r.n_reports) for r in got}
    sql = "SELECT category, count(DISTINCT product_id), count(*) FROM product_sales GROUP BY category"
    exact = {c: (u, n) for c, u, n in duck(data_dir).execute(sql).fetchall()}
    check_bounds(estimates, exact)
