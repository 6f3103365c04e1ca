"""Sketch-based reports stay within their stated error of the exact answer."""

import pandas as pd

from packline.operators import analytics as an
from packline.operators import exports as ex
from packline.sources.tables import read_table


def _paid(spark, root):
    return ex.paid_lines(read_table(spark, root, "export_lines")).toPandas()


def test_distinct_orders_per_day_within_five_percent(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    est = {r.day: r.n_orders_est for r in an.approx_distinct_orders_per_day(lines).collect()}
    raw = lines.toPandas()  # copies of a line do not change a distinct count
    raw = raw[(raw.product_status == "Paid") & raw.order_id.notna()]
    exact = raw.groupby(raw.exported_at.dt.date).order_id.nunique()
    assert set(est) == set(exact.index)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    got = {r.inventory_sku: r for r in an.top_inventory_skus(lines).collect()}
    paid = _paid(spark, sf001)
    paid = paid[paid.inventory_sku.notna() & paid.qty.notna()]
    q = paid.qty.sum()
    per = paid.groupby("inventory_sku").qty.sum()
    for sku, qty in per.items():
        if qty >= 0.01 * q:
            assert sku in got
        if qty < 0.005 * q:
            assert sku not in got
    for sku, r in got.items():
        assert abs(r.qty_est - per[sku]) <= 0.001 * q
        assert abs(r.share_est - r.qty_est / q) < 1e-9


def test_order_size_quantiles_rank_error(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    got = {r.p: r.size_q for r in an.approx_order_size_quantiles(lines).collect()}
    lines_pd = ex.paid_lines(lines).toPandas()
    counts = lines_pd[lines_pd.order_no.notna()].groupby(["batch_id", "order_no"]).size().sort_values().to_list()
    n = len(counts)
    s = pd.Series(counts)
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, q in got.items():
        lo, hi = (s < q).sum(), (s <= q).sum()
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
