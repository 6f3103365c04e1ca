"""Laws the jobs keep on the regular tables: conservation, replay and layout independence."""

from pyspark.sql import functions as F

from packline.operators import exports as ex
from packline.operators import printing as pr
from packline.operators import scans as sc
from packline.sources.tables import read_table


def test_picking_list_conserves_paid_quantity(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    picked = {r.batch_id: r.q for r in ex.picking_list(lines).groupBy("batch_id").agg(F.sum("qty_total").alias("q")).collect()}
    paid = ex.paid_lines(lines.filter(F.col("inventory_sku").isNotNull()))
    expected = {r.batch_id: r.q for r in paid.groupBy("batch_id").agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("q")).collect()}
    assert picked.keys() == expected.keys()
    for batch, q in expected.items():
        assert abs(picked[batch] - q) < 1e-6


def test_every_picking_row_is_placed_once_and_pages_are_full_but_the_last(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    plan = pr.picking_page_plan(lines)
    assert plan.count() == ex.picking_list(lines).count()
    assert plan.select("batch_id", "inventory_sku").distinct().count() == plan.count()
    pages = plan.groupBy("batch_id", "page_no").agg(F.sum("height").alias("h"), F.max("slot").alias("rows"))
    last = pages.groupBy("batch_id").agg(F.max("page_no").alias("last"))
    closed = pages.join(last, "batch_id").filter(F.col("page_no") < F.col("last"))
    assert closed.filter(F.col("h") + ex.TABLE_TOP < ex.PAGE_CLOSE).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    scans = read_table(spark, sf001, "scan_events")
    registry = read_table(spark, sf001, "order_registry")

    def outcomes(events):
        return sc.scan_outcomes(sc.attach_current_order(sc.lookup_orders(sc.classify(sc.distinct_scans(events)), registry)))

    pairs = [
        (ex.picking_list(lines), ex.picking_list(lines.repartition(7, "sku"))),
        (ex.packing_slips(lines), ex.packing_slips(lines.repartition(5))),
        (outcomes(scans), outcomes(scans.repartition(9, "input"))),
    ]
    for a, b in pairs:
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
