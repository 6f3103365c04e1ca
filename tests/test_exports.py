"""Export operators on small hand-made batches and against brute force on the tables."""

import collections
import textwrap

from pyspark.sql import Window
from pyspark.sql import functions as F

from packline.operators import exports as ex
from packline.operators import printing as pr
from packline.sources.tables import read_table
from rows import line, table


def test_paid_is_exact_and_copies_count_once(spark):
    rows = [
        line(row_idx=1, status="Paid"),
        line(row_idx=1, status="Paid"),
        line(row_idx=2, status="paid"),
        line(row_idx=3, status="Paid "),
        line(row_idx=4, status=None),
    ]
    got = ex.paid_lines(table(spark, "export_lines", rows)).collect()
    assert [r.row_idx for r in got] == [1]


def test_picking_list_takes_first_non_null_per_column(spark):
    rows = [
        line(row_idx=1, product_name=None, product_variation=None, sku=None, qty=1.0),
        line(row_idx=2, product_name="B", product_variation="x:y", sku="S", qty=2.0),
        line(row_idx=3, inventory_sku=None, qty=100.0),
        line(row_idx=4, inventory_sku="INV-2", qty=None, sku="A"),
    ]
    got = {r.inventory_sku: r for r in ex.picking_list(table(spark, "export_lines", rows)).collect()}
    assert (got["INV-1"].product_name, got["INV-1"].product_variation, got["INV-1"].sku, got["INV-1"].qty_total) == ("B", "", "S", 3.0)
    assert got["INV-2"].qty_total == 0.0
    assert (got["INV-2"].pick_rank, got["INV-1"].pick_rank) == (1, 2)


def test_order_sequence_by_smallest_sku(spark):
    rows = [
        line(row_idx=1, order_no=1.0, sku="C"),
        line(row_idx=2, order_no=1.0, sku="B"),
        line(row_idx=3, order_no=2.0, sku="Z"),
        line(row_idx=4, order_no=2.0, sku="A"),
        line(row_idx=5, order_no=3.5, sku="0"),
    ]
    got = ex.order_sequence(table(spark, "export_lines", rows)).orderBy("seq").collect()
    assert [r.order_no for r in got] == [2, 1]


def test_note_needs_every_line(spark):
    rows = [
        line(row_idx=1, order_no=1.0, buyer_note="a"),
        line(row_idx=2, order_no=1.0, buyer_note=None),
        line(row_idx=3, order_no=2.0, buyer_note="a"),
        line(row_idx=4, order_no=2.0, buyer_note="b"),
        line(row_idx=5, order_no=3.0, buyer_name=None, buyer_note=None),
        line(row_idx=6, order_no=3.0, buyer_name="Late Name"),
    ]
    got = {r.order_no: r for r in ex.order_headers_and_notes(table(spark, "export_lines", rows)).collect()}
    assert got[1].note is None
    assert got[2].note == "Buyer's Note: a"
    assert got[3].buyer_name is None and got[3].n_lines == 2


def test_slip_line_offsets(spark):
    rows = [line(row_idx=i, product_name="x " * 40, product_variation="a:1,b:2") for i in range(1, 13)]
    got = ex.packing_slip_lines(table(spark, "export_lines", rows)).orderBy("line_seq").collect()
    assert all(r.height == 7 for r in got)
    assert sum(r.drawn for r in got) == 11
    assert sum(r.on_canvas for r in got) == 4
    assert [r.start for r in got[:3]] == [6, 13, 20]


def _height(name, variation):
    title = (name or "").split("//", 1)[0]
    t = min(len(textwrap.TextWrapper(width=32, expand_tabs=False).wrap(title)), 3)
    v = min(len([p for p in (variation or "").split(",") if p != ""]), 2) + 1
    return 2 * max(t, v) + 1


def test_page_plan_matches_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    picks = ex.picking_list(lines).collect()
    plan = {(r.batch_id, r.inventory_sku): r for r in pr.picking_page_plan(lines).collect()}
    by_batch = collections.defaultdict(list)
    for p in picks:
        by_batch[p.batch_id].append(p)
    for batch, ps in by_batch.items():
        ps.sort(key=lambda p: p.pick_rank)
        cursor, page, slot = 6, 1, 0
        for p in ps:
            h = _height(p.product_name, p.product_variation)
            slot += 1
            r = plan[(batch, p.inventory_sku)]
            assert (r.height, r.page_no, r.slot) == (h, page, slot)
            cursor += h
            if cursor >= 80:
                page, slot, cursor = page + 1, 0, 6


def test_print_batch_pages_are_contiguous(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    pages = pr.print_batch_pages(lines).collect()
    by_batch = collections.defaultdict(list)
    for p in pages:
        by_batch[p.batch_id].append(p)
    for ps in by_batch.values():
        ps.sort(key=lambda p: p.page_seq)
        assert [p.page_seq for p in ps] == list(range(1, len(ps) + 1))
        sections = [p.section for p in ps]
        assert sections == sorted(sections)  # 'picking' before 'slip'
        assert ps[0].section == "picking"


def test_batch_summary_counts(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    summary = {r.batch_id: r for r in pr.export_batch_summary(lines).collect()}
    pages = collections.Counter()
    for r in pr.picking_page_plan(lines).select("batch_id", "page_no").distinct().collect():
        pages[r.batch_id] += 1
    distinct = ex.distinct_lines(lines)
    n = {r.batch_id: r["count"] for r in distinct.groupBy("batch_id").count().collect()}
    paid = {r.batch_id: r["count"] for r in distinct.filter(F.col("product_status") == "Paid").groupBy("batch_id").count().collect()}
    for b, s in summary.items():
        assert s.n_lines == n[b] and s.n_paid == paid.get(b, 0)
        assert s.n_pick_pages == pages.get(b, 0)
        assert s.n_slips == s.n_orders


def test_slip_overflow_lists_orders_with_hidden_lines(spark):
    long_order = [line(row_idx=i, order_no=1.0, product_name="x " * 40, product_variation="a:1,b:2") for i in range(1, 6)]
    short_order = [line(row_idx=10, order_no=2.0)]
    lines = table(spark, "export_lines", long_order + short_order)
    got = ex.slip_overflow_orders(ex.packing_slip_lines(lines)).collect()
    assert [(r.order_no, r.n_lines, r.n_drawn, r.n_visible) for r in got] == [(1, 5, 5, 4)]


def test_order_ranks_equal_one_window_per_batch(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    orders = ex.paid_order_lines(lines).groupBy(*ex.ORDER_KEY).agg(F.min("sku").alias("min_sku"), F.min("row_idx").alias("first_row"))
    window = Window.partitionBy("batch_id").orderBy(F.col("min_sku").asc_nulls_last(), "first_row")
    by_window = {(r.batch_id, r.order_no): r.seq for r in orders.withColumn("seq", F.row_number().over(window)).collect()}
    by_pieces = {(r.batch_id, r.order_no): r.seq for r in ex.sequence_orders(orders).collect()}
    assert by_window == by_pieces


def test_elements_from_given_pages_equal_computed_ones(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    pages = pr.print_batch_pages(lines)
    a = sorted(map(tuple, pr.print_batch_elements(lines).collect()), key=repr)
    b = sorted(map(tuple, pr.print_batch_elements(lines, pages).collect()), key=repr)
    assert a == b
    per_page = {}
    for r in a:
        per_page.setdefault((r[0], r[1]), []).append(r[4])
    # A slip has a QR code exactly when its order has an ID to encode.
    ids = {(r.batch_id, r.order_no): r.order_id for r in ex.order_headers_and_notes(lines).collect()}
    for page in pages.collect():
        kinds = per_page.pop((page.batch_id, page.page_seq))
        if page.section == "picking":
            assert kinds == ["line_table", "date_label"]
        else:
            qr = ["qr"] if ids[page.batch_id, page.order_no] is not None else []
            assert kinds[:4 + len(qr)] == ["text", "image", "text", *qr, "line_table"]
    assert not per_page


def test_export_job_prints_every_paid_order_of_the_newest_files(spark, sf001, tmp_path):
    from packline.plans import export_jobs

    out = str(tmp_path / "print")
    pages = export_jobs.export_to_print_batch(spark, sf001, out).collect()
    newest = {}
    for f in read_table(spark, sf001, "landed_files").collect():
        if f.batch_id is not None and f.path.endswith(".xlsx"):
            newest[f.source_id] = max(newest.get(f.source_id, (f.modified_at, f.path, f.batch_id)), (f.modified_at, f.path, f.batch_id))
    lines = read_table(spark, sf001, "export_lines")
    orders = {(r.batch_id, int(r.order_no)) for r in ex.paid_order_lines(lines).collect()}
    want = {(source, path, batch, no) for source, (_, path, batch) in newest.items() for b, no in orders if b == batch}
    assert {(r.source_id, r.path, r.batch_id, r.order_no) for r in pages if r.section == "slip"} == want
    assert spark.read.parquet(f"{out}/rejects").count() > 0
    assert {r.batch_id for r in spark.read.parquet(f"{out}/elements").select("batch_id").distinct().collect()} == {r.batch_id for r in pages}

