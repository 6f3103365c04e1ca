"""Printed table cells lie where the tables' rows lie, and hold what a reader sees."""

from collections import defaultdict

from packline.operators import exports as ex
from packline.operators import printing as pr
from packline.sources.tables import read_table
from rows import line, table


def test_cells_of_a_small_batch(spark):
    long = "A very long product title that wraps over several printed lines // and more"
    lines = [
        line(row_idx=1, order_no=1.0, product_name=long, product_variation="Size:L,Colour:Red", sku="S2", inventory_sku="I2", qty=2.0),
        line(row_idx=2, order_no=1.0, product_name=None, product_variation=None, sku="S1", inventory_sku="I1", qty=None),
        line(row_idx=3, order_no=2.0, product_name="Mug", product_variation="", sku="S1", inventory_sku="I1", qty=1.5),
    ]
    cells = {(r.page_seq, r.slot, r.cell): (r.text, r.x, r.y, r.visible) for r in pr.printed_table_cells(table(spark, "export_lines", lines)).collect()}
    assert len(cells) == 3 * 3 + 2 * 3 + 3 * 3
    assert cells[1, 0, "qty"] == ("Qty", 275.0, 12.0, True) and cells[2, 0, "title"] == ("Product Name", 5.0, 282.0, True)
    assert cells[1, 1, "title"] == ("Mug", 5.0, 30.0, True) and cells[1, 1, "qty"] == ("1", 280.0, 30.0, True)
    assert cells[1, 2, "title"] == ("A very long product title that\nwraps over several printed lines", 5.0, 45.0, True)
    assert cells[1, 2, "variation"] == ("L\nRed\nS2", 150.0, 45.0, True)
    # Order 1 has the smallest row of the two whose smallest SKU is S1, so its slip comes first.
    assert cells[2, 1, "variation"] == ("L\nRed\nS2", 150.0, 300.0, True)
    assert cells[2, 2, "title"] == ("", 5.0, 335.0, True) and cells[2, 2, "qty"] == ("", 280.0, 335.0, True)


def test_every_page_can_be_drawn(spark, sf001):
    lines = read_table(spark, sf001, "export_lines")
    pages = {(r.batch_id, r.page_seq): r for r in pr.print_batch_pages(lines).collect()}
    found = defaultdict(dict)
    for r in pr.printed_table_cells(lines).collect():
        assert (r.slot, r.cell) not in found[r.batch_id, r.page_seq]
        found[r.batch_id, r.page_seq][r.slot, r.cell] = r
        assert r.visible == (r.y <= 420)
    assert found.keys() == pages.keys()
    assert all(len(cells) == 3 * (pages[key].rows_on_page + 1) for key, cells in found.items())
    starts = {(r.batch_id, r.order_no, r.line_seq): r.start for r in ex.packing_slip_lines(lines).collect()}
    for key, page in pages.items():
        if page.section == "slip":
            assert all(r.y == 270 + 5 * starts[key[0], page.order_no, slot] for (slot, _), r in found[key].items() if slot)


def test_long_slips_run_on(spark, sf001):
    """Against a fill of each order by hand, in print order."""
    lines = read_table(spark, sf001, "export_lines")
    slips = {(r.batch_id, r.order_no): r for r in ex.packing_slips(lines).collect()}
    orders = defaultdict(list)
    for r in sorted(ex.packing_slip_lines(lines).collect(), key=lambda r: r.line_seq):
        orders[r.batch_id, r.order_no].append(r)
    page = defaultdict(int)
    for r in pr.print_batch_pages(lines).where("section = 'picking'").collect():
        page[r.batch_id] = max(page[r.batch_id], r.page_seq)
    want = set()
    for key in sorted(orders, key=lambda k: (k[0], slips[k].slip_seq)):
        slip_page, start = 1, 6
        for r in orders[key]:
            if slip_page == 1 and start + r.height - 3 > (26 if slips[key].note is not None else 30) or slip_page > 1 and start >= 80:
                slip_page, start = slip_page + 1, 6
            want.add((r.batch_id, r.row_idx, r.order_no, r.line_seq, r.height, page[r.batch_id] + slip_page, slip_page, start))
            start += r.height
        page[key[0]] += slip_page
    assert {tuple(r) for r in pr.continued_packing_slips(lines).collect()} == want
    assert max(w[6] for w in want) > 1


def test_lines_are_read_once_for_the_slip_texts(spark, tmp_path):
    table(spark, "export_lines", [line(row_idx=i, order_no=float(i % 3), inventory_sku=f"I{i}") for i in range(9)]).write.parquet(str(tmp_path / "export_lines.parquet"))
    cells = pr.printed_table_cells(read_table(spark, str(tmp_path), "export_lines"))
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("shipping_address") == 1
    assert cells.count() == 3 * (1 + 9) + 3 * (3 + 9)


def test_picking_texts_are_not_shuffled_for_copies_or_ranks(spark, monkeypatch):
    one = line(row_idx=1, product_name=None, product_variation=None, sku=None, inventory_sku="I1", qty=2.0)
    rows = [one, one, line(row_idx=2, inventory_sku="I1", sku="S2", qty=None), line(row_idx=3, inventory_sku="I1", product_name="Cup", product_variation="Size:L", sku="S1", qty=3.0)]
    rows += [line(row_idx=4, inventory_sku="I2", product_name=None, sku=None, qty=None), line(row_idx=5, inventory_sku=None), line(row_idx=6, status=None)]
    lines = table(spark, "export_lines", rows)
    picks = ex.picking_list(lines)
    assert {tuple(r) for r in picks.collect()} == {("b1", "I1", 5.0, "Mug", "", "S2", 1), ("b1", "I2", 0.0, None, "", None, 2)}
    assert "first(product_name" not in picks._jdf.queryExecution().optimizedPlan().toString()

    plans = {}
    keep = pr.kept
    monkeypatch.setattr(pr, "kept", lambda df, name: plans.update({name: df._jdf.queryExecution().optimizedPlan().toString()}) or keep(df, name))
    assert pr.printed_table_cells(lines).where("slot > 0").count() == 3 * (2 + 5)
    assert "Window" not in plans["picking-list"]
    assert plans["picking-heights"].index("Window") < plans["picking-heights"].index("product_name")


def test_slip_pages_follow_the_picking_pages_if_there_are_any(spark):
    lines = [line(batch=b, row_idx=i, order_no=float(i // 10), sku=None, inventory_sku=sku) for b, sku in (("b1", "I1"), ("b2", None)) for i in range(20)]
    pages = {(r.batch_id, r.row_idx): r.page_seq for r in pr.continued_packing_slips(table(spark, "export_lines", lines + lines[:5])).collect()}
    assert len(pages) == 40
    assert [pages["b2", i] for i in (0, 9, 10, 19)] == [1, 2, 3, 4]
    assert [pages["b1", i] for i in (0, 9, 10, 19)] == [2, 3, 4, 5]
