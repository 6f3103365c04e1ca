"""Workbooks are landed once, with their rows' own positions; bad files are reported and stop nothing."""

import math

from packline.sources.tables import read_table
from packline.sources.workbooks import WorkbookIntake, decode_workbooks, file_report, intake_lines, read_order_exports
from rows import T0, seen, table
from workbook_maker import HEADERS, workbook

GOOD = {1: HEADERS, 2: [1, "A1", "Ana", None, "Paid", "Mug", "", "S1", "I1", 2], 5: [1.0, 260302000001234.0, None, " ", "Paid", None, None, None, None, None], 6: [], 7: [2, "A2", None, None, "paid", None, None, None, None, 4]}
ORDER = [9, 4, 0, 1, 2, 3, 5, 6, 7, 8]

# Made-up files: path and content, then the report row that they should give.
FILES = {
    "/in/a/Orders.xlsx": (workbook(GOOD), ("landed", 3, 6, 2, 1, 2.0)),
    "/in/b/Orders.xlsx": (workbook(GOOD, {1: ["other"]}, shared=True, stored=[2, 1]), ("landed", 3, 6, 2, 1, 2.0)),
    "/in/moved.xlsx": (workbook({n: [(r + [None] * 10)[i] for i in ORDER] for n, r in GOOD.items()}, shared=True), ("landed", 3, 6, 2, 1, 2.0)),
    "/in/none.xlsx": (workbook({1: HEADERS, 3: []}), ("landed", 0, 0, 0, 0, 0.0)),
    "/in/short.xlsx": (workbook({1: HEADERS[:8] + HEADERS[9:], 2: [1]}), ("columns", None, None, None, None, None)),
    "/in/blank.xlsx": (workbook({}), ("columns", None, None, None, None, None)),
    "/in/no sheet.xlsx": (workbook(), ("unreadable", None, None, None, None, None)),
    "/in/cut.xlsx": (workbook(GOOD)[:900], ("unreadable", None, None, None, None, None)),
    "/in/page.xlsx": (b"<html>sign in</html>", ("unreadable", None, None, None, None, None)),
    "/in/empty.xlsx": (b"", ("unreadable", None, None, None, None, None)),
    "/in/null.xlsx": (None, ("unreadable", None, None, None, None, None)),
    "/in/going.xlsx.crdownload": (workbook(GOOD), None),
    "/in/LOUD.XLSX": (workbook(GOOD), None),
}


def waiting(spark, names=FILES):
    return table(spark, "export_workbooks", [{"path": p, "modified_at": T0, "content": bytearray(FILES[p][0]) if FILES[p][0] is not None else None} for p in names])


def test_every_file_gets_its_report(spark):
    got = {r.path: tuple(r)[1:] for r in file_report(decode_workbooks(waiting(spark).repartition(3))).collect()}
    assert got == {p: want for p, (_, want) in FILES.items() if want}


def test_lines_keep_file_position_and_long_numbers(spark):
    lines = intake_lines(decode_workbooks(waiting(spark, ["/in/b/Orders.xlsx"]))).orderBy("row_idx").collect()
    assert [(r.batch_id, r.row_idx, r.order_no, r.order_id, r.buyer_note, r.qty) for r in lines] == [
        ("/in/b/Orders.xlsx", 1, 1.0, "A1", None, 2.0),
        ("/in/b/Orders.xlsx", 4, 1.0, "260302000001234", " ", None),
        ("/in/b/Orders.xlsx", 6, 2.0, "A2", None, 4.0),
    ]
    assert lines[0].exported_at == seen(0)


def test_a_second_run_lands_nothing(spark, tmp_path):
    intake = WorkbookIntake(spark, str(tmp_path / "intake"))
    first = [p for p in FILES if "Orders" in p or "cut" in p]
    assert intake_lines(intake.land(waiting(spark, first))).count() == 6
    assert intake.land(waiting(spark, first)).count() == 0
    assert {r.source_file for r in intake.land(waiting(spark)).collect()} == {p for p, (_, want) in FILES.items() if want and p not in first}
    assert {(r.source_file, r.reason) for r in intake.rejected.read().collect()} == {(p, w[0]) for p, (_, w) in FILES.items() if w and w[0] != "landed"}
    assert file_report(intake.landed.read()).count() == sum(want is not None for _, want in FILES.values())


def test_folders_of_workbooks_are_read(spark, tmp_path):
    for name in ("x", "y"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "Orders 1.xlsx").write_bytes(FILES["/in/a/Orders.xlsx"][0])
    lines = read_order_exports(spark, str(tmp_path))
    assert lines.count() == 6 and lines.select("batch_id").distinct().count() == 2


def test_export_lines_survive_a_workbook(spark, sf001):
    """Lines written to a workbook and read back are the same lines."""
    columns = ["order_no", "order_id", "buyer_name", "buyer_note", "product_status", "product_name", "product_variation", "sku", "inventory_sku", "qty"]
    rows = read_table(spark, sf001, "export_lines").dropDuplicates(["batch_id", "row_idx"]).where("row_idx <= 40").collect()
    batches = {}
    for r in rows:
        batches.setdefault(f"{r.batch_id}.xlsx", {1: HEADERS})[r.row_idx + 1] = [r[c] for c in columns]
    files = [{"path": p, "modified_at": T0, "content": bytearray(workbook(dict(sorted(b.items())), shared=len(b) % 2 == 0))} for p, b in batches.items()]
    landed = intake_lines(decode_workbooks(table(spark, "export_workbooks", files)))
    clean = lambda r: tuple(None if v == "" or isinstance(v, float) and math.isnan(v) else v for v in r)
    got = {(r.batch_id, r.row_idx): clean(r[c] for c in columns) for r in landed.collect()}
    assert got == {(f"{r.batch_id}.xlsx", r.row_idx): clean(r[c] for c in columns) for r in rows}
