"""The publishing job writes each table whole, and the same again when it is run again."""

from packline.operators import documents as dc
from packline.operators import printing as pr
from packline.plans import output_jobs
from packline.sources.sinks import write_and_read
from packline.sources.tables import read_table
from packline.sources.versions import VersionedTable


def test_published_tables_add_up(spark, sf001, tmp_path):
    out = str(tmp_path / "published")
    summary = output_jobs.write_fulfilment_outputs(spark, sf001, out).collect()
    totals = {}
    for r in summary:
        totals[r.table] = totals.get(r.table, 0) + r.rows
    lines = read_table(spark, sf001, "export_lines")
    layouts = read_table(spark, sf001, "layout_pages")
    assert totals["picking_page_plan"] == pr.picking_page_plan(lines).count()
    assert totals["print_batch_pages"] == pr.print_batch_pages(lines).count()
    assert totals["document_overlays"] == dc.document_overlays(layouts).count()
    batches = {r.batch_id for r in lines.select("batch_id").distinct().collect()}
    assert {r.partition for r in summary if r.table == "print_batch_pages"} <= batches
    assert totals["order_registry"] >= read_table(spark, sf001, "order_registry").count()
    again = output_jobs.write_fulfilment_outputs(spark, sf001, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, summary))


def test_a_run_returns_only_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "rejects")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "batch_id string, row_idx long")
    assert write_and_read(spark, rows, path, "rejects", ["batch_id"]).count() == 2
    assert [tuple(r) for r in write_and_read(spark, rows.filter("batch_id = 'b'"), path, "rejects", ["batch_id"]).collect()] == [("b", 2)]
    assert spark.read.parquet(path).count() == 3


def test_many_small_batches_share_folders_and_are_replaced_one_by_one(spark, tmp_path):
    path = str(tmp_path / "pages")
    rows = spark.range(300).selectExpr("concat('b', id) AS batch_id", "1 AS page_seq")
    assert output_jobs.replace_batches(spark, rows, path, rows.select("batch_id")).count() == 300
    assert len(list((tmp_path / "pages").glob("table_change=*/*=*"))) <= output_jobs.BATCH_GROUPS
    one = spark.createDataFrame([("b7", 2)], "batch_id string, page_seq int")
    output_jobs.replace_batches(spark, one, path, spark.createDataFrame([("b7",), ("b8",)], "batch_id string"))
    schema = "batch_id string, page_seq int, batch_group int"
    now = {r.batch_id: r.page_seq for r in VersionedTable(spark, path, spark.createDataFrame([], schema).schema, ("batch_group",)).read().collect()}
    assert now == {f"b{i}": 1 for i in range(300) if i != 8} | {"b7": 2}
