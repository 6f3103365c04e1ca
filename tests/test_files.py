"""Per-page files land as the page tables: written from the landed tables, read back equal."""

import os

from pyspark.sql import functions as F

from packline.operators import documents as dc
from packline.operators import registry as rg
from packline.sources.files import read_layout_files, read_listing_page_files
from packline.sources.tables import read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_layout_files_round_trip(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "layout_pages").dropDuplicates(["doc_id", "page_no"]).filter(F.col("layout_json").isNotNull())
    rows = pages.collect()
    for r in rows:
        _write(str(tmp_path / f"doc_id={r.doc_id}" / f"page_no={r.page_no}" / "layout.json"), r.layout_json)
    landed = read_layout_files(spark, str(tmp_path))
    assert sorted(map(tuple, landed.collect())) == sorted((r.doc_id, r.page_no, r.layout_json) for r in rows)
    from_files = sorted(map(tuple, dc.document_overlays(landed).collect()), key=repr)
    from_table = sorted(map(tuple, dc.document_overlays(pages).collect()), key=repr)
    assert from_files == from_table


def test_listing_files_round_trip(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "listing_pages").filter(F.col("html").isNotNull())
    rows = pages.collect()
    for r in rows:
        _write(str(tmp_path / f"tab={r.tab}" / f"snapshot_id={r.snapshot_id}" / f"page_no={r.page_no}" / "page.html"), r.html)
    landed = read_listing_page_files(spark, str(tmp_path))
    assert landed.count() == len(rows)
    key = ["snapshot_id", "row_pos", "row_key", "row_text", "tab"]
    from_files = sorted(map(tuple, rg.extract_listing_rows(landed).select(*key).collect()), key=repr)
    from_table = sorted(map(tuple, rg.extract_listing_rows(pages).select(*key).collect()), key=repr)
    assert from_files == from_table


def test_documents_annotated_from_streamed_layout_files(spark, sf001, tmp_path):
    from packline.sources.files import stream_layout_files
    from packline.streaming import jobs

    texts = read_table(spark, sf001, "doc_pages")
    texts_dir = str(tmp_path / "texts")
    texts.write.parquet(texts_dir)
    pages = read_table(spark, sf001, "layout_pages").dropDuplicates(["doc_id", "page_no"]).filter(F.col("layout_json").isNotNull())
    layout_dir = tmp_path / "layout"
    for r in pages.collect():
        _write(str(layout_dir / f"doc_id={r.doc_id}" / f"page_no={r.page_no}" / "layout.json"), r.layout_json)
    out, rejects, landed, ck = (str(tmp_path / n) for n in ("out", "rejects", "landed", "ck"))
    arriving = spark.readStream.schema(texts.schema).parquet(texts_dir)
    q = jobs.watch_documents_stream(stream_layout_files(spark, str(layout_dir)), arriving, out, rejects, landed, ck, {"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    got = jobs.document_marks(spark, out)
    detected = dc.detected_doc_ids(dc.distinct_pages(texts))
    expected = dc.document_overlays(pages, detected)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_documents_whose_pages_arrive_in_parts_get_all_marks(spark, sf001, tmp_path):
    from packline.streaming import jobs

    tables = {name: read_table(spark, sf001, name) for name in ("layout_pages", "doc_pages")}
    out, rejects, landed, ck = (str(tmp_path / n) for n in ("out", "rejects", "landed", "ck"))
    for first_pages, other_pages in (("layout_pages", "doc_pages"), ("doc_pages", "layout_pages")):
        tables[first_pages].filter("page_no = 0").write.mode("append").parquet(str(tmp_path / first_pages))
        tables[other_pages].filter("page_no > 0").write.mode("append").parquet(str(tmp_path / other_pages))
        streams = [spark.readStream.schema(tables[n].schema).parquet(str(tmp_path / n)) for n in ("layout_pages", "doc_pages")]
        q = jobs.watch_documents_stream(*streams, out, rejects, landed, ck, {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    expected = dc.document_overlays(tables["layout_pages"], dc.detected_doc_ids(tables["doc_pages"]))
    assert sorted(map(tuple, jobs.document_marks(spark, out).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
