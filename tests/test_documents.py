"""Layout operators on hand-made pages: anchors across pages, tokens, repeats, rejects."""

import datetime as dt
import json


from packline.operators import documents as dc
from rows import table


def block(text=None, image=False, box=(10.0, 20.0, 60.0, 28.0)):
    if image:
        return {"number": 0, "type": 1, "bbox": list(box), "image": "aGVsbG8="}
    return {"number": 0, "type": 0, "bbox": list(box), "lines": [{"spans": [{"size": 8.0, "text": text, "bbox": list(box)}]}]}


def page(doc_id, page_no, blocks, width=298.0, height=420.0):
    return {"doc_id": doc_id, "page_no": page_no, "layout_json": json.dumps({"width": width, "height": height, "blocks": blocks})}


def layouts(spark, pages):
    return table(spark, "layout_pages", pages)


def test_anchor_needs_an_image_right_before(spark):
    pages = [page(1, 0, [block("a"), block(image=True), block(image=True), block("b"), block("c")])]
    got = dc.anchor_blocks(dc.read_layout_blocks(layouts(spark, pages))).collect()
    assert [(r.block_no, r.text, r.crosses_page) for r in got] == [(3, "b", False)]


def test_anchor_across_a_page_break_and_a_rejected_page(spark):
    pages = [
        page(1, 0, [block("x"), block(image=True)]),
        # A page whose JSON is cut off, made up for the test.
        {"doc_id": 1, "page_no": 1, "layout_json": '{"width": 298, "blocks": [ {"number"'},
        page(1, 2, [block("2603ABC (COD)"), block("tail")]),
        page(2, 0, [block("first")]),
    ]
    got = dc.anchor_tokens(dc.anchor_blocks(dc.read_layout_blocks(layouts(spark, pages)))).collect()
    assert [(r.doc_id, r.page_no, r.block_no, r.crosses_page, r.token) for r in got] == [(1, 2, 0, True, "2603ABC")]
    rejects = dc.layout_rejects(layouts(spark, pages)).collect()
    assert [(r.doc_id, r.page_no) for r in rejects] == [(1, 1)]


def test_substring_repeats_and_exact_repeats(spark):
    pages = [page(7, 0, [block(image=True), block("123"), block(image=True), block("1234")])]
    rows = dc.layout_block_rows(layouts(spark, pages))
    anchors = dc.anchor_tokens(dc.anchor_blocks(rows.select(*dc.BLOCK_COLUMNS)))
    sub = {r.token: (r.occurrences, r.repeated) for r in dc.flag_repeated_orders(anchors, dc.span_texts(rows)).collect()}
    assert sub == {"123": (2, True), "1234": (1, False)}
    exact = {r.token: r.repeated for r in dc.flag_repeated_orders(anchors, dc.span_texts(rows), match="exact").collect()}
    assert exact == {"123": False, "1234": False}


def test_hash_text_gives_no_token_and_no_overlay(spark):
    pages = [page(3, 0, [block(image=True), block("#123"), block(image=True), block("A1 A1")])]
    over = dc.document_overlays(layouts(spark, pages)).orderBy("block_no", "kind").collect()
    assert [(r.block_no, r.kind, r.payload) for r in over] == [(3, "icon", None), (3, "qr", "A1")]


def test_boxes_are_fitted_to_a6(spark):
    pages = [page(4, 0, [block("t", box=(0.0, 0.0, 612.0, 792.0))], width=612.0, height=792.0)]
    r = dc.scale_boxes(dc.read_layout_blocks(layouts(spark, pages))).first()
    s = min(298 / 612, 420 / 792)
    assert abs(r.sx0 - (298 - 612 * s) / 2) < 1e-9 and abs(r.sy1 - ((420 - 792 * s) / 2 + 792 * s)) < 1e-9


def test_detection_reads_page_zero_only(spark):
    rows = [
        {"doc_id": 1, "page_no": 0, "text": "Picking List Print Date Operator Total Product"},
        {"doc_id": 1, "page_no": 1, "text": "more"},
        {"doc_id": 2, "page_no": 1, "text": "Picking List Print Date Operator Total Product"},
        {"doc_id": 3, "page_no": 0, "text": "picking list print date operator total product"},
        {"doc_id": 4, "page_no": 0, "text": "Picking List Print Date Operator"},
    ]
    got = dc.detect_documents(table(spark, "doc_pages", rows)).collect()
    assert [(r.doc_id, r.n_pages) for r in got] == [(1, 2)]


def test_document_text_in_page_order(spark):
    rows = [{"doc_id": 1, "page_no": 1, "text": "b"}, {"doc_id": 1, "page_no": 0, "text": "a"}, {"doc_id": 1, "page_no": 0, "text": "a"}]
    r = dc.document_stats(table(spark, "doc_pages", rows)).first()
    assert (r.n_pages, r.full_text, r.chars) == (2, "ab", 2)


def test_anchor_across_page_runs(spark, monkeypatch):
    monkeypatch.setattr(dc, "PAGE_CHUNK", 2)
    pages = [
        page(5, 0, [block("a")]),
        page(5, 1, [block(image=True)]),
        page(5, 3, [block("ORD1")]),
        page(5, 4, [block(image=True)]),
        page(5, 9, [block("ORD2"), block(image=True)]),
        page(5, 10, [block("ORD3")]),
    ]
    blocks = dc.read_layout_blocks(layouts(spark, pages))
    got = dc.anchor_blocks(blocks).orderBy("page_no").collect()
    assert [(r.page_no, r.text, r.crosses_page) for r in got] == [(3, "ORD1", True), (9, "ORD2", True), (10, "ORD3", True)]


def test_text_after_a_layout_rejects_the_page(spark):
    good = '{"width": 298.0, "height": 420.0, "blocks": [{"number": 0, "type": 1, "image": "aGk="}]}'
    # Deliberately damaged copies, made up for the test.
    pages = spark.createDataFrame([(1, 0, good), (1, 1, good + " rest"), (1, 2, good[:-5]), (1, 3, None), (1, 4, f"{good},{good}"), (1, 0, good)], "doc_id long, page_no int, layout_json string")
    assert [tuple(r)[:4] for r in dc.read_layout_blocks(pages).collect()] == [(1, 0, 0, True)]
    assert sorted(r.page_no for r in dc.layout_rejects(pages).collect()) == [1, 2, 3, 4]
    plan = dc.read_layout_blocks(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_image_keys_and_whole_layouts(spark):
    """Made-up pages: an image key without a value, and texts that look like JSON or follow a layout."""
    empty_image = {"number": 0, "bbox": [], "image": None}
    good = [page(1, 0, [empty_image, block('"image": null } ]'), block(image=True)])]
    assert [(r.is_image, r.text) for r in dc.read_layout_blocks(layouts(spark, good)).orderBy("block_no").collect()] == [(True, None), (False, '"image": null } ]'), (True, None)]
    tails = ["", " \n", "] junk", "}", ", 1", " {}", ',"whole":false']
    pages = [page(2, n, [block("x")]) for n in range(len(tails))]
    for p, tail in zip(pages, tails):
        p["layout_json"] += tail
    assert {r.page_no for r in dc.read_layout_blocks(layouts(spark, pages)).collect()} == {0, 1}
    assert {r.page_no for r in dc.layout_rejects(layouts(spark, pages)).collect()} == {2, 3, 4, 5, 6}
