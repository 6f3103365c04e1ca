"""Registry captures, first-seen rules and the insert-if-absent write."""

import uuid

from packline.operators import registry as rg
from packline.sources.sinks import RegistryTable
from rows import at, seen, table


def capture(seq, key, text, t, tab="PAID"):
    return {"capture_seq": seq, "captured_at": at(t), "row_key": key, "row_text": text, "tab": tab, "page_no": 1}


def test_earliest_capture_wins(spark):
    rows = [
        capture(1, "K1", "ORDER1  \nHarbor Goods", 50),
        capture(2, "K1", "ORDER1\nNorth Pier Store", 10),
        capture(3, "K2", "ORDER2\nNorth Pier Store", 20, tab="UNPAID"),
        capture(4, None, "ORDER3", 5),
        capture(5, "K4", "", 5),
    ]
    got = {r.row_key: r for r in rg.first_seen_orders(table(spark, "listing_rows", rows)).collect()}
    assert set(got) == {"K1", "K4"}
    assert (got["K1"].order_number, got["K1"].store, got["K1"].first_seen_at) == ("ORDER1", "North Pier", seen(10))
    assert got["K4"].order_number == ""


def test_insert_is_safe_to_replay(spark, tmp_path):
    registry = RegistryTable(spark, str(tmp_path / f"registry-{uuid.uuid4().hex}"))
    base = table(spark, "order_registry", [{"row_key": "K1", "order_number": "O1", "first_seen_at": at(0), "store": "Harbor"}])
    registry.append(base)
    rows = table(spark, "listing_rows", [capture(1, "K1", "O1\nNorth Pier Store", 5), capture(2, "K2", "O2", 6)])
    candidates = rg.first_seen_orders(rows)
    first = registry.append(rg.new_orders(candidates, registry.read())).collect()
    assert [r.row_key for r in first] == ["K2"]
    again = registry.append(rg.new_orders(candidates, registry.read())).collect()
    assert again == []
    assert sorted((r.row_key, r.store) for r in registry.read().collect()) == [("K1", "Harbor"), ("K2", "Harbor")]


def test_listing_html_rows(spark):
    # Made-up saved page: entities, comments, line breaks, a row without key and a cut-off row.
    html = (
        "<table><thead><tr><th>Order</th></tr></thead><tbody class='rows'>"
        '<tr data-row-key="700001"><td><span>26030200000AB</span> </td><td>North Pier Store</td>'
        "<td>Ana &amp; Bo <br/> Rp&nbsp;14.000 <!-- note --></td><td></td></tr>"
        "<tr class='x'><td>no key</td><td>&lt;b&gt; &quot;q&quot; &#39;s&#39;</td></tr>"
        '<!-- <tr data-row-key="700009"><td>old row</td></tr> -->'
        '<tr data-row-key="700002"><td>cut'
    )
    pages = table(spark, "listing_pages", [{"snapshot_id": 1, "captured_at": at(0), "tab": "PAID", "page_no": 1, "html": html}])
    got = rg.extract_listing_rows(pages).orderBy("row_pos").collect()
    assert [(r.row_pos, r.row_key, r.row_text) for r in got] == [
        (1, "700001", "26030200000AB\nNorth Pier Store\nAna & Bo Rp 14.000"),
        (2, None, "no key\n<b> \"q\" 's'"),
    ]


def test_conflicts(spark):
    rows = [
        {"row_key": "K1", "order_number": "O1", "first_seen_at": at(0), "store": "Harbor"},
        {"row_key": "K1", "order_number": "O1", "first_seen_at": at(5), "store": "North Pier"},
        {"row_key": "K2", "order_number": "O1 ", "first_seen_at": at(1), "store": "Harbor"},
        {"row_key": "K3", "order_number": "O3", "first_seen_at": at(1), "store": "Harbor"},
    ]
    got = sorted(tuple(r) for r in rg.registry_conflicts(table(spark, "order_registry", rows)).collect())
    assert got == [("key", "K1", 2), ("number", "O1", 2)]


def test_row_keys_are_read_up_to_their_closing_quote(spark):
    # Made-up keys with a space and a quote in them.
    html = """<tbody><tr data-row-key="a b'c"><td>1</td></tr><tr data-row-key='d "e'><td>2</td></tr><tr data-row-key=f><td>3</td></tr></tbody>"""
    pages = spark.createDataFrame([(1, None, "PAID", 1, html)], "snapshot_id long, captured_at timestamp, tab string, page_no int, html string")
    assert [r.row_key for r in rg.extract_listing_rows(pages).orderBy("row_pos").collect()] == ["a b'c", 'd "e', "f"]
