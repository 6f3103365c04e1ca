"""Small tables built inside tests, with the landed tables' declared schemas."""

from __future__ import annotations

import datetime as dt

from packline.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``rows`` with the declared schema of table ``name``; missing columns are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def line(batch="b1", row_idx=1, order_no=1.0, status="Paid", **kw) -> dict:
    base = dict(
        batch_id=batch,
        source_file=f"exports/src1/{batch}.xlsx",
        row_idx=row_idx,
        order_no=order_no,
        order_id=f"ORD{int(order_no or 0):011d}",
        buyer_name="Ana Cruz",
        product_status=status,
        product_name="Mug",
        sku="S",
        inventory_sku="INV-1",
        qty=1.0,
        exported_at=T0,
    )
    base.update(kw)
    return base


def seen(seconds: float) -> dt.datetime:
    """``at(seconds)`` as collected from a UTC session: a naive UTC datetime."""
    return at(seconds).replace(tzinfo=None)
