"""Reports over many export batches: demand, heavy hitters, sizes, newest exports.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), which
aggregate partially on every executor and merge small states in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import text as tx
from packline.operators import exports as ex

ORDER_SIZE_PROBS = (0.5, 0.9, 0.99, 0.999)


def daily_pick_demand(lines: DataFrame) -> DataFrame:
    """Paid quantity to pick per inventory SKU and UTC day."""
    paid = ex.paid_lines(lines.filter(F.col("inventory_sku").isNotNull()))
    return paid.groupBy(tx.utc_date("exported_at").alias("day"), "inventory_sku").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty_total"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def approx_distinct_orders_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paid order IDs per UTC export day.

    Copies of a line do not change a distinct count, so no de-duplication
    shuffle is needed; the sketch aggregates map-side.
    """
    paid = lines.filter((F.col("product_status") == ex.PAID) & F.col("order_id").isNotNull())
    return paid.groupBy(tx.utc_date("exported_at").alias("day")).agg(
        F.approx_count_distinct("order_id", rsd).alias("n_orders_est")
    )


def top_inventory_skus(lines: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Inventory SKUs whose paid quantity is at least ``min_share`` of all paid quantity.

    Totals are exact (partial sums per SKU), so every SKU at or above the share
    is returned with its true quantity. The grand total is a one-row aggregate
    joined on a constant key, so its size is fixed.
    """
    paid = ex.paid_lines(lines.filter(F.col("inventory_sku").isNotNull() & F.col("qty").isNotNull()))
    per_sku = paid.groupBy("inventory_sku").agg(F.sum("qty").alias("qty_est"))
    total = per_sku.agg(F.sum("qty_est").alias("_q")).withColumn("_k", F.lit(0))
    joined = per_sku.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.select("inventory_sku", "qty_est", (F.col("qty_est") / F.col("_q")).alias("share_est")).filter(
        F.col("share_est") >= min_share
    )


def approx_order_size_quantiles(lines: DataFrame, probs=ORDER_SIZE_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of paid lines per order (rank error about n / accuracy)."""
    paid = ex.paid_lines(lines.filter(F.col("order_no").isNotNull()))
    sizes = paid.groupBy("batch_id", "order_no").agg(F.count(F.lit(1)).alias("size"))
    q = sizes.agg(F.percentile_approx("size", list(probs), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(F.arrays_zip(ps.alias("p"), F.col("_q").alias("size_q")).alias("_z")).select(
        F.inline("_z")
    ).select(F.col("p").cast("double"), F.col("size_q").cast("long"))


def source_folder(path) -> F.Column:
    """The folder part of a file path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"^(.*)/[^/]*$", 1)
