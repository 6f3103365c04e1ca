"""Publishing job: the fulfilment tables written as Parquet.

Print batches and picking-page plans are partitioned by groups of batches, because a
folder per batch costs more time than its few rows. Each write replaces the rows of its
batches in one step, and leaves the others in place. A batch that has nothing to print
any more loses its rows. Document overlays replace their whole table. New orders are
appended to the order registry. The three do not depend on each other, so they are
submitted as concurrent Spark jobs from driver threads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.operators import documents as dc
from packline.operators import printing as pr
from packline.plans.registry_jobs import refresh_order_registry
from packline.session import work_path
from packline.sources.sinks import write_and_read
from packline.sources.tables import read_table
from packline.sources.versions import VersionedTable


BATCH_GROUPS = 64


def replace_batches(spark: SparkSession, df: DataFrame, path: str, batches: DataFrame) -> DataFrame:
    """Make ``df`` the rows of ``batches`` in the table under ``path``, partitioned by ``batch_group``; return the rows written."""
    df = df.withColumn("batch_group", F.pmod(F.xxhash64("batch_id"), F.lit(BATCH_GROUPS)).cast("int"))
    return VersionedTable(spark, path, df.schema, ("batch_group",)).replace(df, batches).drop("batch_group")


def write_fulfilment_outputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write print batches, page plans, overlays and new registry rows; return the rows of each table by batch, document or store."""
    base = (out or work_path(spark, "fulfilment_outputs")).rstrip("/")
    lines = read_table(spark, root, "export_lines")
    layouts = read_table(spark, root, "layout_pages")

    batches = lines.select("batch_id").distinct()

    def export_tables():
        plan = replace_batches(spark, pr.picking_page_plan(lines), f"{base}/picking_page_plan", batches)
        return plan, replace_batches(spark, pr.print_batch_pages(lines, plan), f"{base}/print_batch_pages", batches)

    with ThreadPoolExecutor(max_workers=3) as pool:
        exports = pool.submit(export_tables)
        overlays = pool.submit(write_and_read, spark, dc.document_overlays(layouts), f"{base}/document_overlays", "document_overlays", [])
        registry = pool.submit(refresh_order_registry, spark, root, f"{base}/order_registry")
        plan, pages = exports.result()
    written = [
        ("print_batch_pages", "batch_id", pages),
        ("picking_page_plan", "batch_id", plan),
        ("document_overlays", "doc_id", overlays.result()),
        ("order_registry", "store", registry.result()),
    ]
    summaries = [
        df.groupBy(F.col(key).cast("string").alias("partition")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "partition", "rows"
        )
        for name, key, df in written
    ]
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


# The queries of this module, by name.
QUERIES = ("write_fulfilment_outputs",)
