"""Ranks within groups that may be far too large for one task.

``row_number()`` over a window partitioned by a group key sends each whole
group to one task. :func:`rank_by_key_then_position` ranks rows ordered by a
key column (nulls last) and then by a unique integer position, without ever
holding a whole group:

* rows before this one with a smaller key, or with the same key in an earlier
  position bucket: a running sum over the counts per (key, bucket) of the group,
  a bucket being ``bucket_rows`` consecutive positions;
* its row number inside its (group, key, bucket), a window over at most
  ``bucket_rows`` rows.

Both are deterministic, so a task that is retried computes the same rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 16


def rank_by_key_then_position(
    df: DataFrame, by: list[str], key: str, position: str, name: str, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Adds ``name``: 1-based rank within ``by`` by ``key`` ascending (nulls last), then ``position``.

    ``key`` is a string column, compared in code-point order. ``position`` must
    be a non-null integer, unique within a group. The work per task is bounded
    by the number of distinct keys and buckets of a group, one small row for each pair
    that occurs, and by ``bucket_rows``.
    """
    # Nulls sort last and still join: the key travels as (is null, value).
    bucketed = df.withColumn("_k", F.struct(F.col(key).isNull().alias("n"), F.coalesce(F.col(key), F.lit("")).alias("v")))
    bucketed = bucketed.withColumn("_bucket", F.floor(F.col(position) / F.lit(bucket_rows)).cast("long"))

    # One running sum covers keys and buckets, so the counts are shuffled to their group once.
    before = Window.partitionBy(*by).orderBy("_k", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy(*by, "_k", "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        *by, "_k", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )

    in_bucket = Window.partitionBy(*by, "_k", "_bucket").orderBy(position)
    local = bucketed.withColumn("_rn", F.row_number().over(in_bucket))
    ranked = local.join(offsets, [*by, "_k", "_bucket"])
    return ranked.withColumn(name, (F.col("_before") + F.col("_rn")).cast("int")).drop("_k", "_bucket", "_rn", "_before")
