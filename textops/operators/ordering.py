"""Distributed ranking by a uniform hash.

A window partitioned by a binary label (or by nothing) sorts every row in one
or two tasks.  Ranking by a uniform 32-bit hash avoids that: rows go to
``2**bits`` hash-range buckets within their group, each bucket is ranked
in its own task, and a small table of bucket sizes (groups x buckets rows)
turns local ranks into group-wide ranks.  That table's size is bounded by the
bucket count times the number of groups, never by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_hash(df: DataFrame, group_cols: Sequence[str], hash_col: str,
                 id_col: str, bits: int = 12, rank_col: str = "rank",
                 size_col: str = "group_size") -> DataFrame:
    """Add the 1-based rank of each row by (hash, id) within its group,
    and the group's row count.

    With the default 4,096 buckets a group of ten billion rows puts about
    2.5 million rows in each window task, while the bucket table stays at
    4,096 rows per group.

    ``hash_col`` must hold non-negative integers below 2**32, spread evenly
    (as ``seeded_hash`` produces); ``(group, hash, id)`` must be unique.
    """
    group_cols = list(group_cols)
    shift = 32 - bits
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(hash_col), shift).cast("int"))
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offset_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    total_window = Window.partitionBy(*group_cols)
    offsets = (sizes
               .withColumn("_offset", F.sum("_n").over(
                   offset_window.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn(size_col, F.sum("_n").over(total_window))
               .select(*group_cols, "_bucket",
                       F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"),
                       size_col))
    # The offsets table has groups x 2**bits rows at most.  It is not forced
    # into a broadcast: adaptive execution broadcasts it once its measured
    # size is under the join threshold and shuffles it otherwise.
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(hash_col, id_col)
    return (bucketed
            .join(offsets, on=[*group_cols, "_bucket"], how="inner")
            .withColumn(rank_col, (F.row_number().over(local) + F.col("_offset")).cast("bigint"))
            .drop("_bucket", "_offset"))
