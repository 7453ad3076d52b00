"""Exact ranks over a whole table without a single-partition window.

``rank()`` over an unpartitioned window moves every row into one task. Here
the table is first reduced to distinct values with counts, cut into value
ranges at approximate quantiles, ranked inside each range in parallel, and
offset by the (few) range totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(counts: DataFrame, value_col: str, count_col: str = "n", ranges: int = 64) -> tuple[DataFrame, int]:
    """Rank of each distinct value: 1 + the number of rows with a smaller value.

    ``counts`` has one row per distinct non-null ``value_col`` with its row
    count in ``count_col``. Returns the table with a ``rank`` column and the
    total number of rows.
    """
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile(value_col, probs, 0.001))) if ranges > 1 else []
    value = F.col(value_col)
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(value > F.lit(float(c)), F.lit(1)).otherwise(F.lit(0))
    with_bucket = counts.withColumn("_range", bucket)
    totals = sorted(
        (int(r["_range"]), int(r["total"]))
        for r in with_bucket.groupBy("_range").agg(F.sum(count_col).alias("total")).collect()
    )
    offsets, running = [], 0
    for b, t in totals:
        offsets += [F.lit(b), F.lit(running)]
        running += t
    offset = F.create_map(*offsets)[F.col("_range")] if offsets else F.lit(0)
    before = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_bucket.withColumn(
        "rank",
        (offset + F.coalesce(F.sum(count_col).over(before), F.lit(0)) + F.lit(1)).cast("long"),
    ).drop("_range")
    return ranked, running
