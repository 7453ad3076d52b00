"""Running totals inside groups of any size, without a group-wide task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import Stored

BLOCK_ROWS = 100_000


def running_totals(
    df: DataFrame, group: str, key: str, amounts: dict[str, str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add, per entry ``name: column`` of ``amounts``, what earlier rows of the group sum to.

    Rows of a group are ordered by a hash of ``key``, then ``key``. A group is
    cut into blocks of about ``block_rows`` rows along that order, so that a
    group with a third of all rows is spread over many tasks; only one total
    per block is summed across blocks. Counts and totals are stored first, so
    that Spark knows their size and joins them without moving the large side if
    it can. ``df`` is read three times: pass a stored table.
    """
    stored = Stored(df.sparkSession, "ranks")
    place = F.shiftrightunsigned(F.xxhash64(key), 32)
    blocks = df.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / F.lit(block_rows)).alias("_blocks"))
    cut = df.join(stored.write(blocks), F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        "_block", F.shiftright(place * F.col("_blocks"), 32)
    )
    sums = {f"_{name}": F.sum(column) for name, column in amounts.items()}
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy("_group", "_block")
        .agg(*[total.alias(name) for name, total in sums.items()])
        .select("_group", "_block", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in sums])
        .withColumnsRenamed({"_group": "_of", "_block": "_at"})
    )
    inside = Window.partitionBy("_group", "_block").orderBy(place, key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumns({name: F.coalesce(F.sum(column).over(inside), F.lit(0)) for name, column in amounts.items()})
        .join(stored.write(offsets), F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_at")))
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in amounts})
        .drop("_group", "_of", "_block", "_at", "_blocks", *sums)
    )
