"""Jobs about position bias: click curves, propensities and IPS weights."""

from __future__ import annotations

import math
import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...operators import exploit as X
from ...operators.signals import ITEM_CTR_PRIOR
from ...functions import flag, safe_ratio, smoothed_rate
from ...sources.outputs import output_folder, read_table, write_table
from ..common import impressions, listings, train_rows


def propensity_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Training-day explore propensities for small, middling and large markets."""
    return X.propensity_by_market(train_rows(impressions(spark, folder, "position_bias")), listings(spark, folder))


__all__ = [
    "propensity_by_market",
    "cascade_click_check",
]


def cascade_click_check(spark: SparkSession, folder: str) -> DataFrame:
    """Explore click rate per position, overall and on pages with no click above.

    Under independent examination the two rates match; under a cascade model
    (users stop after a click) the rate with no click above is higher.
    Rows with unknown ``clicked`` are left out of the rates; a row counts as
    "no click above" when no row at a smaller position of its page was clicked.
    """
    log = impressions(spark, folder, "position_bias")
    rows = log.filter(F.col("is_explore"))
    above = Window.partitionBy("search_id").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    clicked_above = F.coalesce(F.max(flag("clicked")).over(above), F.lit(0)) == 1
    known = F.col("clicked").isNotNull()
    return (
        rows.withColumn("_above", clicked_above)
        .groupBy("position")
        .agg(
            F.count(F.when(known, F.lit(1))).alias("rows"),
            F.avg(F.col("clicked").cast("double")).alias("ctr"),
            F.count(F.when(known & ~F.col("_above"), F.lit(1))).alias("rows_no_click_above"),
            F.avg(F.when(~F.col("_above"), F.col("clicked").cast("double"))).alias("ctr_no_click_above"),
        )
        .withColumn("lift", safe_ratio(F.col("ctr_no_click_above"), F.col("ctr")))
        .orderBy("position")
    )
