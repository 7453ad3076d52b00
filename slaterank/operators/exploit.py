"""Position bias from ranked traffic, for logs with few or no shuffled pages.

On ranked pages good listings stand on top, so click rates mix position and
appeal. Two estimates tell them apart: a click model that fits both, and a
comparison of listings that were shown at neighbouring positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import flag
from .propensity import PropensityCurve

ROUNDS = 50
# Rounds between two written states; in between, attractiveness follows from the last state and the thetas since.
ROUNDS_PER_STATE = 10


def exploit_cells(log: DataFrame) -> DataFrame:
    """``item_id, position, n, clicks`` of ranked rows whose outcome is known."""
    rows = log.where(~F.col("is_explore") & F.col("clicked").isNotNull())
    return rows.groupBy("item_id", "position").agg(F.count("*").alias("n"), F.sum(flag("clicked")).cast("long").alias("clicks"))


def _round(at: np.ndarray, n: np.ndarray, clicks: np.ndarray, theta: np.ndarray, gamma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each cell that were examined, and those that appealed: all clicked ones, and others by their probability."""
    seen, others = theta[at], n - clicks
    per_row = np.divide(others, 1 - seen * gamma, out=np.zeros(len(at)), where=others > 0)
    return clicks + per_row * seen * (1 - gamma), clicks + per_row * gamma * (1 - seen)


def _cells(listings: pa.RecordBatch, steps: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """``at, n, clicks`` of all cells, each one's listing, and the listings' attractiveness after one round per row of ``steps``."""
    lists = [listings.column(name) for name in ("at", "n", "clicks")]
    cells = [column.flatten().to_numpy() for column in lists]
    owner = np.repeat(np.arange(len(listings)), lists[0].value_lengths().to_numpy())
    gamma, rows = (listings.column(name).to_numpy() for name in ("gamma", "rows"))
    for theta in steps:
        gamma = np.bincount(owner, _round(*cells, theta, gamma[owner])[1], len(listings)) / rows
    return cells, owner, gamma


def _updated(state: DataFrame, steps: list[list[float]]) -> DataFrame:
    """``state`` after one more round for each list of the positions' examination in ``steps``."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gamma = _cells(batch, np.array(steps))[2]
            yield batch.set_column(batch.schema.get_field_index("gamma"), "gamma", pa.array(gamma))

    return state.mapInArrow(update, state.schema)


def _examined(state: DataFrame, steps: list[list[float]], theta: list[float]) -> dict[int, float]:
    """Examined rows per position, given ``theta`` and the listings' attractiveness after ``steps``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(theta))
        for batch in batches:
            cells, owner, gamma = _cells(batch, np.array(steps))
            total += np.bincount(cells[0], _round(*cells, np.array(theta), gamma[owner])[0], len(theta))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(theta)), pa.int32()), pa.array(total)], ["at", "examined"])

    return dict(state.mapInArrow(add, "at int, examined double").groupBy("at").agg(F.sum("examined")).collect())


def fit_click_model(
    log: DataFrame, store: Callable[[DataFrame], DataFrame], rounds: int = ROUNDS, every: int = ROUNDS_PER_STATE
) -> tuple[list[tuple[int, float, int]], DataFrame]:
    """Fit ``P(click) = theta(position) * gamma(item)`` by expectation maximisation.

    Returns ``(position, theta, rows)`` per position, and a table ``item_id,
    attractiveness``. A listing's cells, one per position, stay together in one
    row, so rounds need no shuffle of listings, and many listings are computed
    at once as arrays; only one sum per position reaches the driver. ``store``
    writes a table and reads it back; every ``every`` rounds it cuts the
    lineage, so that a lost executor costs a few.
    """
    cells = store(exploit_cells(log))
    sizes = {r["position"]: r["rows"] for r in cells.groupBy("position").agg(F.sum("n").alias("rows")).collect()}
    positions = sorted(sizes)
    at = F.array_position(F.array(*map(F.lit, positions)), F.col("position")).cast("int") - 1 if positions else F.lit(0)
    state = store(
        cells.groupBy("item_id")
        .agg(F.collect_list(F.struct(at.alias("at"), "n", "clicks")).alias("cells"), F.sum("n").alias("rows"))
        .select("item_id", "cells.at", "cells.n", "cells.clicks", "rows", F.lit(0.5).alias("gamma"))
    )
    theta, since = [0.5] * len(positions), []
    for _ in range(rounds if positions else 0):
        if len(since) == every:
            state, since = store(_updated(state, since)), []
        found = _examined(state, since, theta)
        since = [*since, theta]
        theta = [found[i] / sizes[p] for i, p in enumerate(positions)]
    appeal = _updated(state, since).select("item_id", F.col("gamma").alias("attractiveness"))
    return list(zip(positions, theta, [sizes[p] for p in positions])), appeal


def swap_steps(log: DataFrame) -> DataFrame:
    """How examination changes from each position to the next, by listings shown at both on ranked pages.

    Returns ``position, shared_listings, gained, lost``: clicks at the position and at the one
    before, each weighed by the other's share of the listing's rows. A listing's
    appeal is the same on both sides, so the ratio leaves that of the positions.
    """
    order = Window.partitionBy("item_id").orderBy("position")
    before = F.lag(F.struct("position", "n", "clicks")).over(order)
    pairs = exploit_cells(log).withColumn("before", before).where("before.position = position - 1")
    both = F.col("n") + F.col("before.n")
    return pairs.groupBy("position").agg(
        F.count("*").alias("shared_listings"),
        F.sum(F.col("clicks") * F.col("before.n") / both).alias("gained"),
        F.sum(F.col("before.clicks") * F.col("n") / both).alias("lost"),
    )


def swap_curve(spark: SparkSession, log: DataFrame, explore: PropensityCurve | None = None) -> DataFrame:
    """Propensity per position of ranked traffic from a chain of neighbouring positions.

    The chain starts with 1 at position 1 and ends before the first position
    that shares no listing, or no click, with the one above it.
    ``explore_propensity`` comes from ``explore``, if given.
    """
    ranked = log.where(~F.col("is_explore")).groupBy("position").agg(F.count("*").alias("n"))
    rows, steps = dict(ranked.collect()), {r["position"]: r for r in swap_steps(log).collect()}
    chain, at = {1: 1.0}, 2
    while at in steps and steps[at]["lost"]:
        chain[at] = chain[at - 1] * steps[at]["gained"] / steps[at]["lost"]
        at += 1
    known = {position: value for position, value, _ in explore.rows} if explore else {}
    out = [
        (p, min(chain[p], 1.0) if p in chain else None, n, steps[p]["shared_listings"] if p in steps else 0, known.get(p))
        for p, n in sorted(rows.items())
    ]
    return spark.createDataFrame(out, "position int, propensity double, impressions long, shared_listings long, explore_propensity double")


MARKET_BANDS = ((100, "100 and more"), (20, "20 to 99"), (0, "under 20"))


def propensity_by_market(log: DataFrame, listings: DataFrame, bands: tuple[tuple[int, str], ...] = MARKET_BANDS) -> DataFrame:
    """Explore propensity per position within bands of market size, each relative to its own position 1.

    A market's size is its number of listings. ``bands`` are ``(least size,
    name)``, largest first. Bands without clicks at position 1 have no rows.
    """
    rates = log.where("is_explore").groupBy("city_id", "position").agg(
        F.count("*").alias("rows"), F.count("clicked").alias("known"), F.sum(flag("clicked")).alias("clicks")
    )
    sizes = listings.groupBy("city_id").agg(F.count("*").alias("size"))
    size = F.coalesce("size", F.lit(0))
    band = F.coalesce(*[F.when(size >= least, F.lit(name)) for least, name in bands])
    per_band = rates.join(sizes, "city_id", "left").groupBy(band.alias("size_band"), "position").agg(
        (F.sum("clicks") / F.nullif(F.sum("known"), F.lit(0))).alias("ctr"), F.sum("rows").alias("impressions")
    )
    first = F.max(F.when(F.col("position") == 1, F.col("ctr"))).over(Window.partitionBy("size_band"))
    curve = per_band.withColumn("first", first).where(F.col("first") > 0)
    # A position without known outcomes counts as examined.
    value = F.when(F.col("ctr").isNull(), 1.0).otherwise(F.least(F.col("ctr") / F.col("first"), F.lit(1.0)))
    return curve.select("size_band", "position", value.alias("propensity"), "impressions")
