"""Mix sources to target shares by repeating and thinning their documents.

A source's repetition rate is its target over its size. Every document is
taken floor(rate) times, plus once more when a seeded hash of its id falls
below the rate's fraction, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import Stored, read_corpus

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
DRAWS = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words per source from ``source, source_size`` rows.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes. A target stops at ``max_repeats`` times its
    source's size, and what it leaves is shared by weight among the others
    until none is above. Sorted by size per weight, the stopped sources come
    first, so one running sum finds the share that all the others get.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ratio = F.col("source_size") / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - max_repeats * F.coalesce(
        F.sum("source_size").over(before), F.lit(0)
    )
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("_level", left / rest)
        .withColumn("_level", F.when(F.col("_level") * F.col("weight") <= max_repeats * F.col("source_size"), F.col("_level")))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn(
            "target",
            F.least(
                F.coalesce(F.col("_level") * F.col("weight"), F.lit(float("inf"))),
                (max_repeats * F.col("source_size")).cast("double"),
            ),
        )
        .select("source", "source_size", "target")
    )


def _copies(seed: int, draw):
    """Times that a document is taken, from its source's rate and a hash of its id."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), draw, F.col("doc_id")), 11) / float(1 << 53)
    return F.floor("_rate") + (chance < F.col("_rate") - F.floor("_rate")).cast("long")


def _with_rates(rows: DataFrame, sized: DataFrame, weights: tuple[float, ...], max_repeats: int, seed: int) -> DataFrame:
    """``rows`` with ``_size`` (of the source), ``_target``, ``_rate`` and ``_draw``, one of ``DRAWS`` seeds.

    Long documents make a single draw stray in small sources, so each source
    uses the draw whose total comes closest to its target.
    """
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats
    ).select(
        F.col("source").alias("_source"),
        F.col("source_size").alias("_size"),
        F.col("target").alias("_target"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"),
    )
    taken = [F.sum(F.col("size") * _copies(seed, F.lit(draw))) for draw in range(DRAWS)]
    misses = [F.struct(F.abs(t - F.col("_target")), F.lit(draw).alias("draw")) for draw, t in enumerate(taken)]
    rates = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .groupBy(*targets.columns)
        .agg(F.least(*misses)["draw"].alias("_draw"))
    )
    return rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))


def _sized(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return Stored(docs.sparkSession, "mixing").write(docs.select("doc_id", "source", words.alias("size")))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` counts words; a null or blank text has none and gets the copies
    of its source like any other. Repeated rows get equal copies. No rows
    give no rows.
    """
    sized = _sized(docs)
    return _with_rates(sized, sized, weights, max_repeats, seed).select(
        "doc_id",
        "source",
        "size",
        F.col("_size").alias("source_size"),
        F.col("_target").alias("target"),
        _copies(seed, F.col("_draw")).alias("copies"),
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7
) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, columns unchanged."""
    mixed = _with_rates(docs, _sized(docs), weights, max_repeats, seed)
    copies = F.array_repeat(F.lit(0), _copies(seed, F.col("_draw")).cast("int"))
    return mixed.withColumn("_copy", F.explode(copies)).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document of ``documents``, repeats counted."""
    mix = mix_sources(read_corpus(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )
