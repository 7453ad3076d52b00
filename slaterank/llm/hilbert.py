"""Cut a corpus into shards along a Hilbert curve through its metadata.

Several columns are quantised to a few levels each; documents are sorted by
their place on the curve through that grid and cut into runs of equal bytes.
Neighbours on the curve are neighbours in every dimension, so each file covers
a small box of the metadata and filters on any of the columns skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .ranks import running_totals
from .storage import Stored, read_corpus

DIMENSIONS = ("source", "lang", "n_chars")
BITS = 4
SHARDS = 8


def _gray(i: int) -> int:
    return i ^ (i >> 1)


def _curve_tables(dims: int) -> tuple[list[int], list[int], list[int]]:
    """Of a cell's corner code: its rank along the curve. Of that rank: entry corner and axis of the sub-cell."""
    rank = [0] * (1 << dims)
    entry, axis = [], []
    for i in range(1 << dims):
        rank[_gray(i)] = i
        entry.append(_gray(2 * ((i - 1) // 2)) if i else 0)
        ones = i if i % 2 else i - 1
        axis.append(((ones ^ (ones + 1)).bit_length() - 1) % dims if i else 0)
    return rank, entry, axis


def hilbert_index(levels: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a grid cell, given one level below ``2**bits`` per dimension.

    The curve is followed from the coarsest bit down: a cell's corner code,
    seen in the frame of its parent (an entry corner and an axis), has a rank
    along the curve, which is the next digit of the index.
    """
    dims = len(levels)
    rank, entry, axis = (F.array(*map(F.lit, t)) for t in _curve_tables(dims))

    def turned(code: Column, left: Column) -> Column:
        """``code`` with its ``dims`` bits rotated."""
        both = F.call_function("shiftleft", code, left).bitwiseOR(F.call_function("shiftright", code, dims - left))
        return both.bitwiseAND((1 << dims) - 1)

    def step(at: Column, bit: Column) -> Column:
        corner = F.lit(0)
        for d, level in enumerate(levels):
            corner = corner.bitwiseOR(F.shiftleft(F.call_function("shiftright", level, bit).bitwiseAND(1), d))
        frame = (at["axis"] + 1) % dims
        digit = F.get(rank, turned(corner.bitwiseXOR(at["entry"]), dims - frame))
        return F.struct(
            (at["index"] * (1 << dims) + digit).alias("index"),
            at["entry"].bitwiseXOR(turned(F.get(entry, digit), frame)).alias("entry"),
            ((frame + F.get(axis, digit)) % dims).alias("axis"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    coarse_to_fine = F.array(*map(F.lit, reversed(range(bits))))
    return F.aggregate(coarse_to_fine, start, step, lambda at: at["index"])


def _with_levels(docs: DataFrame, columns: tuple[str, ...], bits: int) -> DataFrame:
    """Add ``_level0, _level1, ...``: each column cut into ``2**bits`` levels of about equal row counts.

    Values keep their order, null lowest. A value's level follows from the
    share of rows below it, summed over distinct values; give columns with few
    distinct values next to the number of rows, or rounded ones.
    """
    top = (1 << bits) - 1
    for i, name in enumerate(columns):
        below = Window.orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
        everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        share = (F.coalesce(F.sum("count").over(below), F.lit(0)) + F.col("count") / 2) / F.sum("count").over(everything)
        levels = (
            docs.groupBy(F.col(name).alias("_value"))
            .count()
            .select("_value", F.least(F.floor(share * (top + 1)), F.lit(top)).cast("int").alias(f"_level{i}"))
        )
        docs = docs.join(levels, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
    return docs


def shard_by_curve(
    docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, shards: int = SHARDS, bits: int = BITS
) -> DataFrame:
    """``doc_id, size, text_crc32, curve, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, so a null or empty text counts
    as 1 (its checksum is that of no bytes, 0). Shards are runs of the curve
    with equal shares of all bytes, give or take one document; ``slot`` counts
    a shard's documents from 0 in curve order. Numeric dimensions are compared
    by magnitude (powers of 1.25), others by value. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = dict(docs.dtypes)
    measured = [
        (F.floor(F.log1p(F.abs(F.col(c))) / F.log(F.lit(1.25))) if kinds[c] not in ("string", "boolean", "date") else F.col(c)).alias(f"_dim{i}")
        for i, c in enumerate(dimensions)
    ]
    stored = Stored(docs.sparkSession, "hilbert")
    facts = stored.write(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *measured)
    )
    names = tuple(f"_dim{i}" for i in range(len(dimensions)))
    levels = [F.col(f"_level{i}") for i in range(len(dimensions))]
    placed = stored.write(
        _with_levels(facts, names, bits).select("doc_id", "size", "text_crc32", hilbert_index(levels, bits).alias("curve"))
    )
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cells = (
        placed.groupBy(F.col("curve").alias("_cell"))
        .agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_cell",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.sum("_bytes").over(everything).alias("_total"),
        )
    )
    middle = F.col("_bytes_before") + F.col("_bytes_inside") + F.col("size") / 2
    cut = stored.write(
        running_totals(placed.withColumn("_one", F.lit(1)), "curve", "doc_id", {"_bytes_inside": "size", "_rows_inside": "_one"})
        .join(cells, F.col("curve") == F.col("_cell"))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "curve",
            F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("_rows_before") + F.col("_rows_inside")).alias("_place"),
        )
    )
    firsts = stored.write(cut.groupBy(F.col("shard").alias("_shard")).agg(F.min("_place").alias("_first")))
    return cut.join(firsts, F.col("shard") == F.col("_shard")).select(
        "doc_id", "size", "text_crc32", "curve", "shard", (F.col("_place") - F.col("_first")).cast("long").alias("slot")
    )


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of ``documents`` with near-equal bytes, each a box of source, language and length."""
    return shard_by_curve(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
