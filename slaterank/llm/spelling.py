"""Group rare spellings under the common word that they are one letter away from.

Words are joined by asymmetric chunks. The shorter word of a pair contributes
two disjoint chunks, its halves; the longer one the pieces of the same length
that can match them. One inserted, deleted or replaced letter leaves one half
whole: the first in its place, the second moved by the difference in length,
by one at most. Chunks that meet are candidates, and the words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import Stored

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
FACTOR = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, run``: every whole run of at least ``min_length`` letters, A-Z in lower case. Null texts have none."""
    # Only for texts of plain and small letters do both functions agree; the first is much faster.
    plain = ~F.col("text").rlike(r"[^\x00-\x7Fß-ÿ]")
    text = F.when(plain, F.lower("text")).otherwise(F.translate("text", _UPPER, _LOWER))
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("run"))


def _chunks(word: Column, length: Column) -> Column:
    """Both halves of a word of ``length`` letters, as found at the two ends of ``word``."""
    half = F.floor(length / 2).cast("int")
    ends = (F.lit(0).alias("end"), F.left(word, half).alias("chunk")), (F.lit(1).alias("end"), F.right(word, half).alias("chunk"))
    return F.array(*[F.struct(length.alias("length"), *end) for end in ends])


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: all pairs of words in ``word, n`` that differ by one letter, each once."""
    size = F.length("word")
    short = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(_chunks(F.col("word"), size)))
    fits = F.concat(_chunks(F.col("word"), size), _chunks(F.col("word"), size - 1))
    long = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(fits))
    half = F.floor(F.col("length") / 2).cast("int")
    once = (F.col("end") == 0) | (F.left("a", half) != F.left("b", half))
    ordered = (F.length("b") > F.col("length")) | (F.col("a") < F.col("b"))
    pairs = short.join(long, ["length", "end", "chunk"]).where(ordered & once & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b")


def _roots(forms: DataFrame, stored: Stored) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that a word's forms lead to.

    Counts grow along a path, so paths are short, and each round doubles the
    steps taken.
    """
    roots = stored.write(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        after = stored.write(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if after.where("moved").isEmpty():
            return after.select("word", "root")
        roots = after.select("word", "root")


def group_spellings(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, factor: int = FACTOR
) -> DataFrame:
    """Each word's near words and the common form that it is a variant of.

    ``occurrences`` has one row with ``word`` per occurrence; nulls and other
    columns don't matter. Words have ``min_length`` letters and ``min_count``
    occurrences at least. Two words are near if they differ by one inserted,
    deleted or replaced letter. A word's ``form`` is its most frequent near word
    (of equals the first in code-point order) if that is ``factor`` times as
    frequent, else null; ``root`` is where the forms lead to in the end. No
    occurrences give no rows.
    """
    stored = Stored(occurrences.sparkSession, "spelling")
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored.write(counts.where(F.col("n") >= min_count))
    both = F.inline(
        F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n")),
        )
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    near = near_words(words).select(both).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    is_form = -F.col("_best.n") >= F.col("n") * factor
    formed = stored.write(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("_best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("_best.n")).alias("form_n"),
        )
    )
    roots = _roots(formed.where("form IS NOT NULL"), stored)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
