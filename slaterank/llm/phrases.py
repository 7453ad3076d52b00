"""Collocations: phrases whose words occur together far more often than apart.

Set-oriented mining of ever longer phrases. The relation of all occurrences is
kept in text order, a gap between pieces. Occurrences of frequent phrases are
joined with the word at the next position of the same piece, the longer phrases
are counted over the corpus, and only occurrences of frequent ones stay for the
next length. The relation is split into blocks of whole texts; within a block
positions are dense, so the merge join compares two shifted columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import blocks
from .storage import Stored, read_corpus

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
COVERED_PERCENT = 80
SCALE = 2_000_000
UNKNOWN = "und"
TOP_BUCKETS = 64
# Upper-case letters become lower-case, tabs blanks, and whatever ends a piece a line feed.
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
_EMPTY, _END = -2, -1
_STATE = "block long, words binary, names binary, lengths binary, groups binary, group_keys binary"
_FOUND = "lang string, phrase string, size int, n long"
_COLUMNS = [part.split()[0] for part in f"{_STATE}, {_FOUND}".split(", ")]


def _rows(found: list[dict]) -> pd.DataFrame:
    return pd.DataFrame([[row.get(column) for column in _COLUMNS] for row in found], columns=_COLUMNS, dtype=object)


def _state(block: int, words: np.ndarray, names: list[bytes]) -> dict:
    """A block's words in text order, as numbers of ``names``; a name is a language and a word."""
    lengths = np.array([len(name) for name in names], np.int32)
    arrays = {"words": words, "names": np.frombuffer(b"".join(names), np.uint8), "lengths": lengths}
    return {"block": block} | {column: blocks.packed(array) for column, array in arrays.items()}


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of whole texts, and how many words of each language they have."""

    def block(number: int, codes: list[np.ndarray], names: list[bytes]) -> pd.DataFrame:
        tokens = np.concatenate(codes)
        tokens = tokens[tokens != _EMPTY]
        sizes = Counter()
        for name, n in zip(names, np.bincount(tokens[tokens >= 0], minlength=len(names)).tolist()):
            sizes[name.split(b"\n")[0]] += n
        return _rows([_state(number, tokens, names), *({"lang": lang.decode(), "size": 0, "n": n} for lang, n in sizes.items())])

    ids = blocks.block_ids()
    codes, size, names, numbers = [], 0, [], {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in numbers:
                numbers[lang] = blocks.Numbers(names, {b"": _EMPTY, b"\n": _END}, lang.encode() + b"\n")
            pieces = text.encode("utf-8", "surrogatepass").translate(_LETTERS).replace(b"\n", b" \n ")
            found = blocks.encoded(pieces, numbers[lang])
            codes += [*found, np.array([_END], np.int32)]
            size += sum(map(len, found))
            if size >= blocks.BLOCK_WORDS:
                yield block(next(ids), codes, names)
                codes, size, names, numbers = [], 0, [], {}
    if codes:
        yield block(next(ids), codes, names)


def extend(words: np.ndarray, word_keys: np.ndarray, groups: np.ndarray, group_keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Join occurrences of phrases of ``size`` words with the word that follows in the same piece.

    ``words`` and ``groups`` give the number of the frequent word and phrase
    that start at each position, negative where there is none.
    """
    end = max(len(words) - size, 0)
    at = np.flatnonzero((groups[:end] >= 0) & (groups[1 : end + 1] >= 0) & (words[size : size + end] >= 0))
    pairs = groups[at].astype(np.int64) * len(word_keys) + words[at + size]
    distinct, number = np.unique(pairs, return_inverse=True)
    longer = np.full(len(words), _END, np.int32)
    longer[at] = number
    before, last = np.divmod(distinct, max(len(word_keys), 1))
    return longer, blocks.mixed(group_keys[before], word_keys[last])


def _candidates(state: pd.Series, size: int) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """A block's words and names, and the occurrences and keys of its phrases of ``size`` words with frequent parts."""
    words, ends = blocks.unpacked(state["words"], "int32"), np.cumsum(blocks.unpacked(state["lengths"], "int32")).tolist()
    text = blocks.unpacked(state["names"], "uint8").tobytes()
    names = [text[a:b] for a, b in zip([0, *ends], ends)]
    keys = pd.util.hash_array(np.array([*names, b""], object)[:-1], categorize=False)
    if size == 1:
        return words, names, words, keys
    before = (words, keys) if size == 2 else (blocks.unpacked(state["groups"], "int32"), blocks.unpacked(state["group_keys"], "uint64"))
    return words, names, *extend(words, keys, *before, size - 1)


def _ask(size: int, parts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What each block has to know about the counts of its phrases of ``size`` words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, state in batch.iterrows():
                _, _, groups, keys = _candidates(state, size)
                yield pd.DataFrame(blocks.asked(state["block"], keys, np.bincount(groups[groups >= 0], minlength=len(keys)), parts))

    return run


def _kept(groups: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Occurrences of frequent groups, numbered anew."""
    number = np.append(np.where(frequent, np.cumsum(frequent) - 1, _END), _END).astype(np.int32)
    return number[np.maximum(groups, _END)]


def _prune(size: int, min_count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Keep a block's occurrences of frequent phrases of ``size`` words, and name those that it is the one to count."""

    def run(state: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        words, names, groups, keys = _candidates(state.iloc[0], size)
        totals, first = blocks.answered(answer, keys)
        frequent = totals >= min_count
        groups, keys, totals, first = _kept(groups, frequent), keys[frequent], totals[frequent], first[frequent]
        if size == 1:
            words, names = groups, [name for name, often in zip(names, frequent) if often]
        starts = np.flatnonzero(groups >= 0)
        one = np.zeros(len(keys), np.int64)
        one[groups[starts]] = starts
        after = _state(state["block"].iloc[0], words, names)
        if size > 1:
            after |= {"groups": blocks.packed(groups), "group_keys": blocks.packed(keys)}
        found = [after]
        for phrase, n in zip(words[one[first][:, None] + np.arange(size)].tolist(), totals[first].tolist()):
            lang, first = names[phrase[0]].split(b"\n")
            rest = [names[word][len(lang) + 1 :] for word in phrase[1:]]
            found.append({"lang": lang.decode(), "phrase": b" ".join([first, *rest]).decode("utf-8", "replace"), "size": size, "n": n})
        return _rows(found)

    return run


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, size, n`` for all phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    Phrases lie within a piece; overlapping occurrences count. Phrases are told
    apart by 64-bit keys. Rows of ``size`` 0 without a phrase hold the number of
    words per language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parts = blocks.parts_for(texts)
    stored = Stored(docs.sparkSession, "phrases")
    steps = [stored.write(texts.mapInPandas(_encode, f"{_STATE}, {_FOUND}"))]
    for size in range(1, longest + 1):
        state = steps[-1].where("block IS NOT NULL")
        answer = blocks.answers(state.mapInPandas(_ask(size, parts), blocks.ASKED))
        state = state.select("block", "words", "names", "lengths", "groups", "group_keys")
        pruned = state.groupBy("block").cogroup(answer.groupBy("block")).applyInPandas(_prune(size, min_count), f"{_STATE}, {_FOUND}")
        steps.append(stored.write(pruned))
    found = reduce(DataFrame.union, [step.where("size IS NOT NULL").select("lang", "phrase", "size", "n") for step in steps])
    return stored.write(found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")))


def _wide(column: str) -> F.Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, with the cut at which their parts belong together least.

    A phrase is cut into two parts in every way; ``l`` and ``r`` count the
    parts of the cut with the lowest ``score``, twice the phrase's count over
    theirs in millionths. Phrases that mostly occur inside a longer one are
    left out. Null texts are empty, a null language is ``und``; repeated rows
    count each time; other columns don't matter. No words give no rows.
    """
    counts = phrase_counts(docs, min_count, longest)
    words = F.split("phrase", " ", -1)

    def part(start: F.Column | int, length: F.Column | int) -> F.Column:
        return F.array_join(F.slice("_words", start, length), " ")

    phrases = counts.where("size >= 2").withColumn("_words", words)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", "_words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("_left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("_right"))
    known = counts.where("size >= 1")
    left = known.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    score = F.expr(f"CAST({SCALE} AS DECIMAL(10,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    weakest = (
        cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    starts = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_length") + 1))
    inner = (
        phrases.where("size >= 3").withColumn("_length", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("_start", starts)
        .select("lang", part(F.col("_start"), F.col("_length")).alias("phrase"), "n")
        .groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    )
    covered = F.coalesce(_wide("_longer"), F.lit(0)) * 100 >= _wide("a") * COVERED_PERCENT
    left_over = weakest.join(inner, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each bucket, so that no task ranks a whole language.
    buckets = left_over.withColumn("_bucket", F.pmod(F.xxhash64("phrase"), F.lit(TOP_BUCKETS)))
    chosen = buckets.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_bucket").orderBy(*best))).where(F.col("rank") <= top)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    sizes = counts.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of each language in ``documents``."""
    return collocations(read_corpus(spark, folder, "documents").select("text", "lang"))
