"""Counts over a whole corpus for blocks of texts, exchanged as packed arrays.

Texts are encoded once into blocks of about a million words, which later steps
work on as numpy arrays. What a block has to know about the rest of the corpus,
such as how often a phrase occurs, it asks by 64-bit keys. Keys are dealt out
by their value, so every part gets an even share however often a word occurs.
A part adds up what all blocks say about a key and answers each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 1_000_000
PART_BYTES = 8_000_000
ASKED = "block long, part int, keys binary, amounts binary"
ANSWERED = "block long, part int, totals binary, first binary, measures array<double>"


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, those of equal weight side by side."""
    flat = np.ascontiguousarray(values)
    raw = flat.view(np.uint8).reshape(-1, flat.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd").compress(raw, asbytes=True)


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, dtype)
    raw = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size, asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def mixed(keys: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """64-bit keys of ordered pairs of keys."""
    with np.errstate(over="ignore"):
        out = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(other).astype(np.uint64)
        for factor in (0xD6E8FEB86659FD93, 0xCA5A826395121157):
            out = (out ^ (out >> np.uint64(32))) * np.uint64(factor)
    return out ^ (out >> np.uint64(32))


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self, words: list[bytes], known: dict[bytes, int], prefix: bytes = b""):
        super().__init__(known)
        self.words, self.prefix = words, prefix

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(self.prefix + word)
        return number


def word_lists(text: bytes, window: int = 1 << 22) -> Iterator[list[bytes]]:
    """What stands between the blanks of a text, some megabytes at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + window)
        end = len(text) if end < 0 else end
        yield text[start:end].split(b" ")
        start = end + 1


def encoded(text: bytes, numbers: Numbers) -> list[np.ndarray]:
    """Numbers of a text's words as 32-bit arrays."""
    return [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in word_lists(text)]


def block_ids() -> Iterator[int]:
    """Numbers for the blocks of the running task, the same after a retry."""
    yield from range(TaskContext.get().partitionId() << 32, 1 << 62)


def parts_for(texts: DataFrame) -> int:
    """How many parts share the keys, by the bytes of column ``text``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // PART_BYTES) + 1


def asked(block: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[dict]:
    """Rows of ``ASKED``: a block's keys with an amount each, or a row of amounts.

    Answers come back in the order of ``np.argsort(keys, kind="stable")``.
    """
    order = np.argsort(keys, kind="stable")
    keys, amounts = keys[order], amounts[order]
    width = -(-(1 << 64) // parts)
    cuts = np.searchsorted(keys, np.array([i * width for i in range(1, parts)], dtype=np.uint64))
    starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(starts, ends)):
        if a < b:
            yield {"block": block, "part": part, "keys": packed(keys[a:b]), "amounts": packed(amounts[a:b].ravel())}


def answers(
    asking: DataFrame,
    columns: int = 1,
    derive: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    measure: Callable[[np.ndarray, np.ndarray], Iterable[float]] | None = None,
) -> DataFrame:
    """Totals of all blocks for every key that a block asks about.

    ``first`` tells for which keys the block is the one to count them, so that
    sums over blocks take every key once. ``derive(keys, totals)`` may add
    columns to the answer, and ``measure(keys, totals)`` add up figures over the
    distinct keys of a part.
    """

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [unpacked(k, "uint64") for k in rows["keys"]]
        amounts = np.concatenate([unpacked(a, "int64") for a in rows["amounts"]]).reshape(-1, columns)
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.stack([np.bincount(at, amounts[:, c], len(distinct)) for c in range(columns)], 1).astype(np.int64)
        if derive:
            totals = np.hstack([totals, derive(distinct, totals)])
        chosen = np.zeros(len(at), bool)
        chosen[first] = True
        figures = list(measure(distinct, totals)) if measure else []
        out, start = [], 0
        for block, part, own in zip(rows["block"], rows["part"], keys):
            here = slice(start, start := start + len(own))
            out.append((block, part, packed(totals[at[here]].ravel()), packed(chosen[here]), [] if out else figures))
        return pd.DataFrame(out, columns=["block", "part", "totals", "first", "measures"])

    return asking.select("block", "part", "keys", "amounts").groupBy("part").applyInPandas(add_up, ANSWERED)


def answered(rows: pd.DataFrame, keys: np.ndarray, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """A block's totals and ``first`` flags in the order of its ``keys``."""
    rows = rows.sort_values("part")
    order = np.argsort(keys, kind="stable")
    totals = np.empty((len(keys), columns), np.int64)
    first = np.empty(len(keys), bool)
    if len(keys):
        totals[order] = np.concatenate([unpacked(t, "int64") for t in rows["totals"]]).reshape(-1, columns)
        first[order] = np.concatenate([unpacked(f, "bool") for f in rows["first"]])
    return (totals if columns > 1 else totals[:, 0]), first


def measures(answer: DataFrame) -> list[float]:
    """Figures of :func:`answers`, summed over all parts."""
    found = answer.select(F.posexplode("measures")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return [row["total"] for row in found]
