"""Document fingerprints that tell how two versions differ.

A text is a set of passages: its sentences, cut after every fourth word, so that
short texts have several too. Its fingerprint is an invertible Bloom lookup
table: each passage digest is added to one cell in each of three rows, and a
cell keeps a count and sums of what fell into it. Subtracting two fingerprints
cell by cell leaves the passages that only one version has. A cell that holds a
single one gives its digest away; taking that out of the other rows uncovers
more, until all differing digests are recovered. If too many differ for that,
both texts get tables four times as large, until it succeeds.

Spark cuts and hashes the passages. The tables of a batch of texts are built and
peeled together, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

ROWS = 3
WIDTH = 6
GROWTH = 4
BATCH_PASSAGES = 1_000_000
PASSAGE = r"(?:[^\s.!?]++[^\S\n]*+){1,4}+[.!?]*+|[.!?]++"


def passages(text: Column) -> Column:
    """Digests of the different passages of a text, white space around them aside; null texts have none."""
    found = F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))
    trimmed = F.filter(F.transform(found, lambda p: F.btrim(p, F.lit(" \t\r\f\x0b"))), lambda p: p != "")
    return F.coalesce(F.array_distinct(F.transform(trimmed, lambda p: F.xxhash64(p))), F.array().cast("array<bigint>"))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each value; every seed gives another one."""
    x = values ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Tables:
    """One table of ``ROWS`` times ``width`` cells for each of ``texts`` texts."""

    def __init__(self, texts: int, width: int):
        self.width = width
        self.counts = np.zeros((texts, ROWS, width), np.int64)
        self.digests = np.zeros((texts, ROWS, width), np.uint64)
        self.checks = np.zeros((texts, ROWS, width), np.uint64)

    def add(self, text: np.ndarray, digests: np.ndarray, times: np.ndarray | int = 1) -> Tables:
        """Add each digest to the table of its text; ``times`` is negative to take it out."""
        checks = _mixed(digests, 0)
        for row in range(ROWS):
            place = (_mixed(digests, self.width * ROWS + row) % np.uint64(self.width)).astype(np.int64)
            at = (text * ROWS + row) * self.width + place
            np.add.at(self.counts.reshape(-1), at, times)
            np.bitwise_xor.at(self.digests.reshape(-1), at, digests)
            np.bitwise_xor.at(self.checks.reshape(-1), at, checks)
        return self

    def subtract(self, other: Tables) -> Tables:
        """Leave what only one of two texts has; counts are negative for the other's."""
        self.counts -= other.counts
        self.digests ^= other.digests
        self.checks ^= other.checks
        return self

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text, digest`` of all that cells give away, and whether each table is empty after that."""
        texts, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        more = True
        while more:
            more = False
            for row in range(ROWS):
                text, place = np.nonzero(np.abs(self.counts[:, row]) == 1)
                digests = self.digests[text, row, place]
                single = self.checks[text, row, place] == _mixed(digests, 0)
                text, place, digests = text[single], place[single], digests[single]
                if len(text):
                    self.add(text, digests, -self.counts[text, row, place])
                    texts.append(text)
                    found.append(digests)
                    more = True
        return np.concatenate(texts), np.concatenate(found), ~(self.counts.any((1, 2)) | self.digests.any((1, 2)))


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], pairs: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Recover the digests that only one text of each pair has.

    ``a`` and ``b`` hold pair numbers and digests. Yields, for each width of
    tables that was needed, the width and ``pair, digest`` of the pairs it solved.
    """
    left, width = np.arange(pairs), WIDTH
    while len(left):
        number = np.full(pairs, -1)
        number[left] = np.arange(len(left))
        a, b = (tuple(x[number[side[0]] >= 0] for x in side) for side in (a, b))
        tables = [Tables(len(left), width).add(number[pair], digests) for pair, digests in (a, b)]
        text, found, solved = tables[0].subtract(tables[1]).peel()
        yield width, left[text[solved[text]]], found[solved[text]]
        left, width = left[~solved], width * GROWTH


def _sets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the lists, and list number and value of every item."""
    sizes = np.diff(lists.offsets.to_numpy())
    return sizes, np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _slices(*columns: pa.ListArray) -> Iterator[list[pa.ListArray]]:
    """The rows in slices of about ``BATCH_PASSAGES`` passages, to bound the memory of their tables."""
    total = np.cumsum(sum(np.diff(c.offsets.to_numpy()).astype(np.int64) for c in columns))
    cuts = np.flatnonzero(np.diff(total // BATCH_PASSAGES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(total)]):
        yield [c.slice(start, end - start) for c in columns]


@F.arrow_udf(StringType())
def fingerprint(digests: pa.Array) -> pa.Array:
    """The smallest table of a set of digests as text: counts, digests and checks in hexadecimal."""
    texts: list[str] = []
    for (part,) in _slices(digests):
        _, text, values = _sets(part)
        cells = Tables(len(part), WIDTH).add(text, values)
        fields = np.stack([cells.counts.view(np.uint64), cells.digests, cells.checks], 1).astype(">u8")
        texts += [one.tobytes().hex() for one in fields]
    return pa.array(texts, pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of passages, 0 to 1, that two texts have in common; two texts without passages are alike."""
    shares = [np.empty(0)]
    for part in _slices(a, b):
        (size_a, *of_a), (size_b, *of_b) = map(_sets, part)
        differing = sum(np.bincount(pair, minlength=len(size_a)) for _, pair, _ in differences(tuple(of_a), tuple(of_b), len(size_a)))
        shares.append(1 - differing / np.maximum(size_a + size_b, 1))
    return pa.array(np.concatenate(shares), pa.float64())


def compare_versions(rows: DataFrame, text: str, others: tuple[str, ...]) -> DataFrame:
    """Add ``fingerprint`` of column ``text``, and ``fingerprint_<other>`` and ``near_<other>`` for each other text column.

    ``near_<other>`` is 1 for texts with the same passages and 0 for texts
    without a common one. Null and empty texts have the same fingerprint, and
    so have repeated rows. Columns of ``rows`` with the added names are replaced.
    """
    names = (text, *others)
    sketched = rows.withColumns({f"_passages_{n}": passages(F.col(n)) for n in names})
    added = {"fingerprint": fingerprint(f"_passages_{text}")}
    for n in others:
        added |= {f"fingerprint_{n}": fingerprint(f"_passages_{n}"), f"near_{n}": likeness(f"_passages_{text}", f"_passages_{n}")}
    return sketched.withColumns(added).drop(*[f"_passages_{n}" for n in names])
