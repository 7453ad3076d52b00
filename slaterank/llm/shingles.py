"""Documents that share most of their word shingles, found exactly.

A document is the set of its five-word shingles; two documents link when the
intersection of their sets is at least four fifths of the union. Sets are
ordered by how common their shingles are in the corpus. Two linked sets then
have shingles in common at their rare ends, and the join treats them by size:

* small sets list all pairs of shingles from their rare end and meet only sets
  that share two of them;
* large sets would have too many pairs and are looked up in the lists of their
  single rare shingles.

The boundary between small and large is the one with the least estimated cost.
Sets that meet are compared in full, each shipped once to the group it met.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import Stored, read_corpus

WORDS = 5
PERCENT = 80
SLOTS = 1 << 18
LIST_PAIRS = 8
LONG_LIST = 4096
LARGEST_SMALL = 64
SHORT_BYTES = 4096
PAIR_COST = 16
BLOCK_SHINGLES = 4_000_000
BRIDGES = 16
BUFFER = 1 << 20

_BLANK = re.compile(rb"[\t-\r ]")
_IS_VISIBLE = np.ones(256, dtype=bool)
_IS_VISIBLE[[9, 10, 11, 12, 13, 32]] = False
_CODES = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_FACTORS = np.random.default_rng(6).integers(1 << 63, size=WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of UTF-8 text, A-Z as a-z, and where each starts."""
    codes = np.frombuffer(data, dtype=np.uint8)
    visible = _IS_VISIBLE[codes]
    edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    places = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    return _mixed(np.add.reduceat(_CODES[codes[visible]] * powers[places], first)), starts


def _words_of_each(texts: pd.Series) -> Iterator[np.ndarray]:
    """Word hashes of each text; short texts are hashed together, long ones in parts."""
    waiting: list[bytes] = []

    def hashed() -> Iterator[np.ndarray]:
        words, starts = hashed_words(b" ".join(waiting))
        yield from np.split(words, np.searchsorted(starts, np.cumsum([len(data) + 1 for data in waiting]))[:-1])
        waiting.clear()

    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if len(data) < BUFFER:
            waiting.append(data)
            size += len(data)
            if size >= BUFFER:
                yield from hashed()
                size = 0
            continue
        if waiting:
            yield from hashed()
            size = 0
        parts, at = [], 0
        while at < len(data):
            blank = _BLANK.search(data, at + BUFFER)
            end = blank.start() if blank else len(data)
            parts.append(hashed_words(data[at:end])[0])
            at = end
        yield np.concatenate(parts)
    if waiting:
        yield from hashed()


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Sorted shingle hashes of each text; a text with fewer words has one of all its words."""
    for words in _words_of_each(texts):
        size = min(WORDS, len(words))
        if not size:
            yield words
            continue
        shingles = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            shingles += words[i : len(words) - size + 1 + i] * _FACTORS[i]
        shingles = np.sort(_mixed(shingles))
        yield shingles[np.r_[True, shingles[1:] != shingles[:-1]]]


def _set_id(shingles: np.ndarray) -> np.ndarray:
    """One number for a whole set, as an array of length 1."""
    return _mixed(shingles.sum(keepdims=True))


def _needed(size: int) -> int:
    """Shingles that a set shares at least with any set it links to."""
    return -(-PERCENT * size // 100)


def _bits(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of ``4 * size`` slots or more; differing bits are differing shingles."""
    slots = max(64, 1 << int(4 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).tobytes()


def _may_link(a: bytes, size_a: int, b: bytes, size_b: int) -> bool:
    """False only if the sets surely differ in too many shingles."""
    if 100 * min(size_a, size_b) < PERCENT * max(size_a, size_b):
        return False
    x, y = sorted((np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)), key=len)
    differing = np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum()
    return int(differing) * (100 + PERCENT) <= (size_a + size_b) * (100 - PERCENT)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document, then rows with the number of shingles per slot."""
    counts = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        if batch.empty:
            continue
        rows = []
        for doc_id, shingles in zip(batch["doc_id"], shingle_sets(batch["text"])):
            np.add.at(counts, (shingles % np.uint64(SLOTS)).astype(np.int64), 1)
            set_id = int(_set_id(shingles)[0].astype(np.int64)) if len(shingles) else None
            rows.append((doc_id, set_id, len(shingles), _bits(shingles) if len(shingles) else None))
        doc_ids, set_ids, sizes, bits = zip(*rows)
        columns = {"doc_id": doc_ids, "set_id": pd.array(set_ids, dtype="Int64"), "size": sizes, "bits": bits, "slot": None}
        yield pd.DataFrame(columns)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"doc_id": None, "set_id": None, "size": counts[used], "bits": None, "slot": used})


def _rare_end(shingles: np.ndarray, common: np.ndarray, shared: int) -> np.ndarray:
    """The rarest of the sorted shingles, so many that linked sets have ``shared`` of them in common."""
    order = np.argsort(common[(shingles % np.uint64(SLOTS)).astype(np.int64)], kind="stable")
    return shingles[order[: len(shingles) - _needed(len(shingles)) + shared]]


def _costs(common, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """By set size, the rows that small sets would list and what looking them up would cost."""
    usual = 2 * np.median(common.value)
    costs = np.zeros((LARGEST_SMALL + 1, 2))
    for batch in batches:
        for shingles in shingle_sets(batch["text"]):
            if 3 < len(shingles) <= LARGEST_SMALL:
                rare = _rare_end(shingles, common.value, 1)
                met = np.clip(common.value[(rare % np.uint64(SLOTS)).astype(np.int64)] - usual, 0, LIST_PAIRS).sum()
                costs[len(shingles)] += comb(len(rare) + 1, 2), len(rare) + PAIR_COST * met
    yield pd.DataFrame({"size": range(len(costs)), "pairs": costs[:, 0], "lists": costs[:, 1]})


def _boundary(costs: pd.DataFrame) -> int:
    """Largest size of a small set. Sets that may link across the boundary are also looked up in lists."""
    pairs, lists = costs.sort_values("size")[["pairs", "lists"]].to_numpy().T
    total = [pairs[: b + 1].sum() + lists[_needed(b + 1) :].sum() for b in range(len(pairs))]
    return int(np.argmin(total))


def _keys(common, boundary: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each set is looked up by. Copies of a set within a task are left out."""
    seen: set[bytes] = set()
    for batch in batches:
        keys, owners, sizes = [], [], []
        for shingles in shingle_sets(batch["text"]):
            if len(shingles) < 4:
                continue  # a different set can't be near enough
            total = _set_id(shingles)
            if (mark := total.tobytes()) in seen:
                continue
            seen.add(mark)
            found = []
            if len(shingles) <= boundary:
                rare = np.sort(_rare_end(shingles, common.value, 2))
                i, j = np.triu_indices(len(rare), 1)
                found.append(_mixed(rare[i] * _FACTORS[0] + rare[j]))
            if len(shingles) >= _needed(boundary + 1):
                found.append(_rare_end(shingles, common.value, 1))
            keys += found
            n = sum(map(len, found))
            owners.append(np.repeat(total, n))
            sizes.append(np.full(n, len(shingles), dtype=np.int32))
        if keys:
            yield pd.DataFrame(
                {"key": np.concatenate(keys).view(np.int64), "set_id": np.concatenate(owners).view(np.int64), "size": np.concatenate(sizes)}
            )


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sets that meet under a key, from rows sorted by key and set.

    Up to ``LIST_PAIRS`` sets give all their pairs ``a, b``. A longer list is
    passed on as it is, with its ``key`` and one set per row in ``a``, so rows
    grow with its length only.
    """
    held = pd.DataFrame({"key": [], "set_id": [], "size": []}, dtype=np.int64)
    long_key = None

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        key, owner, size = (rows[c].to_numpy(dtype=np.int64) for c in ("key", "set_id", "size"))
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        lengths = np.diff(np.r_[starts, len(key)])
        long = np.repeat((lengths > LIST_PAIRS) | (key[starts] == long_key if long_key is not None else False), lengths)
        pairs = []
        for step in range(1, min(LIST_PAIRS, len(key))):
            i = np.flatnonzero((key[:-step] == key[step:]) & ~long[step:])
            near = 100 * np.minimum(size[i], size[i + step]) >= PERCENT * np.maximum(size[i], size[i + step])
            pairs.append(pd.DataFrame({"key": pd.NA, "a": owner[i[near]], "b": owner[i[near] + step]}, dtype="Int64"))
        lists = pd.DataFrame({"key": key[long], "a": owner[long], "b": pd.NA}, dtype="Int64")
        return pd.concat([*pairs, lists]).drop_duplicates()

    for batch in batches:
        rows = pd.concat([held, batch], ignore_index=True)
        rows = rows[(rows["key"] != rows["key"].shift()) | (rows["set_id"] != rows["set_id"].shift())]
        last = rows["key"] == rows["key"].iloc[-1]
        if last.sum() <= LIST_PAIRS and rows["key"].iloc[-1] != long_key:
            held, rows = rows[last], rows[~last]
            if len(rows):
                yield found(rows)
            continue
        yield found(rows)
        held, long_key = rows[last].tail(1), rows["key"].iloc[-1]
    if len(held):
        yield found(held)


def _may_link_each(bits: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """:func:`_may_link` of one set with each of ``others``, which have a row of bits each."""
    n = min(len(bits), others.shape[1])
    folded = np.bitwise_xor.reduce(others.reshape(len(others), others.shape[1] // n, n), axis=1) ^ np.bitwise_xor.reduce(bits.reshape(-1, n))
    differing = np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
    close = 100 * np.minimum(size, sizes) >= PERCENT * np.maximum(size, sizes)
    return close & (differing * (100 + PERCENT) <= (size + sizes) * (100 - PERCENT))


def _chained(sets: list[tuple]) -> Iterator[tuple[int, int]]:
    """Links that join ``sets`` (``key, a, size, bits``) as far as they may link, directly or over others.

    Each set is compared with all that are still outside at once. Sets whose
    bits differ in length by more than a factor of two differ too much in size.
    """
    outside = {}
    for length, rows in groupby(sorted(sets, key=lambda row: len(row[3])), key=lambda row: len(row[3])):
        _, ids, sizes, bits = zip(*rows)
        outside[length] = np.array(ids), np.array(sizes), np.frombuffer(b"".join(bits), dtype=np.uint64).reshape(len(ids), -1)
    for length in outside:
        while len(outside[length][0]):
            reached = [tuple(column[0] for column in outside[length])]
            outside[length] = tuple(column[1:] for column in outside[length])
            while reached:
                one, size, bits = reached.pop()
                for other in {bits.nbytes // 2, bits.nbytes, bits.nbytes * 2} & outside.keys():
                    ids, sizes, table = outside[other]
                    near = _may_link_each(bits, size, table, sizes)
                    if near.any():
                        yield from ((one, i) for i in ids[near])
                        reached += zip(ids[near], sizes[near], table[near])
                        outside[other] = ids[~near], sizes[~near], table[~near]


def _kept_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``a, b`` that join the sets of a list as far as their bits say that they may link, from rows sorted by key.

    Sets of lists longer than ``LONG_LIST`` aren't told apart here.
    """
    rows = (row for batch in batches for row in zip(batch["key"], batch["a"], batch["size"], batch["bits"]))
    for _, group in groupby(rows, key=lambda row: row[0]):
        first = list(islice(group, LONG_LIST))
        more = (row[1] for row in group)
        ids = list(islice(more, LONG_LIST))
        links = ((first[0][1], row[1]) for row in first[1:]) if ids else _chained(first)
        yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)
        while ids:
            yield pd.DataFrame({"a": first[0][1], "b": ids}, dtype=np.int64)
            ids = list(islice(more, LONG_LIST))


def clusters(sets: list[np.ndarray]) -> np.ndarray:
    """Component number of each set, comparing whole sets.

    A component grows by comparing one of its sets at a time with all that are
    still outside, which leave the comparison once they are reached.
    """
    labels = np.full(len(sets), -1)
    sizes = np.array(list(map(len, sets)))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, dtype=bool)
    outside = np.arange(len(sets))
    while len(outside):
        reached = [outside[0]]
        labels[reached] = label = outside[0]
        outside = outside[1:]
        flat = np.concatenate([own[i] for i in outside]) if len(outside) else codes[:0]
        while reached and len(outside):
            i = reached.pop()
            marked[own[i]] = True
            common = np.add.reduceat(marked[flat], np.cumsum(sizes[outside]) - sizes[outside], dtype=np.int64)
            marked[own[i]] = False
            linked = 100 * common >= PERCENT * (sizes[i] + sizes[outside] - common)
            if linked.any():
                labels[outside[linked]] = label
                reached += outside[linked].tolist()
                flat = flat[np.repeat(~linked, sizes[outside])]
                outside = outside[~linked]
    return labels


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that hold each component of a group together, from rows sorted by group."""
    rows = (row for batch in batches for row in zip(batch["group"], batch["set_id"], batch["shingles"]))
    for _, group in groupby(rows, key=lambda row: row[0]):
        ids, sets = zip(*{row[1]: row[2] for row in group}.items())
        labels = clusters([np.frombuffer(s, dtype=np.uint64) for s in sets])
        yield pd.DataFrame({"a": np.array(ids)[labels], "b": ids}).query("a != b")


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(shingles=[s.tobytes() for s in shingle_sets(batch["text"])])


def _links(members: DataFrame, texts: DataFrame, stored: Stored) -> DataFrame:
    """Links between the sets of each ``near`` group, enough to tell its components.

    ``members`` has ``near, set_id, size`` and the ``doc_id`` of a text with
    that set. Groups of over ``BLOCK_SHINGLES`` shingles are cut into blocks.
    After each block by itself, a few sets of each block's largest component
    are compared to join these across blocks. Then every set outside its
    group's largest component is compared with all blocks, which leaves no pair
    of different components untried.
    """
    totals = members.groupBy("near").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    cut = stored.write(members.join(totals, "near").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")))

    def compared(rows: DataFrame, *group: str) -> DataFrame:
        grouped = rows.select(F.xxhash64(*group).alias("group"), "set_id", "doc_id").join(texts, "doc_id").drop("doc_id")
        sets = grouped.mapInPandas(_with_shingles, "group long, set_id long, shingles binary")
        return stored.write(sets.repartition("group").sortWithinPartitions("group").mapInPandas(_linked, "a long, b long"))

    links = compared(cut, "near", "block")
    split = cut.where("blocks > 1")
    if split.isEmpty():
        return links

    def labelled() -> DataFrame:
        found = components(links).withColumnRenamed("node", "set_id")
        return split.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))

    now = labelled()
    main = now.groupBy("near", "block", "component").count().groupBy("near", "block")
    main = main.agg(F.max_by("component", "count").alias("component"), F.max("count").alias("n"))
    few = now.join(main, ["near", "block", "component"]).where(F.pmod(F.xxhash64(F.lit(1), "set_id"), "n") < BRIDGES)
    links = links.union(compared(few, "near"))
    now = stored.write(labelled())
    main = now.groupBy("near", "component").count().groupBy("near").agg(F.max_by("component", "count").alias("main"))
    outside = now.join(main, "near").where("component != main")
    chunks = outside.groupBy("near").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("chunks"))
    tried = outside.join(chunks, "near").withColumn("chunk", F.pmod(F.xxhash64(F.lit(2), "set_id"), "chunks"))
    tried = tried.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    every = now.join(chunks, "near").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    columns = ["near", "chunk", "block", "set_id", "doc_id"]
    return links.union(compared(tried.select(columns).union(every.select(columns)), "near", "chunk", "block"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without a word, null ones included, have no shingles and stand alone.
    Texts with equal sets are in one component and are compared once.
    """
    spark = docs.sparkSession
    stored = Stored(spark, "shingles")
    texts = docs.select("doc_id", "text")
    found = stored.write(texts.mapInPandas(_profiles, "doc_id long, set_id long, size long, bits binary, slot long"))
    profiles = found.where("slot IS NULL").select("doc_id", "set_id", "size", "bits")
    slots = found.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("size").alias("n")).toPandas()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[slots["slot"].astype(np.int64)] = slots["n"]
    common = spark.sparkContext.broadcast(counts)

    def over(rows: DataFrame, mapper: Callable, schema: str, *more) -> DataFrame:
        return rows.mapInPandas(partial(mapper, common, *more), schema)

    short = texts.where(F.octet_length("text") < SHORT_BYTES)
    costs = over(short, _costs, "size long, pairs double, lists double").groupBy("size").agg(
        F.sum("pairs").alias("pairs"), F.sum("lists").alias("lists")
    )
    boundary = _boundary(costs.toPandas().set_index("size").reindex(range(LARGEST_SMALL + 1), fill_value=0.0).reset_index())
    keys = over(texts, _keys, "key long, set_id long, size int", boundary)
    met = stored.write(
        keys.repartition("key").sortWithinPartitions("key", "set_id").mapInPandas(_met, "key long, a long, b long").distinct()
    )

    sets = profiles.where("size > 3").groupBy("set_id").agg(*[F.min_by(c, "doc_id").alias(c) for c in ("doc_id", "size", "bits")])
    sets = stored.write(sets)
    may_link = F.udf(_may_link, "boolean", useArrow=True)
    pairs = (
        met.where("key IS NULL")
        .join(sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("bits").alias("bits_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("bits").alias("bits_b")), "b")
        .where(may_link("bits_a", "size_a", "bits_b", "size_b"))
    )
    lists = met.where("key IS NOT NULL").select("key", "a").join(sets.withColumnRenamed("set_id", "a"), "a")
    lists = lists.select("key", "a", "size", "bits").repartition("key").sortWithinPartitions("key")
    near = components(pairs.select("a", "b").union(lists.mapInPandas(_kept_together, "a long, b long"))).toDF("set_id", "near")
    members = near.join(sets.drop("bits"), "set_id")
    linked = components(_links(members, texts, stored)).toDF("set_id", "component")

    named = profiles.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("_first"))
    alone = F.col("set_id").isNull()
    return named.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("_first")).alias("component_id")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate ``documents``, by the smallest id in each."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
