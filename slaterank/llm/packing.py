"""Pack tokenised documents into fixed-length training sequences.

Best fit is planned over the histogram of piece lengths instead of the pieces:
the plan says how many sequences hold which lengths. Pieces then take the
planned places by joining on length and rank within it.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import running_totals
from .storage import Stored, read_corpus

SEQUENCE_TOKENS = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Words that a worker remembers, about 15 MB.
KNOWN_WORDS = 50_000
# Split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces ranked by one task at a time: with their ids, these take 40 MB at most.
BLOCK_PIECES = 10_000
SLOT_SCHEMA = "length int, first_rank long, last_rank long, first_sequence long, each long, first_offset long"


class Encoder(dict):
    """Byte-level BPE ids as little-endian 32-bit words, remembering the ids of words.

    The split pattern never joins characters across a blank that stands between
    two visible ones, so such a text's ids are those of its words, each with
    its blank, one after another. Other texts are encoded whole.
    """

    _blank_run = re.compile(r" (?:\s|\Z)")

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        pairs = (line.split() for line in ranks.splitlines())
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )

    def _whole(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._whole(f" {word}")
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self._blank_run.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


def with_ids(docs: DataFrame, ranks_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids``: each text's token ids and ``end_id``, as little-endian 32-bit words; null texts are empty."""
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks.value)
        for texts in batches:
            yield pd.Series([encoder.encode(text or "") + end for text in texts], dtype=object)
        # Workers outlive their tasks, and later stages need the room.
        del encoder
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", encode("text").alias("ids"))


def cut_pieces(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: documents over ``capacity`` tokens cut, a shorter piece first."""
    tokens = (F.octet_length("ids") / 4).cast("long")
    head = F.when(tokens % capacity > 0, tokens % capacity).otherwise(capacity)
    pieces = F.sequence(F.lit(0), F.ceil(tokens / capacity).cast("int") - 1)
    start = F.when(F.col("piece") == 0, 0).otherwise(head + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, head).otherwise(capacity)
    return (
        encoded.select("doc_id", "ids", F.explode(pieces).alias("piece"))
        .withColumns({"start": start.cast("long"), "length": length.cast("long")})
        .withColumn("ids", F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
        .select("doc_id", "piece", "start", "length", "ids")
    )


def plan_best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in rows of ``SLOT_SCHEMA``.

    Lengths are taken from the longest down. Pieces go where they leave the
    least room, else to new sequences. Sequences with equal room are handled
    together as a run of numbers, so the work depends on the number of lengths,
    not of pieces. In a row, ranks ``first_rank`` to ``last_rank`` of a length
    fill sequences from ``first_sequence`` on, ``each`` to a sequence.
    """
    slots = []
    rooms: list[tuple[int, int, int]] = []  # room, first sequence, sequences
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, (length,))
            if at < len(rooms):
                room, first, n = rooms.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            used = min(n, left // each)
            if not used:
                each, used = left, 1
            slots.append((length, rank, rank + used * each - 1, first, each, capacity - room))
            rank, left = rank + used * each, left - used * each
            if room > each * length:
                insort(rooms, (room - each * length, first, used))
            if n > used:
                insort(rooms, (room, first + used, n - used))
    return slots


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length`` (at most ``capacity``).

    ``pieces`` is read several times: pass a stored table. Repeated rows get
    places of their own. No rows give no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_best_fit(counts, capacity), SLOT_SCHEMA).withColumnRenamed("length", "_length")
    ranked = running_totals(
        pieces.withColumns({"_key": F.struct("doc_id", "piece"), "_one": F.lit(1)}),
        "length",
        "_key",
        {"_rank": "_one"},
        BLOCK_PIECES,
    )
    nth = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(slots, (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumns(
            {
                "sequence_id": F.col("first_sequence") + F.floor(nth / F.col("each")),
                "offset": F.col("first_offset") + nth % F.col("each") * F.col("length"),
            }
        )
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, ranks_file: str, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids.

    With ``keep_ids``, column ``ids`` holds the ids themselves, as little-endian 32-bit words.
    """
    pieces = cut_pieces(with_ids(docs, ranks_file)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *["ids"] * keep_ids
    )
    return pack(Stored(docs.sparkSession, "packing").write(pieces))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 1024 tokens, with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(read_corpus(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
