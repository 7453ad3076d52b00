"""Text probabilities from a hierarchical Pitman-Yor model of word pairs.

Every word is a restaurant whose customers are the words seen after it. A table
serves one word, and each table sends one customer to the restaurant that all
contexts share as their parent; that one's tables draw on a uniform base. Few
tables for many customers mean that a word is common after this context only.

Seating is sampled by Gibbs sweeps: given the rest, all customers of a word leave
their restaurant and are seated anew. Pairs are counted over the whole corpus,
and within a sweep every pair is seated by itself, so a common context is spread
over all tasks. The last sweep draws several seatings, and a word's probability
is the mean of what these predict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import blocks
from .storage import Stored, read_corpus

SAMPLES = (1, 3)
STRENGTH = 1.0
PROPOSALS = 2
FEW = 16
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b" " * 5)
_EMPTY, _END = -2, 0
_STATE = "block long, tokens binary, keys binary, ids binary, lengths binary, learn binary"
_SEATED = _STATE + ", counts binary, own binary, tables binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of whole texts as numbered words; number 0 ends a text."""
    ids = blocks.block_ids()

    def block() -> pd.DataFrame:
        # Keys of words are even, those of pairs odd.
        keys = pd.util.hash_array(np.array([*words, b""], object)[:-1], categorize=False) & ~np.uint64(1)
        arrays = np.concatenate(codes), keys, np.array(docs, np.int64), np.array(lengths, np.int64), np.array(learn, bool)
        return pd.DataFrame([(next(ids), *map(blocks.packed, arrays))], columns=["block", "tokens", "keys", "ids", "lengths", "learn"])

    def start() -> tuple:
        words = [b"\n"]
        return words, blocks.Numbers(words, {b"": _EMPTY}), [], [], [], []

    words, numbers, codes, docs, lengths, learn = start()
    for batch in batches:
        for doc, text, known in zip(batch["doc_id"], batch["text"], batch["learn"]):
            tokens = np.concatenate([*blocks.encoded(text.encode("utf-8", "surrogatepass").translate(_LETTERS), numbers), [_END]]).astype(np.int32)
            codes.append(tokens[tokens != _EMPTY])
            docs.append(doc)
            lengths.append(len(codes[-1]))
            learn.append(known)
            if sum(lengths) >= blocks.BLOCK_WORDS:
                yield block()
                words, numbers, codes, docs, lengths, learn = start()
    if codes:
        yield block()


class Block:
    """A block's tokens and its distinct pairs: ``before`` and ``last`` word of each, and every token's pair."""

    def __init__(self, row: pd.Series):
        self.tokens, self.keys = blocks.unpacked(row["tokens"], "int32"), blocks.unpacked(row["keys"], "uint64")
        self.lengths, self.learn = blocks.unpacked(row["lengths"], "int64"), blocks.unpacked(row["learn"], "bool")
        pairs = np.append([_END], self.tokens[:-1]) * len(self.keys) + self.tokens
        distinct, self.pair = np.unique(pairs, return_inverse=True)
        self.before, self.last = np.divmod(distinct, len(self.keys))

    def pair_keys(self) -> np.ndarray:
        return blocks.mixed(self.keys[self.before], self.keys[self.last]) | np.uint64(1)


def _ask_counts(parts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block = Block(row)
                learnt = np.repeat(block.learn, block.lengths)
                counts = [np.bincount(x[learnt], minlength=n) for x, n in ((block.tokens, len(block.keys)), (block.pair, len(block.last)))]
                keys = np.concatenate([block.keys, block.pair_keys()])
                yield pd.DataFrame(blocks.asked(row["block"], keys, np.concatenate(counts), parts))

    return run


def _sizes(keys: np.ndarray, totals: np.ndarray) -> list[int]:
    """Tokens, distinct words, distinct pairs, and pairs seen once and twice."""
    words, pairs = totals[keys & np.uint64(1) == 0], totals[keys & np.uint64(1) == 1]
    return [words.sum(), (words > 0).sum(), (pairs > 0).sum(), (pairs == 1).sum(), (pairs == 2).sum()]


def _chance(keys: np.ndarray, seed: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on key and seed alone, so that all blocks seat a pair alike."""
    return (blocks.mixed(keys, seed) >> np.uint64(11)) / float(1 << 53)


def _ways(customers: int, discount: float) -> list[float]:
    """Weight of all seatings of so many customers at 1, 2, ... tables (generalised Stirling numbers)."""
    ways = [1.0]
    for seated in range(1, customers):
        joined = [w * (seated - discount * (t + 1)) for t, w in enumerate(ways)] + [0.0]
        ways = [j + opened for j, opened in zip(joined, [0.0, *ways])]
    return ways


def seat(keys: np.ndarray, customers: np.ndarray, weight: np.ndarray, discount: float, seed: int) -> np.ndarray:
    """Tables that each word's ``customers`` take in their restaurant, drawn given everything else.

    A customer opens a table in proportion to ``weight``, the parent's
    probability of the word times what the restaurant gives to new tables, and
    joins one in proportion to the customers there less the discount. Up to
    ``FEW`` customers, the number of tables is drawn from all their seatings;
    more of them enter one after another, see :func:`_enter`.
    """
    chosen = (customers > 0).astype(np.int64)
    weight = np.broadcast_to(weight, len(chosen))
    for size in range(2, FEW + 1):
        at = np.flatnonzero(customers == size)
        here, power, below = weight[at], 1.0, [0.0]
        for ways in _ways(size, discount):
            below.append(below[-1] + ways * power)
            power = power * here
        limit = _chance(keys[at], seed) * below[-1]
        for reached in below[1:-1]:
            chosen[at] += reached <= limit
    many = np.flatnonzero(customers > FEW)
    chosen[many] = _enter(keys[many], customers[many], weight[many], discount, seed)
    return chosen


def _enter(keys: np.ndarray, customers: np.ndarray, weight: np.ndarray, discount: float, seed: int) -> np.ndarray:
    """Tables of customers that enter one after another, in groups of a quarter of those already seated.

    That prefers some seatings, so later proposals replace the first by the
    ratio of their weights.
    """
    chosen, best = np.ones(len(keys)), np.full(len(keys), np.inf)
    for proposal in range(PROPOSALS):
        tables, order, at, seated, step = np.ones(len(keys)), np.zeros(len(keys)), np.arange(len(keys)), 1, 0
        while len(at):
            group = max(1, seated // 4)
            run = np.minimum(group, customers[at] - seated)
            room = weight[at] + seated + (run - 1) / 2 - discount * tables[at]
            order[at] += run * np.log(room)
            step += 1
            tables[at] += np.floor(run * weight[at] / room + _chance(keys[at], seed * 1000003 + proposal * 1009 + step))
            seated += group
            at = at[customers[at] > seated]
        taken = (proposal == 0) | (np.log(_chance(keys, seed * 1000003 - proposal - 1) + 1e-300) < order - best)
        chosen, best = np.where(taken, tables, chosen), np.where(taken, order, best)
    return chosen


def _discount(once: float, twice: float) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


class Model:
    """Figures that all blocks share in a sweep.

    A word's sums hold, for each sample, the tables that it has as a context,
    then the guests that contexts sent for it to the parent, then the tables
    that serve these there.
    """

    def __init__(self, sizes: list[float], samples: int = 0, totals: list[float] = ()):
        self.sizes, self.samples, self.totals = sizes, samples, list(totals)
        self.discount = _discount(*sizes[3:5])

    def parent(self, sums: np.ndarray, sample: int) -> np.ndarray:
        """Probability of words in the shared restaurant after one of the last sweep's samples."""
        guests, seats = sums[:, self.samples + sample], sums[:, 2 * self.samples + sample]
        customers, tables = self.totals[self.samples + sample], self.totals[2 * self.samples + sample]
        base = (STRENGTH + self.discount * tables) / (self.sizes[1] + 1)
        return (guests - self.discount * seats + base) / (STRENGTH + customers)


def _sweep(model: Model, samples: int, number: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Seat all pairs of a block ``samples`` times, given the state that the last sweep left."""

    def run(state: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        row = state.iloc[0]
        block, words = Block(row), len(blocks.unpacked(row["keys"], "uint64"))
        keys = block.pair_keys()
        if model.samples:
            counts, own = blocks.unpacked(row["counts"], "int64"), blocks.unpacked(row["own"], "bool")
            sums = blocks.answered(answer, block.keys, 3 * model.samples)[0]
            tables, parent = sums[:, model.samples - 1], model.parent(sums, model.samples - 1)
        else:
            counts, own = blocks.answered(answer, np.concatenate([block.keys, keys]))
            own = own[words:]
            tables = counts[:words] * model.sizes[2] / max(model.sizes[0], 1)
            parent = (counts[:words] + 1) / (model.sizes[0] + model.sizes[1] + 1)
        weight = (STRENGTH + model.discount * tables[block.before]) * parent[block.last]
        seats = np.stack([seat(keys, counts[words:], weight, model.discount, number + s) for s in range(samples)], 1)
        kept = {"counts": counts, "own": own, "tables": seats.ravel()}
        return pd.DataFrame([row[["block", "tokens", "keys", "ids", "lengths", "learn"]].to_dict() | {k: blocks.packed(v) for k, v in kept.items()}])

    return run


def _ask_tables(samples: int, parts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per word and sample, the tables that it has as a context and those that serve it, each pair counted by one block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block, own = Block(row), blocks.unpacked(row["own"], "bool")
                seats = blocks.unpacked(row["tables"], "int64").reshape(-1, samples) * own[:, None]
                sums = [np.bincount(side, seats[:, s], len(block.keys)) for side in (block.before, block.last) for s in range(samples)]
                yield pd.DataFrame(blocks.asked(row["block"], block.keys, np.stack(sums, 1).astype(np.int64), parts))

    return run


def _parent_tables(samples: int, discount: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Seat the guests of each word in the parent, where every new table costs the same."""

    def run(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.stack([seat(keys, sums[:, samples + s], discount, discount, s) for s in range(samples)], 1)

    return run


def _score(model: Model) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(state: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        row = state.iloc[0]
        block = Block(row)
        counts = blocks.unpacked(row["counts"], "int64")
        seats = blocks.unpacked(row["tables"], "int64").reshape(-1, model.samples)
        sums = blocks.answered(answer, block.keys, 3 * model.samples)[0]
        own, pairs = counts[: len(block.keys)], counts[len(block.keys) :]
        room = STRENGTH + own[block.before]
        chance = np.zeros(len(pairs))
        for sample in range(model.samples):
            new = (STRENGTH + model.discount * sums[block.before, sample]) * model.parent(sums, sample)[block.last]
            chance += (pairs - model.discount * seats[:, sample] + new) / room / model.samples
        base = np.log10((own + 1) / (model.sizes[0] + model.sizes[1] + 1))
        starts = np.cumsum(block.lengths) - block.lengths
        columns = {
            "doc_id": blocks.unpacked(row["ids"], "int64"),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((own > 0).astype(np.int64)[block.tokens], starts),
            "base_score": np.add.reduceat(base[block.tokens], starts),
            "score": np.add.reduceat(np.log10(chance)[block.pair], starts),
        }
        return pd.DataFrame(columns)

    return run


def score_texts(docs: DataFrame, learn: Column, samples: tuple[int, ...] = SAMPLES) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row for each row of ``docs``. Words are what stands between white space,
    A-Z in lower case; one more token ends a text, so null and empty texts have
    one. ``base_score`` comes from single word counts plus one. ``samples``
    gives the seatings drawn in each sweep. Equal texts get equal scores; other
    columns don't matter; no rows give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    parts = blocks.parts_for(texts)
    stored = Stored(docs.sparkSession, "restaurants")
    state = stored.write(texts.mapInPandas(_encode, _STATE))
    answer = stored.write(blocks.answers(state.mapInPandas(_ask_counts(parts), blocks.ASKED), measure=_sizes))
    model = Model(blocks.measures(answer) or [0] * 5)
    for number, drawn in enumerate(samples):
        sweep = _sweep(model, drawn, 100 * number)
        seated = stored.write(state.groupBy("block").cogroup(answer.groupBy("block")).applyInPandas(sweep, _SEATED))
        stored.drop(state)
        stored.drop(answer)
        asking = seated.mapInPandas(_ask_tables(drawn, parts), blocks.ASKED)
        seats = _parent_tables(drawn, model.discount)
        state, answer = seated, stored.write(blocks.answers(asking, 2 * drawn, seats, lambda keys, totals: totals.sum(axis=0)))
        model = Model(model.sizes, drawn, blocks.measures(answer) or [0] * 3 * drawn)
    scores = state.groupBy("block").cogroup(answer.groupBy("block")).applyInPandas(_score(model), _SCORES)
    return scores.withColumn("train_tokens", F.lit(int(model.sizes[0])).cast("long"))


def held_out(doc_id: Column) -> Column:
    """Every seventh document by a checksum of its id: never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text of ``documents``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
