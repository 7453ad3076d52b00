"""Text quality learnt without labels.

Simple heuristics vote good, bad or nothing on every text. They overlap and
err, so expectation-maximisation over the counts of vote patterns estimates how
reliable each one is, and with that how probably a text with given votes is
good. These probabilities train a linear scorer on hashed features of the
writing, which then scores all texts, whether or not a heuristic fits them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import hashed_words
from .storage import Stored, read_corpus

SLOTS = 1024
TRAINING_TEXTS = 6000
MIN_SCORE = 0.5
WINDOW = 1 << 20
EM_ROUNDS = 100
GOOD, BAD, NONE = "+", "-", "0"

KINDS = ("lower", "upper", "digit", "blank", "line", "stop", "comma", "pause", "bar", "sign", "other")


def _kind(code: int) -> int:
    char = chr(code)
    if code > 127:
        return KINDS.index("other")
    named = {"\n": "line", ".": "stop", ",": "comma", "!": "pause", "|": "bar"}
    tests = {"lower": char.islower(), "upper": char.isupper(), "digit": char.isdigit(), "blank": char.isspace()}
    return KINDS.index(named.get(char) or next((kind for kind, holds in tests.items() if holds), "sign"))


_KIND_OF = np.array([_kind(code) for code in range(256)], dtype=np.uint32)

# Good within the first pair of bounds, bad outside the second, undecided between.
HEURISTICS = {
    "upper_share": ((0.0, 0.1), (0.0, 0.3)),
    "sign_share": ((0.0, 0.06), (0.0, 0.1)),
    "bars_per_word": ((0.0, 0.0), (0.0, 0.05)),
    "distinct_share": ((0.6, 1.0), (0.45, 1.0)),
    "stutter_share": ((0.0, 0.05), (0.0, 0.15)),
    "word_length": ((4.0, 6.5), (3.0, 8.5)),
}


def measure(text: str) -> tuple[list[float], np.ndarray]:
    """What the heuristics look at, in their order, and hashed features between 0 and 1.

    Features are shares of character-kind triples, hashed to slots, and hashed
    levels of the shares of distinct and of immediately repeated words.
    """
    kinds, grams, words = np.zeros(len(KINDS)), np.zeros(SLOTS), []
    for start in range(0, len(text), WINDOW):
        data = text[start : start + WINDOW].encode("utf-8", "surrogatepass")
        codes = _KIND_OF[np.frombuffer(data, dtype=np.uint8)]
        kinds += np.bincount(codes, minlength=len(KINDS))
        triples = (codes[:-2] * 121 + codes[1:-1] * 11 + codes[2:]) * np.uint32(2654435761)
        grams += np.bincount(triples >> np.uint32(22), minlength=SLOTS)
        words.append(hashed_words(data)[0])
    found = np.concatenate(words)
    n = max(1, len(found))
    distinct = len(np.unique(found)) / n
    stutter = float((found[1:] == found[:-1]).sum()) / n
    lower, upper, digit, blank, line, *signs, other = kinds
    letters = lower + upper + other
    shares = [upper / max(1, lower + upper), sum(signs) / max(1, kinds.sum()), kinds[KINDS.index("bar")] / n, distinct, stutter]
    features = np.sqrt(grams / max(1, grams.sum()))
    for kind, share in enumerate((distinct, stutter)):
        features[hash((kind, int(share * 10))) % SLOTS] += 1
    return [*shares, letters / n], features


def votes(measures: list[float]) -> str:
    """One sign per heuristic."""
    return "".join(
        GOOD if good[0] <= x <= good[1] else NONE if fair[0] <= x <= fair[1] else BAD
        for x, (good, fair) in zip(measures, HEURISTICS.values())
    )


def _patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"votes": [votes(measure(text)[0]) for text in batch["text"]]})


def posteriors(counts: dict[str, int]) -> dict[str, float]:
    """Probability that a text with each vote pattern is good.

    Expectation-maximisation over the patterns' counts, from the majority on:
    how often each heuristic votes how on good and on bad texts, and how many
    are good. Heuristics count as independent given the text's quality.
    """
    patterns = list(counts)
    n = np.array([counts[p] for p in patterns], dtype=float)
    cast = np.array([[[v == kind for kind in (GOOD, BAD, NONE)] for v in p] for p in patterns], dtype=float)
    good = (1 + cast[:, :, 0].sum(1)) / (2 + cast[:, :, :2].sum((1, 2)))
    for _ in range(EM_ROUNDS):
        sides = []
        for share in (good, 1 - good):
            rates = np.einsum("p,pjk->jk", n * share, cast) + 0.5
            rates /= rates.sum(1, keepdims=True)
            sides.append(np.log(((n * share).sum() + 1) / (n.sum() + 2)) + np.einsum("pjk,jk->p", cast, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -50, 50)))
    return dict(zip(patterns, good.tolist()))


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(votes(m), f.astype(np.float32).tobytes()) for m, f in map(measure, batch["text"])]
        yield pd.DataFrame(rows, columns=["votes", "features"])


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 400, rate: float = 2.0) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression on probabilities. Both sides weigh the same."""
    inputs = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(inputs.shape[1])
    balance = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        weights -= rate * (inputs.T @ (balance * (chance - good)) + 1e-4 * weights)
    return weights


def score_quality(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` with ``_quality``, 0 to 1. Null and blank texts score 0.

    All texts count for the heuristics' reliability. The scorer is fitted on
    about ``training_texts`` of them, picked by a hash of their id.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where(F.col("text").rlike(r"\S"))
    found = Stored(spark, "quality").write(texts.mapInPandas(_patterns, "votes string").groupBy("votes").count())
    counts = {r["votes"]: r["count"] for r in found.collect()}
    good = posteriors(counts) if counts else {}
    share = min(1.0, training_texts / max(1, sum(counts.values())))
    picked = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    examples = picked.mapInPandas(_examples, "votes string, features binary").toPandas()
    if len(examples):
        inputs = np.stack([np.frombuffer(f, dtype=np.float32) for f in examples["features"]])
        weights = fit_scorer(inputs, examples["votes"].map(good).to_numpy())
    else:
        weights = np.zeros(SLOTS + 1)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        *slopes, intercept = shared.value
        slopes = np.array(slopes)
        return pd.Series([1 / (1 + np.exp(-(measure(t)[1] @ slopes + intercept))) if t and t.strip() else 0.0 for t in values])

    return docs.withColumn("_quality", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text of ``documents``, and whether it is good enough to keep."""
    scored = score_quality(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", F.col("_quality").alias("score"), (F.col("_quality") >= MIN_SCORE).alias("kept"))
