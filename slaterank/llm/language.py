"""Language identification by naive Bayes over hashed character n-grams.

Training counts n-grams per language over all labelled texts; the matrix of
log-probabilities, bounded by languages times ``SLOTS``, is broadcast, and a
text's score is the sum of its n-grams' rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_corpus

SLOTS = 1 << 15
SIZES = (2, 3)
WINDOW = 1 << 20
EVIDENCE = 40
SMOOTHING = 0.5
MIN_SCORE = 0.5
UNKNOWN = "und"
_PRIMES = (2654435761, 2246822519, 3266489917)


def _slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of the lower-cased text, in windows so that memory stays bounded."""
    longest = max(SIZES)
    for start in range(0, len(text), WINDOW):
        part = f" {text[max(0, start - longest + 1) : start + WINDOW].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        mixed = [codes * np.uint32(p) for p in _PRIMES]
        for size in SIZES:
            grams = mixed[0][: len(codes) - size + 1].copy()
            for i in range(1, size):
                grams ^= np.roll(mixed[i], -i)[: len(grams)]
            yield (grams * np.uint32(2654435769 + 2 * size)) >> np.uint32(32 - SLOTS.bit_length() + 1)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            for slots in _slots(text):
                counts.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))[:] += np.bincount(slots, minlength=SLOTS)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pd.DataFrame({"lang": lang, "slot": used, "n": found[used]})


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities, one row per n-gram slot, from rows with ``text`` and ``lang``.

    Rows with a null in either column are left out. Without any row there are no languages.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (
        labelled.mapInPandas(_count_grams, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    table = np.full((SLOTS, len(languages)), SMOOTHING)
    table[counts["slot"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def predict(text: Column, languages: list[str], table: np.ndarray, spark: SparkSession) -> Column:
    """Struct ``lang, score`` for a text column.

    ``score`` is the posterior probability for ``EVIDENCE`` n-grams with the
    text's mean likelihoods, since neighbouring n-grams aren't independent;
    texts in several languages so get lower scores. Null texts and texts
    without a letter get ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            if value is None or not languages or not any(map(str.isalpha, value)):
                rows.append((UNKNOWN, 0.0))
                continue
            total, n = np.zeros(len(languages)), 0
            for slots in _slots(value):
                total += shared.value[slots].sum(axis=0, dtype=np.float64)
                n += len(slots)
            likely = np.exp((total - total.max()) * min(1.0, EVIDENCE / n))
            rows.append((languages[int(total.argmax())], float(likely.max() / likely.sum())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    # Spark would otherwise repeat the prediction in every filter and column that uses it.
    return best.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id: never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_language``, a struct ``lang, score`` learnt from the rows that aren't held out."""
    languages, table = train(docs.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("_language", predict(F.col("text"), languages, table, docs.sparkSession))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents whose language is told with at least ``min_score``; ``lang`` becomes the predicted one."""
    found = identify(docs).where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= min_score))
    return found.withColumn("lang", F.col("_language.lang")).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and its score for every text of ``documents``."""
    return identify(read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("_language.lang").alias("lang_pred"),
        F.col("_language.score").alias("score"),
    )
