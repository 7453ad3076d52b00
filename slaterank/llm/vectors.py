"""Near-duplicate embeddings by product quantisation.

Vectors are dealt to inverted lists by their nearest coarse centre, and stored
there as codes of their residual, one byte per subspace. A vector looks up the
lists whose border is near enough to it, sums tabulated subspace distances to
the codes there, and compares exactly only with vectors whose code may be near.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import Stored, read_corpus

MIN_COSINE = 0.9
LIST_VECTORS = 1000
MAX_LISTS = 4096
SAMPLE_PER_LIST = 64
MIN_SAMPLE = 8192
SUBSPACES = 8
CODES = 256
BLOCK_VECTORS = 4096
CHUNK = 64
# Neighbours differ by up to 0.45 in a direction of their own, of which about 0.45 / sqrt(dimensions)
# points to any one border. Four times that is allowed for.
BORDER_SPREADS = 4.0


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point, for some thousand points at a time."""
    half = (centres**2).sum(1) / 2
    parts = [points[i : i + BLOCK_VECTORS] for i in range(0, len(points), BLOCK_VECTORS)]
    return np.concatenate([(part @ centres.T - half).argmax(1) for part in parts])


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres; the first ones are evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres[sizes > 0] = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
    return centres


class Quantiser:
    """Coarse centres, and codebooks for the residuals' subspaces."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, lists)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        residuals = sample - self.centres[_nearest(sample, self.centres)]
        self.books = [_centres(residuals[:, part], CODES) for part in self.parts]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to all coarse centres, less the vector's own square."""
        return (self.centres**2).sum(1) - 2 * (vectors @ self.centres.T)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return self.distances(vectors).argmin(1)

    def probes(self, vector: np.ndarray, border: float) -> np.ndarray:
        """Lists that hold points within ``border`` of the vector, towards their side."""
        distances = self.distances(vector[None])[0]
        home = distances.argmin()
        apart = np.linalg.norm(self.centres - self.centres[home], axis=1)
        return np.flatnonzero(distances - distances[home] <= 2 * border * apart)

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        nearest = [(residuals[:, p] @ b.T - (b**2).sum(1) / 2).argmax(1) for p, b in zip(self.parts, self.books)]
        return np.stack(nearest, axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)

    def table(self, residuals: np.ndarray) -> np.ndarray:
        """Squared distances of each residual's subspaces to all codes."""
        table = np.full((len(residuals), len(self.parts), CODES), np.inf, dtype=np.float32)
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            own = residuals[:, part]
            table[:, i, : len(book)] = (own**2).sum(1)[:, None] - 2 * own @ book.T + (book**2).sum(1)
        return table


def _units(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack([np.frombuffer(v, dtype=np.float64) for v in vectors])
    # The largest component becomes 1 first, so that no square overflows or vanishes.
    stacked = stacked / np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _placed(quantiser, border: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector with the list that stores it, ``home``, and all ``lists`` that it looks up."""
    for batch in batches:
        units = _units(batch["vector"]).astype(np.float32)
        homes = quantiser.value.nearest(units)
        lists = [np.union1d(quantiser.value.probes(unit, border), home).astype(np.int32) for unit, home in zip(units, homes)]
        yield batch.assign(home=homes, lists=lists)


def _dealt(placed: DataFrame) -> DataFrame:
    """Vectors dealt to groups ``list, block, chunk``, in which some are ``stored`` and the others look them up.

    A list's stored vectors are cut into blocks and those that look it up into
    chunks, of about ``BLOCK_VECTORS`` each. Every block meets every chunk, so
    all pairs are compared and no group grows with its list.
    """
    asked = placed.select("vec_id", "copies", "vector", "home", F.explode("lists").alias("list"))
    cut = asked.groupBy("list").agg(
        F.ceil(F.count_if(F.col("home") == F.col("list")) / BLOCK_VECTORS).alias("blocks"),
        F.ceil(F.count("*") / BLOCK_VECTORS).alias("chunks"),
    )
    asked = asked.join(F.broadcast(cut.where("blocks > 0")), "list")

    def one(parts: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), parts)

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    def rows(of: DataFrame, block: Column, chunk: Column, stored: bool) -> DataFrame:
        return of.select("vec_id", "copies", "vector", "list", block.alias("block"), chunk.alias("chunk"), F.lit(stored).alias("stored"))

    held = asked.where("home = list")
    return rows(held, one("blocks"), every("chunks"), True).union(rows(asked, every("blocks"), one("chunks"), False))


def _linked(quantiser, min_cosine: float, key: tuple[int, int, int], rows: pd.DataFrame) -> pd.DataFrame:
    """Links between a block's vectors and those that look it up: ``n`` per vector, and ``a, b`` that hold components together."""
    books = quantiser.value
    units = _units(rows["vector"])
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    stored = np.flatnonzero(rows["stored"])
    looking = np.flatnonzero(~rows["stored"])
    if not len(stored):
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)
    residuals = (units - books.centres[key[0]]).astype(np.float32)
    codes = books.encode(residuals[stored])
    missed = np.linalg.norm(residuals[stored] - books.decode(codes), axis=1)
    reach = (np.sqrt(2 - 2 * min_cosine) + missed + 1e-3) ** 2
    component = np.arange(len(stored))
    found = []
    for start in range(0, len(looking), CHUNK):
        asking = looking[start : start + CHUNK]
        table = books.table(residuals[asking])
        near = sum(table[:, i][:, codes[:, i]] for i in range(codes.shape[1])) <= reach
        some = np.flatnonzero(near.any(0))
        links = near[:, some] & (units[asking] @ units[stored[some]].T >= min_cosine)
        links &= ids[asking][:, None] != ids[stored[some]]
        for one in np.flatnonzero(links.any(1)):
            others = some[links[one]]
            vec_id = ids[asking[one]]
            found.append((vec_id, ids[stored[others[0]]], copies[stored[others]].sum()))
            parts, first = np.unique(component[others], return_index=True)
            if len(parts) > 1:
                found += [(ids[stored[others[i]]], vec_id, 0) for i in first]
                component[np.isin(component, parts)] = parts[0]
    return pd.DataFrame(found, columns=["a", "b", "n"], dtype=np.int64)


def _links(stored: Stored, classes: DataFrame, total: int, length: int, min_cosine: float) -> DataFrame:
    """Links ``a, b, n`` between ``total`` different vectors of one length, as :func:`_linked` gives them."""
    lists = min(MAX_LISTS, -(-total // LIST_VECTORS))
    sample = classes.orderBy(F.xxhash64("vec_id")).limit(max(MIN_SAMPLE, SAMPLE_PER_LIST * lists)).toPandas()
    fitted = Quantiser(_units(sample["vector"]).astype(np.float32), lists)
    quantiser = stored.spark.sparkContext.broadcast(fitted)
    border = BORDER_SPREADS * np.sqrt((2 - 2 * min_cosine) / length)
    placed = stored.write(
        classes.mapInPandas(partial(_placed, quantiser, border), "vec_id long, copies long, vector binary, home int, lists array<int>")
    )
    return stored.write(
        _dealt(placed).groupBy("list", "block", "chunk").applyInPandas(
            lambda key, rows: _linked(quantiser, min_cosine, key, rows), "a long, b long, n long"
        )
    )


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding``).

    Null, empty and zero vectors and those with null or non-finite components
    link with nothing. Vectors are compared with all others of their length, each
    length with a quantiser of its own. Equal vectors are compared once. A
    quantiser is fitted on a sample of ``SAMPLE_PER_LIST`` vectors per list,
    ``MIN_SAMPLE`` at least; all vectors are indexed.
    """
    spark = embeddings.sparkSession
    stored = Stored(spark, "vectors")
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stored.write(embeddings.select("vec_id", F.when(usable, vector).alias("vector")))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    packed = F.pandas_udf(lambda vectors: pd.Series([np.asarray(v, dtype=np.float64).tobytes() for v in vectors], dtype=object), "binary")
    classes = stored.write(classes.select("vec_id", "copies", packed("vector").alias("vector")))
    length = F.expr("octet_length(vector) div 8")
    links = spark.createDataFrame([], "a long, b long, n long")
    for size, total in classes.groupBy(length).count().where("count > 1").collect():
        links = links.union(_links(stored, classes.where(length == size), total, size, min_cosine))
    stored.drop(classes)
    counts = links.groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("_n"))
    found = components(links.select("a", "b")).toDF("_node", "_component")
    same = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("_class"), F.count("*").alias("_copies"))
    component = F.coalesce("_component", "_class", "vec_id")
    return (
        rows.join(same, "vector", "left")
        .join(counts, F.col("_class") == F.col("_a"), "left")
        .join(found, F.col("_class") == F.col("_node"), "left")
        .select(
            "vec_id",
            (F.coalesce("_n", F.lit(0)) + F.coalesce(F.col("_copies") - 1, F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` linked by a cosine of at least 0.9."""
    return near_vectors(read_corpus(spark, folder, "embeddings"))
