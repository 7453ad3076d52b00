"""Ranking metrics against graded relevance (grades 0, 1, 2).

Every ordering is a score column: higher is better, ties go to the lower
``item_id``, NaN ranks first and null last. Metrics are computed per search
with windows partitioned by ``search_id``; all orderings of one call share the
same exchange, so the log is shuffled once however many orderings are scored.

* NDCG@k uses the gain ``2^grade - 1`` and the discount ``log2(rank + 1)``.
  The ideal order sorts the page's own rows by grade, so listings never shown
  do not lower the score. Searches with ideal DCG 0 are skipped, not scored 0.
* MRR takes ``1 / rank`` of the first row whose grade is exactly 2, with no
  cutoff; searches without one are skipped. NDCG and MRR therefore average
  over different searches, and both report how many they used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import nan_if_null, safe_ratio

DEFAULT_K = 10


def _order_window(score: str | Column, keys: Sequence[str]) -> Window:
    score = F.col(score) if isinstance(score, str) else score
    return Window.partitionBy(*keys).orderBy(score.desc_nulls_last(), F.col("item_id").asc())


def rank_by(score: str | Column, keys: Sequence[str] = ("search_id",)) -> Column:
    """Row number within the page: score descending, then ``item_id`` ascending."""
    return F.row_number().over(_order_window(score, keys))


def ideal_rank(keys: Sequence[str] = ("search_id",)) -> Column:
    """Row number within the page in the ideal order: grade descending, nulls last."""
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("grade").desc_nulls_last(), F.col("item_id").asc())
    )


def rerank(df: DataFrame, score_col: str, rank_col: str = "new_rank", keys: Sequence[str] = ("search_id",)) -> DataFrame:
    """Number each page's rows 1..n under ``score_col``."""
    return df.withColumn(rank_col, rank_by(score_col, keys))


def gain_at(rank: Column, k: int | None) -> Column:
    """Discounted gain of the row's grade at ``rank``; 0 beyond ``k`` or for a null grade."""
    g = (F.pow(F.lit(2.0), F.col("grade")) - F.lit(1.0)) / F.log2(rank.cast("double") + F.lit(1.0))
    cond = F.col("grade").isNotNull()
    if k is not None:
        cond = cond & (rank <= F.lit(k))
    return F.when(cond, g).otherwise(F.lit(0.0))


def _ranked(df: DataFrame, orderings: Mapping[str, str | Column], keys: Sequence[str]) -> DataFrame:
    cols = {f"_rank_{name}": rank_by(score, keys) for name, score in orderings.items()}
    cols["_rank_ideal"] = ideal_rank(keys)
    return df.withColumns(cols)


def per_search_quality(
    df: DataFrame,
    orderings: Mapping[str, str | Column],
    k: int = DEFAULT_K,
    keys: Sequence[str] = ("search_id",),
    others: Sequence[Column] = (),
) -> DataFrame:
    """One row per search with ``dcg_<name>``, ``idcg`` and ``rr_<name>`` per ordering.

    ``rr_<name>`` is ``1 / rank`` of the first grade-2 row, null when the page has none.
    ``keys`` are the page key plus attributes that are constant within a page;
    ``others`` are further aggregates of the page's rows.
    """
    ranked = _ranked(df, orderings, keys)
    aggs = [*others, F.sum(gain_at(F.col("_rank_ideal"), k)).alias("idcg")]
    for name in orderings:
        r = F.col(f"_rank_{name}")
        aggs.append(F.sum(gain_at(r, k)).alias(f"dcg_{name}"))
        aggs.append(
            (F.lit(1.0) / F.min(F.when(F.col("grade") == 2, r)).cast("double")).alias(f"rr_{name}")
        )
    return ranked.groupBy(*keys).agg(*aggs)


def search_dcg(df: DataFrame, score_col: str, k: int = DEFAULT_K) -> DataFrame:
    """``search_id, dcg, idcg, ndcg`` per search; ``ndcg`` is null when ``idcg`` is 0."""
    per = per_search_quality(df, {"s": score_col}, k)
    return per.select(
        "search_id",
        F.col("dcg_s").alias("dcg"),
        "idcg",
        safe_ratio(F.col("dcg_s"), F.col("idcg")).alias("ndcg"),
    )


def _summary_aggs(names: Sequence[str]) -> list[Column]:
    aggs = []
    for name in names:
        ratio = F.when(F.col("idcg") > 0, F.col(f"dcg_{name}") / F.col("idcg"))
        aggs += [
            F.avg(ratio).alias(f"ndcg_{name}"),
            F.count(ratio).alias(f"ndcg_n_{name}"),
            F.avg(F.col(f"rr_{name}")).alias(f"mrr_{name}"),
            F.count(F.col(f"rr_{name}")).alias(f"mrr_n_{name}"),
        ]
    return aggs


def compare_orderings(
    df: DataFrame,
    orderings: Mapping[str, str | Column] | Sequence[str],
    k: int = DEFAULT_K,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """NDCG@k and MRR per named ordering, with the number of searches each averages.

    Columns: ``[group_cols...,] ordering, ndcg_at_<k>, mrr, ndcg_searches,
    mrr_searches``. A metric with no eligible search is NaN with count 0.
    ``group_cols`` are page-level attributes (such as ``day``) to report by.
    """
    if not isinstance(orderings, Mapping):
        orderings = {name: name for name in orderings}
    names = list(orderings)
    per = per_search_quality(df, orderings, k, keys=("search_id", *group_cols))
    summary = per.groupBy(*group_cols).agg(*_summary_aggs(names)) if group_cols else per.agg(*_summary_aggs(names))
    rows = [
        F.struct(
            F.lit(name).alias("ordering"),
            nan_if_null(F.col(f"ndcg_{name}")).alias(f"ndcg_at_{k}"),
            nan_if_null(F.col(f"mrr_{name}")).alias("mrr"),
            F.col(f"ndcg_n_{name}").alias("ndcg_searches"),
            F.col(f"mrr_n_{name}").alias("mrr_searches"),
        )
        for name in names
    ]
    return summary.select(*group_cols, F.inline(F.array(*rows)))


def ndcg_at_k_frame(df: DataFrame, score_col: str, k: int = DEFAULT_K) -> DataFrame:
    """One row: ``ndcg_at_k`` (NaN when no search is eligible) and ``searches``."""
    out = compare_orderings(df, {"s": score_col}, k)
    return out.select(F.col(f"ndcg_at_{k}").alias("ndcg_at_k"), F.col("ndcg_searches").alias("searches"))


def mrr_top_grade_frame(df: DataFrame, score_col: str) -> DataFrame:
    """One row: ``mrr`` (NaN when no search has a grade-2 row) and ``searches``."""
    out = compare_orderings(df, {"s": score_col}, DEFAULT_K)
    return out.select("mrr", F.col("mrr_searches").alias("searches"))


def ndcg_at_k(df: DataFrame, score_col: str, k: int = DEFAULT_K) -> float:
    """Mean NDCG@k as a float."""
    return float(ndcg_at_k_frame(df, score_col, k).first()["ndcg_at_k"])


def mrr_top_grade(df: DataFrame, score_col: str) -> float:
    """Mean reciprocal rank of the first grade-2 row as a float."""
    return float(mrr_top_grade_frame(df, score_col).first()["mrr"])


def ndcg_at_cutoffs(
    df: DataFrame,
    orderings: Mapping[str, str | Column] | Sequence[str],
    cutoffs: Sequence[int] = tuple(range(1, 21)),
) -> DataFrame:
    """``ordering, k, ndcg, searches`` for every cutoff, from one pass over the rows.

    Each search contributes DCG and ideal DCG at every cutoff as columns of a
    single aggregate; a search counts at cutoff k only when its ideal DCG@k > 0.
    """
    if not isinstance(orderings, Mapping):
        orderings = {name: name for name in orderings}
    ranked = _ranked(df, orderings, ("search_id",))
    # Each row's gain under each ordering is computed once; the cutoffs only compare ranks.
    top = max(cutoffs)
    gains = {"ideal": gain_at(F.col("_rank_ideal"), top)}
    gains.update({name: gain_at(F.col(f"_rank_{name}"), top) for name in orderings})
    ranked = ranked.withColumns({f"_gain_{n}": g for n, g in gains.items()})

    def dcg(name: str, k: int):
        rank = F.col("_rank_ideal" if name == "ideal" else f"_rank_{name}")
        return F.sum(F.when(rank <= k, F.col(f"_gain_{name}")).otherwise(F.lit(0.0)))

    aggs = []
    for k in cutoffs:
        aggs.append(dcg("ideal", k).alias(f"idcg_{k}"))
        for name in orderings:
            aggs.append(dcg(name, k).alias(f"dcg_{name}_{k}"))
    per = ranked.groupBy("search_id").agg(*aggs)
    totals = []
    for k in cutoffs:
        for name in orderings:
            ratio = F.when(F.col(f"idcg_{k}") > 0, F.col(f"dcg_{name}_{k}") / F.col(f"idcg_{k}"))
            totals += [F.avg(ratio).alias(f"ndcg_{name}_{k}"), F.count(ratio).alias(f"n_{name}_{k}")]
    summary = per.agg(*totals)
    rows = [
        F.struct(
            F.lit(name).alias("ordering"),
            F.lit(int(k)).alias("k"),
            nan_if_null(F.col(f"ndcg_{name}_{k}")).alias("ndcg"),
            F.col(f"n_{name}_{k}").alias("searches"),
        )
        for name in orderings
        for k in cutoffs
    ]
    return summary.select(F.inline(F.array(*rows)))


def per_search_metrics(df: DataFrame, orderings: Mapping[str, str | Column], k: int = DEFAULT_K) -> DataFrame:
    """Per search: ``ndcg_<name>`` (null when ideal DCG is 0) and ``rr_<name>``."""
    per = per_search_quality(df, orderings, k)
    cols = ["search_id"]
    for name in orderings:
        cols.append(safe_ratio(F.col(f"dcg_{name}"), F.col("idcg")).alias(f"ndcg_{name}"))
    for name in orderings:
        cols.append(F.col(f"rr_{name}"))
    return per.select(*cols)


def ndcg_by_group(df: DataFrame, score: str | Column, group_cols: Sequence[str], k: int = DEFAULT_K) -> DataFrame:
    """Mean NDCG@k and eligible searches per group of page-level attributes."""
    per = per_search_quality(df, {"s": score}, k, keys=("search_id", *group_cols))
    ratio = F.when(F.col("idcg") > 0, F.col("dcg_s") / F.col("idcg"))
    return (
        per.filter(F.col("idcg") > 0)
        .groupBy(*group_cols)
        .agg(F.avg(ratio).alias(f"ndcg_at_{k}"), F.count(ratio).alias("searches"))
    )


def paired_differences(df: DataFrame, orderings: Sequence[str], k: int = DEFAULT_K) -> DataFrame:
    """Mean NDCG@k difference of every ordering to each earlier one, with errors that allow for heavy users.

    Both orderings of a pair are measured on the same searches. Searches of one
    user aren't independent, so the error adds up each user's deviations before
    squaring them. ``low`` and ``high`` bound the 95% interval; with a single
    user there is no error. Without a search with a positive ideal DCG there
    are no rows.
    """
    per = per_search_quality(df, {n: n for n in orderings}, k, others=[F.min("user_id").alias("user_id")]).where("idcg > 0")
    pairs = [(a, b) for i, a in enumerate(orderings) for b in orderings[:i]]
    sums = [F.sum((F.col(f"dcg_{a}") - F.col(f"dcg_{b}")) / F.col("idcg")).alias(f"d{i}") for i, (a, b) in enumerate(pairs)]
    users = per.groupBy("user_id").agg(F.count("*").alias("n"), *sums)
    # The squares of d - n * mean, multiplied out, need no second pass for the mean.
    parts = [F.sum("n").alias("searches"), F.count("*").alias("users"), F.sum(F.col("n") * F.col("n")).alias("nn")]
    for i in range(len(pairs)):
        d = F.col(f"d{i}")
        parts += [F.sum(d).alias(f"s{i}"), F.sum(d * d).alias(f"ss{i}"), F.sum(d * F.col("n")).alias(f"sn{i}")]
    total = users.agg(*parts).where("searches > 0")
    rows = []
    for i, (a, b) in enumerate(pairs):
        mean = F.col(f"s{i}") / F.col("searches")
        squares = F.col(f"ss{i}") - 2 * mean * F.col(f"sn{i}") + mean * mean * F.col("nn")
        error = F.when(F.col("users") > 1, F.sqrt(F.greatest(squares, F.lit(0.0))) / F.col("searches"))
        rows.append(
            F.struct(
                F.lit(a).alias("ordering"), F.lit(b).alias("baseline"), "searches", "users", mean.alias("difference"),
                error.alias("std_error"), (mean - 1.96 * error).alias("low"), (mean + 1.96 * error).alias("high"),
            )
        )
    return total.select(F.inline(F.array(*rows)))
