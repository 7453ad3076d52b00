"""Building result pages from one's own searches and catalog.

A search's candidates are the listings of its market. Grades and the
incumbent's order depend on the listing alone, so both are computed once per
market on the catalog and then joined to searches: the per-search work of an
exploit page is a join with that market's top k, never a sort over every
(search, listing) pair. Only explore pages, whose order is drawn per search,
look at their whole market, which then stands in one row with the search.

Randomness comes from seeded hashes of the keys, so the same seed gives the
same traffic split and the same pages on any cluster and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import flag, logistic, seeded_bucket, seeded_unit

DEFAULT_K = 20
DEFAULT_SEED = 7
DEFAULT_ETA = 0.65
# Rank cutoffs of the grades: ranks 1-3 get grade 2, ranks 4-10 grade 1, the rest 0.
GRADE_CUTOFFS = (3, 10)
# Examination model: P(click | examined) = logistic(1.5 * relevance - 1.2),
# P(book | clicked) = logistic(relevance - 2.2).
CLICK_COEF = (1.5, -1.2)
BOOK_COEF = (1.0, -2.2)


def assign_traffic(
    df: DataFrame,
    key: str = "search_id",
    n_buckets: int = 100,
    explore_frac: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One row per distinct key with a traffic ``bucket`` and an ``is_explore`` flag.

    Both come from differently salted hashes of (seed, key), so they depend on
    nothing but the key and the seed.
    """
    keys = df.select(key).distinct()
    return keys.select(
        key,
        seeded_bucket(seed, "bucket", n_buckets, key).alias("bucket"),
        (seeded_unit(seed, "explore", key) < F.lit(float(explore_frac))).alias("is_explore"),
    )


def distinct_searches(searches: DataFrame) -> DataFrame:
    """Search requests once per ``search_id`` (logged copies are identical)."""
    return searches.dropDuplicates(["search_id"])


def by_market(searches: DataFrame) -> DataFrame:
    """``searches`` in order of their markets, dealt to all shuffle partitions; large markets take several.

    Searches are small but their candidates are many, so few tasks must not get
    all of them. Searches of one market repeat its listings, which a columnar
    file stores briefly as long as they stand together.
    """
    parts = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return searches.repartitionByRange(parts, "city_id", "search_id").sortWithinPartitions("city_id", "search_id")


def candidates(
    searches: DataFrame,
    listings: DataFrame,
    listing_cols: tuple[str, ...] = ("item_id", "price", "quality"),
) -> DataFrame:
    """Every listing of each search's market: ``search_id, user_id, city_id, <listing_cols>``.

    The join is inner, so a search in a market without listings yields nothing.
    """
    s = by_market(distinct_searches(searches).select("search_id", "user_id", "city_id"))
    side = listings.select("city_id", *listing_cols)
    return s.join(side, "city_id", "inner").select("search_id", "user_id", "city_id", *listing_cols)


def grade_from_rank(rank: Column, cutoffs: tuple[int, int] = GRADE_CUTOFFS) -> Column:
    """2 for rank <= cutoffs[0], 1 for rank <= cutoffs[1], else 0."""
    return (
        F.when(rank <= cutoffs[0], F.lit(2)).when(rank <= cutoffs[1], F.lit(1)).otherwise(F.lit(0))
    )


def grade_by_rank(
    df: DataFrame,
    relevance_col: str,
    cutoffs: tuple[int, int] = GRADE_CUTOFFS,
    keys: tuple[str, ...] = ("search_id",),
) -> DataFrame:
    """Add ``rel_rank`` (relevance descending, then ``item_id``) and ``grade`` per group."""
    w = Window.partitionBy(*keys).orderBy(F.col(relevance_col).desc_nulls_last(), F.col("item_id").asc())
    return df.withColumn("rel_rank", F.row_number().over(w)).withColumn(
        "grade", grade_from_rank(F.col("rel_rank"), cutoffs)
    )


def market_grades(listings: DataFrame, relevance_col: str = "quality", cutoffs: tuple[int, int] = GRADE_CUTOFFS) -> DataFrame:
    """``city_id, item_id, rel_rank, grade``: each listing's rank within its market.

    Equal to grading every search's full candidate set, because a search's
    candidates are exactly its market's listings.
    """
    return grade_by_rank(listings.select("city_id", "item_id", relevance_col), relevance_col, cutoffs, ("city_id",))


def relevance_grades(
    searches: DataFrame,
    listings: DataFrame,
    relevance_col: str = "quality",
    cutoffs: tuple[int, int] = GRADE_CUTOFFS,
) -> DataFrame:
    """``search_id, item_id, rel_rank, grade`` for every candidate of every search."""
    graded = market_grades(listings, relevance_col, cutoffs)
    s = distinct_searches(searches).select("search_id", "city_id")
    return s.join(graded, "city_id").select("search_id", "item_id", "rel_rank", "grade")


def select_slate(
    searches: DataFrame,
    listings: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    incumbent_score: Column | None = None,
    search_cols: tuple[str, ...] = (),
    listing_cols: tuple[str, ...] = (),
) -> DataFrame:
    """``search_id, city_id, item_id, position`` (plus requested columns) of each top-k page.

    Exploit searches (``is_explore`` not true) show the k listings with the
    highest ``incumbent_score`` (default ``-price``; null last, ties to the
    lower ``item_id``). Explore searches order their whole market by a seeded
    hash of (seed, search_id, item_id) and show the first k. A market with
    fewer than k listings gives a shorter page. ``search_cols`` and
    ``listing_cols`` are carried from the two inputs.
    """
    score = -F.col("price") if incumbent_score is None else incumbent_score
    s = distinct_searches(searches).select(
        "search_id",
        "city_id",
        *search_cols,
        F.coalesce(F.col("is_explore"), F.lit(False)).alias("_explore"),
    )
    out_cols = ["search_id", "city_id", "item_id", "position", *search_cols, *listing_cols]
    top = (
        listings.select("city_id", "item_id", *listing_cols, score.alias("_score"))
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("city_id").orderBy(F.col("_score").desc_nulls_last(), F.col("item_id").asc())
            ),
        )
        .filter(F.col("position") <= k)
        .drop("_score")
    )
    exploit = s.filter(~F.col("_explore")).join(top, "city_id").select(*out_cols)
    markets = listings.groupBy("city_id").agg(F.collect_list(F.struct("item_id", *listing_cols)).alias("_market"))
    # Drawn within one row per search: pairs are neither sorted together nor shuffled.
    drawn = F.transform(
        "_market",
        lambda listing: F.struct(
            seeded_unit(seed, "order", "search_id", listing["item_id"]).alias("draw"), listing["item_id"], listing.alias("listing")
        ),
    )
    shuffled = (
        by_market(s.filter(F.col("_explore")))
        .join(markets, "city_id")
        .select("search_id", "city_id", *search_cols, F.posexplode(F.slice(F.sort_array(drawn), 1, k)).alias("_at", "_shown"))
        .select("*", "_shown.listing.*", (F.col("_at") + 1).alias("position"))
        .select(*out_cols)
    )
    return exploit.unionByName(shuffled)


def engagement_probabilities(
    relevance: Column,
    position: Column,
    eta: float = DEFAULT_ETA,
    click_coef: tuple[float, float] = CLICK_COEF,
    book_coef: tuple[float, float] = BOOK_COEF,
) -> tuple[Column, Column]:
    """``(p_click, p_book)`` under the examination model.

    ``p_click = position^-eta * logistic(a * relevance + b)`` and
    ``p_book = p_click * logistic(c * relevance + d)``.
    """
    p_click = F.pow(position.cast("double"), F.lit(-float(eta))) * logistic(
        F.lit(click_coef[0]) * relevance + F.lit(click_coef[1])
    )
    p_book = p_click * logistic(F.lit(book_coef[0]) * relevance + F.lit(book_coef[1]))
    return p_click, p_book


def expected_engagement(
    log: DataFrame, relevance_col: str = "true_relevance", eta: float = DEFAULT_ETA
) -> DataFrame:
    """Expected and logged clicks and bookings per search; null relevance adds nothing."""
    p_click, p_book = engagement_probabilities(F.col(relevance_col), F.col("position"), eta)
    return log.groupBy("search_id").agg(
        F.coalesce(F.sum(p_click), F.lit(0.0)).alias("expected_clicks"),
        F.coalesce(F.sum(p_book), F.lit(0.0)).alias("expected_bookings"),
        F.sum(flag("clicked")).cast("long").alias("logged_clicks"),
        F.sum(flag("booked")).cast("long").alias("logged_bookings"),
    )


def engagement_model_check(log: DataFrame, relevance_col: str = "true_relevance", eta: float = DEFAULT_ETA) -> DataFrame:
    """Logged versus expected click and booking rates per traffic type and position."""
    p_click, p_book = engagement_probabilities(F.col(relevance_col), F.col("position"), eta)
    return (
        log.filter(F.col("is_explore").isNotNull() & F.col(relevance_col).isNotNull())
        .groupBy("is_explore", "position")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(p_click).alias("expected_ctr"),
            F.avg(F.col("clicked").cast("double")).alias("logged_ctr"),
            F.avg(p_book).alias("expected_book_rate"),
            F.avg(F.col("booked").cast("double")).alias("logged_book_rate"),
        )
    )


def build_result_pages(
    searches: DataFrame,
    listings: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    eta: float = DEFAULT_ETA,
) -> DataFrame:
    """Shown listings with grade and expected engagement, plus the search's ``day``.

    Columns: ``search_id, item_id, position, grade, expected_click,
    expected_book, day``. Relevance is the listing's ``quality``; grades are
    ranked per market and travel with the listing into the page.
    """
    graded = grade_by_rank(listings.select("city_id", "item_id", "price", "quality"), "quality", GRADE_CUTOFFS, ("city_id",))
    pages = select_slate(searches, graded, k, seed, search_cols=("day",), listing_cols=("quality", "grade"))
    p_click, p_book = engagement_probabilities(F.col("quality"), F.col("position"), eta)
    return pages.select(
        "search_id",
        "item_id",
        "position",
        "grade",
        p_click.alias("expected_click"),
        p_book.alias("expected_book"),
        "day",
    )


def market_candidate_counts(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Searches, listings and candidate pairs per market, with each market's share of pairs."""
    s = distinct_searches(searches).groupBy("city_id").agg(F.count(F.lit(1)).alias("searches"))
    items = listings.groupBy("city_id").agg(F.count("item_id").alias("listings"))
    per_city = (
        s.join(items, "city_id", "full")
        .fillna(0, subset=["searches", "listings"])
        .withColumn("pairs", F.col("searches") * F.col("listings"))
    )
    total = per_city.agg(F.sum("pairs")).scalar()
    return per_city.select(
        "city_id",
        "searches",
        "listings",
        "pairs",
        F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.col("pairs") / total)
        .alias("share_of_pairs"),
    )
