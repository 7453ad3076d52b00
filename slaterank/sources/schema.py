"""Declared schemas of the three input tables and the columns each stage needs.

Every stage reads only a subset of the impression log. ``require_columns``
checks that subset up front, so a job fails with the name of the missing or
mistyped column instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# One row per listing shown on one results page.
IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("is_explore", T.BooleanType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("prod_score", T.DoubleType()),
        T.StructField("clicked", T.BooleanType()),
        T.StructField("booked", T.BooleanType()),
        T.StructField("true_relevance", T.DoubleType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# One row per search request (copies possible).
SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("is_explore", T.BooleanType()),
    ]
)

# One row per listing of the catalog.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("quality", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("title", T.StringType()),
    ]
)

IMPRESSION_COLUMNS = [f.name for f in IMPRESSION_SCHEMA.fields]

# Columns each stage reads from the impression log.
STAGE_COLUMNS: dict[str, list[str]] = {
    "position_bias": ["is_explore", "position", "clicked"],
    "ips_weights": ["position", "clicked"],
    "item_statistics": ["item_id", "clicked", "booked"],
    "build_features": ["search_id", "user_id", "item_id", "ts", "price", "clicked"],
    "metrics": ["search_id", "item_id", "grade"],
}
STAGE_COLUMNS["experiment"] = sorted(
    {c for cols in STAGE_COLUMNS.values() for c in cols} | {"day", "prod_score"}
)

_TYPES = {f.name: f.dataType for f in IMPRESSION_SCHEMA.fields}


class SchemaError(ValueError):
    """A needed column is missing or has the wrong type."""


def require_columns(
    df: DataFrame,
    columns: list[str] | tuple[str, ...],
    types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Return ``df`` unchanged after checking that ``columns`` exist with their types.

    ``types`` defaults to the impression log's declared types; a column with no
    declared type (such as a score column) only has to exist.
    """
    types = _TYPES if types is None else types
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if name not in fields:
            raise SchemaError(f"missing column '{name}'")
        want = types.get(name)
        if want is not None and fields[name] != want:
            raise SchemaError(
                f"column '{name}' has type {fields[name].simpleString()}, "
                f"expected {want.simpleString()}"
            )
    return df


def stage_columns(stage: str, score_col: str | None = None) -> list[str]:
    """Columns the named stage needs; metrics stages also need their score column."""
    if stage not in STAGE_COLUMNS:
        raise ValueError(f"unknown stage '{stage}'; known: {sorted(STAGE_COLUMNS)}")
    cols = list(STAGE_COLUMNS[stage])
    if score_col is not None and stage in ("metrics", "experiment"):
        cols.append(score_col)
    return cols
