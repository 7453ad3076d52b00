"""Reading the input tables, checking their columns, and where outputs go."""

from .schema import (
    IMPRESSION_COLUMNS,
    IMPRESSION_SCHEMA,
    LISTING_SCHEMA,
    SEARCH_SCHEMA,
    STAGE_COLUMNS,
    SchemaError,
    require_columns,
    stage_columns,
)
from .tables import (
    read_clean_schema_impressions,
    read_declared,
    read_impressions,
    read_listings,
    read_searches,
    table_path,
)
from .workspace import job_folder, shared_folder

__all__ = [
    "IMPRESSION_COLUMNS",
    "IMPRESSION_SCHEMA",
    "LISTING_SCHEMA",
    "SEARCH_SCHEMA",
    "STAGE_COLUMNS",
    "SchemaError",
    "job_folder",
    "read_clean_schema_impressions",
    "read_declared",
    "read_impressions",
    "read_listings",
    "read_searches",
    "require_columns",
    "shared_folder",
    "stage_columns",
    "table_path",
]
