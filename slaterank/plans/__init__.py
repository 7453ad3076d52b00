"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, folder)``, reads ``impressions``, ``searches`` or
``listings`` from ``<folder>/<name>.parquet`` and returns a DataFrame. Jobs
that persist results write under the session's shared folder (see
:mod:`slaterank.sources.workspace`). Some jobs ship a DuckDB statement of what
they return, as a ``<job>.sql`` file beside their code; the test suite runs it
over the same tables as an independent check.
"""

from __future__ import annotations

from importlib import resources



def result_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job that has a ``.sql`` file."""
    out: dict[str, str] = {}
    for theme in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if not theme.is_dir():
            continue
        for entry in sorted(theme.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
