"""Keyed tables updated by upserts, with a ledger so no update is applied twice.

Plain Parquet has no MERGE, so each upsert writes the next numbered
snapshot of the table and then records, in a small ledger, which updates
(days, micro-batch ids) it contains. The ledger entry is written last and is
the commit: a run stopped between the two writes leaves an uncommitted
snapshot that the next run overwrites. Each ledger entry holds the whole
ledger, so readers open only the newest one. Older snapshots and ledger
entries are kept as history.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotTable:
    """A table keyed by ``keys`` whose rows change only through :meth:`upsert`."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        # Ledger as of this handle's last read or commit; a table has one writer at a time.
        self._known: list[tuple[int, int]] | None = None

    def _ledger(self) -> list[tuple[int, int]]:
        """``(version, label)`` of every committed update, from the newest ledger entry.

        Each commit writes the whole (small) ledger under its version, so only
        the newest entry is read; older ones are found by listing, not reading.
        """
        if self._known is not None:
            return self._known
        root = os.path.join(self.path, "ledger")
        try:
            files = self.spark.read.parquet(root).inputFiles()
        except AnalysisException:
            return []
        versions = [int(m.group(1)) for f in files for m in [re.search(r"version=(\d+)", f)] if m]
        if not versions:
            return []
        newest = self.spark.read.parquet(os.path.join(root, f"version={max(versions)}"))
        self._known = sorted((int(r["applied_in"]), int(r["label"])) for r in newest.collect())
        return self._known

    def applied(self) -> set[int]:
        """Labels of the committed updates."""
        return {label for _, label in self._ledger()}

    def version(self) -> int:
        """Newest committed version; 0 for an empty table."""
        ledger = self._ledger()
        return ledger[-1][0] if ledger else 0

    def _read_version(self, v: int) -> DataFrame:
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, "snapshots", f"version={v}"))

    def read(self) -> DataFrame:
        """The newest committed snapshot."""
        return self._read_version(self.version())

    def upsert(self, updates: DataFrame, label: int, add: Sequence[str] = ()) -> bool:
        """Apply ``updates`` once under ``label``; return False if it was already applied.

        Rows whose keys are new are inserted. For existing keys, columns in
        ``add`` are summed with the stored values and the other columns are
        replaced by the update's values.
        """
        ledger = self._ledger()
        if label in {lab for _, lab in ledger}:
            return False
        current_version = ledger[-1][0] if ledger else 0
        v = current_version + 1
        current = self._read_version(current_version)
        cols = [c for c in current.columns if c not in self.keys]
        u = updates.select(*self.keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
        merged = current.join(u, self.keys, "full")
        out = []
        for c in cols:
            new = F.col(f"_new_{c}")
            if c in add:
                out.append((F.coalesce(F.col(c), F.lit(0)) + F.coalesce(new, F.lit(0))).alias(c))
            else:
                out.append(F.when(F.col("_hit").isNotNull(), new).otherwise(F.col(c)).alias(c))
        result = merged.select(*self.keys, *out)
        result.write.mode("overwrite").parquet(os.path.join(self.path, "snapshots", f"version={v}"))
        entries = [(int(version), int(lab)) for version, lab in ledger] + [(v, int(label))]
        ledger_rows = self.spark.createDataFrame(entries, "applied_in long, label long").coalesce(1)
        ledger_rows.write.mode("overwrite").parquet(os.path.join(self.path, "ledger", f"version={v}"))
        self._known = sorted(entries)
        return True
