"""Where jobs keep their outputs, models and streaming checkpoints.

Outputs must live on storage every executor can reach, so the folder comes
from the session's ``spark.checkpoint.dir`` (or a checkpoint folder already
set on the SparkContext). Only a local-mode session without either gets a
private temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Root folder shared by the cluster, read from the session."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if base:
        return base
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their outputs and checkpoints under it"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="slaterank-")
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def job_folder(spark: SparkSession, *parts: str) -> str:
    """``<shared folder>/slaterank/<parts...>`` for one job's outputs."""
    return os.path.join(shared_folder(spark), "slaterank", *parts)
