import glob
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slaterank import streaming as ST
from slaterank.plans.common import impressions


def _arrival_files(folder, target, parts=6):
    """Split the stored log into files in arrival (logged_at) order, oldest first."""
    table = pq.read_table(os.path.join(folder, "impressions.parquet"))
    df = table.to_pandas().sort_values("logged_at", kind="stable").reset_index(drop=True)
    step = (len(df) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = df.iloc[i * step : (i + 1) * step]
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_clean_ingest_writes_few_files_per_day(spark, small, tmp_path):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        ST.run_clean_ingest(spark, os.path.join(small, "impressions.parquet"), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    days = glob.glob(str(tmp_path / "log" / "accepted=true" / "day=*"))
    assert len(days) == 30
    assert max(len(glob.glob(f"{day}/*.parquet")) for day in days) <= 8


def test_streams_remember_keys_outside_the_heap(spark, small, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    ST.run_user_history(spark, os.path.join(small, "impressions.parquet"), str(tmp_path))
    (started,) = glob.glob(str(tmp_path / "_checkpoints" / "*" / "offsets" / "0"))
    with open(started) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(setting) == before
