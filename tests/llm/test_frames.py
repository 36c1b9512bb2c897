"""Test that shuffle cleanup deletes shuffle files without affecting materialized results."""

import time
from pathlib import Path

from heatrank.llm.frames import cleanup_shuffles
from heatrank.storage import materialize


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).rglob("shuffle_*.data")
    }


def test_cleanup_deletes_shuffle_files_and_keeps_checkpoint_readable(spark):
    initial_files = list_shuffle_files(spark)
    shuffled_df = spark.range(100).repartition(3, "id")
    top_df = (
        spark.range(100).selectExpr("id % 7 AS id").distinct().orderBy("id").limit(2)
    )
    checkpointed_df = materialize(shuffled_df)
    assert (
        top_df.collect() == [(0,), (1,)] and list_shuffle_files(spark) - initial_files
    )

    cleanup_shuffles(shuffled_df)
    cleanup_shuffles(top_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= initial_files
    assert sorted(checkpointed_df.collect()) == list(zip(range(100)))
