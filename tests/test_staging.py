"""Staged tables leave nothing behind but their own files."""

from __future__ import annotations

import time

import numpy as np

from salesstar.llm.sketch import RepeatSketch
from salesstar.session import stage

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "shuffle_" in f}


def test_staging_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING, None)
    staged = stage(spark.range(10_000).repartition(5, "id").groupBy("id").count())
    deadline = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)  # Spark removes them in the background
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SETTING, None) == setting
    assert staged.count() == 10_000


def test_few_single_hashes_pass_a_sketch_sized_for_them():
    hashes = np.random.default_rng(3).integers(0, 2**63, 1 << 20, dtype=np.uint64)
    sketch = RepeatSketch.sized_for(len(hashes), least=10)
    cells, n = sketch.partial(hashes)
    assert n[n > 1].sum() < 0.25 * len(hashes)
    assert RepeatSketch.sized_for(200_000_000).bits > RepeatSketch.sized_for(20_000_000).bits


def test_written_tables_are_compressed_well(spark, scratch):
    from salesstar.sources import Audit, write_table

    path = f"{scratch}/compressed-table"
    write_table(spark.range(10), path, Audit("run"), "bronze", "numbers")
    written = spark.read.parquet(path)
    assert written.count() == 10 and all(name.endswith(".zstd.parquet") for name in written.inputFiles())
