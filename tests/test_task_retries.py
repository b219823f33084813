"""Work survives a failed task: retried tasks recompute the same rows and keys.

Runs in its own Spark application with task retries enabled, since the shared
test session runs each task once.  The failure is simulated for the test: one
input task raises on its first attempt.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = r'''
import sys
sys.path.insert(0, sys.argv[1])
from pyspark import TaskContext
from pyspark.sql import SparkSession, functions as F

spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
spark.sparkContext.setLogLevel("OFF")
from salesstar.operators import assign_dense_key

MARKER = sys.argv[3]


def fail_once(batches):
    ctx = TaskContext.get()
    if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
        open(MARKER, "w").close()
        raise RuntimeError("made-up task failure for the test")
    yield from batches


df = spark.range(4000, numPartitions=4).select((F.col("id") % 97).alias("v"), "id")
keyed = assign_dense_key(df.mapInPandas(fail_once, df.schema), "k", [F.col("v"), F.col("id")])
got = sorted((r.k, r.v, r.id) for r in keyed.collect())
want = [(i + 1, v, i_) for i, (v, i_) in enumerate(sorted((i % 97, i) for i in range(4000)))]
print("RESULT", got == want)
'''


def test_keys_survive_a_failed_task():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    script = os.path.join(scratch, "retry_job.py")
    with open(script, "w") as fh:
        fh.write(SCRIPT)
    marker = os.path.join(scratch, "failed-once")
    out = subprocess.run([sys.executable, script, repo, os.path.join(scratch, "checkpoints"), marker],
                         capture_output=True, text=True, timeout=600)
    assert os.path.exists(marker), "the simulated failure did not happen"
    assert "RESULT True" in out.stdout, out.stdout[-2000:] + out.stderr[-2000:]
