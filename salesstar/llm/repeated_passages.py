"""Remove passages of ``window`` words that already stand in an earlier document.

A count-min sketch filters first.  It counts the anchors of all windows (see
``windows``); a window cannot repeat more often than its anchor, so windows
whose anchor has an estimated count of one are unique and are dropped.  A
second pass groups exactly the windows that are left.  Runs of windows that
agree as a whole, as in copied documents, are settled by one comparison; only
runs that share an anchor but differ somewhere are compared window by window.

Null texts have no words.  A document without id comes after all others, and
rows with one id never remove each other's words.  Texts shorter than a window
stay as they are.  Columns of ``docs`` that bear the name of a result are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.sketch import CELL_SCHEMA, RepeatSketch
from salesstar.llm.text import word_hashes
from salesstar.llm.windows import covered, cut, identified, window_runs, with_cuts
from salesstar.session import stage

WINDOW = 50
GRAM = 8
RUN_SCHEMA = "_doc long, _print long, start long, count long, anchor long, span long, windows array<long>"


def repeated_anchors(docs: DataFrame, window: int, gram: int, sketch: RepeatSketch) -> np.ndarray:
    """The merged sketch of the anchors of all windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [r.anchor for t in batch.column(0) for r in window_runs(word_hashes(t.as_py() or b""), window, gram)]
            cells, n = sketch.partial(np.concatenate(anchors or [np.zeros(0, np.uint64)]))
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])

    return sketch.merge(docs.select(F.col("text").cast("binary")).mapInArrow(count, CELL_SCHEMA))


def candidate_runs(docs: DataFrame, window: int, gram: int, sketch: RepeatSketch, bits: np.ndarray) -> DataFrame:
    """Runs whose anchor has an estimated count of two or more, with the hashes of their windows."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[] for _ in range(7)]
            sizes = []
            for doc, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for runs in window_runs(word_hashes(text.as_py() or b""), window, gram, hashes=True):
                    keep = np.flatnonzero(sketch.repeated(shared.value, runs.anchor))
                    if len(keep):
                        count = runs.count[keep]
                        first = runs.start[keep] - runs.start[0]
                        inside = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                        values = (np.full(len(keep), doc), np.full(len(keep), mark), runs.start[keep], count,
                                  runs.anchor[keep].view(np.int64), runs.span[keep].view(np.int64), runs.windows[inside].view(np.int64))
                        for part, value in zip(parts, values):
                            part.append(value)
                        sizes.append(count)
            flat = [np.concatenate(p).astype(np.int64) if p else np.zeros(0, np.int64) for p in parts]
            offsets = np.r_[0, np.cumsum(np.concatenate(sizes))] if sizes else np.zeros(1)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[6]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, flat[:6]), lists], ["_doc", "_print", "start", "count", "anchor", "span", "windows"])

    return docs.select("_doc", "_print", F.col("text").cast("binary")).mapInArrow(find, RUN_SCHEMA)


def repeated_windows(runs: DataFrame, window: int) -> DataFrame:
    """Stretches of words (``_doc``, ``_print``, ``cut``) whose windows also start in an earlier document."""
    same = ["anchor", "span", "count"]
    classes = stage(runs.groupBy(*same).agg(F.min("_doc").alias("first")))
    mixed = classes.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    tagged = runs.join(classes.join(mixed, "anchor"), same)
    whole = tagged.where("first < _doc").select("_doc", "_print", cut(F.col("start"), F.col("count") + window - 1).alias("cut"))

    single = stage(
        tagged.where("first = _doc AND mixed")
        .select("_doc", "_print", "start", F.posexplode("windows").alias("at", "hash"))
        .select("_doc", "_print", "hash", (F.col("start") + F.col("at")).alias("start"))
    )
    earliest = single.groupBy("hash").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")).where("first < last")
    parts = single.join(earliest, "hash").where("first < _doc").select("_doc", "_print", cut(F.col("start"), F.lit(window)).alias("cut"))
    return whole.unionByName(parts)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, sketch: RepeatSketch | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces."""
    sketch = sketch or RepeatSketch()
    docs = identified(docs.drop("n_words", "n_removed", "kept"))
    bits = repeated_anchors(docs, window, gram, sketch)
    runs = stage(candidate_runs(docs, window, gram, sketch, bits))
    marked = with_cuts(docs, repeated_windows(runs, window)).drop("_doc", "_print")
    columns = [c for c in marked.columns if c != "_cuts"]
    text = columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for value, cuts in zip(batch.column(text), batch.column(len(columns))):
                words = (value.as_py() or "").encode().split()
                n_words.append(len(words))
                if cuts.is_valid:
                    words = list(compress(words, ~covered(cuts.values.to_numpy(), len(words))))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            added = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*columns, "n_words", "n_removed", "kept"])

    schema = marked.select(*columns, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema
    return marked.select(*columns, "_cuts").mapInArrow(keep, schema)


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Per document, its words, those removed as passages of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
