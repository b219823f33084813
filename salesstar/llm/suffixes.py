"""Remove byte strings of ``window`` bytes that already start earlier, by a distributed suffix array.

The suffix sorter takes any table of text pieces and marks each piece that is
equal to an earlier one.  Splitters sampled by Spark range-partition the pieces
by their leading bytes, each bucket is sorted locally by multikey quicksort, and
the last piece of each bucket is compared with the first of the next.  Document
and position extend the order, so even a string shared by a third of all
documents spreads over many buckets.

A corpus has a suffix at every byte.  Sorting them all would move a hundred
times the text, so the sorter runs twice on fewer.  First it sorts the stretches
of neighbouring windows with one anchor (see ``windows``), leaving out those
whose anchor occurs once by a count-min sketch.  That settles copied text.
Where stretches share an anchor but differ somewhere, it then sorts the suffixes
of their single windows, cut after ``window`` bytes, again without those that a
sketch shows to occur once.  Both sketches grow with what they count, up to 128 MB
of bits each, so that on large corpora few pass by chance.  What is moved and sorted of a suffix are its leading
eight bytes and a digest of 128 bits over the whole piece, not its text: equal
pieces still meet as neighbours, at a fifth of the volume.

Null texts are empty.  A document without id comes after all others; rows with
equal id and text are one document and get the same result.  Columns of ``docs``
that bear the name of a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.llm.sketch import CELL_SCHEMA, RepeatSketch
from salesstar.llm.text import RollingHash, byte_symbols, mix
from salesstar.llm.windows import covered, cut, identified, window_runs, with_cuts
from salesstar.session import discard, stage

WINDOW = 100
GRAM = 40
BUCKET_BYTES = 16 << 20
LEAD = 8
RUN_SCHEMA = "_doc long, _print long, start long, count long, suffix binary"


def multikey_sort(keys: np.ndarray, ties: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``keys``, and which rows in that order equal the one before.

    ``keys`` holds eight bytes of text per column.  Rows are ordered by their
    first column; only rows that tie go on to the next one.  ``ties`` orders
    rows that are equal throughout.
    """
    order = np.argsort(keys[:, 0], kind="stable")
    same = np.r_[False, keys[order[1:], 0] == keys[order[:-1], 0]]
    for column in range(1, keys.shape[1]):
        tied = np.flatnonzero(same | np.r_[same[1:], False])
        if not len(tied):
            return order, same
        group = np.cumsum(~same)[tied]
        order[tied] = order[tied][np.lexsort((keys[order[tied], column], group))]
        value = keys[order[tied], column]
        same[tied[1:]] &= value[1:] == value[:-1]
    tied = np.flatnonzero(same | np.r_[same[1:], False])
    group = np.cumsum(~same)[tied]
    order[tied] = order[tied][np.lexsort((*(t[order[tied]] for t in reversed(ties)), group))]
    return order, same


def byte_keys(values: pa.Array) -> np.ndarray:
    """Binary values as rows of big-endian 64-bit numbers that sort as the values do; the last column is the length."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    width = -(-int(lengths.max(initial=1)) // 8) * 8
    padded = np.zeros((len(values), width + 8), np.uint8)
    inside = np.arange(width) < lengths[:, None]
    padded[:, :width][inside] = data[offsets[0]:offsets[-1]]
    padded[:, width:] = lengths.astype(">u8").view(np.uint8).reshape(-1, 8)
    return padded.view(">u8").astype(np.uint64)


def mark_repeats(pieces: DataFrame, firsts: bool = True) -> DataFrame:
    """``pieces`` with ``repeated``: whether the same ``suffix`` stands earlier by ``_doc``, ``_print`` and ``start``.

    Rows alike in these four columns count once.  The suffix of a repeated piece is not returned, and
    without ``firsts`` neither are the pieces that do not repeat, but for the ends of buckets.
    ``discard`` takes the result.
    """
    size = pieces.agg(F.sum(F.length("suffix") + 48)).first()[0] or 0
    place = ["_doc", "_print", "start"]
    buckets = pieces.repartitionByRange(int(size // BUCKET_BYTES) + 8, "suffix", *place).withColumn("bucket", F.spark_partition_id())
    names = buckets.columns
    schema = buckets.withColumns({"repeated": F.lit(True), "edge": F.lit(0)}).schema

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(list(batches)).combine_chunks()
        if not bucket.num_rows:
            return
        places = tuple(bucket[c].to_numpy() for c in place)
        order, same = multikey_sort(byte_keys(bucket["suffix"].chunk(0)), places)
        again = same & np.logical_and.reduce([np.r_[False, p[order[1:]] == p[order[:-1]]] for p in places])
        order, same = order[~again], same[~again]
        edge = np.zeros(len(order), np.int32)
        edge[0] += 1
        edge[-1] += 2
        if not firsts:
            wanted = same | (edge > 0)
            order, same, edge = order[wanted], same[wanted], edge[wanted]
        out = bucket.take(pa.array(order))
        hidden = pa.array(same & (edge == 0))
        suffix = pa.compute.if_else(hidden, pa.scalar(None, pa.binary()), out["suffix"])
        out = out.set_column(names.index("suffix"), "suffix", suffix)
        yield from out.append_column("repeated", pa.array(same)).append_column("edge", pa.array(edge)).to_batches()

    marked = stage(buckets.mapInArrow(sort, schema))
    # one row for each end of a bucket: as many as there are buckets, twice
    ends = marked.where("edge > 0").withColumn("end", F.explode(F.expr("filter(array(1, 2), e -> edge & e > 0)")))
    before = F.lag("suffix").over(Window.orderBy("bucket", "end"))
    joined = ends.select(F.col("bucket").alias("_b"), (before == F.col("suffix")).alias("_goes_on"), "end").where("end = 1 AND _goes_on")
    result = (
        marked.join(F.broadcast(joined.drop("end")), (F.col("bucket") == F.col("_b")) & (F.col("edge").bitwiseAND(1) > 0), "left")
        .withColumn("repeated", F.col("repeated") | F.coalesce("_goes_on", F.lit(False)))
        .drop("_b", "_goes_on", "bucket", "edge")
    )
    result.staged_path = marked.staged_path
    return result


def repeated_anchors(docs: DataFrame, window: int, gram: int, sketch: RepeatSketch) -> np.ndarray:
    """The merged sketch of the anchors of all windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [r.anchor for t in batch.column(0) for r in window_runs(byte_symbols(t.as_py() or b""), window, gram)]
            cells, n = sketch.partial(np.concatenate(anchors or [np.zeros(0, np.uint64)]))
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])

    return sketch.merge(docs.select(F.col("text").cast("binary")).mapInArrow(count, CELL_SCHEMA))


def run_keys(text: bytes, start: np.ndarray, anchor: np.ndarray, span: np.ndarray) -> np.ndarray:
    """What stands for each run in the sort, one line of bytes each: its leading bytes, then the hashes of its anchor and of all it covers."""
    lead = np.frombuffer(text, np.uint8)[start[:, None] + np.arange(LEAD)]
    return np.hstack([lead, *(h.astype(">u8").view(np.uint8).reshape(-1, 8) for h in (anchor, span))])


def equal_width(keys: np.ndarray) -> pa.Array:
    """Lines of bytes as binary values."""
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(keys))])


def piece_windows(pieces: pa.Array, window: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window inside the ``pieces``: their joined text, and per window its piece, its start there and in the joined text, and its hash.

    Pieces are short, so they are hashed together; hashes do not depend on the place.
    """
    texts = pieces.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(lengths - window + 1, 0)
    row = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.cumsum(lengths) - lengths)[row] + at
    joined = b"".join(texts)
    return joined, row, at, place, mix(RollingHash(byte_symbols(joined)).windows(window)[place])


def candidate_runs(docs: DataFrame, window: int, gram: int, sketch: RepeatSketch, bits: np.ndarray) -> DataFrame:
    """Every run of windows whose anchor may occur more than once, with its sort key as ``suffix``."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, keys = [[] for _ in range(4)], [np.zeros((0, LEAD + 16), np.uint8)]
            for doc, mark, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = value.as_py() or b""
                for runs in window_runs(byte_symbols(text), window, gram):
                    keep = np.flatnonzero(sketch.repeated(shared.value, runs.anchor))
                    start = runs.start[keep]
                    for part, v in zip(parts, (np.full(len(keep), doc), np.full(len(keep), mark), start, runs.count[keep])):
                        part.append(v)
                    keys.append(run_keys(text, start, runs.anchor[keep], runs.span[keep]))
            flat = [np.concatenate(p).astype(np.int64) if p else np.zeros(0, np.int64) for p in parts]
            yield pa.RecordBatch.from_arrays([*map(pa.array, flat), equal_width(np.concatenate(keys))], ["_doc", "_print", "start", "count", "suffix"])

    return docs.select("_doc", "_print", F.col("text").cast("binary")).mapInArrow(find, RUN_SCHEMA)


def candidate_windows(runs: DataFrame, window: int, sketch: RepeatSketch) -> DataFrame:
    """Sort keys of the windows that may occur more than once among single windows of ``runs`` (``_doc``, ``_print``, ``start``, ``piece``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, n = sketch.partial(piece_windows(batch.column(0), window)[-1])
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(n, pa.int64())], ["cell", "n"])

    shared = runs.sparkSession.sparkContext.broadcast(sketch.merge(runs.select("piece").mapInArrow(count, CELL_SCHEMA)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, row, at, place, hashes = piece_windows(batch.column(3), window)
            keep = np.flatnonzero(sketch.repeated(shared.value, hashes))
            row, at, place = row[keep], at[keep], place[keep]
            start = batch.column(2).to_numpy()[row] + at
            digests = b"".join([blake2b(text[i:i + window], digest_size=16).digest() for i in place.tolist()])
            lead = np.frombuffer(text, np.uint8)[place[:, None] + np.arange(LEAD)]
            keys = equal_width(np.hstack([lead, np.frombuffer(digests, np.uint8).reshape(-1, 16)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(start.astype(np.int64)), keys],
                ["_doc", "_print", "start", "suffix"])

    return runs.select("_doc", "_print", "start", "piece").mapInArrow(find, "_doc long, _print long, start long, suffix binary")


def repeated_strings(docs: DataFrame, runs: DataFrame, window: int, sketch: RepeatSketch | None) -> DataFrame:
    """Stretches of bytes (``_doc``, ``_print``, ``cut``) whose windows also start earlier; the files of ``runs`` are removed."""
    marked = mark_repeats(runs)
    discard(runs)
    whole = stage(marked.where("repeated").select("_doc", "_print", cut(F.col("start"), F.col("count") + window - 1).alias("cut")))
    first = marked.where("NOT repeated").select("_doc", "_print", "start", "count", F.substring("suffix", LEAD + 1, 8).alias("anchor"))
    mixed = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    piece = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("count") + window - 1).cast("int"))
    pieces = stage(docs.select("_doc", "_print", "text").join(first.join(mixed, "anchor"), ["_doc", "_print"]).select(
        "_doc", "_print", "start", piece.alias("piece")))
    discard(marked)
    windows = pieces.agg(F.sum(F.length("piece") - (window - 1))).first()[0] or 0
    single = stage(candidate_windows(pieces, window, sketch or RepeatSketch.sized_for(windows)))
    discard(pieces)
    parts = mark_repeats(single, firsts=False).where("repeated").select("_doc", "_print", cut(F.col("start"), F.lit(window)).alias("cut"))
    discard(single)
    return whole.unionByName(parts)


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, sketch: RepeatSketch | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``, the remaining bytes."""
    docs = identified(docs.drop("n_bytes", "n_removed", "n_spans", "kept"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # two runs for every window less a gram
    anchors = sketch or RepeatSketch.sized_for(2 * size // (window - gram + 2))
    runs = stage(candidate_runs(docs, window, gram, anchors, repeated_anchors(docs, window, gram, anchors)))
    marked = with_cuts(docs, repeated_strings(docs, runs, window, sketch)).drop("_doc", "_print")
    columns = [c for c in marked.columns if c != "_cuts"]
    text = columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, kept = [], []
            for value, cuts in zip(batch.column(text), batch.column(len(columns))):
                data = (value.as_py() or "").encode()
                gone = np.zeros(len(data), bool)
                if cuts.is_valid:
                    gone = covered(cuts.values.to_numpy(), len(data))
                    kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                else:
                    kept.append(data)
                numbers.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            added = [pa.array([n[i] for n in numbers], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added, pa.array(kept, pa.binary())],
                                             [*columns, "n_bytes", "n_removed", "n_spans", "kept"])

    zero = F.lit(0).cast("long")
    schema = marked.select(*columns, zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.lit(b"").alias("kept")).schema
    return marked.select(*columns, "_cuts").mapInArrow(keep, schema)


def documents_without_repeated_strings(spark, folder: str) -> DataFrame:
    """Per document, its bytes, those removed as strings that start earlier, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
