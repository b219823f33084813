"""Pack tokenized documents into training sequences of fixed length with little padding.

Documents are cut into full sequences and one shorter rest.  Rests are packed
by minimum bin slack: for each window, a subset-sum over a bitset of reachable
lengths finds the multiset of remaining rests that fills the window closest to
its capacity, and backtracking gives how many of each length it takes.  The
search sees only how many rests there are of each length, at most ``capacity``
numbers whatever the size of the corpus, and repeats each filling as often as
the counts allow.

Each piece carries its token ids, so the pieces of a sequence, in order of their
offset, are the sequence.

Null texts are empty documents; every document has at least its end mark.
Repeated rows are packed as documents of their own.  An empty table gives no
pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.llm.text import lower_ascii
from salesstar.session import stage

CAPACITY = 4096
END_ID = 2
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
BATCH_TOKENS = 1 << 20

_tokenizers: dict[str, WordIds] = {}


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of each word seen, of at most ``limit`` words at a time.

    Only for tokenizers that never join text across white space.  Plain ASCII
    words share one entry whatever their case, for tokenizers that ignore case.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # where the steps before the model leave plain letters as they are, plain words can go to the model at once
        letters = "abcdefghijklmnopqrstuvwxyz"
        before, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        unchanged = (before is None or before.normalize_str(letters) == letters) and (
            splitter is None or [piece for piece, _ in splitter.pre_tokenize_str(letters)] == [letters])
        self.model = self.tokenizer.model if unchanged and self.tokenizer.post_processor is None else None
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        core, tail = word, b""
        if word[-1:] in b".," and word[:-1].isalpha():
            core, tail = word[:-1], word[-1:]
        lower = lower_ascii(core)
        if core.isalpha() and (tail or lower != core):
            ids = self[lower] + (self[tail] if tail else b"")
        elif self.model and core.isalpha():
            ids = np.array([token.id for token in self.model.tokenize(word.decode())], dtype="<u4").tobytes()
        else:
            encoded = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _word_ids(path: str) -> WordIds:
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = WordIds(path)
    return _tokenizers[path]


def _piece_batch(rows: list[tuple], ids: list[memoryview]) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 5]
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
    return pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of every document with their token ids: as many full ones as it fills, then its rest."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        for batch in batches:
            rows, pieces, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(words.encode(text.as_py() or b"") + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                    pieces.append(piece)
                    held += len(piece) // 4
                    if held >= BATCH_TOKENS:
                        yield _piece_batch(rows, pieces)
                        rows, pieces, held = [], [], 0
            yield _piece_batch(rows, pieces)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(cut, PIECE_SCHEMA)


def fill_window(counts: dict[int, int], room: int) -> Counter:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room`` from below."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, block = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(block, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, block = left - take, 2 * block
    at, used = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            used[length] += take
            at -= length * take
    return used


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Fillings that use up ``counts``, each with the number of windows it is used for.

    The longest length left opens each window.
    """
    counts, plan = {n: c for n, c in counts.items() if c}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = fill_window({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        used[longest] += 1
        times = min(counts[n] // k for n, k in used.items())
        plan.append((times, used))
        for n, k in used.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
    return plan


def _slots(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """Per filling and length: length, first rank, number in a window, first window, first offset; in rank order."""
    rows, ranks, window = [], Counter(), 0
    for times, used in plan:
        offset = 0
        for length, number in sorted(used.items(), reverse=True):
            rows.append((length, ranks[length], number, window, offset))
            ranks[length] += number * times
            offset += length * number
        window += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; full pieces are sequences of their own."""
    pieces = stage(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("_row") * 2, "offset": F.lit(0).cast("long")})
    rests = pieces.where(F.col("length") < capacity).withColumn("_part", F.shiftright("_row", 33))

    sizes = stage(rests.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")))
    histogram = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}
    slots = _slots(plan_windows(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("length").alias("_l"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = rests.withColumn("_at", F.row_number().over(inside) - 1).join(
        offsets, (F.col("length") == F.col("_l")) & (F.col("_part") == F.col("_p"))
    ).withColumn("_rank", F.col("_before") + F.col("_at")).select(*pieces.columns, "_rank")
    kept = [c for c in pieces.columns if c != "_row"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            slot = slots[np.searchsorted(order, length << 48 | rank, "right") - 1] if len(rank) else slots[:0]
            turn, place_in = np.divmod(rank - slot[:, 1], np.maximum(slot[:, 2], 1))
            added = [2 * (slot[:, 3] + turn) + 1, slot[:, 4] + place_in * length]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(a, pa.int64()) for a in added], [*kept, "sequence_id", "offset"])

    schema = full.select(*kept, "sequence_id", "offset").schema
    return full.select(*kept, "sequence_id", "offset").unionByName(ranked.mapInArrow(place, schema))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` of TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its token ids and its place."""
    return pack_pieces(cut_documents(docs, tokenizer_path or default_tokenizer(), capacity), capacity)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: one row per piece, with a checksum for its token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(cut_documents(docs, default_tokenizer()).drop("ids"))
