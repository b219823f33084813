"""Align the tokens of two tokenizers over whole texts and count which tokens stand for one another.

Both tokenizers read the same bytes, so wherever a token of each ends at the same
byte, the text falls into groups, and two tokens are linked when their bytes
overlap.  How often a pair of tokens is linked in the whole corpus tells a true
counterpart from a chance meeting.

Pairs are counted with an inverted index of compressed bitmaps.  Documents are
dealt into blocks of at most ``BLOCK_DOCS``.  For every pair a block holds a bitmap of
the documents that link it (plane 0), and multiplicity planes for those that link it
more than once: bit ``d`` of plane ``p`` is digit ``p`` of the number of further links
in document ``d``.  Popcounts of plane 0 add up to the pair's documents, and with
those of the other planes, weighted by their digit, to its links; blocks have no
document in common, so the union of their bitmaps is counted by adding.  The same
bitmaps then serve as postings: each pair sends its total back to the documents in
its bitmaps.  A pair has one row per block and plane however common it is, so no
frequent pair piles up in one task.

Null and empty texts have no tokens, nor have texts that either tokenizer does not
give back byte for byte.  Repeated rows are documents of their own.  Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import stage

BLOCK_DOCS = 1 << 15
BLOCK_LINKS = 1 << 22
CHUNK_LETTERS = 1 << 20

# How byte-level tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_SCHEMA = ("block long, at int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pair long, plane int, dense boolean, bits binary")
_aligners: dict[tuple[str, str], Aligner] = {}


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level tokenizers write for each byte, and that byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """Token bytes of one tokenizer, their lengths, and every id in decimal digits."""

    def __init__(self, token_bytes: list[bytes]):
        self.bytes = token_bytes
        self.lengths = np.array([len(t) for t in token_bytes])
        width = len(str(len(token_bytes)))
        self.digits = np.frombuffer("".join(str(i).ljust(width, "\0") for i in range(len(token_bytes))).encode(), np.uint8).reshape(-1, width)

    def ids(self, text: str) -> list[int]:
        raise NotImplementedError


class ByteLevelTokens(Tokens):
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format, with ids in merge order; special tokens are plain text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        alphabet = byte_level_alphabet()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if i not in special}
        names = {i: t for t, i in ranks.items()}
        super().__init__([names.get(i, b"") for i in range(max(names) + 1)])
        self.ids = Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceTokens(Tokens):
    """A sentencepiece model, which puts a space in front of every text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        super().__init__([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.ids = lambda text: model.encode(text[1:])


def _written(ids: np.ndarray, tokens: Tokens, last: np.ndarray, mark: str) -> np.ndarray:
    """Each id in digits and a separator, ``mark`` where it is the ``last`` of its side; unused places are 0."""
    return np.column_stack([tokens.digits[ids], np.where(last, ord(mark), ord(",")).astype(np.uint8)])


class Aligner:
    """Two tokenizers and the alignment of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevelTokens(a_path), PieceTokens(b_path)
        self.base = len(self.b.bytes)

    def tokenize(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers for a space and ``text``; none where either does not give back its bytes."""
        if not text:
            return [], []
        text = " " + text
        a, b, expected = self.a.ids(text), self.b.ids(text), text.encode("utf-8", "replace")
        same = all(b"".join(map(t.bytes.__getitem__, ids)) == expected for t, ids in ((self.a, a), (self.b, b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """Per text the counts and ``groups``; and of all links the pair (``a * base + b``) and the text."""
        found = [self.tokenize(t) for t in texts]
        n_a, n_b = (np.array([len(f[side]) for f in found], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.array(f[side], np.int64) for f in found]) for side in (0, 1))
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        # a group ends where tokens of both end; texts end together too, so all can be aligned in one go
        meet = np.searchsorted(end_b, end_a)
        last_a = end_b[meet] == end_a
        last_b = np.zeros(len(b), bool)
        last_b[meet[last_a]] = True
        edge_a, edge_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # tokens of a overlap those of b from the one at their first byte to the one at their last
        first = np.searchsorted(end_b, end_a - self.a.lengths[a], "right")
        times = meet - first + 1
        partner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first, times)
        pairs = np.repeat(a, times) * self.base + b[partner]
        texts_of_a = np.repeat(np.arange(len(texts)), n_a)
        link_text = np.repeat(texts_of_a, times)
        # each group is written as its tokens of a, then those of b
        width = 1 + max(self.a.digits.shape[1], self.b.digits.shape[1])
        letters = np.zeros((len(a) + len(b), width), np.uint8)
        side_a, side_b = _written(a, self.a, last_a, "|"), _written(b, self.b, last_b, ";")
        letters[np.arange(len(a)) + np.r_[0, edge_b + 1][group_a], :side_a.shape[1]] = side_a
        letters[np.arange(len(b)) + edge_a[group_b] + 1, :side_b.shape[1]] = side_b
        used = letters != 0
        ends = np.r_[0, np.cumsum(used.sum(1))][np.cumsum(n_a + n_b)].tolist()
        text = letters[used].tobytes().decode("ascii")
        count = lambda index, weights=None: np.bincount(index, weights, len(texts)).astype(np.int64)
        return {"n_a": n_a, "n_b": n_b, "n_groups": count(texts_of_a[last_a]), "n_links": count(link_text),
                "groups": [text[s:max(s, e - 1)] for s, e in zip([0, *ends], ends)]}, pairs, link_text


def _aligner(a_path: str, b_path: str) -> Aligner:
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def _rows(schema: pa.Schema, length: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns; the others are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema)


def pair_bitmaps(pairs: np.ndarray, docs: np.ndarray, size: int) -> Iterator[tuple[int, bool, np.ndarray, list[bytes]]]:
    """Plane, form, pairs and bitmaps over ``size`` documents: dense ones as bits, sparse ones as sorted 16-bit numbers."""
    keys, times = np.unique(pairs << 16 | docs, return_counts=True)
    further = times - 1
    for plane in range(1 + int(further.max(initial=0)).bit_length()):
        chosen = keys[further >> plane - 1 & 1 == 1] if plane else keys
        pair, doc = chosen >> 16, (chosen & 0xFFFF).astype("<u2")
        starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][:len(pair)])
        ends = np.r_[starts[1:], len(pair)]
        dense = (ends - starts) * 16 > size
        memory = doc.tobytes()
        yield plane, False, pair[starts[~dense]], [memory[2 * s:2 * e] for s, e in zip(starts[~dense].tolist(), ends[~dense].tolist())]
        bitmaps = []
        for s, e in zip(starts[dense], ends[dense]):
            flags = np.zeros(size, bool)
            flags[doc[s:e]] = True
            bitmaps.append(np.packbits(flags, bitorder="little").tobytes())
        yield plane, True, pair[starts[dense]], bitmaps


def members(bits: bytes, dense: bool) -> np.ndarray:
    """The documents of a bitmap."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) if dense else np.frombuffer(bits, "<u2")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts, whole texts of about ``CHUNK_LETTERS`` letters together."""
    for batch in batches:
        ids, texts, letters = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            ids.append(doc_id)
            texts.append(text)
            letters += len(text or "")
            if letters >= CHUNK_LETTERS:
                yield ids, texts
                ids, texts, letters = [], [], 0
        if ids:
            yield ids, texts


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Two kinds of rows by ``block``: documents with their counts and ``groups``, and pairs with a bitmap of documents.

    ``groups`` is ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers in order, cut
    wherever tokens of both end.  Document rows have a null ``pair``.
    """
    schema = pa.schema([("block", pa.int64()), ("at", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS],
                        ("groups", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("dense", pa.bool_()), ("bits", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = _aligner(a_path, b_path)
        block, size, links = TaskContext.get().partitionId() << 32, 0, []

        def postings() -> Iterator[pa.RecordBatch]:
            for plane, dense, pair, bits in pair_bitmaps(*map(np.concatenate, zip(*links)), size):
                yield _rows(schema, len(pair), block=np.full(len(pair), block), pair=pair, plane=np.full(len(pair), plane),
                            dense=np.full(len(pair), dense), bits=bits)

        for ids, texts in chunks(batches):
            columns, pairs, of = aligner.align(texts)
            if size + len(texts) > BLOCK_DOCS or sum(len(p) for p, _ in links) > BLOCK_LINKS:
                yield from postings()
                block, size, links = block + 1, 0, []
            links.append((pairs, of + size))
            yield _rows(schema, len(texts), block=np.full(len(texts), block), at=np.arange(size, size + len(texts)), doc_id=ids, **columns)
            size += len(texts)
        if links:
            yield from postings()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, _SCHEMA)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """Per ``pair`` the ``documents`` that link it and its ``links`` in all of them."""
    size = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(F.length("bits") / 2).cast("long")
    weight = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    return bitmaps.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, size)).alias("documents"), F.sum(weight * size).alias("links"))


def best_counterparts(counts: DataFrame, base: int) -> DataFrame:
    """``counts`` with ``best``: whether no token of the first tokenizer is linked with the pair's second token more often."""
    second = F.pmod("pair", F.lit(base))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(second)))


def link_scores(aligned: DataFrame, base: int) -> DataFrame:
    """The documents of ``aligned`` with ``n_best`` and ``count_sum`` over their links."""
    aligned = stage(aligned)
    documents = aligned.where("pair IS NULL").drop("pair", "plane", "dense", "bits")
    bitmaps = aligned.where("pair IS NOT NULL").select("block", "pair", "plane", "dense", "bits")
    scored = bitmaps.join(best_counterparts(pair_counts(bitmaps), base), "pair").select(
        F.col("block").alias("of"), "plane", "dense", "bits", "links", "best")

    def score(key: tuple, docs: pa.Table, postings: pa.Table) -> pa.Table:
        at = docs["at"].to_numpy()
        best, total = np.zeros((2, BLOCK_DOCS), np.int64)
        columns = (postings[c].to_pylist() for c in ("plane", "dense", "bits", "links", "best"))
        for plane, dense, bits, links, is_best in zip(*columns):
            found, times = members(bits, dense), 1 << max(plane - 1, 0)
            total[found] += times * links
            if is_best:
                best[found] += times
        docs = docs.drop_columns(["block", "at"])
        return docs.append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(total[at]))

    kept = [f for f in documents.schema if f.name not in ("block", "at")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return documents.groupBy("block").cogroup(scored.groupBy("of")).applyInArrow(score, f"{schema}, n_best long, count_sum long")


def default_tokenizers() -> tuple[str, str]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document its aligned ``groups``, their counts, and how well its links are confirmed by the corpus."""
    return link_scores(aligned_tokens(docs, a_path, b_path), _aligner(a_path, b_path).base)


def document_alignment(spark, folder: str) -> DataFrame:
    """All documents aligned between the two tokenizers of TOKENIZER_DIR, their groups as a digest."""
    a_path, b_path = default_tokenizers()
    aligned = aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"), a_path, b_path)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).when(F.col("n_groups") == 0, F.lit(""))
    return link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"), _aligner(a_path, b_path).base).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
