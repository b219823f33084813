"""Score texts with context-tree weighting over bytes, next to a plain word model.

A text is read as its words in lower case, single spaces between them and one
end mark.  Every byte is eight binary decisions.  For each decision, every
context of the last 0 to 5 bytes has a Krichevsky-Trofimov estimate, and
context-tree weighting mixes the estimates of all depths, by how well each has
coded the training texts.  The score is the log10 probability of the whole text.

Only grams of six bytes are ever counted, over the whole corpus, and Spark groups
them by their last two context bytes, so every group is a small subtree.  The
two upper levels, at most 65,536 numbers, are mixed in afterwards.  Frequent grams
and words are looked up in the tasks, the rest by joins (see ``lookup``).

Null texts are empty: their one token is the end.  A document without id is never
held out.  Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.llm.lookup import frequent_index
from salesstar.llm.text import lower_ascii, word_hashes
from salesstar.llm.toxicity import is_held_out
from salesstar.llm.windows import identified
from salesstar.session import stage

DEPTH = 5
END = 0xFF  # no byte of UTF-8 text
FREQUENT_KEYS = 1 << 21
COUNT_BYTES = 1 << 24
SCORE_BYTES = 1 << 18
_U = np.uint64
_LOG_GAMMA = np.array([lgamma(i + 0.5) for i in range(4096)])
_LOG_FACTORIAL = np.array([lgamma(i + 1) for i in range(4096)])


def words_and_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a text, and for every byte read a number of its context, nearest byte first, and itself."""
    lower = lower_ascii(text)
    data = np.frombuffer(bytes([END]) * DEPTH + b" ".join(lower.split()) + bytes([END]), np.uint8).astype(_U)
    n = len(data) - DEPTH
    grams = data[DEPTH - 1:DEPTH - 1 + n]
    for back in range(2, DEPTH + 1):
        grams = grams << _U(8) | data[DEPTH - back:DEPTH - back + n]
    return word_hashes(lower), grams << _U(8) | data[DEPTH:]


def count_corpus(docs: DataFrame) -> DataFrame:
    """Words and grams of all texts (``kind`` 1 and 0) with their counts in training texts and overall."""

    def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        keys, train, every = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(keys)
        first = np.flatnonzero(np.r_[True, np.diff(keys[order]) > 0]) if len(keys) else np.zeros(0, np.int64)
        add = lambda n: np.add.reduceat(n[order], first) if len(keys) else n
        return keys[order][first], add(train), add(every)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(kind: int, held: bool):
            keys, n = np.unique(np.concatenate(pending[kind, held]), return_counts=True)
            totals[kind] = [summed([*totals[kind], (keys, n * (not held), n)])]
            pending[kind, held] = []

        def rows(kind: int) -> pa.RecordBatch:
            keys, train, every = totals[kind].pop()
            columns = [np.full(len(keys), kind), keys.view(np.int64), train, every]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kind", "key", "train", "n"])

        kinds = [(k, h) for k in (0, 1) for h in (False, True)]
        pending, totals, size = {k: [] for k in kinds}, {0: [], 1: []}, 0
        for batch in batches:
            for text, held in zip(batch.column(0), batch.column(1).to_pylist()):
                words, grams = words_and_grams(text.as_py() or b"")
                pending[1, held].append(words)
                pending[0, held].append(grams)
                size += len(grams)
                if size >= COUNT_BYTES:
                    for k in kinds:
                        if pending[k]:
                            flush(*k)
                    size = 0
                    for kind in (0, 1):
                        if totals[kind] and len(totals[kind][0][0]) > COUNT_BYTES // 4:
                            yield rows(kind)
        for k in kinds:
            if pending[k]:
                flush(*k)
        for kind in (0, 1):
            if totals[kind]:
                yield rows(kind)

    counted = docs.select(F.col("text").cast("binary"), "held_out").mapInArrow(count, "kind long, key long, train long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("train").alias("train"), F.sum("n").alias("n"))


def _log_gamma(n: np.ndarray, table: np.ndarray, shift: float) -> np.ndarray:
    """log gamma(n + shift), from a table or by Stirling's series."""
    x = np.maximum(n, len(table)) + shift
    series = (x - 0.5) * np.log(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < len(table), table[np.minimum(n, len(table) - 1)], series)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log probability that the Krichevsky-Trofimov estimator gives to a sequence of these counts."""
    return (_log_gamma(zeros, _LOG_GAMMA, 0.5) + _log_gamma(ones, _LOG_GAMMA, 0.5)
            - _log_gamma(zeros + ones, _LOG_FACTORIAL, 1.0) - log(pi))


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of a node, and the weight of its own estimate against the deeper contexts' ``below``."""
    own = log_estimate(zeros, ones)
    total = np.logaddexp(own, below) - log(2)
    return total, np.exp(own - log(2) - total)


def subtree(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """Context-tree weighting below one context of two bytes.

    ``keys`` are distinct grams and ``counts`` their counts in training.  Returns
    for each gram the mixed probabilities of its eight binary decisions, and for
    every decision node of the top context its counts and weighted log probability.
    """
    symbol = (keys & _U(255)).astype(np.int64)
    probability = np.zeros((len(keys), 8))
    top = []
    for level in range(8):
        node = (1 << level) | symbol >> (8 - level)
        bit = symbol >> (7 - level) & 1
        below, child = None, None
        for depth in range(DEPTH, 1, -1):
            context = keys >> _U(8 * (DEPTH + 1 - depth))
            _, first, group = np.unique(context << _U(8) | node.astype(_U), return_index=True, return_inverse=True)
            ones = np.bincount(group, counts * bit, len(first)).astype(np.int64)
            zeros = np.bincount(group, counts, len(first)).astype(np.int64) - ones
            chosen = (np.where(bit == 1, ones[group], zeros[group]) + 0.5) / (zeros + ones + 1)[group]
            if below is None:
                total, probability[:, level] = log_estimate(zeros, ones), chosen
            else:
                deeper = np.bincount(group[child], below, len(first))
                total, own = weigh(zeros, ones, deeper)
                probability[:, level] = own[group] * chosen + (1 - own[group]) * probability[:, level]
            below, child = total, first
        top.append(pd.DataFrame({"node": node[first], "zeros": zeros, "ones": ones, "below": below}))
    return probability, pd.concat(top)


def upper_levels(tops: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Own weight, and probability of a one, of every decision under contexts of one byte and of none."""
    sums = tops.groupBy("context", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas()  # 65,536 rows at most
    levels = []
    for last in (False, True):
        if last:
            sums = sums.assign(context=0).groupby(["context", "node"], as_index=False).sum()
        zeros, ones = (sums[c].to_numpy(np.int64) for c in ("zeros", "ones"))
        total, own = weigh(zeros, ones, sums.below.to_numpy(float))
        weight, one = np.full((256, 256), 0.5), np.full((256, 256), 0.5)
        at = sums.context.to_numpy(np.int64), sums.node.to_numpy(np.int64)
        weight[at], one[at] = own, (ones + 0.5) / (zeros + ones + 1)
        levels.append((weight, one))
        sums = sums.assign(below=total)
    return levels


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """``grams`` (``key``, ``train``, ``n``) with ``value``, the log10 probability of the gram's last byte in its context."""
    decisions = [f"decision{i}" for i in range(8)]
    schema = f"key long, n long, {' double, '.join(decisions)} double, context int, node int, zeros long, ones long, below double"

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        keys = rows.key.to_numpy().astype(_U)
        probability, top = subtree(keys, rows.train.to_numpy())
        grams = pd.DataFrame(probability, columns=decisions).assign(key=rows.key.to_numpy(), n=rows.n.to_numpy())
        out = pd.concat([grams, top.assign(context=int(keys[0] >> _U(40)))])
        return out.astype({c: "Int64" for c in ("key", "n", "context", "node", "zeros", "ones")})[[c.split()[0] for c in schema.split(", ")]]

    built = stage(grams.withColumn("pair", F.shiftright("key", 32)).groupBy("pair").applyInPandas(build, schema))
    levels = upper_levels(built.where("node IS NOT NULL").select("context", "node", "zeros", "ones", "below"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            mixed = np.stack([batch.column(d).to_numpy() for d in decisions], axis=1)
            symbol, level = (keys & 255)[:, None], np.arange(8)
            node, bit = (1 << level) | symbol >> (8 - level), symbol >> (7 - level) & 1
            for (weight, one), context in zip(levels, (keys[:, None] >> 40, 0)):
                own, chance = weight[context, node], one[context, node]
                mixed = own * np.where(bit == 1, chance, 1 - chance) + (1 - own) * mixed
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.log10(mixed).sum(1))], ["key", "n", "value"])

    return stage(built.where("node IS NULL").select("key", "n", *decisions).mapInArrow(finish, "key long, n long, value double"))


def score_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``held_out``) with the scores of both models, learned from those not held out.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``, the code length.
    """
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    docs = identified(docs.drop(*results))
    counts = stage(count_corpus(docs))
    words = counts.where("kind = 1").select("key", "n", F.col("train").cast("double").alias("value"))
    grams = gram_probabilities(counts.where("kind = 0").select("key", "train", "n"))
    ends = docs.where("NOT held_out").count()
    tokens, distinct = counts.where("kind = 1").agg(F.coalesce(F.sum("train"), F.lit(0)), F.count_if(F.col("train") > 0)).first()
    tokens, distinct = tokens + ends, distinct + bool(ends)
    spread = tokens + 0.1 * (distinct + 1)
    end_score = float(np.log10((ends + 0.1) / spread))
    shared = docs.sparkSession.sparkContext.broadcast([frequent_index(t, FREQUENT_KEYS) for t in (grams, words)])
    schema = "_doc long, _print long, n_bytes long, n_tokens long, n_known long, base_score double, score double, words array<long>, grams array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_index, word_index = shared.value
        for batch in batches:
            rows = []
            for doc, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found, read = words_and_grams(text.as_py() or b"")
                count = word_index.find(found)
                there = ~np.isnan(count)
                base = np.log10((count[there].astype(float) + 0.1) / spread).sum() + end_score
                total, missing = 0.0, []
                for start in range(0, len(read), SCORE_BYTES):
                    part = read[start:start + SCORE_BYTES]
                    values = gram_index.find(part)
                    total += np.nansum(values, dtype=np.float64)
                    missing.append(part[np.isnan(values)])
                rows.append((doc, mark, len(read), len(found) + 1, int((count[there] > 0).sum()) + bool(ends), float(base), float(total),
                             found[~there].view(np.int64), np.concatenate(missing).view(np.int64)))
            columns = list(zip(*rows)) or [()] * 9
            types = [*[pa.int64()] * 5, *[pa.float64()] * 2, *[pa.list_(pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in schema.split(", ")])

    scored = stage(docs.select("_doc", "_print", F.col("text").cast("binary")).mapInArrow(score, schema).dropDuplicates(["_doc", "_print"]))
    chance = F.log10((F.col("value") + 0.1) / F.lit(spread))
    rare_words = scored.select("_doc", "_print", F.explode("words").alias("key")).join(words, "key").select(
        "_doc", "_print", (F.col("value") > 0).cast("long").alias("known"), chance.alias("base"), F.lit(0.0).alias("model"))
    rare_grams = scored.select("_doc", "_print", F.explode("grams").alias("key")).join(grams, "key").select(
        "_doc", "_print", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), F.col("value").alias("model"))
    rest = rare_words.unionByName(rare_grams).groupBy("_doc", "_print").agg(*[F.sum(c).alias(c) for c in ("known", "base", "model")])
    zero = lambda c: F.coalesce(c, F.lit(0))
    final = scored.join(rest, ["_doc", "_print"], "left").select(
        "_doc", "_print", "n_tokens", (F.col("n_known") + zero("known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + zero("base")).alias("base_score"), (F.col("score") + zero("model")).alias("score"), "n_bytes")
    final = final.withColumn("bits_per_byte", -F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes"))
    return docs.drop("text").join(final, ["_doc", "_print"]).drop("_doc", "_print", "n_bytes")


def document_scores(spark, folder: str) -> DataFrame:
    """Every document with its log10 probability under the word model and under context-tree weighting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", is_held_out(F.col("doc_id"), 10, 0))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
