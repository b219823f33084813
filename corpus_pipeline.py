"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays, byte
strings that stand elsewhere are cut out, sources are mixed to their weights,
and the result is packed.  Every stage but the last returns the columns of
``documents``.  Stages are written as Parquet in the shared checkpoint folder,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm.mixing import mix_sources, take_mix, word_count
from salesstar.llm.near_copies import group_near_copies
from salesstar.llm.packing import pack_documents
from salesstar.llm.suffixes import remove_repeated_strings
from salesstar.llm.toxicity import THRESHOLD, fit_on_labels, score_toxicity
from salesstar.session import stage


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text in ``_row``, so that no column bears the name of an operator's result."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("doc_id", "source", "text", F.struct(*others).alias("_row"))


def unpacked(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """``rows`` with the columns of ``docs`` again; a new ``text`` is counted anew in ``n_chars``."""
    new = {"text": F.col("text") if text is None else text}
    if text is not None:
        new["n_chars"] = F.length(text).cast("long")
    return rows.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return unpacked(score_toxicity(packed(docs), model).where(F.col("score") < THRESHOLD), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near copies, which share at least 0.8 of their 5-word shingles."""
    return unpacked(group_near_copies(packed(docs), words=5, threshold=0.8, one_each=True), docs)


def whole_characters(kept: Column) -> Column:
    """Bytes as text without the characters that were cut in two; replacement characters of the text itself stay."""
    mark, own = F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("\ufdd0")  # a code point that no text may use
    return F.replace(F.replace(F.make_valid_utf8(F.replace(kept.cast("string"), mark, own)), mark, F.lit("")), own, mark)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the strings of 100 bytes that start earlier."""
    text = F.when(F.col("n_removed") > 0, whole_characters(F.col("kept"))).otherwise(F.col("text"))
    return unpacked(remove_repeated_strings(packed(docs)), docs, text)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources, with documents repeated as often as it takes them."""
    mixed = take_mix(mix_sources(packed(docs).withColumn("size", word_count(F.col("text")))))
    return unpacked(mixed, docs, F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder))
    return docs
