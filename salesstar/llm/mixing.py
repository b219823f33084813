"""Mix document sources to target weights by capped water-filling.

Sources share the total number of words in proportion to their weights, but no
source is repeated more than ``max_epochs`` times.  What a full source cannot
take is shared again among the others, until none is above its cap.  Each
source then repeats all its documents a whole number of times and draws the
rest in a seeded random order; the last document drawn may be taken in part, so
every source meets its target to the word.

All of it runs as DataFrame operations.  The level search works on one row per
source; the draw cumulates sizes inside hash buckets of each source and then
over the buckets, so a source with a third of all documents is split.

Null texts and texts without words have size 0 and take nothing.  A null source
is a source of its own, last in order.  Repeated rows count as documents of
their own.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.llm.text import WORD_PATTERN
from salesstar.operators.keys import assign_dense_key
from salesstar.session import stage

WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def water_level(sources: DataFrame, max_epochs: int) -> float:
    """Words per unit of weight at which the sources, each within its cap, take the total together.

    ``sources`` has ``source_size`` and ``weight``.  The level only rises from
    step to step and stops when no further source reaches its cap.
    """
    cap = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while total:
        full = cap <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        risen = (total - taken) / weight if weight else level
        if risen <= level:
            break
        level = risen
    return level


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each document.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words); other columns are
    kept, unless they bear the name of a result.  Weights go to the sources in
    code point order of their names, repeating.
    """
    docs = docs.drop("source_size", "target", "taken")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    ranked = assign_dense_key(totals, "_rank", [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    sources = stage(ranked.withColumn("weight", weight))
    level = water_level(sources, max_epochs)
    target = F.least(F.col("source_size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(level))
    epochs = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    plan = sources.select(
        F.col("source").alias("_source"), "_rank", "source_size", target.alias("target"), epochs.alias("_epochs"),
        (F.round(target).cast("long") - epochs * F.col("source_size")).alias("_rest"),
        F.ceil(F.sqrt("_docs")).alias("_buckets"),
    )

    identity = [c for c in docs.columns if c not in ("source", "size")]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    placed = (
        docs.withColumn("_draw", draw)
        .join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_bucket", F.pmod(F.shiftrightunsigned("_draw", 20), F.col("_buckets")))
    )
    filled = placed.groupBy("_rank", "_bucket").agg(F.sum("size").alias("_filled"))
    earlier = Window.partitionBy("_rank").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select(
        F.col("_rank").alias("_r"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_filled").over(earlier), F.lit(0)).alias("_start")
    )
    inside = (
        Window.partitionBy("_rank", "_bucket").orderBy("_draw", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - before))
    return (
        placed.join(starts, (F.col("_rank") == F.col("_r")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("taken", (F.col("_epochs") * F.col("size") + extra).cast("long"))
        .select(*docs.columns, "source_size", "target", "taken")
    )


def take_mix(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: one row per repetition, the partly taken document cut after its last word taken.

    ``mixed`` comes from ``mix_sources`` and still holds ``text``.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    left = F.col("taken") - F.col("_copy") * F.col("size")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, left.cast("int")), " "))
    return (
        mixed.where("taken > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        .withColumn("text", text)
        .drop("_copy", "size", "source_size", "target", "taken")
    )


def document_mix(spark, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, up to three repetitions of a source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
