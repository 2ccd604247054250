"""Mixing sources to target weights by repeating documents.

Each source's size is summed over its documents. Targets share the total by weight; a target stops
at ``most`` times its source, and what it leaves goes to the other sources by weight. A document
is emitted floor(rate) times, and once more with a probability equal to the fraction, decided by a
hash, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources are weighed in code point order, null last. Let a source's ceiling be ``most`` times its
    size. Filling sources by ceiling over weight, the level that the open ones share rises while
    sources close and falls after that, so the level in the end is its maximum. The windows see one
    short row for each source, not its documents.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    ceiling = F.col("source_size") * F.lit(float(most))
    ranked = sums.select("source", "source_size", weight.alias("weight"), ceiling.alias("ceiling"))
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(rest))
    return levels.select("source", "source_size", F.least("ceiling", F.max("level").over(everything) * F.col("weight")).alias("target"))


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0, seed: int = 0) -> DataFrame:
    """Per row of ``docs``: the row as ``doc``, its size, source_size and target, and its copies.

    Null texts have size 0. A source without words has target and copies 0. Rows equal in doc_id,
    source and text share one decision. No row has more than ``most`` copies, rounded up.
    """
    sized = docs.select("source", word_count("text").alias("size"))
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "of_source")
    rows = docs.select(F.struct("*").alias("doc"), word_count("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    return rows.join(targets, F.col("doc.source").eqNullSafe(F.col("of_source"))).select("doc", "size", "source_size", "target", copies.cast("bigint").alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as planned."""
    planned = plan_mixture(docs, weights, most, seed).where(F.col("copies") > 0)
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mixture of all ``documents`` takes from each, in words, beside its source's target."""
    planned = plan_mixture(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return planned.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
