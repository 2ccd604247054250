"""From raw documents to a training mixture: five stages, each written before the next one reads it.

Toxic documents go, one of each group of near copies stays, long repeated passages are cut out, documents
with test items go, and the rest is mixed to the sources' target weights.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from kartwise.config import new_run_dir
from kartwise.llm.decontamination import without_leaks
from kartwise.llm.mixing import mix
from kartwise.llm.near_duplicates import keep_one_of_each_class
from kartwise.llm.repeated_text import cut_repeats
from kartwise.llm.toxicity import CATEGORIES, labelled_categories, probabilities, train_chain


def free_finished_steps(spark: SparkSession) -> None:
    """Let go of earlier stages' shuffle files, which Spark keeps until the driver collects what refers to them."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the folder's labels, doesn't reject."""
    labels = labelled_categories(spark.read.parquet(f"{source_dir}/labels.parquet"))
    chain = train_chain(spark.read.parquet(f"{source_dir}/documents.parquet"), labels, CATEGORIES)
    return docs.where(probabilities("text", chain)[CATEGORIES.index("toxic")] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    free_finished_steps(spark)
    return keep_one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    free_finished_steps(spark)
    return cut_repeats(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    free_finished_steps(spark)
    return without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    free_finished_steps(spark)
    return mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("test items", drop_test_items),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mixture from all ``documents`` of a folder."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
