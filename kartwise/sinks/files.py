"""Writing tables and CSV exports, and reading them back to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (Parquet) and return a scan of it.

    The write is the action; downstream plans start from the stored files, so they neither
    recompute ``df`` nor depend on executors that produced it.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, values written exactly (no trimming), quotes escaped by doubling.

    Output is one folder of part files, so no single task has to hold the whole export.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def has_rows(df: DataFrame) -> bool:
    return len(df.head(1)) > 0
