"""Loading the sheets' nightly extracts into stored tables that grow from day to day.

A sheet's load log says on which day each row came. Of rows with one key only the first to come counts. Customers,
products, orders and campaign-days are stored on the day they come; an order line or a feedback waits until both its parents are
stored. So a row's stored day is the latest of its own and its parents', which joins tell for any number of days at
once: a run catches up on all days since the last one, and needs no loop over them.

A store has the six stored tables, whose rows carry both days, the waiting rows, and a record of how far it has come. The record is
written last. A run that finds a stopped one's rows skips them by key, so nothing is stored twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartwise.config import new_run_dir
from kartwise.operators.dedup import first_per_key
from kartwise.plans.cleaning import typed_frame
from kartwise.sinks.files import materialize
from kartwise.sinks.store import TableStore
from kartwise.sources.raw import SheetSet
from kartwise.specs import CLEAN_ORDER, DATASETS, ORDER_COL, DatasetSpec
from kartwise.storage import latest_numbered

CAME, STORED = "came_on", "stored_on"
DAYS = (T.StructField(CAME, T.DateType()), T.StructField(STORED, T.DateType()))
PARENTS = tuple(n for n in CLEAN_ORDER if not DATASETS[n].foreign_keys)
CHILDREN = tuple(n for n in CLEAN_ORDER if DATASETS[n].foreign_keys)
# Rows without a load day come after all others.
_LAST = dt.date(9999, 12, 31)


def _placed(day: str | Column) -> Column:
    return F.coalesce(day, F.lit(_LAST))


class DailyStore:
    """The six stored tables under ``root``, their waiting rows and the days already loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = TableStore(spark, f"{self.root}/tables", keep_sheet_row=True, extra=DAYS)

    def _record(self) -> tuple[int, Row | None]:
        number = latest_numbered(self.spark, f"{self.root}/progress", "run")
        return (0, None) if number is None else (number, self.spark.read.parquet(f"{self.root}/progress/run={number}").first())

    def loaded_through(self) -> dt.date | None:
        """The last day that is loaded; None before the first run."""
        record = self._record()[1]
        return record.through if record else None

    def waiting(self, name: str) -> DataFrame:
        """Rows of order_items or feedback that have come, but not all their parents."""
        record = self._record()[1]
        spec = DATASETS[name]
        schema = T.StructType([*spec.clean_schema.fields, DAYS[0]])
        return self.spark.read.schema(schema).parquet(f"{record.waiting}/{name}") if record else self.spark.createDataFrame([], schema)

    def commit(self, through: dt.date, waiting: str) -> None:
        number, _ = self._record()
        done = self.spark.createDataFrame([(through, waiting)], "through date, waiting string")
        done.coalesce(1).write.parquet(f"{self.root}/progress/run={number + 1}")


def with_load_day(sheet: DataFrame, log: DataFrame) -> DataFrame:
    """The sheet's rows with the day on which each came; null without an entry, or without a time in it."""
    days = log.select(ORDER_COL, F.to_date("loaded_at").alias(CAME))
    return sheet.join(days, ORDER_COL, "left")


def arrivals(sheets: Mapping[str, DataFrame], logs: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, load_day, n): the rows of each sheet by the day on which they came."""
    parts = [
        with_load_day(sheets[name].select(ORDER_COL), logs[name]).groupBy(F.lit(name).alias("dataset"), F.col(CAME).alias("load_day")).agg(F.count("*").alias("n"))
        for name in CLEAN_ORDER
    ]
    return reduce(DataFrame.union, parts)


def first_to_come(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The first row of each key by load day and sheet row. Rows with a null in their key are left out."""
    key = list(spec.store_key)
    return first_per_key(rows.dropna(subset=key), key, CAME, ORDER_COL)


def with_stored_day(rows: DataFrame, spec: DatasetSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with the day on which they and all their parents are stored, and whether that day has come.

    ``parents`` has each foreign key's stored table. A null key, or one that names no row, never comes.
    """
    known, day = F.lit(True), _placed(CAME)
    for i, (column, _) in enumerate(spec.foreign_keys):
        stored = parents[column].select(F.col(column).alias(f"_key{i}"), _placed(STORED).alias(f"_day{i}"))
        rows = rows.join(stored, F.col(column) == F.col(f"_key{i}"), "left")
        known, day = known & F.col(f"_key{i}").isNotNull(), F.greatest(day, f"_day{i}")
    return rows.select(*spec.data_columns, ORDER_COL, CAME, F.nullif(day, F.lit(_LAST)).alias(STORED), known.alias("ready"))


def load_days(
    store: DailyStore, sheets: Mapping[str, DataFrame], logs: Mapping[str, DataFrame], arrived: DataFrame, until: dt.date | None = None
) -> None:
    """Load all days after the last one loaded, up to ``until``; without it every row, also those without a load day.

    ``arrived`` has the sheets' :func:`arrivals`.
    """
    spark, after, tables = store.spark, store.loaded_through(), store.tables
    run_dir = new_run_dir(spark, "daily-load")
    tables.create_tables()
    # Typed cells take less than their text, so they are typed before any shuffle. Keys are whole numbers, which stay as they are.
    came = {name: with_load_day(typed_frame(sheets[name], DATASETS[name]), logs[name]) for name in CLEAN_ORDER}
    if until is None:
        latest = arrived.agg(F.max("load_day")).first()[0]
        through = max([d for d in (latest, after) if d], default=dt.date.min)
    else:
        through = max(until, after or until)

    def new_rows(name: str) -> DataFrame:
        spec = DATASETS[name]
        rows = came[name]
        if after:
            rows = rows.where(F.col(CAME).isNull() | (F.col(CAME) > F.lit(after)))
        if until:
            rows = rows.where(F.col(CAME) <= F.lit(until))
        return first_to_come(rows, spec).join(tables.read(name).select(*spec.store_key), list(spec.store_key), "left_anti")

    def store_parent(name: str) -> None:
        tables.append_missing(name, new_rows(name).withColumn(STORED, F.col(CAME)))

    def store_child(name: str) -> None:
        spec, waited = DATASETS[name], store.waiting(name)
        fresh = new_rows(name).join(waited.select(*spec.store_key), list(spec.store_key), "left_anti")
        stored = {column: tables.read(parent) for column, parent in spec.foreign_keys}
        placed = with_stored_day(waited.unionByName(fresh), spec, stored)
        placed = materialize(spark, placed, f"{run_dir}/placed/{name}")
        tables.append_missing(name, placed.where("ready"))
        placed.where("NOT ready").drop(STORED, "ready").write.parquet(f"{run_dir}/waiting/{name}")

    for names, step in ((PARENTS, store_parent), (CHILDREN, store_child)):
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(step, names))
    store.commit(through, f"{run_dir}/waiting")


def load_history(store: DailyStore, arrived: DataFrame) -> DataFrame:
    """Per dataset and load day: rows that came, rows stored, and rows still waiting when the day ended.

    ``arrived`` has the sheets' :func:`arrivals`.
    """
    none = F.lit(0).cast("bigint")
    counts = arrived.select("dataset", "load_day", F.col("n").alias("arrived"), none.alias("stored"), none.alias("entered"))
    for name in CLEAN_ORDER:
        stored = store.tables.read(name)
        entered = stored.select(CAME)
        if name in CHILDREN:
            entered = entered.union(store.waiting(name).select(CAME))
        for day, rows, what in ((STORED, stored, 1), (CAME, entered, 2)):
            daily = rows.groupBy(F.col(day).alias("load_day")).agg(F.count("*").alias("n"))
            part = daily.select(F.lit(name).alias("dataset"), "load_day", *((F.col("n") if i == what else none).alias(c) for i, c in enumerate(("arrived", "stored", "entered"))))
            counts = counts.union(part)
    counts = materialize(store.spark, counts, new_run_dir(store.spark, "load-history"))
    every_day = counts.where("arrived > 0").select("load_day").distinct()
    names = F.explode(F.array(*map(F.lit, CLEAN_ORDER))).alias("dataset")
    grid = every_day.select(names, "load_day", none.alias("arrived"), none.alias("stored"), none.alias("entered"))
    daily = counts.union(grid).groupBy("dataset", "load_day").agg(*(F.sum(c).alias(c) for c in ("arrived", "stored", "entered")))
    so_far = Window.partitionBy("dataset").orderBy(F.col("load_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("dataset", "load_day", "arrived", "stored", F.sum(F.col("entered") - F.col("stored")).over(so_far).alias("waiting"))


def daily_incremental_load(spark: SparkSession, source_dir: str, store_dir: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Load the extracts that have come since the last run into the tables of ``store_dir``, and report every day so far.

    Without ``store_dir`` a new store is made. A run with ``until`` stops after that day; the next one goes on from there.
    """
    sheets = SheetSet(spark, source_dir)
    logs = {name: spark.read.parquet(f"{source_dir}/loads_{name}.parquet") for name in CLEAN_ORDER}
    store = DailyStore(spark, store_dir or f"{new_run_dir(spark, 'daily')}/store")
    arrived = materialize(spark, arrivals(sheets, logs), new_run_dir(spark, "arrivals"))
    load_days(store, sheets, logs, arrived, until)
    report = load_history(store, arrived)
    return report.where(F.col("load_day") <= F.lit(until)) if until else report
