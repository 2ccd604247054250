"""Jobs that keep the stored tables and the analytics views in Spark's catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import new_run_dir
from kartwise.jobs.loading import load_validated
from kartwise.plans.stored import validated_table
from kartwise.plans.views import VIEW_NAMES
from kartwise.sinks.catalog import CatalogStore, new_database_name
from kartwise.sources.raw import SheetSet
from kartwise.specs import CLEAN_ORDER, DATASETS

# The two steps in which the published views' tables are filled.
FIRST, SECOND = ("customers", "products", "orders", "marketing"), ("order_items", "feedback")


def _load(store: CatalogStore, source_dir: str, names: Iterable[str]) -> None:
    sheets = SheetSet(store.spark, source_dir)
    load_validated(store, {n: validated_table(sheets, n) for n in names}, tuple(names))


def describe_tables(store: CatalogStore) -> DataFrame:
    """Each table's columns with position, type, whether they belong to its key, and how many rows fill them."""
    out = None
    for name in CLEAN_ORDER:
        table = store.read(name)
        filled = table.agg(*(F.count(f"`{c}`").alias(c) for c in table.columns))
        rows = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(f.name in DATASETS[name].store_key).alias("is_key"), F.col(f.name).alias("filled"))
            for i, f in enumerate(table.schema, 1)
        ]
        part = filled.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))
        out = part if out is None else out.union(part)
    return out


def create_stored_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Create the six stored tables where absent, load the sheets into them, and describe them.

    They lie in the catalog's ``database``, or in a new one. Creating them again changes nothing.
    """
    store = CatalogStore(spark, database or new_database_name(), f"{new_run_dir(spark, 'catalog')}/tables")
    _load(store, source_dir, CLEAN_ORDER)
    store.create_tables()
    return describe_tables(store)


def publish_views(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish the seven views over empty tables, load these in two steps, and count each view's rows before, between and after.

    The rows are counted in other sessions, which find the views by name.
    """
    store = CatalogStore(spark, database or new_database_name(), f"{new_run_dir(spark, 'views')}/tables")
    store.create_tables()
    store.publish_views()

    def rows() -> list[int]:
        session = spark.newSession()
        return [session.table(store.name(view)).count() for view in VIEW_NAMES]

    empty = rows()
    _load(store, source_dir, FIRST)
    midway = rows()
    _load(store, source_dir, SECOND)
    return spark.createDataFrame(list(zip(VIEW_NAMES, empty, midway, rows())), "view_name string, rows_empty bigint, rows_midway bigint, rows_loaded bigint")
