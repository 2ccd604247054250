"""Jobs that run one cleaning, profiling or loading operator on a raw sheet.

They exist so each step of the cleaning plan can be run and inspected on its own; the full
cleaning jobs compose the same operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import new_run_dir
from kartwise.functions import number_double, time_text, whole_number
from kartwise.operators import dedup, keys, profile, rows
from kartwise.plans.cleaning import clean_dataset, parent_key_sets
from kartwise.plans.stored import cleaned_tables
from kartwise.sinks.files import materialize
from kartwise.sinks.store import TableStore, conform_to_stored, format_datetimes_as_text, round_integers_for_store
from kartwise.sources.raw import SheetSet, read_sheet, sheet_path
from kartwise.specs import CLEAN_ORDER, DATASETS, ORDER_COL

SHEET_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
              "marketing": "campaign_id", "feedback": "feedback_id"}


def _sheets_by_table(spark: SparkSession, source_dir: str, names=CLEAN_ORDER) -> dict[str, DataFrame]:
    """Raw sheets keyed by their table name (raw_customers, ...)."""
    sheets = SheetSet(spark, source_dir)
    return {DATASETS[n].sheet: sheets[n] for n in names}


def _written(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """Stores a small intermediate result, so that Spark knows its size when it plans the joins with it."""
    return lambda df: materialize(spark, df, new_run_dir(spark, name))


# -- deduplication and keys --------------------------------------------------------------

def dedup_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without exact repeats (raw values), keeping the earliest copy."""
    return dedup.dedup_exact(read_sheet(spark, source_dir, "order_items"), written=_written(spark, "repeated-lines"))


def dedup_exact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that have an exact copy, the kept first copy included, with the group size."""
    return dedup.dedup_exact_rejects(read_sheet(spark, source_dir, "order_items"), written=_written(spark, "repeated-lines"))


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """First raw order row per order_id, all null order_ids counting as one key."""
    return dedup.first_per_key(read_sheet(spark, source_dir, "orders"), ["order_id"])


def dedup_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """First raw order line per (order_id, product_id), quantities not summed."""
    return dedup.first_per_key(read_sheet(spark, source_dir, "order_items"), ["order_id", "product_id"])


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose key is null or shared, after blank rows and copies are removed."""
    raw = read_sheet(spark, source_dir, "customers")
    distinct_rows = dedup.dedup_exact(rows.drop_empty_rows(raw))
    return keys.key_violations(distinct_rows, "customer_id").select(
        ORDER_COL, "customer_id", F.col("customer_id").isNull().alias("null_key")
    )


def fk_keep_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines whose order and product both survived cleaning.

    The keys are written as bitmaps, small enough to broadcast, so the lines aren't shuffled.
    """
    sheets = SheetSet(spark, source_dir)
    lines = sheets["order_items"]
    for column, parents in parent_key_sets(sheets, DATASETS["order_items"]).items():
        lines = keys.keep_in_bitmaps(lines, column, _written(spark, f"bitmaps-{column}")(keys.key_bitmaps(parents)))
    return lines


def fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feedback rows whose order or customer did not survive cleaning, first failure only."""
    sheets = SheetSet(spark, source_dir)
    checks = list(parent_key_sets(sheets, DATASETS["feedback"]).items())
    return keys.orphans(sheets["feedback"], checks).select(
        ORDER_COL, "feedback_id", "order_id", "customer_id", "column"
    )


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows with a customer_id; everything else unchanged."""
    return keys.drop_null_keys(read_sheet(spark, source_dir, "customers"), "customer_id")


# -- profiles -----------------------------------------------------------------------------

def profile_empty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank rows per raw sheet."""
    return profile.empty_rows(_sheets_by_table(spark, source_dir))


def profile_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus exact copies per raw sheet, blank rows left out."""
    return profile.duplicate_rows(_sheets_by_table(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or unparseable cells per column, after blank rows and copies are removed."""
    return profile.null_counts(_sheets_by_table(spark, source_dir))


def profile_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and surplus primary keys per keyed raw sheet."""
    names = [n for n in CLEAN_ORDER if n in SHEET_KEYS]
    sheets = _sheets_by_table(spark, source_dir, names)
    return profile.key_counts(sheets, {DATASETS[n].sheet: SHEET_KEYS[n] for n in names})


def profile_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows per foreign key that name no cleaned parent, only counts above zero."""
    sheets = SheetSet(spark, source_dir)
    parts = []
    for name in ("order_items", "feedback"):
        spec = DATASETS[name]
        orphans = clean_dataset(sheets[name], spec, parent_key_sets(sheets, spec)).rejects().where("reason = 'orphan'")
        counts = orphans.groupBy(F.col("column").alias("column_name")).agg(F.count("*").alias("orphans"))
        parts.append(counts.select(F.lit(spec.sheet).alias("table_name"), "column_name", "orphans"))
    return parts[0].unionByName(parts[1])


# -- column operators ---------------------------------------------------------------------

def clean_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw sheet's header names and their cleaned form; fails if two names collide."""
    out = []
    for table in (DATASETS[n].sheet for n in CLEAN_ORDER):
        header = spark.read.parquet(sheet_path(source_dir, table)).columns
        for original, cleaned in zip(header, rows.clean_column_names(header)):
            out.append((table, original, cleaned))
    return spark.createDataFrame(out, "table_name string, column_name string, clean_name string")


def drop_empty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows with at least one non-null data cell, unchanged."""
    return rows.drop_empty_rows(read_sheet(spark, source_dir, "orders"))


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feedback with every text cell stripped of Unicode white space at both ends."""
    return rows.trim_text(read_sheet(spark, source_dir, "feedback"))


def detect_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with the date- and time-named columns parsed to zone-less timestamps."""
    return rows.detect_dates(read_sheet(spark, source_dir, "orders"))


def detect_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw campaign-days with the number-named columns (spend, impressions) parsed to doubles."""
    return rows.detect_numbers(read_sheet(spark, source_dir, "marketing"))


def normalize_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feedback sentiment in one spelling."""
    df = rows.normalize_sentiment_column(read_sheet(spark, source_dir, "feedback"))
    return df.select("feedback_id", ORDER_COL, "sentiment")


def normalize_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer city title-cased; area left untouched."""
    df = rows.normalize_locations(read_sheet(spark, source_dir, "customers"))
    return df.select("customer_id", ORDER_COL, "area", "city")


def coerce_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product whole-number columns as nullable bigints."""
    df = read_sheet(spark, source_dir, "products")
    cols = ["margin_percentage", "shelf_life_days", "min_stock_level", "max_stock_level"]
    return df.select("product_id", ORDER_COL, *[whole_number(c).alias(c) for c in cols])


def coerce_floats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw campaign-day money and ratio columns as doubles."""
    df = read_sheet(spark, source_dir, "marketing")
    cols = ["spend", "revenue_generated", "roas"]
    return df.select("campaign_id", ORDER_COL, *[number_double(c).alias(c) for c in cols])


def coerce_datetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order time columns as zone-less timestamps."""
    df = read_sheet(spark, source_dir, "orders")
    cols = ["order_date", "promised_delivery_time", "actual_delivery_time"]
    return df.select("order_id", ORDER_COL, *[time_text(c).alias(c) for c in cols])


def preview_dataset(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw order rows in sheet order."""
    return read_sheet(spark, source_dir, "orders").orderBy(ORDER_COL).limit(n)


# -- load preparation -----------------------------------------------------------------------

def load_round_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned feedback with the rating rounded half to even, as stored."""
    fb = cleaned_tables(SheetSet(spark, source_dir), ["feedback"])["feedback"]
    return round_integers_for_store(fb).select("feedback_id", "order_id", "customer_id", "rating")


def load_conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers reduced to the stored table's columns, in input order."""
    customers = cleaned_tables(SheetSet(spark, source_dir), ["customers"])["customers"]
    store = TableStore(spark, f"{new_run_dir(spark, 'conform')}/tables")
    store.create_tables(["customers"])
    return conform_to_stored(customers, store.columns("customers"))


def load_format_datetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order times rendered as text for a text-typed target."""
    orders = cleaned_tables(SheetSet(spark, source_dir), ["orders"])["orders"]
    cols = ["order_date", "promised_delivery_time", "actual_delivery_time"]
    return format_datetimes_as_text(orders.select("order_id", *cols), cols)

