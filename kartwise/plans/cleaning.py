"""Cleaning one dataset, and all six in dependency order.

Rules for one dataset, in this order:

1. blank rows (every data column null) go;
2. of exact copies (raw values, null equal to null) the first row stays;
3. of rows that share a key the first stays, and rows without a key go;
4. rows whose foreign keys name no cleaned parent go, the first failing key being logged;
5. the rest has its text trimmed and its columns typed, sentiment spelled alike and cities in title case.

Rules 2-4 need only a digest of each row and its keys, so they run on those narrow columns and
leave *marks*: one row for each sheet row with anything to report, with its reasons and the cause
of its removal. The reject log and the counters come from the marks, and the cleaned table is the
sheet without the removed rows. Whole rows are therefore written once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartwise.functions import title_case, trim_ws
from kartwise.functions.parse import (
    date_of_trimmed,
    money_of_exact,
    number_double_of_trimmed,
    number_exact_of_trimmed,
    time_of_trimmed,
    whole_of_exact,
)
from kartwise.functions.text import normalize_sentiment_of_trimmed
from kartwise.operators.dedup import COPIES, exact_copy_groups, first_per_key, first_per_non_null_key, row_digest
from kartwise.operators.keys import ORPHAN_COLUMN, KeySet, check_foreign_keys, keep_likely, keep_valid, look_up
from kartwise.operators.rows import all_null
from kartwise.specs import DATASETS, ORDER_COL, DatasetSpec

Hook = Callable[[DataFrame], DataFrame]

REJECT_COLUMNS = ("dataset", "reason", "column", ORDER_COL)
COUNTER_COLUMNS = ("dataset", "metric", "column", "value")

DIGEST, CAUSE, REASONS, KEY_FIRST = "digest", "cause", "reasons", "_key_first"


def _identity(df: DataFrame) -> DataFrame:
    return df


def _from_trimmed(column: str, kind: str) -> Column:
    c = F.col(column)
    if kind in ("id", "text"):
        return c
    if kind == "city":
        return title_case(c)
    if kind == "sentiment":
        return normalize_sentiment_of_trimmed(c)
    if kind == "whole":
        return whole_of_exact(F.col(f"_exact_{column}"))
    if kind == "money":
        return money_of_exact(F.col(f"_exact_{column}"))
    if kind == "number":
        return number_double_of_trimmed(c)
    if kind == "time":
        return time_of_trimmed(c)
    if kind == "date":
        return date_of_trimmed(c)
    raise ValueError(f"unknown column kind {kind}")


def typed_frame(df: DataFrame, spec: DatasetSpec, keep: Iterable[str] = ()) -> DataFrame:
    """The data columns cleaned and typed, then the sheet-order column and those to ``keep`` as they are.

    Three projections: trim every text cell once, parse every number cell to an exact decimal
    once, then derive the typed values. Each cell is trimmed, matched and parsed a single time
    (Spark keeps the projections apart because their results are used more than once).
    """
    trimmed = df.select(
        *[F.col(c) if k == "id" else trim_ws(c).alias(c) for c, k in spec.columns], F.col(ORDER_COL), *keep
    )
    exact = trimmed.select(
        "*",
        *[number_exact_of_trimmed(F.col(c)).alias(f"_exact_{c}") for c, k in spec.columns if k in ("whole", "money")],
    )
    return exact.select(*[_from_trimmed(c, k).alias(c) for c, k in spec.columns], F.col(ORDER_COL), *keep)


@dataclass
class CleanResult:
    spec: DatasetSpec
    raw: DataFrame
    marks: DataFrame  # sheet rows with something to report: reasons, and the cause of removal or null
    data: DataFrame  # the cleaned rows

    def rejects(self) -> DataFrame:
        """One row per rejected or flagged raw row and reason: copies, key violations, orphans."""
        return self.marks.select(ORDER_COL, F.explode(REASONS).alias("r")).select(
            F.lit(self.spec.name).alias("dataset"), "r.reason", "r.column", ORDER_COL
        )

    def schema_errors(self, *values: str) -> DataFrame:
        """One row per cleaned row and checked column whose typed value is null, with the row's ``values``."""
        checks = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in self.spec.schema_checked])
        )
        return self.data.select(
            F.lit(self.spec.name).alias("dataset"), F.explode(checks).alias("column"), ORDER_COL, *values
        )

    def counters(self) -> DataFrame:
        """Cleaning counters as (dataset, metric, column, value) rows, from the sheet's size and the marks."""
        blank = F.count_if(all_null(self.spec.data_columns))
        rows = F.count(F.lit(1))
        of_sheet = [("rows_in", None, rows), ("empty_rows", None, blank), ("rows_out", None, rows - blank)]
        caused = lambda cause: F.count_if(F.col(CAUSE) == cause)
        of_marks = [("duplicate_rows", None, caused("copy")), ("rows_out", None, -F.count(CAUSE))]
        for key in self.spec.key:
            # rows without a key count as sharing one
            shared = caused("repeated_key") + F.greatest(caused("null_key") - 1, F.lit(0))
            of_marks += [("null_keys", key, caused("null_key")), ("duplicate_keys", key, shared)]
        for column, _ in self.spec.foreign_keys:
            orphan = F.exists(REASONS, lambda r: (r["reason"] == "orphan") & (r["column"] == column))
            of_marks.append(("orphans", column, F.count_if(orphan)))
        parts = self._metrics(self.raw, of_sheet).unionByName(self._metrics(self.marks, of_marks))
        totals = parts.groupBy("dataset", "metric", "column").agg(F.sum("value").alias("value"))
        return totals.where((F.col("metric") != "orphans") | (F.col("value") > 0))

    def _metrics(self, df: DataFrame, metrics: list[tuple[str, str | None, Column]]) -> DataFrame:
        stats = df.agg(*[value.cast("long").alias(f"m{i}") for i, (_, _, value) in enumerate(metrics)])
        entries = [
            F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column"), F.col(f"m{i}").alias("value"))
            for i, (m, c, _) in enumerate(metrics)
        ]
        return stats.select(F.lit(self.spec.name).alias("dataset"), F.inline(F.array(*entries)))


def _reason(reason: str, column: Column) -> Column:
    return F.struct(F.lit(reason).alias("reason"), column.cast("string").alias("column"))


def mark_rows(narrow: DataFrame, groups: DataFrame, spec: DatasetSpec, checks: list[tuple[str, KeySet]]) -> DataFrame:
    """(sheet_row, cause, reasons) of all rows with something to report.

    ``narrow`` has each row's digest; ``groups`` has each digest's first row, number of copies and keys; the digest
    itself is needed only where there are copies.
    """
    rows, violation, cause = groups, F.lit(False), F.lit(None).cast("string")
    if spec.key:
        key = F.col(spec.key[0])
        holders = groups.where(key.isNotNull()).groupBy(key.alias("k")).agg(F.min(ORDER_COL).alias(KEY_FIRST), F.count("*").alias("n"))
        rows = look_up(rows, spec.key[0], holders.where("n > 1").drop("n"))
        violation = key.isNull() | F.col(KEY_FIRST).isNotNull()
        cause = F.when(key.isNull(), "null_key").when(F.col(KEY_FIRST) != F.col(ORDER_COL), "repeated_key")
    rows = check_foreign_keys(rows, checks)
    rows = rows.withColumn(CAUSE, F.coalesce(cause, F.when(F.col(ORPHAN_COLUMN).isNotNull(), "orphan")))
    copied = _reason("duplicate_row", F.lit(None))
    reasons = F.array_compact(F.array(
        F.when(F.col(COPIES) > 1, copied),
        F.when(violation, _reason("key_violation", F.lit(spec.key[0] if spec.key else None))),
        F.when(F.col(CAUSE) == "orphan", _reason("orphan", F.col(ORPHAN_COLUMN))),
    ))
    firsts = rows.select(ORDER_COL, CAUSE, reasons.alias(REASONS)).where(F.size(REASONS) > 0)
    repeated = groups.where(F.col(COPIES) > 1).select(DIGEST, F.col(ORDER_COL).alias("first_row"))
    later = keep_likely(narrow.select(ORDER_COL, DIGEST), DIGEST, repeated).join(repeated, DIGEST).where(F.col(ORDER_COL) != F.col("first_row"))
    return firsts.unionByName(later.select(ORDER_COL, F.lit("copy").alias(CAUSE), F.array(copied).alias(REASONS)))


def clean_dataset(
    raw: DataFrame,
    spec: DatasetSpec | str,
    parents: Mapping[str, KeySet] | None = None,
    groups_hook: Hook = _identity,
    marks_hook: Hook = _identity,
) -> CleanResult:
    """Build the cleaning plan of one dataset.

    ``parents`` maps each foreign-key column to the parent's cleaned key set; columns without
    an entry are not checked. The hooks let a job write the two narrow intermediate results,
    groups of copies and marks, and read them back; the default keeps everything lazy.
    """
    if isinstance(spec, str):
        spec = DATASETS[spec]
    cols = spec.data_columns
    checks = [(c, parents[c]) for c, _ in spec.foreign_keys if parents and c in parents]
    nonblank = raw.where(~all_null(cols)).select(*cols, ORDER_COL)
    keys = [*spec.key, *(c for c, _ in checks)]
    narrow = nonblank.select(ORDER_COL, row_digest(cols).alias(DIGEST), *keys)
    # copies are equal in every column, so any of them has the group's keys
    groups = narrow.groupBy(DIGEST).agg(
        F.min(ORDER_COL).alias(ORDER_COL), F.count(F.lit(1)).alias(COPIES), *[F.max(c).alias(c) for c in keys]
    )
    # digests don't compress, so those of rows without copies aren't stored
    groups = groups_hook(groups.withColumn(DIGEST, F.when(F.col(COPIES) > 1, F.col(DIGEST))))
    marks = marks_hook(mark_rows(narrow, groups, spec, checks))
    removed = marks.where(F.col(CAUSE).isNotNull()).select(ORDER_COL)
    return CleanResult(spec, raw, marks, typed_frame(nonblank.join(removed, ORDER_COL, "left_anti"), spec))


def parent_key_set_from_sheet(raw_parent: DataFrame, key: str) -> KeySet:
    """Key set of a cleaned parent, read straight from its raw sheet.

    Cleaning a parent only removes blank rows, null keys and later rows of a key, so its cleaned
    key set is exactly the distinct non-null keys of the raw sheet; no full clean is needed.
    """
    return KeySet(raw_parent.select(key).where(F.col(key).isNotNull()).distinct())


def parent_key_sets(sheets: Mapping[str, DataFrame], spec: DatasetSpec) -> dict[str, KeySet]:
    """Key sets for every foreign key of ``spec``, derived from the parents' raw sheets."""
    out = {}
    for column, parent in spec.foreign_keys:
        pspec = DATASETS[parent]
        out[column] = parent_key_set_from_sheet(sheets[parent], pspec.key[0])
    return out


def clean_rows(raw: DataFrame, spec: DatasetSpec | str, parents: Mapping[str, KeySet] | None = None) -> DataFrame:
    """The cleaned rows alone, by the shortest plan (no logs or counters).

    For a keyed dataset the first row per non-null key is always the first of its group of
    exact copies, so the copy step can be skipped: one windowed first-row-per-key (with a
    partial group limit before the shuffle) gives the survivors. Order lines have no key and
    keep the exact-copy step. Foreign keys are then checked with semi joins.
    """
    if isinstance(spec, str):
        spec = DATASETS[spec]
    cols = spec.data_columns
    nonblank = raw.where(~all_null(cols)).select(*cols, ORDER_COL)
    if spec.key:
        survivors = first_per_non_null_key(nonblank, spec.key[0])
    else:
        survivors = exact_copy_groups(nonblank).drop(COPIES)
    typed = typed_frame(survivors, spec)
    checks = [(c, parents[c]) for c, _ in spec.foreign_keys if parents and c in parents]
    return keep_valid(typed, checks).select(*cols, ORDER_COL) if checks else typed


def clean_lazy(sheets: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The cleaned rows of one dataset as a lazy plan (no writes, nothing materialised)."""
    spec = DATASETS[name]
    return clean_rows(sheets[name], spec, parent_key_sets(sheets, spec))


def first_line_per_pair_rows(
    sheets: Mapping[str, DataFrame], checked: Iterable[str] = ("order_id", "product_id")
) -> DataFrame:
    """Stored order lines (first cleaned line per order and product) by the shortest plan.

    The first raw line of an (order_id, product_id) pair is the first of its copies, and the
    foreign-key test depends on the pair alone, so taking the first line per pair straight from
    the sheet and then checking the keys gives the same rows as cleaning first.

    ``checked`` names the keys to check. A caller that joins the parent later leaves its key out,
    so the lines of a product that sells very often aren't gathered by product.
    """
    spec = DATASETS["order_items"]
    cols = spec.data_columns
    nonblank = sheets["order_items"].where(~all_null(cols)).select(*cols, ORDER_COL)
    firsts = typed_frame(first_per_key(nonblank, ["order_id", "product_id"]), spec)
    checks = [(c, keys) for c, keys in parent_key_sets(sheets, spec).items() if c in checked]
    return keep_valid(firsts, checks).select(*cols, ORDER_COL)
