"""Reading the six raw sheets as Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kartwise.specs import DATASETS, DatasetSpec
from kartwise.storage import file_version


class SchemaMismatch(ValueError):
    """A raw sheet is missing, lacks a declared column, or has a column of another type."""


def sheet_path(source_dir: str, sheet: str) -> str:
    return f"{source_dir.rstrip('/')}/{sheet}.parquet"


def read_sheet(spark: SparkSession, source_dir: str, spec: DatasetSpec | str) -> DataFrame:
    """Read one raw sheet, checking it against the declared schema.

    Extra columns are ignored; a missing sheet, a missing column or a column of another type
    raises :class:`SchemaMismatch`. Only the declared columns are selected, so the Parquet scan
    reads nothing else.
    """
    if isinstance(spec, str):
        spec = DATASETS[spec]
    path = sheet_path(source_dir, spec.sheet)
    version = file_version(spark, path)
    if version is None or _CHECKED.get(path) != version:
        _check_schema(spark, path, spec)
        if version is not None:
            _CHECKED[path] = version
    # The declared schema is given to the reader, so no file footer is read again.
    return spark.read.schema(spec.raw_schema).parquet(path)


# Sheets whose footer schema was already checked, by path, with the file version checked.
_CHECKED: dict[str, tuple] = {}


def _check_schema(spark: SparkSession, path: str, spec: DatasetSpec) -> None:
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # the reader reports a missing path as an analysis error
        raise SchemaMismatch(f"sheet {spec.sheet} cannot be read at {path}: {exc}") from exc
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in spec.raw_schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"sheet {spec.sheet}: " + "; ".join(problems))


def read_all_sheets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six sheets, validated before any of them is used."""
    return {name: read_sheet(spark, source_dir, spec) for name, spec in DATASETS.items()}


class SheetSet(Mapping):
    """The six sheets of a folder, each read (and checked) the first time it is used.

    Jobs that touch two sheets do not pay for listing and checking the other four.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_sheet(self.spark, self.source_dir, name)
        return self._read[name]

    def __iter__(self):
        return iter(DATASETS)

    def __len__(self) -> int:
        return len(DATASETS)
