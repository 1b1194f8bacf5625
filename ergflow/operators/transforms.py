"""Composable ``DataFrame -> DataFrame`` steps of the measurement preparation.

Each step is a plain Spark transformation (projections and a filter) so the
whole preparation collapses into one narrow, code-generated stage: no shuffle,
no Python, and the year predicate sits next to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergflow.functions.calendar import date_as_written, year_of
from ergflow.functions.labels import DEFAULT_LABEL_RULES, normalize_label

DEFAULT_RENAMES: Mapping[str, str] = {"startTime": "start_time"}
# Constant attributes added to every prepared row: name -> (value, Spark type).
DEFAULT_ATTRIBUTES: Mapping[str, tuple[object, str]] = {
    "attr0": (0, "bigint"),
    "attr1": (True, "boolean"),
}


def rename_columns(df: DataFrame, renames: Mapping[str, str] = DEFAULT_RENAMES) -> DataFrame:
    """Rename columns; absent sources are skipped, and a clash with an existing name is refused."""
    present = {c.lower(): c for c in df.columns}
    mapping = {present[old.lower()]: new for old, new in renames.items() if old.lower() in present}
    for old, new in mapping.items():
        if new.lower() in present and present[new.lower()] != old and present[new.lower()] not in mapping:
            raise ValueError(f"cannot rename {old!r} to {new!r}: a column of that name exists")
    return df.withColumnsRenamed(mapping) if mapping else df


def add_calendar(
    df: DataFrame,
    source: str = "start_time",
    date_col: str = "date",
    year_col: str = "year",
    prefix_len: int = 10,
    fmt: str = "yyyy-MM-dd",
) -> DataFrame:
    """Derive the date as written and its year, replacing columns of those names."""
    date = date_as_written(source, prefix_len, fmt)
    return df.withColumn(date_col, date).withColumn(year_col, year_of(date_col))


def normalize_labels(
    df: DataFrame, column: str = "exercise_type", rules: tuple[tuple[str, str], ...] = DEFAULT_LABEL_RULES
) -> DataFrame:
    """Rewrite a label column in place with literal replacement rules."""
    return df.withColumn(column, normalize_label(column, rules))


def since_year(df: DataFrame, min_year: int = 2019, year_col: str | Column = "year") -> DataFrame:
    """Keep rows whose year is ``min_year`` or later; NULL fails.

    ``year_col`` may be a column object bound to an earlier frame, which reproduces
    a filter on the input's own year field rather than on the derived one.
    """
    year = F.col(year_col) if isinstance(year_col, str) else year_col
    return df.where(year >= F.lit(min_year))


# Row ids: the low bits hold Spark's per-write id (partition index << 33 plus the row
# offset); the high ``batch_bits`` number the write, so successive writes into one
# dataset never collide. With the default 10 bits, up to 1024 batches of up to
# 2^20 input partitions each.
DEFAULT_BATCH_BITS = 10


def add_row_id(df: DataFrame, column: str = "exercise_id", batch: int | None = None,
               batch_bits: int = DEFAULT_BATCH_BITS) -> DataFrame:
    """Add a unique, non-negative 64-bit row id.

    The value encodes the partition index and the row offset, so it is unique
    without a shuffle but has gaps and changes when the input splits differently.
    Add it after filters: the id is non-deterministic and would stop pushdown.
    ``batch`` numbers successive writes into one dataset so their ids never collide.
    """
    row_id = F.monotonically_increasing_id()
    if batch is not None:
        if not 0 <= batch < (1 << batch_bits):
            raise ValueError(f"batch must be in [0, {1 << batch_bits})")
        row_id = F.shiftleft(F.lit(batch).cast("long"), 63 - batch_bits) + row_id
    return df.withColumn(column, row_id)


def add_attributes(
    df: DataFrame, attributes: Mapping[str, Column | tuple[object, str]] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Add constant attribute columns, overwriting fields of the same name.

    Each attribute is a column or a ``(value, type)`` pair made into a typed literal,
    which Catalyst folds into the projection.
    """
    cols = {
        name: spec if isinstance(spec, Column) else F.lit(spec[0]).cast(spec[1])
        for name, spec in attributes.items()
    }
    return df.withColumns(cols)


def drop_corrupt_records(df: DataFrame, column: str = "_corrupt_record") -> DataFrame:
    """Drop rows the JSON reader could not parse, and the corrupt-record column itself."""
    if column not in df.columns:
        return df
    return df.where(F.col(column).isNull()).drop(column)
