"""The measurement preparation: raw records in, clean partition-ready rows out."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ergflow.functions.labels import DEFAULT_LABEL_RULES
from ergflow.operators import transforms as T
from ergflow.operators.rowwise import RowFunction, map_rows


def prepare_measurements(
    df: DataFrame,
    min_year: int = 2019,
    keep_key: bool = True,
    key: str = "measurement_id",
    renames: Mapping[str, str] = T.DEFAULT_RENAMES,
    label_rules: tuple[tuple[str, str], ...] = DEFAULT_LABEL_RULES,
    attributes: Mapping[str, Column | tuple[object, str]] = T.DEFAULT_ATTRIBUTES,
    id_col: str = "exercise_id",
    legacy_year_filter: bool = False,
    row_fn: RowFunction | None = None,
    row_schema: StructType | str | None = None,
    id_batch: int | None = None,
) -> DataFrame:
    """Rename, derive the date as written and its year, normalise labels, keep
    ``min_year`` onwards, add attributes and a unique row id.

    Rows that the JSON reader could not parse are dropped together with the
    corrupt-record column. With ``legacy_year_filter`` the filter tests the
    input's own ``year`` field instead of the derived year, while the derived
    year still replaces it in the output.

    The default plan has no shuffle and no Python: the filter is placed before the
    non-deterministic id so Catalyst can push it towards the scan. ``row_fn``, when
    given, runs last through the Arrow row map with the key withheld.
    """
    if key not in df.columns:
        raise ValueError(f"key column {key!r} is required")
    df = T.drop_corrupt_records(df)
    if legacy_year_filter:
        if "year" not in df.columns:
            raise ValueError("the legacy year filter needs a 'year' input column")
        df = T.since_year(df, min_year, "year")
    df = T.rename_columns(df, renames)
    source = renames.get("startTime", "start_time")
    if legacy_year_filter:
        df = T.add_calendar(df, source=source)
    else:
        df = T.since_year(T.add_calendar(df, source=source), min_year)
    df = T.normalize_labels(df, "exercise_type", label_rules)
    df = T.add_attributes(df, attributes)
    df = T.add_row_id(df, id_col, id_batch)
    derived = [id_col, "date", *attributes]
    df = df.select(*[c for c in df.columns if c not in derived], *derived)
    if row_fn is not None:
        if row_schema is None:
            raise ValueError("row_fn needs a declared row_schema")
        return map_rows(df, row_fn, row_schema, key=key, keep_key=keep_key)
    return df if keep_key else df.drop(key)
