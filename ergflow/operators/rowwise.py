"""Row-wise map: the extension point where user Python code sees one row at a time.

Rows cross into Python as Arrow record batches (``mapInArrow``), are turned into
plain Python values with exact types (64-bit integers stay exact, NULLs stay
NULL inside lists and structs), handed to the user function as a ``dict`` and
rebuilt into Arrow with the declared output schema. No pandas conversion is
involved, so nothing is widened to float on the way.

The key column is held outside the row: the function never sees it, and it is
re-attached (or dropped) afterwards, so user code cannot change it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

RowFunction = Callable[[dict[str, Any]], dict[str, Any]]


def add_attributes_row(row: dict[str, Any]) -> dict[str, Any]:
    """The project's row function: keep every field and add ``attr0 = 0``, ``attr1 = True``."""
    return {**row, "attr0": 0, "attr1": True}


def output_schema(df: DataFrame, added: list[StructField], key: str | None = None, keep_key: bool = False) -> StructType:
    """Schema of a map that keeps the input fields and appends or overwrites ``added``."""
    added_names = {f.name for f in added}
    fields = [f for f in df.schema.fields if f.name not in added_names and (f.name != key or keep_key)]
    return StructType(fields + list(added))


def map_rows(
    df: DataFrame,
    fn: RowFunction,
    schema: StructType | str,
    key: str | None = "measurement_id",
    keep_key: bool = False,
) -> DataFrame:
    """Run ``fn`` on every row and return the rows it produces, one per input row.

    ``fn`` receives the row's fields except ``key`` and returns a mapping whose keys
    cover ``schema``'s fields (extra keys are ignored, missing ones are NULL). With
    ``keep_key`` the key is re-attached under its own name; it must then be part of
    ``schema``. The function must be pure: Spark may re-run a task after a failure.
    """
    if isinstance(schema, str):
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(schema)
    if key is not None and key not in df.columns:
        raise ValueError(f"key column {key!r} is not in the input")
    if keep_key and key not in schema.fieldNames():
        raise ValueError(f"keep_key needs {key!r} in the output schema")
    arrow_schema = to_arrow_schema(schema, timestamp_utc=True)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            out = []
            for row in rows:
                key_value = row.pop(key) if key is not None else None
                result = fn(row)
                if keep_key:
                    result = {**result, key: key_value}
                out.append({n: result.get(n) for n in names})
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def pace_per_500m_row(row: dict[str, Any]) -> dict[str, Any]:
    """User row function: seconds per 500 metres, NULL unless distance and duration are positive."""
    distance, duration = row.get("distance_m"), row.get("duration_s")
    pace = None
    if distance is not None and duration is not None and distance > 0 and duration > 0:
        pace = duration * 500.0 / distance
    return {**row, "pace_500m_s": pace}
