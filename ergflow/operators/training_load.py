"""Training load as slowly fading fitness and quickly fading fatigue."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitness_and_fatigue(
    daily: DataFrame, key: str = "athlete_id", fitness_days: float = 42, fatigue_days: float = 7
) -> DataFrame:
    """Add ``fitness`` and ``fatigue`` to ``daily(key, date, load_min)``, one row per key and day.

    Both start at 0 and move each calendar day by a fixed share towards that day's load; days
    without a row have none. Each day needs the day before, so a task walks through its rows in
    order of key and date and remembers two numbers, however many days a key has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, fitness, fatigue = None, 0.0, 0.0
        for batch in batches:
            found = []
            keys, days, loads = (batch.column(c).to_pylist() for c in (0, 3, 2))
            for owner, day, load in zip(keys, days, loads, strict=True):
                if last is None or last[0] != owner:
                    fitness = fatigue = 0.0
                    gap = 1
                else:
                    gap = day - last[1]
                fitness = fitness * (1 - 1 / fitness_days) ** gap + load / fitness_days
                fatigue = fatigue * (1 - 1 / fatigue_days) ** gap + load / fatigue_days
                last = owner, day
                found.append((fitness, fatigue))
            new = [pa.array([row[k] for row in found], pa.float64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *new], [key, "date", "load_min", "fitness", "fatigue"])

    ordered = daily.select(key, "date", "load_min", F.unix_date("date").alias("_day")).repartition(key).sortWithinPartitions(key, "_day")
    kind = daily.schema[key].dataType.simpleString()
    return ordered.mapInArrow(run, f"{key} {kind}, date date, load_min double, fitness double, fatigue double")
