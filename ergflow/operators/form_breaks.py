"""Lasting changes of pace: where to cut an athlete's history into periods of even form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DATES, PENALTY = 10, 0.05


def best_cuts(values: np.ndarray, least: int = MIN_DATES, penalty: float = PENALTY) -> list[int]:
    """Starts of the later periods that minimise the squared deviations from the periods' means plus ``penalty`` per cut.

    Every period has at least ``least`` values. For each end, the best last period is searched over
    all its starts, given the best costs of what comes before.
    """
    n = len(values)
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values**2)]
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = -penalty  # the first period is no cut
    for end in range(least, n + 1):
        begin = np.arange(end - least + 1)
        total = sums[end] - sums[begin]
        costs = cost[begin] + penalty + squares[end] - squares[begin] - total**2 / (end - begin)
        start[end] = np.argmin(costs)
        cost[end] = costs[start[end]]
    cuts, end = [], n
    while n >= least and start[end] > 0:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def form_breaks(sessions: DataFrame, min_dates: int = MIN_DATES, penalty: float = PENALTY) -> DataFrame:
    """``athlete_id, break_date, time_ratio`` for every lasting change in ``sessions(athlete_id, date, distance_m, duration_s)``.

    Times are compared with the athlete's mean (of logarithms) over the same distance, and averaged per date. ``break_date``
    is the first date of a new period, ``time_ratio`` its times relative to those of the period before, below 1 when
    faster. Nulls and values that are not positive are ignored. Only one value per athlete and date reaches
    the search, so the calendar bounds what a task holds of an athlete.
    """
    timed = sessions.dropna(subset=["athlete_id", "date"]).where("distance_m > 0 and duration_s > 0").select("athlete_id", "date", "distance_m", F.log("duration_s").alias("time"))
    usual = timed.groupBy("athlete_id", "distance_m").agg(F.avg("time").alias("usual"))
    daily = (
        timed.groupBy("athlete_id", "distance_m", "date").agg(F.sum("time").alias("time"), F.count(F.lit(1)).alias("n"))
        .join(usual, ["athlete_id", "distance_m"])
        .groupBy("athlete_id", "date")
        .agg((F.sum(F.col("time") - F.col("n") * F.col("usual")) / F.sum("n")).alias("value"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for athlete, days in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                days = days.values
                values = days.field("value").to_numpy()
                edges = [0, *best_cuts(values, min_dates, penalty), len(values)]
                means = [values[a:b].mean() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                found += [(athlete, days.field("date")[cut].as_py(), float(np.exp(after - before))) for cut, before, after in zip(edges[1:-1], means[:-1], means[1:], strict=True)]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.date32(), pa.float64()), strict=True)], ["athlete_id", "break_date", "time_ratio"]
            )

    histories = daily.groupBy("athlete_id").agg(F.array_sort(F.collect_list(F.struct("date", "value"))).alias("days"))
    return histories.where(F.size("days") >= 2 * min_dates).mapInArrow(search, "athlete_id bigint, break_date date, time_ratio double")
