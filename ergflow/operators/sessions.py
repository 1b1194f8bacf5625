"""Reusable steps over measurement rows: versions, clean sessions and time runs.

Skew note: one athlete may hold a large share of all rows. Nothing here puts all
rows of an athlete into one window: per-athlete windows only run over rows that
are first aggregated to one per (athlete, day or hour), which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ergflow.functions.calendar import date_as_written, start_instant
from ergflow.functions.labels import normalize_label

def latest_version(df: DataFrame, key: str = "measurement_id", order: str = "ingest_ts") -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` value.

    Rows sharing key and order value are identical, so the pick is unique and exact
    copies collapse. ``row_number() = 1`` lets Spark apply the group limit before
    the shuffle, and only the columns used downstream are carried through.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def first_version(df: DataFrame, key: str = "measurement_id", order: str = "ingest_ts") -> DataFrame:
    """For each ``key``, the row with the smallest ``order`` value."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def with_date(df: DataFrame, source: str = "startTime") -> DataFrame:
    """Add ``date``, the date as written in ``source``."""
    return df.withColumn("date", date_as_written(source))


def clean_sessions(measurements: DataFrame, min_year: int = 2019) -> DataFrame:
    """The latest version of each measurement whose date as written is in ``min_year`` or later.

    Adds ``date`` and ``label`` (the normalised exercise type). The date filter runs
    after picking the latest version, as the latest delivery decides.
    """
    latest = latest_version(measurements)
    dated = with_date(latest).where(F.year("date") >= min_year)
    return dated.withColumn("label", normalize_label("exercise_type"))


def dated_rows(measurements: DataFrame, min_year: int | None = None) -> DataFrame:
    """All rows (repeats kept) with a date as written, optionally from ``min_year`` on."""
    df = with_date(measurements).where(F.col("date").isNotNull())
    return df if min_year is None else df.where(F.year("date") >= min_year)


def longest_streaks(active: DataFrame, key: str = "athlete_id", day: str = "date") -> DataFrame:
    """Per ``key``: number of active days, longest run of consecutive days and its first day.

    ``active`` holds one row per (key, day). Runs are found with the gaps-and-islands
    trick: within a run, ``day - row_number`` is constant.
    """
    w = Window.partitionBy(key).orderBy(day)
    islands = active.withColumn("_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    runs = islands.groupBy(key, "_island").agg(F.count(F.lit(1)).alias("_len"), F.min(day).alias("_start"))
    best = runs.groupBy(key).agg(
        F.sum("_len").alias("active_days"),
        # Longest first, then earliest start.
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
    )
    return best.select(
        key,
        F.col("active_days").cast("long"),
        (-F.col("_best.neg_len")).cast("int").alias("longest_streak_days"),
        F.col("_best.start").alias("streak_start"),
    )


def bursts(
    sessions: DataFrame, gap_seconds: int = 7200, key: str = "athlete_id", ts: str = "instant",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Group each key's instants into bursts: a new burst starts when the gap to the
    previous instant exceeds ``gap_seconds`` (equal instants join).

    Rows are chunked by time (hourly by default) so that no task has to sort a whole
    key's history, even for a hot key on a hot day. Starts inside a chunk come from
    the gap to the previous row; one summary row per (key, chunk) then decides whether
    the chunk's first row starts a burst and carries the open burst's start across
    chunks, in a window over the small summary. Returns
    ``key, burst_start, burst_end, sessions``.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    df = sessions.select(key, ts).withColumn("_us", F.unix_micros(F.col(ts)))
    df = df.withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk_seconds * 1_000_000)))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us")
    prev = F.lag("_us").over(in_chunk)
    df = df.withColumn("_inner_start", F.when(prev.isNotNull() & ((F.col("_us") - prev) > gap), F.col("_us")))
    # A range frame: rows with equal instants (peers) all see a start among them.
    df = df.withColumn(
        "_last_inner_start",
        F.max("_inner_start").over(in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    summary = df.groupBy(key, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_inner_start").alias("_inner")
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last").over(across)
    summary = summary.withColumn(
        "_opens", F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > gap), F.col("_first"))
    )
    summary = summary.withColumn("_chunk_start", F.coalesce("_inner", "_opens")).withColumn(
        "_carried",
        F.last("_chunk_start", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)),
    )
    df = df.join(summary.select(key, "_chunk", "_opens", "_carried"), [key, "_chunk"])
    df = df.withColumn("_burst", F.coalesce("_last_inner_start", "_opens", "_carried"))
    out = df.groupBy(key, "_burst").agg(F.max("_us").alias("_end"), F.count(F.lit(1)).alias("sessions"))
    return out.select(
        key,
        F.timestamp_micros("_burst").alias("burst_start"),
        F.timestamp_micros("_end").alias("burst_end"),
        "sessions",
    )


def concurrent_sessions(spans: DataFrame, key: str, session: str) -> DataFrame:
    """Per ``key``: sessions, those that share an instant with another, and the most at one instant.

    ``spans`` holds ``key, session, begin_us, end_us`` (end excluded), one row per session. Spans are
    cut at midnight UTC, so each window sorts the starts and ends of one key and day only. A
    session meets another if one is running when it starts or if one starts before it ends.
    """
    day_us = F.lit(86_400_000_000)
    last_day = F.floor((F.greatest("end_us", F.col("begin_us") + 1) - 1) / day_us)
    pieces = spans.withColumn("_day", F.explode(F.sequence(F.floor(F.col("begin_us") / day_us), last_day)))
    begin = F.greatest("begin_us", F.col("_day") * day_us)
    end = F.least("end_us", (F.col("_day") + 1) * day_us)
    events = pieces.where("end_us > begin_us").select(
        key, session, "_day",
        F.explode(F.array(
            F.struct(begin.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step"))
        )).alias("_event"),
    )
    # At one instant ends come before starts, as an end is excluded.
    so_far = Window.partitionBy(key, "_day").orderBy("_event.at", "_event.step").rowsBetween(Window.unboundedPreceding, 0)
    starts = events.withColumn("_running", F.sum("_event.step").over(so_far)).withColumn(
        "_started", F.count_if(F.col("_event.step") == 1).over(so_far)
    )
    at_start = F.when(F.col("_event.step") == 1, F.col("_running"))
    met = starts.groupBy(key, session, "_day").agg(
        F.max(at_start).alias("_most"), (F.max("_started") > F.min("_started")).alias("_joined")
    )
    per_session = met.groupBy(key, session).agg(
        F.max("_most").alias("_most"), F.max((F.col("_most") > 1) | F.col("_joined")).alias("_meets")
    )
    found = per_session.groupBy(key).agg(F.count_if("_meets").alias("overlapping_sessions"), F.max("_most").alias("max_concurrent"))
    return (
        spans.groupBy(key).agg(F.count(F.lit(1)).alias("sessions"))
        .join(found, key, "left")
        .select(
            key, "sessions", F.coalesce("overlapping_sessions", F.lit(0)).cast("long").alias("overlapping_sessions"),
            F.coalesce("max_concurrent", F.lit(1)).cast("long").alias("max_concurrent"),
        )
    )


def with_start_instant(df: DataFrame, source: str = "startTime") -> DataFrame:
    return df.withColumn("instant", start_instant(source))
