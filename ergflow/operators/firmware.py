"""Firmware in force: what a machine last reported, for sessions that lack it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def firmware_in_force(sessions: DataFrame) -> DataFrame:
    """``measurement_id, device_id, date, firmware, known_on`` for every clean session.

    A session keeps the firmware it reports. Otherwise it takes the machine's last one reported on an earlier date or the
    same, the latest arrival deciding within a date; ``known_on`` is that date. Later versions are never carried back. The
    machine's history is first reduced to one row per date, so the calendar bounds the window however busy the machine is.
    """
    rows = sessions.select("measurement_id", "date", "ingest_ts", F.col("device.id").alias("device_id"), F.col("device.firmware").alias("own"))
    reported = F.when(F.col("own").isNotNull(), F.struct("ingest_ts", "measurement_id", "own", "date"))
    history = rows.where("device_id is not null").groupBy("device_id", "date").agg(F.max(reported).alias("last"))
    so_far = Window.partitionBy("device_id").orderBy("date")
    carried = history.select("device_id", "date", F.last("last", ignorenulls=True).over(so_far).alias("carried"))
    return rows.join(carried, ["device_id", "date"], "left").select(
        "measurement_id", "device_id", "date", F.coalesce("own", "carried.own").alias("firmware"),
        F.when(F.col("own").isNotNull(), F.col("date")).otherwise(F.col("carried.date")).alias("known_on"),
    )
