"""Effects of machines on measured values, told apart from the ability of those who use them.

The model is ``value = ability + machine effect`` with the least sum of squared errors. Once the
abilities are put in terms of the machines, one linear equation per machine is left, which conjugate
gradients solve. A step is two small aggregations over the (ability, machine) counts, so neither
the sessions nor the equations ever meet in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergflow.operators.graph import connected_components
from ergflow.session import checkpoint_root

log = logging.getLogger(__name__)


def _less_mean(cells: DataFrame, total: Column, ability: str, machine: str) -> DataFrame:
    """Per machine, the sum over its sessions of a value less the mean of the value's ability."""
    over = Window.partitionBy(ability)
    mean = F.sum("_total").over(over) / F.sum("n").over(over)
    return (
        cells.withColumn("_total", total)
        .withColumn("_rest", F.col("_total") - F.col("n") * mean)
        .groupBy(machine)
        .agg(F.sum("_rest").alias("rest"))
    )


def machine_effects(
    sessions: DataFrame, ability: str, machine: str, value: str, accuracy: float = 1e-7
) -> DataFrame:
    """``(machine, group_id, sessions, effect)`` for every machine in ``sessions(ability, machine, value)``.

    Machines that share an ability are linked; ``group_id`` is the smallest machine that links lead to.
    Effects of a group have the mean 0 over its sessions, so they compare within the group only.
    The steps end when the equations' error has shrunk to ``accuracy`` times its first size.
    """
    checkpoint_root(sessions.sparkSession)
    cells = sessions.groupBy(ability, machine).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")).checkpoint()
    machines = cells.groupBy(machine).agg(F.sum("n").alias("sessions"))
    # An ability seen on one machine only says nothing about machines.
    everyone = Window.partitionBy(ability)
    shared = (
        cells.withColumn("_first", F.min(machine).over(everyone))
        .withColumn("_last", F.max(machine).over(everyone))
        .withColumn("_all", F.sum("n").over(everyone))
        .where("_first != _last")
        .checkpoint()
    )
    groups = connected_components(shared, machine, "_first")
    weights = shared.groupBy(machine).agg(F.sum(F.col("n") * (1 - F.col("n") / F.col("_all"))).alias("weight"))
    state = (
        _less_mean(shared, F.col("total"), ability, machine).join(weights, machine)
        .select(machine, "weight", F.lit(0.0).alias("effect"), F.col("rest").alias("error"), (F.col("rest") / F.col("weight")).alias("step"))
        .checkpoint()
    )
    start, steps = None, 0
    while True:
        moved = _less_mean(shared.join(state.select(machine, "step"), machine), F.col("n") * F.col("step"), ability, machine)
        state = state.join(moved, machine).checkpoint()
        sums = state.agg(
            F.sum(F.col("error") ** 2 / F.col("weight")).alias("size"), F.sum(F.col("step") * F.col("rest")).alias("slope"),
            F.sum(F.col("error") * F.col("rest") / F.col("weight")).alias("cross"), F.sum(F.col("rest") ** 2 / F.col("weight")).alias("square"),
        ).first()
        start = sums.size if start is None else start
        if not sums.size or sums.size <= accuracy**2 * start or sums.slope <= 0:
            break
        far = sums.size / sums.slope
        turn = max(sums.size - 2 * far * sums.cross + far**2 * sums.square, 0.0) / sums.size
        error = F.col("error") - far * F.col("rest")
        state = state.select(
            machine, "weight", (F.col("effect") + far * F.col("step")).alias("effect"), error.alias("error"),
            (error / F.col("weight") + turn * F.col("step")).alias("step"),
        )
        steps += 1
    log.info("machine effects settled after %d steps", steps)
    found = (
        machines.join(state.select(machine, "effect"), machine, "left")
        .join(groups.toDF(machine, "group_id"), machine, "left")
        .select(machine, F.coalesce("group_id", machine).alias("group_id"), "sessions", F.coalesce("effect", F.lit(0.0)).alias("effect"))
    )
    means = found.groupBy("group_id").agg((F.sum(F.col("sessions") * F.col("effect")) / F.sum("sessions")).alias("_mean"))
    return found.join(means, "group_id").select(machine, "group_id", "sessions", (F.col("effect") - F.col("_mean")).alias("effect"))
