"""Network indicators over a snapshot (one row per location, so each
location counts once however many readings it has)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.config import HIGH, LOW, MEDIUM
from roadpulse.functions.rounding import format_fixed

# Speeds and estimates are summed as decimals so that means do not depend
# on row order or partitioning; the cast keeps a double's shortest decimal
# form.
EXACT = "decimal(30,12)"
TOO_LARGE = 1e17


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values, summed exactly; null when there are
    none. NaN is not a number here and is left out. A group with a value too
    large for the exact sum gets the mean of its doubles."""
    v = F.when(~F.isnan(c), c)
    return F.when(F.count_if(F.abs(v) >= TOO_LARGE) > 0, F.avg(v.cast("double"))).otherwise(F.avg(v.try_cast(EXACT)).cast("double"))


def speed_label(avg_speed: Column) -> Column:
    """``27.8 km/h``: 1 decimal, exact binary value, ties to even."""
    return F.when(avg_speed.isNotNull(), F.concat(format_fixed(avg_speed, 1), F.lit(" km/h")))


def level_counts() -> list[Column]:
    lvl = F.col("congestion_level")
    return [
        F.count_if(lvl == F.lit(HIGH)).alias("high"),
        F.count_if(lvl == F.lit(MEDIUM)).alias("medium"),
        F.count_if(lvl == F.lit(LOW)).alias("low"),
    ]


def network_kpis(snapshot: DataFrame) -> DataFrame:
    """One row: locations per level (other labels counted nowhere), all
    locations, mean speed with its label, mean vehicle estimate. No row
    when the snapshot is empty. A single global aggregate: each task
    pre-aggregates, and only one partial row per task is exchanged."""
    agg = snapshot.agg(
        *level_counts(),
        F.count(F.lit(1)).alias("locations"),
        exact_mean(F.col("current_speed")).alias("avg_speed"),
        exact_mean(F.col("vehicles")).alias("avg_vehicles"),
    )
    return agg.filter(F.col("locations") > 0).select(
        "high",
        "medium",
        "low",
        "locations",
        "avg_speed",
        speed_label(F.col("avg_speed")).alias("avg_speed_label"),
        "avg_vehicles",
    )
