"""Speed ratio, congestion level and vehicle estimate as native Spark
expressions. One rule object feeds both the producer (unrounded ratio) and
the classifier (published, rounded ratio)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import (
    DEFAULT_THRESHOLDS,
    HIGH,
    LOW,
    MEDIUM,
    VEHICLES_BASE,
    VEHICLES_SPAN,
    Thresholds,
)
from roadpulse.functions.rounding import round_half_even


def speed_ratio(current: Column, freeflow: Column) -> Column:
    """Current over free-flow speed; 1.0 when free-flow is zero or below.
    The division sits inside the guard, so it never divides by zero."""
    return F.when(freeflow > F.lit(0.0), current / freeflow).otherwise(F.lit(1.0))


def clamp_unit(x: Column) -> Column:
    """Clamp to [0, 1]. ``least``/``greatest`` skip nulls, so callers must
    reject null speeds beforehand."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))


def congestion_level(
    current: Column, ratio: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """HIGH if speed < 12 or ratio < 0.60; else MEDIUM if speed < 20 or
    ratio < 0.80; else LOW. A null speed leaves the ratio to decide; NaN is
    above every number, as in Spark's ordering."""
    t = thresholds
    return (
        F.when((current < F.lit(t.speed_high_kmh)) | (ratio < F.lit(t.ratio_high)), F.lit(HIGH))
        .when(
            (current < F.lit(t.speed_medium_kmh)) | (ratio < F.lit(t.ratio_medium)),
            F.lit(MEDIUM),
        )
        .otherwise(F.lit(LOW))
    )


def vehicle_estimate(ratio: Column) -> Column:
    """50 + (1 - ratio) * 450 in double arithmetic, in that order, truncated
    toward zero (so 25/30 gives 124, as binary arithmetic does)."""
    return (F.lit(VEHICLES_BASE) + (F.lit(1.0) - ratio) * F.lit(VEHICLES_SPAN)).cast("int")


def published_ratio(ratio: Column) -> Column:
    """Ratio as published: 3 decimals, exact binary value, ties to even."""
    return round_half_even(ratio, 3)


def derive_reading(current: Column, freeflow: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS):
    """The producer's derivation: returns (ratio, level, vehicles) columns.
    The level and the vehicle estimate use the unrounded, clamped ratio."""
    r = clamp_unit(speed_ratio(current, freeflow))
    return published_ratio(r), congestion_level(current, r, thresholds), vehicle_estimate(r)
