"""Network state over time: at every tick, aggregates over each location's
latest state as of that tick.

The naive plan joins every location to every tick (an as-of join). Here
each location contributes only where its state changes: readings are
reduced to one row per location and tick, speeds are forward-filled, each
row's change against the location's previous tick is summed per tick, and
running sums over the ticks give the state totals. Idle ticks come from a
spine generated per day. The work grows with readings plus ticks, never
with locations times ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import HIGH, LOW, MEDIUM, TREND_POINTS
from roadpulse.functions.timefmt import ceil_to_seconds, floor_to_seconds
from roadpulse.functions.rounding import round_half_even
from roadpulse.operators.kpis import EXACT
from roadpulse.session import reuse
from roadpulse.operators.sequence import fill_and_previous, running_totals

DAY_SECONDS = 86_400
SUM_DECIMAL = "decimal(38,12)"
# Values from 1e18 on are summed apart, by bands of nine powers of ten: one
# decimal holds no sum of 2.5 and 1e25.
LARGE, BAND_DIGITS, BAND_DECIMAL = 1e18, 9, "decimal(38,16)"


def tick_spine(ticks: DataFrame, tick_seconds: int) -> DataFrame:
    """Every tick between the least and greatest ``tick`` of ``ticks``,
    generated one day per row so that the days spread over tasks."""
    bounds = ticks.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(
            F.sequence(
                floor_to_seconds(F.col("lo"), DAY_SECONDS),
                floor_to_seconds(F.col("hi"), DAY_SECONDS),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("day"),
        "lo",
        "hi",
    ).repartition("day")
    last_in_day = F.timestamp_add("SECOND", F.lit(DAY_SECONDS - tick_seconds), F.col("day"))
    step = F.expr(f"INTERVAL {tick_seconds} SECONDS")
    return days.select(
        F.explode(
            F.sequence(F.greatest(F.col("day"), F.col("lo")), F.least(last_in_day, F.col("hi")), step)
        ).alias("tick"),
        F.col("day"),
    )


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


_TICK_VALUES = ("v", "lvl", "s")
_SUMS = {"vehicles": "v", "speed": "s"}


def _finite(name: str) -> Column:
    x = F.col(name).cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def _band(x: Column) -> Column:
    """The band of a large value's leading digit; null for other values."""
    exponent = F.substring_index(x.cast("string"), "E", -1).try_cast("int")
    return F.when(F.abs(x) >= LARGE, F.floor(exponent / BAND_DIGITS).cast("int"))


def _part(x: Column, band: int) -> Column:
    """What ``x`` adds to the sum of a band, exactly, in units of the band; 0 for values of other bands."""
    text = x.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int") - band * BAND_DIGITS
    digits = F.substring_index(text, "E", 1).try_cast("decimal(18,16)") * F.pow(F.lit(10), exponent).try_cast("decimal(9,0)")
    return F.when(_band(x) == band, digits).otherwise(0).cast(BAND_DECIMAL)


def reduce_to_ticks(
    readings: DataFrame,
    order: Column,
    tick_seconds: int,
    time_col: str = "event_time",
    key: str = "location",
    nameless: bool = False,
) -> DataFrame:
    """One row per location and tick: the last vehicles, level and speed
    in ``order`` among the location's readings of that tick, each with the
    order key it came from (``<c>_ord``). A reading at time ``e`` belongs to
    the first tick at or after ``e``. NaN and infinite values count as
    missing. ``nameless``: ticks at which only rows without a location came
    get a row without values. A partial aggregation, so hot locations are
    reduced before the shuffle."""
    named = F.col(key).isNotNull()
    r = readings.filter(F.col(time_col).isNotNull() & (named | F.lit(nameless))).select(
        key,
        ceil_to_seconds(F.col(time_col), tick_seconds).alias("tick"),
        order.alias("_ord"),
        F.when(named, _finite("vehicles")).alias("v"),
        F.when(named, F.col("congestion_level")).alias("lvl"),
        F.when(named, _finite("current_speed")).alias("s"),
    )
    aggs = []
    for c in _TICK_VALUES:
        o = F.when(F.col(c).isNotNull(), F.col("_ord"))
        aggs += [F.max_by(c, o).alias(c), F.max(o).alias(f"{c}_ord")]
    return r.groupBy(key, "tick").agg(*aggs)


def merge_ticks(stored: DataFrame, batch: DataFrame, key: str = "location") -> DataFrame:
    """Merge two per-tick reductions; associative and idempotent, so a
    stream can fold micro-batches into a stored table in any split."""
    both = stored.unionByName(batch)
    aggs = []
    for c in _TICK_VALUES:
        o = F.when(F.col(c).isNotNull(), F.col(f"{c}_ord"))
        aggs += [F.max_by(c, o).alias(c), F.max(o).alias(f"{c}_ord")]
    return both.groupBy(key, "tick").agg(*aggs)


def best_so_far(per: DataFrame, key: str = "location") -> DataFrame:
    """Replace the values of each tick by the greatest in order up to it.

    Where ticks follow the arrival of readings and their order the time in them, a
    late reading must not replace a newer one. There is one row per location and tick,
    so the window grows with the time span and not with the readings."""
    so_far = Window.partitionBy(key).orderBy("tick")
    best = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}_ord").alias("o"), F.col(c).alias("value")))).over(so_far)
    return per.select(key, "tick", *[best(c)["value"].alias(c) for c in _TICK_VALUES])


def series_from_ticks(per: DataFrame, tick_seconds: int, key: str = "location") -> DataFrame:
    """Per tick (``tick``): ``locations``, ``high``, ``medium``, ``low``,
    and what :func:`state_mean` needs: for vehicles and speed the sum, the
    number of values, and what values from 1e18 on add to the mean. All are
    over the state as of the tick, from a per-tick reduction."""
    per = reuse(per.select(key, "tick", *_TICK_VALUES).withColumn("day", floor_to_seconds(F.col("tick"), DAY_SECONDS)))
    # A double spans 308 powers of ten, so there are few bands; mostly none.
    found = per.agg(*[F.sort_array(F.collect_set(_band(F.col(c)))).alias(name) for name, c in _SUMS.items()]).first()
    bands = [(name, c, band) for name, c in _SUMS.items() for band in found[name]]
    per = fill_and_previous(per, key, "tick", "day", list(_TICK_VALUES))

    def now(c: str) -> Column:
        return F.col(f"{c}_ff")

    def before(c: str) -> Column:
        return F.col(f"{c}_prev")

    def exact(x: Column) -> Column:
        return F.when(F.abs(x) < LARGE, x.try_cast(EXACT)).otherwise(0).cast(SUM_DECIMAL)

    sums = {f"sum_{name}": (exact(now(c)) - exact(before(c))).cast(SUM_DECIMAL) for name, c in _SUMS.items()}
    sums |= {f"n_{name}": _flag(now(c).isNotNull()) - _flag(before(c).isNotNull()) for name, c in _SUMS.items()}
    sums |= {f"sum_{name}_{band}": (_part(now(c), band) - _part(before(c), band)).cast(BAND_DECIMAL) for name, c, band in bands}
    levels = {name: _flag(now("lvl") == lvl) - _flag(before("lvl") == lvl) for name, lvl in (("high", HIGH), ("medium", MEDIUM), ("low", LOW))}
    changes = {"locations": _flag(~F.col("has_prev") & F.col(key).isNotNull())} | levels | sums
    deltas = per.select("tick", "day", *[c.alias(name) for name, c in changes.items()])
    per_tick = deltas.groupBy("tick", "day").agg(*[F.sum(c).alias(c) for c in changes])
    spine = tick_spine(per_tick, tick_seconds)
    filled = spine.join(per_tick.drop("day"), "tick", "left").select(
        "tick",
        "day",
        *[F.coalesce(F.col(c), F.lit(0).cast(per_tick.schema[c].dataType)).alias(c) for c in changes],
    )
    totals = running_totals(filled, "tick", "day", list(changes))

    def far(name: str) -> Column:
        share = F.lit(0.0)
        for _, _, band in (b for b in bands if b[0] == name):
            share += F.col(f"sum_{name}_{band}").cast("double") / F.col(f"n_{name}") * 10.0 ** (band * BAND_DIGITS)
        return F.when(F.col(f"n_{name}") > 0, share).otherwise(0.0).alias(f"far_{name}")

    return totals.select("tick", "locations", "high", "medium", "low", *[f"{kind}_{name}" for name in _SUMS for kind in ("sum", "n")], *[far(name) for name in _SUMS])


def state_series(
    readings: DataFrame,
    order: Column,
    tick_seconds: int,
    time_col: str = "event_time",
    key: str = "location",
) -> DataFrame:
    """State totals at every tick from the earliest to the latest reading;
    speeds and estimates are summed as decimals so the totals are exact."""
    return series_from_ticks(reduce_to_ticks(readings, order, tick_seconds, time_col, key), tick_seconds, key)


def trend_from_series(s: DataFrame) -> DataFrame:
    return s.select(
        F.col("tick").alias("time"),
        state_mean("vehicles", 1).alias("avg_vehicles"),
        state_mean("speed", 1).alias("avg_speed_kmh"),
        F.col("locations").cast("long").alias("locations"),
    )


def state_mean(name: str, digits: int | None = None) -> Column:
    """The mean of a state series' ``vehicles`` or ``speed``, rounded half to
    even if ``digits`` is given; null where no location has a value. It is
    computed in decimals, and in doubles only where large values take part."""
    total, count, far = F.col(f"sum_{name}"), F.col(f"n_{name}"), F.col(f"far_{name}")
    exact = total.cast(SUM_DECIMAL) / count.cast("decimal(20,0)")
    near = (exact if digits is None else F.bround(exact, digits)).cast("double")
    large = far + exact.cast("double")
    return F.when(count > 0, F.when(far == 0, near).otherwise(large if digits is None else round_half_even(large, digits)))


def network_trend(readings: DataFrame, order: Column, tick_seconds: int = 10) -> DataFrame:
    """``time, avg_vehicles, avg_speed_kmh, locations`` at every tick from
    the first at or after the earliest reading to the first at or after the
    latest; both means rounded to 1 decimal, ties to even."""
    return trend_from_series(state_series(readings, order, tick_seconds))


def level_mix(readings: DataFrame, order: Column, tick_seconds: int = 3600) -> DataFrame:
    """Locations at each level at every tick, idle ticks included."""
    s = state_series(readings, order, tick_seconds)
    return s.select(
        F.col("tick").alias("time"),
        *[F.col(c).cast("long").alias(c) for c in ("high", "medium", "low", "locations")],
    )


def trend_tail(trend: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """The newest ``points`` rows, oldest first (a top-k, not a sort of the
    whole trend)."""
    newest = trend.orderBy(F.col("time").desc()).limit(points)
    return newest.orderBy("time")
