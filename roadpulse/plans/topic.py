"""Jobs over the reading topic (``traffic_messages``).

Each job takes ``(spark, data_dir)``, reads the tables it needs and returns
a DataFrame; nothing is collected. The reading relation is always the
classifier's output, so every report sees exactly the readings the log
would store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import HIGH, READING_FIELDS, TICK_SECONDS
from roadpulse.functions.congestion import congestion_level, derive_reading
from roadpulse.functions.timefmt import seconds_between
from roadpulse.operators import history
from roadpulse.operators.areas import areas
from roadpulse.operators.dedup import dedup_messages as dedup_op
from roadpulse.operators.dedup import first_deliveries
from roadpulse.operators.incidents import incidents
from roadpulse.operators.latest import latest_values
from roadpulse.operators.ranks import nearest_rank
from roadpulse.operators.trend import level_mix, network_trend, state_mean, state_series
from roadpulse.sources.messages import (
    MESSAGE_KEY,
    classify_messages,
    decode_messages,
    topic_order_key,
    with_event_time,
)
from roadpulse.sources.messages import invalid_messages as invalid_op
from roadpulse.sources.messages import message_fields as fields_op
from roadpulse.session import reuse
from roadpulse.sources.tables import read_table

SNAPSHOT_COLUMNS = tuple(f for f in READING_FIELDS if f != "location")
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, 8, 0, 0)
DEFAULT_T2 = dt.datetime(2026, 3, 16, 18, 0, 0)
DEFAULT_CUTOFF = dt.datetime(2026, 3, 16, 0, 0, 0)


# -- inputs ---------------------------------------------------------------


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_messages")


def readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("msg_ts",)) -> DataFrame:
    """Classified readings, replays included, with the arrival time."""
    return classify_messages(messages(spark, data_dir), keep=keep)


def timed_readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("msg_ts",)) -> DataFrame:
    """Classified readings whose payload time parses (``event_time``)."""
    r = with_event_time(readings(spark, data_dir, keep))
    return r.filter(F.col("event_time").isNotNull())


def first_timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified first deliveries (replays removed) with a parseable time."""
    r = with_event_time(classify_messages(first_deliveries(messages(spark, data_dir)), keep=("msg_ts",)))
    return r.filter(F.col("event_time").isNotNull())


def snapshot_of(readings_df: DataFrame) -> DataFrame:
    """Latest state per location under the topic order key."""
    r = readings_df if "event_time" in readings_df.columns else with_event_time(readings_df)
    return latest_values(r, "location", topic_order_key(), SNAPSHOT_COLUMNS).select(*READING_FIELDS)


# -- classifier outputs ---------------------------------------------------


def stream_classify_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier over the whole topic as one batch."""
    return classify_messages(messages(spark, data_dir))


def invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_op(messages(spark, data_dir))


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields_op(messages(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_op(messages(spark, data_dir)).drop("msg_value")


def level_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose recomputed level differs from the sent one (a null
    sent level counts as different). The decoded ``congestion_level`` is
    the level the sender put on the wire."""
    valid = decode_messages(messages(spark, data_dir)).filter(F.col("reason").isNull())
    stored = congestion_level(F.col("current_speed"), F.col("ratio"))
    out = valid.select(
        *MESSAGE_KEY,
        "location",
        F.col("congestion_level").alias("sent_level"),
        stored.alias("stored_level"),
        "current_speed",
        "ratio",
    )
    return out.filter(~F.col("sent_level").eqNullSafe(F.col("stored_level")))


def derived_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose sent ratio, vehicles or level do not follow from their
    own speeds by the producer's rule."""
    valid = decode_messages(messages(spark, data_dir)).filter(
        F.col("reason").isNull() & F.col("current_speed").isNotNull() & F.col("freeflow_speed").isNotNull()
    )
    ratio, level, vehicles = derive_reading(F.col("current_speed"), F.col("freeflow_speed"))
    checked = valid.select(
        *MESSAGE_KEY,
        "location",
        F.coalesce(~F.isnan("ratio") & (F.col("ratio") == ratio), F.lit(False)).alias("ratio_ok"),
        F.coalesce(F.col("vehicles") == vehicles, F.lit(False)).alias("vehicles_ok"),
        F.coalesce(F.col("congestion_level") == level, F.lit(False)).alias("level_ok"),
    )
    return checked.filter(~(F.col("ratio_ok") & F.col("vehicles_ok") & F.col("level_ok")))


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: float = 300.0) -> DataFrame:
    r = timed_readings(spark, data_dir)
    delay = seconds_between(F.col("event_time"), F.col("msg_ts"))
    return r.select(*MESSAGE_KEY, "location", "event_time", "msg_ts", delay.alias("delay_seconds")).filter(
        F.col("delay_seconds") > F.lit(threshold_seconds)
    )


def delivery_delay_daily(spark: SparkSession, data_dir: str, late_seconds: float = 300.0) -> DataFrame:
    r = reuse(
        timed_readings(spark, data_dir).select(
            F.to_date("event_time").alias("day"),
            seconds_between(F.col("event_time"), F.col("msg_ts")).alias("delay"),
        )
    )
    counts = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_if(F.col("delay") > F.lit(late_seconds)) / F.count(F.lit(1))).alias("late_share"),
    )
    q = nearest_rank(r, ["day"], "delay", {"p50_delay": (1, 2), "p95_delay": (19, 20)})
    return counts.join(q, "day", "left").select("day", "readings", "p50_delay", "p95_delay", "late_share")


# -- snapshots --------------------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_of(readings(spark, data_dir))


def snapshot_as_of_df(readings_df: DataFrame, as_of: dt.datetime) -> DataFrame:
    r = with_event_time(readings_df)
    r = r.filter(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    return snapshot_of(r)


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return snapshot_as_of_df(readings(spark, data_dir), as_of)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    t1: dt.datetime = DEFAULT_AS_OF,
    t2: dt.datetime = DEFAULT_T2,
) -> DataFrame:
    r = readings(spark, data_dir)
    a = snapshot_as_of_df(r, t1).select(
        "location", F.col("congestion_level").alias("level_t1"), F.col("current_speed").alias("speed_t1")
    )
    b = snapshot_as_of_df(r, t2).select(
        "location", F.col("congestion_level").alias("level_t2"), F.col("current_speed").alias("speed_t2")
    )
    j = a.join(b, "location", "full_outer")
    return j.filter(~F.col("level_t1").eqNullSafe(F.col("level_t2"))).select(
        "location", "level_t1", "level_t2", "speed_t1", "speed_t2"
    )


def stale_locations(spark: SparkSession, data_dir: str, max_age_seconds: int = 3600) -> DataFrame:
    r = timed_readings(spark, data_dir)
    last = r.groupBy("location").agg(F.max("event_time").alias("last_seen"))
    newest = r.select(F.max("event_time")).scalar()
    age_us = F.timestamp_diff("MICROSECOND", F.col("last_seen"), newest)
    return last.select(
        "location", "last_seen", F.floor(age_us / F.lit(1_000_000)).cast("long").alias("age_seconds")
    ).filter(age_us > F.lit(max_age_seconds * 1_000_000))


def known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with finite coordinates."""
    known = (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))
    return read_table(spark, data_dir, "sites").filter(known).select("location", "lat", "lon")


def congestion_areas(spark: SparkSession, data_dir: str, reach_km: float = 3.0) -> DataFrame:
    """Heavily congested locations, grouped where they lie close together:
    one large jam is one area. ``area`` is its smallest location name."""
    congested = latest_snapshot(spark, data_dir).filter(F.col("congestion_level") == HIGH).select("location")
    found = reuse(areas(congested.join(known_places(spark, data_dir), "location"), reach_km))
    sizes = found.groupBy("area").agg(F.count(F.lit(1)).alias("area_size"))
    return found.join(sizes, "area").select("location", "area", "area_size", "lat", "lon")


# -- trends over time -------------------------------------------------------


def message_trend(spark: SparkSession, data_dir: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    return network_trend(timed_readings(spark, data_dir), topic_order_key(), tick_seconds)


def hourly_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_mix(timed_readings(spark, data_dir), topic_order_key(), 3600)


def daily_snapshot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs over the state at each midnight, from the first midnight at or
    after the earliest reading to the first at or after the latest."""
    return state_series(timed_readings(spark, data_dir), topic_order_key(), 86_400).select(
        F.col("tick").alias("day_end"),
        *[F.col(c).cast("long").alias(c) for c in ("high", "medium", "low", "locations")],
        state_mean("speed").alias("avg_speed"),
        state_mean("vehicles").alias("avg_vehicles"),
    )


# -- histories --------------------------------------------------------------


def location_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.location_daily_stats(first_timed_readings(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.hour_of_day_profile(first_timed_readings(spark, data_dir))


def daily_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = first_timed_readings(spark, data_dir)
    lvl = F.col("congestion_level")
    per_day = r.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("location").alias("locations"),
        history.share(lvl == "HIGH").alias("high_share"),
        history.share(lvl == "MEDIUM").alias("medium_share"),
        history.share(lvl == "LOW").alias("low_share"),
        history.mean_of(F.col("current_speed")).alias("avg_speed"),
    )
    inv = decode_messages(messages(spark, data_dir), keep=("msg_ts",)).filter(F.col("reason").isNotNull())
    inv_daily = inv.groupBy(F.to_date("msg_ts").alias("day")).agg(F.count(F.lit(1)).alias("invalid"))
    return per_day.join(inv_daily, "day", "left").select(
        "day",
        "readings",
        "locations",
        "high_share",
        "medium_share",
        "low_share",
        "avg_speed",
        F.coalesce(F.col("invalid"), F.lit(0)).cast("long").alias("invalid"),
    )


def daily_top_congested(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per day, the ``top`` locations by HIGH readings. The ranking window
    runs per day over one row per location and day."""
    r = first_timed_readings(spark, data_dir)
    per = r.groupBy(F.to_date("event_time").alias("day"), "location").agg(
        F.count_if(F.col("congestion_level") == HIGH).alias("high_readings"),
        F.count(F.lit(1)).alias("readings"),
    )
    per = per.filter(F.col("high_readings") > 0)
    w = Window.partitionBy("day").orderBy(
        F.col("high_readings").desc(),
        (F.col("high_readings") / F.col("readings")).desc(),
        F.col("location").asc(),
    )
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("day", "rank", "location", "high_readings", "readings")


def worst_locations_top10(spark: SparkSession, data_dir: str, top: int = 10, min_readings: int = 20) -> DataFrame:
    """The ``top`` locations by HIGH share among those with at least
    ``min_readings`` readings: a top-k over per-location counts."""
    r = classify_messages(first_deliveries(messages(spark, data_dir)))
    per = r.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        history.share(F.col("congestion_level") == HIGH).alias("high_share"),
    )
    best = (
        per.filter(F.col("readings") >= min_readings)
        .orderBy(F.col("high_share").desc(), F.col("readings").desc(), F.col("location").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("high_share").desc(), F.col("readings").desc(), F.col("location").asc())
    return best.select(F.row_number().over(w).alias("rank"), "location", "readings", "high_share")


def ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.ratio_histogram(readings(spark, data_dir, keep=()))


def freeflow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir, keep=())
    ff = F.col("freeflow_speed")
    per = r.groupBy("location").agg(
        F.count_distinct(ff).alias("distinct_values"),
        F.min(ff).alias("min_freeflow"),
        F.max(ff).alias("max_freeflow"),
        F.count_if(ff <= 0).alias("zero_readings"),
    )
    return per.filter((F.col("distinct_values") > 1) | (F.col("zero_readings") > 0))


def freeflow_calibration(spark: SparkSession, data_dir: str, share_percent: int = 85) -> DataFrame:
    """Every reading judged by the speed that ``share_percent`` of its location's readings
    don't exceed, in place of the free-flow speed that the provider sent."""
    return history.calibrated(classify_messages(first_deliveries(messages(spark, data_dir))), share_percent)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.congestion_episodes(first_timed_readings(spark, data_dir), topic_order_key())


def congestion_incidents(spark: SparkSession, data_dir: str, reach_km: float = 1.0) -> DataFrame:
    """Congestion episodes of nearby locations, joined into incidents where they overlap in time."""
    return incidents(congestion_episodes(spark, data_dir).join(known_places(spark, data_dir), "location"), reach_km)


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.level_transitions(first_timed_readings(spark, data_dir), topic_order_key())


def level_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.level_time_share(first_timed_readings(spark, data_dir), topic_order_key())


def speed_anomalies(spark: SparkSession, data_dir: str, min_group: int = 30, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from
    their location's mean at that hour of day. Every finite speed counts.
    Moments are taken around a running mean, and of scaled speeds where
    squares don't fit doubles."""
    speed = F.col("current_speed")
    r = first_timed_readings(spark, data_dir).filter(F.abs(speed) < F.lit(float("inf")))
    r = reuse(r.select(*MESSAGE_KEY, "location", "event_time", "current_speed", F.hour("event_time").alias("_hour")))
    small = F.lit(2.0**-600)
    stats = r.groupBy("location", "_hour").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min(speed) < F.max(speed)).alias("_varies"),
        F.when(F.max(F.abs(speed)) < F.lit(1e140), F.struct(F.lit(1.0).alias("scale"), F.avg(speed).alias("mean"), F.stddev_pop(speed).alias("sd")))
        .otherwise(F.struct(small.alias("scale"), F.avg(speed * small).alias("mean"), F.stddev_pop(speed * small).alias("sd")))
        .alias("_m"),
    ).filter((F.col("_n") >= min_group) & F.col("_varies") & (F.col("_m.sd") > 0))
    j = r.join(stats, ["location", "_hour"], "inner")
    z = (speed * F.col("_m.scale") - F.col("_m.mean")) / F.col("_m.sd")
    return j.select(*MESSAGE_KEY, "location", "event_time", "current_speed", z.alias("z")).filter(
        F.abs(F.col("z")) > F.lit(z_limit)
    )


# -- approximate summaries ---------------------------------------------------


def approx_distinct_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate per day (relative standard error 1%), one
    pass with mergeable partial sketches."""
    r = timed_readings(spark, data_dir, keep=())
    return r.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("location", 0.01).cast("double").alias("locations_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str, report_share: float = 0.0075) -> DataFrame:
    """Locations above ``report_share`` of all readings. Counts are
    partial-aggregated per task, so a hot key costs one row per task in the
    exchange; the total is a scalar subquery over the per-location counts."""
    r = readings(spark, data_dir, keep=())
    counts = r.groupBy("location").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.select(F.sum("_c")).scalar()
    return counts.select("location", (F.col("_c") / total).alias("share_estimate")).filter(
        F.col("share_estimate") > F.lit(report_share)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-location median and 90th percentile of speed from mergeable
    quantile sketches (rank error at most n / ``accuracy``)."""
    r = readings(spark, data_dir, keep=()).filter(
        F.col("current_speed").isNotNull() & ~F.isnan("current_speed")
    )
    q = F.percentile_approx("current_speed", [0.5, 0.9], accuracy)
    return r.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# -- against the site list --------------------------------------------------


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r = with_event_time(readings(spark, data_dir, keep=("msg_value",)))
    per = r.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("msg_value").alias("distinct_messages"),
        F.max("event_time").alias("last_seen"),
    )
    sites = read_table(spark, data_dir, "sites").select("location")
    j = sites.join(per, "location", "left")
    return j.select(
        "location",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.col("distinct_messages"), F.lit(0)).cast("long").alias("distinct_messages"),
        "last_seen",
    )


def normalized_name(c):
    """Name compared loosely: Unicode white space trimmed at both ends,
    lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def location_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    per = readings(spark, data_dir, keep=()).groupBy("location").agg(F.count(F.lit(1)).alias("readings"))
    sites = read_table(spark, data_dir, "sites").select(F.col("location").alias("site_location"))
    unknown = per.join(sites, per["location"] == sites["site_location"], "left_anti")
    keyed_sites = sites.withColumn("_k", normalized_name(F.col("site_location")))
    j = unknown.withColumn("_k", normalized_name(F.col("location"))).join(keyed_sites, "_k", "inner")
    return j.select("location", "site_location", "readings")
