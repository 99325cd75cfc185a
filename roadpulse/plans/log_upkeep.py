"""Rewriting the stored reading log: new congestion levels after a change of thresholds,
and removal of old readings that no view needs.

A stored log is a table of readings with the file and line that each came from. Every
rewrite is a new version beside the old ones. Readers get the newest version whose
write is complete, so the old log stays in use until then, and a rewrite that stopped
half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import READING_FIELDS, Thresholds
from roadpulse.functions.congestion import congestion_level
from roadpulse.functions.timefmt import parse_iso_local
from roadpulse.plans.logs import log_tables
from roadpulse.session import new_run_folder
from roadpulse.sources.logs import load_log_readings, log_order_key
from roadpulse.streaming.commits import complete_versions
from roadpulse.streaming.jobs import read_versioned, write_version

STORED_LOG = (
    "file_path string, line_no int, modified_ts timestamp_ntz, location string, vehicles double, congestion_level string, "
    "current_speed double, freeflow_speed double, ratio double, confidence double, timestamp string"
)
_PLACE = ("file_path", "line_no")
CHANGED_THRESHOLDS = Thresholds(ratio_high=0.50, ratio_medium=0.75, speed_high_kmh=10.0, speed_medium_kmh=15.0)


def stored_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log as it stands: its newest complete version."""
    return read_versioned(spark, folder, STORED_LOG)


def replace_log(readings: DataFrame, folder: str) -> int:
    """Write ``readings`` as the log's next version; it is in use once it is complete."""
    version = max(complete_versions(readings.sparkSession, folder), default=-1) + 1
    write_version(readings, folder, version)
    return version


def import_log(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the readings of the log folders as the log's first version."""
    readings = load_log_readings(*log_tables(spark, data_dir), keep_file_time=True)
    replace_log(readings.select("file_path", "line_no", "modified_ts", *READING_FIELDS), folder)


def with_time(readings: DataFrame) -> DataFrame:
    """Stored readings with their parsed time, as the views take them."""
    return readings.withColumn("event_time", parse_iso_local(F.col("timestamp")))


def reclassified(readings: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Readings with the level that ``thresholds`` give, and the one before as ``old_level``.
    A reading without a ratio can't be judged and keeps its level."""
    level = F.when(F.col("ratio").isNull(), F.col("congestion_level")).otherwise(congestion_level(F.col("current_speed"), F.col("ratio"), thresholds))
    return readings.withColumn("old_level", F.col("congestion_level")).withColumn("congestion_level", level)


def reclassify_log(spark: SparkSession, folder: str, thresholds: Thresholds) -> DataFrame:
    """Write the stored log anew with the levels of other thresholds. Returns its
    readings with their former level; a rerun changes none."""
    readings = reclassified(stored_log(spark, folder), thresholds)
    replace_log(readings.drop("old_level"), folder)
    return readings


def log_reclassify(spark: SparkSession, data_dir: str, thresholds: Thresholds = CHANGED_THRESHOLDS) -> DataFrame:
    folder = new_run_folder(spark, "log_reclassify")
    import_log(spark, data_dir, folder)
    return reclassify_log(spark, folder, thresholds).select(*_PLACE, "old_level", *READING_FIELDS)


def needed_readings(readings: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Readings at or after ``keep_from`` (``reason`` is ``recent``) and the older ones that
    give a location's latest state before then one of its values (``state``).

    The state is one row per location, reduced in the tasks that read the log, so a busy
    location costs no more than others."""
    timed = with_time(readings)
    recent = F.coalesce(F.col("event_time") >= F.lit(keep_from).cast("timestamp_ntz"), F.lit(False))
    latest = [F.max(F.when(F.col(c).isNotNull(), log_order_key())) for c in READING_FIELDS if c != "location"]
    sources = timed.filter(~recent & F.col("location").isNotNull()).groupBy("location").agg(F.array_distinct(F.array(*latest)).alias("found"))
    sources = sources.select(F.explode("found").alias("k")).filter(F.col("k").isNotNull())
    places = sources.select(F.col("k.f").alias("file_path"), F.col("k.l").alias("line_no"))
    older = timed.filter(~recent).join(places, list(_PLACE), "left_semi")
    return timed.filter(recent).withColumn("reason", F.lit("recent")).unionByName(older.withColumn("reason", F.lit("state"))).drop("event_time")


def shrink_log(spark: SparkSession, folder: str, keep_from: dt.datetime) -> DataFrame:
    """Write the stored log anew without the readings that no view from ``keep_from`` on
    needs. Returns the kept ones with the reason; a rerun keeps them all."""
    kept = needed_readings(stored_log(spark, folder), keep_from)
    replace_log(kept.drop("reason"), folder)
    return kept


def log_retention(spark: SparkSession, data_dir: str, keep_from: dt.datetime = dt.datetime(2026, 3, 23)) -> DataFrame:
    folder = new_run_folder(spark, "log_retention")
    import_log(spark, data_dir, folder)
    return shrink_log(spark, folder, keep_from).select(*_PLACE, "reason", *READING_FIELDS)
