"""The daily network report as it was published, with every correction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.config import HIGH
from roadpulse.operators.kpis import EXACT, TOO_LARGE
from roadpulse.plans.topic import first_timed_readings
from roadpulse.session import new_run_folder
from roadpulse.streaming.commits import BatchTables

REPORT_SCHEMA = (
    "day date, version int, published_at timestamp_ntz, readings long, added long, locations long, high_share double, avg_speed double"
)


def report_versions(readings: DataFrame) -> DataFrame:
    """Every version of each day's report.

    A day is reported at the first midnight after it, and again at each midnight before
    which more of its readings (``event_time``, arrival ``msg_ts``) came in. Readings are
    first added up by day and midnight; a version is the running total of these few rows.
    A location counts from the first version that has it.
    """
    midnight = F.date_add(F.greatest(F.to_date("event_time"), F.to_date("msg_ts")), 1).cast("timestamp_ntz")
    speed = F.when(~F.isnan("current_speed"), F.col("current_speed"))
    per_location = readings.groupBy(F.to_date("event_time").alias("day"), "location", midnight.alias("published_at")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("congestion_level") == HIGH).alias("high"),
        F.count(speed).alias("speeds"),
        F.sum(speed.try_cast(EXACT)).alias("exact"),
        F.sum(speed).alias("rough"),
        F.count_if(F.abs(speed) >= TOO_LARGE).alias("large"),
    )
    first = F.min("published_at").over(Window.partitionBy("day", "location"))
    sums = ("readings", "high", "speeds", "exact", "rough", "large", "locations")
    added = per_location.withColumn("locations", (F.col("published_at") == first).cast("long"))
    added = added.groupBy("day", "published_at").agg(*[F.sum(c).alias(c) for c in sums])
    by_day = Window.partitionBy("day").orderBy("published_at")
    total = added.select("day", "published_at", F.row_number().over(by_day).alias("version"), F.col("readings").alias("added"), *[F.sum(c).over(by_day).alias(c) for c in sums])
    mean = F.when(F.col("speeds") > 0, F.when(F.col("large") > 0, F.col("rough")).otherwise(F.col("exact").cast("double")) / F.col("speeds"))
    return total.select("day", "version", "published_at", "readings", "added", "locations", (F.col("high") / F.col("readings")).alias("high_share"), mean.alias("avg_speed"))


def publish_reports(readings: DataFrame, folder: str, until: dt.datetime | None = None) -> DataFrame:
    """Add the versions due by ``until`` (default: all) to the table in ``folder`` and
    return the table. Published versions stay as they are, and none is added twice."""
    tables = BatchTables(readings.sparkSession, folder)
    newest = tables.newest()
    run = 0 if newest is None else newest + 1
    due = report_versions(readings)
    if until is not None:
        due = due.filter(F.col("published_at") <= F.lit(until).cast("timestamp_ntz"))
    tables.append("reports", due.join(tables.rows("reports", REPORT_SCHEMA), ["day", "version"], "left_anti"), run)
    tables.commit(run)
    return tables.rows("reports", REPORT_SCHEMA)


def daily_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_reports(first_timed_readings(spark, data_dir), new_run_folder(spark, "daily_reports"))
