"""Jobs over the CSV reading-log folders: the dashboard's views as batch
jobs (status table, indicators, markers, trend) and log maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import READING_FIELDS, TICK_SECONDS, TREND_POINTS
from roadpulse.functions.rounding import format_fixed
from roadpulse.functions.timefmt import parse_iso_local
from roadpulse.operators.kpis import network_kpis as kpis_op
from roadpulse.operators.latest import latest_values
from roadpulse.operators.markers import map_markers as markers_op
from roadpulse.operators.markers import unmapped_locations as unmapped_op
from roadpulse.operators.trend import network_trend as trend_op
from roadpulse.operators.trend import trend_tail as tail_op
from roadpulse.sources import logs
from roadpulse.sources.tables import read_table

STATUS_COLUMNS = (
    "location",
    "vehicles",
    "congestion_level",
    "current_speed",
    "freeflow_speed",
    "ratio",
    "ratio_label",
    "confidence",
    "timestamp",
)


def log_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "log_files"), read_table(spark, data_dir, "log_lines")


def log_folder_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.load_log_readings(*log_tables(spark, data_dir))


def log_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.bad_log_files(*log_tables(spark, data_dir))


def log_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_file_manifest(*log_tables(spark, data_dir))


def timed_log_readings(files: DataFrame, lines: DataFrame) -> DataFrame:
    r = logs.load_log_readings(files, lines, keep_file_time=True)
    return r.withColumn("event_time", parse_iso_local(F.col("timestamp")))


def status_of(log_readings: DataFrame) -> DataFrame:
    """Latest known state per location under the log order key, sorted by
    name, with the ratio's display label (empty text when null)."""
    cols = [f for f in READING_FIELDS if f != "location"]
    snap = latest_values(log_readings, "location", logs.log_order_key(), cols)
    label = F.coalesce(format_fixed(F.col("ratio"), 2), F.lit(""))
    return snap.select(*[label.alias(c) if c == "ratio_label" else F.col(c) for c in STATUS_COLUMNS]).orderBy(
        "location"
    )


def status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_of(timed_log_readings(*log_tables(spark, data_dir)))


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis_op(status_table(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return markers_op(status_table(spark, data_dir), read_table(spark, data_dir, "sites"))


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmapped_op(status_table(spark, data_dir), read_table(spark, data_dir, "sites"))


def network_trend(spark: SparkSession, data_dir: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    r = timed_log_readings(*log_tables(spark, data_dir)).filter(F.col("event_time").isNotNull())
    return trend_op(r, logs.log_order_key(), tick_seconds)


def trend_tail(spark: SparkSession, data_dir: str, points: int = TREND_POINTS) -> DataFrame:
    return tail_op(network_trend(spark, data_dir), points)


def wire_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, valid readings on the topic against rows loaded from
    the log; both sides are reduced to one row per location before the
    full outer join."""
    from roadpulse.plans.topic import readings

    topic = (
        readings(spark, data_dir, keep=("msg_value",))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("on_topic"), F.count_distinct("msg_value").alias("distinct_on_topic"))
    )
    log = (
        log_folder_readings(spark, data_dir)
        .filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("in_log"))
    )
    j = topic.join(log, "location", "full_outer")
    z = F.lit(0).cast("long")
    on_topic, in_log = F.coalesce(F.col("on_topic"), z), F.coalesce(F.col("in_log"), z)
    return j.select(
        "location",
        on_topic.alias("on_topic"),
        F.coalesce(F.col("distinct_on_topic"), z).alias("distinct_on_topic"),
        in_log.alias("in_log"),
        (in_log - on_topic).alias("difference"),
    )
