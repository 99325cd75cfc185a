"""Structured Streaming jobs. Each ``start_*`` function takes a streaming
DataFrame and output folders and returns the running ``StreamingQuery``;
the trigger is a parameter (``processingTime`` for live runs,
``availableNow`` for backfills). Tables are exactly-once after a restart:
file sinks through their commit log, ``foreachBatch`` writers by replacing
the output of the batch id they are given. Messages published to Kafka can
repeat when a batch is retried.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.config import HIGH, LOW, MEDIUM, READING_FIELDS, TICK_SECONDS
from roadpulse.functions.rounding import format_fixed
from roadpulse.operators.history import level_alerts
from roadpulse.operators.kpis import network_kpis
from roadpulse.operators.latest import merge_latest, snapshot_with_order
from roadpulse.operators.markers import map_markers
from roadpulse.functions.timefmt import ceil_to_seconds, floor_to_seconds
from roadpulse.operators.trend import DAY_SECONDS, best_so_far, merge_ticks, reduce_to_ticks, series_from_ticks, trend_from_series
from roadpulse.schemas import READING_SCHEMA
from roadpulse.session import reuse
from roadpulse.sources import logs
from roadpulse.sources.messages import (
    MESSAGE_KEY,
    classify_messages,
    invalid_messages,
    topic_order_key,
    with_event_time,
)
from roadpulse.sources.responses import reading_messages, readings_from_triaged, triage
from roadpulse.streaming.sinks import CSV_LOG_OPTIONS, committed_files, kafka_sink_options

SNAPSHOT_COLUMNS = tuple(f for f in READING_FIELDS if f != "location")
LOG_KEY_COLUMNS = MESSAGE_KEY

# The live view refreshes every 10 seconds; pass this as ``trigger`` for
# live runs. Without a trigger a job runs to the end of its input.
LIVE_TRIGGER = {"processingTime": f"{TICK_SECONDS} seconds"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# -- the classifier -----------------------------------------------------------


def start_classifier(
    messages: DataFrame,
    log_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode, validate and reclassify messages and append them to the CSV
    reading log. The eight reading fields come first in payload order; the
    message key follows so a log row can be traced to its message (the log
    loader reads columns by name, so the extra columns are ignored by it).
    Stateless: no shuffle, and the file sink's commit log makes a restart
    resume with no row lost or written twice."""
    out = classify_messages(messages).select(*READING_FIELDS, *LOG_KEY_COLUMNS)
    w = out.writeStream.format("csv").outputMode("append").options(**CSV_LOG_OPTIONS)
    w = w.option("path", log_folder).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def load_reading_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """The readings of a log folder as the dashboard takes them: vehicles is a
    double, NaN and an empty time are null. Only files in the sink's commit log count,
    each once; a missing or empty folder has no readings."""
    files = committed_files(spark, log_folder).limit(1).count()
    rows = read_reading_log(spark, log_folder) if files else spark.createDataFrame([], LOG_SCHEMA).select(*MESSAGE_KEY, *READING_FIELDS)
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double")).alias(c)
    return rows.select(*[number(f) if f in logs.NUMERIC_FIELDS else F.nullif(F.col(f), F.lit("")).alias(f) if f == "timestamp" else F.col(f) for f in rows.columns])


LOG_SCHEMA = T.StructType([*READING_SCHEMA.fields, T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())])


def read_reading_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """The classifier's CSV output read back through its commit log. A line
    break inside a quoted cell is part of it, so a file is read by one task."""
    opts = {**CSV_LOG_OPTIONS, "emptyValue": "", "multiLine": "true"}
    df = spark.read.schema(LOG_SCHEMA).options(**opts).csv(log_folder)
    return df.select(*MESSAGE_KEY, *READING_FIELDS)


def start_quarantine(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every message the classifier drops, with its first failing
    rule and raw value, to a parquet quarantine table."""
    out = invalid_messages(messages)
    w = out.writeStream.format("parquet").outputMode("append")
    w = w.option("path", folder).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def start_day_archive(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Archive classified readings into a table partitioned by event day;
    unparseable times land in the null-day partition."""
    r = with_event_time(classify_messages(messages))
    out = r.select(
        *MESSAGE_KEY, F.to_date("event_time").alias("day"), "event_time", *READING_FIELDS
    )
    w = out.writeStream.format("parquet").outputMode("append").partitionBy("day")
    w = w.option("path", folder).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


# -- live state ---------------------------------------------------------------


def _latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    versions = [v for v in versions if before is None or v < before]
    return os.path.join(folder, f"v={max(versions)}") if versions else None


def read_versioned(spark: SparkSession, folder: str, schema: str | T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete version of a table written by
    :func:`write_version`; an empty relation when there is none. A batch that
    writes version ``before`` reads an older one, so that it can run again."""
    path = _latest_version(spark, folder, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write a full table version. Versions are keyed by micro-batch id, so
    a retried batch rewrites its own version and readers only see
    versions whose write completed."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"v={version}"))


def _snapshot_schema(spark: SparkSession, readings: DataFrame) -> T.StructType:
    probe = snapshot_with_order(
        with_event_time(readings).limit(0), "location", topic_order_key(), SNAPSHOT_COLUMNS
    )
    return probe.schema


def start_live_snapshot(
    messages: DataFrame,
    sites: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one state row per location, merged from each micro-batch into a
    stored snapshot table (per column, the non-null value with the greater
    topic order key, so late readings never overwrite newer ones and
    replays change nothing). After each batch the whole state table, the
    network indicators and the map markers are written, keyed by batch id.
    Live runs refresh with :data:`LIVE_TRIGGER`.
    """
    spark = messages.sparkSession
    readings = classify_messages(messages, keep=("msg_ts",))
    state_dir = os.path.join(folder, "state")
    schema = _snapshot_schema(spark, readings)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        b = snapshot_with_order(with_event_time(batch), "location", topic_order_key(), SNAPSHOT_COLUMNS)
        stored = read_versioned(spark, state_dir, schema, before=batch_id)
        merged = merge_latest(stored, b, "location", SNAPSHOT_COLUMNS)
        write_version(merged, state_dir, batch_id)
        state = read_versioned(spark, state_dir, schema).select("location", *SNAPSHOT_COLUMNS)
        network_kpis(state).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(folder, "kpis", f"batch_id={batch_id}")
        )
        write_version(map_markers(state, sites), os.path.join(folder, "markers"), batch_id)

    w = readings.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    state = read_versioned(spark, os.path.join(folder, "state"), _state_schema_from_disk(spark, folder))
    return state.select("location", *SNAPSHOT_COLUMNS)


def _state_schema_from_disk(spark: SparkSession, folder: str) -> T.StructType:
    path = _latest_version(spark, os.path.join(folder, "state"))
    if path is None:
        return T.StructType([T.StructField("location", T.StringType())] + [
            T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS
        ])
    return spark.read.parquet(path).schema


def read_live_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator row of the newest micro-batch (none while the state
    is empty)."""
    path = os.path.join(folder, "kpis")
    k = spark.read.parquet(path)
    newest = k.select(F.max("batch_id")).scalar()
    return k.filter(F.col("batch_id") == newest).drop("batch_id")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _read_days(spark: SparkSession, path: str, schema: T.StructType, cond) -> DataFrame:
    """Rows of a day-partitioned table whose ``day`` satisfies ``cond``
    (partition pruning keeps the read to those days)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(cond)


def _overwrite_days(df: DataFrame, path: str) -> None:
    """Replace only the day partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def start_live_trend(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    tick_seconds: int = TICK_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the network trend table, keyed by tick, from the reading
    stream. A late reading revises the ticks from its own time onward."""
    readings = classify_messages(messages, keep=("msg_ts",))
    reduced = lambda batch: reduce_to_ticks(with_event_time(batch), topic_order_key(), tick_seconds)
    return _trend_query(readings, reduced, lambda per: per, folder, checkpoint, tick_seconds, trigger)


def start_log_trend(
    files: DataFrame,
    lines: DataFrame,
    folder: str,
    checkpoint: str,
    tick_seconds: int = TICK_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The trend chart of the live view over the reading log: at every
    refresh, the means over the status table of the files present by then.

    ``lines`` is a stream of log lines and ``files`` the file list. A file counts
    from its modification time on, so a late file changes only later points, while
    the time in a reading decides which one is its location's latest."""

    def reduced(batch: DataFrame) -> DataFrame:
        return reduce_to_ticks(_timed_log(files, batch), logs.log_order_key(), tick_seconds, "modified_ts", nameless=True)

    return _trend_query(lines, reduced, best_so_far, folder, checkpoint, tick_seconds, trigger)


def _trend_query(stream: DataFrame, reduced, settled, folder: str, checkpoint: str, tick_seconds: int, trigger: dict | None) -> StreamingQuery:
    """Maintain a trend table from micro-batches that ``reduced`` turns into one row per
    location and tick; ``settled`` is applied to all ticks that are summed up.

    Three day-partitioned tables are kept: the per-location, per-tick
    reduction (``ticks``), each location's last values per day
    (``day_last``) and the trend itself. A micro-batch whose earliest tick
    falls on day D changes the trend from D on only, so each batch:

    1. merges its reduction into the tick partitions it touches;
    2. rewrites ``day_last`` for those days;
    3. takes every location's state before D from ``day_last`` (one row per
       location and earlier day, no tick rows), and
    4. recomputes the trend for days D onward from that base state and the
       tick rows of those days, replacing those trend partitions.

    It begins earlier if the trend ends or has a gap before D: ticks since then are due
    as well, and a batch that was stopped half-way may have left them out. The work per
    batch grows with the days since its earliest reading, not with history. Merges
    are idempotent, so a retried batch leaves the tables unchanged.
    """
    spark = stream.sparkSession
    ticks_dir, last_dir, trend_dir = (os.path.join(folder, name) for name in ("ticks", "day_last", "trend"))
    day = floor_to_seconds(F.col("tick"), DAY_SECONDS)
    values = ("v", "lvl", "s")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        b = reuse(reduced(batch).withColumn("day", day))
        days = [r[0] for r in b.select("day").distinct().collect()]
        if not days:
            return
        touched = F.col("day").isin(days)
        merged = reuse(merge_ticks(_read_days(spark, ticks_dir, b.schema, touched).drop("day"), b.drop("day")).withColumn("day", day))
        _overwrite_days(merged, ticks_dir)
        _overwrite_days(_day_last(merged), last_dir)

        first_day = min(*days, _trend_end(spark, trend_dir) or _read_days(spark, ticks_dir, b.schema, F.lit(True)).agg(F.min("day")).first()[0])
        since = F.lit(first_day).cast("timestamp_ntz")
        earlier = _read_days(spark, last_dir, _day_last(b).schema, F.col("day") < F.lit(first_day))
        base = earlier.groupBy("location").agg(*_greatest(values)).withColumn("tick", F.timestamp_add("SECOND", F.lit(-tick_seconds), since))
        recent = _read_days(spark, ticks_dir, b.schema, F.col("day") >= F.lit(first_day)).drop("day")
        series = series_from_ticks(settled(recent.unionByName(base)), tick_seconds)
        trend = trend_from_series(series.filter((F.col("tick") >= since) & (F.col("locations") > 0)))
        _overwrite_days(trend.withColumn("day", floor_to_seconds(F.col("time"), DAY_SECONDS)), trend_dir)

    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def _trend_end(spark: SparkSession, trend_dir: str):
    """The last day of the trend before its first missing day; None without a trend."""
    days = [r[0] for r in _read_days(spark, trend_dir, "day timestamp_ntz", F.lit(True)).distinct().orderBy("day").collect()]
    for at, following in zip(days, days[1:]):
        if following - at > dt.timedelta(days=1):
            return at
    return days[-1] if days else None


def _greatest(values: tuple[str, ...]) -> list:
    """The non-null value with the greatest order key, and that key, for each column."""
    aggs = []
    for c in values:
        o = F.when(F.col(c).isNotNull(), F.col(f"{c}_ord"))
        aggs += [F.max_by(c, o).alias(c), F.max(o).alias(f"{c}_ord")]
    return aggs


def _day_last(ticks: DataFrame) -> DataFrame:
    """Each location's last non-null values per day, with their order keys."""
    return ticks.groupBy("location", "day").agg(*_greatest(("v", "lvl", "s")))


def read_live_trend(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(folder, "trend")
    schema = "time timestamp_ntz, avg_vehicles double, avg_speed_kmh double, locations long"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select("time", "avg_vehicles", "avg_speed_kmh", "locations")


# -- event-time windows and alerts -------------------------------------------


def start_windowed_levels(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    lateness: str = "48 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Tumbling 5-minute level counts per location by event time. The
    watermark keeps window state for ``lateness`` behind the newest event
    time, then drops it; updated windows are upserted after each batch."""
    spark = messages.sparkSession
    r = with_event_time(classify_messages(messages)).filter(F.col("event_time").isNotNull())
    r = r.withColumn("_et", F.col("event_time").cast("timestamp"))
    lvl = F.col("congestion_level")
    agg = (
        r.withWatermark("_et", lateness)
        .groupBy(F.window("_et", "5 minutes").alias("w"), "location")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(lvl == HIGH).alias("high"),
            F.count_if(lvl == MEDIUM).alias("medium"),
            F.count_if(lvl == LOW).alias("low"),
        )
        .select(
            "location",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "readings",
            "high",
            "medium",
            "low",
        )
    )
    table = os.path.join(folder, "windows")
    schema = agg.schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_versioned(spark, table, schema, before=batch_id)
        kept = stored.join(batch.select("location", "window_start"), ["location", "window_start"], "left_anti")
        write_version(kept.unionByName(batch), table, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def start_level_alerts(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alerts for readings that enter HIGH, kept in a day-partitioned table.

    Replays have the event time of their original, so they are removed when
    a day is read, and the stream itself keeps no state. Readings are stored by event day, with each location's
    last level per day beside them. A batch whose earliest reading falls on
    day D can only change alerts from D on, so it recomputes the alerts of
    the locations it touches for days D onward, seeded with each location's
    last level before D, and replaces those day partitions. A late reading
    that changes a sequence therefore revises its alerts, and the work per
    batch is bounded by the days since its earliest reading.
    """
    spark = messages.sparkSession
    store = os.path.join(folder, "readings")
    last_dir = os.path.join(folder, "day_last")
    alerts_dir = os.path.join(folder, "alerts")
    timed = with_event_time(classify_messages(messages, keep=("msg_ts", "msg_value"))).filter(F.col("event_time").isNotNull())
    timed = timed.withColumns({"day": F.to_date("event_time"), "message": F.sha2("msg_value", 256)}).drop("msg_value")
    reading_schema = timed.schema
    last_schema = "location string, level string, ord struct<t:timestamp_ntz,ts:timestamp_ntz,p:int,o:bigint>, day date"
    alert_schema = T.StructType(
        [
            T.StructField("location", T.StringType()),
            T.StructField("alert_time", T.TimestampNTZType()),
            T.StructField("current_speed", T.DoubleType()),
            T.StructField("ratio", T.DoubleType()),
            T.StructField("day", T.DateType()),
        ]
    )

    def first_deliveries(stored: DataFrame) -> DataFrame:
        first = F.min_by(F.struct("*"), F.struct("msg_ts", "msg_partition", "msg_offset"))
        return stored.groupBy("day", "message").agg(first.alias("first")).select("first.*")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = reuse(batch)
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            return
        first_day = min(days)
        new.write.mode("overwrite").partitionBy("day").parquet(os.path.join(store, f"batch_id={batch_id}"))
        stored = first_deliveries(_read_days(spark, store, reading_schema, F.col("day").isin(days)))
        day_last = stored.groupBy("location", "day").agg(
            F.max_by("congestion_level", topic_order_key()).alias("level"), F.max(topic_order_key()).alias("ord")
        )
        _overwrite_days(day_last, last_dir)

        touched = new.select("location").distinct()
        since = F.col("day") >= F.lit(first_day)
        recent = first_deliveries(_read_days(spark, store, reading_schema, since).join(touched, "location", "left_semi"))
        before = _read_days(spark, last_dir, last_schema, F.col("day") < F.lit(first_day)).join(
            touched, "location", "left_semi"
        )
        start = F.lit(first_day).cast("timestamp_ntz")
        seed_time = F.timestamp_add("MICROSECOND", F.lit(-1), start)
        seeds = before.groupBy("location").agg(F.max_by("level", "ord").alias("congestion_level")).select(
            F.col("location"),
            F.lit(None).cast("int").alias("msg_partition"),
            F.lit(None).cast("long").alias("msg_offset"),
            seed_time.alias("msg_ts"),
            seed_time.alias("event_time"),
            "congestion_level",
            F.lit(None).cast("double").alias("current_speed"),
            F.lit(None).cast("double").alias("ratio"),
        )
        cols = ["location", "msg_partition", "msg_offset", "msg_ts", "event_time", "congestion_level", "current_speed", "ratio"]
        fresh = level_alerts(recent.select(*cols).unionByName(seeds), topic_order_key())
        fresh = fresh.filter(F.col("alert_time") >= start).withColumn("day", F.to_date("alert_time"))
        old = _read_days(spark, alerts_dir, alert_schema, since).filter(F.col("location").isNotNull())
        kept = old.join(touched, "location", "left_anti")
        # An empty row for each day replaces the alerts of a day that has none left.
        empty = old.select("day").distinct().select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in alert_schema if f.name != "day"], "day")
        _overwrite_days(reuse(kept.unionByName(fresh).unionByName(empty)), alerts_dir)

    w = timed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_level_alerts(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(folder, "alerts")
    schema = "location string, alert_time timestamp_ntz, current_speed double, ratio double"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).filter(F.col("location").isNotNull()).select("location", "alert_time", "current_speed", "ratio")


# -- replays ------------------------------------------------------------------

def start_stream_dedup(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Drop messages that repeat an earlier one's bytes within an hour of
    arrival time. Read the result with :func:`read_deduplicated`.

    Every message leaves a digest in ``seen``, by hour of arrival. A batch is compared
    with the digests from an hour before its first message to an hour after its last,
    so a topic partition may lag or show up late. A message that was kept and turns
    out to repeat one that came in later is withdrawn."""
    spark = messages.sparkSession
    hour = F.expr("INTERVAL 1 HOUR")
    columns = ["msg_partition", "msg_offset", "msg_ts", "digest", "kept", "hour"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = reuse(batch.select("msg_partition", "msg_offset", "msg_ts", "msg_value", F.sha2("msg_value", 256).alias("digest"), floor_to_seconds(F.col("msg_ts"), 3600).alias("hour")))
        first, last = new.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        an_hour = dt.timedelta(hours=1)
        near = F.col("hour").between(F.lit(first - an_hour), F.lit(last + an_hour)) & (F.col("batch_id") < batch_id)
        known = _read_days(spark, os.path.join(folder, "seen"), SEEN_SCHEMA, near)
        every = known.select(*columns, F.lit(False).alias("new")).unionByName(new.select(*columns[:4], F.lit(True).alias("kept"), "hour", F.lit(True).alias("new")))
        earlier = F.lag("msg_ts").over(Window.partitionBy("digest").orderBy("msg_ts", "msg_partition", "msg_offset"))
        judged = reuse(every.withColumn("repeats", F.coalesce(F.col("msg_ts") <= earlier + hour, F.lit(False))))

        def write(rows: DataFrame, name: str, *by: str) -> None:
            rows.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(folder, name, f"batch_id={batch_id}"))

        kept = judged.filter("new and not repeats").select("msg_partition", "msg_offset")
        write(new.join(kept, ["msg_partition", "msg_offset"], "left_semi").select("msg_partition", "msg_offset", "msg_ts", "msg_value"), "kept")
        write(judged.filter("not new and kept and repeats").select("msg_partition", "msg_offset"), "withdrawn")
        write(judged.filter("new").withColumn("kept", ~F.col("repeats")).select(*columns), "seen", "hour")

    w = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


SEEN_SCHEMA = "msg_partition int, msg_offset long, msg_ts timestamp_ntz, digest string, kept boolean, batch_id long, hour timestamp_ntz"


def read_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that :func:`start_stream_dedup` kept and didn't withdraw."""
    key = "msg_partition int, msg_offset long"
    if not _exists(spark, os.path.join(folder, "kept")):
        return spark.createDataFrame([], f"{key}, msg_ts timestamp_ntz, msg_value binary")
    kept = spark.read.schema(f"{key}, msg_ts timestamp_ntz, msg_value binary").parquet(os.path.join(folder, "kept")).drop("batch_id")
    withdrawn = spark.read.schema(key).parquet(os.path.join(folder, "withdrawn")).drop("batch_id")
    return kept.join(withdrawn, ["msg_partition", "msg_offset"], "left_anti")


# -- the producer -------------------------------------------------------------


def start_response_ingest(
    responses: DataFrame,
    folder: str,
    checkpoint: str,
    bootstrap_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Triage landed responses row by row. Readings are published as topic
    messages (Kafka when ``bootstrap_servers`` is given, else a parquet
    topic folder) and rejects go to a reject table, both keyed by batch
    id."""
    readings_dir = os.path.join(folder, "readings")
    rejects_dir = os.path.join(folder, "rejects")
    topic_dir = os.path.join(folder, "topic")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        t = triage(batch).persist()
        r = readings_from_triaged(t)
        r.write.mode("overwrite").parquet(os.path.join(readings_dir, f"batch_id={batch_id}"))
        t.filter(F.col("reason").isNotNull()).select("location", "sweep_ts", "status", "reason").write.mode(
            "overwrite"
        ).parquet(os.path.join(rejects_dir, f"batch_id={batch_id}"))
        msgs = reading_messages(r)
        if bootstrap_servers:
            msgs.select(F.col("msg_value").alias("value")).write.format("kafka").options(
                **kafka_sink_options(bootstrap_servers)
            ).save()
        else:
            msgs.write.mode("overwrite").parquet(os.path.join(topic_dir, f"batch_id={batch_id}"))
        t.unpersist()

    w = responses.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


# -- the dashboard's live view over the log folders -------------------------


def start_log_snapshot(
    files: DataFrame,
    lines: DataFrame,
    sites: DataFrame,
    folder: str,
    checkpoint: str,
    tick_seconds: int = TICK_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the status table current as log files arrive. ``lines`` is a
    stream of log lines (each file's lines arrive together once it is
    complete) and ``files`` the file list with commit state. Each batch
    loads only its own files, merges them into the stored snapshot by the
    log order key, and rewrites the status table, indicators, markers and
    the next trend point. Live runs refresh with :data:`LIVE_TRIGGER`."""
    return _log_snapshot_query(lines, files, sites, folder, checkpoint, trigger)


def _log_snapshot_query(
    lines: DataFrame,
    files: DataFrame | None,
    sites: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None,
) -> StreamingQuery:
    """``files`` given: a static file list with commit state. ``files`` None:
    each line carries its file's size and time, and every file in the
    stream counts as committed (the file source reads the sink's commit
    log)."""
    spark = lines.sparkSession
    cols = [f for f in READING_FIELDS if f != "location"]
    state_dir = os.path.join(folder, "state")

    def file_list(batch: DataFrame) -> DataFrame:
        if files is not None:
            return files
        return batch.groupBy("file_path").agg(
            F.first("size_bytes").alias("size_bytes"), F.first("modified_ts").alias("modified_ts")
        ).select(
            "file_path",
            "size_bytes",
            "modified_ts",
            F.lit(None).cast("long").alias("batch_id"),
            F.when(F.col("file_path").startswith("output/"), F.lit(True)).alias("committed"),
        )

    probe_lines = lines.limit(0)
    probe = snapshot_with_order(
        _timed_log(file_list(probe_lines), probe_lines.select("file_path", "line_no", "line")),
        "location",
        logs.log_order_key(),
        cols,
    )
    schema = probe.schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = reuse(_timed_log(file_list(batch), batch.select("file_path", "line_no", "line")))
        b = snapshot_with_order(rows, "location", logs.log_order_key(), cols)
        merged = merge_latest(read_versioned(spark, state_dir, schema, before=batch_id), b, "location", cols)
        write_version(merged, state_dir, batch_id)
        state = read_versioned(spark, state_dir, schema)
        status = state.select(
            "location",
            *cols[:5],
            F.coalesce(format_fixed(F.col("ratio"), 2), F.lit("")).alias("ratio_label"),
            *cols[5:],
        )
        write_version(status, os.path.join(folder, "status"), batch_id)
        k = network_kpis(status)
        k = k.withColumn("batch_id", F.lit(batch_id))
        k.write.mode("overwrite").parquet(os.path.join(folder, "kpis", f"batch_id={batch_id}"))
        write_version(map_markers(status, sites), os.path.join(folder, "markers"), batch_id)
        newest = rows.agg(F.max("modified_ts")).first()[0]
        if newest is None:
            return
        point = k.select(
            ceil_to_seconds(F.lit(newest), TICK_SECONDS).alias("time"),
            F.bround(F.col("avg_vehicles"), 1).alias("avg_vehicles"),
            F.bround(F.col("avg_speed"), 1).alias("avg_speed_kmh"),
            F.col("locations"),
        )
        point.write.mode("overwrite").parquet(os.path.join(folder, "trend_points", f"batch_id={batch_id}"))

    w = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def start_log_folder_snapshot(
    files: DataFrame,
    sites: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The live status view over real log folders: ``files`` is a stream of
    whole files (see :func:`roadpulse.streaming.sources.log_folder_stream`).
    Each batch splits its files into numbered lines inside the tasks and is
    merged into the stored snapshot as in :func:`start_log_snapshot`; every
    file is read once and history is never reread."""
    lines = files.filter(F.col("value") != F.lit("")).select(
        "file_path", F.posexplode(logs.split_records(F.col("value"))).alias("pos", "line"), "size_bytes", "modified_ts"
    ).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        "size_bytes",
        "modified_ts",
    )
    return _log_snapshot_query(lines, None, sites, folder, checkpoint, trigger)


def read_log_view(spark: SparkSession, folder: str) -> DataFrame:
    """The newest status table written by a live log view, by location."""
    path = _latest_version(spark, os.path.join(folder, "status"))
    if path is None:
        return spark.createDataFrame(
            [],
            "location string, vehicles double, congestion_level string, current_speed double, "
            "freeflow_speed double, ratio double, ratio_label string, confidence double, timestamp string",
        )
    return spark.read.parquet(path).orderBy("location")


def _timed_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    from roadpulse.functions.timefmt import parse_iso_local

    r = logs.load_log_readings(files, lines, keep_file_time=True)
    return r.withColumn("event_time", parse_iso_local(F.col("timestamp")))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


__all__ = [
    "start_classifier",
    "start_quarantine",
    "start_day_archive",
    "start_live_snapshot",
    "start_live_trend",
    "start_log_trend",
    "load_reading_log",
    "start_windowed_levels",
    "start_level_alerts",
    "start_stream_dedup",
    "start_response_ingest",
    "start_log_snapshot",
    "start_log_folder_snapshot",
    "read_log_view",
    "read_reading_log",
    "read_versioned",
    "read_live_snapshot",
    "read_live_kpis",
    "read_live_trend",
    "read_level_alerts",
    "read_deduplicated",
    "run_to_end",
]
