"""Part-file tables, restarts, late data and extreme values. All rows are made up."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import iso_text
from roadpulse.operators.kpis import exact_mean
from roadpulse.plans import topic
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.logs import bad_log_files, load_log_readings, scan_log_folder
from roadpulse.sources.messages import decode_messages
from roadpulse.streaming import jobs

DAY = dt.datetime(2026, 3, 2)


def message(offset, location, at, speed, vehicles=100):
    body = {"location": location, "vehicles": vehicles, "congestion_level": "LOW", "current_speed": speed, "freeflow_speed": 50.0, "ratio": 0.9, "confidence": 1.0, "timestamp": at.isoformat()}
    return 0, offset, DAY + dt.timedelta(days=5, seconds=offset), "traffic", None, bytearray(json.dumps(body).encode())


def table(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["traffic_messages"])


def in_batches(spark, folder, start, batches):
    """Run a job once for each batch, as if it had been stopped in between."""
    source = f"{folder}/in"
    for rows in batches:
        table(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(TABLE_SCHEMAS["traffic_messages"]).parquet(source)
        jobs.run_to_end(start(stream, f"{folder}/out", f"{folder}/checkpoint"))


def test_trend_has_the_ticks_between_two_days(spark, tmp_path):
    late, early = DAY + dt.timedelta(hours=23, minutes=59), DAY + dt.timedelta(days=1, seconds=20)
    in_batches(spark, tmp_path, jobs.start_live_trend, [[message(0, "S", late, 20.0)], [message(1, "S", early, 40.0)]])
    trend = jobs.read_live_trend(spark, f"{tmp_path}/out").orderBy("time").collect()
    assert [r.time for r in trend] == [late + dt.timedelta(seconds=10 * i) for i in range(9)]
    assert [r.avg_speed_kmh for r in trend] == [20.0] * 8 + [40.0]


def test_a_late_reading_takes_back_a_days_only_alert(spark, tmp_path):
    noon = DAY + dt.timedelta(days=1, hours=12)
    first = [message(0, "S", DAY, 40.0), message(1, "S", noon, 5.0)]
    in_batches(spark, tmp_path, jobs.start_level_alerts, [first, [message(2, "S", noon - dt.timedelta(days=1), 5.0)]])
    alerts = jobs.read_level_alerts(spark, f"{tmp_path}/out").collect()
    assert [r.alert_time for r in alerts] == [noon - dt.timedelta(days=1)]


def test_a_batch_reads_only_older_versions(spark, tmp_path):
    for version in (0, 1):
        jobs.write_version(spark.range(version + 1), str(tmp_path), version)
    assert jobs.read_versioned(spark, str(tmp_path), "id long", before=1).count() == 1
    assert jobs.read_versioned(spark, str(tmp_path), "id long").count() == 2


def log_tables(spark, texts):
    files = spark.createDataFrame([(f"legacy/{n}.csv", 9, DAY, None, None) for n in texts], TABLE_SCHEMAS["log_files"])
    lines = [(f"legacy/{n}.csv", i, line) for n, text in texts.items() for i, line in enumerate(text.split("\n"), 1)]
    return files, spark.createDataFrame(lines, TABLE_SCHEMAS["log_lines"])


def test_log_files_with_many_columns_and_long_cells(spark):
    long = "x, " * 10_000
    texts = {"wide": "a,b,c,d,e,f,g,h,location,vehicles\n1,2,3,4,5,6,7,8,Main St,140", "long": f'location,vehicles\n"{long}\\"q\\"",7\n,8', "bad": "1,2,3,4,5,6,7,8,9"}
    files, lines = log_tables(spark, texts)
    assert {(r.location, r.vehicles) for r in load_log_readings(files, lines).collect()} == {("Main St", 140.0), (f'{long}"q"', 7.0), (None, 8.0)}
    assert [r.file_path for r in bad_log_files(files, lines).collect()] == ["legacy/bad.csv"]


def test_extreme_speeds(spark, tmp_path):
    same = [message(i, "Even", DAY + dt.timedelta(seconds=i), 44.4444444) for i in range(40)]
    odd = [message(90 + i, "Odd", DAY + dt.timedelta(seconds=i), v) for i, v in enumerate([1e25, 30.0])]
    table(spark, same + odd).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    assert topic.speed_anomalies(spark, str(tmp_path)).count() == 0
    stats = {r.location: r.avg_speed for r in topic.location_daily_stats(spark, str(tmp_path)).collect()}
    assert stats == {"Even": pytest.approx(44.4444444), "Odd": 5e24}
    values = spark.createDataFrame([(1.0,), (float("inf"),), (float("nan"),), (None,)], "x double")
    assert values.select(exact_mean(F.col("x"))).first()[0] == float("inf")


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = "2026-03-08T02:30:00"  # skipped there by summer time
        row = spark.sql(f"select timestamp_ntz'{text}' a, timestamp_ntz'{text}.0501' b").select(iso_text(F.col("a")), iso_text(F.col("b"))).first()
        assert tuple(row) == (text, f"{text}.050100")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("body, location, speed, reason", [
    ('{"location": "a", "vehicles": 1, "ratio": 1, "current_speed": "-Infinity"}', "a", float("-inf"), None),
    ('{"location": 123, "vehicles": 1, "ratio": 1}', None, None, "no_location"),
    ('{"location": true, "vehicles": 1, "ratio": 1}', None, None, "no_location"),
    ('{"location": "a", "vehicles": 1, "ratio": "+INF"}', "a", None, "no_ratio"),
    ('{"location": "a", "vehicles": 1, "ratio": NaN}', None, None, "not_json"),
    ('{"location": "a", "vehicles": 1, "ratio": 1} more', None, None, "not_json"),
    ('{"location": "a", "vehicles": 1, "ratio": 1}}', None, None, "not_json"),
    ('{"location": "a"}, {"location": "b"}', None, None, "not_json"),
    ('{"location": "a", "vehicles": 1, "ratio": 1}, "x": 2', None, None, "not_json"),
    ('{"location": "a", "vehicles": 1, "ratio": 1}, "value": {"location": "b"}', None, None, "not_json"),
    ('{"location": "a", "vehicles": 1, "ratio": 1}], "values": [{"location": "b", "vehicles": 1, "ratio": 1}', None, None, "not_json"),
    ('{"location": "123", "vehicles": 1, "ratio": 1}', "123", None, None),
    ('{"location": ["a"], "vehicles": 1, "ratio": 1}', None, None, "no_location"),
    ("{}", None, None, "no_location"),
])
def test_strict_decoding(spark, body, location, speed, reason):
    row = decode_messages(table(spark, [(0, 0, DAY, "traffic", None, bytearray(body.encode()))])).first()
    assert (row.location, row.current_speed, row.reason) == (location, speed, reason)


def test_line_breaks_survive_the_reading_log(spark, tmp_path):
    names = ["two\nlines", 'a "quoted", one\\', " x "]
    log = tmp_path / "output"
    start = lambda messages, _, checkpoint: jobs.start_classifier(messages, str(log), checkpoint)
    in_batches(spark, tmp_path, start, [[message(i, name, DAY, 30.0)] for i, name in enumerate(names)])
    (log / "left-over.csv").write_bytes(next(log.glob("part-*.csv")).read_bytes())
    assert sorted(r.location for r in jobs.read_reading_log(spark, str(log)).collect()) == sorted(names)
    found = load_log_readings(*scan_log_folder(spark, str(tmp_path)))
    assert sorted(r.location for r in found.where("file_path like 'output/%'").collect()) == sorted(names)


def test_replays_with_a_lagging_partition(spark, tmp_path):
    def copy(partition, offset, hours, text):
        return partition, offset, DAY + dt.timedelta(hours=hours), "traffic", None, bytearray(text.encode())

    first = [copy(0, 0, 0, "a"), copy(1, 0, 0, "b"), copy(0, 1, 0.5, "a"), copy(0, 2, 5, "c"), copy(0, 3, 9, "a")]
    behind = [copy(1, 1, 0.9, "b"), copy(1, 2, 1.2, "d"), copy(1, 3, 4.5, "c")]
    in_batches(spark, tmp_path, jobs.start_stream_dedup, [first, behind])
    kept = {(r.msg_partition, r.msg_offset) for r in jobs.read_deduplicated(spark, f"{tmp_path}/out").collect()}
    assert kept == {(0, 0), (1, 0), (0, 3), (1, 2), (1, 3)}


def test_speeds_of_faulty_sensors_are_anomalies(spark, tmp_path):
    # Made-up sites with one absurd speed each among usual ones.
    faults = {"A": 1e6, "B": -2.5e9, "C": 1e25, "D": 1.7e308, "E": 1e150}
    rows = [message(100 * k + i, site, DAY + dt.timedelta(seconds=i), fault if i == 7 else 40.0 + i % 3) for k, (site, fault) in enumerate(faults.items()) for i in range(40)]
    table(spark, rows).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    found = topic.speed_anomalies(spark, str(tmp_path)).collect()
    # One far value among n lies sqrt(n - 1) deviations off.
    assert {r.location: (r.current_speed, r.z) for r in found} == {site: (v, pytest.approx(math.copysign(39**0.5, v), rel=1e-4)) for site, v in faults.items()}


def test_trend_counts_speeds_of_any_size(spark, tmp_path):
    # Made-up speeds; the last reading of each site stands at its tick.
    at = lambda seconds: DAY + dt.timedelta(seconds=seconds)
    rows = [message(1, "A", at(0), 2e18), message(2, "B", at(0), 30.2), message(3, "A", at(10), 1e25), message(4, "C", at(20), -3e300), message(5, "A", at(30), 10.0), message(6, "C", at(30), 20.0)]
    table(spark, rows).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    found = [r.avg_speed_kmh for r in topic.message_trend(spark, str(tmp_path)).orderBy("time").collect()]
    assert found == [pytest.approx(1e18), pytest.approx(5e24), pytest.approx(-1e300), 20.1]
    midnight = topic.daily_snapshot_kpis(spark, str(tmp_path)).orderBy("day_end").collect()
    assert [(r.day_end, r.locations) for r in midnight] == [(DAY, 2), (DAY + dt.timedelta(days=1), 3)]
    assert midnight[1].avg_speed == pytest.approx(60.2 / 3)


def test_small_deviations_are_anomalies(spark, tmp_path):
    rows = [message(i, "A", DAY + dt.timedelta(seconds=i), 30.0006 if i == 7 else 30.0001) for i in range(40)]
    table(spark, rows).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    assert [(r.msg_offset, r.z) for r in topic.speed_anomalies(spark, str(tmp_path)).collect()] == [(7, pytest.approx(39**0.5, rel=1e-6))]


def test_derived_values_that_do_not_follow_from_speeds(spark, tmp_path):
    # 30 of 50 km/h: a ratio of 0.6, an estimate of 230 and MEDIUM.
    sent = {0: (0.6, 230, "MEDIUM"), 1: (0.61, 230, "MEDIUM"), 2: (0.6, 229, "MEDIUM"), 3: (0.6, 230, "HIGH"), 4: ("NaN", 230, None)}
    body = lambda ratio, vehicles, level: json.dumps({"location": "A", "vehicles": vehicles, "ratio": ratio, "congestion_level": level, "current_speed": 30, "freeflow_speed": 50})
    table(spark, [(0, i, DAY, "traffic", None, bytearray(body(*v).encode())) for i, v in sent.items()]).write.parquet(f"{tmp_path}/traffic_messages.parquet")
    found = {r.msg_offset: (r.ratio_ok, r.vehicles_ok, r.level_ok) for r in topic.derived_consistency(spark, str(tmp_path)).collect()}
    assert found == {1: (False, True, True), 2: (True, False, True), 3: (True, True, False), 4: (False, True, False)}
