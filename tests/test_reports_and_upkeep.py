"""Log rewrites, published reports, replayed forecasts, incidents, own free-flow speeds and
field inventory against plain Python. Rows that tests build are made up."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from roadpulse.config import Thresholds
from roadpulse.plans import log_upkeep, logs, reports, topic
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.messages import message_fields
from tests import brute
from tests.test_merged_tables import distance

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def first_readings(folder):
    """Readings of first deliveries with their parsed time (``at``)."""
    first = {}
    for m in sorted(load(folder, "traffic_messages"), key=lambda m: (m["msg_ts"], m["msg_partition"], m["msg_offset"])):
        first.setdefault(m["msg_value"], m)
    return [r | {"at": brute.parse_time(r["timestamp"])} for r in brute.classify(first.values())[0]]


def texts(rows):
    return sorted(str(tuple(r)) for r in rows)


# -- the stored log -----------------------------------------------------------


def test_reclassified_levels(spark):
    rows = [(5.0, 0.9, "LOW", "HIGH"), (10.0, 0.5, "HIGH", "MEDIUM"), (15.0, 0.75, None, "LOW"), (None, 0.49, "LOW", "HIGH"), (None, 0.8, "HIGH", "LOW"), (3.0, None, "LOW", "LOW"), (3.0, None, None, None)]
    found = log_upkeep.reclassified(spark.createDataFrame([r[:3] for r in rows], "current_speed double, ratio double, congestion_level string"), log_upkeep.CHANGED_THRESHOLDS)
    assert [(r.old_level, r.congestion_level) for r in found.collect()] == [r[2:] for r in rows]


def test_reclassify_log(spark, table_dir, tmp_path):
    folder = str(tmp_path / "log")
    log_upkeep.import_log(spark, table_dir, folder)
    before = log_upkeep.stored_log(spark, folder).collect()
    want, _ = brute.log_readings(load(table_dir, "log_files"), load(table_dir, "log_lines"))
    assert len(before) == len(want)
    changed = log_upkeep.reclassify_log(spark, folder, log_upkeep.CHANGED_THRESHOLDS)
    assert texts(changed.select("file_path", "line_no", "old_level").collect()) == texts((r.file_path, r.line_no, r.congestion_level) for r in before)
    again = log_upkeep.reclassify_log(spark, folder, log_upkeep.CHANGED_THRESHOLDS)
    assert again.where("not old_level <=> congestion_level").count() == 0 and again.count() == len(want)
    strict = log_upkeep.reclassify_log(spark, folder, Thresholds(0, 0, 0, 0))
    assert strict.where("ratio is not null and ratio >= 0 and coalesce(current_speed, 0) >= 0 and congestion_level <> 'LOW'").count() == 0


def test_unfinished_rewrite_is_not_used(spark, sf0001, tmp_path):
    folder = str(tmp_path / "log")
    log_upkeep.import_log(spark, sf0001, folder)
    rows = log_upkeep.stored_log(spark, folder).count()
    log_upkeep.stored_log(spark, folder).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/v=1")
    assert rows > 1 and log_upkeep.stored_log(spark, folder).count() == rows
    log_upkeep.shrink_log(spark, folder, dt.datetime(1, 1, 1))
    assert log_upkeep.stored_log(spark, folder).count() <= rows


def test_log_retention(spark, table_dir, tmp_path):
    folder, keep_from = str(tmp_path / "log"), dt.datetime(2026, 3, 23)
    log_upkeep.import_log(spark, table_dir, folder)
    state = lambda: texts(logs.status_of(log_upkeep.with_time(log_upkeep.stored_log(spark, folder))).collect())
    before = state()
    rows, _ = brute.log_readings(load(table_dir, "log_files"), load(table_dir, "log_lines"))
    recent = lambda r: (brute.parse_time(r["timestamp"]) or dt.datetime.min) >= keep_from
    last = {}
    for r in sorted((r for r in rows if not recent(r) and r["location"] is not None), key=brute.log_order):
        last |= {(r["location"], c): (r["file_path"], r["line_no"]) for c in brute.FIELDS[1:] if r[c] is not None}
    want = {(r["file_path"], r["line_no"], "recent") for r in rows if recent(r)} | {(*place, "state") for place in last.values()}
    kept = log_upkeep.shrink_log(spark, folder, keep_from).collect()
    assert {(r.file_path, r.line_no, r.reason) for r in kept} == want
    assert state() == before
    assert texts(log_upkeep.shrink_log(spark, folder, keep_from).collect()) == texts(kept)


# -- reports and forecasts ------------------------------------------------------


def test_daily_report_versions(spark, table_dir):
    by_day = defaultdict(list)
    for r in first_readings(table_dir):
        if r["at"] is not None:
            by_day[r["at"].date()].append(r)
    want = {}
    for day, rows in by_day.items():
        midnight, version, had = dt.datetime.combine(day, dt.time()) + DAY, 0, 0
        while had < len(rows):
            here = [r for r in rows if r["msg_ts"] < midnight]
            if len(here) > had:
                version += 1
                mean = brute.exact_mean([r["current_speed"] for r in here])
                want[day, version] = (midnight, len(here), len(here) - had, len({r["location"] for r in here}), sum(r["congestion_level"] == "HIGH" for r in here) / len(here), mean and float(mean))
                had = len(here)
            midnight += DAY
    got = {(r.day, r.version): tuple(r)[2:] for r in reports.daily_report_versions(spark, table_dir).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:4] == row[:4] and got[key][4:] == pytest.approx(row[4:]), key


def test_reports_are_published_once(spark, sf0001, tmp_path):
    readings = topic.first_timed_readings(spark, sf0001)
    some = reports.publish_reports(readings, str(tmp_path), dt.datetime(2026, 3, 12)).collect()
    for _ in range(2):
        whole = reports.publish_reports(readings, str(tmp_path)).collect()
        assert len(whole) == len({(r.day, r.version) for r in whole}) == reports.report_versions(readings).count()
        assert 0 < len(some) < len(whole) and set(some) < set(whole)


# -- incidents -------------------------------------------------------------------


def joined(episodes, reach):
    """Incidents by comparing all pairs."""
    group = list(range(len(episodes)))
    for i, a in enumerate(episodes):
        for j, b in enumerate(episodes[:i]):
            if group[i] != group[j] and a[1] <= b[2] and b[1] <= a[2] and (a[3:5] == b[3:5] or distance(a[3:5], b[3:5]) <= reach):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = []
    for g in set(group):
        own = [e for e, k in zip(episodes, group, strict=True) if k == g]
        began, origin = min((e[1], e[0]) for e in own)
        peak = max(len({e[0] for e in own if e[1] <= t <= e[2]}) for t in {e[1] for e in own})
        speeds = [e[5] for e in own if e[5] is not None]
        found.append((origin, began, max(e[2] for e in own), len(own), len({e[0] for e in own}), peak, min(speeds, default=None)))
    return sorted(map(str, found))


def test_congestion_incidents(spark, sf0001):
    places = {s["location"]: (s["lat"], s["lon"]) for s in load(sf0001, "sites") if s["lat"] is not None and s["lon"] is not None}
    episodes = [(e.location, e.start_time, e.end_time, *places[e.location], e.min_speed) for e in topic.congestion_episodes(spark, sf0001).collect() if e.location in places]
    assert texts(topic.congestion_incidents(spark, sf0001).collect()) == joined(episodes, 1.0)


# -- own free-flow speeds -----------------------------------------------------------


def test_freeflow_calibration(spark, table_dir):
    speeds, want = defaultdict(list), {}
    for r in first_readings(table_dir):
        if r["current_speed"] is not None and math.isfinite(r["current_speed"]):
            speeds[r["location"]].append(r["current_speed"])
            want[r["msg_partition"], r["msg_offset"]] = r
    own = {k: sorted(v)[-(-len(v) * 85 // 100) - 1] for k, v in speeds.items()}
    got = topic.freeflow_calibration(spark, table_dir).collect()
    assert len(got) == len(want)
    for r in got:
        sent = want[r.msg_partition, r.msg_offset]
        assert (r.location, r.current_speed, r.old_level, r.timestamp) == tuple(sent[c] for c in ("location", "current_speed", "congestion_level", "timestamp"))
        assert r.own_freeflow == own[r.location] and r.congestion_level == brute.level(r.current_speed, r.ratio)


# -- fields of messages ---------------------------------------------------------------


class Pairs(list):
    """An object's fields as they were sent."""


def kind(value):
    names = {Pairs: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null"}
    return names[type(value)]


def fields_of(messages):
    found = defaultdict(list)
    for m in messages:
        decoded = brute.decode(m["msg_value"])
        if decoded is not None:
            sent = json.loads(bytes(m["msg_value"]), object_pairs_hook=Pairs)
            for field, k in {(n, kind(v)) for n, v in sent} | {(f, "absent") for f in set(brute.FIELDS) - {n for n, _ in sent}}:
                lost = k not in ("null", "absent") and field in brute.FIELDS and field != "congestion_level" and decoded[field] is None
                found[field, k].append((m["msg_ts"], lost))
    return {k: (len(v), sum(x for _, x in v), min(v)[0], max(v)[0]) for k, v in found.items()}


def test_message_fields(spark, table_dir):
    got = {(r.field, r.kind): tuple(r)[2:] for r in topic.message_fields(spark, table_dir).collect()}
    assert got == fields_of(load(table_dir, "traffic_messages"))


def test_fields_of_odd_messages(spark):
    bodies = [
        r'{"location":"12","vehicles":"7","ratio":1e2,"extra":{"location":1,"x":"}"},"timestamp":5}',
        r'{"location":"a \" , : \\","ratio":"x","s":[1,"b"],"vehicles":1.0,"confidence":true}',
        r'{"a":1,"a":"1","a":2,"":null," a":false,"current_speed":-3,"freeflow_speed":12345678901234567890123}',
        r'{}', r'[1]', r'{"a":', "",
    ]
    at = dt.datetime(2026, 3, 2)
    rows = [dict(msg_partition=0, msg_offset=i, msg_ts=at + i * HOUR, topic="traffic", msg_key=None, msg_value=b.encode()) for i, b in enumerate(bodies)]
    schema = TABLE_SCHEMAS["traffic_messages"]
    frame = spark.createDataFrame([tuple(bytearray(r[n]) if n == "msg_value" else r[n] for n in schema.names) for r in rows], schema)
    assert {(r.field, r.kind): tuple(r)[2:] for r in message_fields(frame).collect()} == fields_of(rows)
