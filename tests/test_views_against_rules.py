"""Dashboard views and tick series against plain-Python versions."""

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute
from roadpulse.plans import logs, topic


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.fixture(scope="module")
def status(table_dir):
    files = pq.read_table(f"{table_dir}/log_files.parquet").to_pylist()
    lines = pq.read_table(f"{table_dir}/log_lines.parquet").to_pylist()
    rows, _ = brute.log_readings(files, lines)
    cols = [c for c in brute.FIELDS if c != "location"]
    return rows, brute.latest(rows, "location", brute.log_order, cols)


def test_network_kpis(spark, table_dir, status):
    _, snap = status
    k = logs.network_kpis(spark, table_dir).collect()
    assert len(k) == 1
    k = k[0]
    levels = Counter(v["congestion_level"] for v in snap.values())
    assert (k["high"], k["medium"], k["low"], k["locations"]) == (levels["HIGH"], levels["MEDIUM"], levels["LOW"], len(snap))
    sm = brute.exact_mean([v["current_speed"] for v in snap.values()])
    assert _close(k["avg_speed"], float(sm))
    assert k["avg_speed_label"] == f"{brute.round_fraction(sm, 1):.1f} km/h"
    assert _close(k["avg_vehicles"], float(brute.exact_mean([v["vehicles"] for v in snap.values()])))


def test_markers_and_unmapped(spark, table_dir, status):
    _, snap = status
    sites = {r["location"]: r for r in pq.read_table(f"{table_dir}/sites.parquet").to_pylist()}
    colors = {"HIGH": [220, 50, 50], "MEDIUM": [255, 165, 0], "LOW": [40, 180, 80]}
    radii = {"HIGH": 550, "MEDIUM": 400, "LOW": 280}
    want, unmapped = {}, {}
    for loc, v in snap.items():
        s = sites.get(loc)
        if s is None or s["lat"] is None or s["lon"] is None:
            unmapped[loc] = ("no_site" if s is None else "no_coordinates", v["congestion_level"], v["vehicles"])
            continue
        lvl = v["congestion_level"]
        want[loc] = (s["lat"], s["lon"], [s["lon"], s["lat"]], colors.get(lvl, [128, 128, 128]), lvl,
                     int(v["vehicles"]), v["current_speed"], radii.get(lvl, 400))
    got = {r["location"]: (r["lat"], r["lon"], list(r["position"]), list(r["color"]), r["level"], r["vehicles"],
                           r["current_speed"], r["radius"]) for r in logs.map_markers(spark, table_dir).collect()}
    assert got == want
    got_u = {r["location"]: (r["reason"], r["congestion_level"], r["vehicles"])
             for r in logs.unmapped_locations(spark, table_dir).collect()}
    assert got_u == unmapped


def test_wire_log_reconcile(spark, table_dir, status):
    rows, _ = status
    msgs = pq.read_table(f"{table_dir}/traffic_messages.parquet").to_pylist()
    good, _ = brute.classify(msgs)
    on, dist, inlog = Counter(), {}, Counter()
    for r in good:
        on[r["location"]] += 1
        dist.setdefault(r["location"], set()).add(r["msg_value"])
    for r in rows:
        if r["location"] is not None:
            inlog[r["location"]] += 1
    want = {loc: (on[loc], len(dist.get(loc, ())), inlog[loc], inlog[loc] - on[loc]) for loc in set(on) | set(inlog)}
    got = {r["location"]: (r["on_topic"], r["distinct_on_topic"], r["in_log"], r["difference"])
           for r in logs.wire_log_reconcile(spark, table_dir).collect()}
    assert got == want


@pytest.fixture(scope="module")
def readings(sf001):
    good, _ = brute.classify(pq.read_table(f"{sf001}/traffic_messages.parquet").to_pylist())
    return good


def test_hourly_level_mix(spark, sf001, readings):
    want = brute.state_ticks(readings, brute.topic_order, lambda r: brute.parse_time(r["timestamp"]), 3600)
    got = [tuple(r) for r in topic.hourly_level_mix(spark, sf001).orderBy("time").collect()]
    assert got == [w[:5] for w in want]


def test_daily_snapshot_kpis(spark, sf001, readings):
    want = brute.state_ticks(readings, brute.topic_order, lambda r: brute.parse_time(r["timestamp"]), 86400)
    got = topic.daily_snapshot_kpis(spark, sf001).orderBy("day_end").collect()
    assert [r["day_end"] for r in got] == [w[0] for w in want]
    for r, w in zip(got, want):
        assert (r["high"], r["medium"], r["low"], r["locations"]) == w[1:5]
        assert _close(r["avg_speed"], w[5]) and _close(r["avg_vehicles"], w[6])
