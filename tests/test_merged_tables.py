"""History, recovered readings and areas against plain Python. Rows that tests build are made up."""

import datetime as dt
import json
import math
import random

import pyarrow.parquet as pq
from roadpulse.plans import topic
from roadpulse.schemas import TABLE_SCHEMAS

VALUES = ["vehicles", "congestion_level", "current_speed", "freeflow_speed", "ratio", "confidence"]


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def plain(values):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in values)


def quarantined(spark, bodies):
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(0, i, at, "traffic", None, bytearray(b.encode())) for i, b in enumerate(bodies)], TABLE_SCHEMAS["traffic_messages"])


def distance(a, b):
    """Over the angle between two directions, which is exact enough for more than a few metres."""
    spot = lambda p: (math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0])))
    return 2 * 6371 * math.asin(min(1, math.dist(spot(a), spot(b)) / 2))


def grouped(places, reach):
    area = {name: name for name in places}
    changed = True
    while changed:
        changed = False
        for a in places:
            for b in places:
                if area[b] < area[a] and distance(places[a], places[b]) <= reach:
                    area[a], changed = area[b], True
    return area


def test_congestion_areas(spark, table_dir):
    sites = {s["location"]: (s["lat"], s["lon"]) for s in load(table_dir, "sites") if s["lat"] is not None and s["lon"] is not None}
    high = {r.location: sites[r.location] for r in topic.latest_snapshot(spark, table_dir).where("congestion_level = 'HIGH'").collect() if r.location in sites}
    want = grouped(high, 3)
    got = topic.congestion_areas(spark, table_dir).collect()
    assert {r.location: (r.area, r.area_size, r.lat, r.lon) for r in got} == {k: (a, list(want.values()).count(a), *high[k]) for k, a in want.items()}
