"""Producer jobs against the plain-Python rules."""

import json
import math

import pyarrow.parquet as pq
import pytest

from tests import brute
from roadpulse.sources.messages import classify_messages


@pytest.fixture(scope="module")
def expected(table_dir):
    rows = pq.read_table(f"{table_dir}/flow_responses.parquet").to_pylist()
    acc, rej = [], []
    for r in rows:
        reason, cur, ff, conf = brute.triage(r["status"], r["body"])
        if reason is None:
            acc.append((r["location"], cur, ff, conf, r["sweep_ts"].isoformat()))
        else:
            rej.append((r["location"], r["sweep_ts"], r["status"], reason))
    return acc, rej


def _key(t):
    return tuple((0, "") if v is None else (1, v) for v in t)


def test_speed_pairs(spark):
    """Boundary cases of the two-signal rule and of rounding."""
    from pyspark.sql import functions as F
    from roadpulse.functions.congestion import congestion_level, derive_reading

    pairs = [
        (50, 50, 1.0, "LOW", "LOW", 50), (40, 50, 0.8, "LOW", "LOW", 140), (30, 50, 0.6, "MEDIUM", "MEDIUM", 230),
        (29, 50, 0.58, "HIGH", "HIGH", 239), (11, 11, 1.0, "HIGH", "HIGH", 50), (12, 12, 1.0, "MEDIUM", "MEDIUM", 50),
        (20, 20, 1.0, "LOW", "LOW", 50), (60, 50, 1.0, "LOW", "LOW", 50), (0, 50, 0.0, "HIGH", "HIGH", 500),
        (-5, 50, 0.0, "HIGH", "HIGH", 500), (30, 0, 1.0, "LOW", "LOW", 50), (59.96, 100, 0.6, "HIGH", "MEDIUM", 230),
        (79.96, 100, 0.8, "MEDIUM", "LOW", 140), (5, 16, 0.312, "HIGH", "HIGH", 359), (39, 80, 0.487, "HIGH", "HIGH", 280),
        (49, 80, 0.613, "MEDIUM", "MEDIUM", 224), (25, 30, 0.833, "LOW", "LOW", 124), (23, 25, 0.92, "LOW", "LOW", 85),
    ]
    df = spark.createDataFrame([(float(a), float(b)) for a, b, *_ in pairs], "cur double, ff double")
    ratio, level, veh = derive_reading(F.col("cur"), F.col("ff"))
    out = df.select(ratio.alias("r"), level.alias("l"), veh.alias("v"))
    got = out.collect()
    stored = df.select(congestion_level(F.col("cur"), ratio).alias("s")).collect()
    for (a, b, r, l1, l2, v), g, s in zip(pairs, got, stored):
        assert (g["r"], g["l"], g["v"], s["s"]) == (r, l1, v, l2), (a, b)


def test_round_half_even_matches_python(spark):
    from pyspark.sql import functions as F
    from roadpulse.functions.rounding import round_half_even

    vals = [i / 8 for i in range(-40, 40)] + [a / b for a in range(1, 120) for b in range(1, 90, 7)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for digits in (1, 2, 3):
        got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
        assert got == [round(v, digits) for v in vals]
    assert df.select(round_half_even(F.lit(float("nan")), 2)).first()[0] != 0
    assert math.isnan(df.select(round_half_even(F.lit(float("nan")), 2)).first()[0])
