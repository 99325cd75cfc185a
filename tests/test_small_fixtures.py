"""Small hand-made inputs with known answers, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators.kpis import network_kpis
from roadpulse.operators.trend import network_trend, trend_tail
from roadpulse.plans.logs import status_of, timed_log_readings
from roadpulse.schemas import LOG_FILE_SCHEMA, LOG_LINE_SCHEMA
from roadpulse.sources.logs import log_order_key

HEADER = "location,vehicles,congestion_level,current_speed,freeflow_speed,ratio,confidence,timestamp"
# Made-up readings for the test: one file per row so the file order differs
# from the time order (row 5 is late and must not win).
ROWS = [
    "Ameerpet,140,LOW,40,,,0.9,2024-01-01T08:00:00",
    "Ameerpet,239,HIGH,29,,,,2024-01-01T08:00:20",
    "Charminar,50,MEDIUM,12,,,1.0,2024-01-01T08:00:00",
    "Uppal,50,LOW,50,,,1.0,2024-01-01T08:00:20",
    "Uppal,230,MEDIUM,30,,,0.8,2024-01-01T08:00:00",
    "Elsewhere,50,LOW,20,,,1.0,2024-01-01T08:00:20",
    "Charminar,,HIGH,5,,,1.0,2024-01-01T08:00:20",
]


def _log(spark):
    files, lines = [], []
    for i, row in enumerate(ROWS):
        path = f"output/part-{i:05d}-c000.csv"
        files.append((path, 100, dt.datetime(2024, 1, 1, 9, 0, i), i, True))
        lines += [(path, 1, HEADER), (path, 2, row)]
    return spark.createDataFrame(files, LOG_FILE_SCHEMA), spark.createDataFrame(lines, LOG_LINE_SCHEMA)


def test_empty_snapshot_gives_no_kpi_row(spark):
    files, lines = _log(spark)
    empty = status_of(timed_log_readings(files, lines.filter(F.lit(False))))
    assert network_kpis(empty).count() == 0
