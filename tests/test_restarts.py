"""Streams that stop half-way, late partitions and late files. Rows that tests build are made up."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from roadpulse.streaming import jobs
from tests import brute
from tests.test_odd_inputs import DAY, in_batches, message, table


def test_trend_after_a_stop_between_any_two_writes(spark, tmp_path, monkeypatch):
    batches = [[message(0, "S", DAY, 20.0)], [message(1, "S", DAY + dt.timedelta(days=3), 40.0)]]
    in_batches(spark, tmp_path / "whole", jobs.start_live_trend, batches)
    whole = sorted(map(tuple, jobs.read_live_trend(spark, f"{tmp_path}/whole/out").collect()))
    assert len(whole) == 3 * 8640 + 1
    write = jobs._overwrite_days
    for stop in (1, 2, 3):
        folder = tmp_path / f"stop{stop}"
        in_batches(spark, folder, jobs.start_live_trend, batches[:1])
        calls = []

        def stopping(df, path):
            calls.append(path)
            if len(calls) == stop:
                raise RuntimeError("stopped")
            write(df, path)

        with monkeypatch.context() as m:
            m.setattr(jobs, "_overwrite_days", stopping)
            with pytest.raises(Exception, match="stopped"):
                in_batches(spark, folder, jobs.start_live_trend, batches[1:])
        in_batches(spark, folder, jobs.start_live_trend, [[]])
        assert sorted(map(tuple, jobs.read_live_trend(spark, f"{folder}/out").collect())) == whole


def test_replays_in_a_partition_that_shows_up_late(spark, tmp_path):
    def copy(partition, offset, hours, text):
        return partition, offset, DAY + dt.timedelta(hours=hours), "traffic", None, bytearray(text.encode())

    first, late = [copy(0, 0, 0, "a"), copy(0, 1, 30, "b")], [copy(1, 0, 0.5, "a"), copy(1, 1, 1.4, "a"), copy(1, 2, 29.5, "b")]
    in_batches(spark, tmp_path, jobs.start_stream_dedup, [first, late])
    kept = {(r.msg_partition, r.msg_offset) for r in jobs.read_deduplicated(spark, f"{tmp_path}/out").collect()}
    assert kept == {(0, 0), (1, 2)}


def test_classifier_stopped_between_write_and_commit(spark, tmp_path):
    """Without their last records, sink and checkpoint stand as after a stop at that point."""
    log = tmp_path / "out"
    in_batches(spark, tmp_path, jobs.start_classifier, [[message(i, "S", DAY, 30.0)] for i in range(3)])
    for record in (log / "_spark_metadata" / "2", tmp_path / "checkpoint" / "commits" / "2"):
        record.unlink()
        (record.parent / f".{record.name}.crc").unlink(missing_ok=True)
    assert jobs.read_reading_log(spark, str(log)).count() == 2
    in_batches(spark, tmp_path, jobs.start_classifier, [[message(3, "S", DAY, 30.0)]])
    assert sorted(r.msg_offset for r in jobs.load_reading_log(spark, str(log)).collect()) == [0, 1, 2, 3]
    assert len(list(log.glob("part-*.csv"))) > 4  # the leftover is still there


def test_a_log_folder_that_is_missing_or_empty(spark, tmp_path):
    assert jobs.load_reading_log(spark, f"{tmp_path}/none").count() == 0
    assert jobs.load_reading_log(spark, str(tmp_path)).count() == 0


def expected_log_trend(files, lines):
    """The table of each refresh from scratch, at refreshes where something arrived."""
    rows, _ = brute.log_readings(files, lines)
    up = lambda t: dt.datetime(1970, 1, 1) + -(-(t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=10)) * dt.timedelta(seconds=10)
    out = {}
    for t in sorted({up(r["modified_ts"]) for r in rows}):
        here = [r for r in rows if r["modified_ts"] <= t and r["location"] is not None]
        state = brute.latest(here, "location", brute.log_order, ["vehicles", "current_speed"])
        if state:
            mean = lambda c: brute.exact_mean([v[c] for v in state.values()])
            rounded = [None if m is None else float(brute.round_fraction(m, 1)) for m in (mean("vehicles"), mean("current_speed"))]
            out[t] = (*rounded, len(state))
    return out
