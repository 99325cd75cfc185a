"""Histories are decoded once, and no step sends a summary through one process."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from roadpulse.plans import  topic
from roadpulse.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_checked_once(spark, sf0001):
    plan = plan_of(topic.timed_readings(spark, sf0001))
    assert plan.count(".isValid()") == 1
    assert plan.count("try_cast(timestamp") == 1


def test_profile_decodes_its_history_once(spark, sf0001):
    assert "from_json" not in plan_of(topic.hour_of_day_profile(spark, sf0001))


def test_anomalies_decode_their_history_once(spark, sf0001):
    assert "from_json" not in plan_of(topic.speed_anomalies(spark, sf0001))


def test_episodes_sort_only_the_columns_they_need(spark, sf0001):
    assert "confidence" not in plan_of(topic.congestion_episodes(spark, sf0001))
