"""What streams keep: few partitions of state and few files, whatever the session's number of partitions."""

import datetime
import os

import pytest

from stormcell.streaming import alert_changes, station_state
from test_streaming import PREDICTIONS, UTC


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def arriving(spark, folder):
    """Made-up predictions of 12 stations on two days."""
    rows = [(f"2021-05-0{day}T05:00:00Z", f"scan_{k:06}", 1, 0.5, 35.0, -97.0 + k / 10, f"K{k:03}", "api", datetime.datetime(2021, 5, day, 12, tzinfo=UTC))
            for day in (1, 2) for k in range(12)]
    spark.createDataFrame(rows, PREDICTIONS).write.parquet(folder)
    return spark.createDataFrame([], PREDICTIONS).schema


def state_partitions(checkpoint):
    return len([d for d in os.listdir(f"{checkpoint}/state/0") if d.isdigit()])


def test_alert_changes_keep_state_in_few_partitions(many_partitions, scratch):
    spark = many_partitions
    schema = arriving(spark, f"{scratch}/in")
    locations = spark.createDataFrame([(1, 35.0, -97.0, 50.0), (None, 35.0, -97.0, 50.0)], "location_id long, lat double, lon double, radius_km double")
    alert_changes.start_alert_changes(spark, f"{scratch}/in", schema, locations, f"{scratch}/out", f"{scratch}/ckpt")
    got = {(r.location_id, r.day.day, r.change) for r in alert_changes.read_alert_changes(spark, f"{scratch}/out").collect()}
    assert got == {(k, day, "raised") for k in (1, None) for day in (1, 2)}
    assert max(state_partitions(f"{scratch}/ckpt/{name}") for name in ("detections", "changes")) <= 24


def test_station_state_keeps_one_file_a_day(many_partitions, scratch):
    spark = many_partitions
    schema = arriving(spark, f"{scratch}/in")
    station_state.start_station_state(spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/ckpt")
    state = station_state.read_station_state(spark, f"{scratch}/out")
    assert state.count() == 24 and state_partitions(f"{scratch}/ckpt") <= 24
    files = [f for _, _, names in os.walk(f"{scratch}/out/state") for f in names if f.endswith(".parquet")]
    assert len(files) == 2
