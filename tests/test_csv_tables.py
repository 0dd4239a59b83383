"""CSV readers and the split writer: exact round trips of the stored tables, odd files, missing files."""

import os

import pytest

from compare import diff_frames
from stormcell.plans import evaluation, jobs
from stormcell.sources import csv_tables, sinks
from stormcell.sources.tables import read_table


def _write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_stations_round_trip(spark, sf001, scratch):
    sites = read_table(spark, sf001, "radar_sites")
    out = os.path.join(scratch, "stations")
    sites.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(out)
    got = csv_tables.read_stations(spark, out)
    assert [f.simpleString() for f in got.schema.fields] == \
        [f"{n}:{t}" for n, t in csv_tables.STATION_COLUMNS]
    assert diff_frames(got.toPandas(), sites.select(*[n for n, _ in csv_tables.STATION_COLUMNS]).toPandas()) is None


def test_predictions_round_trip_keeps_dirty_rows(spark, sf001, scratch):
    stored = read_table(spark, sf001, "scan_predictions")
    out = os.path.join(scratch, "predictions")
    csv_tables.write_predictions_csv(stored, out)
    got = csv_tables.read_predictions(spark, out)
    want = stored.select(*[stored[n].cast(t).alias(n) for n, t in csv_tables.PREDICTION_COLUMNS])
    assert got.count() == stored.count()
    assert diff_frames(got.toPandas(), want.toPandas()) is None


def test_prediction_headers_are_trimmed_and_bad_numbers_are_null(spark, scratch):
    # Made-up rows for the test: odd header spelling, an extra column, an unparseable probability.
    path = _write_text(scratch, "odd.csv",
                       " Timestamp ,SCAN_ID,Tornado_Detected, probability,latitude,longitude,sensor,source,extra\n"
                       "2021-05-01T10:00:00Z,scan_000001,1,0.75,35.3,-97.3,KTLX,batch,x\n"
                       "2021-05-01 11:00:00,scan_000002,0,not-a-number,35.3,-97.3,KTLX,api,y\n")
    rows = csv_tables.read_predictions(spark, path).orderBy("scan_id").collect()
    assert [r["scan_id"] for r in rows] == ["scan_000001", "scan_000002"]
    assert rows[0]["probability"] == 0.75 and rows[0]["tornado_detected"] == 1
    assert rows[1]["probability"] is None and rows[1]["timestamp"] == "2021-05-01 11:00:00"
    assert "extra" not in rows[0].asDict()


def test_missing_or_incomplete_files_give_typed_empty_frames(spark, scratch):
    missing = os.path.join(scratch, "nothing-here.csv")
    for reader, cols in [(csv_tables.read_predictions, csv_tables.PREDICTION_COLUMNS),
                         (csv_tables.read_stations, csv_tables.STATION_COLUMNS),
                         (csv_tables.read_catalog, csv_tables.CATALOG_COLUMNS)]:
        df = reader(spark, missing)
        assert df.count() == 0 and df.columns == [n for n, _ in cols]
    partial = _write_text(scratch, "partial.csv", "timestamp,scan_id\n2021-05-01T10:00:00Z,scan_1\n")
    assert csv_tables.read_predictions(spark, partial).count() == 0


def test_catalog_reads_by_name(spark, scratch):
    # Made-up catalog rows with columns in another order and an extra column.
    path = _write_text(scratch, "catalog.csv",
                       "start_time,Category,FILENAME\n"
                       "2013-05-20 20:00:00,TOR,2013/TOR_130520_200000_KTLX_1_1.nc\n"
                       "2013-05-21 20:00:00,NUL ,2013/NUL_130521_200000_KTLX_1_1.nc\n")
    got = csv_tables.read_catalog(spark, path).orderBy("filename").toPandas()
    assert list(got.columns) == ["filename", "category"]
    assert got["category"].tolist() == ["NUL ", "TOR"]
    bad = _write_text(scratch, "bad.csv", "name,label\na,b\n")
    with pytest.raises(ValueError):
        csv_tables.read_catalog(spark, bad)


def test_split_is_stored_and_read_back(spark, sf001, scratch):
    out = os.path.join(scratch, "split")
    n = jobs.run_split(spark, sf001, out)
    stored = sinks.read_current(spark, out)
    want = evaluation.label_and_split(spark, sf001)
    assert n == want.count() == stored.count()
    assert diff_frames(stored.toPandas(), want.toPandas()) is None
