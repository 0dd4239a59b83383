"""Scoring with stored models, alerts straight from scans, and scan archives, against plain Python."""

import gzip
import io
import math
import tarfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import diff_frames
from stormcell.operators import scans as sc
from stormcell.plans import scans, stored_models, tensors
from stormcell.sources.archives import archive_files, archive_members, strip_first_component


def test_store_holds_every_usable_pair_once(spark, sf001, scratch):
    store = f"{scratch}/scores"
    first = stored_models.run_stored_model_scores(spark, sf001, store)
    got = spark.read.parquet(store).toPandas()
    versions, models = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("model_versions", "run_models"))
    whole = {r.run_id: r for r in models.itertuples() if r.weights is not None and len(r.weights) == 14
             and all(map(math.isfinite, [r.bias, *r.weights]))}
    features = {r.filename: r.features for r in tensors.scan_channel_features(spark, sf001).collect()}
    want = {(v.version_id, f): 1 / (1 + math.exp(-(whole[v.run_id].bias + sum(a * b for a, b in zip(whole[v.run_id].weights, x)))))
            for v in versions.itertuples() if v.run_id in whole for f, x in features.items()}
    have = {(r.version_id, r.filename): r.probability for r in got.itertuples()}
    assert have.keys() == want.keys() and len(got) == len(want) == first["new"] > 0
    assert all(math.isclose(have[k], want[k], rel_tol=1e-9) for k in want)
    assert first["unusable"] == sorted(versions[~versions.run_id.isin(whole)].version_id)
    again = stored_models.run_stored_model_scores(spark, sf001, store)
    assert (again["reused"], again["new"]) == (len(want), 0) and spark.read.parquet(store).count() == len(want)


def test_partly_filled_store_gets_what_it_lacks(spark, sf001, scratch, monkeypatch):
    want = stored_models.score_stored_models(spark, sf001).toPandas()
    want["held"] = (want.version_id == want.version_id.min()) | want.filename.str.contains("_2104")
    spark.createDataFrame(want[want.held].drop(columns="held")).write.parquet(f"{scratch}/scores")
    plans, append = [], stored_models.sinks.append
    monkeypatch.setattr(stored_models.sinks, "append", lambda df, path: (plans.append(df._jdf.queryExecution().executedPlan().toString()), append(df, path)))
    counts = stored_models.run_stored_model_scores(spark, sf001, f"{scratch}/scores")
    assert (counts["reused"], counts["new"]) == (want.held.sum(), (~want.held).sum()) and 0 < want.held.sum() < len(want)
    assert diff_frames(spark.read.parquet(f"{scratch}/scores").toPandas(), want.drop(columns="held")) is None
    assert "features" in plans[0] and "dbz" not in plans[0]  # no scan is shuffled with its arrays


def test_alerts_from_scans(spark, sf001, scratch):
    alerts, counts = stored_models.run_scans_to_alerts(spark, sf001, scratch)
    places = pd.read_parquet(f"{sf001}/watch_locations.parquet").dropna(subset=["lat", "lon"])
    rows = alerts.toPandas()
    assert counts["written"] > 0 and len(rows) == len(places) * rows.day.nunique() > 0
    assert not rows.duplicated(["location_id", "day"]).any()
    with pytest.raises(LookupError):
        stored_models.run_scans_to_alerts(spark, sf001, scratch, version_id=-1)


def packed(files, cut=None):
    out = io.BytesIO()
    with gzip.open(out, "wb") as z, tarfile.open(fileobj=z, mode="w") as tar:
        top = tarfile.TarInfo("top")
        top.type = tarfile.DIRTYPE
        tar.addfile(top)
        for name, size in files.items():
            info = tarfile.TarInfo(f"top/{name}")
            info.size = size
            tar.addfile(info, io.BytesIO(bytes(size)))
    return out.getvalue()[:cut]


def test_archive_inventory_of_small_archives(spark):
    rows = [(1, "a", 2021, packed({"x.nc": 5, "y.nc": 7, "z.txt": 1})), (2, "b", 2021, packed({"w.nc": 9}, -4)), (3, "c", 2022, packed({})),
            (4, "d", 2023, b"no archive")]
    archives = spark.createDataFrame(rows, "archive_id long, name string, year int, content binary")
    listing = spark.createDataFrame([("/r/2021/x.nc", "x.nc", 5), ("/r/2021/y.nc", "y.nc", 8), ("/r/2021/w.nc", "w.nc", 9),
                                     ("/copy/2021/w.nc", "w.nc", 9), ("/r/2022/v.nc", "v.nc", 1)], "path string, filename string, length long")
    got = {r.archive_id: tuple(r)[3:] for r in sc.scan_archive_inventory(archives, archive_members(archives), listing).collect()}
    assert got == {1: (True, 3, 13, 1, 1, 1), 2: (False, None, None, None, None, 1), 3: (True, 0, 0, 0, 0, 1),
                   4: (False, None, None, None, None, 0)}


def test_files_of_small_archives(spark):
    rows = [(1, packed({"2021/x.nc": 5, "y.nc": 0})), (2, packed({"w.nc": 9}, -4)), (3, packed({})), (4, None)]
    got = archive_files(spark.createDataFrame(rows, "archive_id long, content binary")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "2021/x.nc", 5, bytes(5)), (1, "y.nc", 0, b""), (2, None, None, None), (4, None, None, None)]


def test_files_come_from_the_table_of_archives(spark, sf001):
    got = scans.read_scan_archives(spark, sf001)
    want = {}
    for r in pd.read_parquet(f"{sf001}/scan_archives.parquet").itertuples():
        try:
            with tarfile.open(fileobj=io.BytesIO(gzip.decompress(r.content))) as tar:
                want |= {(r.archive_id, m.name.split("/", 1)[1]): tar.extractfile(m).read() for m in tar if m.isfile()}
        except EOFError:
            want[r.archive_id, None] = None
    assert {(r.archive_id, r.path): None if r.content is None else bytes(r.content) for r in got.collect()} == want


def test_archive_inventory_of_the_table(spark, sf001):
    rows = scans.scan_archive_inventory(spark, sf001).toPandas()
    assert len(rows) == len(pd.read_parquet(f"{sf001}/scan_archives.parquet", columns=["archive_id"])) and rows.readable.any()


def test_hidden_members_keep_their_dot():
    assert [strip_first_component(m) for m in ("top/a.nc", "./top/.hidden", ".hidden", "/top/b/c")] == ["a.nc", ".hidden", ".hidden", "b/c"]


def test_scoring_with_production_uses_the_stored_weights(spark, sf001):
    from stormcell.plans import serving

    version = spark.read.parquet(f"{sf001}/model_versions.parquet")
    got = serving.score_with_production(spark, sf001).toPandas()
    stamp = got[["model_name", "model_version"]].drop_duplicates()
    assert len(stamp) == 1
    name, number = stamp.iloc[0]
    ids = [r.version_id for r in version.filter((version.name == name) & (version.version == int(number))).collect()]
    want = stored_models.score_stored_models(spark, sf001).filter(F.col("version_id").isin(ids)).select("filename", "probability").toPandas()
    assert diff_frames(got[["filename", "probability"]], want) is None
    with pytest.raises(LookupError):
        serving.score_with_production(spark, sf001, request="tornado_unknown")
