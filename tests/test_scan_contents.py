"""Fingerprints and inventories of scan files: what changes them, and what does not."""

import math

import pandas as pd
import pytest

from stormcell.operators import scans as sc
from stormcell.operators.content_tree import content_tree
from stormcell.plans import jobs, scans

SCHEMA = "path string, filename string, length long, modified_at timestamp, dims array<string>, shape array<int>, " + \
         ", ".join(f"{v} array<float>" for v in sc.VARIABLES)


def file(path, dbz=(1.0, 2.0), vel=None, shape=(2,), length=4):
    return (path, path.rsplit("/", 1)[1], length, None, ["range"], list(shape), dbz if dbz is None else list(dbz), vel, *[None] * (len(sc.VARIABLES) - 2))


A, B, C = (f"/data/radar/x/2021/TOR_2105{d}_120000_KTLX_1_1.nc" for d in ("01", "02", "02"))
FILES = {"a": file(A), "b": file(B), "copy": file(C.replace("/x/", "/y/")), "year": file(A.replace("2021", "2013")), "junk": file("/data/junk.nc"),
         "side": file("/data/radar/x/2021/notes.txt")}


def tree(spark, files):
    rows = content_tree(spark.createDataFrame(list(files.values()), SCHEMA).repartition(3)).collect()
    found = {(r.level, r.year, str(r.scan_date), r.path): (r.files, r.fingerprint) for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_changed_cell_changes_its_file_and_the_nodes_above(spark):
    before = tree(spark, FILES)
    assert {k: n for k, (n, _) in before.items() if k[0] != "file"} == {
        ("all", None, "None", None): 5, ("year", 2021, "None", None): 3, ("year", 2013, "None", None): 1, ("year", None, "None", None): 1,
        ("day", 2021, "2021-05-01", None): 1, ("day", 2021, "2021-05-02", None): 2, ("day", 2013, "2021-05-01", None): 1, ("day", None, "None", None): 1}
    after = tree(spark, FILES | {"b": file(B, dbz=(1.0, 2.5))})
    assert {k for k in before if before[k] != after[k]} == {
        ("all", None, "None", None), ("year", 2021, "None", None), ("day", 2021, "2021-05-02", None), ("file", 2021, "2021-05-02", B)}


def test_equal_contents_have_equal_fingerprints(spark):
    nan = math.nan
    forms = [dict(), dict(length=9), dict(dbz=None), dict(dbz=()), dict(dbz=(nan, 2.0)), dict(dbz=(-nan, 2.0)), dict(dbz=(None, 2.0)), dict(dbz=(2.0, None)),
             dict(dbz=(0.0, 2.0)), dict(shape=(1, 2)), dict(dbz=None, vel=[1.0, 2.0]), dict(dbz=(2.0, 1.0))]
    found = tree(spark, {i: file(f"/data/{i}/2021/same.nc", **form) for i, form in enumerate(forms)})
    prints = [found["file", 2021, "None", f"/data/{i}/2021/same.nc"][1] for i in range(len(forms))]
    same = {(i, j) for i in range(len(forms)) for j in range(i) if prints[i] == prints[j]}
    assert same == {(1, 0), (5, 4)}


def test_stored_trees_name_the_days_that_changed(spark, scratch):
    def run(files):
        spark.createDataFrame(files, SCHEMA).write.mode("overwrite").parquet(f"{scratch}/tables/radar_scans.parquet")
        return sorted((r.year, str(r.scan_date), r.change) for r in jobs.run_content_tree(spark, f"{scratch}/tables", f"{scratch}/tree").collect())

    assert run([file(A), file(B)]) == [(2021, "2021-05-01", "new"), (2021, "2021-05-02", "new")]
    assert run([file(B), file(A)]) == []
    assert run([file(B, dbz=(7.0, 2.0)), FILES["year"]]) == [
        (2013, "2021-05-01", "new"), (2021, "2021-05-01", "gone"), (2021, "2021-05-02", "changed")]


def test_inventory_of_every_year(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/radar_scans.parquet")
    raw["year"] = raw.path.str.extract(r"/(\d{4})/[^/]*$")[0]
    raw["scan"] = raw.filename.str.endswith(".nc")
    want = {int(y): (g.scan.sum(), len(g), round(g.length.sum() / 1048576, 2), sorted(v for v in sc.VARIABLES if g[g.scan][v].notna().any()))
            for y, g in raw.dropna(subset="year").groupby("year")}
    got = scans.ingest_scan_inventory(spark, sf001).collect()
    assert {r.year: (r.nc_files, r.all_files, pytest.approx(r.total_mib, abs=0.006), r.scan_variables) for r in got} == want


def test_inventory_fingerprint_follows_paths_and_lengths(spark):
    prints = lambda *files: {r.year: r.fingerprint for r in sc.ingest_scan_inventory(spark.createDataFrame(list(files), SCHEMA)).collect()}
    first = prints(file(A), file(B), FILES["year"])
    assert first == prints(FILES["year"], file(B), file(A, dbz=(9.0, 9.0)))
    for changed in (prints(file(A, length=5), file(B), FILES["year"]), prints(file(A), FILES["year"]), prints(file(A), file(B), FILES["year"], FILES["side"])):
        assert changed[2013] == first[2013] and changed[2021] != first[2021]
