"""Every job with reference SQL returns the same rows as that SQL run on DuckDB."""

import glob
import inspect
import os

import duckdb
import pytest

from compare import diff_frames
from stormcell.plans import alerts, evaluation, forecast, registry, scans

MODULES = [alerts, scans, evaluation, registry, forecast]
# Jobs whose reference SQL stamps the current date can differ only across midnight.
CASES = [(m, name) for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
         if not name.startswith("_") and hasattr(m, name.upper() + "_SQL") and fn.__module__ == m.__name__]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        t = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, module, name):
    got = getattr(module, name)(spark, sf001).toPandas()
    want = duck_sf001.execute(getattr(module, name.upper() + "_SQL")).df()
    assert diff_frames(got, want, places=5) is None, diff_frames(got, want, places=5)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, module, name):
    got = getattr(module, name)(spark, odd_dir).toPandas()
    want = duck_odd.execute(getattr(module, name.upper() + "_SQL")).df()
    assert diff_frames(got, want, places=5) is None, diff_frames(got, want, places=5)
