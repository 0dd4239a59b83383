"""File copies: broadcast within the checked bound, shuffle join beyond it, same usable scans."""

import os

from compare import diff_frames
from stormcell.operators import scans as sc
from stormcell.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copy_check_paths_agree(spark, data_root, monkeypatch):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        if not os.path.isdir(folder):
            continue
        raw = read_table(spark, folder, "radar_scans")
        wide = sc.good_scans(raw).select("filename", "path")
        assert "BroadcastHashJoin" in _plan(wide)
        want = wide.toPandas()
        assert want["filename"].is_unique
        monkeypatch.setattr(sc, "MAX_BROADCAST_COPIES", -1)
        narrow = sc.good_scans(raw).select("filename", "path")
        assert diff_frames(narrow.toPandas(), want) is None
        monkeypatch.undo()
