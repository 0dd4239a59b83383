"""Scan archives unpacked into year folders, and the audit of those folders against the listing."""

import io
import os
import tarfile

from stormcell.operators.scans import folder_audit
from stormcell.plans import scans
from stormcell.sources.scan_folders import list_folder, path_inside, unpack_archives


def packed(*files):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, content in files:
            member = tarfile.TarInfo(name)
            member.size = len(content)
            tar.addfile(member, io.BytesIO(content))
    return out.getvalue()


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "archive_id long, year int, content binary")


def on_disk(folder):
    """A plain walk of the year folders: relative path to content."""
    found = {}
    for at, _, names in os.walk(folder):
        year, _, below = os.path.relpath(at, folder).partition("/")
        for name in names:
            if year.isdigit() and not name.startswith("."):
                with open(os.path.join(at, name), "rb") as file:
                    found[int(year), os.path.join(below, name)] = file.read()
    return found


def listed(spark, folder):
    return {(r["year"], r["path"]): r["bytes"] for r in list_folder(spark, folder).collect()}


def test_members_stay_inside_their_folder():
    assert path_inside("top/a/b.nc") == "a/b.nc" and path_inside("./top/b c.nc") == "b c.nc" and path_inside("b.nc") == "b.nc"
    assert path_inside("top/../../b.nc") is None and path_inside("top/..") is None and path_inside("top//b.nc") is None


def test_later_archives_win_in_any_order_of_arrival(spark, scratch):
    old = (1, 2020, packed(("t/a.nc", b"old"), ("t/sub/b 1.nc", b"b"), ("t/empty.nc", b"")))
    new = (2, 2020, packed(("t/a.nc", b"first"), ("t/a.nc", b"second"), ("t/../../out.nc", b"x")))
    cut = (3, 2020, packed(("t/c.nc", b"c" * 5000))[:60])
    other = (4, 2021, packed(("t/a.nc", b"2021")))
    want = {(2020, "a.nc"): b"second", (2020, "sub/b 1.nc"): b"b", (2020, "empty.nc"): b"", (2021, "a.nc"): b"2021"}
    together, late = os.path.join(scratch, "together"), os.path.join(scratch, "late")
    assert unpack_archives(table(spark, old, new, cut, other), together) == {"archives": 4, "files": 4}
    assert unpack_archives(table(spark, new, cut), late) == {"archives": 2, "files": 1}
    assert unpack_archives(table(spark, old, new, cut, other), late) == {"archives": 2, "files": 3}
    assert unpack_archives(table(spark, old, new, cut, other), late) == {"archives": 0, "files": 0}
    for folder in (together, late):
        assert on_disk(folder) == want
        assert listed(spark, folder) == {key: len(content) for key, content in want.items()}
    assert not os.path.exists(os.path.join(scratch, "out.nc"))


def test_audit_statuses(spark):
    found = spark.createDataFrame([(2020, "a.nc", 3), (2020, "x/a.nc", 4), (2020, "new.nc", 1)], "year int, path string, bytes long")
    raw = spark.createDataFrame([("/d/2020/a.nc", "a.nc", 3), ("/e/2020/a.nc", "a.nc", 9), ("/d/2020/gone.txt", "gone.txt", 1),
                                 ("/d/2021/a.nc", "a.nc", 3), ("/d/a.nc", "a.nc", 3)], "path string, filename string, length long")
    assert {tuple(r) for r in folder_audit(found, raw).collect()} == {
        (2020, "a.nc", 3, "same"), (2020, "x/a.nc", 4, "resized"), (2020, "new.nc", 1, "unlisted"),
        (2020, "gone.txt", None, "missing"), (2021, "a.nc", None, "missing")}


def test_whole_archives_are_found_again(spark, sf001, scratch):
    rows = scans.scan_folder_audit(spark, sf001, scratch).collect()
    files = on_disk(scratch)
    assert files and {(r["year"], r["path"]): r["bytes"] for r in rows if r["status"] != "missing"} == {k: len(v) for k, v in files.items()}
    assert {"same", "missing"} <= {r["status"] for r in rows} and len({(r["year"], r["path"]) for r in rows}) == len(rows)
