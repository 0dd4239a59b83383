"""Scan archives unpacked into one folder a year, and the listing of what lies there.

Tasks write the files, each archive its own, to any file system that both
Spark and the workers can reach.  Which archive supplies a file is settled
beforehand from names alone, so no two archives write the same file.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import tarfile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.session import ship_package
from stormcell.sources import sinks
from stormcell.sources.archives import readable, strip_first_component
from stormcell.sources.stored import stored

MEMBERS = "archive_id long, year int, position long, path string"


def path_inside(member: str) -> str | None:
    """Where a member belongs below its year's folder; None for one that would leave it."""
    path = posixpath.normpath(strip_first_component(member))
    return None if path in (".", "..") or path.startswith(("../", "/")) else path


def _for_workers(spark: SparkSession, folder: str) -> str:
    """``folder`` as the workers' file systems take it."""
    return sinks.full_path(spark, folder).removeprefix("file:")


def _files(packed: bytes):
    with gzip.open(io.BytesIO(packed)) as unpacked, tarfile.open(fileobj=unpacked, mode="r|") as tar:
        for position, member in enumerate(tar):
            path = path_inside(member.name) if member.isfile() else None
            if path is not None:
                yield position, path, tar.extractfile(member)


def member_paths(archives: DataFrame) -> DataFrame:
    """Place and path of every file in the archives, after one row without a path for each archive.

    An archive that cannot be read to its end gives only that row.
    """
    def run(batches):
        for batch in batches:
            for key, year, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rows = [(None, None)] + ([(position, path) for position, path, _ in _files(packed)] if readable(packed) else [])
                positions, paths = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(rows), pa.int64()), pa.array([year] * len(rows), pa.int32()),
                                                  pa.array(positions, pa.int64()), pa.array(paths, pa.string())],
                                                 names=["archive_id", "year", "position", "path"])

    ship_package(archives.sparkSession)
    return archives.select(F.col("archive_id").cast("long"), F.col("year").cast("int"), "content").mapInArrow(run, MEMBERS)


def _write_files(archives: DataFrame, folder: str) -> DataFrame:
    """Write the files at the ``positions`` of each archive; a repeated task writes the same files again."""
    def run(batches):
        target, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for key, year, packed, positions in zip(*(batch.column(i).to_pylist() for i in range(4))):
                wanted, written = set(positions), 0
                for position, path, content in _files(packed):
                    if position in wanted:
                        place = f"{root}/{year}/{path}"
                        target.create_dir(posixpath.dirname(place), recursive=True)
                        with target.open_output_stream(place) as out:
                            while part := content.read(1 << 20):
                                out.write(part)
                        written += 1
                yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([written], pa.int64())], names=["archive_id", "files"])

    return archives.select("archive_id", "year", "content", "positions").mapInArrow(run, "archive_id long, files long")


def unpack_archives(archives: DataFrame, folder: str) -> dict:
    """Unpack the archives that ``folder`` does not hold yet; returns how many there were and how many files they gave.

    Of files with equal year and path the one from the greatest
    ``archive_id`` stays, within an archive the later one, whenever the
    archives arrive.  ``<folder>/_unpacked`` lists the members of unpacked
    archives; a run that stops before its end is not listed and runs again.
    """
    spark, log = archives.sparkSession, f"{folder}/_unpacked"
    archives = archives.withColumn("archive_id", F.col("archive_id").cast("long"))
    known = sinks.read_if_exists(spark, log)
    if known is not None:
        archives = archives.join(F.broadcast(known.filter("path IS NULL").select("archive_id")), "archive_id", "left_anti")
    members = stored(member_paths(archives), "archive-members")
    claims = members if known is None else members.unionByName(known)
    last = claims.filter("path IS NOT NULL").groupBy("year", "path").agg(F.max(F.struct("archive_id", "position")).alias("last")).select("last.*")
    # An archive's own list of files stands beside its content, which is far larger.
    chosen = last.groupBy("archive_id").agg(F.collect_list("position").alias("positions"))
    files = stored(_write_files(archives.join(chosen, "archive_id"), _for_workers(spark, folder)), "unpacked-archives").agg(F.sum("files")).first()[0]
    counts = {"archives": members.filter("path IS NULL").count(), "files": files or 0}
    if counts["archives"]:
        sinks.append(members, log)
    return counts


def _entries(folders: DataFrame, root: str) -> DataFrame:
    """The files and subfolders directly in each of ``folders``, given by year and path below it."""
    def run(batches):
        source, top = fs.FileSystem.from_uri(root)
        for batch in batches:
            for year, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = f"{top}/{year}/"
                found = source.get_file_info(fs.FileSelector(start + path))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([year] * len(found), pa.int32()), pa.array([f.path[len(start):] for f in found], pa.string()),
                     pa.array([f.size for f in found], pa.int64()), pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())],
                    names=["year", "path", "bytes", "is_folder"])

    return folders.select("year", "path").mapInArrow(run, "year int, path string, bytes long, is_folder boolean")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(year, path, bytes)`` of every file below the year folders, subfolders and empty files included.

    No file is opened.  Tasks share out the folders of one depth at a time.
    """
    ship_package(spark)
    years = [(int(name), "") for name in sinks.list_dirs(spark, folder, "") if name.isdigit()]  # one per calendar year
    level, files = spark.createDataFrame(years, "year int, path string"), None
    while files is None or not level.isEmpty():
        found = stored(_entries(level.repartition("year", "path"), _for_workers(spark, folder)), "folder-entries")
        here = found.filter("NOT is_folder").drop("is_folder")
        files = here if files is None else files.unionByName(here)
        level = found.filter("is_folder")
    return files
