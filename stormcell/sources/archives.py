"""Yearly compressed scan archives (``.tar.gz``) as a Spark source of (path, content) rows.

Register once with ``register_scan_archives(spark)``, then
``spark.read.format("scan_archives").load(folder_or_glob)``.  Each archive
is one partition, read as a stream of members, so an archive is never held
whole in memory and archives are read in parallel.  Member paths lose their
first component (the archive's top folder).  Archive paths must be readable
from the executors (a shared or mounted file system).
"""

from __future__ import annotations

import glob
import gzip
import io
import os
import re
import tarfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from stormcell.session import ship_package

ARCHIVE_SCHEMA = StructType([
    StructField("archive", StringType(), False),
    StructField("path", StringType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])


def strip_first_component(member: str) -> str:
    parts = re.sub(r"^(\.?/)+", "", member).split("/", 1)
    return parts[1] if len(parts) > 1 else parts[0]


class _ArchivePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class _ArchiveReader(DataSourceReader):
    def __init__(self, options: dict):
        self.location = options.get("path") or options.get("paths")
        self.pattern = options.get("pattern", "*.tar.gz")

    def partitions(self):
        loc = self.location.strip("[]\"'") if self.location else ""
        if os.path.isdir(loc):
            files = sorted(glob.glob(os.path.join(loc, "**", self.pattern), recursive=True))
        else:
            files = sorted(glob.glob(loc))
        return [_ArchivePartition(f) for f in files]

    def read(self, partition: _ArchivePartition):
        with tarfile.open(partition.path, mode="r|gz") as tar:
            for member in tar:
                if not member.isfile():
                    continue
                f = tar.extractfile(member)
                data = f.read() if f is not None else b""
                yield (partition.path, strip_first_component(member.name), len(data), data)


class ScanArchiveDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "scan_archives"

    def schema(self):
        return ARCHIVE_SCHEMA

    def reader(self, schema):
        return _ArchiveReader(self.options)


def register_scan_archives(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(ScanArchiveDataSource)


def read_scan_archives(spark: SparkSession, location: str) -> DataFrame:
    """Members of every archive under ``location`` (a folder or a glob)."""
    register_scan_archives(spark)
    return spark.read.format("scan_archives").load(location)


def _listed(packed: bytes | None) -> tuple[list[tuple[str, int]], bool]:
    """Names and sizes of an archive's regular files, and whether it can be read to its end."""
    try:
        with gzip.open(io.BytesIO(packed or b"")) as unpacked, tarfile.open(fileobj=unpacked, mode="r:") as tar:
            found = [(m.name.rsplit("/", 1)[-1], m.size) for m in tar if m.isfile()]
            while unpacked.read(1 << 20):  # the checksum stands at the very end
                pass
        return found, True
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return [], False


def readable(packed: bytes | None) -> bool:
    """Whether an archive can be read to its end."""
    return _listed(packed)[1]


def archive_files(archives: DataFrame, key: str = "archive_id", content: str = "content") -> DataFrame:
    """``(key, path, length, content)`` per regular file in archives held as table rows; paths lose their first component.

    Files are unpacked one at a time.  An archive that cannot be read to its
    end gives a single row, with a null ``path``.
    """
    def files(packed: bytes | None):
        if not _listed(packed)[1]:
            yield None, None, None
            return
        with gzip.open(io.BytesIO(packed)) as unpacked, tarfile.open(fileobj=unpacked, mode="r|") as tar:
            for member in tar:
                if member.isfile():
                    yield strip_first_component(member.name), member.size, tar.extractfile(member).read()

    def run(batches):
        for batch in batches:
            for k, packed in zip(batch.column(0), batch.column(1)):
                for path, length, data in files(packed.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([k.as_py()], pa.int64()), pa.array([path], pa.string()), pa.array([length], pa.int64()),
                                                      pa.array([data], pa.binary())], names=[key, "path", "length", "content"])

    ship_package(archives.sparkSession)
    return archives.select(archives[key].cast("long"), content).mapInArrow(run, f"{key} long, path string, length long, content binary")


def archive_members(archives: DataFrame, key: str = "archive_id", content: str = "content") -> DataFrame:
    """``(key, member, size, readable)`` per regular file in archives held as table rows, read by name and size only.

    Each archive also gives one row with a null ``member``.  An archive that
    cannot be read to its end gives only that row, with ``readable`` false.
    """
    def run(batches):
        for batch in batches:
            for k, packed in zip(batch.column(0), batch.column(1)):
                found, whole = _listed(packed.as_py())
                names, sizes = zip((None, None), *found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k.as_py()] * len(names), pa.int64()), pa.array(names, pa.string()),
                     pa.array(sizes, pa.int64()), pa.array([whole] * len(names))], names=[key, "member", "size", "readable"])

    ship_package(archives.sparkSession)
    return archives.select(archives[key].cast("long"), content).mapInArrow(run, f"{key} long, member string, size long, readable boolean")
