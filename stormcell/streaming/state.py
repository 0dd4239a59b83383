"""How streams keep their state: in how many partitions, and on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# States are kept by day and station or by day and group of locations: their number grows with the calendar only.
PARTITIONS = 24
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def kept_state(spark: SparkSession, partitions: int = PARTITIONS) -> Iterator[None]:
    """Streams first started inside keep their state in ``partitions`` partitions, or in the session's number if that is smaller.

    Every partition costs a task and a store in each micro-batch, however few
    keys it holds.  A checkpoint remembers both settings, so a stream that is
    started again keeps those of its first start.
    """
    names = ("spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, (str(min(partitions, int(before[0]))), PROVIDER)):
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
