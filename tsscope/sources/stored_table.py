"""Tables that jobs keep: plain Parquet, one writer each, changed by adding folders.

Each write puts its rows into a folder of its own beside the earlier ones: the
whole table, or only the rows that an upsert brings.  Readers join the last complete
whole write with the changes since, so an upsert costs as much as its rows, a job
that is lost leaves nothing behind that counts, and running it again gives the
same table.  Nothing is deleted; folders older than the last whole write may go once
no reader uses them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsscope.sources.tables import quoted

#: Changes after which a table is written as a whole again, so readers never join more.
MOST_CHANGES = 24
_CHANGES = "-changes"


class StoredTable:
    """A table under ``root`` with one row per ``keys``; only one job may write it at a time.

    Of rows with the same keys the last one written counts, or with ``order`` the
    one that is greatest in these columns, whenever it was written.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = (), order: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)

    def _runs(self) -> list[str]:
        """Folders of the last whole write and the changes since, oldest first; incomplete ones don't count."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/run-*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(done)
        runs = sorted(f.getPath().getParent().toString() for f in found)
        return runs[max((i for i, run in enumerate(runs) if not run.endswith(_CHANGES)), default=0):]

    def _write(self, rows: DataFrame, kind: str = "") -> str:
        run = f"{self.root}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}{kind}"
        rows.write.parquet(run)
        return run

    def read(self) -> DataFrame | None:
        """The table as its last complete write left it; None before the first."""
        runs = self._runs()
        if len(runs) < 2:
            return self.spark.read.parquet(runs[0]) if runs else None
        rows = reduce(DataFrame.unionByName, [self.spark.read.parquet(run).withColumn("_write", F.lit(i)) for i, run in enumerate(runs)])
        keys = [F.col(quoted(k)) for k in self.keys]
        rank = F.struct(*[quoted(c) for c in self.order], "_write")
        latest = rows.withColumn("_latest", F.max(rank).over(Window.partitionBy(*keys)))
        # rows without a key replace nothing
        unkeyed = reduce(lambda a, b: a | b, [k.isNull() for k in keys])
        return latest.where(unkeyed | rank.eqNullSafe(F.col("_latest"))).drop("_write", "_latest")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table and return it read back."""
        return self.spark.read.parquet(self._write(rows))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert ``rows`` or put them in the place of those with the same keys."""
        runs = self._runs()
        if not runs:
            return self.replace(rows)
        self._write(rows, _CHANGES)
        return self.replace(self.read()) if len(runs) > MOST_CHANGES else self.read()
