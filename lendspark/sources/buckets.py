"""Tables kept in hash buckets of one column, of which a change rewrites only those it touches.

A table is a set of Parquet folders, one for each bucket that has rows.  New
rows go to fresh folders, so readers of the old ones are never disturbed; the
caller publishes the new set, usually in a commit record
(:mod:`lendspark.sources.versions`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.sources import versions

# Enough for some ten million records; a bucket should fit one task.
DEFAULT_BUCKETS = 16

# Few enough for a task to group in memory, whatever the size of the table.
PARTITION_ROWS = 250_000

_NUMBER = "_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """A table dealt into ``count`` buckets by ``key``; ``folders`` has the folder of each bucket in use.

    ``hashed`` names the function that numbers the buckets.  New tables use the
    one by which Spark deals out rows grouped by ``key``, so each task that
    grouped them holds few buckets and can write them without another shuffle.
    """

    schema: T.StructType
    key: str
    count: int = DEFAULT_BUCKETS
    folders: dict[str, str] = field(default_factory=dict)
    hashed: str = "xxhash64"

    @classmethod
    def restored(cls, schema: T.StructType, record: dict | None, key: str, count: int = DEFAULT_BUCKETS) -> BucketedTable:
        """The table that ``record`` describes, or an empty one before the first record."""
        return cls(schema, key, **(record or {"count": count, "hashed": "hash"}))

    def record(self) -> dict:
        """What ``restored`` needs, ready for JSON."""
        return {"count": self.count, "folders": self.folders, "hashed": self.hashed}

    def numbered(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_NUMBER, F.pmod(getattr(F, self.hashed)(self.key), F.lit(self.count)).cast("int"))

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into."""
        return sorted(row[0] for row in self.numbered(rows.select(self.key)).select(_NUMBER).distinct().collect())

    def read(self, spark: SparkSession, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of the named buckets, or of all."""
        wanted = self.folders if buckets is None else [str(number) for number in buckets]
        folders = [self.folders[number] for number in wanted if number in self.folders]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with all of one key in one partition, so that grouping them by it needs no other shuffle.

        Where nearly every row has a key of its own, grouping before the shuffle
        saves nothing, and its memory grows with the files that a task reads.
        Here the number of partitions follows the rows.  It is a multiple of the
        number of buckets, so a partition lies in one bucket.
        """
        return rows.repartition(self.count * (rows.count() // (self.count * PARTITION_ROWS) + 1), self.key)

    def rewritten(self, rows: DataFrame, buckets: Iterable[int], root: str, grouped: bool = False) -> BucketedTable:
        """The table with ``rows`` as the whole content of ``buckets``; the other buckets keep their files.

        ``grouped`` rows come from a grouping by the table's key and are written where they are.
        """
        spark, path = rows.sparkSession, versions.new_version_path(root, "buckets")
        laid_out = self.numbered(rows.select(*self.schema.names))
        if not (grouped and self.hashed == "hash"):
            laid_out = laid_out.repartition(_NUMBER)
        laid_out.write.partitionBy(_NUMBER).parquet(path)
        written = spark.read.schema(T.StructType([*self.schema.fields, T.StructField(_NUMBER, T.IntegerType())])).parquet(path)
        filled = {str(row[0]): f"{path}/{_NUMBER}={row[0]}" for row in written.select(_NUMBER).distinct().collect()}
        emptied = {str(number) for number in buckets}
        return replace(self, folders={number: place for number, place in self.folders.items() if number not in emptied} | filled)
