"""A Parquet table with write-once partitions, for idempotent job retries."""

from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ledgerdock.runtime.storage import Storage, TemporaryFolder


class WriteOnceTable:
    """A plain Parquet directory, partitioned by an integer key such as a batch ID or file ID.

    Rows are written to a hidden staging directory that readers ignore, then committed as a
    partition with a single rename. A partition is therefore either complete or absent, and a retry
    after a crash skips it if it exists. Like Spark's streaming checkpoints, this requires storage
    with atomic renames.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, key: str
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._storage = Storage(spark, folder)
        self._storage.make_folder(folder)

    def keys(self) -> list[int]:
        """Return the existing partition keys in ascending order."""
        name_parts = (
            entry.name.partition("=") for entry in self._storage.children(self.folder)
        )
        return sorted(int(value) for name, _, value in name_parts if name == self.key)

    def next_key(self) -> int:
        """Find the next unused key without listing partitions. Assumes contiguous keys from 0."""
        bound = 1
        while self.has(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound), True, bound // 2, key=lambda key: not self.has(key)
        )

    def has(self, key: int) -> bool:
        return self._storage.exists(self._path(key))

    def read(self, keys: Iterable[int] | None = None) -> DataFrame:
        """Read the existing partitions, optionally limited to ``keys``. The key column is last."""
        schema = StructType([*self.schema, StructField(self.key, LongType())])
        paths = (
            [self.folder]
            if keys is None
            else [self._path(k) for k in keys if self.has(k)]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def partition(self, key: int) -> DataFrame:
        """Read a single partition, without the key column."""
        return self.spark.read.schema(self.schema).parquet(self._path(key))

    def write(self, key: int, rows: DataFrame) -> None:
        """Write ``rows`` as a partition, unless it already exists."""
        if not self.has(key):
            with TemporaryFolder(self.spark, self.folder, "staging") as staging_dir:
                rows.to(self.schema).write.parquet(f"{staging_dir}/rows")
                self.adopt(key, f"{staging_dir}/rows")

    def adopt(self, key: int, staging_path: str) -> None:
        """Commit a staged Parquet directory as a partition, unless the partition already exists."""
        if not self.has(key):
            self._storage.rename(staging_path, self._path(key))

    def _path(self, key: int) -> str:
        return f"{self.folder}/{self.key}={key}"
