"""Incremental ingestion of files as they arrive in the landing folders."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerdock.loading.backfill import Backfill
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.runtime.storage import Storage
from ledgerdock.sources.folders import FileIds, LandingFolders
from ledgerdock.streaming.job import StreamJob

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark ignores files a week older than the newest, and copies may keep an old mtime.
_MAX_FILE_AGE = "36500d"


class LandingWatcher(StreamJob):
    """Loads each data file under ``landing_root`` exactly once, or records why it was rejected.

    Only the paths of new files are streamed, because a streaming CSV source has a single schema
    and cannot reject a whole file for one invalid value. Producers must publish files atomically
    by writing to a temporary name and renaming. Each batch opens only the paths it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        folder: str,
        schemas: Mapping[str, StructType],
        ids: FileIds | None = None,
        rules: LoadRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self._root = landing_root
        self._ids = ids
        self.tables = Backfill(spark, folder, schemas, rules)

    def watch(self, **trigger) -> StreamingQuery:
        self.record_empty_files()
        files_df = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_DDL)
            .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
            .load(self._root)
        )
        return self.start(files_df.select("path"), **trigger)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark lists part files individually. The logical file is two levels below the root.
        depth = (
            len(Storage(self.spark, self._root).entry(self._root).path.split("/")) + 2
        )
        paths_df = batch_df.select(substring_index("path", "/", depth))
        self._load(
            path for (path,) in collect_metadata(paths_df.distinct(), "new files")
        )

    def record_empty_files(self) -> None:
        """Reject zero-byte files, which Spark's file source skips. Runs once on every start."""
        all_files = LandingFolders.under(self.spark, self._root).stored.values()
        self._load(file.path for file in all_files if not file.size)

    def _load(self, paths: Iterable[str]) -> None:
        landing = LandingFolders.at(self.spark, self._root, paths, self._ids)
        if landing.stored:
            self.tables.run(landing)
