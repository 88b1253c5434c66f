"""Landing source backed by folders on any file system that Spark can read.

A single task cannot write a very large file, so multipart files are also supported: a folder with
the file's name that contains a marker file and parts named ``part-<number>...``. Its content is the
parts in numeric order. The ``_PARTS`` marker means they are concatenated as is. ``_HEADED_PARTS``
means each part repeats the header, as in Spark's CSV output. Only Spark lists the parts, and line
positions are derived from the part number, so there is no limit on the number of parts.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, cached_property, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from ledgerdock.runtime.metadata import collect_metadata, create_metadata_table
from ledgerdock.runtime.storage import StorageEntry, Storage
from ledgerdock.sources.landing import (
    LINES_DDL,
    LandingFile,
    collect_landing_files,
    route_files,
)

PARTS_MARKER = "_PARTS"
HEADED_PARTS_MARKER = "_HEADED_PARTS"

MIN_SPLIT_BYTES = 1 << 20
MAX_SPLIT_BYTES = 128 << 20

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1

# Treat paths literally by disabling glob expansion and partition discovery.
_LITERAL_PATH_OPTIONS = {"__globPaths__": False, "recursiveFileLookup": True}

_PART_NAME_PATTERN = r"^part-(\d+)"

_UNNUMBERED_PARTS_ERROR = (
    "each part of the file needs a number of its own; rename the parts"
)

# Files with names that Spark cannot open are read in place, through a Hadoop ViewFS link with a
# safe name. The links are per-scan options, so the file system instance must not be cached.
# RawLocalFileSystem bypasses the local checksum layer, which parses a colon as a URI scheme.
_MOUNT_TABLE = "landing"
_VIEWFS_OPTIONS = {
    "fs.viewfs.impl.disable.cache": True,
    "fs.viewfs.enable.inner.cache": False,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

FileIds = Mapping[tuple[date | None, str], int]


@dataclass(frozen=True)
class StoredFile:
    """Storage metadata for a landing file. Only multipart files have a ``marker``.

    ``part_span`` is the size of the largest part, and ``first_part`` is the lowest part number.
    """

    path: str
    folder_date: date | None
    file_name: str
    size: int = 0
    marker: str | None = None
    first_part: int = 0
    part_span: int = 0
    name_error: str | None = None

    @property
    def needs_link(self) -> bool:
        return not self.marker and not spark_can_open(self.path.rpartition("/")[2])


class LandingFolders:
    """Landing files on a file system. Create with :meth:`under`, :meth:`folder` or :meth:`file`.

    File IDs are looked up in ``ids`` by folder date and name, and default to a hash of the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        stored: Iterable[StoredFile],
        ids: FileIds | None = None,
    ):
        self.spark = spark
        self._storage = storage
        self.stored = {
            (ids or {}).get(
                (file.folder_date, file.file_name), _hash_path(file.path)
            ): file
            for file in self._with_parts_measured(list(stored))
        }

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, ids: FileIds | None = None
    ) -> "LandingFolders":
        """Create a source by recursively listing the root's ``yyyy-MM-dd`` delivery folders."""
        storage = Storage(spark, root)
        stored_files = [
            file
            for entry in storage.children(root)
            if entry.is_folder and (folder_date := _parse_folder_date(entry.path))
            for file in _walk(storage, entry.path, folder_date, nested=True)
        ]
        return cls(spark, storage, stored_files, ids)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        paths: Iterable[str],
        ids: FileIds | None = None,
    ) -> "LandingFolders":
        """Create a source from qualified paths, keeping files directly in a delivery folder."""
        storage = Storage(spark, root)
        prefix = f"{storage.entry(root).path}/"
        stored_files = []
        for path in paths:
            folder, _, name = path.removeprefix(prefix).partition("/")
            if (folder_date := _parse_folder_date(folder)) and name and "/" not in name:
                stored_files.append(
                    _to_stored_file(storage, storage.entry(path), folder_date, name)
                )
        return cls(spark, storage, filter(None, stored_files), ids)

    @classmethod
    def folder(cls, spark: SparkSession, path: str) -> "LandingFolders":
        """Create a source from the files in one folder, without recursing."""
        storage = Storage(spark, path)
        return cls(
            spark, storage, _walk(storage, path, _parse_folder_date(path), nested=False)
        )

    @classmethod
    def file(cls, spark: SparkSession, path: str) -> "LandingFolders":
        """Create a source from a single file."""
        storage = Storage(spark, path)
        entry = storage.entry(path)
        file = _to_stored_file(
            storage,
            entry,
            _parse_folder_date(entry.path.rpartition("/")[0]),
            entry.name,
        )
        if file is None:
            raise IsADirectoryError(f"{path} is a folder, not a file")
        return cls(spark, storage, [file])

    @cached_property
    def listing(self) -> DataFrame:
        """One row per file: ID, folder date, name, size in bytes, role and target table."""
        rows = [
            (file_id, f.folder_date, f.file_name, f.size)
            for file_id, f in self.stored.items()
        ]
        ddl = "file_id bigint, folder_date date, file_name string, size_bytes bigint"
        return route_files(create_metadata_table(self.spark, rows, ddl))

    @cached_property
    def files(self) -> list[LandingFile]:
        files = collect_landing_files(self.listing)
        return [
            replace(file, read_error=self.stored[file.file_id].name_error)
            for file in files
        ]

    def lines(self, files: Sequence[LandingFile]) -> DataFrame:
        """Read the lines of the files, with one task per input split."""
        groups: dict[tuple[bool, bool], dict[int, StoredFile]] = {}
        for file in files:
            stored_file = self.stored[file.file_id]
            if stored_file.size and not stored_file.name_error:
                scan_flags = stored_file.marker is not None, stored_file.needs_link
                groups.setdefault(scan_flags, {})[file.file_id] = stored_file
        scans = [self._scan(group, *scan_flags) for scan_flags, group in groups.items()]
        return reduce(
            DataFrame.union, scans or [create_metadata_table(self.spark, [], LINES_DDL)]
        )

    def _scan(
        self, files: Mapping[int, StoredFile], in_parts: bool, use_viewfs: bool
    ) -> DataFrame:
        reader = self._reader.read.options(**_LITERAL_PATH_OPTIONS)
        paths = {file_id: file.path for file_id, file in files.items()}
        if use_viewfs:
            links = {
                f"fs.viewfs.mounttable.{_MOUNT_TABLE}.link./{file_id}": self._storage.uri(
                    path
                )
                for file_id, path in paths.items()
            }
            reader = reader.options(**_VIEWFS_OPTIONS, **links)
            paths = {file_id: f"viewfs://{_MOUNT_TABLE}/{file_id}" for file_id in paths}
        metadata_df = create_metadata_table(
            self.spark,
            [
                (
                    self._storage.uri(paths[file_id]),
                    file_id,
                    f.first_part,
                    f.part_span,
                    f.marker,
                )
                for file_id, f in files.items()
            ],
            "file_path string, file_id bigint, first_part bigint, part_span bigint, marker string",
        )
        text_df = reader.text(list(paths.values()), lineSep="\n")
        repeats_header = f"marker <=> '{HEADED_PARTS_MARKER}' AND part_no > first_part"
        return (
            broadcast(metadata_df.withColumn("file_key", xxhash64("file_path")))
            .join(text_df.select(*_line_columns(in_parts)), "file_key")
            .filter(f"pos_in_part > 0 OR NOT ({repeats_header})")
            .selectExpr(
                "file_id",
                "(part_no - first_part) * part_span + pos_in_part AS line_pos",
                "value AS line_text",
            )
        )

    def _with_parts_measured(self, files: list[StoredFile]) -> list[StoredFile]:
        """Add part statistics to multipart files, using one job that collects one row per file."""
        folders = {
            self._storage.uri(file.path): file.path for file in files if file.marker
        }
        if not folders:
            return files
        parts_df = self.spark.read.load(
            list(folders.values()), "binaryFile", **_LITERAL_PATH_OPTIONS
        )
        stats_df = parts_df.groupBy(_parts_folder().cast("string").alias("folder")).agg(
            struct(
                F.sum("length").alias("size"),
                F.min(_part_number()).alias("first_part"),
                F.max("length").alias("part_span"),
                when(
                    count_distinct(_part_number()) < count("*"), _UNNUMBERED_PARTS_ERROR
                ).alias("name_error"),
            )
        )
        stats_by_path = {
            folders[uri]: row.asDict()
            for uri, row in collect_metadata(stats_df, "files")
        }
        return [replace(file, **stats_by_path.get(file.path, {})) for file in files]

    @cached_property
    def _reader(self) -> SparkSession:
        """A session configured for deterministic input splits, with one split per task.

        Spark would otherwise size and bin-pack splits based on the other files in the scan and the
        number of executors, so line positions would change between scans.
        """
        max_file_size = max(file.size for file in self.stored.values())
        bytes_per_core = max_file_size // self.spark.sparkContext.defaultParallelism
        split_bytes = min(max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
        settings = self.spark.conf.getAll | {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": str(split_bytes),
            "spark.sql.files.ignoreCorruptFiles": "false",
            "spark.sql.files.ignoreMissingFiles": "false",
        }
        session = self.spark.newSession()
        for key, value in settings.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        session.conf.unset("spark.sql.files.maxPartitionNum")
        return session


def spark_can_open(name: str) -> bool:
    """Check a file name: Spark skips hidden files, and Hadoop parses a colon as a URI scheme."""
    return not name.startswith(("_", ".")) and ":" not in name


def publish_file(storage: Storage, parts_folder: str, target: str) -> None:
    """Publish a folder of part files written by this run as ``target``, with a single rename."""
    visible_entries = (
        entry for entry in storage.iterate(parts_folder) if spark_can_open(entry.name)
    )
    parts = list(islice(visible_entries, 2))
    if len(parts) == 1 and spark_can_open(target.rpartition("/")[2]):
        storage.rename(parts[0].path, target)
    else:
        storage.write_text(f"{parts_folder}/{PARTS_MARKER}", "")
        storage.rename(parts_folder, target)


def _walk(
    storage: Storage, folder: str, day: date | None, nested: bool, prefix: str = ""
) -> Iterator[StoredFile]:
    for entry in storage.children(folder):
        if file := _to_stored_file(storage, entry, day, prefix + entry.name):
            yield file
        elif nested:
            yield from _walk(storage, entry.path, day, nested, f"{prefix}{entry.name}/")


def _to_stored_file(
    storage: Storage, entry: StorageEntry, day: date | None, name: str
) -> StoredFile | None:
    """Convert a storage entry to a StoredFile, or return None for a folder without a marker."""
    if not entry.is_folder:
        return StoredFile(entry.path, day, name, entry.size)
    for marker in (HEADED_PARTS_MARKER, PARTS_MARKER):
        if storage.exists(f"{entry.path}/{marker}"):
            return StoredFile(entry.path, day, name, marker=marker)
    return None


def _parts_folder() -> Column:
    """Return a part file's parent path, sliced as bytes to avoid scanning the string."""
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    return path.cast("binary").substr(
        lit(1), octet_length(path) - octet_length(name) - 1
    )


def _part_number() -> Column:
    return regexp_extract("_metadata.file_name", _PART_NAME_PATTERN, 1).try_cast(
        "bigint"
    )


@cache
def _line_columns(in_parts: bool) -> tuple[Column, ...]:
    """Return columns for a line's text, file path hash, part number and position in the part.

    A split contains the lines that start after its first byte, up to its end, and every line is at
    least one byte long. Positions counted from the split's offset never overlap the next split.
    """
    split_start = col("_metadata.file_block_start")
    index_in_split = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    position = when(split_start > 0, split_start + 1).otherwise(0) + index_in_split
    return (
        col("value"),
        xxhash64(_parts_folder() if in_parts else "_metadata.file_path").alias(
            "file_key"
        ),
        (_part_number() if in_parts else lit(0)).alias("part_no"),
        position.alias("pos_in_part"),
    )


def _parse_folder_date(path: str) -> date | None:
    try:
        return date.fromisoformat(path.rstrip("/").rpartition("/")[2])
    except ValueError:
        return None


def _hash_path(path: str) -> int:
    return int.from_bytes(hashlib.sha256(path.encode()).digest()[:8], "big") >> 1
