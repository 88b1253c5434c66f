"""Deliveries archived as two Parquet tables: ``landing_files`` and ``landing_lines``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.runtime.storage import Storage
from ledgerdock.runtime.workspace import new_scratch_path
from ledgerdock.sources.folders import FileIds, LandingFolders, publish_file
from ledgerdock.sources.landing import (
    LINES_DDL,
    LandingFile,
    collect_landing_files,
    of_files,
    route_files,
)

FILES_DDL = (
    "file_id bigint, folder_date date, file_name string, arrived_at timestamp_ntz"
)

# A restored file is split into parts only at multiples of this many line positions.
PART_ALIGNMENT = 1 << 21


class LandingArchive:
    """The archive in ``data_dir``. It can be read in place or restored as files in folders."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.listing = route_files(
            spark.read.schema(FILES_DDL).parquet(f"{data_dir}/landing_files.parquet")
        )
        self.all_lines = spark.read.schema(LINES_DDL).parquet(
            f"{data_dir}/landing_lines.parquet"
        )

    @cached_property
    def files(self) -> list[LandingFile]:
        return collect_landing_files(self.listing)

    @property
    def ids(self) -> FileIds:
        return {(file.folder_date, file.file_name): file.file_id for file in self.files}

    def lines(self, files: Sequence[LandingFile]) -> DataFrame:
        return of_files(self.all_lines, files)

    def files_by_arrival(self) -> list[LandingFile]:
        arrival_times = dict(
            collect_metadata(self.listing.select("file_id", "arrived_at"), "files")
        )
        return sorted(
            self.files, key=lambda file: (arrival_times[file.file_id], file.file_id)
        )

    def unpack(self, files: Sequence[LandingFile]) -> "UnpackedFiles":
        """Stage the files' contents in scratch storage for delivery.

        Lines are range-partitioned, so a large file is written in parallel as multiple part files.
        """
        folder = new_scratch_path(self.spark, "unpacked")
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            self.lines(files)
            .repartitionByRange(
                num_partitions, "file_id", expr(f"line_pos div {PART_ALIGNMENT}")
            )
            .sortWithinPartitions("file_id", "line_pos")
            .select("file_id", "line_text")
            .write.partitionBy("file_id")
            .option("maxRecordsPerFile", 0)
            .text(folder, compression="none", lineSep="\n")
        )
        return UnpackedFiles(Storage(self.spark, folder), folder)

    def restored(self, files: Sequence[LandingFile]) -> LandingFolders:
        """Restore the files to a new scratch folder and return its listing, preserving file IDs."""
        root = new_scratch_path(self.spark, "landing")
        self.unpack(files).deliver(files, root)
        return LandingFolders.under(self.spark, root, self.ids)


@dataclass(frozen=True)
class UnpackedFiles:
    """Archived files that have been staged but not yet moved to their final paths."""

    storage: Storage
    folder: str

    def deliver(self, files: Sequence[LandingFile], root: str) -> None:
        """Atomically move each file to ``root/<folder date>/<file name>``."""
        self.storage.make_folder(root)
        for file in files:
            parts_folder = f"{self.folder}/file_id={file.file_id}"
            if not self.storage.exists(parts_folder):
                self.storage.write_text(f"{parts_folder}/part-empty", "")
            target = f"{root}/{file.folder_date}/{_validate_file_name(file.file_name)}"
            publish_file(self.storage, parts_folder, target)


def _validate_file_name(file_name: str) -> str:
    if any(segment in ("", ".", "..") for segment in file_name.split("/")):
        raise ValueError(
            f"The archived name {file_name!r} is not a path within its folder"
        )
    return file_name
