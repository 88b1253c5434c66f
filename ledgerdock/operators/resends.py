"""Detection of resent files by content, regardless of file name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    concat_ws,
    conv,
    count,
    first,
    sha2,
    substring,
    xxhash64,
)

from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.sources.csv_rows import BLOCK_SPAN, number_lines
from ledgerdock.sources.landing import of_files

# SHA-256 digests are summed in chunks of this many hex digits, so each chunk fits in a bigint.
_HASH_CHUNK_DIGITS = 15
_NUM_HASH_CHUNKS = 4


def find_resent_files(
    files: DataFrame, lines: DataFrame, block_span: int = BLOCK_SPAN
) -> DataFrame:
    """Return files with the same lines, in the same order, as a file that arrived earlier.

    A cheap order-independent checksum rules out most files without shuffling their lines. For the
    remaining candidates, each line is hashed with its line number and the SHA-256 digests are
    summed. Both checksums support partial aggregation, so no task has to hold an entire file.
    """
    candidate_files = collect_metadata(
        lines.groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            bit_xor(xxhash64("line_text")).alias("digest"),
        )
        .join(files, "file_id", "left_semi")
        .withColumn(
            "alike", count("*").over(Window.partitionBy("line_count", "digest"))
        )
        .filter("alike > 1"),
        "files",
    )
    hash_chunks = [
        conv(
            substring("sha", 1 + i * _HASH_CHUNK_DIGITS, _HASH_CHUNK_DIGITS), 16, 10
        ).cast("decimal(28)")
        for i in range(_NUM_HASH_CHUNKS)
    ]
    arrival_window = Window.partitionBy("line_count", "digest").orderBy(
        "arrived_at", "file_id"
    )
    return (
        number_lines(of_files(lines, candidate_files), "line_no", block_span)
        .withColumn("sha", sha2(concat_ws(":", "line_no", "line_text"), 256))
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            array(*map(F.sum, hash_chunks)).alias("digest"),
        )
        .join(files, "file_id")
        .withColumn("original_file_id", first("file_id").over(arrival_window))
        .filter("file_id <> original_file_id")
        .select("file_id", "folder_date", "file_name", "original_file_id", "line_count")
    )
