"""Token ids stored as fixed-length sequences in Arrow IPC files, for zero-copy random access.

A dataset is a folder of ``.arrow`` files with a Parquet ``index``. Each file contains complete
documents, each terminated by an end-of-document id, concatenated and split into rows:

=================  ===========================================================================
``input_ids``      Fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary needs them
``mask``           Fixed-size list of booleans, false for the padding at the end of a file
``doc_ids``        Ids of the documents that end in this row
``doc_ends``       Exclusive end offset of each of those documents, including its end id
=================  ===========================================================================

Files are uncompressed and all batches except the last are the same size, so any row of a
memory-mapped file can be located directly from its index.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, xxhash64

from ledgerdock.llm.columns import sanitize_text
from ledgerdock.llm.copies import deduplicate_with_counts
from ledgerdock.llm.ordering import range_partition_id
from ledgerdock.llm.tokenizing import Encoder, Vocabulary, worker_encoder
from ledgerdock.runtime.session import get_shuffle_partitions
from ledgerdock.runtime.storage import Storage

_TOKENS_PER_BATCH = 1 << 20
_FILE_STATS_DDL = "file string, documents long, tokens long, sequences long"


@dataclass(frozen=True)
class SequenceLayout:
    """The end-of-document token id, sequence length and padding token id of a dataset."""

    end_id: int
    length: int = 2048
    pad_id: int = 0

    @property
    def batch_tokens(self) -> int:
        return max(1, _TOKENS_PER_BATCH // self.length) * self.length


class SequenceFile:
    """Random-access reader over a local memory-mapped token file, for use in a training loop."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(pa.memory_map(path))
        self._batch_rows = self._reader.get_batch(0).num_rows

    def __len__(self) -> int:
        num_full_batches = self._reader.num_record_batches - 1
        return (
            num_full_batches * self._batch_rows
            + self._reader.get_batch(num_full_batches).num_rows
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and mask as zero-copy views of the file."""
        batch_no, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_no)
        return batch["input_ids"][row].values, batch["mask"][row].values


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: SequenceLayout,
    files: int | None = None,
) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order to a new folder, and return its index.

    The index lists each ``file`` with its ``documents``, ``tokens`` and ``sequences`` counts, plus
    ``first_token`` and ``first_sequence``, the cumulative totals of all preceding files. It is
    written last, so its presence marks the dataset as complete. ``files`` caps the file count and
    defaults to the number of shuffle partitions. Each task writes to a temporary file and renames
    it on completion, and retries are idempotent.

    Null or empty text produces only the end id, and text is never truncated. Null ids sort first
    and ties are broken by a hash of the text. Duplicate rows are all written, split across tasks as
    needed. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    storage = Storage(spark, path)
    if storage.exists(path):
        raise FileExistsError(path)
    storage.make_folder(path)
    folder = storage.entry(path).path
    files = files or get_shuffle_partitions(spark)
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    deduplicated = deduplicate_with_counts(texts_df, "doc_id")
    tie_breaker = xxhash64("text", nullif("copy_no", lit(1)))
    file_stats_df = (
        deduplicated.unfold(deduplicated.rows)
        .withColumn(
            "file_no", range_partition_id(texts_df, "doc_id", tie_breaker, files)
        )
        .repartitionById(files, "file_no")
        .sortWithinPartitions("doc_id", tie_breaker)
        .mapInArrow(partial(_write_file, folder, vocabulary, layout), _FILE_STATS_DDL)
    )
    # A single-partition window is safe here: it has one row per file, so at most ``files`` rows.
    cumulative_window = Window.partitionBy(lit(0)).orderBy("file")
    file_stats_df.select(
        "*",
        (F.sum("tokens").over(cumulative_window) - col("tokens")).alias("first_token"),
        (F.sum("sequences").over(cumulative_window) - col("sequences")).alias(
            "first_sequence"
        ),
    ).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset as one row per document, with ``doc_id``, ``start`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` includes the end id and is binary:
    little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    folder = Storage(spark, path).entry(path).path
    index_df = spark.read.parquet(f"{folder}/index").select("file", "first_token")
    return index_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_files, folder), "doc_id long, start long, ids binary"
    )


def _write_file(
    folder: str,
    vocabulary: Vocabulary,
    layout: SequenceLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{first_batch['file_no'][0].as_py():08d}.arrow"
    filesystem, base_path = _resolve_filesystem(folder)
    temp_path = f"{base_path}/.{file_name}-{uuid.uuid4().hex}"
    output_batches = _sequence_batches(
        chain([first_batch], batches), worker_encoder(vocabulary), layout
    )
    first_output_batch = next(output_batches)
    stats = {"file": file_name, "documents": 0, "tokens": 0, "sequences": 0}
    with filesystem.open_output_stream(temp_path) as sink:
        with pa.ipc.new_file(sink, first_output_batch.schema) as writer:
            for batch in chain([first_output_batch], output_batches):
                writer.write_batch(batch)
                stats["documents"] += len(batch["doc_ids"].values)
                stats["tokens"] += batch["mask"].values.true_count
                stats["sequences"] += batch.num_rows
    filesystem.move(temp_path, f"{base_path}/{file_name}")
    yield pa.RecordBatch.from_pylist([stats])


def _sequence_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, layout: SequenceLayout
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split the stream into fixed-size batches. The last may be smaller."""
    max_token_id = max(encoder.size - 1, layout.end_id, layout.pad_id)
    stream = np.empty(0, np.uint16 if max_token_id < 1 << 16 else np.uint32)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    batch_tokens = layout.batch_tokens
    for batch in batches:
        for row_slice, ids, offsets in encoder.encode(batch["text"]):
            terminated_ids = np.insert(
                ids.astype(stream.dtype), offsets[1:], layout.end_id
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][row_slice]])
            doc_ends = np.append(
                doc_ends, len(stream) + offsets[1:] + np.arange(1, len(offsets))
            )
            stream = np.append(stream, terminated_ids)
            while len(stream) >= batch_tokens:
                num_docs = np.searchsorted(doc_ends, batch_tokens, "right")
                yield _build_sequence_batch(
                    stream[:batch_tokens],
                    doc_ids[:num_docs],
                    doc_ends[:num_docs],
                    layout,
                )
                stream = stream[batch_tokens:]
                doc_ids = doc_ids[num_docs:]
                doc_ends = doc_ends[num_docs:] - batch_tokens
    if len(stream):
        yield _build_sequence_batch(stream, doc_ids, doc_ends, layout)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: SequenceLayout
) -> pa.RecordBatch:
    padding = (0, -len(ids) % layout.length)
    padded = np.pad(ids, padding, constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    row_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, layout.length), "right"
    )
    ends_in_row = ((doc_ends - 1) % layout.length + 1).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, layout.length),
            "mask": pa.FixedSizeListArray.from_arrays(mask, layout.length),
            "doc_ids": pa.ListArray.from_arrays(row_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(row_offsets, ends_in_row),
        }
    )


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{base_path}/{entry['file']}") as source:
            yield from _read_documents(pa.ipc.open_file(source), entry["first_token"])


def _read_documents(
    reader: pa.ipc.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each batch, buffering any partial document for the next."""
    stream = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = (
            batch["doc_ends"].flatten().to_numpy()
            + row_indices * batch["mask"].type.list_size
        )
        offsets = np.append(0, len(stream) + doc_ends)
        ids = batch["input_ids"].flatten().filter(batch["mask"].flatten())
        stream = np.concatenate([stream, ids.to_numpy()], dtype="<u4")
        buffers = [
            None,
            pa.py_buffer((offsets * 4).astype(np.int32)),
            pa.py_buffer(stream),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_ends), buffers),
            }
        )
        stream = stream[offsets[-1] :]
        start = start + int(offsets[-1])


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
