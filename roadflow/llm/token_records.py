"""Store token ids as length-delimited binary records, with an offset index for random access.

Each document is one record with TFRecord framing. All numbers are little-endian:

    frame   = length: uint64, masked CRC-32C of the length, payload, masked CRC-32C of the payload
    payload = doc_id: int64, bytes per id: uint32, token ids: uint16 or uint32

Documents are sorted by ascending `doc_id` across the `part-*.tfrecord` files, in file name order.
The Parquet table `index` is written last, so its presence marks the folder as complete.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.arrays import to_binary_array, lengths_to_bounds
from roadflow.llm.corpus import (
    estimate_group_count,
    deduplicate_by_key,
    estimate_row_bytes,
)
from roadflow.llm.crc32c import masked_crc32c
from roadflow.llm.encoding import TOKEN_ID_DTYPE, load_encoder
from roadflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    slice_by_weight,
    map_partitions,
    partition_filename,
    split_batches,
    get_task_count,
)
from roadflow.sources.files import create_folder, open_file, publishing
from roadflow.sources.folder import Folder
from roadflow.sources.scratch import materialize

_LENGTH_PREFIX = struct.Struct("<Q")
_PAYLOAD_HEADER = struct.Struct("<qI")
_CHECKSUM_BYTES = 4
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, n_bytes long, start long, n_tokens long"
)
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def frame(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length prefix and checksums."""
    lengths = [_LENGTH_PREFIX.pack(len(payload)) for payload in payloads]
    parts = zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads))
    return list(map(b"".join, parts))


def _serialise(documents: pa.RecordBatch, tokenizer: str, end_id: int):
    """Encode the documents and return their payloads and token counts."""
    encoder = load_encoder(tokenizer)
    ids, bounds = encoder.encode(documents["text"]).ended_with(end_id)
    if max(encoder.largest_id, end_id) < 1 << 16:
        ids = ids.astype("<u2")
    payloads = [
        _PAYLOAD_HEADER.pack(doc_id, ids.itemsize) + ids[start:end].tobytes()
        for doc_id, (start, end) in zip(
            documents["doc_id"].to_pylist(), pairwise(bounds)
        )
    ]
    return payloads, np.diff(bounds)


def _fetch_frames(folder: str, entries: pa.RecordBatch) -> list[bytes]:
    """Read the frames for the given index entries, coalescing adjacent ranges into one request."""
    files = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    frames = [b""] * entries.num_rows
    for file_index, filename in enumerate(files.dictionary.to_pylist()):
        rows = np.flatnonzero(files.indices.to_numpy() == file_index)
        rows = rows[np.argsort(offsets[rows])]
        split_points = np.flatnonzero(np.diff(offsets[rows]) != sizes[rows[:-1]]) + 1
        with open_file(f"{folder}/{filename}") as file:
            for run in np.split(rows, split_points):
                data = file.read_at(sizes[run].sum(), offsets[run[0]])
                for row, (start, end) in zip(
                    run.tolist(), pairwise(lengths_to_bounds(sizes[run]))
                ):
                    frames[row] = data[start:end]
    return frames


def _read_entries(folder: str, entries: pa.RecordBatch) -> Columns:
    frames = _fetch_frames(folder, entries)
    payloads = [
        record[_LENGTH_PREFIX.size + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
        for record in frames
    ]
    doc_ids, ids = [], []
    for row, (actual, expected, payload) in enumerate(
        zip(frames, frame(payloads), payloads)
    ):
        if actual != expected:
            location = (
                f"byte {entries['offset'][row]} of {folder}/{entries['file'][row]}"
            )
            raise OSError(f"the record at {location} is damaged")
        doc_id, bytes_per_id = _PAYLOAD_HEADER.unpack_from(payload)
        doc_ids.append(doc_id)
        ids.append(
            np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEADER.size)
        )
    counts = np.fromiter(map(len, ids), np.int64)
    return {
        "doc_id": doc_ids,
        "start": entries["start"],
        "n_tokens": counts,
        "token_ids": to_binary_array(
            np.concatenate(ids, dtype=TOKEN_ID_DTYPE), lengths_to_bounds(counts)
        ),
    }


class TokenRecords:
    """Record files and their index in the folder `path`. The folder can be moved as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path).qualified_path()

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer: str,
        end_id: int,
        files: int | None = None,
    ) -> "TokenRecords":
        """Encode each `text` with the vocabulary file `tokenizer`, append `end_id`, and write it.

        Writes up to `files` files to the new folder `path`; the default limits each file to about
        256 MB of text. A null or empty text is encoded as just `end_id`. Rows with a null `doc_id`
        are dropped, duplicates of a `doc_id` keep the maximum text, and other columns are ignored.
        Empty input produces an empty index.
        """
        spark = documents.sparkSession
        folder = create_folder(spark, path)

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            if (first_batch := next(batches, None)) is None:
                return
            filename = partition_filename(".tfrecord")
            byte_offset = 0
            token_offset = 0
            with publishing(f"{folder}/{filename}") as file:
                for batch in split_batches(chain([first_batch], batches)):
                    payloads, counts = _serialise(batch, tokenizer, end_id)
                    frames = frame(payloads)
                    file.write(b"".join(frames))
                    sizes = np.fromiter(map(len, frames), np.int64)
                    yield {
                        "doc_id": batch["doc_id"],
                        "file": [filename] * batch.num_rows,
                        "offset": byte_offset + lengths_to_bounds(sizes)[:-1],
                        "n_bytes": sizes,
                        "start": token_offset + lengths_to_bounds(counts)[:-1],
                        "n_tokens": counts,
                    }
                    byte_offset, token_offset = (
                        byte_offset + sizes.sum(),
                        token_offset + counts.sum(),
                    )

        deduped_df = deduplicate_by_key(documents, "doc_id", "text")
        files = files or get_task_count(
            spark, estimate_group_count(deduped_df, estimate_row_bytes(), SLICE_BYTES)
        )
        sorted_df = deduped_df.repartitionByRange(files, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        entries = materialize(
            map_partitions(sorted_df, write_partition, _INDEX_SCHEMA), "record-offsets"
        )
        # The window is unpartitioned, but it only processes one row per file.
        preceding_files = Window.orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        base_offsets = entries.groupBy("file").agg(
            F.sum(F.sum("n_tokens")).over(preceding_files).alias("base")
        )
        index = entries.join(base_offsets, "file").withColumn(
            "start", F.expr("start + nvl(base, 0)")
        )
        index = index.select(*entries.columns).sortWithinPartitions("doc_id")
        index.write.parquet(f"{folder}/index")
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return one row per `doc_id`: its frame's `file`, `offset` and `n_bytes`, its `n_tokens`,
        and `start`, the total number of tokens in all preceding documents."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._folder}/index")

    def read(
        self, entries: DataFrame | None = None, shuffle_seed: int | None = None
    ) -> DataFrame:
        """Read records as `doc_id`, `start`, `n_tokens` and little-endian 32-bit `token_ids`.

        `entries` selects the index rows to read, by default all. Records are returned in file
        order, or in a random order determined by `shuffle_seed`; only the index is shuffled, never
        the token ids. A record with an invalid length or checksum fails the job.
        """
        folder = self._folder

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row_slice in slice_by_weight(
                    batch["n_bytes"].to_numpy(), SLICE_BYTES
                ):
                    yield _read_entries(folder, batch[row_slice])

        entries = self.index() if entries is None else entries
        entries = entries.select("doc_id", "file", "offset", "n_bytes", "start")
        sort_keys = [F.col("doc_id")]
        if shuffle_seed is not None:
            sort_keys.insert(0, F.xxhash64("doc_id", F.lit(shuffle_seed)))
        # Index entries are tiny compared to their records, so use the file count for parallelism.
        n_partitions = max(1, entries.select("file").distinct().count())
        sorted_df = entries.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return map_partitions(sorted_df, read_records, _RECORDS_SCHEMA)
