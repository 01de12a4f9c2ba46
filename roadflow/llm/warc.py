"""Read and write WARC archives as a table of chunks, without buffering whole records in memory.

A record consists of the rows that share a `record_id`. Concatenating their `data` in order of the
zero-based `chunk_no` gives the payload. Chunk 0 also has the WARC `headers`, the `http_head` that
precedes the payload, and the payload size in `payload_bytes`. `read_chunks` produces rows in this
format and `write_archives` consumes them.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.corpus import estimate_group_count
from roadflow.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    partition_filename,
    split_batches,
    get_task_count,
)
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.files import create_folder, open_file, publishing
from roadflow.sources.scratch import materialize

CHUNK_BYTES = 64 << 10

_CHUNK_TYPES = {
    "archive": "string",
    "record_no": "long",
    "record_id": "string",
    "chunk_no": "long",
    "headers": "map<string, string>",
    "http_head": "binary",
    "payload_bytes": "long",
    "data": "binary",
    "running_sha1": "string",
}
_MAX_HEAD_BYTES = 1 << 20
# Estimated overhead per chunk in bytes, so that empty records count towards file and batch sizes.
_CHUNK_ALLOWANCE = 1024
# Parts of header names that the WARC standard writes in upper case.
_ACRONYMS = ("WARC", "ID", "IP", "URI")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_HEX_DIGEST_LENGTH = len("sha1:") + 40


def _build_header_block(first_chunk: dict) -> bytes:
    """Build a record's WARC version line and header fields from its first chunk."""
    derived_headers = ("warc-record-id", "content-length")
    fields = {"WARC-Record-ID": f"<{first_chunk['record_id']}>"}
    for name, value in first_chunk["headers"] or []:
        if value is not None and name.lower() not in derived_headers:
            fields[name] = value.replace("\r", "%0D").replace("\n", "%0A")
    digest = fields.get("WARC-Payload-Digest", "")
    if digest.startswith("sha1:") and len(digest) == _HEX_DIGEST_LENGTH:
        # Replay tools expect Base32 digests.
        encoded = base64.b32encode(bytes.fromhex(digest.removeprefix("sha1:")))
        fields["WARC-Payload-Digest"] = f"sha1:{encoded.decode()}"
    fields["Content-Length"] = (
        len(first_chunk["http_head"] or b"") + first_chunk["payload_bytes"]
    )
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode()


def _write_record(chunks: Iterator[dict], archive: BinaryIO, level: int) -> None:
    """Stream one record to the archive as a separate gzip member."""
    first_chunk = next(chunks)
    if first_chunk["payload_bytes"] is None:
        raise ValueError(f"record {first_chunk['record_id']} lacks its first chunk")
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    archive.write(
        compressor.compress(
            _build_header_block(first_chunk) + (first_chunk["http_head"] or b"")
        )
    )
    bytes_written = 0
    for _, duplicates in groupby(chain([first_chunk], chunks), itemgetter("chunk_no")):
        data = next(duplicates)["data"] or b""
        archive.write(compressor.compress(data))
        bytes_written += len(data)
    if bytes_written != first_chunk["payload_bytes"]:
        raise ValueError(
            f"the chunks of record {first_chunk['record_id']} do not add up to its payload"
        )
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def write_archives(
    chunks: DataFrame, path: str, archives: int | None = None, level: int = 3
) -> DataFrame:
    """Write chunks to the new folder `path`, and return each `archive` with its `n_records`.

    Writes up to `archives` files, gzipped at `level`. By default the input size is estimated first
    to limit each file to about 256 MB of chunks, unless a single record is larger. Chunks are
    deduplicated and null `data` is treated as empty. Null header values and rows with a null
    `record_id` are dropped. A record with a missing chunk fails the job. Empty input produces no
    archives. The returned manifest is also stored in `_manifest`.
    """
    spark = chunks.sparkSession
    folder = create_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row for batch in split_batches(batches, "data") for row in batch.to_pylist()
        )
        if first_row := next(rows, None):
            filename = partition_filename(".warc.gz")
            n_records = 0
            with publishing(f"{folder}/{filename}") as archive:
                for _, record_chunks in groupby(
                    chain([first_row], rows), itemgetter("record_id")
                ):
                    _write_record(record_chunks, archive, level)
                    n_records += 1
            yield {"archive": [f"{folder}/{filename}"], "n_records": [n_records]}

    input_df = chunks.select(
        "record_id", "chunk_no", "headers", "http_head", "payload_bytes", "data"
    )
    input_df = input_df.filter("record_id IS NOT NULL")
    row_bytes = F.coalesce(F.octet_length("data"), F.lit(0)) + _CHUNK_ALLOWANCE
    archives = archives or get_task_count(
        spark, estimate_group_count(input_df, row_bytes, SLICE_BYTES)
    )
    sorted_df = input_df.repartition(archives, "record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    manifest = map_partitions(
        sorted_df, write_partition, "archive string, n_records long"
    )
    manifest.write.parquet(f"{folder}/_manifest/archives")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/archives")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the URI of each `archive` under `path`, without opening the files."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(path, "binaryFile", **options).select(
        F.col("path").alias("archive")
    )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, but at most `max_bytes`."""
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(block)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers with canonical name casing, or return None at EOF."""
    while (version := stream.readline(_MAX_HEAD_BYTES)).isspace():
        continue
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    headers, name = {}, ""
    for line in (
        _read_header_block(stream, _MAX_HEAD_BYTES).decode(errors="replace").split("\n")
    ):
        if line.startswith((" ", "\t")) and name:
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            parts = name.title().split("-")
            name = "-".join(
                part.upper() if part.upper() in _ACRONYMS else part for part in parts
            )
            headers[name] = value.strip()
    return headers


def _stream_chunks(uri: str, stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield an archive's chunk rows. A missing record id defaults to `<uri>#<record_no>`."""
    for record_no, headers in enumerate(iter(lambda: _read_headers(stream), None)):
        if not headers.get("Content-Length", "").isdigit():
            raise ValueError("a record does not state its length")
        record_id = (
            headers.get("WARC-Record-ID", "").strip("<>") or f"{uri}#{record_no}"
        )
        remaining = int(headers["Content-Length"])
        is_http = headers.get("Content-Type", "").startswith("application/http")
        http_head = (
            _read_header_block(stream, min(remaining, _MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        remaining -= len(http_head)
        metadata = (headers, http_head, remaining)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise ValueError("the last record is cut off")
            digest.update(data)
            yield uri, record_no, record_id, chunk_no, *metadata, data, digest.hexdigest()
            metadata = (None, None, None)
            remaining = remaining - len(data)
            if not remaining:
                break


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[Columns]:
    with open_file(uri) as raw:
        is_gzipped = raw.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        raw.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(raw, "gzip") if is_gzipped else raw, 1 << 20
        )
        rows, batch_bytes = [], 0
        for row in _stream_chunks(uri, stream, chunk_bytes):
            rows.append(row)
            batch_bytes += len(row[-2]) + _CHUNK_ALLOWANCE
            if batch_bytes >= SLICE_BYTES:
                yield dict(zip(_CHUNK_TYPES, zip(*rows)))
                rows, batch_bytes = [], 0
        if rows:
            yield dict(zip(_CHUNK_TYPES, zip(*rows)))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream each `archive`, plain or gzipped, as chunks of at most `chunk_bytes`.

    Every row also has its source `archive`, its `record_no` within that archive, and
    `running_sha1`: the digest of the payload up to the end of that chunk. An empty payload produces
    one empty chunk. Archive URIs are deduplicated, and a corrupt archive fails the job with its URI
    in the error message.
    """

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            try:
                yield from _read_archive(uri, chunk_bytes)
            except (OSError, ValueError) as error:
                raise OSError(f"cannot read {uri}: {error}") from error

    uris_df = archives.select("archive").dropna().distinct()
    # Without an explicit partition count, Spark would coalesce these few small rows into one task.
    uris_df = uris_df.repartitionByRange(max(1, uris_df.count()), "archive")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHUNK_TYPES.items()
    )
    return map_partitions(uris_df, read_archives, schema)


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Aggregate `read_chunks` output to one row per record, with its payload size and SHA-1.

    The columns are `record_id`, `record_type`, `target_uri`, `refers_to`, `n_chunks`,
    `payload_bytes` and `payload_digest`. A revisit record takes the last two from the record that
    it refers to, or has nulls if that record is not in `chunks`.
    """
    chunk_metadata = chunks.select(
        "archive",
        "record_no",
        "record_id",
        "chunk_no",
        "running_sha1",
        F.octet_length("data").alias("size"),
        F.col("headers")["WARC-Type"].alias("record_type"),
        F.col("headers")["WARC-Target-URI"].alias("target_uri"),
        F.btrim(F.col("headers")["WARC-Refers-To"], F.lit("<>")).alias("refers_to"),
    )
    header_columns = ("record_type", "target_uri", "refers_to")
    payload = F.struct(
        F.sum("size").alias("payload_bytes"),
        F.max_by("running_sha1", "chunk_no").alias("payload_digest"),
    )
    records = chunk_metadata.groupBy("archive", "record_no", "record_id").agg(
        *[F.max(name).alias(name) for name in header_columns],
        F.count("*").alias("n_chunks"),
        payload.alias("payload"),
    )
    records = materialize(records, "warc-records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_by_id = records.filter(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to")
    )
    revisits = records.filter(is_revisit).drop("payload")
    revisits = join_skewed_lookup(
        revisits,
        originals_by_id.agg(F.max("payload").alias("payload")),
        "refers_to",
        how="left",
    )
    resolved_df = records.filter(~is_revisit).unionByName(revisits)
    return resolved_df.select("record_id", *header_columns, "n_chunks", "payload.*")
