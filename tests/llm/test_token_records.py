"""Test binary token records: checksums, TFRecord framing, ordering and shuffled reads."""

import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.crc32c import crc32c
from roadflow.llm.encoding import TOKEN_ID_DTYPE, tokenizer_path
from roadflow.llm.queries import WORD_VOCABULARY
from roadflow.llm.token_records import TokenRecords
from tests.llm.samples import (
    deduplicate_by_id,
    corpus,
    make_edge_case_rows,
    reference_token_ids,
    random_text,
)


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def append_checksum(message: bytes) -> bytes:
    checksum = bitwise_crc32c(message)
    return message + struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
    )


def write_token_records(spark, rows, path, end_id=2) -> TokenRecords:
    vocabulary = tokenizer_path(WORD_VOCABULARY)
    return TokenRecords.write(
        corpus(spark, rows), f"{path}/out", vocabulary, end_id, files=4
    )


def make_short_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (doc_id, random_text(rng, rng.randrange(40)))
        for doc_id in rng.sample(range(999), 100)
    ]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 70) | st.integers(1000, 20_000), max_size=4))
def test_crc32c_matches_bitwise_reference(lengths):
    messages = [
        b"123456789",
        *(random.Random(length).randbytes(length) for length in lengths),
    ]
    assert crc32c(messages).tolist() == [0xE3069283, *map(bitwise_crc32c, messages[1:])]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_ids_round_trip_with_global_offsets(spark, tmp_path, end_id):
    rows = [*make_short_rows(), *make_edge_case_rows()]
    texts, offset = deduplicate_by_id(rows), 0
    records = write_token_records(spark, rows, tmp_path, end_id).read().collect()
    assert [record.doc_id for record in records] == list(texts)
    for record, ids in zip(
        records, reference_token_ids(WORD_VOCABULARY, texts.values())
    ):
        assert np.frombuffer(record.token_ids, TOKEN_ID_DTYPE).tolist() == [
            *ids,
            end_id,
        ]
        assert (record.start, record.n_tokens) == (offset, len(ids) + 1)
        offset += record.n_tokens


def test_files_contain_tfrecord_frames_sorted_by_doc_id(spark, tmp_path):
    write_token_records(spark, make_short_rows(), tmp_path)
    texts = deduplicate_by_id(make_short_rows())
    expected = b""
    for doc_id, ids in zip(texts, reference_token_ids(WORD_VOCABULARY, texts.values())):
        payload = struct.pack(f"<qI{len(ids) + 1}H", doc_id, 2, *ids, 2)
        expected += append_checksum(struct.pack("<Q", len(payload))) + append_checksum(
            payload
        )
    files = sorted(tmp_path.glob("out/*.tfrecord"))
    assert len(files) == 4 and b"".join(path.read_bytes() for path in files) == expected


def test_shuffled_and_filtered_reads_after_moving_directory(spark, tmp_path):
    write_token_records(spark, make_short_rows(), tmp_path)
    records = TokenRecords(spark, str((tmp_path / "out").rename(tmp_path / "moved")))
    shuffled, same_seed_rows, other_seed_rows = (
        records.read(shuffle_seed=seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows
    assert (
        sorted(shuffled)
        == sorted(other_seed_rows)
        == records.read().collect()
        != shuffled
    )
    subset = records.read(records.index().filter("doc_id % 7 = 0")).collect()
    assert subset == [record for record in sorted(shuffled) if record.doc_id % 7 == 0]


@pytest.mark.parametrize("position", [0, 9, 20, -1])
def test_read_detects_single_bit_corruption(spark, tmp_path, position):
    records = write_token_records(spark, [(1, "some words")], tmp_path)
    (path,) = tmp_path.glob("out/*.tfrecord")
    content = bytearray(path.read_bytes())
    content[position] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match="the record at byte 0 of .* is damaged"):
        records.read().collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_token_records(spark, [], tmp_path).read().collect() == []


def test_file_count_scales_beyond_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadflow.llm.token_records.SLICE_BYTES", 100)
    documents = corpus(spark, [(doc_id, "x" * 36) for doc_id in range(64 * 12)])
    records = TokenRecords.write(
        documents, f"{tmp_path}/out", tokenizer_path(WORD_VOCABULARY), 2
    )
    assert records.index().selectExpr("count(DISTINCT file)", "count(*)").first() == (
        12,
        64 * 12,
    )
