import struct
import zlib
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException, PythonException

from certifeed.llm import queries
from certifeed.llm.token_records import (
    CorruptRecordError,
    encode_frame,
    read_records,
    read_shuffled,
    decode_frame,
    write_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    random_text,
    load_sample_texts,
    create_dirty_documents,
)
from tests.support.compare import assert_rows, collect_rows


def expected_records(texts: dict, end_id: int) -> list[tuple]:
    sequences = [[*library_ids(texts[doc_id]), end_id] for doc_id in sorted(texts)]
    packed = [struct.pack(f"<{len(ids)}I", *ids) for ids in sequences]
    return list(zip(sorted(texts), accumulate(map(len, sequences), initial=0), packed))


def test_query_token_ids_match_reference_tokenizer(spark, sample_dir):
    records = expected_records(load_sample_texts(sample_dir), end_id=2)
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in records
    ]
    assert_rows(queries.exported_token_records(spark, sample_dir), expected)


def test_frame_has_fixed_layout_and_detects_corruption():
    frame = encode_frame(b"123456789")
    # The CRC-32 of this payload is CBF43926, or 724D97E8 after bit rotation.
    assert frame[:8] == struct.pack("<Q", 9)
    assert frame[12:] == b"123456789" + struct.pack(
        "<I", (0x724D97E8 + 0xA282EAD8) % 2**32
    )
    for offset in range(len(frame)):
        for corrupt_frame in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 4]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_frame(corrupt_frame)


def test_edge_case_rows_and_32_bit_ids_round_trip_ordered_and_shuffled(
    spark, as_if_large, tmp_path
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 30_000),
                *[random_text(seed, 9) for seed in range(40)],
            ],
            start=-9,
        )
    )
    output_dir = tmp_path / "tokens é 100%"
    write_records(
        create_dirty_documents(spark, texts),
        str(output_dir),
        queries.TOKENIZER,
        end_id=70_000,
    )
    assert (
        len(list(output_dir.glob("*.records")))
        == len(list(output_dir.glob("*.index")))
        > 1
    )
    (output_dir / "tokens-00000-of-a-lost-executor.records").write_bytes(
        b"half a frame"
    )
    expected = expected_records(texts, end_id=70_000)
    assert_rows(read_records(spark, str(output_dir)), expected)
    shuffled_rows, same_seed_rows, other_seed_rows = (
        collect_rows(read_shuffled(spark, str(output_dir), seed)) for seed in (1, 1, 2)
    )
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and sorted(shuffled_rows) == expected != shuffled_rows
    )


def test_rejects_overwrites_and_corrupt_records(spark, tmp_path):
    docs_df = documents(spark, {1: "some words"})
    write_records(docs_df, str(tmp_path), queries.TOKENIZER, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_records(docs_df, str(tmp_path), queries.TOKENIZER, end_id=2)
    (records_file,) = tmp_path.glob("*.records")
    assert decode_frame(records_file.read_bytes()) == struct.pack(
        "<q3H", 1, *library_ids("some words"), 2
    )
    records_file.write_bytes(records_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="wrong length or checksum"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_records(documents(spark, {}), str(tmp_path), queries.TOKENIZER, end_id=2)
    assert read_records(spark, str(tmp_path)).isEmpty()
