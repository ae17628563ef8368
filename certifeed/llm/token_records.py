"""Read and write token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory with the following layout. All numbers are little-endian.

- `<name>.records` holds one frame per document: the payload length (8 bytes) and its checksum
  (4 bytes), then the payload and its checksum (4 bytes). The payload is the `doc_id` (8 bytes) followed
  by the token ids (2 bytes each if the vocabulary fits, otherwise 4). Checksums are masked CRC-32s,
  rotated and offset so that they remain effective on data that itself embeds CRCs.
- `<name>.index` holds one `INDEX_ENTRY` per frame.
- `manifest` is a Parquet table with one row per shard (a records file and its index).

Each task attempt writes to a unique file name and Spark commits the manifest last, so orphaned files
from a lost executor are never read. Tasks access the directory through PyArrow.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, xxhash64

from certifeed.filesystem import Location, locate_in_task
from certifeed.llm.batches import counts_to_offsets, split_by_weight, slice_text_batches
from certifeed.llm.corpus import deduplicate_by_id, select_texts
from certifeed.llm.tokenizing import SLICE_BYTES, Encoder, Tokens, broadcast_encoder
from certifeed.operators.numbering import add_running_total

# A frame's byte offset and size, and the number of tokens that precede it in the same file.
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<i8"), ("start", "<i8")]
)

_LONG_BYTES, _CHECKSUM_BYTES = 8, 4
# The CRC masking constant used by the Snappy framing format and TFRecord files.
_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 2 << 20
_RECORD_SCHEMA = "doc_id long, start long, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a frame or an index fails an integrity check."""


def _encode_long(value: int) -> bytes:
    return int(value).to_bytes(_LONG_BYTES, "little", signed=True)


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def encode_frame(payload: bytes) -> bytes:
    length = _encode_long(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_frame(frame: bytes) -> bytes:
    """Validate the length and both checksums of a complete frame, and return its payload."""
    payload = frame[_LONG_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_frame(payload) != frame:
        raise CorruptRecordError("a record has a wrong length or checksum")
    return payload


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, end_id: int
) -> dict:
    """Write a records file and its index, and return their manifest row."""
    name = f"tokens-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    fs, path = locate_in_task(folder)
    fs.create_dir(path)
    n_records = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{name}.records") as records_file,
        fs.open_output_stream(f"{path}/{name}.index") as index_file,
    ):
        for batch in batches:
            tokens, doc_ids = (
                encoder.encode(batch["text"]).ended_by(end_id),
                batch["doc_id"].to_numpy(),
            )
            sequences = np.split(
                tokens.ids.astype(f"<u{id_bytes}"), tokens.offsets[1:-1]
            )
            frames = [
                encode_frame(_encode_long(doc_id) + ids.tobytes())
                for doc_id, ids in zip(doc_ids, sequences)
            ]
            offsets = records_file.tell() + counts_to_offsets(
                [len(frame) for frame in frames]
            )
            entries = [
                doc_ids,
                offsets[:-1],
                np.diff(offsets),
                n_tokens + tokens.offsets[:-1],
            ]
            records_file.write(b"".join(frames))
            index_file.write(np.rec.fromarrays(entries, dtype=INDEX_ENTRY).tobytes())
            n_records, n_tokens = n_records + len(frames), n_tokens + len(tokens.ids)
    return {
        "name": name,
        "last_id": doc_ids[-1],
        "id_bytes": id_bytes,
        "n_records": n_records,
        "n_tokens": n_tokens,
    }


def write_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the dataset globally sorted by ascending `doc_id`.

    Fails if `folder` already has a manifest. Each text becomes one record regardless of length; for a null
    or empty text, the record contains only `end_id`. Rows with a null `doc_id` are dropped, and duplicate
    ids keep the maximum text. Other columns are ignored. Empty input produces an empty manifest.
    """
    folder = Location(docs.sparkSession, folder).qualified()
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches, SLICE_BYTES)
        if (first := next(slices, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [_write_files(chain([first], slices), folder, get_encoder(), end_id)]
            )

    sorted_docs = (
        deduplicate_by_id(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    manifest = sorted_docs.mapInArrow(
        write_partition,
        "name string, last_id long, id_bytes long, n_records long, n_tokens long",
    )
    manifest.write.parquet(f"{folder}/manifest")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest into one partition per row, adding the path `stem` and cumulative token count `end`."""
    folder = Location(spark, folder).qualified()
    manifest = spark.read.parquet(f"{folder}/manifest").withColumn(
        "stem", concat(lit(f"{folder}/"), "name")
    )
    return add_running_total(manifest, ["last_id"], "n_tokens", "end").repartition(
        max(manifest.count(), 1)
    )


def _read_index_batches(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in listings for row in batch.to_pylist()):
        fs, path = locate_in_task(f"{shard['stem']}.index")
        with fs.open_input_file(path) as index_file:
            if index_file.size() != shard["n_records"] * INDEX_ENTRY.itemsize:
                raise CorruptRecordError(
                    f"{path} doesn't have the {shard['n_records']} entries that the manifest lists"
                )
            while data := index_file.read(INDEX_ENTRY.itemsize << 14):
                entries = np.frombuffer(data, INDEX_ENTRY)
                columns = {name: entries[name] for name in INDEX_ENTRY.names}
                columns["start"] = entries["start"] + shard["end"] - shard["n_tokens"]
                columns["file"] = pa.repeat(f"{shard['stem']}.records", len(entries))
                columns["id_bytes"] = pa.repeat(shard["id_bytes"], len(entries))
                yield pa.record_batch(columns)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `doc_id`, global token offset (`start`) and file location of each record in a dataset."""
    schema = (
        "doc_id long, offset long, size long, start long, file string, id_bytes long"
    )
    return _read_manifest(spark, folder).mapInArrow(_read_index_batches, schema)


def _fetch_token_ids(entries: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the token ids for each index entry, coalescing contiguous frames into a single read."""
    uris = entries["file"].to_numpy(zero_copy_only=False)
    doc_ids, offsets, sizes = (
        entries[name].to_numpy() for name in ("doc_id", "offset", "size")
    )
    run_boundaries = (
        np.flatnonzero(
            (uris[1:] != uris[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
        )
        + 1
    )
    for first, end in pairwise([0, *run_boundaries.tolist(), len(entries)]):
        fs, path = locate_in_task(uris[first])
        with fs.open_input_file(path) as records_file:
            data = records_file.read_at(sizes[first:end].sum(), offsets[first])
        id_dtype = f"<u{entries['id_bytes'][first].as_py()}"
        for doc_id, (start, stop) in zip(
            doc_ids[first:end], pairwise(counts_to_offsets(sizes[first:end]))
        ):
            payload = decode_frame(data[start:stop])
            if not payload.startswith(_encode_long(doc_id)):
                raise CorruptRecordError(
                    f"the index entry of document {doc_id} points at another record in {path}"
                )
            yield np.frombuffer(payload, id_dtype, offset=_LONG_BYTES)


def _read_record_batches(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in entries:
        for first, end in split_by_weight(batch["size"].to_numpy(), _READ_BYTES):
            chunk = batch.slice(first, end - first)
            sequences = list(_fetch_token_ids(chunk))
            tokens = Tokens(
                np.concatenate(sequences),
                counts_to_offsets([len(ids) for ids in sequences]),
            )
            yield chunk.select(["doc_id", "start"]).append_column(
                "ids", tokens.as_binary()
            )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records file by file, returning `doc_id`, `start` and `ids` (packed little-endian uint32).

    A corrupt record fails the job.
    """
    return _read_manifest(spark, folder).mapInArrow(
        lambda batches: _read_record_batches(_read_index_batches(batches)),
        _RECORD_SCHEMA,
    )


def fetch_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for `read_index` rows in input order. The rows may be filtered or shuffled."""
    return entries.mapInArrow(_read_record_batches, _RECORD_SCHEMA)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a pseudorandom order determined by `seed`. Only index entries are shuffled."""
    return fetch_records(
        read_index(spark, folder).orderBy(xxhash64(lit(seed), "doc_id"))
    )
