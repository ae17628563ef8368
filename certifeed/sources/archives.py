"""ZIP archive readers. Spark has no ZIP codec, so each task decompresses its own archives as streams."""

import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from typing import IO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_replace, substring_index

from certifeed.sources.files import chunks, flat_map_files

OK = "ok"
NO_XML = "no_xml"
UNREADABLE = "unreadable"

# Errors `zipfile` raises for truncated, corrupt or encrypted archives and unsupported compression methods.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
)


class ArchiveMember(NamedTuple):
    archive: zipfile.ZipFile
    info: zipfile.ZipInfo

    def chunks(self) -> Iterator[bytes]:
        """Yield the member's decompressed chunks. Corruption may not be detected until the end."""
        with self.archive.open(self.info) as stream:
            bytes_read = 0
            for chunk in chunks(stream):
                bytes_read += len(chunk)
                yield chunk
        if bytes_read != self.info.file_size:
            raise zipfile.BadZipFile(
                f"{self.info.filename} is shorter than its directory entry says"
            )

    def check(self) -> None:
        deque(self.chunks(), maxlen=0)


def list_xml_members(stream: IO[bytes]) -> list[ArchiveMember]:
    """List an archive's XML members in order, without decompressing them."""
    archive = zipfile.ZipFile(stream)
    return [
        ArchiveMember(archive, info)
        for info in archive.infolist()
        if info.filename.endswith(".xml")
    ]


def _iter_member_chunks(stream: IO[bytes]) -> Iterator[tuple]:
    try:
        members = list_xml_members(stream)
        for member in members:
            member.check()
    except CORRUPT_ARCHIVE_ERRORS:
        yield 0, UNREADABLE, None, None, 1, None
        return
    if not members:
        yield 0, NO_XML, None, None, 1, None
    for member_no, member in enumerate(members, start=1):
        for chunk_no, chunk in enumerate(
            member.chunks() if member.info.file_size else [b""], start=1
        ):
            yield member_no, OK, member.info.filename, member.info.file_size, chunk_no, chunk


def scan_zip_members(archives: DataFrame) -> DataFrame:
    """Extract every XML member into rows of at most `CHUNK_BYTES`, with a 1-based `chunk_no`.

    `extracted_name` joins the archive's stem and the member's name with '_' to avoid collisions
    between archives. An unreadable archive or one without XML produces a single row with `member_no` 0.
    """
    schema = "member_no int, status string, member string, size_bytes bigint, chunk_no bigint, bytes binary"
    stem = regexp_replace(substring_index("path", "/", -1), r"\.zip\z", "")
    chunks_df = flat_map_files(archives, _iter_member_chunks, schema)
    return chunks_df.withColumn("extracted_name", concat(stem, lit("_"), "member"))
