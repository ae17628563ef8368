"""Spool non-splittable documents to plain files that many tasks can read in parallel.

These tasks only decompress and write, which is many times faster than parsing. Every attempt writes to
unique file names, so a retried task never overwrites a file referenced by another attempt's rows.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import IO

from pyspark.sql import DataFrame

from certifeed.filesystem import locate_in_task
from certifeed.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    NO_XML,
    UNREADABLE,
    list_xml_members,
)
from certifeed.sources.files import chunks, flat_map_files

_SCHEMA = "member_no int, status string, source string, size bigint"


def _write_spool_file(content: Iterable[bytes], folder: str) -> tuple[str, int]:
    source = f"{folder}/{uuid.uuid4().hex}.xml"
    file_system, path = locate_in_task(source)
    with file_system.open_output_stream(path) as file:
        return source, sum(map(file.write, content))


def _decompress_members(stream: IO[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield `(member_no, chunk)` for all XML members, ending with a sentinel numbered 0 if the archive is corrupt.

    This generator only reads, so a write error such as a full disk is never mistaken for a corrupt archive.
    """
    try:
        for member_no, member in enumerate(list_xml_members(stream), start=1):
            yield member_no, b""
            yield from ((member_no, chunk) for chunk in member.chunks())
    except CORRUPT_ARCHIVE_ERRORS:
        yield 0, b""


def _spool_members(stream: IO[bytes], folder: str, first_only: bool) -> list[tuple]:
    rows = []
    for member_no, member_chunks in groupby(_decompress_members(stream), itemgetter(0)):
        if not member_no:
            return [(0, UNREADABLE, None, None)]
        if member_no == 1 or not first_only:
            rows.append(
                (
                    member_no,
                    None,
                    *_write_spool_file(map(itemgetter(1), member_chunks), folder),
                )
            )
    return rows or [(0, NO_XML, None, None)]


def spool_archives(archives: DataFrame, folder: str, first_only: bool) -> DataFrame:
    """Extract the first or all XML members of each archive into `folder`, returning `member_no`, `source` and `size`.

    Skipped members are still checked for corruption. An archive that yields no members produces a single row
    with the reason in `status`.
    """
    return flat_map_files(
        archives, partial(_spool_members, folder=folder, first_only=first_only), _SCHEMA
    )


def spool_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each file's `content` to `folder`, returning the same columns as `spool_archives` with `member_no` 0."""
    return flat_map_files(
        files,
        lambda stream: [(0, None, *_write_spool_file(chunks(stream), folder))],
        _SCHEMA,
    )
