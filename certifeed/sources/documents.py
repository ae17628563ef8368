"""Split plain or zipped XML documents into one row per record.

Spark's XML reader can't open ZIP archives and accepts files truncated between two records. Instead, tasks
validate each entire document and extract its records in a single pass; Spark then parses the records.

Scans produce two kinds of rows, both with the file's columns and `member_no` (0 for a plain file):

- one *record row* per record, with a 1-based `record_no` and `xml`;
- one *document row* with `status`, `feed_version` and `record_count`, and a null `record_no`.

An archive that yields no document produces one document row with `member_no` 0 and the reason in `status`.
Corruption may surface after records are emitted, so record rows are valid only if their document row is `OK`.
"""

import math
from collections.abc import Generator, Iterable, Iterator
from functools import partial
from itertools import chain, takewhile
from typing import IO
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from certifeed.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    NO_XML,
    OK,
    UNREADABLE,
    list_xml_members,
)
from certifeed.sources.files import chunks, flat_map_files

RECORD_TAG = "FICHE"
VERSION_TAG = "VERSION_FLUX"
UNKNOWN_VERSION = "Unknown"
ILL_FORMED = "ill_formed"
NO_RECORDS = "no_records"

DOCUMENT_ORDER = ("file_id", "member_no", "record_no")

_READ_ON_BYTES = 4096
_SCHEMA = "member_no int, status string, feed_version string, record_count bigint, record_no bigint, xml string"


def _reject_external_entity(*_entity) -> None:
    raise ValueError("the text of an entity is not in the document")


class XmlRecordSplitter:
    """Streaming parser that validates a document and emits each record as standalone XML.

    Internal entities are expanded. External entities are never fetched, so a document that references
    one is treated as ill-formed.

    Roughly one record is buffered at a time, as UTF-8 bytes. A record can list a million partners, and keeping
    a string per tag and text node would use many times its size in memory.
    """

    def __init__(self, any_depth: bool):
        self.fault_at = None
        self.has_version = False
        self.version = UNKNOWN_VERSION
        self.count = 0
        self._any_depth = any_depth
        self._in_version = False
        self._ancestors = []
        self._open = []
        self._markup = []
        self._finished = []
        self._held = bytearray()
        self._start = 0
        self._end = math.inf
        self._skipped = 0
        self._parser = expat.ParserCreate()
        self._parser.buffer_text = True
        self._parser.StartElementHandler = self._started
        self._parser.CharacterDataHandler = self._text
        self._parser.EndElementHandler = self._ended
        self._parser.SkippedEntityHandler = self._parser.ExternalEntityRefHandler = (
            _reject_external_entity
        )

    def _place(self) -> int:
        return self._parser.CurrentByteIndex + self._skipped

    def _is_own(self) -> bool:
        return self._start <= self._place() < self._end

    def _encode_markup(self) -> int:
        """Flush pending markup to the byte buffer and return the buffer's size."""
        self._held += "".join(self._markup).encode()
        self._markup.clear()
        return len(self._held)

    def _started(self, tag: str, attributes: dict[str, str]) -> None:
        self._in_version = (
            tag == VERSION_TAG
            and len(self._ancestors) == 1
            and not self.has_version
            and self._is_own()
        )
        if self._in_version:
            self.has_version, self.version = True, None
        elif (
            tag == RECORD_TAG
            and (self._any_depth or len(self._ancestors) == 1)
            and self._is_own()
        ):
            self.count += 1
            self._open.append((len(self._ancestors), self._encode_markup(), self.count))
        self._ancestors.append(tag)
        if self._open:
            serialized_attrs = (
                "".join(
                    f" {name}={quoteattr(value)}" for name, value in attributes.items()
                )
                if attributes
                else ""
            )
            self._markup.append(f"<{tag}{serialized_attrs}>")

    def _text(self, text: str) -> None:
        if self._open:
            escaped = (
                text.replace("&", "&amp;")
                .replace("<", "&lt;")
                .replace(">", "&gt;")
                .replace("\r", "&#13;")
            )
            self._markup.append(escaped)
        if self._in_version:
            self.version = (self.version or "") + text

    def _ended(self, tag: str) -> None:
        self._in_version = False
        self._ancestors.pop()
        if self._open:
            self._markup.append(f"</{tag}>")
        if tag != RECORD_TAG:
            return
        if self._open and self._open[-1][0] == len(self._ancestors):
            _, start_offset, record_no = self._open.pop()
            self._encode_markup()
            self._finished.append(
                (record_no, str(memoryview(self._held)[start_offset:], "utf-8"))
            )
        if not self._open:
            self._held.clear()

    def records(self, content: Iterable[bytes]) -> Iterator[tuple[int, str]]:
        """Consume all of `content` and yield `(record_no, xml)` pairs. A parse error sets `fault_at` to its offset."""
        for chunk in chain(filter(None, content), [b""]):
            self._finished = []
            try:
                if self.fault_at is None:
                    self._parser.Parse(chunk, not chunk and self._wants_more())
            except (expat.ExpatError, LookupError, ValueError):
                self.fault_at = max(self._place(), self._start)
            self._encode_markup()
            yield from self._finished

    def _wants_more(self, _chunk: bytes = b"") -> bool:
        return self.fault_at is None and bool(
            self._place() <= self._end or self._open or self._in_version
        )

    def records_of_part(
        self,
        stream: IO[bytes],
        start: int,
        end: int | None,
        prolog: int,
        ancestors: bytes,
    ) -> Iterator[tuple[int, str]]:
        """Yield the records that start in a byte range, reading past `end` to complete the last one.

        The document's first `prolog` bytes and the start tags in `ancestors` replace everything before `start`.
        """

        def iter_chunks() -> Iterator[bytes]:
            stream.seek(0)
            yield from chunks(stream, prolog)
            yield ancestors
            stream.seek(start)
            yield from chunks(stream, self._end - start)
            yield from iter(partial(stream.read, _READ_ON_BYTES), b"")

        self._start, self._end, self._skipped = (
            start,
            end or math.inf,
            start - prolog - len(ancestors),
        )
        return self.records(takewhile(self._wants_more, iter_chunks()))


def _record_rows(
    content: Iterable[bytes], member_no: int, any_depth: bool
) -> Generator[tuple, None, tuple]:
    """Yield a document's record rows and return its document row."""
    splitter = XmlRecordSplitter(any_depth)
    for record_no, xml in splitter.records(content):
        yield member_no, None, None, None, record_no, xml
    if splitter.fault_at is not None:
        return member_no, ILL_FORMED, None, None, None, None
    return (
        member_no,
        OK if splitter.count else NO_RECORDS,
        splitter.version,
        splitter.count,
        None,
        None,
    )


def _xml_file_rows(stream: IO[bytes], any_depth: bool) -> Iterator[tuple]:
    document_row = yield from _record_rows(chunks(stream), 0, any_depth)
    yield document_row


def _archive_rows(
    stream: IO[bytes], any_depth: bool, first_only: bool
) -> Iterator[tuple]:
    document_rows = []
    try:
        for member_no, member in enumerate(list_xml_members(stream), start=1):
            if first_only and member_no > 1:
                member.check()
            else:
                document_rows.append(
                    (yield from _record_rows(member.chunks(), member_no, any_depth))
                )
    except CORRUPT_ARCHIVE_ERRORS:
        document_rows = [(0, UNREADABLE, None, None, None, None)]
    yield from document_rows or [(0, NO_XML, None, None, None, None)]


def cut_whole_files(files: DataFrame, any_depth: bool = True) -> DataFrame:
    """Split each plain XML file into records in a single task. Without `any_depth`, only the root's children match."""
    return flat_map_files(files, partial(_xml_file_rows, any_depth=any_depth), _SCHEMA)


def cut_whole_archives(
    archives: DataFrame, any_depth: bool = True, first_only: bool = True
) -> DataFrame:
    """Split each archive's XML members (only the first if `first_only`) into records in a single task."""
    return flat_map_files(
        archives,
        partial(_archive_rows, any_depth=any_depth, first_only=first_only),
        _SCHEMA,
    )


def repartition_records(rows: DataFrame) -> DataFrame:
    """Repartition records before parsing so that a very large document doesn't cause a straggler task."""
    return rows.repartition(*DOCUMENT_ORDER)


def is_record() -> Column:
    return col("record_no").isNotNull()


def rejection_reason(unparsed: Column | bool = False) -> Column:
    """Return why a row causes its file to be rejected (an invalid document or an `unparsed` record), or null."""
    status = col("status")
    return when(is_record() & unparsed, ILL_FORMED).when(
        ~status.isin(OK, NO_RECORDS), status
    )


def limit_records_per_document(rows: DataFrame, count: int = 5) -> DataFrame:
    """Keep the document rows and the first `count` records of each document."""
    return rows.where(~is_record() | (col("record_no") <= count))
