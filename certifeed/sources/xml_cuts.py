"""Find the split points of a large XML document, and the elements that are open at each one.

A task that starts in the middle of a document doesn't know its nesting depth, or whether it is inside a
comment, a CDATA section or a processing instruction. It therefore pre-scans its segment for each possible
entry state, and reports the unmatched tags. A prefix scan over these few rows then resolves each
segment's actual entry state and ancestors.

The pre-scan does no validation. The ancestors are correct up to a document's first syntax error, so the
task that parses that part detects the error.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from typing import IO
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from certifeed.sources.files import chunks, flat_map_files

# Closing delimiters of the sections in which '<' doesn't start a tag. A scan's state is the delimiter it expects.
_SECTION_ENDS = {"!--": "-->", "![CDATA[": "]]>", "?": "?>"}
_IN_CONTENT = ""
_SECTIONS = "|".join(
    f"{re.escape(start)}.*?{re.escape(end)}" for start, end in _SECTION_ENDS.items()
)
_NAME = r"[^\s/<>!?]++"
_LEAVES = rf"(?:{_NAME}>[^<]*+</[^<]*+<)*+"
_EMPTY_ELEMENT = rf"""{_NAME}(?:[^<>"'/]++|"[^<"]*+"|'[^<']*+')*+/>"""
_OPEN_SECTION = f"(?:{'|'.join(map(re.escape, _SECTION_ENDS))}).*"
# Skips complete sections and leaf elements, and captures other tags and any unterminated section.
_MARKUP = re.compile(
    rf"(?as)<{_LEAVES}(?:{_EMPTY_ELEMENT}|{_SECTIONS}|(/?{_NAME}|{_OPEN_SECTION})|)"
)

_SEGMENT_SCAN_SCHEMA = "segment bigint, prolog bigint, entered string, state string, cut bigint, closed int, opened array<binary>"


@dataclass
class _SegmentScan:
    """A segment's scan result for the entry state `entered`. `state` is None if its tags are improperly nested."""

    entered: str
    state: str | None
    cut: int | None = None
    closed: int = 0
    opened: list[str] = field(default_factory=list)

    def follow(self, tags: list[str]) -> None:
        open_tags = self.opened
        for tag in tags:
            if tag[0] != "/":
                open_tags.append(tag)
            elif not open_tags:
                self.closed += 1
            elif open_tags.pop() != tag[1:]:
                self.state = None
                return


def _find_unmatched_tags(text: str, state: str) -> tuple[int, list[str], str]:
    """Return the index of the first '<' outside a section (or -1), the unmatched tags, and the exit state."""
    if (resume_index := text.find(state)) < 0:
        return -1, [], state
    tags = []
    for tag in filter(None, _MARKUP.findall(text, resume_index)):
        if tag[0] == "/" and tags and tags[-1] == tag[1:]:
            tags.pop()
        else:
            tags.append(tag)
    state = next(
        (
            end
            for start, end in _SECTION_ENDS.items()
            if tags and tags[-1].startswith(start)
        ),
        _IN_CONTENT,
    )
    return text.find("<", resume_index), tags[:-1] if state else tags, state


def _detect_code_unit(stream: IO[bytes]) -> np.dtype:
    """Detect from a document's first two bytes whether its markup uses UTF-16 or single-byte code units."""
    stream.seek(0)
    head = stream.read(2)
    return np.dtype(
        ">u2"
        if head[:1] in (b"\xfe", b"\0")
        else "<u2" if head[1:] in (b"\xfe", b"\0") else "u1"
    )


def _find_root_offset(stream: IO[bytes]) -> int | None:
    """Return the byte offset of the root element, or None if the document ends or is malformed before it."""

    def handle_start_element(*_args) -> None:
        offsets.append(parser.CurrentByteIndex)
        parser.StartElementHandler = None

    offsets, parser = [], expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    stream.seek(0)
    with suppress(expat.ExpatError, LookupError, ValueError):
        for chunk in chunks(stream):
            parser.Parse(chunk)
            if offsets:
                break
    return offsets[0] if offsets else None


def _read_aligned_chunks(
    stream: IO[bytes], code_unit: np.dtype, start: int, end: int
) -> Iterator[tuple[int, str]]:
    """Read from the first '<' in a segment to the first one after it, in chunks that end just before a '<'.

    Yields `(offset, text)` pairs with one character per code unit. All offsets are in code units.
    """
    stream.seek(start * code_unit.itemsize)
    buffer, buffer_offset, offset = [], None, start
    for chunk in chunks(stream):
        units = np.frombuffer(chunk, code_unit, len(chunk) // code_unit.itemsize)
        text = units.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        if buffer_offset is None:
            num_skipped = len(text.partition("<")[0])
            text = text[num_skipped:]
            offset = offset + num_skipped
            if offset >= end:
                return
            buffer_offset = offset if text else None
        stop_index = text.find("<", max(end - offset, 0))
        if (boundary := stop_index if stop_index >= 0 else text.rfind("<")) >= 0:
            yield buffer_offset, "".join([*buffer, text[:boundary]])
            if stop_index >= 0:
                return
            buffer, buffer_offset = [], offset + boundary
        buffer.append(text[max(boundary, 0) :])
        offset += len(text)
    if buffer_offset is not None:
        yield buffer_offset, "".join(buffer)


def skim_segment(stream: IO[bytes], start: int, end: int) -> Iterator[tuple]:
    """Yield a segment's scan result for each possible entry state. Scans that reach the same state share their work."""
    if (prolog := _find_root_offset(stream)) is None:
        yield start, 0, _IN_CONTENT, None, None, 0, []
        return
    code_unit = _detect_code_unit(stream)
    scans = [
        _SegmentScan(state, state) for state in (_IN_CONTENT, *_SECTION_ENDS.values())
    ]
    for offset, text in _read_aligned_chunks(
        stream,
        code_unit,
        max(start, prolog) // code_unit.itemsize,
        end // code_unit.itemsize,
    ):
        active_scans = [scan for scan in scans if scan.state is not None]
        results_by_state = {
            state: _find_unmatched_tags(text, state)
            for state in {scan.state for scan in active_scans}
        }
        for scan in active_scans:
            first_tag_index, tags, scan.state = results_by_state[scan.state]
            scan.follow(tags)
            if scan.cut is None and first_tag_index >= 0:
                scan.cut = (offset + first_tag_index) * code_unit.itemsize
    for scan in scans:
        open_tags = [
            np.array(list(map(ord, f"<{name}>")), code_unit).tobytes()
            for name in scan.opened
        ]
        yield start, prolog, scan.entered, scan.state, scan.cut, scan.closed, open_tags


def resolve_part_boundaries(
    scan_results: list[tuple],
) -> list[tuple[int, int | None, int, bytes]]:
    """Resolve one document's scan results into parts: (start, end or None, prolog length, open tags)."""
    splits = [(0, 0, b"")]
    state = _IN_CONTENT
    ancestors = []
    resolved_segment = None
    for (
        segment,
        prolog,
        entry_state,
        exit_state,
        split_offset,
        num_closed,
        open_tags,
    ) in sorted(scan_results, key=lambda result: result[0]):
        if segment == resolved_segment or entry_state != state:
            continue
        if split_offset is not None and ancestors:
            splits.append((split_offset, prolog, b"".join(ancestors)))
        state = exit_state if num_closed <= len(ancestors) else None
        resolved_segment = segment
        ancestors[len(ancestors) - num_closed :] = open_tags
    end_offsets = [*(split[0] for split in splits[1:]), None]
    return [
        (start, end, prolog, tags)
        for (start, prolog, tags), end in zip(splits, end_offsets)
    ]


def split_documents(
    documents: DataFrame, split_size: int, num_partitions: int
) -> DataFrame:
    """Split each `source` file of `size` bytes into parts of roughly `split_size` bytes.

    A part spans `start` up to `end`, which is null for the last part. Feeding a parser the document's first
    `prolog` bytes and then the start tags in `ancestors` restores its state at the beginning of the part.
    """
    part_type = pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "prolog": pa.int64(),
            "ancestors": pa.binary(),
        }
    )

    def resolve_parts(document_results: pa.Table) -> pa.Table:
        parts = resolve_part_boundaries(
            [
                tuple(row.values())
                for row in document_results.drop_columns("source").to_pylist()
            ]
        )
        sources = pa.repeat(document_results["source"][0], len(parts))
        return pa.Table.from_struct_array(pa.array(parts, part_type)).append_column(
            "source", sources
        )

    start_offsets = expr(
        f"explode(sequence(0L, greatest(size - 1, 0), {split_size}L)) AS start"
    )
    segments = (
        documents.select("source", start_offsets)
        .distinct()
        .repartitionByRange(num_partitions, "source", "start")
    )
    scan_results = flat_map_files(
        segments.withColumn("end", col("start") + split_size),
        skim_segment,
        _SEGMENT_SCAN_SCHEMA,
        "start",
        "end",
    )
    schema = "start bigint, end bigint, prolog bigint, ancestors binary, source string"
    return scan_results.groupBy("source").applyInArrow(resolve_parts, schema)
