"""Readers for the CSV export: semicolon-delimited files whose headers vary between files.

Spark's CSV reader applies one header to all files in a scan, provides no line numbers and can't split files
with multiline fields. Instead, tasks only find line boundaries, in files of any size, and Spark expressions
split the fields, which are mapped to columns using each file's own header.
"""

import codecs
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby
from operator import attrgetter
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from certifeed.functions.text import empty_to_null
from certifeed.registry.schema import BLOCKS, CERTIFIERS, FICHES, PARTNERS
from certifeed.sources.archives import OK
from certifeed.sources.files import (
    Segment,
    flat_map_files,
    route_files_by_name,
    create_segments_df,
    split_files,
)

# Maps a keyword in the file path to the target table. The first match takes precedence.
FILE_NAME_TO_TABLE = {
    "Certificateurs": CERTIFIERS,
    "Standard": FICHES,
    "Partenaires": PARTNERS,
    "Blocs": BLOCKS,
}

# Expected headers for each file type. The table's column names are their lowercase forms.
HEADERS = {
    FICHES: (
        "Id_Fiche",
        "Numero_Fiche",
        "Intitule",
        "Abrege_Libelle",
        "Abrege_Intitule",
        "Nomenclature_Europe_Niveau",
        "Nomenclature_Europe_Intitule",
        "Accessible_Nouvelle_Caledonie",
        "Accessible_Polynesie_Francaise",
        "Date_dernier_jo",
        "Date_Decision",
        "Date_Fin_Enregistrement",
        "Date_Effet",
        "Type_Enregistrement",
        "Validation_Partielle",
        "Actif",
    ),
    CERTIFIERS: ("Numero_Fiche", "Siret_Certificateur", "Nom_Certificateur"),
    PARTNERS: (
        "Numero_Fiche",
        "Nom_Partenaire",
        "Siret_Partenaire",
        "Habilitation_Partenaire",
    ),
    BLOCKS: ("Numero_Fiche", "Bloc_Competences_Code", "Bloc_Competences_Libelle"),
}

LINE_ORDER = ("file_id", "line_no")
NO_HEADER = "no_header"
UNCLOSED_QUOTE = "unclosed_quote"

# All quantifiers are possessive, so matching runs in linear time with no backtracking stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^;\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"(?=[^\r\n]|\r(?!\n)){_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = re.compile(
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^;]*+;)*+"{_QUOTED_CONTENT_PATTERN}'.encode()
)

_EMPTY_LINES = (b"\n", b"\r\n")
_LINE_SCHEMA = "places array<int>, line_no bigint, line string"
_SEGMENT_SCAN_SCHEMA = "until bigint, assumed boolean, quoted boolean, lines bigint, last_start bigint, lines_if_unclosed bigint"


class CsvFile(NamedTuple):
    """A fully scanned file and the parser state a task needs to start at each of its `segments`.

    `line_count` is the number of data lines when `status` is `OK`. `unclosed_at` is the byte offset of the
    line whose quote is still unclosed at EOF, if any.
    """

    path: str
    status: str
    line_count: int | None
    unclosed_at: int | None
    segments: list[Segment]
    starts_quoted: list[bool]
    lines_before: list[int]


def route_csv_files(files: DataFrame) -> DataFrame:
    """Keep the '.csv' files and add their `target` table, which is null for unrecognized files."""
    return files.where(col("path").endswith(".csv")).withColumn(
        "target", route_files_by_name(col("path"), FILE_NAME_TO_TABLE)
    )


def _text(content_col: str) -> Column:
    return regexp_replace(
        make_valid_utf8(col(content_col).cast("string")), r"\A\x{FEFF}", ""
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _split_fields(line: Column) -> Column:
    unquoted_fields = transform(
        regexp_extract_all(concat(line, lit(";")), lit(f"({_FIELD_PATTERN});"), 1),
        _unquote,
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ";"))


def parse_header(content_col: str = "content") -> Column:
    """Return the column names from a file's first non-empty line, or an empty array for an empty file."""
    line = empty_to_null(regexp_extract(_text(content_col), _LINE_PATTERN, 0))
    return flatten(transform(array_compact(array(line)), _split_fields))


def _seek_line(stream: IO[bytes], start: int) -> int:
    """Seek to the first physical line that starts at or after `start` and return its byte offset."""
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline()
    elif stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return stream.tell()


def _is_quoted_after(raw_line: bytes, in_quotes: bool) -> bool:
    return (
        bool(_UNCLOSED_QUOTE_PATTERN.fullmatch(b'"' * in_quotes + raw_line))
        if b'"' in raw_line
        else in_quotes
    )


def _decode_line(line: bytes) -> str:
    return line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace")


def _iter_lines(
    stream: IO[bytes],
    unclosed_at: int | None = None,
    start: int = 0,
    end: float = math.inf,
    in_quotes: bool = False,
) -> Iterator[str]:
    """Yield the non-empty logical lines that start in a segment. `in_quotes` is its initial quote state.

    An unclosed quote must not consume the following lines, so from `unclosed_at` onward each physical line
    is a logical line. Multiline records are not buffered: each is re-read once its end offset is known.
    """
    offset = _seek_line(stream, start)
    multiline_start = None
    while (offset < end or multiline_start is not None) and (
        raw_line := stream.readline()
    ):
        ignore_quotes = unclosed_at is not None and offset >= unclosed_at
        was_in_quotes, in_quotes = (
            (False, False)
            if ignore_quotes
            else (in_quotes, _is_quoted_after(raw_line, in_quotes))
        )
        if in_quotes and not was_in_quotes:
            multiline_start = offset
        offset += len(raw_line)
        if not in_quotes and multiline_start is not None:
            stream.seek(multiline_start)
            yield _decode_line(stream.read(offset - multiline_start))
            multiline_start = None
        elif not (in_quotes or was_in_quotes or raw_line in _EMPTY_LINES):
            yield _decode_line(raw_line)
    if multiline_start is not None:
        stream.seek(multiline_start)
        yield from (
            _decode_line(raw_line)
            for raw_line in stream
            if raw_line not in _EMPTY_LINES
        )


def _iter_line_rows(
    stream: IO[bytes],
    lines_before: int = 0,
    unclosed_at: int | None = None,
    *segment: int,
    header: Sequence[str],
) -> Iterator[tuple]:
    """Yield each data line with its line number and the index of each `header` column in the file."""
    header_fields = re.findall(
        f"({_FIELD_PATTERN});", next(_iter_lines(stream, unclosed_at), "") + ";"
    )
    file_columns = [re.sub(r'\A"([^"]*)"', r"\1", field) for field in header_fields]
    column_indices = [
        file_columns.index(name) if name in file_columns else -1 for name in header
    ]
    numbered_lines = enumerate(_iter_lines(stream, unclosed_at, *segment), lines_before)
    return (
        (column_indices, line_no, line) for line_no, line in numbered_lines if line_no
    )


def _map_fields_to_columns(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    column_exprs = [
        f"nullif(get(cells, places[{index}]), '') AS `{name.lower()}`"
        for index, name in enumerate(header)
    ]
    return lines_df.withColumn("cells", _split_fields(col("line"))).selectExpr(
        *LINE_ORDER, *column_exprs
    )


def read_csv_files(files: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return one row per data line with `file_id`, a 1-based `line_no` and the `header` columns, named in lowercase.

    Duplicate header names resolve to the first occurrence. Missing columns and missing or empty fields are
    null. Values are not trimmed or cast.
    """
    lines_df = flat_map_files(
        files.select("file_id", "content"),
        partial(_iter_line_rows, header=header),
        _LINE_SCHEMA,
    )
    # Repartition before splitting fields so that a very large file is parsed by multiple tasks.
    return _map_fields_to_columns(lines_df.repartition(*LINE_ORDER), header)


def _scan_segment(stream: IO[bytes], start: int, end: int) -> Iterator[tuple]:
    """For each possible initial quote state, yield a segment's final state and how many lines start in it.

    Also report the last line's start offset, and the line count if the line open at the end is never closed.
    """
    for starts_quoted in (False, True) if start else (False,):
        offset = _seek_line(stream, start)
        in_quotes = starts_quoted
        line_count = 0
        last_start = None
        continuation_count = 0
        while offset < end and (raw_line := stream.readline()):
            if raw_line not in _EMPTY_LINES:
                continuation_count += 1
                if not in_quotes:
                    line_count = line_count + 1
                    last_start = offset
                    continuation_count = 0
            offset = offset + len(raw_line)
            in_quotes = _is_quoted_after(raw_line, in_quotes)
        yield end, starts_quoted, in_quotes, line_count, last_start, line_count + continuation_count


def _resolve_segment_states(
    segments: list[Segment], scan_results: Mapping[tuple, Row]
) -> CsvFile:
    """Propagate quote state through a file's segments. If it ends inside quotes, backtrack to the unclosed line."""
    resolved, in_quotes, unclosed_at = [], False, None
    for segment in segments:
        resolved.append(scan_results[segment.file_id, segment.end, in_quotes])
        in_quotes = resolved[-1].quoted
    line_counts = [result.lines for result in resolved]
    index = len(resolved)
    while in_quotes and unclosed_at is None:
        index -= 1
        line_counts[index], unclosed_at = (
            resolved[index].lines_if_unclosed,
            resolved[index].last_start,
        )
    *lines_before, total_lines = accumulate(line_counts, initial=0)
    status_and_count = (
        (UNCLOSED_QUOTE, None)
        if in_quotes
        else (OK, total_lines - 1) if total_lines else (NO_HEADER, None)
    )
    return CsvFile(
        segments[0].path,
        *status_and_count,
        unclosed_at,
        segments,
        [result.assumed for result in resolved],
        lines_before,
    )


def check_csv_files(spark: SparkSession, files: Sequence[Segment]) -> list[CsvFile]:
    """Validate entire files on a file system, scanning their segments in parallel.

    A task can't know whether its segment starts inside quotes, so each segment is scanned for both cases.
    The driver then resolves the actual states from this small set of results.
    """
    segments = split_files(spark, files)
    scan_df = flat_map_files(
        create_segments_df(spark, segments),
        _scan_segment,
        _SEGMENT_SCAN_SCHEMA,
        "start",
        "end",
    )
    scan_results = {
        (row.file_id, row.until, row.assumed): row
        for row in scan_df.drop("path").collect()
    }
    return [
        _resolve_segment_states(list(file_segments), scan_results)
        for _, file_segments in groupby(segments, attrgetter("file_id"))
    ]


def read_csv_segments(
    spark: SparkSession, files: Sequence[CsvFile], header: Sequence[str]
) -> DataFrame:
    """Read validated files exactly like `read_csv_files`. Each task reads only the lines that start in its segment."""
    segments_df = create_segments_df(
        spark,
        [segment for file in files for segment in file.segments],
        before=pa.array(
            [count for file in files for count in file.lines_before], pa.int64()
        ),
        unclosed_at=pa.array(
            [file.unclosed_at for file in files for _ in file.segments], pa.int64()
        ),
        quoted=pa.array(
            [in_quotes for file in files for in_quotes in file.starts_quoted],
            pa.bool_(),
        ),
    )
    read_fn = partial(_iter_line_rows, header=header)
    arg_columns = ("before", "unclosed_at", "start", "end", "quoted")
    return _map_fields_to_columns(
        flat_map_files(segments_df, read_fn, _LINE_SCHEMA, *arg_columns), header
    )
