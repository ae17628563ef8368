"""Tests for parsing files into records, lines and fields, checked against the standard library on random input."""

import io
import random
import tracemalloc
import zipfile
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from certifeed.filesystem import Location, qualify_paths
from certifeed.plans.inspection import preview_files
from certifeed.sources import (
    archives,
    csv_files,
    documents,
    files,
    large_xml,
    spool,
    xml_cuts,
)
from certifeed.sources.csv_files import (
    check_csv_files,
    read_csv_files,
    read_csv_segments,
)
from certifeed.workspace import get_working_folder
from tests.support.compare import assert_rows, executed_plan, collect_rows, settings
from tests.support.folders import archive, xml_document, fiche_xml, tag
from tests.support.plain_reading import parse_csv_rows, csv_status


def random_markup(rng: random.Random, depth: int) -> str:
    if not depth or rng.random() < 0.3:
        leaves = [
            "é",
            "/>",
            "&#13;&lt;",
            "<!--</FICHE>-->",
            "<![CDATA[<FICHE>]]>",
            "<FICHE/>",
            '<FICHE a="/>&#10;" />',
        ]
        return rng.choice(
            [
                *leaves,
                "<?note </LOT><!-- ?>",
                "<!--<![CDATA[<?-->",
                "--> ?>",
                "<É a='\"/'></É>",
            ]
        )
    name = rng.choice(["FICHE", "FICHE", "FICHES", "LOT", "VERSION_FLUX"])
    content = "".join(random_markup(rng, depth - 1) for _ in range(rng.randint(0, 3)))
    return f"<{name}>{content}</{name}{rng.choice(['', ' '])}>"


def random_document(rng: random.Random) -> bytes:
    return f"<R>{''.join(random_markup(rng, 3) for _ in range(4))}</R>".encode()


def spelt(element: ElementTree.Element) -> str:
    return ElementTree.tostring(element, encoding="unicode").rpartition(">")[0]


def write_files(folder, contents: list[bytes]) -> list[str]:
    for i, content in enumerate(contents):
        (folder / str(i)).write_bytes(content)
    return [str(folder / str(i)) for i in range(len(contents))]


def create_landed_df(spark, contents: list[bytes]):
    return spark.createDataFrame(
        list(enumerate(contents, start=1)), "file_id bigint, content binary"
    )


def write_and_check_csv_files(
    spark, folder, contents: list[bytes]
) -> list[csv_files.CsvFile]:
    return check_csv_files(
        spark, files.list_files(spark, write_files(folder, contents))
    )


class ReadTrackingStream(io.BytesIO):
    furthest = 0

    def readline(self, *size) -> bytes:
        line = super().readline(*size)
        self.furthest = max(self.furthest, self.tell())
        return line


@pytest.fixture
def tiny_segments(monkeypatch):
    for module in (files, large_xml):
        monkeypatch.setattr(module, "segment_bytes", lambda *_args: 40)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
@pytest.mark.parametrize("any_depth", [False, True])
def test_records_are_split_correctly_across_chunk_boundaries(
    monkeypatch, chunk_bytes, any_depth
):
    monkeypatch.setattr(files, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(chunk_bytes)
    for _ in range(300):
        content = random_document(rng)
        root = ElementTree.fromstring(content)
        expected = root.findall(".//FICHE" if any_depth else "FICHE")
        *records, summary = documents._xml_file_rows(io.BytesIO(content), any_depth)
        assert [
            spelt(ElementTree.fromstring(row[5])) for row in sorted(records)
        ] == list(map(spelt, expected))
        assert summary[2:4] == (
            root.findtext("VERSION_FLUX", "Unknown") or None,
            len(expected),
        )


def test_large_record_peak_memory_is_about_twice_its_size(monkeypatch):
    monkeypatch.setattr(files, "CHUNK_BYTES", 10_000)
    record = fiche_xml("RS1", partners=20_000)
    stream = io.BytesIO(xml_document(record))
    tracemalloc.start()
    try:
        row, _summary = documents._xml_file_rows(stream, any_depth=True)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row[5] == record
    assert peak < 2.5 * len(record)


class FailingStream(io.BytesIO):
    """A stream that simulates a storage error at the start of a file, or at its end (the ZIP central directory)."""

    def __init__(self, content: bytes, fails_at_start: bool):
        super().__init__(content)
        self.fails_at_start = fails_at_start

    def readinto(self, buffer) -> int:
        if (self.tell() == 0) == self.fails_at_start:
            raise OSError("connection reset")
        return super().readinto(buffer)


@pytest.mark.parametrize("fails_at_start", [False, True])
def test_storage_error_is_not_reported_as_corrupt_archive(
    monkeypatch, tmp_path, fails_at_start
):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zip_file:
        zip_file.writestr("export.xml", xml_document(fiche_xml("RS1")))
    storage = SimpleNamespace(
        open_input_file=lambda _path: FailingStream(content.getvalue(), fails_at_start)
    )
    monkeypatch.setattr(files, "locate_in_task", lambda path: (storage, path))
    for reader in (
        archives._iter_member_chunks,
        partial(documents._archive_rows, any_depth=True, first_only=True),
        partial(spool._spool_members, folder=tmp_path.as_uri(), first_only=True),
    ):
        with pytest.raises(
            files.StorageReadError, match="export.zip: connection reset"
        ):
            list(reader(files._open(pa.record_batch({"path": ["export.zip"]}), 0)))


def compute_parts(content: bytes, step: int) -> list[tuple]:
    stream = io.BytesIO(content)
    offsets = range(0, max(len(content), 1), step)
    return xml_cuts.resolve_part_boundaries(
        [
            row
            for pos in offsets
            for row in xml_cuts.skim_segment(stream, pos, pos + step)
        ]
    )


def read_records_by_part(
    content: bytes, parts: list[tuple], any_depth: bool
) -> tuple | None:
    """Return a document's version and its records in order, or None if it is malformed."""
    rows = [
        row
        for part in parts
        for row in large_xml.part_rows(io.BytesIO(content), *part, any_depth)
    ]
    if any(error_pos is not None for _, error_pos, *_ in rows):
        return None
    return [row[3] for row in rows if row[2]][:1], [
        row[6] for row in sorted(row for row in rows if row[5])
    ]


@pytest.mark.parametrize(
    "encoding", ["utf-8", "utf-8-sig", "iso-8859-1", "utf-16", "utf-16-be"]
)
@pytest.mark.parametrize("any_depth", [False, True])
def test_split_read_matches_whole_document_read_even_if_malformed(
    monkeypatch, encoding, any_depth
):
    monkeypatch.setattr(files, "CHUNK_BYTES", 30)
    monkeypatch.setattr(documents, "_READ_ON_BYTES", 3)
    rng, outcomes = random.Random(encoding), Counter()
    prolog = f'<?xml version="1.0" encoding="{encoding}"?>' * (encoding == "iso-8859-1")
    prolog += '<!DOCTYPE R [<!ENTITY own "<FICHE>é</FICHE>"><!ENTITY odd "<!--">]>'
    for _ in range(400):
        text = f"{prolog}{random_document(rng).decode().replace('é', rng.choice(['é', '&own;']))}<!-- <A> -->"
        pos = rng.randrange(len(text) + 1)
        text = rng.choice(
            [
                text,
                text,
                text[:pos],
                text[:pos] + rng.choice(["", "<", "<A>", "</R>"]) + text[pos + 1 :],
            ]
        )
        content = text.encode(encoding)
        parts = compute_parts(content, rng.choice([7, 40, 99]))
        single_part = [(0, None, 0, b"")]
        result = read_records_by_part(content, parts, any_depth)
        assert result == read_records_by_part(content, single_part, any_depth), text
        outcomes[result is None, len(parts) > 1] += 1
    assert outcomes[False, True] > 150 and outcomes[True, True] > 50


def test_each_segment_yields_a_part_with_nested_wrappers_and_long_preamble():
    records = [
        fiche_xml(f"RS{i}", "<!--</FICHE>-->", INTITULE="&own;") for i in range(60)
    ]
    wrapped = tag("RNCP", tag("LOT", *records[:20]), *records[20:30]), tag(
        "RS", *records[30:]
    )
    content = (
        '<!DOCTYPE R [<!ENTITY own "é">]>'
        + tag("R", tag("NOTES", "<A>x</A>" * 500), *wrapped)
    ).encode()
    parts = compute_parts(content, 300)
    assert [start // 300 for start, *_ in parts] == list(range(len(content) // 300 + 1))
    assert {part[3].partition(b"<FICHE>")[0] for part in parts} >= {
        b"<R><NOTES>",
        b"<R><RNCP><LOT>",
        b"<R><RS>",
    }
    expected = [
        record.replace("&own;", "é").replace("<!--</FICHE>-->", "")
        for record in records
    ]
    assert read_records_by_part(content, parts, any_depth=True) == ([], expected)


@pytest.mark.parametrize("any_depth", [False, True])
def test_segmented_xml_scan_matches_whole_file_read(
    spark, tmp_path, tiny_segments, any_depth
):
    rng = random.Random(5)
    records = [fiche_xml(f"é{i}") for i in range(9)]
    contents = [random_document(rng) for _ in range(200)]
    contents += [
        xml_document(*records),
        xml_document(*records)[:-10],
        xml_document(tag("LOT", *records), *records),
        b"",
    ]
    contents += [
        tag("R", *records, tag("VERSION_FLUX", "late")).encode(encoding)
        for encoding in ("utf-8", "utf-16")
    ]
    contents += [xml_document(*records, "&", *records), b"no markup " * 20]
    whole_file_df = documents.cut_whole_files(
        create_landed_df(spark, contents), any_depth
    )
    segmented_df = large_xml.scan_xml_records(
        spark, write_files(tmp_path, contents), any_depth
    )
    assert_rows(
        segmented_df.select(*whole_file_df.columns), collect_rows(whole_file_df)
    )


def test_large_landed_file_scan_matches_whole_file_read(spark, tiny_segments):
    landed = create_landed_df(
        spark, [xml_document(fiche_xml("RS1"), fiche_xml("RS2")), b"<R/>", None]
    )
    assert_rows(
        large_xml.scan_xml_files(landed),
        collect_rows(documents.cut_whole_files(landed)),
    )


@pytest.mark.parametrize("first_only", [False, True])
def test_spooled_archive_scan_matches_whole_archive_rows_and_errors(
    spark, tiny_segments, first_only
):
    xml = xml_document(*[fiche_xml(f"RS{i}") for i in range(9)])
    valid = archive(
        {"b.xml": xml, "notes.txt": b"", "a.xml": xml_document(fiche_xml("RS9"))}
    )
    corrupt = [
        valid[:pos] + bytes([valid[pos] ^ 1]) + valid[pos + 1 :]
        for pos in (60, valid.index(b"a.xml") + 20)
    ]
    edge_cases = [
        archive(members)
        for members in (
            {"a.txt": xml},
            {"a.xml": b"", "b.xml": xml},
            {"a.xml": xml[:-9]},
        )
    ]
    landed = create_landed_df(
        spark, [valid, valid[:-30], b"no archive", *corrupt, *edge_cases]
    ).selectExpr("*", "'kept' AS url")
    whole_archive_rows = collect_rows(
        documents.cut_whole_archives(landed, first_only=first_only)
    )
    unreadable_ids = {row[0] for row in whole_archive_rows if row[3] == "unreadable"}
    expected = [
        row for row in whole_archive_rows if row[3] or row[0] not in unreadable_ids
    ]
    assert_rows(large_xml.scan_xml_archives(landed, first_only=first_only), expected)
    assert unreadable_ids == {2, 3, 4, 5}


def test_large_archive_is_split_across_tasks_and_spool_is_cleaned_up(spark, tmp_path):
    records = [fiche_xml(f"RS{i}", INTITULE=str(i**9)) for i in range(2000)]
    member = xml_document(tag("RNCP", *records[:700]), tag("RS", *records[700:]))
    (tmp_path / "export.zip").write_bytes(archive({"export.xml": member}))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(member) // 6 + 1)}
    ):
        scan = large_xml.scan_xml_records(spark, [str(tmp_path / "export.zip")])
    assert_rows(
        scan.where("record_no > 0").select("record_no", "xml"),
        enumerate(records, start=1),
    )
    output_tables = [pq.read_table(urlparse(file).path) for file in scan.inputFiles()]
    rows_per_task = [
        len(table) for table in output_tables if "xml" in table.column_names
    ]
    assert len(rows_per_task) == 6 and max(rows_per_task) < 400
    assert not list(Path(urlparse(get_working_folder(spark)).path).rglob("*.xml"))


def test_spool_write_error_is_not_reported_as_corrupt_archive(spark, tmp_path):
    landed = create_landed_df(spark, [archive({"a.xml": xml_document()})])
    with pytest.raises(PythonException, match="FileNotFoundError"):
        spool.spool_archives(
            landed, f"file:{tmp_path}/absent", first_only=True
        ).collect()


def test_each_archive_member_is_extracted_once(monkeypatch):
    extracted = []
    monkeypatch.setattr(
        archives,
        "chunks",
        lambda stream: extracted.append(stream.name) or files.chunks(stream),
    )
    content = archive(
        {"a.xml": xml_document(fiche_xml("RS1")), "b.xml": xml_document()}
    )
    assert (
        len(
            list(
                documents._archive_rows(
                    io.BytesIO(content), any_depth=True, first_only=True
                )
            )
        )
        == 2
    )
    assert extracted == ["a.xml", "b.xml"]


def test_csv_parsing_matches_standard_library(spark, tmp_path, tiny_segments):
    rng = random.Random(4)
    fields = [
        "",
        "a",
        " ",
        'a"b',
        '""',
        '""""',
        '"a;b"',
        '"a\r\n\nb"',
        '"a""b"',
        '"a"b',
        "NA",
        "\\",
    ]
    fields.append('"' + '\n;""' * 20 + '\n"')

    def make_lines() -> str:
        rows = [
            ";".join(rng.choices(fields, k=rng.randint(0, 5)))
            for _ in range(rng.randint(0, 8))
        ]
        return "".join(rng.choice(["\n", "\r\n"]) + row for row in rows)

    prefixes = ["", "\ufeff", "\n" * 50]
    contents = [
        f'{rng.choice(prefixes)}C;"A";B;A{make_lines()}'.encode().replace(
            b"N", b"\xf0\x9f\xff"
        )
        for _ in range(400)
    ]
    expected = [
        (
            file_id,
            line_no,
            *[
                dict(enumerate(row)).get(column_index) or None
                for column_index in (1, 2, 0, None)
            ],
        )
        for file_id, content in enumerate(contents, start=1)
        for line_no, row in enumerate(parse_csv_rows(content)[1:], start=1)
    ]
    header = ["A", "B", "C", "D"]
    assert_rows(read_csv_files(create_landed_df(spark, contents), header), expected)
    assert_rows(
        read_csv_segments(
            spark, write_and_check_csv_files(spark, tmp_path, contents), header
        ),
        expected,
    )


def test_unbalanced_quotes_are_reported_and_segmented_read_matches_whole_file(
    spark, tmp_path, tiny_segments
):
    rng = random.Random(6)
    tokens = [b"a", b"bcdefg", b";", b'"', b"\n", b"\n", b"\r\n"]
    contents = [
        b"A\n"[: rng.randint(0, 9)]
        + b"".join(rng.choices(tokens, k=rng.randint(0, 90)))
        for _ in range(400)
    ]
    contents += [b"", b"\n" * 99, b'\xef\xbb\xbf"A' + b"\nb" * 50]
    checked = write_and_check_csv_files(spark, tmp_path, contents)
    assert [(file.status, file.line_count) for file in checked] == list(
        map(csv_status, contents)
    )
    assert_rows(
        read_csv_segments(spark, checked, ["A"]),
        collect_rows(read_csv_files(create_landed_df(spark, contents), ["A"])),
    )


@pytest.mark.parametrize(
    "head", [b'A\n"open\n', b'"A\n'], ids=["in_a_line", "in_the_header"]
)
def test_tasks_do_not_read_past_their_segment_after_unclosed_quote(
    spark, tmp_path, tiny_segments, head
):
    content = head + b"line\n" * 200
    (file,) = write_and_check_csv_files(spark, tmp_path, [content])
    for segment, quoted, line_offset in zip(
        file.segments, file.starts_quoted, file.lines_before
    ):
        stream = ReadTrackingStream(content)
        rows = csv_files._iter_line_rows(
            stream,
            line_offset,
            file.unclosed_at,
            segment.start,
            segment.end,
            quoted,
            header=["A"],
        )
        assert len(list(rows)) <= 8 and stream.furthest <= segment.end + len(b"line\n")


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    field = 'é "mot";\n' * 100_000
    content = 'A;B\n"{}";a\rb'.format(field.replace('"', '""')).encode()
    assert read_csv_files(create_landed_df(spark, [content]), ["A", "B"]).collect() == [
        (1, 1, field, "a\rb")
    ]


def test_lines_are_streamed_and_not_dropped_after_unclosed_quote(spark):
    lines = read_csv_files(create_landed_df(spark, [b'A\n"open\n\nb\n']), ["A"])
    assert_rows(lines, [(1, 1, '"open'), (1, 2, "b")])
    assert "Generate" not in executed_plan(lines)


def test_listing_many_files_avoids_sequential_lookups(
    spark, tmp_path, monkeypatch, caplog
):
    def spy_init(location, session, path):
        requested_paths.append(path)
        original_init(location, session, path)

    contents = [xml_document(fiche_xml(f"RS{i}")) for i in range(200)]
    paths = write_files(tmp_path, contents)
    missing_paths = [str(tmp_path / "absent"), str(tmp_path)]
    requested_paths = []
    original_init = Location.__init__
    monkeypatch.setattr(Location, "__init__", spy_init)
    expected = [
        (i + 1, f"file:{path}", 0, len(contents[i])) for i, path in enumerate(paths)
    ]
    assert files.list_files(spark, paths) == expected
    with pytest.raises(FileNotFoundError, match="absent"):
        files.list_files(spark, [*paths, *missing_paths])
    preview_df = preview_files(spark, [*missing_paths, *paths, paths[0]]).select(
        "path", "numero_fiche"
    )
    assert_rows(
        preview_df, [(f"file:{path}", f"RS{i}") for i, path in enumerate(paths)]
    )
    assert all(
        f"{path} is not shown: missing" in caplog.messages for path in missing_paths
    )
    assert len(requested_paths) < 10


def test_batch_path_qualification_matches_per_path_result(spark):
    prefixes = ["", "/", "./", "../../", "file:/", "file:///", "/data/"]
    names = [
        "a.xml",
        "é %20#?/b:c.xml",
        "a//b",
        "a/./b",
        "a/../b",
        "a/",
        ".a/..b",
        "a/..",
    ]
    paths = [prefix + name for prefix in prefixes for name in names]
    assert qualify_paths(spark, paths) == [
        Location(spark, path).qualified() for path in paths
    ]
