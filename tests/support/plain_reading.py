"""Pure-Python, row-by-row readers for a data folder, used as a test reference."""

import csv
import io
import json
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date
from functools import cache, cached_property
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow.parquet as pq

from certifeed.registry.schema import CHILD_TABLES

_PATHS = {
    "abrege_libelle": "ABREGE/CODE",
    "abrege_intitule": "ABREGE/LIBELLE",
    "nomenclature_europe_niveau": "NOMENCLATURE_EUROPE/NIVEAU",
    "nomenclature_europe_intitule": "NOMENCLATURE_EUROPE/LIBELLE",
}


class Node:
    """Null-safe wrapper around an optional XML element."""

    def __init__(self, element: ElementTree.Element | None):
        self.element = element

    @classmethod
    def parse(cls, xml: str | bytes) -> "Node":
        try:
            return cls(ElementTree.fromstring(xml))
        except ElementTree.ParseError:
            return cls(None)

    def __bool__(self) -> bool:
        return self.element is not None

    def every(self, path: str) -> list["Node"]:
        return list(map(Node, self.element.findall(path))) if self else []

    def at(self, path: str) -> "Node":
        return next(
            iter(self.every("/".join(f"{step}[1]" for step in path.split("/")))),
            Node(None),
        )

    def raw(self, path: str) -> str | None:
        node = self.at(path)
        return node.element.text or None if node else None

    def value(self, path: str) -> str | None:
        return trim_to_none(self.raw(path))

    def entries(self, list_tag: str, entry_tag: str, *paths: str) -> list[tuple]:
        return [
            tuple(map(entry.value, paths))
            for entry in self.at(list_tag).every(entry_tag)
        ]

    def column(self, name: str) -> str | None:
        text = self.value(_PATHS.get(name, name.upper()))
        if name == "actif":
            return {"Oui": "ACTIVE", "Non": "INACTIVE"}.get(text, text)
        return day_first(text) if name.startswith("date_") else text

    @cached_property
    def number(self) -> str | None:
        return self.value("NUMERO_FICHE")

    @property
    def certifiers(self) -> list[tuple]:
        return self.entries(
            "CERTIFICATEURS",
            "CERTIFICATEUR",
            "SIRET_CERTIFICATEUR",
            "NOM_CERTIFICATEUR",
            "SITE_INTERNET",
        )

    @property
    def partners(self) -> list[tuple]:
        return self.entries(
            "PARTENAIRES",
            "PARTENAIRE",
            "NOM_PARTENAIRE",
            "SIRET_PARTENAIRE",
            "HABILITATION_PARTENAIRE",
        )

    @property
    def blocks(self) -> list[tuple]:
        tags = "CODE", "LIBELLE", "LISTE_COMPETENCES", "MODALITES_EVALUATION"
        return self.entries("BLOCS_COMPETENCES", "BLOC_COMPETENCES", *tags)


def trim_to_none(text: str | None) -> str | None:
    return (text or "").strip() or None


def day_first(text: str | None) -> str | None:
    return (
        "/".join(reversed(text[:10].split("-")))
        if re.match(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
        else text
    )


def parse_date(text: str) -> date | None:
    try:
        return date(*map(int, reversed(text.split("/"))))
    except ValueError:
        return None


def normalize_siret(siret: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", siret or "")
    return digits if len(digits) == 14 else None


def normalize_name(name: str | None) -> str | None:
    return " ".join((name or "").lower().split()) or None


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def cells(row, columns) -> tuple:
    return tuple(getattr(row, name, None) for name in columns)


def extract_zip_members(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (info.filename, archive.read(info))
                for info in archive.infolist()
                if info.filename[-4:] == ".xml"
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def parse_first_document(content: bytes) -> Node:
    members = extract_zip_members(content)
    return Node.parse(members[0][1]) if members else Node(None)


def parse_csv_rows(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO(content.decode("utf-8-sig", "replace"), newline=""),
            delimiter=";",
        )
        if row
    ]


def csv_status(content: bytes) -> tuple[str, int | None]:
    """Return a CSV file's status and, if valid, its data row count. An appended sentinel detects unclosed quotes."""
    *rows, last_row = parse_csv_rows(content + b"\nend")
    if last_row != ["end"]:
        return "unclosed_quote", None
    return ("ok", len(rows) - 1) if rows else ("no_header", None)


def catalog_entries(response) -> list[SimpleNamespace]:
    try:
        entries = json.loads(response.body or "").get("data") or []
    except ValueError:
        entries = []
    return [
        SimpleNamespace(
            **{key: entry.get(key) or "" for key in ("title", "url", "created_at")}
        )
        for entry in entries
    ]


class DataFolder:
    """The tables of a data folder as lists of rows, ordered by their first column."""

    def __init__(self, path: str):
        self.path = path

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        table = pq.read_table(f"{self.path}/{name}.parquet")
        setattr(
            self,
            name,
            [
                SimpleNamespace(**row)
                for row in table.sort_by(table.column_names[0]).to_pylist()
            ],
        )
        return getattr(self, name)

    @cached_property
    def snapshots(self) -> dict[date, list]:
        """Return feed records grouped by snapshot date, in load order, with the parsed XML in `node`."""
        rows = sorted(
            self.feed_records,
            key=lambda row: (row.snapshot_date, row.registry, row.record_id),
        )
        return dict(
            group_by(
                [
                    SimpleNamespace(**vars(row), node=Node.parse(row.xml))
                    for row in rows
                ],
                lambda row: row.snapshot_date,
            )
        )

    @property
    def feed(self) -> list:
        return [row for rows in self.snapshots.values() for row in rows]

    @property
    def newest(self) -> list:
        return self.snapshots[max(self.snapshots)] if self.snapshots else []

    @property
    def last_response(self):
        successful_responses = [
            row for row in self.catalog_responses if row.http_status == 200
        ]
        return max(
            successful_responses,
            key=lambda row: (row.fetched_at, row.response_id),
            default=None,
        )

    def offered(self, *keywords: str) -> list:
        entries = catalog_entries(self.last_response) if self.last_response else []
        return [
            entry
            for entry in entries
            if all(keyword in entry.title for keyword in keywords)
        ]

    def downloads(self, entry) -> list:
        return [file for file in self.landed_files if entry and file.url == entry.url]

    def files(self, suffix: str) -> list:
        return [file for file in self.landed_files if file.path.endswith(suffix)]

    @cached_property
    def _children(self) -> list[Counter]:
        return [
            Counter(row.numero_fiche for row in getattr(self, table))
            for table in CHILD_TABLES
        ]

    def child_counts(self, fiche_number: str) -> tuple[int, ...]:
        return tuple(counts[fiche_number] for counts in self._children)


open_folder = cache(DataFolder)
