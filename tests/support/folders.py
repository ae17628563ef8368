"""Builders for small test data folders.

All data is synthetic, including the deliberately malformed XML, JSON, CSV and ZIP content.
"""

import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from certifeed.registry.schema import (
    BASE_COLUMNS,
    DETAIL_COLUMNS,
    REGISTRATION_COLUMNS,
    SCHEMAS,
)
from certifeed.sources.csv_files import HEADERS, FILE_NAME_TO_TABLE

BASE_TIMESTAMP = datetime(2025, 6, 1, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
    pq.write_table(
        table.drop_columns(REGISTRATION_COLUMNS) if name == "fiches" else table, path
    )


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted fields are null."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def tag(name: str, *content: str) -> str:
    return f"<{name}>{''.join(content)}</{name}>"


def fiche_xml(number: str, *children: str, partners: int = 0, **fields: str) -> str:
    partners_xml = tag(
        "PARTENAIRES",
        *[tag("PARTENAIRE", tag("NOM_PARTENAIRE", f"P{i}")) for i in range(partners)],
    )
    return tag(
        "FICHE",
        tag("NUMERO_FICHE", number),
        *[tag(*field) for field in fields.items()],
        *children,
        partners_xml,
    )


def xml_document(
    *records: str, version: str = "<VERSION_FLUX>4.1</VERSION_FLUX>"
) -> bytes:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        + tag("FICHES", version, "\n".join(records))
        + "\n"
    ).encode()


def archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, member in members.items():
            zip_file.writestr(name, member)
    return buffer.getvalue()


def feed_record(
    record_id: int,
    xml: str,
    day: int = 2,
    registry: str = "RNCP",
    hours_late: float = 6,
) -> dict:
    return {
        "record_id": record_id,
        "snapshot_date": date(2025, 6, day),
        "registry": registry,
        "file_name": f"{registry}_{day}_{record_id % 2}.xml",
        "received_at": BASE_TIMESTAMP + timedelta(days=day - 1, hours=hours_late),
        "xml": xml,
    }


def landed_file(
    file_id: int, path: str, content: bytes, url: str | None = None
) -> dict:
    return {
        "file_id": file_id,
        "url": url,
        "path": path,
        "landed_at": BASE_TIMESTAMP,
        "content": content,
    }


def catalog_response(
    response_id: int,
    entries: list | str | None,
    hour: float = 0,
    status: int | None = 200,
) -> dict:
    body = (
        json.dumps({"data": entries, "page": 1})
        if isinstance(entries, list)
        else entries
    )
    return {
        "response_id": response_id,
        "fetched_at": BASE_TIMESTAMP + timedelta(hours=hour),
        "http_status": status,
        "body": body,
    }


NUMBERS = [
    "RNCP37395",
    "RS5000",
    "RS5000",
    "rs5000",
    "X1",
    "É2",
    *[f"RNCP{n}" for n in range(10, 22)],
    "RS7",
    "RS8",
]
TEXTS = [
    "Pain & pâtisserie",
    "pain &  PÂTISSERIE\u00a0",
    "Pa\u0302tisserie d'œuvre n°2",
    "<p>Cuire</p>",
    'dit "le chef"; NA',
    "deux\nlignes",
    "NA",
    "007",
    "\U0001f950" * 101,
    "Ａ large",
    " ",
    "\u2003\u202f",
    "",
]
SIRETS = [
    *[f"0120000{n}000011" for n in range(8)],
    "012 000 01 0000-11",
    " 01200002000011\u00a0",
    "98765432100019",
    "987654321",
    "UNKNOWN",
    " UNKNOWN",
    "étranger",
    " ",
    "",
]
NAMES = [
    "Institut du Levain Doré",
    "INSTITUT  DU LEVAIN DORÉ ",
    "Institut du Levain Dorée",
    "École Mie",
    "Zed",
    "ab",
    " ",
]
DATES = [
    "2025-07-01",
    "01/07/2025",
    "2024-02-29T10:00:00",
    "2024-13-45",
    "29/02/2023",
    "31/12/2019",
    "01/06/2026",
    "02/06/2026",
    "01/01/0000",
    "2024-3-5",
    "1/2/2024",
    "01/07/2025 ",
    "bientôt",
]
STATUSES = ["Oui", "Oui", "Non", "Non", " Oui ", "oui", "ACTIVE", ""]
STORED_STATUSES = ["ACTIVE", "ACTIVE", "INACTIVE", "INACTIVE", "active", "Oui"]
COUNTS = [
    "007",
    "0",
    "55",
    "-3",
    "+4",
    "8.5",
    "1 000",
    "NC",
    "٣",
    "9223372036854775808",
    " 12 ",
]
YEARS = ["2021", "2022", "2022", "2021-2022", "999", ""]
CODES = ["D1102", "D1104", "d1102", " K2 ", ""]
LEVELS = ["NIV3", "NIV7", "unknown"]
TIMESTAMPS = [
    "2025-06-01T02:00:00+00:00",
    "2025-06-01T06:00:00+02:00",
    "2025-06-01T05:59:58.750Z",
    "2025-06-01T06:00+00:00",
    "2025-06-09T00:00:00-0130",
    "2025-06-01T03:00:00",
    "2025-02-30T03:00:00+00:00",
    "hier",
]


class EdgeCaseGenerator:
    """Generates a few hundred rows from small pools of edge-case values, so that key collisions are frequent."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, pool: list):
        return None if self.random.random() < 0.12 else self.random.choice(pool)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def ids(self, count: int) -> list[int]:
        """Return unique, non-contiguous IDs in random order."""
        return self.random.sample([-5, *range(1, 3 * count), 2**40], count)

    def repeat(self, factory) -> str:
        return "".join(
            factory() for _ in range(self.random.choice([0, 1, 1, 1, 1, 1, 2]))
        )

    def value(self, name: str, pool: list[str]) -> str:
        def make_element() -> str:
            text = self.random.choice(pool)
            encoded_forms = [
                escape(text),
                f"<![CDATA[{text}]]>",
                "".join(f"&#{ord(char)};" for char in text),
            ]
            return (
                tag(name, self.random.choice(encoded_forms))
                if text
                else f'<{name} vide="1"/>'
            )

        return self.repeat(make_element)

    def group(self, name: str, **pools: list[str]) -> str:
        return tag(name, *[self.value(child, pool) for child, pool in pools.items()])

    def listing(
        self, name: str, entry_tag: str, max_count: int = 3, **pools: list[str]
    ) -> str:
        def make_entry() -> str:
            return (
                f"<{entry_tag}/>"
                if self.random.random() < 0.1
                else "\n " + self.group(entry_tag, **pools)
            )

        return self.repeat(lambda: tag(name, *self.some(make_entry, max_count)))

    def record(self) -> str:
        def make_link() -> str:
            return tag(
                "CORRESPONDANCE",
                self.repeat(
                    lambda: self.group("DESTINATION", NUMERO_FICHE=[*NUMBERS[:5], " "])
                ),
            )

        scalar_tags = [
            name.upper()
            for name in (*BASE_COLUMNS[1:-1], *DETAIL_COLUMNS, *REGISTRATION_COLUMNS)
        ]
        metric_tags = [
            "NOMBRE_CERTIFIES",
            "NOMBRE_CERTIFIES_VAE",
            "TAUX_INSERTION_GLOBAL_6MOIS",
            "TAUX_INSERTION_METIER_2ANS",
        ]
        parts = [
            self.value("NUMERO_FICHE", [*NUMBERS, " RS7\u00a0", " ", ""]),
            self.value("ACTIF", STATUSES),
            *[
                self.value(name, DATES if name.startswith("DATE") else TEXTS)
                for name in scalar_tags
            ],
            self.repeat(lambda: self.group("ABREGE", CODE=CODES, LIBELLE=TEXTS)),
            self.repeat(
                lambda: self.group("NOMENCLATURE_EUROPE", NIVEAU=LEVELS, LIBELLE=TEXTS)
            ),
            *[
                self.group(f"SI_JURY_{route}", ACTIF=STATUSES, COMPOSITION=TEXTS)
                for route in self.random.choices(
                    ["FI", "CA", "FC", "CQ", "CL", "VAE"], k=3
                )
            ],
            self.listing(
                "STATISTIQUES_PROMOTIONS",
                "STATISTIQUES_PROMOTION",
                ANNEE=YEARS,
                **dict.fromkeys(metric_tags, COUNTS),
            ),
            self.listing("CODES_ROME", "ROME", CODE=CODES, LIBELLE=TEXTS),
            self.listing("CODES_NSF", "NSF", CODE=CODES, INTITULE=TEXTS),
            self.repeat(lambda: tag("CORRESPONDANCES", *self.some(make_link, 4))),
            *[
                self.listing(
                    f"PUBLICATION_DECRET_{kind}",
                    "PUBLICATION_JO",
                    TITRE=TEXTS,
                    DATE_PUBLICATION_JO=DATES,
                )
                for kind in ("GENERAL", "CREATION", "AUTRE")
            ],
            self.listing(
                "CERTIFICATEURS",
                "CERTIFICATEUR",
                4,
                SIRET_CERTIFICATEUR=SIRETS[-4:],
                NOM_CERTIFICATEUR=NAMES,
                SITE_INTERNET=TEXTS,
            ),
            self.listing(
                "PARTENAIRES",
                "PARTENAIRE",
                6,
                NOM_PARTENAIRE=NAMES,
                SIRET_PARTENAIRE=SIRETS,
                HABILITATION_PARTENAIRE=["FORMER"],
            ),
            self.listing(
                "BLOCS_COMPETENCES",
                "BLOC_COMPETENCES",
                CODE=CODES,
                LIBELLE=TEXTS,
                LISTE_COMPETENCES=TEXTS,
                MODALITES_EVALUATION=TEXTS,
            ),
            self.random.choice(
                [
                    "",
                    "",
                    "<!-- </FICHE> -->",
                    "<intitule>autre</intitule>",
                    tag("SUIVI", tag("ACTIF", "Oui")),
                    "<?note <a>?>",
                ]
            ),
        ]
        self.random.shuffle(parts)
        return tag("FICHE", *parts)

    def feed_records(self) -> list[dict]:
        record_pool = [self.record() for _ in range(25)]

        def make_xml() -> str:
            record = self.random.choice([*record_pool, self.record()])
            malformed = [
                record[:-3],
                record + "reste",
                record + record,
                record.replace("</FICHE>", "a & b</FICHE>"),
                "",
            ]
            return self.random.choice(
                [record] * 25 + malformed + [f" {record}\n<!-- fin -->", "<FICHE/>"]
            )

        delay_hours = {2: [3, 30], 9: [5, 300], 12: [23.99, 24], 30: [1.5, 2]}
        days = self.random.choices(list(delay_hours), k=160)
        return [
            feed_record(
                record_id,
                make_xml(),
                day,
                self.random.choice(["RNCP", "RNCP", "RS"]),
                self.random.choice(delay_hours[day]),
            )
            for record_id, day in zip(self.ids(len(days)), days)
        ]

    def cells(self, table: str) -> dict:
        def get_value_pool(name: str) -> list[str]:
            pools_by_keyword = {
                "numero": NUMBERS,
                "id_fiche": list("0123456789ab"),
                "siret": SIRETS,
                "nom_": NAMES,
                "date": DATES,
            }
            pools_by_keyword |= {
                "code": CODES,
                "niveau": LEVELS,
                "actif": STORED_STATUSES,
                "habilitation": ["FORMER", "EVALUER"],
            }
            return next(
                (
                    values
                    for keyword, values in pools_by_keyword.items()
                    if keyword in name
                ),
                TEXTS,
            )

        return {
            field.name: self.pick(get_value_pool(field.name))
            for field in SCHEMAS[table]
            if field.dataType.typeName() == "string"
        }

    def numbered(self, table: str, count: int) -> list[dict]:
        return [
            {SCHEMAS[table].names[0]: row_id, **self.cells(table)}
            for row_id in self.ids(count)
        ]

    def fiches(self) -> list[dict]:
        def make_nullable_array(factory) -> list | None:
            return self.pick([self.some(lambda: self.pick([factory()]), 3)])

        def make_statistics() -> dict:
            names = ["certifies", "certifies_vae", "insertion_6mois", "insertion_2ans"]
            return {
                "annee": self.pick(YEARS),
                **{name: self.pick([-1, 0, 7, 64, 100, 120]) for name in names},
            }

        return [
            {
                **self.cells("fiches"),
                "numero_fiche": number,
                "voies_acces": self.pick([{"fi": True, "vae": False}]),
                "statistiques": make_nullable_array(make_statistics),
                "codes_rome": make_nullable_array(
                    lambda: {"code": self.pick(CODES), "libelle": self.pick(TEXTS)}
                ),
                "correspondances": make_nullable_array(lambda: self.pick(NUMBERS)),
                "publications_jo": make_nullable_array(
                    lambda: {"titre": self.pick(TEXTS), "date": self.pick(DATES)}
                ),
            }
            for number in [*dict.fromkeys(NUMBERS[:-3]), "RNCP99", "RS8 ", "RS5000 "]
        ]

    def certifiers(self) -> list[dict]:
        rows = [self.cells("certificateurs") for _ in range(60)]
        rows += [
            {"numero_fiche": "RS5000", "siret_certificateur": siret}
            for siret in ("", " ")
        ]
        rows_by_key = {
            (row["numero_fiche"], row["siret_certificateur"]): row for row in rows
        }
        return [row for key, row in rows_by_key.items() if None not in key]

    def csv_file(self, table: str) -> bytes:
        def format_field(value: str | None) -> str:
            needs_quotes = (
                any(char in (value or "") for char in ';"\n')
                or self.random.random() < 0.2
            )
            return (
                '"{}"'.format((value or "").replace('"', '""'))
                if needs_quotes
                else value or ""
            )

        def make_line() -> str:
            fields = [
                format_field(self.cells(table).get(name.lower())) for name in header
            ]
            return ";".join(
                self.random.choice(
                    [fields] * 8
                    + [fields[:-1], [*fields, "trop"], [], ['""'], ['5" x']]
                )
            )

        header = [name for name in HEADERS[table] if self.random.random() < 0.95]
        header += self.random.sample(
            ["Code_Lot", "Code_Lot", "NUMERO_FICHE", "Numero_Fiche"],
            self.random.randint(0, 2),
        )
        self.random.shuffle(header)
        text = self.random.choice(["\n", "\r\n"]).join(
            [
                *self.some(str, 1),
                ";".join(map(format_field, header)),
                *self.some(make_line, 25),
            ]
        )
        return self.random.choice([b"", b"\xef\xbb\xbf"]) + text.encode().replace(
            b"Zed", b"Z\xe9d"
        )

    def landed_files(self) -> list[dict]:
        def make_valid_xml() -> bytes:
            version = self.random.choice(
                [
                    "",
                    "<VERSION_FLUX/>",
                    tag("VERSION_FLUX", " 4.1") + tag("VERSION_FLUX", "9"),
                ]
            )
            return xml_document(
                *self.some(self.record, 6),
                tag("LOT", self.record(), '<FICHE a="/>"/>'),
                version=version,
            )

        truncated_xml = make_valid_xml().removesuffix(b"</FICHES>\n")
        files = [
            *[
                (
                    f"in/{url}.{n}.zip",
                    archive(
                        {
                            "a.txt": b"",
                            "d/b.xml": make_valid_xml(),
                            "a.xml": make_valid_xml(),
                        }
                    ),
                    url,
                )
                for url in "abc"
                for n in range(2)
            ],
            ("in/cut.zip", archive({"a.xml": make_valid_xml()})[:-30], "d"),
            ("in/empty.zip", b"", "d"),
            ("in/none.zip.zip", archive({"A.XML": make_valid_xml()}), "a"),
            (
                "half.zip.zip",
                archive(
                    {"a.xml": truncated_xml, "b.xml": b"", "c.xml": xml_document()}
                ),
                None,
            ),
            ("in/other.ZIP", archive({"a.xml": make_valid_xml()}), None),
            *[
                (path, make_valid_xml(), None)
                for path in (
                    "good/a.xml",
                    "good/b.xml",
                    "top.xml",
                    "bad/deep/a.xml",
                    "x/a.XML",
                )
            ],
            ("bad/deep/b.xml", truncated_xml, None),
            ("void/a.xml", xml_document("<FICHE/>"), None),
            *[
                (f"csv/Blocs/{keyword}_{n}.csv", self.csv_file(table), None)
                for keyword, table in FILE_NAME_TO_TABLE.items()
                for n in range(2)
            ],
            ("csv/Standard_vide.csv", b"\r\n", None),
            ("csv/standard.csv", self.csv_file("fiches"), None),
        ]
        return [
            landed_file(file_id, *file)
            for file_id, file in zip(self.ids(len(files)), files)
        ]

    def catalog_responses(self) -> list[dict]:
        rncp = "export-fiches-rncp-v4-1-2025-06-0"
        rs = "export-fiches-rs-v4-1-2025-06-0"

        def make_entry() -> dict:
            titles = [
                f"{rncp}1.zip",
                f"{rncp}2.zip",
                f"v2 {rs}1.zip",
                f"{rs}2.zip",
                rncp.upper(),
                "notice",
            ]
            fields = {
                "title": self.pick(titles),
                "url": self.pick([*"abcdefghij", ""]),
                "created_at": self.pick(TIMESTAMPS),
            }
            return {
                name: value
                for name, value in fields.items()
                if value is not None or self.random.random() < 0.5
            }

        latest_entries = [
            {"title": f"{rncp}2.zip", "url": "a", "created_at": TIMESTAMPS[0]},
            {"title": f"{rncp}2.zip", "url": "b", "created_at": TIMESTAMPS[1]},
            {"title": f"{rs}2.zip", "url": "c"},
        ]
        valid_json = json.dumps({"data": latest_entries})
        bodies = [
            *[self.some(make_entry, 6) for _ in range(12)],
            valid_json[:-1],
            valid_json + "x",
            valid_json.replace('"', "'"),
            "{}",
            "",
            None,
        ]
        rows = [
            catalog_response(response_id, body, self.random.choice([1, 23.5, 25]))
            for response_id, body in zip(self.ids(len(bodies)), bodies)
        ]
        return [
            *rows,
            *rows[:3],
            catalog_response(500, latest_entries, 47.5),
            catalog_response(501, latest_entries[:1], 48, 503),
            catalog_response(502, None, 49, None),
        ]

    def write(self, folder: Path) -> str:
        runs = [
            {"id": run_id, "synced_at": BASE_TIMESTAMP + timedelta(hours=hour)}
            for run_id, hour in zip(self.ids(5), [1, 2, 6, 6, 30])
        ]
        row_counts = {"partenaires": 320, "bloc_competences": 60, "csv_standard": 20}
        row_counts |= {
            "csv_certificateurs": 80,
            "csv_partenaires": 200,
            "csv_blocs": 60,
        }
        return write_folder(
            folder,
            feed_records=self.feed_records(),
            landed_files=self.landed_files(),
            catalog_responses=self.catalog_responses(),
            fiches=self.fiches(),
            certificateurs=self.certifiers(),
            sync_status=runs,
            **{
                table: self.numbered(table, count)
                for table, count in row_counts.items()
            },
        )
