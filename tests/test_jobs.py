"""Integration tests for jobs using files on disk. All exports are synthetic, and some are intentionally malformed."""

import json
from datetime import date

import pytest

from certifeed.plans import csv_sync, enrichment, inspection, landing
from certifeed.registry.schema import DATA_TABLES
from certifeed.reports.feed_quality import feed_lost_records
from certifeed.sources.tables import read_table, read_tables
from tests.support.compare import assert_rows
from tests.support.folders import (
    archive,
    xml_document,
    fiche_xml,
    landed_file,
    tag,
    write_folder,
)
from tests.support.plain_reading import open_folder

BAKERY_FICHE_XML = """<FICHE>
  <ID_FICHE>001</ID_FICHE><NUMERO_FICHE> RNCP1 </NUMERO_FICHE>
  <INTITULE>&#160;Pain &amp; pâtisserie&#9;</INTITULE><INTITULE>second</INTITULE>
  <ABREGE><CODE>TP</CODE><LIBELLE>Titre</LIBELLE></ABREGE>
  <DATE_DECISION>2024-03-05T10:00:00</DATE_DECISION><DATE_EFFET>06/03/2024</DATE_EFFET>
  <ACTIF>Oui</ACTIF><ACTIVITES_VISEES><![CDATA[ <p>Pétrir</p> ]]></ACTIVITES_VISEES>
  <SI_JURY_VAE><ACTIF>Oui</ACTIF><COMPOSITION>Jury B</COMPOSITION></SI_JURY_VAE>
  <SI_JURY_FI><ACTIF>Non</ACTIF><COMPOSITION>Jury A</COMPOSITION></SI_JURY_FI>
  <STATISTIQUES_PROMOTIONS>
    <STATISTIQUES_PROMOTION><ANNEE>2021</ANNEE><NOMBRE_CERTIFIES>-3</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
    <STATISTIQUES_PROMOTION><ANNEE>2022</ANNEE><NOMBRE_CERTIFIES>007</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
    <STATISTIQUES_PROMOTION><NOMBRE_CERTIFIES>9</NOMBRE_CERTIFIES></STATISTIQUES_PROMOTION>
  </STATISTIQUES_PROMOTIONS>
  <CODES_ROME><ROME><CODE>D1</CODE></ROME><ROME><LIBELLE>sans code</LIBELLE></ROME></CODES_ROME>
  <CORRESPONDANCES>
    <CORRESPONDANCE><DESTINATION><NUMERO_FICHE>RS9</NUMERO_FICHE></DESTINATION></CORRESPONDANCE><CORRESPONDANCE/>
  </CORRESPONDANCES>
  <PUBLICATION_DECRET_AUTRE><PUBLICATION_JO><TITRE>Z</TITRE></PUBLICATION_JO></PUBLICATION_DECRET_AUTRE>
  <PUBLICATION_DECRET_GENERAL>
    <PUBLICATION_JO><TITRE>G</TITRE><DATE_PUBLICATION_JO>2020-01-02</DATE_PUBLICATION_JO></PUBLICATION_JO>
  </PUBLICATION_DECRET_GENERAL>
  <CERTIFICATEURS>
    <CERTIFICATEUR><SIRET_CERTIFICATEUR>01</SIRET_CERTIFICATEUR><NOM_CERTIFICATEUR>A</NOM_CERTIFICATEUR></CERTIFICATEUR>
    <CERTIFICATEUR><SIRET_CERTIFICATEUR>01</SIRET_CERTIFICATEUR><SITE_INTERNET>a.example</SITE_INTERNET></CERTIFICATEUR>
    <CERTIFICATEUR><NOM_CERTIFICATEUR>B</NOM_CERTIFICATEUR></CERTIFICATEUR>
    <CERTIFICATEUR><NOM_CERTIFICATEUR>C</NOM_CERTIFICATEUR></CERTIFICATEUR>
  </CERTIFICATEURS>
  <PARTENAIRES>
    <PARTENAIRE><NOM_PARTENAIRE>P</NOM_PARTENAIRE><SIRET_PARTENAIRE>012 345</SIRET_PARTENAIRE></PARTENAIRE><PARTENAIRE/>
  </PARTENAIRES>
  <BLOCS_COMPETENCES><BLOC_COMPETENCES><CODE>BC01</CODE><LIBELLE>Cuire</LIBELLE></BLOC_COMPETENCES></BLOCS_COMPETENCES>
</FICHE>"""
EXPORT = xml_document(
    BAKERY_FICHE_XML,
    fiche_xml(" ", partners=1),
    fiche_xml("RS2", "<CODES_ROME/>", ACTIF="oui"),
)


@pytest.fixture
def files(tmp_path):
    """Return a helper that writes files from a name-to-content mapping and returns their paths in order."""

    def write_files(contents: dict[str, bytes]) -> list[str]:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        return [str(tmp_path / name) for name in contents]

    return write_files


def test_inspection_logs_invalid_files_and_reads_valid_files(
    spark, files, tmp_path, caplog
):
    paths = [
        str(tmp_path / "absent.xml"),
        *files({"cut.xml": EXPORT[:-11], "void.xml": xml_document(), "a.xml": EXPORT}),
    ]
    preview_df = inspection.preview_files(spark, paths, records=1).select(
        "record_count", "feed_version", "activites_visees"
    )
    assert_rows(preview_df, [(3, "4.1", " <p>Pétrir</p> ...")])
    for name, status in {
        "absent": "missing",
        "cut": "ill_formed",
        "void": "no_records",
    }.items():
        assert f"{name}.xml is not shown: {status}" in caplog.text
    lookup_df = inspection.look_up_in_files(spark, paths, " RNCP1 ").select(
        "record_no", "activites_visees", "rome_codes"
    )
    assert_rows(lookup_df, [(1, " <p>Pétrir</p> ", "D1: None | None: sans code")])


@pytest.mark.parametrize("name", ["Standard*.csv", "no_Standard.csv", ""])
def test_csv_sync_rejects_globs_missing_files_and_directories(
    store, files, tmp_path, name
):
    files({"Standard.csv": b"Id_Fiche\n1\n"})
    with pytest.raises(FileNotFoundError):
        csv_sync.sync_csv(store, [str(tmp_path / name)])


def test_csv_sync_reports_file_status_and_resulting_row_counts(store, files):
    export = {"Standard.csv": b'Id_Fiche\n"1\n"\n\n2', "Blocs.csv": b'"Numero_Fiche'}
    assert_rows(
        csv_sync.attempt_csv_sync(store, files(export)).drop("path"),
        [
            ("fiches", "ok", 2, False, 0),
            ("bloc_competences", "unclosed_quote", None, False, 0),
        ],
    )
    assert_rows(
        csv_sync.attempt_csv_sync(
            store, files(export | {"Blocs.csv": b'"Numero_Fiche"'})
        ).drop("path"),
        [("fiches", "ok", 2, True, 2), ("bloc_competences", "ok", 0, True, 0)],
    )


def test_enrichment_without_export_only_initializes_tables(spark, store, awkward_dir):
    inputs = read_tables(spark, awkward_dir, "catalog_responses", "landed_files")
    assert enrichment.enrich_for_day(store, *inputs, day=date(2020, 1, 1)) is None
    assert store.current().names() == sorted(DATA_TABLES)


def test_xml_validation_handles_encodings_entities_and_nested_records(spark, tmp_path):
    body = tag(
        "FICHES",
        tag("VERSION_FLUX", "é"),
        fiche_xml("é", tag("FICHE", "x/>")),
        '<FICHE k="/>"/>',
    )
    contents = [
        f'<?xml version="1.0" encoding="ISO-8859-1"?>{body}'.encode("latin-1"),
        body.encode("utf-16"),
        body.encode("utf-8-sig"),
        f'<!DOCTYPE FICHES [<!ENTITY own "x">]>{body}'.encode(),
        f'<!DOCTYPE FICHES [<!ENTITY own "é">]>{body.replace("é", "&own;")}'.encode(),
        body.encode("latin-1"),
        f'<!DOCTYPE FICHES [<!ENTITY far SYSTEM "far.txt">]>{body.replace("é", "&far;")}'.encode(),
        b'<FICHES xmlns:xsi="urn:example"><VERSION_FLUX xsi:nil="true"/><FICHE xsi:type="x"/></FICHES>',
    ]
    folder = write_folder(
        tmp_path,
        landed_files=[
            landed_file(index, "a.xml", content)
            for index, content in enumerate(contents)
        ],
    )
    expected = (
        [("ok", "é", 3, 2)] * 5
        + [("ill_formed", None, None, None)] * 2
        + [("ok", None, 1, 1)]
    )
    assert_rows(
        landing.xml_file_validation(spark, folder),
        [(index, 0, *row) for index, row in enumerate(expected)],
    )


def test_archive_extraction_preserves_member_bytes(spark, tmp_path):
    members = {"big.xml": bytes(range(256)) * 40_000, "d/empty.xml": b""}
    corrupted = bytearray(archive(members))
    corrupted[200] ^= 0xFF
    folder = write_folder(
        tmp_path,
        landed_files=[
            landed_file(1, "in/a.zip", archive(members)),
            landed_file(2, "b.zip", bytes(corrupted)),
        ],
    )
    members_df = landing.archive_xml_members(
        spark, folder, output=str(tmp_path / "members")
    )
    assert_rows(
        members_df.select("file_id", "status"),
        [(1, "ok"), (1, "ok"), (2, "unreadable")],
    )
    chunks = spark.read.parquet(str(tmp_path / "members")).sort("chunk_no").collect()
    for name, content in members.items():
        assert (
            b"".join(row.bytes for row in chunks if row.extracted_name == f"a_{name}")
            == content
        )


def test_quarantine_contains_xml_of_each_lost_record(spark, awkward_dir, tmp_path):
    lost_ids = {
        row.record_id
        for row in feed_lost_records(
            spark, awkward_dir, output=str(tmp_path / "lost")
        ).collect()
    }
    expected = [
        (row.record_id, row.xml)
        for row in open_folder(awkward_dir).feed_records
        if row.record_id in lost_ids
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "lost")).select("record_id", "xml"), expected
    )
